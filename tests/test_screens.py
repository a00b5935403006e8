"""Screens, digests and backfills on the stored sample tables."""

import datetime as dt

import numpy as np
import pandas_model as pm
import pytest
from helpers import to_naive
from pyspark.sql import functions as F

from candlewick import jobs
from candlewick.operators import rules
from candlewick.plans import alerts, crypto, screens
from candlewick.plans import equity as eqp


def test_digest_text_and_order(spark):
    universe = spark.createDataFrame([("BBB", 2), ("AAA", 1), ("CCC", 3)], "symbol string, position long")
    day = dt.date(2024, 5, 1)
    signals = spark.createDataFrame(
        [("equity", day, "EMA_50", "CCC"), ("equity", day, "EMA_50", "AAA"), ("equity", day, "RSI", "BBB")],
        "screen string, as_of date, rule string, symbol string",
    )
    rows = alerts.digests(signals, universe, rules.EQUITY, ["as_of"]).collect()
    assert len(rows) == 1
    body = rows[0]["body"]
    assert rows[0]["subject"] == "stock event"
    assert body.startswith("stock ticker RSI around 30 \npossible long entry \nticker/s: \nBBB\n\n")
    assert "in vicinity of 50 EMA \nalerting \nticker/s: \nAAA CCC\n\n" in body
    assert body.endswith("weekly_stochRSI long \nrather strong alert \nticker/s: \n\n\n")
    empty = signals.where("false")
    assert alerts.digests(empty, universe, rules.EQUITY, ["as_of"]).count() == 0
    lists = alerts.signal_lists(signals, universe, rules.EQUITY, day).collect()
    assert [(r["rule"], r["symbols"], r["n_symbols"]) for r in lists] == [
        ("RSI", "BBB", 1), ("EMA_200", "", 0), ("EMA_50", "AAA CCC", 2), ("EMA_200_vicinity", "", 0),
        ("weekly_stochRSI", "", 0),
    ]


def test_equity_screen_equals_rule_history_at_latest_bars(spark, mid_root):
    bars = jobs.clean_equity_bars(spark, mid_root)
    universe = jobs.equity_universe(spark, mid_root)
    as_of = screens.latest_date(bars)
    run = screens.equity_screen(bars, universe, as_of)
    got = {(r["rule"], r["symbol"], r["ts"]) for r in run.signals.collect()}
    history = eqp.rule_signal_history(eqp.history(bars))
    latest = eqp.latest_rows(bars.join(universe, "symbol").select("symbol", "ts"))
    want = {(r["rule"], r["symbol"], r["ts"]) for r in history.join(latest, ["symbol", "ts"]).collect()}
    assert got == want


def test_backfill_days_equal_single_day_screens(spark, mid_root):
    bars = jobs.clean_equity_bars(spark, mid_root)
    universe = jobs.equity_universe(spark, mid_root)
    d1, d2 = dt.date(2020, 7, 10), dt.date(2020, 7, 20)
    fill = screens.equity_backfill(bars, universe, d1, d2).collect()
    days = sorted({r["as_of"] for r in fill})
    assert days and days[0] >= d1 and days[-1] <= d2
    for day in [days[0], days[len(days) // 2], days[-1]]:
        one = screens.equity_screen(bars, universe, day).signals
        want = {(r["rule"], r["symbol"], r["ts"]) for r in one.collect()}
        assert {(r["rule"], r["symbol"], r["ts"]) for r in fill if r["as_of"] == day} == want


def test_digest_history_holds_the_message_of_each_day(spark, small_root):
    first, last = dt.date(2020, 7, 1), dt.date(2020, 7, 31)
    history = {r.as_of: tuple(r) for r in jobs.alert_digest_history(spark, small_root, first, last).collect()}
    alerted = {r.as_of for r in jobs.screen_backfill(spark, small_root, first, last).select("as_of").distinct().collect()}
    assert set(history) == alerted and alerted
    for day in (min(alerted), max(alerted)):
        assert [tuple(r) for r in jobs.equity_alert_digest(spark, small_root, as_of=day).select("screen", "as_of", "subject", "body").collect()] == [history[day]]


def test_crypto_backfill_matches_capped_screen(spark, mid_root):
    bars = jobs.crypto_bar_table(spark, mid_root).persist()
    universe = jobs.equity_universe(spark, mid_root, "crypto")
    last = screens.latest_date(crypto.index_market(bars))
    days = [last - dt.timedelta(days=k) for k in (0, 40, 200)]
    fill = screens.crypto_backfill(bars, universe, min(days), last, cap=300).collect()
    for day in days:
        one = screens.crypto_screen(bars, universe, day, cap=300).signals
        want = {(r["rule"], r["symbol"], r["ts"]) for r in one.collect()}
        assert {(r["rule"], r["symbol"], r["ts"]) for r in fill if r["as_of"] == day} == want
    bars.unpersist()


def test_rerun_replaces_only_its_own_day(spark, mid_root):
    first = jobs.equity_screen(spark, mid_root, as_of="2024-03-01").collect()
    second = jobs.equity_screen(spark, mid_root, as_of="2024-03-04").collect()
    again = jobs.equity_screen(spark, mid_root, as_of="2024-03-01").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    from candlewick.session import table_path

    stored = spark.read.parquet(table_path(spark, "signals")).where("screen = 'equity'")
    per_day = {r["as_of"]: r["n"] for r in stored.groupBy("as_of").agg(F.count("*").alias("n")).collect()}
    assert per_day.get(dt.date(2024, 3, 1), 0) == len(first)
    assert per_day.get(dt.date(2024, 3, 4), 0) == len(second)


def test_daily_indicators_match_pandas(spark, small_root):
    bars = jobs.clean_equity_bars(spark, small_root)
    got = eqp.daily_indicators(bars).toPandas()
    got["ts"] = to_naive(got["ts"])
    for sym, g in got.groupby("symbol"):
        g = g.sort_values("ts")
        x = g["price"].astype(float).reset_index(drop=True)
        refs = {"sma_50": pm.sma(x, 50), "sma_200": pm.sma(x, 200), "ema_50": pm.ema(x, 50),
                "ema_200": pm.ema(x, 200), "rsi": pm.rsi(x, 14)}
        for col, ref in refs.items():
            a = g[col].astype(float).to_numpy()
            b = ref.to_numpy()
            assert (np.isnan(a) == np.isnan(b)).all(), (sym, col)
            ok = ~np.isnan(b)
            assert np.allclose(a[ok], b[ok], rtol=1e-9, atol=1e-9), (sym, col)


def test_weekly_values_never_look_ahead(spark, small_root):
    bars = jobs.clean_equity_bars(spark, small_root)
    daily = eqp.weekly_as_of_bar(eqp.daily_indicators(bars, sma_spans=(), ema_spans=()))
    got = daily.select("symbol", "ts", "weekly_rsi", "week_k", "week_d").toPandas()
    got["ts"] = to_naive(got["ts"])
    prices = bars.select("symbol", "ts", "adj_close").toPandas()
    prices["ts"] = to_naive(prices["ts"])
    sym = sorted(prices["symbol"].unique())[0]
    s = prices[prices.symbol == sym].sort_values("ts").set_index("ts")["adj_close"]
    ref = pm.weekly_as_of_each_bar(s)
    mine = got[got.symbol == sym].set_index("ts").sort_index()
    for a, b in [("weekly_rsi", "weekly_rsi"), ("week_k", "k"), ("week_d", "d")]:
        x, y = mine[a].astype(float).to_numpy(), ref[b].to_numpy()
        assert (np.isnan(x) == np.isnan(y)).all(), a
        ok = ~np.isnan(y)
        assert np.allclose(x[ok], y[ok], atol=1e-7), a


def test_weekly_table_matches_pandas_resample(spark, small_root):
    bars = jobs.clean_equity_bars(spark, small_root)
    weeks = eqp.weekly_indicators(bars).toPandas()
    raw = bars.toPandas()
    raw["ts"] = to_naive(raw["ts"])
    for sym, g in raw.groupby("symbol"):
        ref = pm.weekly(g.sort_values("ts").set_index("ts"))
        r, k, d = pm.weekly_stoch(ref["adj_close"])
        mine = weeks[weeks.symbol == sym].sort_values("week_end")
        assert len(mine) == len(ref), sym
        for col, want in [("adj_close", ref["adj_close"]), ("volume", ref["volume"]), ("rsi", r), ("k", k), ("d", d)]:
            a, b = mine[col].astype(float).to_numpy(), want.to_numpy()
            assert (np.isnan(a) == np.isnan(b)).all(), (sym, col)
            ok = ~np.isnan(b)
            assert np.allclose(a[ok], b[ok], atol=1e-7), (sym, col)


def test_batch_plans_have_no_python_udf_and_one_series_shuffle(spark, mid_root):
    bars = jobs.clean_equity_bars(spark, mid_root)
    plan = eqp.rule_signal_history(bars)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["equity_screen", "crypto_screen", "daily_weekly_latest"])
def test_jobs_run_on_odd_tables(spark, name):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(jobs, name)(spark, odd)
    assert df.count() >= 0


def test_screen_board_agrees_with_the_screen(spark, mid_root):
    board = jobs.screen_board(spark, mid_root).collect()
    signals = {(r["rule"], r["symbol"]) for r in jobs.equity_screen(spark, mid_root).collect()}
    flagged = {(rule, r["symbol"]) for r in board for rule in rules.EQUITY.rules if r[rules.flag(rule)]}
    assert flagged == signals
    assert len({r["symbol"] for r in board}) == len(board)


def test_hourly_crypto_screen_matches_pandas(spark, mid_root):
    got = {(r["rule"], r["symbol"]) for r in jobs.hourly_crypto_screen(spark, mid_root).collect()}
    coins = {r["symbol"] for r in jobs.equity_universe(spark, mid_root, "crypto").collect()}
    t = jobs.trade_ticks(spark, mid_root).toPandas()
    t = t[(t.exchange == "Kestrelex") & (t.currency == "USD") & (t.price > 0) & t.symbol.isin(coins)]
    t = t.drop_duplicates("tick_id")
    t["hour"] = to_naive(t["ts"]).dt.floor("h")
    t = t.sort_values(["ts", "tick_id"])
    want = set()
    for sym, g in t.groupby("symbol"):
        close = g.groupby("hour")["price"].last().sort_index().iloc[-1000:].reset_index(drop=True)
        if len(close) < 5:
            continue
        e50, e200, r = pm.ema(close, 50), pm.ema(close, 200), pm.rsi(close, 14)
        p = close
        if r.iloc[-1] <= 30:
            want.add(("RSI", sym))
        if e200.iloc[-5] > p.iloc[-5] and e200.iloc[-1] < p.iloc[-1]:
            want.add(("EMA_200", sym))
        if p.iloc[-1] != 0 and 0.97 <= e50.iloc[-1] / p.iloc[-1] <= 1.03:
            want.add(("EMA_50", sym))
        if p.iloc[-1] != 0 and 0.97 <= e200.iloc[-1] / p.iloc[-1] <= 1.03:
            want.add(("EMA_200_vicinity", sym))
    assert got == want
