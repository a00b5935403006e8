"""Audits and back-tests of alerts against day-by-day replays and plain loops; small bar tables are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from helpers import BAR_SCHEMA, trading_days
from pyspark.sql import functions as F

from candlewick import jobs
from candlewick.operators import rules
from candlewick.plans import equity as eqp
from candlewick.plans import research
from candlewick.sources import equity


@pytest.fixture(scope="module")
def revised(spark):
    """Two hundred days of four symbols, loaded late at first, with late, restated, rejected and repeated bars."""
    rng = random.Random(11)
    rows, days = [], trading_days(200, dt.date(2021, 3, 1))
    for symbol in ("AA", "BB", "CC", "XX"):
        price = 50.0
        for n, day in enumerate(days[: 120 if symbol == "CC" else 200]):
            if rng.random() < 0.03:
                continue
            price = max(1.0, price * (1 + rng.gauss(0, 0.03)))
            ts = dt.datetime(day.year, day.month, day.day)
            fetched = dt.datetime(2021, 4, 12, 3) if n < 30 else ts + dt.timedelta(hours=rng.choice([20, 22, 30, 31, 80]))
            versions = [(price, fetched)]
            if rng.random() < 0.05:
                versions.append((price * rng.choice([0.8, 1.0, -1.0, float("nan")]), fetched + dt.timedelta(days=rng.randint(0, 40), hours=1)))
                if rng.random() < 0.5:
                    versions.append((price, versions[-1][1] + dt.timedelta(days=3)))
            rows += [(symbol, ts, p, p, p, p, p, 1.0, at) for p, at in versions]
    return spark.createDataFrame([*rows, rows[5], rows[40]], BAR_SCHEMA).repartition(4).cache()


def universe_of(spark, *symbols):
    return spark.createDataFrame([(s, k) for k, s in enumerate(symbols)], "symbol string, position long")


def test_sweep_counts_what_each_threshold_matches(spark, revised):
    bars = equity.clean_bars(revised)
    got = {(r.rule, r.threshold): r for r in research.threshold_sweep(bars, {"RSI": (35, 30, 100, 35), "EMA_50": (0.02, 0.05), "weekly_stochRSI": (20, 5), "none": ()}).collect()}
    assert len(got) == 7
    forward = {(r.symbol, r.ts, r.rule): r for r in research.signal_forward_returns(bars).collect()}
    for rule, usual in (("RSI", 30.0), ("EMA_50", 0.02), ("weekly_stochRSI", 20.0)):
        own = [r for key, r in forward.items() if key[2] == rule]
        row = got[rule, usual]
        assert (row.n_signals, row.n_symbols) == (len(own), len({r.symbol for r in own}))
        later = [r.fwd_20 for r in own if r.fwd_20 is not None]
        assert row.mean_fwd_20 == (pytest.approx(sum(later) / len(later)) if later else None)
        assert row.share_up == (pytest.approx(sum(x > 0 for x in later) / len(later)) if later else None)
    rsi = [r for r in eqp.flagged_bars(bars).collect() if r.rsi is not None and r.bar_no >= 5]
    assert got["RSI", 100.0].n_signals == len(rsi) and got["RSI", 35.0].n_signals == sum(r.rsi <= 35 for r in rsi)
    with pytest.raises(ValueError, match="no threshold"):
        research.threshold_sweep(bars, {"EMA_200": (1,)})


def replayed_portfolio(hits, prices, days):
    """{(rule, day): (n_buys, invested, value)} by pairing every purchase with every day."""
    out = {}
    for rule in rules.EQUITY.rules:
        bought = [(s, d, prices[s][d]) for s, d, r in hits if r == rule and (prices[s].get(d) or 0) > 0]
        for day in days:
            mine = [x for x in bought if x[1] <= day]
            if mine:
                worth = sum([p for d, p in sorted(prices[s].items()) if d <= day and (p or 0) > 0][-1] / paid for s, _, paid in mine)
                out[rule, day] = (sum(x[1] == day for x in mine), len(mine), worth)
    return out


def test_portfolio_equals_a_replay_of_every_purchase(spark, revised):
    bars, universe = equity.clean_bars(revised), universe_of(spark, "AA", "CC")
    prices = defaultdict(dict)
    for r in bars.collect():
        prices[r.symbol][r.ts.date()] = r.adj_close
    hits = [(r.symbol, r.ts.date(), r.rule) for r in eqp.rule_signal_history(bars).collect() if r.symbol in ("AA", "CC")]
    want = replayed_portfolio(hits, prices, sorted({d for own in prices.values() for d in own}))
    got = {(r.rule, r.day): (r.n_buys, r.invested, r.value) for r in research.alert_portfolio(bars, universe).collect()}
    assert got.keys() == want.keys()
    assert all(got[key][:2] == want[key][:2] and got[key][2] == pytest.approx(want[key][2], rel=1e-9) for key in want)
    for rule in {rule for rule, _ in got}:
        first = got[min(key for key in got if key[0] == rule)]
        assert first[2] == pytest.approx(first[1])


def test_edge_is_measured_against_the_watchlist_of_the_same_day(spark, revised):
    bars, universe = equity.clean_bars(revised), universe_of(spark, "AA", "BB", "CC")
    series = defaultdict(list)
    for r in bars.where("symbol <> 'XX'").orderBy("ts").collect():
        series[r.symbol].append((r.ts, r.adj_close))
    after = {(s, ts): own[k + 5][1] / price - 1 for s, own in series.items() for k, (ts, price) in enumerate(own[:-5]) if (price or 0) > 0 and own[k + 5][1] is not None}
    market = {ts: [x for (_, t), x in after.items() if t == ts] for _, ts in after}
    got = {(r.rule, r.horizon): r for r in research.alert_edge(bars, universe, (5, 500)).collect()}
    assert len(got) == 10 and all(r.n_alerts == 0 and r.mean_excess is None for (_, h), r in got.items() if h == 500)
    hits = eqp.rule_signal_history(bars).collect()
    for rule in rules.EQUITY.rules:
        own = [(after[r.symbol, r.ts], sum(market[r.ts]) / len(market[r.ts])) for r in hits if r.rule == rule and (r.symbol, r.ts) in after]
        row = got[rule, 5]
        assert row.n_alerts == len(own)
        if own:
            assert row.mean_return == pytest.approx(sum(a for a, _ in own) / len(own))
            assert row.mean_excess == pytest.approx(sum(a - m for a, m in own) / len(own), abs=1e-12)
            assert row.share_ahead == pytest.approx(sum(a - m > 1e-9 for a, m in own) / len(own))


def test_second_backfill_withdraws_alerts_of_restated_bars(spark, revised, tmp_path):
    """After all prices were restated to one constant, no alert of the first replay may stay stored."""
    spark.createDataFrame([(1, "equity", 1, "AA"), (2, "equity", 2, "BB")], "line_id long, list_name string, line_no long, line string").write.parquet(f"{tmp_path}/watchlist_lines.parquet")
    spark.conf.set("candlewick.tables.dir", f"{tmp_path}/tables")
    try:
        revised.write.parquet(f"{tmp_path}/equity_bars.parquet")
        before = {r.as_of for r in jobs.screen_backfill(spark, str(tmp_path), "2021-07-01", "2021-07-30").collect()}
        outside = jobs.screen_backfill(spark, str(tmp_path), "2021-08-02", "2021-08-06").count()
        flat = revised.where("symbol in ('AA', 'BB')").withColumns({"adj_close": F.lit(-1.0), "fetched_at": F.lit("2030-01-01").cast("timestamp")})
        flat.write.mode("append").parquet(f"{tmp_path}/equity_bars.parquet")
        assert before and jobs.screen_backfill(spark, str(tmp_path), "2021-07-01", "2021-07-30").count() == 0
        stored = spark.read.parquet(f"{tmp_path}/tables/signals_backfill")
        assert stored.where("as_of <= '2021-07-30'").count() == 0 and stored.where("as_of > '2021-07-30'").count() == outside > 0
    finally:
        spark.conf.unset("candlewick.tables.dir")


def test_screens_of_an_empty_bar_table_are_empty(spark, small_root, tmp_path):
    for table in ("watchlist_lines", "equity_bars", "pair_history"):
        rows = spark.read.parquet(f"{small_root}/{table}.parquet")
        (rows if table == "watchlist_lines" else rows.limit(0)).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (
        jobs.equity_screen, jobs.crypto_screen, jobs.equity_alert_digest, jobs.crypto_alert_digest, jobs.equity_rejected_symbols,
        jobs.crypto_rejected_pairs, jobs.screen_board, jobs.screen_backfill, jobs.crypto_screen_backfill, jobs.alert_digest_history,
        jobs.alert_audit, jobs.alert_portfolio, jobs.daily_weekly_latest, jobs.stale_symbols, jobs.crypto_exchange_screen,
    ):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
    assert {r.n_signals for r in jobs.rule_threshold_sweep(spark, str(tmp_path)).collect()} == {0}
