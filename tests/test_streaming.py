"""Streams equal their batch jobs across micro-batch splits and a restart."""

import datetime as dt
import os
import random
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from candlewick import jobs, schemas
from candlewick.operators import rules
from candlewick.plans import equity as eqp
from candlewick.plans import quoted
from candlewick.sources import pairs
from candlewick.sources.store import CryptoBarStore
from candlewick.streaming import hourly, loaders, screen
from candlewick.streaming.series import Series


def feed_files(df: pd.DataFrame, order: str, parts: int, folder: str, first: int, last: int) -> None:
    """Write rows ``first..last-1`` of ``parts`` ordered slices as Parquet files."""
    df = df.sort_values(order, kind="stable").reset_index(drop=True)
    for col in ("ts", "fetched_at", "received_at"):
        if col in df.columns:
            df[col] = pd.to_datetime(df[col], utc=True)
    size = -(-len(df) // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        part = df.iloc[i * size:(i + 1) * size]
        part.to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False, coerce_timestamps="us")


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((v is None, v) for v in t))


def test_equity_stream_ingest_equals_batch_after_restart(spark, small_root):
    raw = pd.read_parquet(os.path.join(small_root, "equity_bars.parquet"))
    work = fresh()
    src = os.path.join(work, "in")
    feed_files(raw, "fetched_at", 4, src, 0, 2)
    loaders.stream_equity_bars(spark, src, f"{work}/bars", f"{work}/ckpt", files_per_batch=1)
    feed_files(raw, "fetched_at", 4, src, 2, 4)
    store = loaders.stream_equity_bars(spark, src, f"{work}/bars", f"{work}/ckpt", files_per_batch=1)
    want = jobs.clean_equity_bars(spark, small_root)
    assert rows(store.bars()) == rows(want, store.bars().columns)
    bad = jobs.equity_bars_quarantine(spark, small_root)
    assert rows(store.quarantine()) == rows(bad, store.quarantine().columns)


def test_merge_job_equals_ingest_for_a_cutoff(spark, small_root):
    for cutoff in ["2019-01-01 00:00:00", "2026-06-01 00:00:00"]:
        merged = jobs.equity_bars_merge(spark, small_root, cutoff=cutoff)
        assert rows(merged) == rows(jobs.clean_equity_bars(spark, small_root), merged.columns)


def test_pair_history_stream_equals_batch(spark, small_root):
    hist = pd.read_parquet(os.path.join(small_root, "pair_history.parquet"))
    work = fresh()
    src = os.path.join(work, "in")
    feed_files(hist, "fetched_at", 3, src, 0, 1)
    loaders.stream_pair_history(spark, src, f"{work}/bars", f"{work}/bad", f"{work}/ckpt", files_per_batch=1)
    feed_files(hist, "fetched_at", 3, src, 1, 3)
    store = loaders.stream_pair_history(spark, src, f"{work}/bars", f"{work}/bad", f"{work}/ckpt", files_per_batch=1)
    got = store.rows().drop("fetched_at")
    want = pairs.crypto_bars(jobs.pair_history(spark, small_root))
    assert rows(got) == rows(want, got.columns)
    bad = spark.read.parquet(f"{work}/bad").drop("batch_id")
    assert rows(bad) == rows(pairs.payload_quarantine(jobs.pair_history(spark, small_root)), bad.columns)
    assert isinstance(store, CryptoBarStore)


def firm(signals, bars):
    """Signals without those of weeks whose K / D lies on an end of its band, where the last digit decides."""
    edge = F.least(*(F.abs(F.try_divide("week_k", "week_d") - end) for end in (0.8, 1.2)))
    ties = {(r.symbol, r.ts) for r in eqp.flagged_bars(bars).where(edge < 1e-9).collect()}
    found = sorted((r.rule, r.symbol, r.ts) for r in signals.collect())
    assert len(found) == len(set(found))
    return [x for x in found if x[0] != "weekly_stochRSI" or x[1:] not in ties]


def test_incremental_screen_law_without_late_or_restated_bars(spark, small_root):
    bars = jobs.clean_equity_bars(spark, small_root)
    universe = jobs.equity_universe(spark, small_root)
    tidy = bars.withColumn("fetched_at", F.col("ts") + F.expr("INTERVAL 20 hours")).toPandas()
    work = fresh()
    src = os.path.join(work, "in")
    feed_files(tidy, "fetched_at", 5, src, 0, 2)
    screen.stream_incremental_screen(spark, src, universe, f"{work}/signals", f"{work}/ckpt", 1)
    feed_files(tidy, "fetched_at", 5, src, 2, 5)
    screen.stream_incremental_screen(spark, src, universe, f"{work}/signals", f"{work}/ckpt", 1)
    got = screen.read_signals(spark, f"{work}/signals")
    assert firm(got, bars) == firm(eqp.rule_signal_history(bars.join(universe, "symbol", "left_semi")), bars)


def test_incremental_screen_ignores_restatements_and_late_bars(spark, small_root):
    raw = jobs.raw_equity_bars(spark, small_root)
    universe = jobs.equity_universe(spark, small_root)
    whole = raw.toPandas()
    work_a, work_b = fresh(), fresh()
    feed_files(whole, "fetched_at", 1, f"{work_a}/in", 0, 1)
    screen.stream_incremental_screen(spark, f"{work_a}/in", universe, f"{work_a}/signals", f"{work_a}/ckpt")
    feed_files(whole, "fetched_at", 7, f"{work_b}/in", 0, 7)
    screen.stream_incremental_screen(spark, f"{work_b}/in", universe, f"{work_b}/signals", f"{work_b}/ckpt", 2)
    one = screen.read_signals(spark, f"{work_a}/signals")
    many = screen.read_signals(spark, f"{work_b}/signals")
    assert rows(one) == rows(many)
    accepted = accepted_bars(spark, whole, universe)
    assert firm(one, accepted) == firm(eqp.rule_signal_history(accepted), accepted)


def accepted_bars(spark, raw, universe):
    """The bars that a screen which never looks back accepts, picked by a plain loop."""
    listed = {r["symbol"] for r in universe.collect()}
    seen, last, kept = set(), {}, []
    for r in raw.sort_values(["fetched_at", "ts"]).itertuples(index=False):
        prices = [x for x in (r.open, r.high, r.low, r.close, r.adj_close) if x == x and x is not None]
        valid = all(x >= 0 for x in prices) and not r.high < r.low
        if r.symbol in listed and (r.symbol, r.ts) not in seen and valid and (r.symbol not in last or r.ts > last[r.symbol]):
            last[r.symbol] = r.ts
            kept.append((r.symbol, r.ts.to_pydatetime(), r.adj_close if r.adj_close == r.adj_close else None))
        seen.add((r.symbol, r.ts))
    return spark.createDataFrame(kept, "symbol string, ts timestamp, adj_close double")


def test_running_indicators_follow_gaps_flat_runs_and_missing_weeks(spark):
    rng = random.Random(13)
    days = [dt.date(2020, 1, 6) + dt.timedelta(days=k) for k in range(900) if k % 7 < 5 and not 300 < k < 330 and rng.random() < 0.97]
    price, made = 20.0, []
    for n, day in enumerate(days):
        price = price if 150 < n < 260 else max(0.5, price * (1 + rng.gauss(0, 0.02)))
        made.append(("A", dt.datetime(day.year, day.month, day.day), None if n in (0, 40, 41, 400) else 0.0 if n == 500 else price))
    bars = spark.createDataFrame(made, "symbol string, ts timestamp, adj_close double")
    state, got = None, set()
    for _, ts, value in made:
        series = Series(rules.EQUITY, state)
        week = (ts.date() - dt.date(1969, 12, 29)).days // 7
        got |= {(rule, ts) for rule in series.push(value, week)}
        state = series.dump()
    want = {(r.rule, r.ts) for r in eqp.rule_signal_history(bars, rules.EQUITY).collect()}
    assert got == want and {rule for rule, _ in want} == set(rules.EQUITY.rules)
    assert len(state) < 4000


def test_hourly_alerts_equal_batch_across_splits_and_a_restart(spark, small_root):
    feed = pd.read_parquet(os.path.join(small_root, "trade_ticks.parquet"))
    universe = jobs.equity_universe(spark, small_root, "crypto")
    want = quoted.hourly_alerts(jobs.trade_ticks(spark, small_root), universe)
    work = fresh()
    src, clock = f"{work}/in", f"{work}/clock"
    hourly.pass_time(spark, clock, dt.datetime(1970, 1, 1))

    def run():
        hourly.stream_hourly_alerts(spark, src, clock, universe, f"{work}/alerts", f"{work}/ckpt", files_per_batch=2)
        return hourly.sent_alerts(spark, f"{work}/alerts")

    feed_files(feed, "received_at", 6, src, 0, 3)
    early = rows(run(), want.columns)
    feed_files(feed, "received_at", 6, src, 3, 6)
    run()
    hourly.pass_time(spark, clock, dt.datetime(2100, 1, 1))
    got = rows(run(), want.columns)
    assert early and set(early) < set(got)
    assert got == rows(want)
    assert rows(jobs.live_crypto_alerts(spark, small_root), want.columns) == got


def test_an_hour_is_tested_when_late_trades_no_longer_count(spark):
    """Of five hours the last one alerts on its last timely trade, but only once the clock has passed its deadline."""
    start = dt.datetime(2024, 1, 1)
    trades = [(k, "AAA", "USD", "X", start + dt.timedelta(hours=k), 100.0, 1.0, "buy", start + dt.timedelta(hours=k, seconds=1)) for k in range(5)]
    trades.append((5, "AAA", "USD", "X", start + dt.timedelta(hours=4, minutes=59), 101.0, 1.0, "buy", start + dt.timedelta(hours=5, minutes=10)))
    trades.append((6, "AAA", "USD", "X", start + dt.timedelta(hours=4, minutes=59, seconds=30), 500.0, 1.0, "buy", start + dt.timedelta(hours=5, minutes=10, seconds=1)))
    trades.append((7, "AAA", "USD", "X", start + dt.timedelta(hours=4), 0.0, 1.0, "buy", start + dt.timedelta(hours=5, minutes=10, seconds=1)))
    work = fresh()
    spark.createDataFrame(trades, schemas.TRADE_TICKS).coalesce(1).write.parquet(f"{work}/in")
    universe = spark.createDataFrame([("AAA",)], "symbol string")
    found = []
    for now in (start, start + dt.timedelta(hours=5, minutes=10), start + dt.timedelta(hours=5, minutes=12)):
        hourly.pass_time(spark, f"{work}/clock", now)
        hourly.stream_hourly_alerts(spark, f"{work}/in", f"{work}/clock", universe, f"{work}/alerts", f"{work}/ckpt")
        found.append({(r.ts, r.rule, r.sent_at, r.price) for r in hourly.sent_alerts(spark, f"{work}/alerts").collect()})
    due = (start + dt.timedelta(hours=4), start + dt.timedelta(hours=5, minutes=10))
    assert found == [set(), set(), {(due[0], rule, due[1], 101.0) for rule in ("EMA_50", "EMA_200_vicinity")}]
