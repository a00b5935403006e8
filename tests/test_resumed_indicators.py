"""Indicators that continue from a stored state equal those computed from the first bar; all bars are made up for the tests."""

import datetime as dt
import random

import pytest
from helpers import BAR_SCHEMA, trading_days
from pyspark.sql import functions as F

from candlewick import jobs
from candlewick.operators.resume import INDICATORS, in_slices
from candlewick.plans import equity as eqp
from candlewick.plans import repair
from candlewick.sources import equity
from candlewick.sources.store import BarStore


def close(got, want, names):
    """The same rows with the same values, up to rounding."""
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert [got[key][n] is None for n in names] == [row[n] is None for n in names], key
        assert all(got[key][n] == pytest.approx(row[n], rel=1e-9, abs=1e-9) for n in names if row[n] is not None), key


def test_slices_of_long_series_equal_one_pass(spark):
    rng, rows = random.Random(4), []
    for market, n in (("busy", 1500), ("short", 30), ("flat", 700)):
        price, at = 100.0, dt.datetime(2026, 12, 1)
        for k in range(n):
            price = price if market == "flat" or 500 < k < 1100 else max(1.0, price + rng.choice([-1, 0, 1]))
            at += dt.timedelta(minutes=rng.choice([1, 1, 2, 700 if k % 100 == 0 else 1]))
            rows.append((market, at, price))
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, price double").repartition(5)
    want = {(r.symbol, r.ts): r for r in eqp.daily_indicators(bars, price="price").collect()}
    got = {(r.symbol, r.ts): r for r in in_slices(bars, ["symbol"], "ts", 220).collect()}
    close(got, want, INDICATORS)
    assert all(r[f"ema_{n}"] == 100.0 and r.rsi is None for (symbol, _), r in got.items() if symbol == "flat" for n in eqp.SPANS)
    with pytest.raises(ValueError, match="slice"):
        in_slices(bars, ["symbol"], "ts", 100)


def versions(rng, symbol, days, fetched_after):
    price, rows = 30.0, []
    for n, day in enumerate(days):
        price = max(1.0, price * (1 + rng.gauss(0, 0.02)))
        value = None if n in (0, 7, 90) else price
        ts = dt.datetime(day.year, day.month, day.day)
        rows.append((symbol, ts, value, value, value, value, value, 1.0, ts + fetched_after))
    return rows


def test_repaired_table_equals_a_rebuild(spark, tmp_path):
    rng, days = random.Random(6), trading_days(420, dt.date(2020, 1, 6))
    rows = [row for symbol in ("AA", "BB", "CC", "DD") for row in versions(rng, symbol, days[:400], dt.timedelta(hours=20))]
    old = spark.createDataFrame(rows, BAR_SCHEMA)
    later = dt.datetime(2022, 1, 1)
    new = versions(rng, "AA", days[400:], dt.timedelta(hours=20)) + versions(rng, "NEW", days[-30:], dt.timedelta(hours=20))
    restated = [rows[400 + 250], rows[800 + 3], rows[800 + 399], rows[1200 + 10]]
    new.append((*restated[0][:6], 77.0, 1.0, later))  # another price
    new.append((*restated[1][:2], *[-1.0] * 5, 1.0, later))  # rejected from now on
    new.append((*restated[2][:6], None, 1.0, later))  # the price is gone
    new.append((*restated[3][:7], 5.0, later))  # only the volume changed
    batch = spark.createDataFrame(new, BAR_SCHEMA)

    store, table = BarStore(spark, f"{tmp_path}/bars"), repair.IndicatorStore(spark, f"{tmp_path}/indicators")
    store.replace_bars(*equity.split_current(old))
    table.build(store.bars())
    before = {(r.symbol, r.ts): r for r in table.rows().collect()}
    changes = repair.merge_changes(store, batch)
    table.repair(changes, store.bars())
    got = {(r.symbol, r.ts): r for r in repair.with_status(table.rows(), changes).collect()}
    rebuilt = eqp.daily_indicators(equity.clean_bars(old.unionByName(batch)))
    close(got, {(r.symbol, r.ts): r for r in rebuilt.collect()}, ["price", *INDICATORS])
    first = {"AA": days[400], "BB": restated[0][1].date(), "CC": restated[1][1].date(), "NEW": days[-30]}
    for (symbol, ts), row in got.items():
        want = "added" if (symbol, ts) not in before else "repaired" if symbol in first and ts.date() >= first[symbol] else "kept"
        assert row.status == want, (symbol, ts)

    again = repair.merge_changes(store, batch)
    assert again.count() == 0
    state = sorted(map(str, table.rows().collect()))
    table.repair(again, store.bars())
    table.repair(changes, store.bars())
    close({(r.symbol, r.ts): r for r in table.rows().collect()}, got, INDICATORS)
    assert len(state) == len(got)


def test_statuses_depend_on_the_cutoff_but_values_do_not(spark, small_root):
    early, late = (jobs.indicator_repair(spark, small_root, cutoff).cache() for cutoff in ("2024-03-01 00:00:00", None))
    want = {(r.symbol, r.ts): r for r in jobs.daily_indicators(spark, small_root).collect()}
    for found in (early, late):
        close({(r.symbol, r.ts): r for r in found.collect()}, want, ["price", *INDICATORS])
    assert early.where("status = 'kept'").count() < late.where("status = 'kept'").count() < late.count()
    mixed = late.groupBy("symbol").agg(F.max(F.when(F.col("status") == "kept", F.col("ts"))).alias("kept"), F.min(F.when(F.col("status") != "kept", F.col("ts"))).alias("other"))
    assert mixed.where("kept > other").count() == 0
