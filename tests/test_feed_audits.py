"""Fetch plans, stale adjustments and prices at alerts against plain loops over the stored samples and over invented rows."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from helpers import BAR_SCHEMA
from pyspark.sql import functions as F

from candlewick import jobs
from candlewick.plans import audits, crypto
from candlewick.sources import equity, pairs


def response(first, last, good=True):
    """An invented history response with a bar for each day."""
    bars = [{"time": int(dt.datetime(2026, 1, 1, tzinfo=dt.UTC).timestamp()) + 86400 * k, "open": 0, "high": 0, "low": 0, "close": 0, "volumefrom": 0, "volumeto": 0} for k in range(first, last + 1)]
    return json.dumps({"Response": "Success" if good else "Error", "Data": {"Data": bars}})


def test_planned_requests_fill_every_hole(spark):
    def at(day):
        return dt.datetime(2026, 1, 1, 12) + dt.timedelta(days=day)

    rows = [
        ("A", None, at(40), response(20, 40)), ("A", None, at(12), response(3, 12)), ("A", None, at(30), response(15, 18, good=False)),
        ("A", "X", at(40), response(0, 39)), ("B", None, at(39), response(0, 39, good=False)),
    ]
    history = spark.createDataFrame([(k, s, "USD", e, f, 1000, p) for k, (s, e, f, p) in enumerate(rows)], "fetch_id long, symbol string, currency string, exchange string, fetched_at timestamp, requested_limit int, payload string")
    plan = pairs.fetch_plan(history, days=40, limit=7).collect()
    missing = {("A", None): {*range(3), *range(12, 20)}, ("B", None): set(range(40))}
    filled = defaultdict(set)
    for r in sorted(plan, key=lambda r: (r.symbol, r.request_no)):
        first, last = ((day - dt.date(2026, 1, 1)).days for day in (r.first_day, r.last_day))
        new = {day for day in missing[r.symbol, r.exchange] if first <= day <= last}
        assert last - first < 7 and {first, last} <= new and r.n_missing == len(new) and not filled[r.symbol, r.exchange] & new
        filled[r.symbol, r.exchange] |= new
    assert filled == missing
    assert [sum(r.symbol == s for r in plan) for s in "AB"] == [3, 6]
    assert pairs.fetch_plan(history.limit(0)).count() == 0


def test_bars_from_before_an_adjustment_are_stale(spark):
    def row(symbol, day, fetch, close, adjusted):
        return (symbol, dt.datetime(2024, 1, day), close, close, close, close, adjusted, 1.0, dt.datetime(2024, 2, fetch))

    rows = [row("S", day, 1, 10.0, 10.0) for day in range(1, 9)]
    rows += [row("S", 6, 10, 10.0, 5.0), row("S", 3, 11, 10.0, 5.0), row("S", 7, 12, 10.0, 10.0), rows[0]]
    rows += [row("T", day, 1, 10.0, 9.0) for day in range(1, 4)] + [row("T", 2, 5, 10.0, float("nan")), row("T", 2, 6, 10.0, 9.001)]
    raw = spark.createDataFrame(rows, BAR_SCHEMA)
    found = audits.stale_adjustments(raw, equity.clean_bars(raw)).collect()
    assert [tuple(r) for r in found] == [("S", 8, 4, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5))]
    assert audits.stale_adjustments(raw, equity.clean_bars(raw), 1.0).count() == 0


def test_prices_are_those_known_when_each_alert_went_out(spark, small_root):
    got = jobs.alert_trade_prices(spark, small_root).collect()
    trades = [r for r in jobs.trade_ticks(spark, small_root).where("price > 0 and currency = 'USD'").collect()]
    by_coin = defaultdict(list)
    for r in trades:
        by_coin[r.symbol].append(r)
    alerts = {(r.exchange, r.symbol, r.ts, r.rule) for r in got}
    assert len(got) == len({(*tuple(r)[:5],) for r in got}) and all((*key, key[0]) in {tuple(r)[:5] for r in got} for key in alerts)
    for r in got[:: max(1, len(got) // 60)]:
        sent = r.ts + dt.timedelta(minutes=70)
        known = [t for t in by_coin[r.symbol] if t.exchange == r.venue and max(t.ts, t.received_at) <= sent]
        last = max(known, key=lambda t: (t.ts, t.tick_id))
        assert (r.price, r.traded_at, r.age_seconds) == (last.price, last.ts, pytest.approx((sent - last.ts).total_seconds()))
        hour = [t for t in by_coin[r.symbol] if t.exchange == r.exchange and r.ts <= t.ts < r.ts + dt.timedelta(hours=1) and t.received_at <= sent]
        assert r.change == pytest.approx(last.price / max(hour, key=lambda t: (t.ts, t.tick_id)).price - 1)
    timely = jobs.trade_ticks(spark, small_root).where(F.col("received_at") <= F.date_trunc("hour", "ts") + F.expr("INTERVAL 70 MINUTES"))
    hours = timely.where("price > 0 and currency = 'USD'").join(jobs.equity_universe(spark, small_root, "crypto"), "symbol", "left_semi").groupBy("exchange", "symbol", F.date_trunc("hour", "ts").alias("ts")).agg(F.max_by("price", F.struct("ts", "tick_id")).alias("close"))
    flagged = crypto.flagged_bars(hours, ["exchange", "symbol"])
    assert flagged.where("hit_rsi").count() == sum(rule == "RSI" for *_, rule in alerts)
