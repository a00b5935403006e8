"""Reports on bars, signals and indicators against results worked out by hand; all rows are made up for the tests."""

import datetime as dt
import random

import pytest
from helpers import BAR_SCHEMA, bars_frame

from candlewick.plans import audits, research
from candlewick.sources import equity


def day(n, hours=0):
    return dt.datetime(2024, 1, n, hours)


def bar(symbol, ts, price, fetched, high=1000.0, close=None):
    return (symbol, ts, 1.0, high, 1.0, close or price, price, 5.0, fetched)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        bar("A", day(2), 100.0, day(2, 20)), bar("A", day(2), 100.0, day(2, 20)),  # delivered twice
        bar("A", day(3), 110.0, day(3, 20)), bar("A", day(3), 55.0, day(6, 1), close=110.0),  # adjusted for a split
        bar("A", day(5), float("nan"), day(5, 20), close=56.0),
        bar("B", day(2), 10.0, day(2, 20)), bar("B", day(3), 11.0, day(3, 20), high=0.5), bar("B", day(4), 20.0, day(8)),
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_quality_counts(raw):
    rows = {r.symbol: r for r in audits.bar_quality_report(raw).collect()}
    names = ["n_rows", "n_days", "n_repeats", "n_restated", "n_missing_price", "n_quarantined", "n_late", "first_ts", "last_ts"]
    assert [rows["A"][name] for name in names] == [5, 3, 1, 1, 1, 0, 1, day(2), day(5)]
    assert [rows["B"][name] for name in names] == [3, 3, 0, 0, 0, 1, 1, day(2), day(4)]


def test_restated_bars_show_first_and_latest_values(raw):
    (r,) = audits.restated_bars(raw).collect()
    assert (r.symbol, r.ts, r.n_versions, r.first_fetched_at, r.last_fetched_at) == ("A", day(3), 2, day(3, 20), day(6, 1))
    assert (r.first_close, r.last_close, r.first_adj_close, r.last_adj_close, r.adj_change) == (110, 110, 110, 55, -0.5)


def test_only_days_between_first_and_last_bar_are_missing(raw):
    assert [tuple(r) for r in audits.missing_bar_days(raw).collect()] == [("A", dt.date(2024, 1, 4))]


def test_stale_symbols_are_older_than_the_limit(spark, raw):
    universe = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "symbol string, position int")
    stale = audits.stale_symbols(equity.clean_bars(raw), universe, dt.date(2024, 1, 12), 7).collect()
    assert [(r.symbol, r.last_ts, r.age_days) for r in stale] == [("B", day(4), 8)]


def test_breadth_counts_only_priced_symbols_in_its_share(spark):
    rows = [("A", day(2), 10.0, 9.0, 25.0), ("B", day(2), 10.0, 10.0, 30.0), ("C", day(2), None, 5.0, None), ("C", day(3), None, 5.0, 31.0)]
    found = research.market_breadth(spark.createDataFrame(rows, "symbol string, ts timestamp, price double, ema_200 double, rsi double")).orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [(3, 2, 1, 2, 0.5), (1, 0, 0, 0, None)]


def test_a_symbol_counts_once_per_rule_and_day(spark):
    rows = [("crypto", "BTC", day(2), "RSI"), ("crypto", "BTC", day(2, 5), "RSI"), ("crypto", "ETH", day(2), "RSI"), ("equity", "BTC", day(2), "RSI"), ("crypto", "BTC", day(3), "EMA_50")]
    found = research.rule_hit_counts(spark.createDataFrame(rows, "screen string, symbol string, ts timestamp, rule string")).collect()
    assert sorted(map(tuple, found)) == [("crypto", "EMA_50", day(3).date(), 1), ("crypto", "RSI", day(2).date(), 2), ("equity", "RSI", day(2).date(), 1)]


def test_later_returns_count_bars(spark):
    prices = [100 + 0.1 * k if k != 12 else None for k in range(30)]
    found = research.signal_forward_returns(bars_frame(spark, prices)).where("rule = 'EMA_50'").orderBy("ts").collect()
    at = {r.ts: k for k, r in enumerate(bars_frame(spark, prices).orderBy("ts").collect())}
    assert {at[r.ts] for r in found} == {k for k in range(4, 30) if k != 12}
    for r in found:
        for h in (5, 20):
            k = at[r.ts]
            want = prices[k + h] / prices[k] - 1 if k + h < 30 and prices[k + h] else None
            assert r[f"fwd_{h}"] == (want if want is None else pytest.approx(want, abs=1e-12))


def near(value, ordered, p):
    """Whether ``value`` is one of the values and stands within 1% of the ranks of where the percentile lies."""
    ranks = [k + 1 for k, x in enumerate(ordered) if x == value]
    return any(abs(rank - p * len(ordered)) <= max(1, 0.01 * len(ordered)) for rank in ranks)


def test_return_percentiles_are_returns_of_the_symbol(spark):
    rng = random.Random(3)
    prices = [rng.uniform(50, 150) for _ in range(900)]
    prices[100], prices[500] = None, 0.0
    (r,) = research.daily_return_quantiles(bars_frame(spark, prices)).collect()
    returns = sorted(b / a - 1 for a, b in zip(prices, prices[1:], strict=False) if a and b is not None)
    assert r.n_returns == len(returns) == 896
    for name, p in {"q01": 0.01, "q05": 0.05, "q50": 0.5, "q95": 0.95, "q99": 0.99}.items():
        assert near(r[name], returns, p)


def test_rsi_percentiles_leave_out_symbols_without_one(spark):
    values = random.Random(5).sample(range(10000), 700)
    rows = [(str(k), day(2), x / 100) for k, x in enumerate(values)] + [("none", day(2), None), ("none", day(3), None)]
    (r,) = research.universe_rsi_quantiles(spark.createDataFrame(rows, "symbol string, ts timestamp, rsi double")).collect()
    assert (r.day, r.n_symbols) == (day(2).date(), 700)
    for p in (10, 25, 50, 75, 90):
        assert near(r[f"rsi_p{p}"], sorted(x / 100 for x in values), p / 100)
