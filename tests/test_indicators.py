"""Indicator edge cases and agreement with pandas' own rolling and ewm."""

import numpy as np
import pandas as pd
import pandas_model as pm
from helpers import series, values

from candlewick.operators import indicators as ind

K = ["symbol"]


def test_sma_needs_a_full_frame(spark):
    out = ind.sma(series(spark, [1, 2, None, 4, 5, 6]), K, "t", "x", 2)
    assert values(out, "sma") == [None, 1.5, None, None, 4.5, 5.5]


def test_ema_recursive_seeded_with_first_value(spark):
    out = ind.ema(series(spark, [10, 11, 13, 12, 12, 15]), K, "t", "x", 3)
    assert values(out, "ema") == [10, 10.5, 11.75, 11.875, 11.9375, 13.46875]


def test_ema_leading_and_inner_gaps(spark):
    assert values(ind.ema(series(spark, [None, 10, 20]), K, "t", "x", 9), "ema") == [None, 10, 12]
    inner = ind.ema(series(spark, [10, None, 20, 30]), K, "t", "x", 9)
    assert values(inner, "ema") == [10, 10, 12.380952, 15.904762]


def test_ema_of_constant_is_exact(spark):
    out = ind.ema(series(spark, [101.37] * 300), K, "t", "x", 200)
    assert {r["ema"] for r in out.collect()} == {101.37}


def test_ema_span_one_is_the_input(spark):
    out = ind.ema(series(spark, [3, None, 5, 7]), K, "t", "x", 1)
    assert values(out, "ema") == [3, 3, 5, 7]


def test_rsi_decayed_sum_form(spark):
    out = ind.rsi(series(spark, [10, 11, 13, 12, 12, 15]), K, "t", "x", 3)
    assert values(out, "rsi") == [None, None, None, 64.0, 64.0, 89.504373]


def test_rsi_extremes(spark):
    up = ind.rsi(series(spark, list(range(1, 16))), K, "t", "x", 14)
    down = ind.rsi(series(spark, list(range(15, 0, -1))), K, "t", "x", 14)
    flat = ind.rsi(series(spark, [5] * 15), K, "t", "x", 14)
    assert values(up, "rsi")[-1] == 100.0 and values(up, "rsi")[-2] is None
    assert values(down, "rsi")[-1] == 0.0
    assert values(flat, "rsi")[-1] is None


def test_rsi_missing_price_removes_two_changes(spark):
    prices = [10, 11, 12, None, 13, 12, 14, 15]
    out = values(ind.rsi(series(spark, prices), K, "t", "x", 2), "rsi")
    ref = pm.rsi(pd.Series(prices, dtype=float), 2)
    assert out[3] is None and out[4] is None
    assert np.allclose([np.nan if v is None else v for v in out], ref.to_numpy(), equal_nan=True)


def test_ewm_mean_matches_pandas_with_gaps(spark):
    prices = [10, None, 12, 11, None, None, 15, 14, 13, 16, 18, None, 17]
    out = values(ind.ewm_mean(series(spark, prices), K, "t", "x", 3), "ewm", digits=9)
    ref = pd.Series(prices, dtype=float).ewm(com=2, min_periods=3).mean()
    assert np.allclose([np.nan if v is None else v for v in out], ref.to_numpy(), equal_nan=True)


def test_rolling_min_max_and_flat_stochastic(spark):
    mm = ind.rolling_min_max(series(spark, [3, 1, 2, None, 5, 4]), K, "t", "x", 2)
    assert values(mm, "low_n") == [None, 1, 1, None, None, 4]
    flat = ind.stochastic(series(spark, [7.0] * 30), K, "t", "x", 14, 3, 3)
    assert all(r["k"] is None and r["d"] is None for r in flat.collect())


def test_long_series_with_gaps_matches_pandas(spark):
    rng = np.random.default_rng(7)
    n = 30_000
    x = np.abs(100 + np.cumsum(rng.normal(0, 1, n))) + 1
    x[rng.random(n) < 0.08] = np.nan
    s = pd.Series(x)
    df = series(spark, [None if np.isnan(v) else v for v in x])
    out = ind.ema_many(df, K, "t", "x", {"e200": 200, "e14": 14})
    out = ind.rsi(out, K, "t", "x", 14).orderBy("t").toPandas()
    for col, ref in [("e200", pm.ema(s, 200)), ("e14", pm.ema(s, 14)), ("rsi", pm.rsi(s, 14))]:
        got = out[col].astype(float).to_numpy()
        want = ref.to_numpy()
        assert (np.isnan(got) == np.isnan(want)).all(), col
        ok = ~np.isnan(want)
        assert np.max(np.abs(got[ok] - want[ok]) / np.abs(want[ok]).clip(1e-9)) < 1e-9, col


def test_series_do_not_affect_each_other(spark):
    a = series(spark, [1, 2, 3, 4, 5, 6], "A")
    b = series(spark, [9, 7, 8, 6, 7, 5], "B")
    both = ind.ema(a.unionByName(b), K, "t", "x", 3)
    alone = ind.ema(a, K, "t", "x", 3)
    assert values(both.where("symbol = 'A'"), "ema") == values(alone, "ema")


def test_long_flat_and_empty_runs_keep_the_last_value(spark):
    """20,000 unchanged prices leave the RSI as it was, and as many missing ones the weighted mean."""
    n = 20_000
    rows = spark.range(n + 20).selectExpr(
        "'A' AS symbol", "id AS ts", "CASE WHEN id < 20 THEN 100.0 + (id % 3) ELSE 101.0 END AS price",
        "CASE WHEN id < 20 THEN 100.0 + (id % 3) END AS sparse",
    )
    out = ind.rsi(rows, ["symbol"], "ts", "price", 2, "rsi")
    out = ind.ewm_mean(out, ["symbol"], "ts", "sparse", 2, out="mean")
    late = out.where("ts >= 20").selectExpr("min(rsi)", "max(rsi)", "min(mean)", "max(mean)", "count(rsi)", "count(mean)").first()
    assert late[0] == late[1] and late[2] == late[3] and late[4] == late[5] == n
