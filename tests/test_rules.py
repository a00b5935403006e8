"""Rule semantics on hand-made series."""

import datetime as dt

from helpers import BAR_SCHEMA, bars_frame
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.operators import rules
from candlewick.operators.resample import weekly_bars
from candlewick.plans import equity as eqp

KEYS = ["symbol"]


def flags(spark, prices, preset=rules.EQUITY, extra=None):
    bars = bars_frame(spark, prices)
    daily = eqp.daily_indicators(bars, sma_spans=(), ema_spans=(50, 200))
    daily = rules.with_bar_no(daily, KEYS)
    if extra:
        daily = daily.withColumns(extra)
    if "weekly_stochRSI" in preset.rules:
        daily = eqp.weekly_as_of_bar(daily)
    return rules.rule_flags(daily, KEYS, preset).orderBy("ts").collect()


def test_short_history_gives_no_signal(spark):
    four = flags(spark, [100.0] * 4)
    assert not any(r[rules.flag(name)] for r in four for name in rules.EQUITY.rules)
    five = flags(spark, [100.0] * 5)
    assert five[-1][rules.flag("EMA_50")] and not five[-1][rules.flag("EMA_200_vicinity")]
    thirteen = flags(spark, [100.0] * 13)
    assert thirteen[-1][rules.flag("EMA_50")] and thirteen[-1][rules.flag("EMA_200_vicinity")]


def test_constant_price_never_crosses(spark):
    out = flags(spark, [101.37] * 300)
    assert not any(r[rules.flag("EMA_200")] for r in out)


def test_zero_price_is_no_band_match(spark):
    out = flags(spark, [100.0] * 20 + [0.0])
    assert not out[-1][rules.flag("EMA_50")] and not out[-1][rules.flag("EMA_200_vicinity")]


def test_cross_looks_four_bars_back(spark):
    def cross_on(pattern):
        bars = bars_frame(spark, [100.0] * len(pattern))
        df = rules.with_bar_no(bars.select("symbol", "ts", F.col("adj_close").alias("price")), KEYS)
        rows = sorted(zip(range(len(pattern)), pattern))
        ema_map = {i: e for i, e in rows}
        df = df.withColumn("ema_200", F.element_at(F.array(*[F.lit(ema_map[i]) for i in range(len(pattern))]), F.col("bar_no").cast("int")))
        df = df.withColumns({"ema_50": F.lit(None).cast("double"), "rsi": F.lit(None).cast("double")})
        return [r[rules.flag("EMA_200")] for r in rules.rule_flags(df, KEYS, rules.CRYPTO).orderBy("ts").collect()]

    # EMA above price only four bars before the last bar: a match.
    four = cross_on([90, 90, 90, 90, 90, 110, 90, 90, 90, 90])
    assert four[-1] is True
    # Only five bars before: no match on the last bar.
    five = cross_on([90, 90, 90, 90, 110, 90, 90, 90, 90, 90])
    assert five[-1] is False


def test_band_is_ema_over_price(spark):
    df = spark.createDataFrame([("A", 1, 100.0, 98.0), ("B", 1, 98.0, 100.0)], "symbol string, t int, price double, ema_50 double")
    got = {r["symbol"]: r["m"] for r in df.select("symbol", rules.near_ema("ema_50", 0.98, 1.02).alias("m")).collect()}
    assert got == {"A": True, "B": False}


def test_support_default_and_trailing_modes_differ(spark):
    # A long rise, then 5 bars below the EMA, then 9 back above it.
    prices = [100.0 + i for i in range(250)] + [200.0] * 5 + [400.0] * 9
    bars = bars_frame(spark, prices)
    daily = rules.with_bar_no(eqp.daily_indicators(bars, sma_spans=(), ema_spans=(200,)), KEYS)
    w = Window.partitionBy("symbol").orderBy("ts")
    out = daily.withColumns(
        {"d": rules.support_forming(w, "default"), "tr": rules.support_forming(w, "trailing")}
    ).orderBy("ts").collect()
    assert out[-1]["d"] is True and out[-1]["tr"] is False


def test_weekly_zero_branch_and_null_d(spark):
    df = spark.createDataFrame(
        [(0.0, None), (15.0, 14.0), (15.0, 5.0), (None, 0.0), (25.0, 25.0)], "k double, d double"
    )
    got = [r["m"] for r in df.select(rules.weekly_stoch_oversold("k", "d").alias("m")).collect()]
    assert got == [True, True, False, True, False]


def test_week_labels_monday_to_sunday(spark):
    f = dt.datetime(2030, 1, 1)
    days = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 7, 15), dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 22)]
    rows = [("A", d, 1.0, 2.0, 0.5, 1.5, 1.5, 10.0, f) for d in days]
    weeks = weekly_bars(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("week_end").collect()
    assert [(w["week_end"].isoformat(), w["n_bars"]) for w in weeks] == [
        ("2024-01-07", 2), ("2024-01-14", 1), ("2024-01-21", 0), ("2024-01-28", 1)
    ]
    assert weeks[2]["adj_close"] is None
