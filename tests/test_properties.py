"""Properties of the indicator and rule plans on the stored sample tables."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick import jobs
from candlewick.operators import rules
from candlewick.plans import equity as eqp

COLS = ["symbol", "ts", "price", "ema_50", "ema_200", "rsi", "week_k", "week_d"]


def frame(bars):
    daily = eqp.daily_indicators(bars, sma_spans=(), ema_spans=(50, 200))
    return eqp.weekly_as_of_bar(daily)


def rounded(df, digits=9):
    out = []
    for r in df.select(*COLS).collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple((v is None, v) for v in t))


def test_results_ignore_row_order_and_partition_count(spark, small_root):
    bars = jobs.clean_equity_bars(spark, small_root)
    shuffled = bars.repartition(7).orderBy(F.rand(3))
    assert rounded(frame(bars)) == rounded(frame(shuffled.repartition(3)))


def test_appending_bars_changes_no_earlier_value(spark, small_root):
    bars = jobs.clean_equity_bars(spark, small_root)
    cut = dt.date(2021, 6, 30)
    early = frame(eqp.history(bars, cut, start=None))
    full = frame(bars).where(F.col("ts") < F.lit(cut + dt.timedelta(days=1)).cast("timestamp"))
    assert rounded(early) == rounded(full)


def test_oscillators_stay_in_range(spark, small_root):
    df = frame(jobs.clean_equity_bars(spark, small_root))
    out = df.agg(
        *[F.min(c).alias(f"lo_{c}") for c in ["rsi", "week_k", "week_d"]],
        *[F.max(c).alias(f"hi_{c}") for c in ["rsi", "week_k", "week_d"]],
    ).first()
    for c in ["rsi", "week_k", "week_d"]:
        assert out[f"lo_{c}"] >= 0 and out[f"hi_{c}"] <= 100


def test_trailing_support_implies_default_when_first_bar_priced(spark, small_root):
    bars = jobs.clean_equity_bars(spark, small_root)
    daily = rules.with_bar_no(eqp.daily_indicators(bars, sma_spans=(), ema_spans=(200,)), ["symbol"])
    w = Window.partitionBy("symbol").orderBy("ts")
    first_priced = F.first(F.col("price").isNotNull()).over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = daily.withColumns(
        {"d": rules.support_forming(w, "default"), "t": rules.support_forming(w, "trailing"), "fp": first_priced}
    )
    bad = out.where(F.col("t") & F.col("fp") & ~F.col("d")).count()
    assert out.where("t").count() > 0 and bad == 0
