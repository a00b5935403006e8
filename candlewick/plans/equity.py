"""Equity plans: the daily indicator table, weekly stochastic RSI and the rule flags.

Bars are shuffled once by symbol; every window after that is partitioned by
symbol, so the daily indicators, the weekly resample and its indicators all
run on that one partitioning.  A series holds one bar per trading day, so its
length is bounded by the calendar, not by the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import week_end
from candlewick.operators import indicators as ind
from candlewick.operators import rules
from candlewick.operators.recurrence import linear_recurrence
from candlewick.operators.resample import weekly_bars

KEYS = ("symbol",)
SPANS = (50, 100, 150, 200)
RSI_N = 14
# Stochastic of the weekly RSI: range window, K smoothing, D smoothing.
WEEKLY_STOCH = (14, 3, 3)
HISTORY_START = "2017-10-01"


def day_range(start=None, end=None, column: str = "ts"):
    """``start <= date(column) <= end`` as a half-open timestamp range the Parquet scan can push down."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date").cast("timestamp"))
    if end is not None:
        cond = cond & (F.col(column) < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp"))
    return cond


def history(bars: DataFrame, as_of=None, start: str | None = HISTORY_START) -> DataFrame:
    """Bars dated from ``start`` to ``as_of``; cut before any indicator is computed."""
    if start is None and as_of is None:
        return bars
    return bars.where(day_range(start, as_of))


def daily_indicators(
    bars: DataFrame,
    price: str = "adj_close",
    keys: Sequence[str] = KEYS,
    sma_spans: Sequence[int] = SPANS,
    ema_spans: Sequence[int] = SPANS,
    rsi_n: int = RSI_N,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Each bar with its price, SMA and EMA of the given spans and RSI, and the columns to ``keep``."""
    keys = list(keys)
    df = bars.select(*keys, "ts", F.col(price).alias("price"), *keep)
    for n in sma_spans:
        df = ind.sma(df, keys, "ts", "price", n, f"sma_{n}")
    df = ind.rsi(df, keys, "ts", "price", rsi_n, "rsi")
    if ema_spans:
        df = ind.ema_many(df, keys, "ts", "price", {f"ema_{n}": n for n in ema_spans})
    return df


def weekly_indicators(bars: DataFrame, keys: Sequence[str] = KEYS, state: bool = False) -> DataFrame:
    """Weekly bars with RSI(14) of adj_close and its stochastic K and D (3, 3, 14).

    With ``state`` the RSI sums (``wr_m``, ``wr_g``, ``wr_l``) and the raw
    stochastic (``raw``) are kept for the partial-week evaluation.
    """
    keys = list(keys)
    window, k_window, d_window = WEEKLY_STOCH
    weeks = weekly_bars(bars, keys)
    weeks = ind.rsi_sums(weeks, keys, "week_end", "adj_close", RSI_N, prefix="wr")
    weeks = weeks.withColumn(
        "rsi", ind.rsi_from_sums(F.col("wr_chg"), F.col("wr_m"), F.col("wr_g"), F.col("wr_l"), RSI_N)
    )
    weeks = ind.stochastic(weeks, keys, "week_end", "rsi", window, k_window, d_window, "k", "d", raw="raw")
    if not state:
        weeks = weeks.drop("wr_chg", "wr_m", "wr_g", "wr_l", "raw")
    return weeks


def weekly_as_of_bar(daily: DataFrame, keys: Sequence[str] = KEYS, close: str = "price") -> DataFrame:
    """Add ``week_end``, ``weekly_rsi``, ``week_k`` and ``week_d`` of the week holding each bar.

    Each value is computed from bars up to and including that bar: the week
    so far closes at the latest ``close`` up to the bar, one RSI step is taken
    from the sums the finished weeks left behind, and K and D combine the
    finished weeks' values with this partial one.  A week's last bar carries
    the finished week's values, which later bars read through range frames on
    the week number; a week without bars has no rows and so reads as a gap.
    Everything stays within the symbol partitioning: no join, no shuffle.
    """
    keys = list(keys)
    window, k_window, d_window = WEEKLY_STOCH
    b = 1.0 - 1.0 / RSI_N
    series = Window.partitionBy(*keys).orderBy("ts")
    in_week = Window.partitionBy(*keys, "_wk").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    weeks = Window.partitionBy(*keys).orderBy("_wk")

    def finished(first: int):
        return weeks.rangeBetween(first, -1)

    out = daily.withColumn("week_end", week_end("ts"))
    out = out.withColumn("_wk", F.floor(F.datediff("week_end", F.lit("1970-01-04").cast("date")) / 7).cast("long"))
    nxt = F.lead("_wk").over(series)
    out = out.withColumns(
        {
            "_final": nxt.isNull() | (nxt != F.col("_wk")),
            "_wclose": F.last(close, ignorenulls=True).over(in_week),
        }
    )
    out = out.withColumn(
        "_pclose", F.last(F.when(F.col("_final"), F.col("_wclose")), ignorenulls=True).over(finished(-1))
    )
    out = out.withColumn("_wchg", F.col("_wclose") - F.col("_pclose"))
    step = F.col("_final") & F.col("_wchg").isNotNull()
    out = linear_recurrence(
        out,
        keys,
        "ts",
        F.when(step, F.lit(b)),
        {"_wg": F.greatest(F.col("_wchg"), F.lit(0.0)), "_wl": F.greatest(-F.col("_wchg"), F.lit(0.0))},
        tag="wrsi",
    )
    unbounded = weeks.rangeBetween(Window.unboundedPreceding, -1)
    out = out.withColumns(
        {
            "_pm": F.count(F.when(step, F.lit(1))).over(unbounded),
            "_pg": F.coalesce(F.last(F.when(F.col("_final"), F.col("_wg")), ignorenulls=True).over(unbounded), F.lit(0.0)),
            "_pl": F.coalesce(F.last(F.when(F.col("_final"), F.col("_wl")), ignorenulls=True).over(unbounded), F.lit(0.0)),
        }
    )
    g = F.lit(b) * F.col("_pg") + F.greatest(F.col("_wchg"), F.lit(0.0))
    loss = F.lit(b) * F.col("_pl") + F.greatest(-F.col("_wchg"), F.lit(0.0))
    out = out.withColumn("weekly_rsi", ind.rsi_from_sums(F.col("_wchg"), F.col("_pm") + 1, g, loss, RSI_N))

    def done(col: str):
        return F.when(F.col("_final"), F.col(col))

    r = F.col("weekly_rsi")
    prev_rsi = finished(-(window - 1))
    out = out.withColumns(
        {
            "_rn": F.count(done("weekly_rsi")).over(prev_rsi),
            "_rlo": F.least(F.min(done("weekly_rsi")).over(prev_rsi), r),
            "_rhi": F.greatest(F.max(done("weekly_rsi")).over(prev_rsi), r),
        }
    )
    full = (F.col("_rn") == window - 1) & r.isNotNull()
    out = out.withColumn("_raw", F.when(full, ind.range_position(r, F.col("_rlo"), F.col("_rhi"))))
    prev_raw = finished(-(k_window - 1))
    out = out.withColumn(
        "week_k",
        F.when(
            (F.count(done("_raw")).over(prev_raw) == k_window - 1) & F.col("_raw").isNotNull(),
            (F.sum(done("_raw")).over(prev_raw) + F.col("_raw")) / k_window,
        ),
    )
    prev_k = finished(-(d_window - 1))
    out = out.withColumn(
        "week_d",
        F.when(
            (F.count(done("week_k")).over(prev_k) == d_window - 1) & F.col("week_k").isNotNull(),
            (F.sum(done("week_k")).over(prev_k) + F.col("week_k")) / d_window,
        ),
    )
    helpers = ["_wk", "_final", "_wclose", "_pclose", "_wchg", "_wg", "_wl", "_pm", "_pg", "_pl", "_rn", "_rlo", "_rhi", "_raw"]
    return out.drop(*helpers)


def flagged_bars(
    bars: DataFrame, preset: rules.Preset = rules.EQUITY, keys: Sequence[str] = KEYS, keep: Sequence[str] = ()
) -> DataFrame:
    """Every bar with the indicators the rules read, one flag per rule and the columns to ``keep``."""
    keys = list(keys)
    daily = daily_indicators(bars, keys=keys, sma_spans=(), ema_spans=(50, 200), keep=keep)
    daily = rules.with_bar_no(daily, keys)
    if "weekly_stochRSI" in preset.rules:
        daily = weekly_as_of_bar(daily, keys)
    return rules.rule_flags(daily, keys, preset)


def rule_signal_history(bars: DataFrame, preset: rules.Preset = rules.EQUITY) -> DataFrame:
    """Every (symbol, ts, rule) match over the whole history."""
    flagged = flagged_bars(bars, preset)
    return rules.matches(flagged, ["symbol", "ts"], preset).select(
        F.lit(preset.screen).alias("screen"), "rule", "symbol", "ts"
    )


def latest_rows(df: DataFrame, keys: Sequence[str] = KEYS, order: str = "ts") -> DataFrame:
    """Each series' own last row, however old."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_next", F.lead(order).over(w)).where(F.col("_next").isNull()).drop("_next")
