"""Data-quality views of the raw vendor bars and of the series built from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import nan_to_null, ratio
from candlewick.sources import equity



def _versions_per_day(raw: DataFrame) -> DataFrame:
    """One row per (symbol, ts): raw row count, distinct fetches and the current version."""
    values = ["open", "high", "low", "close", "adj_close", "volume"]
    return (
        raw.groupBy("symbol", "ts")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("fetched_at").alias("n_versions"),
            *[F.max_by(c, "fetched_at").alias(c) for c in values],
            F.max("fetched_at").alias("fetched_at"),
        )
        .withColumns({c: nan_to_null(c) for c in values})
        .withColumn("reason", equity.rejection_reason())
    )


def bar_quality_report(raw: DataFrame, late_days: int = 3) -> DataFrame:
    """Per symbol: raw rows, days, exact repeats, restated days, holes, rejects, lateness, range."""
    days = _versions_per_day(raw)
    late = F.col("fetched_at") > F.col("ts") + F.make_dt_interval(F.lit(late_days))
    return days.groupBy("symbol").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count("*").alias("n_days"),
        F.sum(F.col("n_rows") - F.col("n_versions")).cast("long").alias("n_repeats"),
        F.count_if(F.col("n_versions") >= 2).alias("n_restated"),
        F.count_if(F.col("adj_close").isNull()).alias("n_missing_price"),
        F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
        F.count_if(late).alias("n_late"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def restated_bars(raw: DataFrame) -> DataFrame:
    """First and latest fetched values of every bar fetched in two or more versions."""
    cleaned = equity.clean_values(raw)
    per_day = cleaned.groupBy("symbol", "ts").agg(
        F.count_distinct("fetched_at").alias("n_versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min_by("close", "fetched_at").alias("first_close"),
        F.max_by("close", "fetched_at").alias("last_close"),
        F.min_by("adj_close", "fetched_at").alias("first_adj_close"),
        F.max_by("adj_close", "fetched_at").alias("last_adj_close"),
    )
    return per_day.where(F.col("n_versions") >= 2).withColumn(
        "adj_change", ratio("last_adj_close", "first_adj_close") - 1
    )


def present_days(raw: DataFrame) -> DataFrame:
    """(symbol, day) of every current version, valid or quarantined."""
    return equity.current_versions(raw).select("symbol", F.to_date("ts").alias("day")).distinct()


def missing_bar_days(raw: DataFrame) -> DataFrame:
    """Market days strictly inside a symbol's first..last bar on which it has no bar.

    Gaps between a symbol's consecutive present days are expanded to dates and
    kept where the market traded: a semi-join on the calendar of present days,
    one row per day, which adaptive execution broadcasts once its shuffle has
    measured it as small.
    """
    present = present_days(raw)
    calendar = present.select("day").distinct()
    nxt = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    gaps = present.withColumn("_next", nxt).where(F.datediff("_next", "day") > 1)
    missing = gaps.select(
        "symbol", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("_next", 1))).alias("day")
    )
    return missing.join(calendar, "day", "left_semi").select("symbol", "day")


def stale_symbols(bars: DataFrame, universe: DataFrame, as_of: dt.date, max_age_days: int = 7) -> DataFrame:
    """Watchlist symbols whose latest bar up to as_of is more than max_age_days old."""
    latest = (
        bars.where(F.to_date("ts") <= F.lit(as_of))
        .join(universe.select("symbol"), "symbol", "left_semi")
        .groupBy("symbol")
        .agg(F.max("ts").alias("last_ts"))
    )
    age = F.datediff(F.lit(as_of), F.to_date("last_ts"))
    return latest.withColumn("age_days", age.cast("int")).where(F.col("age_days") > max_age_days)


def series_preview(bars: DataFrame, k: int = 5) -> DataFrame:
    """The first k and last k bars of every series, labelled 'head' and 'tail'."""
    w_up = Window.partitionBy("symbol").orderBy("ts")
    w_down = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    ranked = bars.withColumns({"_up": F.row_number().over(w_up), "_down": F.row_number().over(w_down)})
    ends = F.filter(
        F.array(F.when(F.col("_up") <= k, F.lit("head")), F.when(F.col("_down") <= k, F.lit("tail"))),
        lambda e: e.isNotNull(),
    )
    cols = ["ts", "open", "high", "low", "close", "adj_close", "volume"]
    return (
        ranked.where((F.col("_up") <= k) | (F.col("_down") <= k))
        .select("symbol", F.explode(ends).alias("end"), *cols)
    )


def stale_adjustments(raw: DataFrame, bars: DataFrame, min_change: float = 0.001) -> DataFrame:
    """Symbols whose bars mix old and new split and dividend adjustments, with the span to fetch again.

    When two successive versions of a bar differ in adj_close / close, the
    vendor adjusted all earlier days in between.  A bar fetched no later than
    the first of both versions, and dated no later, still has the old factor.
    The latest such fetch per day, carried back over the days before, decides
    for every bar at once.  ``bars`` are the clean bars of ``raw``.
    """
    fine = (F.nanvl("close", F.lit(0.0)) > 0) & (F.nanvl("adj_close", F.lit(0.0)) > 0)
    versions = raw.where(fine).dropDuplicates(["symbol", "ts", "fetched_at"]).select("symbol", "ts", "fetched_at", (F.col("adj_close") / F.col("close")).alias("factor"))
    fetches = Window.partitionBy("symbol", "ts").orderBy("fetched_at")
    earlier = versions.withColumns({"old": F.lag("factor").over(fetches), "old_fetch": F.lag("fetched_at").over(fetches)})
    changes = earlier.where(F.abs(F.col("factor") - F.col("old")) > min_change * F.col("old")).groupBy("symbol", "ts").agg(F.max("old_fetch").alias("old_fetch"))
    both = bars.select("symbol", "ts", "fetched_at").join(changes, ["symbol", "ts"], "full")
    later = Window.partitionBy("symbol").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, 0)
    stale = F.max("old_fetch").over(later) >= F.col("fetched_at")
    judged = both.withColumn("stale", F.coalesce(stale, F.lit(False))).where("fetched_at is not null")
    span = F.when(F.col("stale"), F.col("ts"))
    return judged.groupBy("symbol").agg(
        F.count("*").alias("n_bars"), F.count_if("stale").alias("n_stale"), F.min(span).alias("first_ts"), F.max(span).alias("last_ts")
    ).where("n_stale > 0")
