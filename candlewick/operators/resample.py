"""Resampling bars to coarser timeframes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import week_end


def _first_present(value: str, order: str = "ts"):
    return F.min_by(value, F.when(F.col(value).isNotNull(), F.col(order)))


def _last_present(value: str, order: str = "ts"):
    return F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order)))


def weekly_bars(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Monday-to-Sunday weeks labelled by the Sunday, empty weeks included.

    First open and last close skip NULLs; volume is the mean of the week's
    volumes.  Weeks without bars between a symbol's first and last week are
    generated from the gap to the next present week (an explode, no join).
    """
    keys = list(keys)
    agg = (
        bars.withColumn("week_end", week_end("ts"))
        .groupBy(*keys, "week_end")
        .agg(
            _first_present("open").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            _last_present("close").alias("close"),
            _last_present("adj_close").alias("adj_close"),
            F.avg("volume").alias("volume"),
            F.count("*").alias("n_bars"),
            F.max("ts").alias("last_ts"),
        )
    )
    nxt = F.col("_next_week")
    gap_weeks = F.when(
        nxt > F.date_add("week_end", 7),
        F.sequence(F.date_add("week_end", 7), F.date_sub(nxt, 7), F.expr("INTERVAL 7 DAYS")),
    )
    empty = (
        agg.withColumn("_next_week", F.lead("week_end").over(Window.partitionBy(*keys).orderBy("week_end")))
        .select(*keys, F.explode(gap_weeks).alias("week_end"))
        .withColumns({c: F.lit(None).cast("double") for c in ["open", "high", "low", "close", "adj_close", "volume"]})
        .withColumns({"n_bars": F.lit(0).cast("long"), "last_ts": F.lit(None).cast("timestamp")})
    )
    return agg.unionByName(empty)


def rebucket_days(bars: DataFrame, keys: Sequence[str], k: int = 3) -> DataFrame:
    """Bars of k days aligned to 1970-01-01, from daily bars with volume_from/volume_to."""
    keys = list(keys)
    day = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date"))
    start = F.date_add(F.lit("1970-01-01").cast("date"), (F.floor(day / k) * k).cast("int"))
    return (
        bars.withColumn("bucket_start", start.cast("timestamp"))
        .groupBy(*keys, "bucket_start")
        .agg(
            _first_present("open").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            _last_present("close").alias("close"),
            F.sum("volume_from").alias("volume_from"),
            F.sum("volume_to").alias("volume_to"),
            F.count("*").alias("n_bars"),
        )
    )
