"""Equity bars: load the vendor's fetched versions into one clean bar per day.

The raw table holds every fetched version of a bar.  The current version of
a (symbol, ts) is the one fetched last; exact repeats are identical rows.  NaN
prices become NULL, and a current version with a negative price or with high
below low is rejected to the quarantine instead of the bar table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions import nan_to_null

KEY = ["symbol", "ts"]


def clean_values(raw: DataFrame) -> DataFrame:
    """NaN to NULL in every bar value."""
    return raw.withColumns({c: nan_to_null(c) for c in schemas.BAR_COLUMNS})


def current_versions(raw: DataFrame) -> DataFrame:
    """The latest fetched version of each (symbol, ts), NaN read as NULL.

    ``max_by`` aggregates partially before the shuffle, so repeated and
    superseded versions are reduced map-side.  Versions equal in fetched_at
    are identical rows, so taking each column by fetched_at is consistent.
    """
    values = ["open", "high", "low", "close", "adj_close", "volume"]
    latest = [F.max_by(c, "fetched_at").alias(c) for c in values] + [F.max("fetched_at").alias("fetched_at")]
    return clean_values(raw.groupBy(*KEY).agg(*latest))


def rejection_reason() -> Column:
    """Why a bar version fails validation, NULL when it passes."""
    negative = F.lit(False)
    for c in schemas.PRICE_COLUMNS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    inverted = F.coalesce(F.col("high") < F.col("low"), F.lit(False))
    return F.when(negative, F.lit("negative_price")).when(inverted, F.lit("high_below_low"))


def validate(current: DataFrame) -> DataFrame:
    return current.withColumn("reason", rejection_reason())


def clean_bars(raw: DataFrame) -> DataFrame:
    """The bar table: one current, valid version per (symbol, ts)."""
    checked = validate(current_versions(raw))
    return checked.where(F.col("reason").isNull()).drop("reason")


def quarantined_bars(raw: DataFrame) -> DataFrame:
    """Current versions that fail validation, with the reason."""
    checked = validate(current_versions(raw))
    return checked.where(F.col("reason").isNotNull())


def split_current(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bars and quarantine from one validated scan; cache the result if both are used."""
    checked = validate(current_versions(raw))
    return (
        checked.where(F.col("reason").isNull()).drop("reason"),
        checked.where(F.col("reason").isNotNull()),
    )


def merge_bars(stored: DataFrame, stored_quarantine: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of raw fetched versions into a stored bar table.

    ``stored`` and ``stored_quarantine`` are the current state (the latter
    carries a ``reason``).  For each (symbol, ts) the version with the greatest
    fetched_at among stored, quarantined and batch rows wins; it lands in the
    bar table if valid and in the quarantine otherwise.  Merging the same batch
    twice gives the same state, because the winner does not change.
    """
    cols = ["symbol", "ts", "open", "high", "low", "close", "adj_close", "volume", "fetched_at"]
    candidates = (
        stored.select(*cols)
        .unionByName(stored_quarantine.select(*cols))
        .unionByName(batch.select(*cols))
    )
    checked = validate(current_versions(candidates))
    return (
        checked.where(F.col("reason").isNull()).drop("reason"),
        checked.where(F.col("reason").isNotNull()),
    )
