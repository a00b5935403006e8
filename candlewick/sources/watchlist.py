"""Watchlists: raw text lines to an ordered universe of symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import first_token


def universe_from_lines(lines: DataFrame, list_name: str = "equity") -> DataFrame:
    """(symbol, position) of one watchlist.

    The symbol is the first white-space separated token of a line, kept as
    written; blank lines give nothing; a repeated symbol keeps its first
    (smallest) line number as its position.
    """
    return (
        lines.where(F.col("list_name") == list_name)
        .select(first_token("line").alias("symbol"), F.col("line_no"))
        .where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.min("line_no").cast("long").alias("position"))
    )


def universe_from_text(text: DataFrame, column: str = "value") -> DataFrame:
    """(symbol, position) from a plain text file read with ``spark.read.text``.

    Lines are numbered in file order with ``monotonically_increasing_id`` per
    file split, which keeps order within and across splits.
    """
    numbered = text.select(F.monotonically_increasing_id().alias("line_no"), F.col(column).alias("line"))
    return (
        numbered.select(first_token("line").alias("symbol"), "line_no")
        .where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.min("line_no").alias("position"))
    )
