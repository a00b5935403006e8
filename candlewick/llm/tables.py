"""Reading stored tables and cutting lineage, for all operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import checkpoint_dir, input_path


def stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the folder ``root``."""
    return spark.read.parquet(input_path(root, table))


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors cost no recomputation and reruns see the same rows."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id: Column) -> Column:
    """Whether a document is one of the fifth that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
