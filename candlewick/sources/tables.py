"""Sinks: Parquet tables under the shared tables folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import checkpoint_dir


def read_input(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Scan a stored table with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame of exactly what was written.

    With ``dynamic`` the overwrite replaces only the partitions present in
    ``df``, so rerunning a screen for one day leaves every other day alone.
    An unpartitioned table is returned as a scan of its folder.  A
    partitioned one is first checkpointed to the shared checkpoint folder and
    written from there; the checkpoint is returned, which cuts the lineage
    without listing every day folder of the table again.
    """
    spark = df.sparkSession
    if partition_by:
        checkpoint_dir(spark)
        # One writer per partition value, so each day folder gets one file.
        df = df.repartition(*partition_by).checkpoint()
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by:
        return df
    return spark.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; a store that cannot answer raises its error."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def replace_days(df: DataFrame, path: str, date_from, date_to, **values: str) -> DataFrame:
    """Make ``df`` the whole content of the days in range of a table partitioned by ``values`` and ``as_of``.

    A dynamic overwrite replaces the days that ``df`` has rows of.  Those that
    the table holds besides are emptied; the calendar bounds their number.
    """
    spark, stale = df.sparkSession, None
    if exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path).where(F.col("as_of").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date")))
        for name, value in values.items():
            stored = stored.where(F.col(name) == value)
        stale = {row["as_of"] for row in stored.select("as_of").distinct().collect()}
    written = write_table(df, path, [*values, "as_of"], dynamic=True)
    if stale:
        for day in stale - {row["as_of"] for row in written.select("as_of").distinct().collect()}:
            replace_partition(written.where(F.lit(False)), path, **values, as_of=day)
    return written


def replace_partition(df: DataFrame, path: str, **values: str) -> DataFrame:
    """Make ``df`` the whole content of one partition of the table at ``path`` and return what was written.

    The partition's folder is overwritten even by an empty ``df``, so a rerun
    that finds nothing withdraws what an earlier run had published.
    """
    spark, folder = df.sparkSession, "/".join([path, *(f"{name}={value}" for name, value in values.items())])
    rows = df.drop(*values)
    rows.write.mode("overwrite").parquet(folder)
    stored = spark.read.schema(rows.schema).parquet(folder)
    return stored.select(*(F.lit(str(values[name])).cast(df.schema[name].dataType).alias(name) if name in values else F.col(name) for name in df.columns))
