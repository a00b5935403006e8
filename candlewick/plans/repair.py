"""A stored indicator table that follows its bars without being rebuilt.

Each row keeps the state of its series, so a new or restated bar restarts its
symbol from the row before it.  A day's new bars cost one short run per symbol;
symbols that a batch does not change are neither computed nor changed.  Like the
bar table, the table is partitioned by a hash bucket of the symbol and the year
of the bar, and a repair rewrites only the slices that hold changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators.resume import INDICATORS, LOOKBACK, STATE, finished, start_type, state_of, summed, whole_series
from candlewick.session import checkpoint_dir
from candlewick.sources.store import BarStore, symbol_slices
from candlewick.sources.tables import replace_partition

KEYS = ["symbol"]
SLICE = ["bucket", "year"]
ROW = "symbol string, ts timestamp, price double, " + ", ".join(f"{name} double" for name in INDICATORS) + ", " + ", ".join(f"{name} {kind}" for name, kind in STATE.items())


class IndicatorStore:
    """The daily indicators of all symbols at ``path``, with the state that each row leaves behind."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def build(self, bars: DataFrame) -> None:
        """Compute the whole table from clean bars."""
        rows = whole_series(bars.select("symbol", "ts", F.col("adj_close").alias("price")), KEYS, "ts")
        rows.select("*", *symbol_slices()).write.mode("overwrite").partitionBy(*SLICE).parquet(self.path)

    def rows(self) -> DataFrame:
        return self.spark.read.schema(f"{ROW}, bucket int, year int").parquet(self.path)

    def repair(self, changes: DataFrame, bars: DataFrame) -> None:
        """Recompute each symbol in ``changes`` (symbol, ts) from its first change on; ``bars`` are all clean bars by now.

        Doing so twice gives the same table.
        """
        checkpoint_dir(self.spark)
        first = changes.groupBy("symbol").agg(F.min("ts").alias("first"))
        # At most one row per bucket: only these folders are read.
        buckets = F.broadcast(first.select(symbol_slices(F.col("first"))[0]).distinct())
        stored = self.rows().join(buckets, "bucket", "left_semi")
        earlier = stored.join(first, "symbol").where("ts < first")
        latest = earlier.groupBy("symbol").agg(F.max_by(state_of(), "ts").alias("start"))
        starts = first.join(latest, "symbol", "left").select("symbol", "first", F.col("start").cast(start_type()).alias("start"))
        looked = earlier.select("symbol", "ts", "price", "no").join(starts.drop("first"), "symbol").where(F.col("no") > F.col("start.no") - LOOKBACK)
        fresh = bars.join(starts, "symbol").where("ts >= first")
        number = F.coalesce(F.col("start.no"), F.lit(0)) + F.row_number().over(Window.partitionBy("symbol").orderBy("ts"))
        fresh = fresh.select("symbol", "ts", F.col("adj_close").alias("price"), number.alias("no"), "start", F.lit(True).alias("own"))
        repaired = finished(summed(fresh.unionByName(looked.withColumn("own", F.lit(False))), KEYS, "ts"), KEYS, "ts").select("*", *symbol_slices())

        late = stored.join(first, "symbol").where("ts >= first").select(*SLICE)
        touched = late.unionByName(repaired.select(*SLICE)).distinct().checkpoint()
        # At most one row per bucket and year.
        kept = stored.join(F.broadcast(touched), SLICE, "left_semi").join(first, "symbol", "left").where("first is null or ts < first").drop("first")
        merged = kept.unionByName(repaired).checkpoint()
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*SLICE).parquet(self.path)
        for gone in touched.join(merged.select(*SLICE).distinct(), SLICE, "left_anti").collect():
            replace_partition(merged.where(F.lit(False)), self.path, **gone.asDict())


def merge_changes(store: BarStore, batch: DataFrame) -> DataFrame:
    """Upsert a batch of fetched versions and return the bars whose price it changed: (symbol, ts, added).

    A bar that appears or disappears counts; other values than the price don't.
    """
    checkpoint_dir(batch.sparkSession)
    keys = batch.select("symbol", "ts").distinct()

    def prices(name: str) -> DataFrame:
        return store.bars().join(keys, ["symbol", "ts"], "left_semi").select("symbol", "ts", F.struct("adj_close").alias(name))

    before = prices("old").checkpoint()
    store.merge(batch)
    both = before.join(prices("new"), ["symbol", "ts"], "full")
    return both.where("not old <=> new").select("symbol", "ts", F.col("old").isNull().alias("added")).checkpoint()


def with_status(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Each row with 'added', 'repaired' or 'kept', given the bars that changed."""
    first = changes.groupBy("symbol").agg(F.min("ts").alias("first"))
    status = F.when(F.col("added"), "added").when(F.col("ts") >= F.col("first"), "repaired").otherwise("kept")
    marked = rows.join(changes.where("added"), ["symbol", "ts"], "left").join(first, "symbol", "left")
    return marked.select("symbol", "ts", "price", *INDICATORS, status.alias("status"))
