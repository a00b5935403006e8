"""Stored tables upserted by key: the bar table and the crypto bar table.

A table is Parquet partitioned by a hash bucket of the symbol and the year of
``ts``; every key lives in exactly one such slice.  A merge reads only the
slices its batch touches (a daily batch of new bars touches the current
year's), keeps the winning row per key, checkpoints the result to cut its
lineage from the files it read, and rewrites just those slices with a
dynamic overwrite.  A touched slice keeps at least the batch's own keys, so
no stale slice survives, and merging the same batch again picks the same
winners: merges are idempotent.

The equity bar table keeps valid bars and quarantined versions together,
with a ``reason`` column (NULL for a valid bar), so a bar replaced by an
invalid version moves to the quarantine in the same rewrite.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.session import checkpoint_dir
from candlewick.sources import equity

BUCKETS = 64


def symbol_slices(ts: F.Column | None = None, bucket_by: str = "symbol") -> list[F.Column]:
    """The slice that holds a row: a hash bucket of its symbol and the year of its bar."""
    return [
        F.pmod(F.xxhash64(bucket_by), F.lit(BUCKETS)).cast("int").alias("bucket"),
        F.year(F.col("ts") if ts is None else ts).alias("year"),
    ]


class UpsertTable:
    """A keyed table where the row with the greatest ``winner`` value per key is kept."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str,
        winner: Callable[[], F.Column],
        finish: Callable[[DataFrame], DataFrame] | None = None,
        bucket_by: str = "symbol",
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema
        self.columns = [part.strip().split(" ")[0] for part in schema.split(",")]
        self.winner = winner
        self.finish = finish or (lambda df: df)
        self.bucket_by = bucket_by

    def _slices(self) -> list[F.Column]:
        return symbol_slices(bucket_by=self.bucket_by)

    def _write(self, rows: DataFrame, dynamic: bool) -> None:
        writer = rows.select(*self.columns, *self._slices()).write.mode("overwrite")
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket", "year").parquet(self.path)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, bucket int, year int").parquet(self.path)

    def rows(self) -> DataFrame:
        return self._stored().select(*self.columns)

    def create(self) -> None:
        """An empty table."""
        self.replace(self.spark.createDataFrame([], self.schema))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(rows.select(*self.columns), dynamic=False)

    def winners(self, candidates: DataFrame) -> DataFrame:
        values = [c for c in candidates.columns if c not in self.key]
        best = F.max_by(F.struct(*values), self.winner()).alias("_v")
        return self.finish(candidates.groupBy(*self.key).agg(best).select(*self.key, "_v.*"))

    def merge(self, batch: DataFrame) -> None:
        """Upsert ``batch`` (rows with the table's columns before ``finish``)."""
        checkpoint_dir(self.spark)
        raw_cols = list(batch.columns)
        # Distinct (bucket, year) pairs: at most BUCKETS rows per year of data, broadcast.
        touched = batch.select(*self._slices()).distinct()
        stored = self._stored().join(F.broadcast(touched), ["bucket", "year"], "left_semi")
        candidates = stored.select(*raw_cols).unionByName(batch.select(*raw_cols))
        merged = self.winners(candidates).select(*self.columns).checkpoint()
        self._write(merged, dynamic=True)


BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "adj_close", "volume", "fetched_at"]


class BarStore(UpsertTable):
    """Equity bars by (symbol, ts): the latest fetch wins, invalid winners are quarantined."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            key=["symbol", "ts"],
            schema=schemas.EQUITY_BARS + ", reason string",
            winner=lambda: F.col("fetched_at"),
            finish=lambda df: equity.validate(equity.clean_values(df)),
        )

    def replace_bars(self, bars: DataFrame, quarantine: DataFrame) -> None:
        both = bars.withColumn("reason", F.lit(None).cast("string")).unionByName(quarantine.select(*self.columns))
        self.replace(both)

    def merge(self, batch: DataFrame) -> None:
        super().merge(batch.select(*BAR_COLUMNS))

    def bars(self) -> DataFrame:
        return self.rows().where(F.col("reason").isNull()).drop("reason")

    def quarantine(self) -> DataFrame:
        return self.rows().where(F.col("reason").isNotNull())


CRYPTO_BAR_SCHEMA = (
    "symbol string, currency string, exchange string, ts timestamp, open double, high double, low double, "
    "close double, volume_from double, volume_to double, fetch_id bigint, fetched_at timestamp"
)


class CryptoBarStore(UpsertTable):
    """Crypto bars by market and ts: the greatest (fetched_at, fetch_id) wins."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            key=["symbol", "currency", "exchange", "ts"],
            schema=CRYPTO_BAR_SCHEMA,
            winner=lambda: F.struct("fetched_at", "fetch_id"),
        )

