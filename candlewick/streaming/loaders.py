"""Streaming loads that upsert each micro-batch into a stored table.

``foreachBatch`` hands every micro-batch to the same merge the batch jobs
use.  Merges are idempotent, so a micro-batch replayed after a failure or a
restart leaves the table as if it had run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.sources import pairs
from candlewick.sources.store import BarStore, CryptoBarStore
from candlewick.sources.tables import exists
from candlewick.streaming.common import read_stream, run_available


def stream_equity_bars(
    spark: SparkSession, source: str, store_path: str, checkpoint: str, files_per_batch: int | None = None
) -> BarStore:
    """Upsert raw fetched bar versions from a stream into the bar table at ``store_path``."""
    store = BarStore(spark, store_path)
    if not exists(spark, store_path):
        store.create()
    stream = read_stream(spark, source, schemas.EQUITY_BARS, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    run_available(stream.writeStream.foreachBatch(upsert), checkpoint, "equity_bars_upsert")
    return store


def stream_pair_history(
    spark: SparkSession,
    source: str,
    store_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> CryptoBarStore:
    """Decode stored history responses from a stream into the crypto bar table.

    Bad payloads are written to the quarantine partitioned by micro-batch id,
    so a replayed micro-batch rewrites only its own rows.
    """
    store = CryptoBarStore(spark, store_path)
    if not exists(spark, store_path):
        store.create()
    stream = read_stream(spark, source, schemas.PAIR_HISTORY, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = pairs.parse_responses(batch).drop("payload").persist()
        store.merge(pairs.parsed_bars(parsed))
        bad = pairs.unusable(parsed).withColumn("batch_id", F.lit(batch_id))
        (
            bad.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(quarantine_path)
        )
        parsed.unpersist()

    run_available(stream.writeStream.foreachBatch(upsert), checkpoint, "pair_history_decode")
    return store
