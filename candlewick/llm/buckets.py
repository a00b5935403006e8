"""Exchanging many small records between tasks in packed form.

Records are kept in structured arrays and sent as one binary value per bucket,
which costs a fraction of a row for each.  All records with the same ``key``
meet in one bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "bucket int, records binary"
FLUSH_BYTES = 8 << 20


def packed(parts: Iterable[np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """Records with a field ``key`` as rows of (bucket, records)."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += part.nbytes
        if size >= FLUSH_BYTES:
            yield _pack(np.concatenate(held), buckets)
            held, size = [], 0
    if size:
        yield _pack(np.concatenate(held), buckets)


def _pack(records: np.ndarray, buckets: int) -> pa.RecordBatch:
    bucket = (records["key"] % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    records, bucket = records[order], bucket[order]
    start = np.flatnonzero(np.diff(bucket, prepend=-1))
    return pa.record_batch([pa.array(bucket[start]), pa.array([part.tobytes() for part in np.split(records, start[1:])], pa.binary())], ["bucket", "records"])


def unpacked(batches: Iterable[pa.RecordBatch], kind: np.dtype) -> np.ndarray:
    """All records of a partition."""
    parts = [np.frombuffer(value.as_buffer(), kind) for batch in batches for value in batch.column("records")]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def bucket_count(df: DataFrame) -> int:
    """Buckets for an exchange: several for each shuffle partition, so that they fill evenly."""
    return 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
