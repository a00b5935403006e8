"""Document frequencies over the whole corpus in a fixed amount of memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import cut
from candlewick.llm.textbytes import texts

#: Items are counted in so many slots, by hash.
SLOTS = 1 << 20
BLOCKS = 256
#: Slots of ``commonness``: the same for every corpus, so that what tasks exchange grows with their number alone.
FINE_SLOTS = 1 << 23


def document_frequencies(docs: DataFrame, find: Callable) -> np.ndarray:
    """In how many documents the items of each slot stand.

    ``find(data, offsets)`` gives the items of a slice with their ``doc`` and
    ``hash``.  Every task counts what it reads; the counts are added by ranges
    of slots, so only the final array of ``SLOTS`` numbers reaches the driver.
    """
    size = SLOTS // BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int32)
        for _, data, offsets in texts(batches):
            found = find(data, offsets)
            slot = np.sort(found.doc * SLOTS + (found.hash % np.uint64(SLOTS)).astype(np.int64))
            total += np.bincount(slot[np.diff(slot, prepend=-1) > 0] % SLOTS, minlength=SLOTS).astype(np.int32)
        yield pa.record_batch([pa.array(range(BLOCKS), pa.int32()), pa.array([part.tobytes() for part in total.reshape(BLOCKS, size)])], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total[key] = total.get(key, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        if total:
            yield pa.record_batch([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()])], ["block", "counts"])

    schema = "block int, counts binary"
    out = np.zeros((BLOCKS, size), np.int64)
    for row in docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        out[row.block] = np.frombuffer(row.counts, np.int64)
    return out.ravel()


def commonness(docs: DataFrame, find: Callable) -> np.ndarray:
    """How common the items of each slot are, from 0 to 255, where 64 is the average.

    Like ``document_frequencies``, but in more slots, so that items that a few
    dozen documents share stand out from others in their slot.  A task's count
    of a slot stops at 255; most are 0 or 1, so compressed counts take a
    fraction of their size on the way.
    """
    slots, block = FINE_SLOTS, FINE_SLOTS // BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.uint8)
        for _, data, offsets in texts(batches):
            found = find(data, offsets)
            slot = np.sort(found.doc * slots + (found.hash % np.uint64(slots)).astype(np.int64))
            slot, seen = np.unique(slot[np.diff(slot, prepend=-1) > 0] % slots, return_counts=True)
            total[slot] = np.minimum(total[slot] + seen, 255)
        yield pa.record_batch([pa.array(range(BLOCKS), pa.int32()), pa.array([pa.compress(part.tobytes(), "zstd", asbytes=True) for part in total.reshape(BLOCKS, block)])], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
                total[key] = total.get(key, 0) + np.frombuffer(pa.decompress(counts.as_buffer(), block, "zstd"), np.uint8).astype(np.int32)
        if total:
            yield pa.record_batch([pa.array(total, pa.int32()), pa.array([int(x.sum()) for x in total.values()]), pa.array([x.tobytes() for x in total.values()])], ["block", "n", "counts"])

    summed = cut(docs.select("text").mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(add, "block int, n long, counts binary"))
    average = max(1.0, (summed.agg(F.sum("n")).first()[0] or 0) / slots)

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grades = [np.minimum(64 * np.frombuffer(x.as_buffer(), np.int32) / average, 255).astype(np.uint8).tobytes() for x in batch.column("counts")]
            yield pa.record_batch([batch.column("block"), pa.array(grades, pa.binary())], ["block", "grades"])

    out = np.zeros((BLOCKS, block), np.uint8)
    for row in summed.mapInArrow(graded, "block int, grades binary").collect():
        out[row.block] = np.frombuffer(row.grades, np.uint8)
    return out.ravel()
