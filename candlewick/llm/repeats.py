"""Removing passages that repeat anywhere in the corpus, by suffix arrays.

Every byte goes that is covered by a 400-byte string which also starts
somewhere else.  A suffix array finds such strings as neighbours that share
400 bytes, but one array over a large corpus fits nowhere.  So the strings are
first dealt to shards by content:

1. The anchor of a string is the place in it whose 32 bytes have the smallest
   hash.  Equal strings have equal anchors at equal places.  Up to 128
   neighbouring strings with one anchor form a segment; what all of them
   cover is its core.
2. Segments meet by the hash of their core.  A core that occurs once has no
   repeats around it; equal segments are repeats as a whole.
3. Different segments around equal cores may still share some strings.  Only
   their texts are sent on.  All that share a core go to one shard, whose
   suffix array, built by induced sorting, tells which strings repeat.

Where thousands of different segments have the same core, as at the ends of a
passage that very many documents quote, no single shard takes them: their
strings are counted one by one, by hash, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.llm.buckets import PACKED, bucket_count, packed, unpacked
from candlewick.llm.suffixes import common_prefixes, suffix_array
from candlewick.llm.tables import cut, stored
from candlewick.llm.textbytes import hashes, sums, texts

LENGTH, ANCHOR, WIDEST = 400, 32, 128
#: Different segments of one core that a shard takes.
MOST_SEGMENTS = 2000
SHARD_BYTES = 1 << 20

SEGMENT = np.dtype([("key", "<u8"), ("content", "<u8"), ("row", "<i8"), ("start", "<i8"), ("strings", "<i4")])
STRING = np.dtype([("key", "<u8"), ("row", "<i8"), ("start", "<i8")])
MARKS = "row long, start long, strings int, kind int, core long"
REPEATED, COMPARED, SPREAD = 0, 1, 2


def segments(data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The segments of a slice: neighbouring strings of ``length`` bytes with one anchor, at most ``WIDEST``."""
    doc = np.repeat(np.arange(len(rows)), np.maximum(np.diff(offsets) - length + 1, 0))
    if not len(doc):
        return np.zeros(0, SEGMENT)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    start = np.arange(len(doc)) + np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
    running, places = sums(data), np.arange(len(data) - ANCHOR + 1)
    gram = hashes(running, places, places + ANCHOR)
    # The smallest value in a window also tells its first place, in the low bits.
    bits = np.uint64(len(data).bit_length())
    least = (gram >> bits << bits) | places.astype(np.uint64)
    width, reach = length - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    anchor = (np.minimum(least[start], least[start + width - reach]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    part = (anchor - start) // WIDEST
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    core = anchor[first] - part[first] * WIDEST
    out = np.zeros(len(first), SEGMENT)
    out["strings"] = np.diff(np.append(first, len(start)))
    out["key"] = hashes(running, core, core + length - WIDEST + 1) + part[first].astype(np.uint64)
    out["row"], out["start"] = rows[doc[first]], start[first] - offsets[doc[first]]
    out["content"] = hashes(running, start[first], start[first] + out["strings"] + length - 1) ^ (anchor[first] - start[first]).astype(np.uint64)
    return out


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is known of each segment once all with its core have met; those without a partner are left out."""
    own = unpacked(batches, SEGMENT)
    if not len(own):
        return
    own = own[np.lexsort((own["start"], own["row"], own["content"], own["key"]))]
    new_key = np.diff(own["key"], prepend=~own["key"][:1]) != 0
    new = new_key | (np.diff(own["content"], prepend=~own["content"][:1]) != 0)
    group, key = np.cumsum(new) - 1, np.cumsum(new_key) - 1
    copies, different = np.bincount(group)[group], np.bincount(key[new])[key]
    for kind, chosen in ((REPEATED, copies > 1), (COMPARED, new & (different > 1) & (different <= MOST_SEGMENTS)), (SPREAD, new & (different > MOST_SEGMENTS))):
        part = own[chosen]
        yield pa.record_batch([pa.array(part["row"]), pa.array(part["start"]), pa.array(part["strings"]), pa.array(np.full(len(part), kind, np.int32)), pa.array(part["key"].view(np.int64))], [field.split()[0] for field in MARKS.split(", ")])


def _texts_of(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Texts of segments to compare, and the packed strings of those to spread."""
    for batch in batches:
        wanted, strings = [], []
        for row, text, marks in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), batch.column("marks").to_pylist(), strict=True):
            raw = text.encode()
            spread = [m for m in marks if m["kind"] == SPREAD]
            wanted += [(row, m["start"], m["core"], raw[m["start"] : m["start"] + m["strings"] + length - 1]) for m in marks if m["kind"] == COMPARED]
            if spread:
                start = np.concatenate([np.arange(m["start"], m["start"] + m["strings"]) for m in spread])
                part = np.zeros(len(start), STRING)
                part["key"], part["row"], part["start"] = hashes(sums(np.frombuffer(raw, np.uint8)), start, start + length), row, start
                strings.append(part)
        names = ["row", "start", "core", "part", "bucket", "records"]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        if wanted:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*wanted, strict=True), kinds, strict=True)] + [pa.nulls(len(wanted), pa.int32()), pa.nulls(len(wanted), pa.binary())], names)
        for rows in packed(strings, buckets):
            yield pa.record_batch([*(pa.nulls(rows.num_rows, t) for t in kinds), *rows.columns], names)


def _runs(row: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Sorted places of repeated strings as (row, start, strings)."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return pa.record_batch([pa.array(row[first]), pa.array(start[first]), pa.array(np.diff(np.append(first, len(row))).astype(np.int32))], ["row", "start", "strings"])


def _in_shard(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Strings that repeat among the segments of a shard, from its suffix arrays."""
    own = sorted(((a, r, s, t) for b in batches for a, r, s, t in zip(*(b.column(name).to_pylist() for name in ("core", "row", "start", "part")), strict=True)), key=lambda x: x[:3])
    first = 0
    while first < len(own):
        last, size = first, 0
        while last < len(own) and (size < SHARD_BYTES or own[last][0] == own[last - 1][0]):
            size += len(own[last][3])
            last += 1
        part, first = own[first:last], last
        # No text holds the byte 255, so no shared string crosses from one segment into the next.
        text = np.frombuffer(b"\xff".join(x[3] for x in part), np.uint8)
        begin = np.cumsum([0, *(len(x[3]) + 1 for x in part)])
        array = suffix_array(text, length)
        repeated = common_prefixes(text, array, length) >= length
        before = np.full(len(text), -1)
        before[array[1:]] = array[:-1]
        repeated[before[repeated]] = True
        place = np.flatnonzero(repeated)
        segment = np.searchsorted(begin, place, "right") - 1
        whole = place + length < begin[segment + 1]
        place, segment = place[whole], segment[whole]
        if len(place):
            row, start = np.array([x[1] for x in part])[segment], np.array([x[2] for x in part])[segment] + place - begin[segment]
            order = np.lexsort((start, row))
            yield _runs(row[order], start[order])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that repeat among those that were spread."""
    own = np.unique(unpacked(batches, STRING))
    same = np.diff(own["key"]) == 0
    own = own[np.append(same, False) | np.insert(same, 0, False)] if len(own) else own
    own = own[np.lexsort((own["start"], own["row"]))]
    if len(own):
        yield _runs(own["row"], own["start"])


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere: (row, start, strings), ``row`` as in ``docs``."""
    buckets = bucket_count(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed((segments(data, offsets, rows.column("row").to_numpy(), length) for rows, data, offsets in texts(batches)), buckets)

    marks = cut(docs.mapInArrow(find, PACKED).repartition("bucket").mapInArrow(_judged, MARKS))
    open_marks = marks.where(F.col("kind") != REPEATED).groupBy("row").agg(F.collect_list(F.struct("start", "strings", "kind", "core")).alias("marks"))
    parts = cut(docs.join(open_marks, "row").select("row", "text", "marks").mapInArrow(lambda batches: _texts_of(batches, length, buckets), "row long, start long, core long, part binary, bucket int, records binary"))
    runs = "row long, start long, strings int"
    compared = parts.where("part is not null").select("core", "row", "start", "part").repartition("core").mapInArrow(lambda batches: _in_shard(batches, length), runs)
    spread = parts.where("records is not null").select("bucket", "records").repartition("bucket").mapInArrow(_counted, runs)
    return marks.where(F.col("kind") == REPEATED).select("row", "start", "strings").unionByName(compared).unionByName(spread)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` as column ``row``, with what is left of their texts.

    ``kept`` holds the remaining bytes (UTF-8, but a removed run may begin or
    end inside a code point), ``n_bytes``, ``n_removed`` and ``n_spans`` the
    text's length, the bytes removed and the runs they form.  Strings never
    cross documents and are judged on the texts as given.  A null text is
    empty; repeated rows count as different places, so they lose their texts.
    """
    own = docs.select(F.struct("*").alias("whole"), F.xxhash64("doc_id", "text").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = repeated_strings(own.select("row", "text"), length).groupBy("row").agg(F.collect_set(F.struct("start", "strings")).alias("found"))
    joined = own.join(found, "row", "left").select("whole", "text", "found")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist(), strict=True):
                raw, kept, end, removed, spans = text.encode(), [], 0, 0, 0
                for start, stop in sorted((x["start"], x["start"] + x["strings"] + length - 1) for x in found or []):
                    spans += start > end or not removed
                    kept.append(raw[end:start])
                    removed += max(0, stop - max(start, end))
                    end = max(end, stop)
                out.append((b"".join([*kept, raw[end:]]), len(raw), removed, spans))
            columns = zip(*out, strict=True) if out else [()] * 4
            yield pa.record_batch([batch.column("whole"), *(pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64()), strict=True))], ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = StructType([*docs.select(F.struct("*").alias("row")).schema, *StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")])
    return joined.mapInArrow(remove, kind)


def remaining_text(text: Column) -> Column:
    """``text`` without the removed bytes of a row of ``without_repeats``; what is left of a cut code point goes too."""
    return F.when(F.col("n_removed") > 0, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")).otherwise(text)


def shortened(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` with repeated strings taken out of ``text``, and ``n_chars`` to match where there is one.

    Bytes of a code point that lost others go too.  A null text stays null.
    """
    left = without_repeats(docs, length).select("row.*", remaining_text(F.col("row.text")).alias("kept text"), F.col("n_removed").alias("removed bytes"))
    changed = {"text": F.col("kept text")} | ({"n_chars": F.when(F.col("removed bytes") > 0, F.length("kept text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return left.select(*(changed[name].alias(name) if name in changed else F.col(f"`{name}`") for name in docs.columns))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and what is left of it, with its hash."""
    left = without_repeats(stored(spark, root, "documents").select("doc_id", "text"))
    return left.select(F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), remaining_text(F.col("row.text")).alias("text"))
