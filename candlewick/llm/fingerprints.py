"""Document fingerprints from the terms that characterise a text (I-Match).

Terms that stand in too many or too few documents say little about a text, so
only those within a band of inverse document frequency count.  The lexicon is
split into random subsets; the distinct terms of a document that fall into a
subset are sorted and hashed together.  A changed word spoils the hash of one
subset only, so the share of equal hashes tells how alike two texts are.

How finely the lexicon is split follows the number of terms in the document,
for one or two terms per subset: 32 subsets are hashed at that level and at
the next finer one, so that texts of similar length always share a level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.counting import SLOTS, document_frequencies
from candlewick.llm.tables import cut, stored
from candlewick.llm.textbytes import LETTERS_DIGITS, char_starts, joined, mix, texts, words

#: Lowest and highest inverse document frequency, ln(documents / documents with the term), that counts.
BAND = (2.0, 8.0)
#: A document with fewer terms in the band uses all its terms.
LEAST_TERMS = 6
SUBSETS = 32

RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


class Prints(NamedTuple):
    """Level and subset hashes (0 for a subset without terms) at it and the next, for each text."""

    level: np.ndarray
    hashes: np.ndarray

    def text(self, k: int) -> str:
        return f"{self.level[k]:02x}" + self.hashes[k].astype(">u2").tobytes().hex()


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Which slots hold terms within the band."""
    seen = document_frequencies(docs, lambda data, offsets: words(data, offsets, LETTERS_DIGITS))
    rarity = np.log(max(docs.count(), 1) / np.maximum(seen, 1))
    return (seen > 0) & (rarity >= band[0]) & (rarity <= band[1])


def prints(data: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> Prints:
    """Fingerprints of whole texts."""
    docs = len(offsets) - 1
    found = words(data, offsets, LETTERS_DIGITS)
    order = np.lexsort((found.hash, found.doc))
    doc, term = found.doc[order], found.hash[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])
    doc, term = doc[new], term[new]
    kept = known[(term % np.uint64(SLOTS)).astype(np.int64)]
    few = np.bincount(doc[kept], minlength=docs) < LEAST_TERMS
    kept |= few[doc]
    doc, term = doc[kept], mix(term[kept] + np.uint64(1))
    level = np.maximum(np.floor(np.log2(np.maximum(np.bincount(doc, minlength=docs), 1))).astype(np.int64), SUBSETS.bit_length() - 1)
    out = np.zeros((2, docs * SUBSETS), np.uint16)
    for k in (0, 1):
        subset = term & ((np.uint64(1) << (level[doc] + k).astype(np.uint64)) - np.uint64(1))
        inside = subset < SUBSETS
        place = doc[inside] * SUBSETS + subset[inside].astype(np.int64)
        start = np.flatnonzero(np.diff(np.sort(place), prepend=-1))
        order = np.argsort(place, kind="stable")
        if len(start):
            total = mix(np.add.reduceat(mix(term[inside][order]), start))
            out[k, place[order][start]] = (total % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
    return Prints(level, np.hstack(out.reshape(2, docs, SUBSETS)))


def likeness(a: Prints, b: Prints) -> np.ndarray:
    """Share of equal hashes among the subsets of which either text has terms; 1 for equal, 0 for texts of unlike length."""
    gap = b.level - a.level
    left, right = a.hashes.reshape(-1, 2, SUBSETS), b.hashes.reshape(-1, 2, SUBSETS)
    one = np.where((gap > 0)[:, None], left[:, 1], left[:, 0])
    two = np.where((gap < 0)[:, None], right[:, 1], right[:, 0])
    some = ((one > 0) | (two > 0)).sum(axis=1)
    same = ((one == two) & (one > 0)).sum(axis=1)
    return np.where(np.abs(gap) > 1, 0.0, np.where(some > 0, same / np.maximum(some, 1), (a.hashes == b.hashes).all(axis=1)))


def _compared(batches: Iterator[pa.RecordBatch], known: np.ndarray, ends: bool) -> Iterator[pa.RecordBatch]:
    """Fingerprint texts and their edited forms against the next row.

    With ``ends``, the first and last row of partition p also come back with
    their text and the places 2p and 2p + 1, since the last one's successor
    lies in another partition.
    """
    pending: tuple[int | None, bytes] | None = None
    opening: tuple[int | None, bytes] | None = None

    def result(ids: list[int | None], plain: list[bytes]) -> pa.RecordBatch:
        """Rows for all texts but the last."""
        data, offsets = joined(plain)
        starts = np.flatnonzero(char_starts(data)) if len(data) else np.zeros(0, np.int64)
        begin = np.searchsorted(starts, offsets)
        chars, starts = np.diff(begin), np.append(starts, len(data))
        cut_off = chars[:-1] // 4
        keep = starts[begin[1:-1] - cut_off] - offsets[:-2]
        take = starts[begin[1:-1] + np.minimum(cut_off, chars[1:])] - offsets[1:-1]
        edited = [text[:k] + after[:t] for text, after, k, t in zip(plain, plain[1:], keep.tolist(), take.tolist(), strict=False)]
        own, changed = prints(data, offsets, known), prints(*joined(edited), known)
        first, following = Prints(own.level[:-1], own.hashes[:-1]), Prints(own.level[1:], own.hashes[1:])
        rows = range(len(edited))
        columns = [pa.array(ids[:-1], pa.int64()), pa.array(chars[:-1], pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in edited], pa.string()), pa.array([own.text(k) for k in rows], pa.string()), pa.array([changed.text(k) for k in rows], pa.string()), pa.array(likeness(first, changed), pa.float64()), pa.array(likeness(first, following), pa.float64())]
        names = [field.split()[0] for field in RESULT.split(", ")]
        if ends:
            columns, names = [*columns, pa.nulls(len(edited), pa.int64()), pa.nulls(len(edited), pa.binary())], [*names, "place", "text"]
        return pa.record_batch(columns, names)

    for rows, data, offsets in texts(batches):
        raw, ids = data.tobytes(), rows.column("doc_id").to_pylist()
        plain = [raw[a:b] for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False)]
        if pending is None:
            opening = (ids[0], plain[0])
        else:
            ids, plain = [pending[0], *ids], [pending[1], *plain]
        pending = (ids[-1], plain[-1])
        if len(plain) > 1:
            yield result(ids, plain)
    if ends and pending and opening:
        part = TaskContext.get().partitionId()
        both = [opening, pending]
        blank = [pa.nulls(2, kind) for kind in (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())]
        yield pa.record_batch([pa.array([x[0] for x in both], pa.int64()), *blank, pa.array([2 * part, 2 * part + 1], pa.int64()), pa.array([x[1] for x in both], pa.binary())], [*(field.split()[0] for field in RESULT.split(", ")), "place", "text"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and the same text with its last quarter replaced.

    The last floor(n / 4) code points give way to as many first ones of the
    next document by ``doc_id`` (nulls last; after the last comes the first).
    ``near_edited`` and ``near_next`` compare the document's fingerprint with
    that of the edited text and that of the next document.  A null text is
    empty; every row gives a row, and equal texts have equal fingerprints.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = source.sparkSession.sparkContext.broadcast(lexicon(source))
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_docs = source.orderBy(*order)
    rows = cut(sorted_docs.mapInArrow(lambda batches: _compared(batches, known.value, True), RESULT + ", place long, text binary"))
    edges = rows.where("text is not null").select("doc_id", "place", F.col("text").cast("string").alias("text"))
    return rows.where("text is null").drop("place", "text").unionByName(_joints(edges, known))


def _joints(edges: DataFrame, known) -> DataFrame:
    """Results for the last row of each partition, whose successor is the first row of the next one that holds any.

    Only the places of the partitions are put in order together; the texts meet in pairs.
    """
    places = Window.partitionBy(F.lit(0)).orderBy("place")
    following = F.coalesce(F.lead("place").over(places), F.first("place").over(places))
    heads = edges.where("place % 2 = 0")
    links = heads.select((F.col("place") + 1).alias("place"), following.alias("next_place"))
    after = heads.select(F.col("place").alias("next_place"), F.col("doc_id").alias("next_id"), F.col("text").alias("next_text"))
    pairs = edges.join(links, "place").join(after, "next_place").select("doc_id", "text", "next_id", "next_text")

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, plain = ([batch.column(name)[k].as_py() for name in names] for names in (("doc_id", "next_id"), ("text", "next_text")))
                pair = pa.record_batch([pa.array(ids, pa.int64()), pa.array(plain, pa.string())], ["doc_id", "text"])
                yield from _compared(iter([pair]), known.value, False)

    return pairs.mapInArrow(resolve, RESULT)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the corpus, and how they stand up to an edit."""
    return fingerprints(stored(spark, root, "documents"))
