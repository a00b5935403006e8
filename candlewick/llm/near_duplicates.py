"""N-gram Jaccard join: documents that share most of their five-word shingles.

Two documents link when their sets of distinct shingles have a Jaccard
similarity of at least 0.75.  The join is exact and never compares all pairs.
Shingles are brought into one global order, frequent ones last.  Documents
with equal sets form a class, which takes part once.  Linked classes share one
of the first shingles of their ordered sets (their prefixes), are of similar
size, and have enough left after the first shingle that they share.  Near copies
share dozens of shingles in a row; they are paired where such a row begins, not
at every shingle of it.  Only these pairs are compared on their texts.

A shingle that stands in the prefixes of many classes, as in large groups of
edited copies, first pairs each class with a few others.  The classes that
these links don't connect yet are paired in a second step, so that no link
between components is lost.  There, the place of a shared shingle and the sizes
of both sets rule out most pairs before they are formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.buckets import PACKED, bucket_count, packed, unpacked
from candlewick.llm.components import components
from candlewick.llm.counting import commonness
from candlewick.llm.tables import cut, stored
from candlewick.llm.textbytes import NOT_SPACE, Words, counted, mix, texts, words

SHINGLE = 5
#: Similarity from which documents link, in hundredths.
SIMILAR = 75
#: Classes that share a shingle and are all paired with each other; of more, each is paired with a few at first:
#: those next to it in size, and those likely to resemble most.
ALL_PAIRS = 64
NEIGHBOURS = 4
HUBS = 4
#: Classes of a shingle that are joined with as many others at a time, and entries that are stored in one row.
BLOCK = 4096

#: 64-bit numbers of a set's sketch, and sets that are sketched at once.
SKETCH, SKETCHED = 16, 2048

ENTRY = np.dtype([("key", "<u8"), ("set", "<i8"), ("size", "<u4"), ("place", "<u4")])
#: An entry with a hash of the shingle before it.
FOLLOWING = np.dtype([*ENTRY.descr, ("before", "<u4")])

PAIR = np.dtype([("a", "<i8"), ("b", "<i8")])
#: Slots for the rows whose texts are compared; a list of them stays small at any number of rows.
ROW_SLOTS = 1 << 20


class Items(NamedTuple):
    doc: np.ndarray
    hash: np.ndarray


def shingles(data: np.ndarray, offsets: np.ndarray) -> Items:
    """All shingles in order of their documents; of a document with fewer words, the whole sequence."""
    found: Words = words(data, offsets, NOT_SPACE)
    docs = len(offsets) - 1
    bounds = counted(found.doc, docs)
    hashes = np.concatenate([found.hash, np.zeros(SHINGLE, np.uint64)])
    place = np.arange(len(found.hash))
    end = bounds[found.doc + 1] if len(place) else place
    first = bounds[found.doc] if len(place) else place
    begins = (place + SHINGLE <= end) | (place == first)
    place, end, doc = place[begins], end[begins], found.doc[begins]
    total = np.zeros(len(place), np.uint64)
    for k in range(SHINGLE):
        total = mix(total + np.where(place + k < end, hashes[place + k], np.uint64(k + 1)) + np.uint64(k))
    return Items(doc, total)


def ordered_sets(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document in the global order, their offsets, and a hash of each set (0: empty)."""
    docs = len(offsets) - 1
    found = shingles(data, offsets)
    key = (rarity[(found.hash % np.uint64(len(rarity))).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (found.hash >> np.uint64(8))
    order = np.lexsort((key, found.doc))
    doc, key = found.doc[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    doc, key = doc[new], key[new]
    bounds = counted(doc, docs)
    total = np.zeros(docs, np.uint64)
    some = np.diff(bounds) > 0
    if len(key):
        total[some] = mix(np.add.reduceat(mix(key), bounds[:-1][some])) | np.uint64(1)
    return key, bounds, total.view(np.int64)


def sketches(key: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of ``SKETCH`` numbers for each set; each of its shingles flips one of their bits.

    Two sketches differ in no more bits than the sets do in shingles.
    """
    docs, bits = len(bounds) - 1, 64 * SKETCH
    bit = (mix(key) % np.uint64(bits)).astype(np.int64) + np.repeat(np.arange(docs), np.diff(bounds)) * bits
    odd = np.bincount(bit, minlength=docs * bits).astype(np.uint8) & 1
    return np.packbits(odd.reshape(docs, bits), axis=1, bitorder="little").view(np.int64)


def _prefixes(batches: Iterator[pa.RecordBatch], rarity: np.ndarray) -> Iterator[np.ndarray]:
    """The first shingles of each set, of which linked sets share one."""
    for _, data, offsets in texts(batches):
        key, bounds, sets = ordered_sets(data, offsets, rarity)
        size = np.diff(bounds)
        doc = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(key)) - bounds[doc]
        kept = place <= size[doc] + (-SIMILAR * size[doc]) // 100
        out = np.zeros(int(kept.sum()), FOLLOWING)
        out["key"], out["set"], out["size"], out["place"] = key[kept], sets[doc[kept]], size[doc[kept]], place[kept]
        out["before"] = (mix(np.roll(key, 1)) >> np.uint64(32))[kept]
        yield out


def _begins(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the shingle of these entries may be the first that two sets share, if they are similar enough.

    The first one follows different shingles, and enough of both sets is left from there on.
    """
    size_a, size_b = a["size"].astype(np.int64), b["size"].astype(np.int64)
    left = np.minimum(size_a - a["place"], size_b - b["place"])
    return ((a["before"] != b["before"]) | (a["place"] == 0) | (b["place"] == 0)) & ((100 + SIMILAR) * left >= SIMILAR * (size_a + size_b))


def _pairs(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidate pairs of the classes in a partition, and for shingles of many classes their entries."""
    entries = entries[np.lexsort((entries["set"], entries["size"], entries["key"]))]
    new = np.ones(len(entries), bool)
    new[1:] = (entries["key"][1:] != entries["key"][:-1]) | (entries["set"][1:] != entries["set"][:-1])
    entries = entries[new]
    start = np.flatnonzero(np.concatenate([[True], entries["key"][1:] != entries["key"][:-1]])) if len(entries) else np.zeros(0, np.int64)
    length = np.diff(np.append(start, len(entries)))
    shared = np.repeat(length > 1, length)
    end = np.repeat(start + length, length)
    first = np.repeat(start, length)
    long = np.repeat(length > ALL_PAIRS, length)
    out = []
    left = np.flatnonzero(shared)
    for step in range(1, ALL_PAIRS):
        left = left[(left + step < end[left]) & (~long[left] | (step <= NEIGHBOURS))]
        if not len(left):
            break
        fits = left[_begins(entries[left], entries[left + step])]
        out.append((fits, fits + step))
    own = np.flatnonzero(long)
    # The fewer rare shingles come before the shared one, the fewer edits a copy has, and the more others it resembles.
    central = own[np.lexsort((entries["place"][own] / entries["size"][own], entries["key"][own]))]
    rank = np.zeros(len(entries), np.int64)
    rank[central] = np.arange(len(own)) - np.searchsorted(own, first[own])
    for hub in range(HUBS):
        others = central[rank[central] > hub]
        hubs = central[np.searchsorted(own, first[others]) + hub]
        lower, upper = np.minimum(hubs, others), np.maximum(hubs, others)
        fits = (upper - lower > NEIGHBOURS) & _begins(entries[lower], entries[upper])
        out.append((lower[fits], upper[fits]))
    pairs = np.zeros(sum(len(a) for a, _ in out), PAIR)
    if len(pairs):
        a, b = (np.concatenate(side) for side in zip(*out, strict=True))
        pairs["a"], pairs["b"] = np.minimum(entries["set"][a], entries["set"][b]), np.maximum(entries["set"][a], entries["set"][b])
    return np.unique(pairs), entries[long][[*ENTRY.names]].astype(ENTRY)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) as ``_pairs`` gives them; the entries of shingles of many classes packed (many)."""
    pairs, many = _pairs(unpacked(batches, FOLLOWING))
    yield pa.record_batch([pa.array(pairs["a"]), pa.array(pairs["b"]), pa.nulls(len(pairs), pa.binary())], ["a", "b", "many"])
    for group in (many[k : k + BLOCK] for k in range(0, len(many), BLOCK)):
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([group.tobytes()])], ["a", "b", "many"])


def _similar(batches: Iterator[pa.RecordBatch], rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose texts are similar enough."""
    for batch in batches:
        sets = []
        for name in ("text_a", "text_b"):
            own: list[np.ndarray] = []
            for _, data, offsets in texts([batch], name):
                key, bounds, _ = ordered_sets(data, offsets, rarity)
                own += np.split(key, bounds[1:-1])
            sets.append(own)
        linked = []
        for a, b in zip(*sets, strict=True):
            both = np.sort(np.concatenate([a, b]))
            common = int((both[1:] == both[:-1]).sum())
            linked.append(100 * common >= SIMILAR * (len(both) - common))
        yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, rarity) -> DataFrame:
    """The pairs of sets (a, b) that are similar enough, judged on the text of one document of each."""
    pairs = cut(pairs)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = cut(classes.join(ends, "set").select("set", F.col("row").alias("wanted")))
    slot = F.pmod("wanted", F.lit(ROW_SLOTS)).alias("slot")
    # Most texts are left where they are: only those in a wanted slot are dealt out for the join.
    near = docs.select(F.xxhash64("doc_id", "text").alias("wanted"), "text").join(F.broadcast(wanted.select(slot).distinct()), F.pmod("wanted", F.lit(ROW_SLOTS)) == F.col("slot"), "left_semi")
    own = cut(near.join(wanted, "wanted").select("set", "text").groupBy("set").agg(F.min("text").alias("text")))
    left, right = (own.select(F.col("set").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    return cut(pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(lambda batches: _similar(batches, rarity.value), "a long, b long"))


def _reaching(entries: DataFrame) -> DataFrame:
    """Add ``reach`` to (key, set, size, place): the largest set that may be similar to this one if this is the first shingle they share."""
    return entries.withColumn("reach", F.floor((F.col("size") - F.col("place")) * (100 + SIMILAR) / SIMILAR + 1e-6) - F.col("size"))


def _across(entries: DataFrame) -> DataFrame:
    """(a, b) for each shingle that two classes of different components share, if it may be the first one and they similar.

    Classes of a shingle are split by size, then into blocks.  Each pair of
    blocks is joined by itself, so no task holds all classes of a shingle.
    Those of its largest component are only paired with others.
    """
    cell = ["key", "band"]
    roots = entries.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots"))
    split = cut(entries.join(roots.where("roots > 1"), "key").withColumn("apart", F.col("root") != F.col("main")).drop("main", "roots", "place"))
    # Similar sets differ in size by less than a factor of two, so a larger one lies in the same band or the next.
    larger = split.withColumn("band", F.length(F.bin("size")))
    most = F.least("reach", F.floor(F.col("size") * 100 / SIMILAR + 1e-6))
    smaller = split.where("reach >= size").withColumn("band", F.explode(F.array_distinct(F.array(F.length(F.bin("size")), F.length(F.bin(most))))))

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        least = left.groupBy(*cell).agg(F.min("size").alias("least"), F.ceil(F.count("*") / BLOCK).alias("lefts"))
        right = right.join(least, cell).where("reach >= least")
        blocks = right.groupBy(*cell).agg(F.first("lefts").alias("lefts"), F.ceil(F.count("*") / BLOCK).alias("rights"))
        own, every = F.xxhash64("set"), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        a = left.join(blocks, cell).select(*cell, F.pmod(own, "lefts").alias("left"), every("rights").alias("right"), *(F.col(name).alias(f"{name}_a") for name in ("set", "size", "root", "reach", "sketch")))
        b = right.drop("lefts").join(blocks, cell).select(*cell, every("lefts").alias("left"), F.pmod(own, "rights").alias("right"), *(F.col(name).alias(f"{name}_b") for name in ("set", "size", "root", "reach", "sketch")))
        differ = " + ".join(f"bit_count(sketch_a.s{k} ^ sketch_b.s{k})" for k in range(SKETCH))
        fits = f"root_a <> root_b and (size_a < size_b or size_a = size_b and set_a < set_b) and size_b <= reach_a and size_a <= reach_b and 100 * size_a >= {SIMILAR} * size_b"
        fits += f" and {differ} <= size_a + size_b - 2 * ceil((size_a + size_b) * {SIMILAR} / {100 + SIMILAR} - 1e-6)"
        return a.join(b, [*cell, "left", "right"]).where(fits).select(F.col("set_a").alias("a"), F.col("set_b").alias("b"))

    return joined(smaller.where("apart"), larger).unionByName(joined(smaller.where("not apart"), larger.where("apart")))


def _unconnected(many: DataFrame, found: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (a, b) worth comparing among classes that share frequent shingles and lie in different components so far.

    Pairs whose first shared shingle is not frequent were judged before.
    ``known`` holds the ``sketch`` of each set, which rules out most pairs.
    """
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("many"):
                own = np.frombuffer(value.as_buffer(), ENTRY)
                yield pa.record_batch([pa.array(own[name].astype(np.int64)) for name in ENTRY.names], list(ENTRY.names))

    rows = many.select("many").mapInArrow(members, "key long, set long, size long, place long")
    rooted = _reaching(rows).join(found.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    return _across(rooted.join(known, "set")).distinct()


class Joined(NamedTuple):
    """Every document with its set, and every set with its ``root`` and the ``best`` of its documents."""

    documents: DataFrame
    sets: DataFrame


def join(docs: DataFrame) -> Joined:
    """Find all links between the documents of ``docs`` (doc_id, text) and the components they form."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(commonness(docs, shingles))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts(batches, rows=SKETCHED):
            key, bounds, sets = ordered_sets(data, offsets, rarity.value)
            sketch = pa.StructArray.from_arrays([pa.array(part) for part in sketches(key, bounds).T.copy()], names)
            yield pa.record_batch([rows.column("doc_id"), rows.column("row"), pa.array(np.diff(bounds)), pa.array(sets, mask=sets == 0), sketch], ["doc_id", "row", "n_shingles", "set", "sketch"])

    names = [f"s{k}" for k in range(SKETCH)]
    kind = f"doc_id long, row long, n_shingles long, set long, sketch struct<{','.join(f'{name}:long' for name in names)}>"
    described = cut(docs.withColumn("row", F.xxhash64("doc_id", "text")).mapInArrow(describe, kind))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("best")
    classes = described.where("set is not null").groupBy("set").agg(best)
    rows = classes.select("set", "best.row")
    buckets = bucket_count(docs)
    prefixes = docs.select("text").mapInArrow(lambda batches: packed(_prefixes(batches, rarity.value), buckets), PACKED)
    candidates = cut(prefixes.repartition("bucket").mapInArrow(_joined, "a long, b long, many binary"))

    linked = links(candidates.where("many is null").select("a", "b").distinct(), rows, docs, rarity)
    roots = components(linked)
    many = candidates.where("many is not null")
    if not many.isEmpty():
        known = described.where("set is not null").dropDuplicates(["set"]).select("set", "sketch")
        late = cut(_unconnected(many, roots, known))
        if not late.isEmpty():
            roots = components(linked.unionByName(links(late, rows, docs, rarity)))
    return Joined(described, classes.join(roots.withColumnRenamed("node", "set"), "set", "left").select("set", "best", F.coalesce("root", "set").alias("root")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``n_shingles`` and ``component_id`` for each row of (doc_id, text).

    Words are lower-cased (A-Z) and split at white space; fewer than five form
    one shingle.  ``component_id`` is the smallest ``doc_id`` that links lead
    to, the document's own included.  A null or blank text has no shingles and
    links with nothing.  Every row gives one row; repeated rows link.
    """
    documents, sets = join(docs)
    smallest = sets.groupBy("root").agg(F.min("best").alias("smallest"))
    named = sets.join(smallest, "root").select("set", F.col("smallest.doc_id").alias("component_id"))
    return documents.join(named, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component, that with the smallest ``doc_id``; texts without words all stay.

    Of rows that agree in id and text, one stays.
    """
    documents, sets = join(docs)
    kept = sets.groupBy("root").agg(F.min("best").alias("best")).select("best.row").unionByName(documents.where("set is null").select("row")).distinct()
    keyed = docs.select(F.struct("*").alias("whole"), F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("row"))
    return keyed.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("whole.*")


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The component of near duplicates that every document belongs to."""
    return near_duplicates(stored(spark, root, "documents"))
