r"""Toxicity scores from a subsequence string kernel.

Insults are rarely spelled as a word list has them: letters are left out,
doubled or put in between.  The kernel compares two words by the groups of four
letters they share as subsequences, where a group may skip a letter and then
counts less.  Signs inside a word are left out before.  A support vector machine
over this kernel tells insults from other words.  It is trained in the space
spanned by a few landmark words (Nyström's method); its decision is then one
weight per group of letters, so a text is scored in time linear in its length.

The labels say only that a document is toxic.  The words that give it away are
those of the training documents that stand in toxic ones and hardly elsewhere.
A document is as toxic as its most insulting word.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.llm import svm
from candlewick.llm.tables import cut, held_out, stored
from candlewick.llm.textbytes import NOT_SPACE, joined, texts, words

#: Labelled documents to train on: at most about so many of each label.
SAMPLE_PER_LABEL = 4000
#: Words of clean training documents to train on, and landmarks of each kind.
CLEAN_WORDS, LANDMARKS = 60_000, 150
#: Share of the toxic training documents in which a word must stand to count as an insult.
LEAST_SHARE = 0.01
#: Sets of other insults that a word must stand with before it counts as one by company: at least, and as a share of the toxic documents.
VARIED, VARIED_SHARE = 4, 0.005
#: Weight of all insults in training; a document has many more clean words, any of which could be mistaken.
POSITIVE_WEIGHT = 0.1
DECAY = 0.7
#: How far the second, third and fourth letter of a group stand from the first.
GAPS = ((1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4))
GROUPS = 1 << 20
PADDING = "     "

#: Letters in 5 bits; 0 stands for anything else.  Digits and signs that stand in for letters count as these.
CODES = np.zeros(256, np.int32)
CODES[97:123] = CODES[65:91] = np.arange(1, 27)
for sign, letter in zip(b"013457@$", b"oieastas", strict=True):
    CODES[sign] = letter - 96
CODES[128:] = 27 + np.arange(128) % 5


class Model(NamedTuple):
    """One weight per group of letters, the offset, and the logistic curve over a document's largest margin."""

    weights: np.ndarray
    offset: float
    curve: tuple[float, float]


def _norms(length: np.ndarray) -> np.ndarray:
    """Square root of the squared weights of all groups that words of that many letters hold."""
    return np.sqrt(sum(np.maximum(length - last, 0) * DECAY ** (2 * (last - 3)) for *_, last in GAPS) + 1)


def _groups(code: np.ndarray, gaps: tuple[int, int, int]) -> np.ndarray:
    """The group with those gaps that begins at each letter; ``code`` ends with four zeros."""
    n = len(code) - 4
    a, b, c = gaps
    return code[:n] << 15 | code[a : n + a] << 10 | code[b : n + b] << 5 | code[c : n + c]


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts without the signs that stand between letters."""
    kept = (CODES[data] > 0) | ~NOT_SPACE[data]
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def margins(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, offset: float) -> tuple[np.ndarray, np.ndarray]:
    """The document and the margin of every word."""
    data, offsets = _letters(data, offsets)
    found = words(data, offsets, NOT_SPACE)
    if not len(found.start):
        return found.doc, np.zeros(0)
    code = np.concatenate([CODES[data], np.zeros(4, np.int32)])
    value = np.zeros(len(data), np.float32)
    for gaps in GAPS:
        value += np.float32(DECAY ** (gaps[2] - 3)) * weights[_groups(code, gaps)]
    return found.doc, np.add.reduceat(value, found.start) / _norms(found.end - found.start) + offset


def _features(word: str) -> tuple[np.ndarray, np.ndarray]:
    """The groups of a word and their weights, scaled by its length."""
    code = CODES[np.frombuffer(word.encode(), np.uint8)]
    code = np.concatenate([code[code > 0], np.zeros(4, np.int32)])
    n = len(code) - 4
    places = np.concatenate([_groups(code, gaps) for gaps in GAPS])
    values = np.repeat([DECAY ** (gaps[2] - 3) for gaps in GAPS], n) / _norms(np.array([n]))
    whole = np.concatenate([np.arange(n) + gaps[2] < n for gaps in GAPS])
    return places[whole], values[whole].astype(np.float32)


def _kernel(some: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of words (rows) against landmarks."""
    own = [_features(word) for word in landmarks]
    known = np.unique(np.concatenate([places for places, _ in own]))
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    for k, (places, values) in enumerate(own):
        np.add.at(table[:, k], np.searchsorted(known, places), values)
    out = np.zeros((len(some), len(landmarks)), np.float32)
    for k, word in enumerate(some):
        places, values = _features(word)
        at = np.searchsorted(known, places).clip(max=len(known) - 1)
        out[k] = values @ table[np.where(known[at] == places, at, len(known))]
    return out


def _train_words(insults: list[str], others: list[str], landmarks: list[str]) -> tuple[np.ndarray, float]:
    """Weight per group and offset of the machine that tells ``insults`` from ``others``."""
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(np.float64))
    kept = values > 1e-4 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    x = _kernel(insults + others, landmarks) @ root.astype(np.float32)
    w = svm.train(x, np.repeat([1, -1], [len(insults), len(others)]).astype(np.float32), 1e-6, 500, POSITIVE_WEIGHT)
    table = np.zeros(GROUPS, np.float32)
    for word, a in zip(landmarks, root @ w[:-1], strict=True):
        places, own = _features(word)
        np.add.at(table, places, own * np.float32(a))
    return table, float(w[-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """(toxic, text) of about ``per_label`` documents of each label, none held out; documents labelled both ways stay away."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("least")).where("toxic = least").drop("least")
    sizes = {row.toxic: row.n for row in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    limit = F.when(F.col("toxic") == 1, min(1.0, per_label / sizes.get(1, 1))).otherwise(min(1.0, per_label / sizes.get(0, 1))) * 1_000_003
    return cut(docs.select("doc_id", F.concat(F.coalesce("text", F.lit("")), F.lit(PADDING)).alias("text")).join(F.broadcast(known.where(place < limit)), "doc_id").select("toxic", "text"))


def _needed(held: list[list[str]], toxic: int) -> list[str]:
    """The insults among suspicious words, given those of each of the ``toxic`` documents that holds any.

    First come words that explain all documents, each picked for the most
    documents that none before it explains.  Others are insults if those they
    stand with vary.  That leaves out harmless words that only stand in copies
    of one toxic document.
    """
    where: dict[str, set[int]] = {}
    for doc, own in enumerate(held):
        for word in own:
            where.setdefault(word, set()).add(doc)
    picked, explained = [], set()
    names = sorted(where, reverse=True)
    queue = [(-len(where[word]), k) for k, word in enumerate(names)]
    heapq.heapify(queue)
    while queue:
        before, k = heapq.heappop(queue)
        left = where[names[k]] - explained
        if len(left) == -before:
            picked.append(names[k])
            explained |= left
        elif left:
            heapq.heappush(queue, (-len(left), k))
    chosen = frozenset(picked)
    company: dict[str, set[frozenset[str]]] = {}
    for own in held:
        known = chosen.intersection(own)
        for word in own:
            company.setdefault(word, set()).add(known)
    return picked + sorted((w for w, sets in company.items() if len(sets) >= max(VARIED, VARIED_SHARE * toxic) and w not in chosen), key=lambda w: (-len(company[w]), w))


def fit(sample: DataFrame) -> Model | None:
    """Train on a sample; None if no word in it gives toxic documents away.

    Each distinct text counts once when insults are looked for, so copies of one document lend its words no weight.
    """
    different = sample.select("toxic", "text").distinct()
    sizes = {row.toxic: row.n for row in different.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    spelled = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}@$]+"))
    seen = different.select("toxic", F.explode(spelled).alias("word")).where(F.length("word").between(3, 40)).groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    telling = seen.where((F.col("bad") >= max(2, LEAST_SHARE * sizes[1])) & (F.col("bad") / sizes[1] > 20 * (F.col("good") + 0.2) / sizes[0]))
    held = different.where("toxic = 1").select(F.xxhash64("text").alias("doc"), F.explode(spelled).alias("word")).join(telling, "word").groupBy("doc").agg(F.collect_list("word").alias("words"))
    insults = _needed([row.words for row in held.select("words").collect()], sizes[1])
    if not insults:
        return None
    clean = [row.word for row in seen.where("good >= 1").select("word", "bad").orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS).collect()]
    known = set(insults)
    clean = [w for w in clean if w not in known]
    others, hardest = clean[:3000], clean[: 2 * LANDMARKS]
    for _ in range(4):
        table, offset = _train_words(insults, others, insults[:LANDMARKS] + hardest[: 2 * LANDMARKS])
        # The clean words that look most like insults join the training set.
        _, margin = margins(*joined([(w + PADDING).encode() for w in clean]), table, offset)
        hardest = [clean[k] for k in np.argsort(-margin)[:1500]]
        others = list(dict.fromkeys([*others, *hardest]))
    model = Model(table, offset, (1.0, 0.0))
    rows = sample.select("toxic", "text").mapInArrow(lambda batches: _largest(batches, model, "toxic"), "toxic int, margin double").toPandas()
    return model._replace(curve=svm.calibrate(rows["margin"].to_numpy(), rows["toxic"].to_numpy()))


def _largest(batches: Iterator[pa.RecordBatch], model: Model, *kept: str) -> Iterator[pa.RecordBatch]:
    """The columns ``kept`` and each document's largest margin; one without words gets the lowest possible."""
    for rows, data, offsets in texts(batches):
        doc, margin = margins(data, offsets, model.weights, model.offset)
        out = np.full(rows.num_rows, min(-3.0, model.offset))
        first = np.flatnonzero(np.diff(doc, prepend=-1))
        if len(first):
            out[doc[first]] = np.maximum.reduceat(margin, first)
        yield pa.record_batch([*(rows.column(name) for name in kept), pa.array(out)], [*kept, "margin"])


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a document is toxic, to the rows of (doc_id, text); the text goes.

    A null text is empty.  Without a model every score is 0.
    """
    padded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(F.coalesce("text", F.lit("")), F.lit(PADDING)).alias("text"))
    if model is None:
        return padded.select("doc_id", F.lit(0.0).alias("score"))
    a, b = model.curve
    scored = padded.mapInArrow(lambda batches: _largest(batches, model, "doc_id"), "doc_id long, margin double")
    return scored.select("doc_id", (1 / (1 + F.exp(-(F.col("margin") * a + b)))).alias("score"))


def trained(spark: SparkSession, root: str, docs: DataFrame) -> Model | None:
    """A model of the labels stored in ``root`` for ``docs``."""
    return fit(labelled_sample(docs, stored(spark, root, "labels")))


def harmless(docs: DataFrame, model: Model | None, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``."""
    if model is None:
        return docs
    a, b = model.curve
    whole = docs.select(F.struct("*").alias("row"), F.concat(F.coalesce("text", F.lit("")), F.lit(PADDING)).alias("text"))
    kind = StructType([whole.schema["row"], *StructType.fromDDL("margin double")])
    scored = whole.mapInArrow(lambda batches: _largest(batches, model, "row"), kind)
    return scored.where(1 / (1 + F.exp(-(F.col("margin") * a + b))) < limit).select("row.*")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones that are not held out."""
    docs = stored(spark, root, "documents")
    return score(docs, trained(spark, root, docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
