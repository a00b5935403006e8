"""Language identification: the family first, then the language within it.

Texts are described by how often each letter pair and triple stands in them.
Linear support vector machines, one for every two families, vote for the
family; one for every two languages of a family separate those that look
alike.  All are trained on a bounded sample of labelled documents and applied
to whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import svm
from candlewick.llm.tables import held_out, stored
from candlewick.llm.textbytes import LOWER, texts

FEATURES = 4096
#: Documents to train on: at most about so many of a language, and of all.
SAMPLE_PER_LANGUAGE, SAMPLE = 600, 6000
UNKNOWN = "und"

#: Language families by ISO 639-1 code; a language that isn't listed is its own family.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
}

_CODES = LOWER.copy()
_CODES[:97][~np.isin(np.arange(97), np.arange(65, 91))] = 0
_CODES[123:128] = 0


class Machine(NamedTuple):
    """Votes between labels: for each pair the weights, positive for its first label."""

    labels: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the label with most votes for each row, and how clearly it won its closest vote."""
        votes, least = np.zeros((len(x), len(self.labels))), np.full((len(x), len(self.labels)), 40.0)
        for (a, b), w in zip(self.pairs, self.weights, strict=True):
            margin = x @ w[:-1] + w[-1]
            for label, own in ((a, margin), (b, -margin)):
                votes[:, label] += (own > 0) + 0.5 * (own == 0) + 1e-3 * np.tanh(own)
                least[:, label] = np.minimum(least[:, label], own)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * np.clip(least[np.arange(len(x)), best], -13, 13)))


class Model(NamedTuple):
    """A machine for the families and one for the languages of each."""

    family: Machine
    within: list[Machine]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.family.predict(x)
        language = np.empty(len(x), object)
        for k, machine in enumerate(self.within):
            rows = np.flatnonzero(family == k)
            if len(rows):
                best, sure = machine.predict(x[rows])
                language[rows] = np.array(machine.labels, object)[best]
                score[rows] *= sure
        return language, score


def profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each hashed letter pair and triple stands in each text, square roots of shares."""
    docs = len(offsets) - 1
    code = np.concatenate([_CODES[data], np.zeros(2, np.uint8)]).astype(np.uint32)
    doc = np.repeat(np.arange(docs), np.diff(offsets))
    out = np.zeros(docs * FEATURES)
    for reach in (1, 2):
        gram = code[:-2] | code[1:-1] << np.uint32(8) if reach == 1 else code[:-2] | code[1:-1] << np.uint32(8) | code[2:] << np.uint32(16) | np.uint32(1 << 24)
        inside = code[reach - 1 : len(code) - 3 + reach] > 0
        inside[(offsets[1:, None] - np.arange(1, reach + 1)).clip(0)[offsets[1:] > 0].ravel()] = False
        place = (gram[inside] * np.uint32(2654435761)) >> np.uint32(20)
        out += np.bincount(doc[inside] * FEATURES + place, minlength=len(out))
    out = out.reshape(docs, FEATURES)
    return np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _machine(x: np.ndarray, y: np.ndarray) -> Machine:
    labels = sorted(set(y.tolist()))
    pairs = list(combinations(range(len(labels)), 2))
    weights = []
    for a, b in pairs:
        rows = (y == labels[a]) | (y == labels[b])
        weights.append(svm.train(x[rows], np.where(y[rows] == labels[a], 1, -1).astype(np.float32)))
    return Machine(labels, pairs, np.array(weights))


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, sample: int = SAMPLE) -> Model | None:
    """Train on about ``per_language`` documents of every language in ``docs``, ``sample`` in all; None without any."""
    usable = docs.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    sizes = {row.lang: row.n for row in docs.where(F.col("lang").isNotNull()).groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    each = min(per_language, sample // len(sizes))
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, each / n))])
    drawn = usable.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts(batches, rows=1000):
            x = profiles(data, offsets).astype(np.float16)
            yield pa.record_batch([rows.column("lang"), pa.array([v.tobytes() for v in x])], ["lang", "profile"])

    rows = drawn.select("lang", "text").mapInArrow(describe, "lang string, profile binary").collect()
    if not rows:
        return None
    x, y = np.array([np.frombuffer(row.profile, np.float16) for row in rows], np.float32), np.array([row.lang for row in rows], object)
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
    family = np.array([family_of.get(lang, lang) for lang in y], object)
    top = _machine(x, family)
    return Model(top, [_machine(x[family == name], y[family == name]) for name in top.labels])


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) for each row of (doc_id, held_out, text).

    ``und`` with score 0 stands for a null text, one without a letter, and for
    every text if there was nothing to learn from.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts(batches, rows=1000):
            known = rows.column("known").to_numpy(zero_copy_only=False) & (model is not None)
            language, score = np.full(rows.num_rows, UNKNOWN, object), np.zeros(rows.num_rows)
            if known.any():
                found, sure = model.predict(profiles(data, offsets))
                language[known], score[known] = found[known], sure[known]
            yield pa.record_batch([rows.column("doc_id"), rows.column("held_out"), pa.array(language, pa.string()), pa.array(score, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", "held_out", "text", has_letter(F.col("text")).alias("known")).mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = stored(spark, root, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    return identify(docs, fit(docs.where(~F.col("held_out"))))
