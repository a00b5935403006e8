"""Best-fit packing of tokenised documents into training sequences.

Documents become token ids, longer ones are cut into full sequences, and the
pieces are placed by the sum-of-squares rule: each goes to the open sequence
for which the squared counts of open sequences per residual gap become
smallest.  That keeps gaps of every size at hand, so nearly every sequence
ends up full.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.tables import cut, stored

#: How the byte-level BPE vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
PIECES_PER_TASK = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_encodings: dict[tuple, object] = {}


class Vocabulary(NamedTuple):
    """The contents of a rank file and of the JSON file of the same vocabulary beside it ('' if there is none), and a short key for both."""

    ranks: bytes
    whole: str
    key: tuple[int, int]


def vocabulary_of(ranks_file: str) -> Vocabulary:
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    path, whole = os.path.splitext(ranks_file)[0] + ".json", ""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            whole = file.read()
    return Vocabulary(ranks, whole, (zlib.crc32(ranks), zlib.crc32(whole.encode())))


def _encoding(vocabulary: Vocabulary):
    """The fast tokenizer of a rank file, built once per Python worker; marks such as an end of text are one token each."""
    import tiktoken

    if vocabulary.key not in _encodings:
        added = {token["content"]: token["id"] for token in json.loads(vocabulary.whole)["added_tokens"]} if vocabulary.whole else {}
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
        _encodings[vocabulary.key] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=added)
    return _encodings[vocabulary.key]


def token_ids(text: str, vocabulary: Vocabulary) -> np.ndarray:
    """Token ids of a text.

    The fast tokenizer gives up on white space of a million characters and
    more; the slower one of the JSON file gives the same ids and takes it.
    """
    try:
        return _encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        if not vocabulary.whole:
            raise
        from tokenizers import Tokenizer

        key = "slow", *vocabulary.key
        if key not in _encodings:
            _encodings[key] = Tokenizer.from_str(vocabulary.whole)
        return np.array(_encodings[key].encode(text, add_special_tokens=False).ids, np.uint32)


def pieces(docs: DataFrame, ranks_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of every document: its ids and an end mark, cut into ``capacity`` tokens.

    Only the first piece of a document may be shorter.  A null text is empty
    and gives one piece, the end mark.  Repeated rows each give their pieces.
    An added token that a text spells out is one token.
    """
    contents = docs.sparkSession.sparkContext.broadcast(vocabulary_of(ranks_file))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = contents.value
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(token_ids(text.as_py() or "", vocabulary), END_OF_DOCUMENT).astype("<u4")
                places = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                out += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(places, places[1:], strict=False))]
            columns = list(zip(*out, strict=True)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(tokenise, PIECES)


class SumOfSquares:
    """Places items of 1 to ``capacity`` tokens one by one; memory holds the open sequences only."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open = np.zeros(capacity + 1, np.int64)  # sequences per gap; full and untouched ones don't count
        self.by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it at which an item of ``length`` goes."""
        before, after = self.open[length:], self.open[: self.capacity + 1 - length]
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        change[-1] = 2 * after[-1] + 1
        if before[0]:
            change[0] = 1 - 2 * before[0]
        left = int(change.argmin())
        gap = left + length
        if gap == self.capacity:
            sequence, self.sequences = self.sequences, self.sequences + 1
        else:
            sequence = self.by_gap[gap].pop()
            self.open[gap] -= 1
        if left:
            self.by_gap[left].append(sequence)
            self.open[left] += 1
        return sequence, self.capacity - gap


def pack(items: DataFrame, capacity: int = SEQUENCE_TOKENS, per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored items with a ``length`` of 1 to ``capacity``.

    Items are dealt out evenly, about ``per_task`` to a task whatever their
    number; each task packs its own, longest first.  ``items`` must be
    written (see ``cut``), so that a task that runs again gets the same rows.
    """
    tasks = max(1, round(items.count() / per_task))
    types = pa.int64()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = SumOfSquares(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield batch.append_column("sequence_id", pa.array([first + s for s, _ in places], types)).append_column("offset", pa.array([o for _, o in places], types))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in items.dtypes) + ", sequence_id long, offset long"
    return items.repartition(tasks).sortWithinPartitions(F.desc("length"), F.xxhash64(*items.columns)).mapInArrow(place, schema)


def packed_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Pack all documents; ``ranks_file`` defaults to the byte-level BPE ranks in ``$TOKENIZER_DIR``."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(cut(pieces(docs, ranks_file)))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packed_documents(stored(spark, root, "documents"))
