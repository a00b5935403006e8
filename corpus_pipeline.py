"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last one returns where their tokens lie.
Further columns pass through unread, whatever their names, and an empty table
stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.mixing import whole_documents
from candlewick.llm.near_duplicates import distinct_documents
from candlewick.llm.packing import packed_documents
from candlewick.llm.repeats import shortened
from candlewick.llm.tables import stored
from candlewick.llm.toxicity import harmless, trained
from candlewick.session import run_folder

#: Bytes from which a repeated passage goes: a multiple of 8 that nearly every passage of over 50 words reaches.
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels in ``root``, takes for harmless.

    Texts that are null or have no words hold no insult and stay.  Repeated rows
    are judged alike.  Without labels of both kinds every document stays.
    """
    return harmless(docs, trained(spark, root, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near duplicates, that with the smallest id.

    Texts that are null or have no words are like no other and stay.  Of rows
    that repeat an id and its text, one stays.
    """
    return distinct_documents(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that also stand elsewhere, in the same document included.

    A null text stays null; one that repeats as a whole becomes empty.  No row goes.
    """
    return shortened(docs, PASSAGE_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the order of the mix, as often as it takes them.

    Rows without a source form a source of their own.  Texts that are null or
    have no words add nothing to a mix of words and go.
    """
    return whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where the tokens of every document lie in the training sequences.

    A null or empty text is its end mark alone.  Each copy of a row gets a place of its own.
    """
    return packed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; what each returns is written to a folder of this run and read again."""
    docs, folder = stored(spark, root, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
