"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents.  A document's virtual
finish time is the number of tokens its source has sent up to its end, divided
by the source's target.  Sorting all documents by that time interleaves the
sources in proportion to their targets, and since every source reaches its
target at time 1, cutting the order there spends exactly the total budget.

Only DataFrame operations are used.  A source may hold any share of the rows:
its running sum is taken over slots of the shuffled order, whose totals are
summed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import stored

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
EPOCHS = 2
SLOTS = 4096

KEY = ["name", "missing"]


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE, epochs: int = EPOCHS) -> DataFrame:
    """Add each source's ``target`` to rows of (name, missing, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn and
    share ``budget_share`` of all tokens.  No target exceeds ``epochs`` times
    its source; what is over goes to the others by weight.  With the sources
    sorted by cap per weight, the common level is the highest of those that
    arise when all sources before one are capped.  One row per source: these
    windows hold as many rows as there are sources.
    """
    every = Window.partitionBy(F.lit(0))
    by_name, by_cap = every.orderBy("missing", "name"), every.orderBy(F.col("cap") / F.col("weight"), "missing", "name")
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    capped = weighed.withColumn("cap", F.col("source_size") * F.lit(float(epochs)))
    left = F.sum("source_size").over(every) * budget_share - F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return capped.withColumn("level", level).withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight"))).drop("weight", "cap", "level")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE, epochs: int = EPOCHS) -> DataFrame:
    """The rows of ``docs`` as column ``row``, in the order of the mix.

    ``size`` is a row's number of words, ``taken`` how many of them the mix
    takes over all ``epochs``, ``finish_time`` when its first copy ends.  The
    document at which a source reaches its target is cut there, so the words
    taken from a source add up to its target, rounded.  Documents that the mix
    does not reach have taken 0.  Order and result depend on the rows alone.
    """
    order = F.xxhash64("row.doc_id", "size", "name")
    sized = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size"), F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("missing"))
    queued = sized.withColumn("shuffled", order).withColumn("slot", F.shiftright("shuffled", 64 - SLOTS.bit_length() + 1))

    in_slot = docs.select(F.struct("doc_id").alias("row"), word_count(F.col("text")).alias("size"), F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("missing"))
    slots = in_slot.withColumn("slot", F.shiftright(order, 64 - SLOTS.bit_length() + 1)).groupBy(*KEY, "slot").agg(F.sum("size").alias("slot_size"))
    sources = targets(slots.groupBy(*KEY).agg(F.sum("slot_size").alias("source_size")), weights, budget_share, epochs)
    earlier = Window.partitionBy(*KEY).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    ledger = slots.withColumn("before", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0))).drop("slot_size").join(sources, KEY)

    running = Window.partitionBy(*KEY, "slot").orderBy("shuffled", "row.doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    timed = queued.withColumn("sent", F.sum("size").over(running)).join(ledger, [*KEY, "slot"])
    end = F.col("before") + F.col("sent")
    served = [F.least("size", F.greatest(F.lit(0), F.round("target").cast("long") - F.col("source_size") * k - end + F.col("size"))) for k in range(epochs)]
    return timed.select("row", "size", "source_size", "target", sum(served[1:], served[0]).alias("taken"), F.when(F.col("target") > 0, end / F.col("target")).alias("finish_time")).orderBy("finish_time", "row.doc_id")


def whole_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: each document as often as the mix takes it, rounded to whole copies."""
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mix(docs).withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document of the corpus."""
    docs = stored(spark, root, "documents").select("doc_id", "text", "source")
    return mix(docs).select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken")
