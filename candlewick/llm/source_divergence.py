"""How far the sources of a language differ in the words they use.

Tasks count words with Arrow's own functions: texts are lower-cased and split,
words are dictionary-encoded, and a hash aggregation gives partial counts per
language, source and word.  Merged counts are dealt out in shards by word;
every shard turns its counts into smoothed shares and adds up how much the
shares of each two sources differ.  Shares are whole billionths, so that sums
are exact and the order of the work does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import cut, stored
from candlewick.llm.textbytes import texts

#: What separates words once A-Z are lower-cased: all of ASCII but a-z.
BETWEEN = r"[\x00-\x60\x7B-\x7F]+"
#: Documents of a language that a word must stand in, and what is added to each of its counts.
LEAST_DOCUMENTS = 30
SMOOTHING = 5
#: Words reported for each source.
TOP_WORDS = 50
#: Bytes of text that are counted at once, counts that a task holds, counts in a shard, and shares compared at once.
SLICE, HELD, SHARD, STRIP = 4 << 20, 1 << 19, 1 << 18, 1 << 20

PARTIAL = "lang string, source string, term string, n long, docs long"
SHARE_STEPS = 3  # of a thousand each: billionths


def _counts(rows: pa.RecordBatch) -> pa.Table:
    """How often each word stands in a slice's documents of each (lang, source), and in how many of them."""
    split = pc.split_pattern_regex(pc.ascii_lower(rows.column("text")), BETWEEN)
    encoded = pc.dictionary_encode(pc.list_flatten(split))
    term, doc = encoded.indices, pc.list_parent_indices(split)
    in_docs = pa.table({"doc": doc, "term": term}).group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    keys = {name: pc.dictionary_encode(rows.column(name)) for name in ("lang", "source")}
    coded = in_docs.select(["term", "count_all"])
    for name, key in keys.items():
        coded = coded.append_column(name, pc.take(key.indices, in_docs.column("doc")))
    merged = coded.group_by(["lang", "source", "term"], use_threads=False).aggregate([("count_all", "sum"), ([], "count_all")])
    columns = {name: pc.take(key.dictionary, merged.column(name)) for name, key in keys.items()}
    columns |= {"term": pc.take(encoded.dictionary, merged.column("term")), "n": merged.column("count_all_sum"), "docs": merged.column("count_all")}
    table = pa.table(columns)
    return table.filter(pc.not_equal(table.column("term"), ""))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of the words in (lang, source, text); a task holds no more than about ``HELD`` of them."""
    held: list[pa.Table] = []

    def merged() -> pa.Table:
        table = pa.concat_tables(held).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
        return table.rename_columns(["lang", "source", "term", "n", "docs"])

    for rows, _, _ in texts(batches, limit=SLICE):
        held.append(_counts(rows))
        if sum(map(len, held)) > HELD:
            held = [merged()]
            if len(held[0]) > HELD // 2:
                yield from held.pop().to_batches(max_chunksize=10_000)
    if held:
        yield from merged().to_batches(max_chunksize=10_000)


def shares(counts: np.ndarray, total: np.ndarray, kinds: int) -> np.ndarray:
    """``1 + floor(10**9 (count + 5) / (total + 5 kinds))``, by long division, so that no step leaves 64 bits."""
    rest, below = counts + SMOOTHING, total + SMOOTHING * kinds
    out = np.zeros(np.broadcast(rest, below).shape, np.int64)
    for _ in range(SHARE_STEPS):
        rest = rest * 1000
        out = out * 1000 + rest // below
        rest = rest % below
    return out + 1


def _compared(rows: pa.Table, schema: pa.Schema) -> pa.Table:
    """For the words of a shard: how much the shares of each two sources differ, and where a source leads its language."""
    out = []
    for lang in pc.unique(rows.column("lang")).to_pylist():
        own = rows.filter(pc.equal(rows.column("lang"), lang))
        known, counted = own.filter(pc.is_null(own.column("term"))), own.filter(pc.is_valid(own.column("term")))
        sources, totals, kinds = known.column("source"), known.column("n").to_numpy(), known.column("docs")[0].as_py()
        terms = pc.dictionary_encode(counted.column("term").combine_chunks())
        if isinstance(terms, pa.ChunkedArray):
            terms = terms.combine_chunks()
        place = pc.index_in(counted.column("source"), value_set=sources).to_numpy()
        term, n, names = terms.indices.to_numpy(), counted.column("n").to_numpy(), terms.dictionary
        order = np.argsort(term, kind="stable")
        term, n, place = term[order], n[order], place[order]
        strip = max(1, STRIP // len(sources))
        differ = np.zeros((len(sources), len(sources)), np.int64)
        for first in range(0, len(names), strip):
            here = slice(*np.searchsorted(term, [first, first + strip]))
            counts = np.zeros((len(sources), min(strip, len(names) - first)), np.int64)
            counts[place[here], term[here] - first] = n[here]
            share = shares(counts, totals[:, None], kinds)
            lead = share - shares(counts.sum(axis=0), totals.sum(), kinds)
            for k in range(len(sources)):
                differ[k] += np.abs(share - share[k]).sum(axis=1)
            at, word = np.nonzero((counts > 0) & (lead > 0))
            out.append(_rows(lang, sources.take(pa.array(at)), "term", names.take(pa.array(word + first)), lead[at, word], schema))
        a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
        out.append(_rows(lang, sources.take(pa.array(a)), "pair", sources.take(pa.array(b)), differ[a, b], schema))
    return pa.concat_tables(out) if out else schema.empty_table()


def _rows(lang: str, source, part: str, item, value: np.ndarray, schema: pa.Schema) -> pa.Table:
    fixed = (pa.repeat(pa.scalar(text, pa.string()), len(value)) for text in (lang, part))
    return pa.table([next(fixed), source, next(fixed), item, pa.array(value)], schema=schema)


def divergence(docs: DataFrame) -> DataFrame:
    """Differences between the sources of each language in (lang, source, text): (lang, source, part, item, value, rank).

    Words are runs of letters, in which everything beyond ASCII counts as one;
    only A-Z are lower-cased.  A language keeps the words that stand in at least
    30 of its documents.  In part ``pair``, ``item`` is another source of the
    language and ``value`` the sum of absolute differences between both shares
    of each kept word, in billionths; in part ``term`` it is one of the 50 words
    by which the source exceeds its language most.  Nulls count as empty
    strings.  Sources without words take part, with equal shares for all words;
    a source that is alone in its language has no pairs.  Repeated rows count
    each time, other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    partial = docs.mapInArrow(count_words, PARTIAL)
    # One exchange: sums by source and by word both find their rows together.
    by_word = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    word = Window.partitionBy("lang", "term")
    spread = by_word.withColumn("docs", F.sum("docs").over(word)).withColumn("nth", F.row_number().over(word.orderBy("source")))
    kept = cut(spread.where(F.col("docs") >= LEAST_DOCUMENTS).select("lang", "source", "term", "n", "nth"))

    kinds = kept.where("nth = 1").groupBy("lang").agg(F.count("*").alias("docs"))
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    zero = F.lit(0).cast("long")
    totals = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(kinds, "lang", "left")
    totals = totals.select("lang", "source", F.lit(None).cast("string").alias("term"), F.coalesce("n", zero).alias("n"), F.coalesce("docs", zero).alias("docs"))
    # Every shard of words gets the totals of all sources, by the exchange that brings its words.
    shards = max(1, -(-kept.count() // SHARD))
    everywhere = totals.withColumn("shard", F.explode(F.sequence(zero, F.lit(shards - 1).cast("long"))))
    dealt = kept.select("lang", "source", "term", "n", zero.alias("docs"), F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"))
    schema = pa.schema([(name, pa.string()) for name in ("lang", "source", "part", "item")] + [("value", pa.int64())])
    compared = cut(dealt.unionByName(everywhere).groupBy("shard").applyInArrow(lambda rows: _compared(rows, schema), "lang string, source string, part string, item string, value long"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).select("*", rank)
    words = compared.where("part = 'term'").select("*", rank).where(F.col("rank") <= TOP_WORDS)
    return pairs.unionByName(words)


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of all documents differ within their languages."""
    return divergence(stored(spark, root, "documents"))
