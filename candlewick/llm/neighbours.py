"""Exact top-k search by inner product with a KD-tree per shard.

Vectors are dealt into shards of bounded size.  Each shard is split at medians
into a balanced tree whose nodes know the tight bounding box of their vectors.
A query visits nodes in the order of the highest inner product that any vector
in the box could have, and stops when that falls below its kth best score so
far.  That score starts from what the queries of a block find among
themselves and is carried from shard to shard, so most nodes are never opened.

All queries meet all vectors, in blocks: a block of queries of bounded size is
sent to every shard, one block after another.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import cut, stored

SHARD, LEAF, BLOCK = 8192, 256, 20_000
LONG = np.iinfo(np.int64)


class Tree(NamedTuple):
    """A balanced tree: ids and vectors in leaf order, rows of each leaf, boxes of all nodes (root 1, children 2i and 2i + 1)."""

    ids: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build(ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF) -> Tree:
    """Split at the median of the widest dimension until leaves hold at most ``leaf`` vectors."""
    parts = [np.arange(len(ids))]
    while max(map(len, parts)) > leaf:
        halves = []
        for rows in parts:
            own = vectors[rows]
            wide = int((own.max(axis=0) - own.min(axis=0)).argmax())
            order = np.argpartition(own[:, wide], len(rows) // 2)
            halves += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        parts = halves
    order, n = np.concatenate(parts), len(parts)
    low, high = np.zeros((2, 2 * n, vectors.shape[1]), vectors.dtype)
    for k, rows in enumerate(parts, n):
        low[k], high[k] = vectors[rows].min(axis=0), vectors[rows].max(axis=0)
    for k in range(n - 1, 0, -1):
        low[k], high[k] = np.minimum(low[2 * k], low[2 * k + 1]), np.maximum(high[2 * k], high[2 * k + 1])
    return Tree(ids[order], vectors[order], np.cumsum([0, *map(len, parts)]), low, high)


def exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """Integers as doubles where all inner products stay exact, else as Python integers."""
    most = max((float(np.abs(a.astype(np.float64)).max()) for a in arrays if a.size), default=0.0)
    return [a.astype(np.float64 if most * most * a.shape[1] < 2**53 else object) for a in arrays]


def search(tree: Tree, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> list[tuple[int, int, int]]:
    """(query, vector, score) of up to k best vectors for each query that reach its ``floor``, which rises with them."""
    vectors, low, high, queries = exact(tree.vectors, tree.low, tree.high, queries)
    most = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    leaves, out = len(low) // 2, []
    for row, (own, query, reach) in enumerate(zip(query_ids.tolist(), queries, most, strict=True)):
        best: list[tuple[int, int]] = []  # (score, -id), the worst first
        open_nodes, kth = [(-reach[1], 1)], floor[row]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if -bound < kth:
                break
            if node < leaves:
                for child in (2 * node, 2 * node + 1):
                    if reach[child] >= kth:
                        heapq.heappush(open_nodes, (-reach[child], child))
                continue
            first, last = tree.bounds[node - leaves], tree.bounds[node - leaves + 1]
            scores = vectors[first:last] @ query
            for place in np.flatnonzero(scores >= kth).tolist():
                vector = int(tree.ids[first + place])
                if vector != own:
                    entry = (int(scores[place]), -vector)
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
            if len(best) == k:
                kth = max(kth, best[0][0])
        floor[row] = kth
        out += [(own, -vector, score) for score, vector in best]
    return out


def _among_themselves(ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """A score that each query's kth best vector reaches at least, from the first queries of the block."""
    floor = np.full(len(ids), -np.inf)
    some = slice(0, 2000)
    if len(ids[some]) > k:
        whole, chosen = exact(queries, queries[some])
        for first in range(0, len(ids), 1000):
            scores = (whole[first : first + 1000] @ chosen.T).astype(np.float64)
            scores[ids[first : first + 1000, None] == ids[some]] = -np.inf
            floor[first : first + 1000] = np.nextafter(np.partition(scores, -k, axis=1)[:, -k], -np.inf)
    return floor


def whole_numbers(vector: Column) -> Column:
    """floor(256 x) of every component, null for a vector with a null or non-finite one."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """The k vectors with the highest inner product for each query, as (query_id, rank, vec_id, score).

    ``vectors`` holds (vec_id, vector of whole numbers).  Ties go to the
    smaller id; all vectors come back if there are fewer than k.  Rows with a
    null id or vector take no part, of repeated ids the smallest vector counts,
    and vectors only meet those of their own length.  Scores beyond a long
    stop at its ends.
    """
    points = cut(vectors.where("vec_id is not null and size(vector) > 0").groupBy("vec_id").agg(F.min("vector").alias("vector")))
    queries = cut(points.where(is_query))
    shards, blocks = max(1, -(-points.count() // shard)), max(1, -(-queries.count() // block))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            for _, ids, own in _by_length(pa.Table.from_batches(held)):
                tree = build(ids, own)
                yield pa.record_batch([pa.array([own.shape[1]])] + [pa.array([part.astype(np.int64).tobytes()]) for part in tree], ["length", *Tree._fields])

    trees = cut(points.repartition(shards).mapInArrow(grow, "length long, " + ", ".join(f"{name} binary" for name in Tree._fields)))
    found = None
    for part in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == part).toArrow()
        groups = {length: (ids, rows, _among_themselves(ids, rows, k)) for length, ids, rows in _by_length(own)} if own.num_rows else {}
        sent = points.sparkSession.sparkContext.broadcast(groups)

        def visit(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            floors = {length: floor.copy() for length, (_, _, floor) in sent.value.items()}
            for batch in batches:
                for row in batch.to_pylist():
                    if row["length"] in floors:
                        ids, bounds = (np.frombuffer(row[name], np.int64) for name in ("ids", "bounds"))
                        tree = Tree(ids, *(np.frombuffer(row[name], np.int64).reshape(-1, row["length"]) if name != "bounds" else bounds for name in Tree._fields[1:]))
                        query_ids, own_queries, _ = sent.value[row["length"]]
                        hits = search(tree, query_ids, own_queries, k, floors[row["length"]])
                        yield pa.record_batch([pa.array([h[0] for h in hits], pa.int64()), pa.array([h[1] for h in hits], pa.int64()), pa.array([min(max(h[2], LONG.min), LONG.max) for h in hits], pa.int64())], ["query_id", "vec_id", "score"])

        hits = trees.mapInArrow(visit, "query_id long, vec_id long, score long")
        found = hits if found is None else found.unionByName(hits)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _by_length(rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and vectors of each length that occurs."""
    column = rows.column("vector").combine_chunks()
    values, starts = column.values.to_numpy(), column.offsets.to_numpy()
    ids, sizes = rows.column("vec_id").to_numpy(), np.diff(starts)
    for length in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == length)
        yield length, ids[own], values[starts[own][:, None] + np.arange(length)]


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = stored(spark, root, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
