"""Near duplicates among vectors: an exact range join in cells around pivots.

Vectors of one label are scaled to length 1, where a cosine of at least 0.98 is
a distance of at most 0.2.  Each belongs to the cell of its nearest pivot.  By
the triangle inequality it can only resemble vectors of another cell if it lies
close enough to the border between both; then it visits that cell too, in one
of the two directions.  Cells are joined independently.  A crowded cell is
dealt out in blocks, and each two blocks meet in a task of their own.

Tasks return counts of links and a spanning forest, never pairs, so a group of
many copies costs as many rows as it has members.  Equal vectors take part once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.llm.components import components
from candlewick.llm.tables import cut, stored

SIMILAR = 0.98
#: Vectors for each pivot, and about as many pivots at most: they are sent to every task.
CELL, PIVOTS = 4096, 2048
#: Vectors of a block, and rows of it that are compared at once.
BLOCK, STRIP = 4096, 512
#: Room for rounding where distances decide on borders.
SLACK = 1e-9

GROUP = ["label", "length"]


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 with a digest of their bytes."""
    for batch in batches:
        column = batch.column("vector")
        starts, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
        sizes = np.diff(starts)
        for length in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == length)
            vectors = values[starts[own][:, None] + np.arange(length)]
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            vectors = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True)) + 0.0
            raw = [vector.tobytes() for vector in vectors]
            rows = batch.take(pa.array(own))
            yield pa.record_batch(
                [rows.column("vec_id"), rows.column("label"), pa.array([length] * len(own), pa.int32()), pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in raw], pa.binary()), pa.array(raw, pa.binary())],
                ["vec_id", "label", "length", "digest", "unit"],
            )


def matrix(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    """Vectors from their bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, length)


def reach(similar: float) -> float:
    """The distance between vectors of length 1 whose cosine is ``similar``."""
    return float(np.sqrt(2 - 2 * similar))


def spread_out(pivots: np.ndarray, distance: float) -> np.ndarray:
    """Pivots of which no two are closer than ``distance``: between closer ones all vectors would visit both cells."""
    kept: list[int] = []
    for k, own in enumerate(pivots):
        if not kept or ((pivots[kept] - own) ** 2).sum(axis=1).min() > distance**2:
            kept.append(k)
    return pivots[kept]


def cells(vectors: np.ndarray, pivots: np.ndarray, distance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vector, cell, whether it is the vector's own) for all cells in which each vector meets those within ``distance``.

    A vector's distance to the border with cell j is (d_j**2 - d_own**2) over
    twice the distance of both pivots.  Of two cells, one is visited by the
    other's vectors, so each two vectors meet once.
    """
    to_pivots = 2 - 2 * vectors @ pivots.T
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    own = to_pivots.argmin(axis=1)
    every = np.arange(len(pivots))
    near = to_pivots - to_pivots.min(axis=1, keepdims=True) <= 2 * (distance + SLACK) * apart[own] + SLACK
    visited = near & ((own[:, None] < every) ^ ((own[:, None] + every) % 2 == 1)) & (own[:, None] != every)
    rows, guests = np.nonzero(visited)
    both = np.concatenate([np.arange(len(vectors)), rows]), np.concatenate([own, guests])
    return *both, np.arange(len(both[0])) < len(vectors)


def connected(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of a matrix of links, the first row that links lead to (-1: none)."""
    rows, columns = np.full(hits.shape[0], -1), np.full(hits.shape[1], -1)
    for start in np.flatnonzero(hits.any(axis=1)).tolist():
        front = np.array([start])
        while len(front) and (rows[front] < 0).any():
            rows[front] = start
            reached = np.flatnonzero(hits[front].any(axis=0) & (columns < 0))
            columns[reached] = start
            front = np.flatnonzero(hits[:, reached].any(axis=1) & (rows < 0))
    return rows, columns


def _linked(rows: pa.Table, similar: float, schema: pa.Schema) -> pa.Table:
    """Links and smallest connected class of each class of two blocks, or within one."""
    length, within = rows.column("length")[0].as_py(), rows.column("within")[0].as_py()
    side = rows.column("side").to_numpy()
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == (0 if within else 1))
    if not len(left) or not len(right):
        return schema.empty_table()
    nodes, copies, units = rows.column("node").to_numpy(), rows.column("copies").to_numpy().astype(np.float64), matrix(rows.column("unit"), length)
    hits, from_left, from_right = np.zeros((len(left), len(right)), bool), np.zeros(len(left)), np.zeros(len(right))
    for k in range(0, len(left), STRIP):
        strip = slice(k, k + STRIP)
        hits[strip] = units[left[strip]] @ units[right].T >= similar
        from_left[strip] = hits[strip] @ copies[right]
        from_right += copies[left[strip]] @ hits[strip]
    part, others = connected(hits)
    if within:
        node, found = nodes[left], from_left - copies[left]
    else:
        node, found, part = np.concatenate([nodes[left], nodes[right]]), np.concatenate([from_left, from_right]), np.concatenate([part, others])
    some = found > 0
    node, found, part = node[some], found[some], part[some]
    least = np.full(len(left), np.iinfo(np.int64).max)
    np.minimum.at(least, part, node)
    return pa.table([node, found.astype(np.int64), least[part]], schema=schema)


def pivots_of(classes: DataFrame, distance: float) -> dict[tuple, np.ndarray]:
    """Pivots of each (label, length) that has several: about one in ``CELL`` classes, picked by hash."""
    rate = min(1 / CELL, PIVOTS / max(1, classes.count()))
    chosen = classes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(rate * (1 << 30))).select(*GROUP, "unit").toArrow()
    pivots: dict[tuple, list] = {}
    for label, length, raw in zip(*(chosen.column(name).to_pylist() for name in [*GROUP, "unit"]), strict=True):
        pivots.setdefault((label, length), []).append(np.frombuffer(raw))
    apart = {group: spread_out(np.array(own), 2 * distance) for group, own in pivots.items()}
    return {group: own for group, own in apart.items() if len(own) > 1}


def _meetings(placed: DataFrame) -> DataFrame:
    """Each class of a cell once for every meeting of two blocks that it takes part in.

    The cell's own classes meet each other (``guests`` is false) and its
    visitors, block by block: ``a`` numbers the block on side 0, ``b`` the other.
    """
    cell = [*GROUP, "cell"]
    sizes = placed.groupBy(*cell).agg(F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("visits"))
    sizes = sizes.withColumns({name: F.ceil(F.col(name) / BLOCK).cast("long") for name in ("homes", "visits")})
    blocks = F.when(F.col("home"), F.col("homes")).otherwise(F.col("visits"))
    spread = placed.join(sizes, cell).where("homes > 0").withColumn("own", F.pmod(F.xxhash64("node", F.lit(1)), blocks))
    meetings = """
        case when home then concat(
            transform(sequence(0L, homes - 1), k -> struct(false as guests, least(own, k) as a, greatest(own, k) as b, if(own <= k, 0, 1) as side)),
            transform(slice(sequence(0L, visits), 1, int(visits)), k -> struct(true as guests, own as a, k as b, 0 as side)))
        else transform(sequence(0L, homes - 1), k -> struct(true as guests, k as a, own as b, 1 as side)) end"""
    met = spread.withColumn("meeting", F.explode(F.expr(meetings))).select(*cell, "node", "copies", "unit", "meeting.*")
    return met.withColumn("within", ~F.col("guests") & (F.col("a") == F.col("b")))


def links(classes: DataFrame, similar: float) -> DataFrame:
    """(node, links, root) of the classes (label, length, node, copies, unit) that resemble others, once for each meeting that found some."""
    distance = reach(similar)
    sent = classes.sparkSession.sparkContext.broadcast(pivots_of(classes, distance))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, STRIP) for whole in batches for k in range(0, whole.num_rows, STRIP)):
            groups: dict[tuple, list[int]] = {}
            for k, group in enumerate(zip(*(batch.column(name).to_pylist() for name in GROUP), strict=True)):
                groups.setdefault(group, []).append(k)
            for group, own in groups.items():
                rows = batch.take(pa.array(own))
                row, cell, home = np.arange(len(own)), np.zeros(len(own), np.int64), np.ones(len(own), bool)
                if group in sent.value:
                    row, cell, home = cells(matrix(rows.column("unit"), group[1]), sent.value[group], distance)
                for part in (slice(k, k + BLOCK) for k in range(0, len(row), BLOCK)):
                    yield rows.take(pa.array(row[part])).append_column("cell", pa.array(cell[part])).append_column("home", pa.array(home[part]))

    placed = cut(classes.mapInArrow(assign, StructType([*classes.schema, *StructType.fromDDL("cell long, home boolean")])))
    schema = pa.schema([(name, pa.int64()) for name in ("node", "links", "root")])
    return _meetings(placed).groupBy(*GROUP, "cell", "guests", "a", "b").applyInArrow(lambda rows: _linked(rows, similar, schema), "node long, links long, root long")


def near_duplicates(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Links and component of each row of (vec_id, label, vector): vec_id, n_links, component_id, kept.

    Vectors of the same label and length link when their cosine, in double
    precision, is at least ``similar``.  ``component_id`` is the smallest
    ``vec_id`` that links lead to, and one vector of each component, that with
    this id, is ``kept``.  A null label, a null or empty vector, one of zeros
    and one with a null or non-finite component link with nothing.  Every row
    gives one row; repeated rows link with each other, and a null id is no
    component's smallest unless all are null.
    """
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    units = cut(given.where(whole).mapInArrow(_unit, "vec_id long, label string, length int, digest binary, unit binary"))
    key = [*GROUP, "digest"]
    classes = cut(units.groupBy(*key).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("unit").alias("unit")))
    classes = classes.withColumn("node", F.monotonically_increasing_id())
    found = cut(links(classes.select(*GROUP, "node", "copies", "unit"), similar))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    judged = classes.drop("unit").join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = judged.groupBy("root").agg(F.min("first_id").alias("component_id"))
    judged = judged.join(smallest, "root").select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = units.select("vec_id", *key).join(judged, key).select("vec_id", "n_links", "component_id")
    alone = given.where(~whole).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def find_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The component of near duplicates that every embedding belongs to."""
    return near_duplicates(stored(spark, root, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector")))
