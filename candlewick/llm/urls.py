"""URL filters: exact rule lookups in a cascade of Bloom filters.

Rules name a host with all its subdomains and a folder in it.  A url is
covered by the rule that equals one of its keys: each suffix of its host
joined with each leading folder of its path.  To judge every url without a
join, the listed keys are encoded in a Bloom filter, the keys of the corpus
that the filter takes for listed by mistake in a second one, the listed keys
that the second takes for mistakes in a third, and so on until no key of the
corpus is wrong.  Since the cascade has seen every key of the corpus, its
answers are exact for all of them, at a few bits per listed key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.tables import cut, stored
from candlewick.llm.textbytes import mix

#: (host, folder, verdict); a rule fits its host and all subdomains.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
UNLISTED = "allow"
BITS_PER_KEY = 10
HASHES = 4
MAX_LEVELS = 64

A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Level(NamedTuple):
    """One Bloom filter: its bits, packed, and the seed of its hashes."""

    bits: np.ndarray
    seed: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for place in _places(keys, len(self.bits) * 8, self.seed):
            out &= (self.bits[place >> 3] >> (place & 7)) & 1 == 1
        return out


def _places(keys: np.ndarray, bits: int, seed: int) -> list[np.ndarray]:
    return [(mix(keys.view(np.uint64) + np.uint64((seed * HASHES + k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(bits)).astype(np.int64) for k in range(HASHES)]


def listed(keys: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Whether keys of the cascade's universe are listed: the first level that doesn't hold a key decides."""
    answer, left = np.full(len(keys), len(levels) % 2 == 1), np.arange(len(keys))
    for depth, level in enumerate(levels):
        held = level.holds(keys[left])
        answer[left[~held]] = depth % 2 == 1
        left = left[held]
    return answer


def cascade(universe: DataFrame) -> list[Level]:
    """Build the filters over all rows (key long, listed boolean) of ``universe``, which must be written.

    Each level is built where the rows lie and merged by slices of its bits;
    only finished filters reach the driver.  They hold ``BITS_PER_KEY`` bits
    per listed key or mistake, so their size follows the list, not the corpus.
    """
    levels: list[Level] = []
    members = universe.where("listed").count()
    while members:
        if len(levels) == MAX_LEVELS:
            raise ValueError("two keys share one 64-bit hash: the cascade cannot tell them apart")
        bits, seed, known = max(64, -(-members * BITS_PER_KEY // 8) * 8), len(levels), list(levels)

        def fill(batches: Iterator[pa.RecordBatch], bits=bits, seed=seed, known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, own = batch.column("key").to_numpy(), batch.column("listed").to_numpy(zero_copy_only=False)
                keys = keys[own == (seed % 2 == 0)]
                for level in known:
                    keys = keys[level.holds(keys)]
                places = np.unique(np.concatenate(_places(keys, bits, seed))) if len(keys) else np.zeros(0, np.int64)
                word, start = np.unique(places >> 3, return_index=True)
                values = np.bitwise_or.reduceat(1 << (places & 7), start) if len(word) else word
                yield pa.record_batch([pa.array(word), pa.array(values.astype(np.int64))], ["place", "value"])

        filled = np.zeros(bits // 8, np.uint8)
        rows = universe.mapInArrow(fill, "place long, value long").groupBy("place").agg(F.bit_or("value").alias("value")).toPandas()
        filled[rows["place"].to_numpy(np.int64)] = rows["value"].to_numpy(np.uint8)
        levels.append(Level(filled, seed))
        members = _mistaken(universe, levels)
    return levels


def _mistaken(universe: DataFrame, levels: list[Level]) -> int:
    """How many keys the cascade still gets wrong; they are the members of the next level."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrong = sum(int((listed(b.column("key").to_numpy(), levels) != b.column("listed").to_numpy(zero_copy_only=False)).sum()) for b in batches if b.num_rows)
        yield pa.record_batch([pa.array([wrong])], ["wrong"])

    return universe.mapInArrow(count, "wrong long").agg(F.sum("wrong")).first()[0] or 0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for a null or one without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://" + part, 1), F.lit("")) for part in (r"([^/?#]*)", r"[^/?#]*([^?#]*)"))
    return F.translate(host, A_TO_Z, A_TO_Z.lower()), path


def keys(host: Column, path: Column, most_labels: int, most_folders: int) -> Column:
    """All keys under which a rule of that many host labels and folders may cover a url, longest first."""
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    size, depth = F.size(labels), F.least(F.size(folders) - 1, F.lit(most_folders))
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), size - most_labels + 1), size), lambda k: F.array_join(F.slice(labels, k, size), "."))
    paths = F.when(depth > 0, F.transform(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), lambda k: F.concat(F.array_join(F.slice(folders, 1, k), "/"), F.lit("/"))))
    both = F.flatten(F.transform(hosts, lambda h: F.transform(F.coalesce(paths, F.array().cast("array<string>")), lambda p: F.concat(h, p))))
    return F.array_sort(both, lambda a, b: F.length(b) - F.length(a))


def judge(pages: DataFrame, rules: DataFrame, unlisted: str = UNLISTED) -> DataFrame:
    """Host, path, longest covering rule and verdict of every page.

    ``rules`` holds (host, folder, verdict), folders with a slash at either
    end, in any number; of two verdicts for one key, ``block`` stands.  A page
    that no rule covers gets the verdict ``unlisted`` and a null rule.  Every
    row of ``pages`` gives one row, repeated or with a null url alike.
    """
    own = rules.groupBy(F.concat("host", "folder").alias("name")).agg(F.max(F.col("verdict") == "block").alias("block"), F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split("folder", "/")) - 1).alias("folders"))
    most = own.agg(F.max("labels"), F.max("folders")).first()
    host, path = host_and_path(F.col("url"))
    keyed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("names", keys(F.col("host"), F.col("path"), most[0] or 0, most[1] or 0))
    universe = cut(keyed.select(F.explode("names").alias("name")).distinct().join(own, "name", "left").select(F.xxhash64("name").alias("key"), F.col("block").isNotNull().alias("listed"), F.coalesce("block", F.lit(False)).alias("block")))
    ruled, blocked = cascade(universe), cascade(universe.where("listed").select("key", F.col("block").alias("listed")))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hashes")
            flat = hashes.flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), np.diff(hashes.offsets.to_numpy()))
            hit = np.flatnonzero(listed(flat, ruled))
            covered, first = np.unique(row[hit], return_index=True)
            place = np.full(batch.num_rows, -1)
            place[covered] = hit[first]
            verdict = np.full(batch.num_rows, unlisted, object)
            verdict[covered] = np.where(listed(flat[place[covered]], blocked), "block", "allow")
            rule = batch.column("names").flatten().take(pa.array(place, mask=place < 0))
            yield pa.record_batch([*(batch.column(name) for name in ("page_id", "host", "path")), rule, pa.array(verdict, pa.string())], ["page_id", "host", "path", "rule", "verdict"])

    return keyed.withColumn("hashes", F.transform("names", lambda name: F.xxhash64(name))).mapInArrow(look, "page_id long, host string, path string, rule string, verdict string")


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge(stored(spark, root, "pages"), spark.createDataFrame(RULES, "host string, folder string, verdict string"))
