"""Fill-in-the-middle texts, source divergence and duplicate vectors against brute force; all rows are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from candlewick.llm import fill_in_middle, source_divergence, vector_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, piece string, term string, n long"


def rows_of(texts, langs=("en",), sources=("a",)):
    return [(k, text, langs[k % len(langs)], sources[k % len(sources)], len(text or ""), "x", "y", "z", 1) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def lines(spark):
    rng = random.Random(3)
    texts = ["\n".join("é" * rng.randint(0, 3) + "w" * rng.randint(0, 40) for _ in range(rng.randint(1, 9))) for _ in range(40)]
    texts += [None, "", "\n", "\n\n\n", "no break", "ends\n", "holds <P> a mark\nand\nlines", "é" * 50_000 + "\n" + "b" * 70_000 + "\nend", "<\nP>\n<S\n>\n"]
    rows = rows_of(texts)
    return spark.createDataFrame([*rows, rows[3], rows[47], (None, "a\nb\n", *rows[0][2:])], SCHEMA).repartition(4).cache()


def rearranged(doc_id, text, seed=7):
    h = [int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < 50
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), out


def test_rearranged_texts_match_brute_force_and_restore(lines):
    want = sorted((repr(r.doc_id), *map(repr, rearranged(r.doc_id, r.text or "")), r.text or "") for r in lines.collect())
    got = fill_in_middle.fill_in_middle(lines).collect()
    assert sorted((*map(repr, r[:-1]), r.restored) for r in got) == want


def test_digests_are_those_of_the_texts(lines):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    got = {(r.doc_id, r.output, r.restored) for r in fill_in_middle.fill_in_middle(lines, digests=True).collect()}
    assert got == {(r.doc_id, sha(r.output), sha(r.restored)) for r in fill_in_middle.fill_in_middle(lines).collect()}
    assert fill_in_middle.fill_in_middle(lines.limit(0)).count() == 0


def audit(rows, least):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        groups.add((lang, source))
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        docs[lang].update(set(words))
        counts[lang, source].update(words)
    out = set()
    for lang in {lang for lang, _ in groups}:
        kept = sorted((t for t, n in docs[lang].items() if n >= least), key=str.encode)
        own = {source: counts[lang, source] for x, source in groups if x == lang}

        def share(n, kept=kept):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {source: share(n) for source, n in own.items()}, share(sum(own.values(), Counter()))
        for source in own:
            pairs = [(-sum(abs(p[source][t] - p[other][t]) for t in kept), other.encode()) for other in own if other != source]
            words = [(q[t] - p[source][t], t.encode()) for t in kept if own[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:50])):
                out |= {(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


def test_source_divergence_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "SHARD", 40)
    monkeypatch.setattr(source_divergence, "STRIP", 16)
    monkeypatch.setattr(source_divergence, "HELD", 60)
    rng = random.Random(5)
    words = ["Été", "été", "a", "B", "b", "naïve", "x1y", "don't", "Z_z", *("".join(rng.choices("abcdE", k=3)) for _ in range(90))]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(400)] + [None, "", "123 \x00 @", "one"]
    docs = spark.createDataFrame(rows_of(texts, ("en", "fr", None, "en"), ("a", "b", None, "é", "c")) + rows_of(["only here"], ("xx",)) + rows_of(["q", None], ("yy",), ("s", "t")), SCHEMA).repartition(5).cache()
    got = [tuple(r) for r in source_divergence.divergence(docs).collect()]
    want = audit(docs.collect(), 30)
    assert len(got) == len(set(got)) and set(got) == want and {"pair", "term"} == {r[2] for r in want}
    assert source_divergence.divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total, kinds = np.array([[0, 7, 3 * 10**15]]), np.array([[8 * 10**15]]), 999_983
    want = [1 + 10**9 * (int(n) + 5) // (8 * 10**15 + 5 * kinds) for n in counts[0]]
    assert source_divergence.shares(counts, total, kinds)[0].tolist() == want


def linked(rows):
    unit = {k: np.array(r.vector) / max(map(abs, r.vector)) for k, r in enumerate(rows) if r.label is not None and r.vector and None not in r.vector and np.isfinite(r.vector).all() and np.any(r.vector)}
    unit = {k: v / np.linalg.norm(v) for k, v in unit.items()}
    root, count = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(unit, 2):
        if rows[a].label == rows[b].label and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98:
            count[a], count[b] = count[a] + 1, count[b] + 1
            old, new = root[a], root[b]
            root = [new if x == old else x for x in root]
    smallest = {r: min(rows[k].vec_id for k in range(len(rows)) if root[k] == r) for r in set(root)}
    return sorted((r.vec_id, count[k], smallest[root[k]], r.vec_id == smallest[root[k]]) for k, r in enumerate(rows))


@pytest.mark.parametrize(("cell", "block"), [(4096, 4096), (20, 7)])
def test_duplicate_vectors_match_brute_force(spark, monkeypatch, cell, block):
    for name, value in (("CELL", cell), ("BLOCK", block), ("STRIP", 5)):
        monkeypatch.setattr(vector_duplicates, name, value)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 5))
    vectors = [(centres[k % 12] + rng.normal(size=5) * rng.choice([0.02, 0.1, 0.3])).tolist() for k in range(300)]
    vectors += [vectors[0]] * 30 + [[2 * x for x in vectors[1]]] + [None, [], [0.0] * 5, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 0.0], [1e200, 1e199], [1e-200, 1e-201]]
    rows = [(k, v, None if k % 17 == 0 else k % 2, "x") for k, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[3]], "vec_id long, vector array<double>, label int, node string").repartition(3).cache()
    got = sorted(tuple(r) for r in vector_duplicates.near_duplicates(table).collect())
    assert got == linked(table.collect())
    assert vector_duplicates.near_duplicates(table.limit(0)).count() == 0


def test_every_pair_within_reach_meets_in_one_cell():
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(400, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    distance = vector_duplicates.reach(0.9)
    row, cell, home = vector_duplicates.cells(vectors, vectors[:15], distance)
    own = cell[home]
    visits = set(zip(row[~home].tolist(), cell[~home].tolist(), strict=True))
    for a, b in combinations(range(400), 2):
        if vectors[a] @ vectors[b] >= 0.9:
            assert own[a] == own[b] or ((a, own[b]) in visits) + ((b, own[a]) in visits) == 1
