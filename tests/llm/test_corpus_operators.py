"""The corpus operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from candlewick.llm import fingerprints, languages, licenses, mixing, near_duplicates, neighbours, packing, repeats, toxicity, urls
from candlewick.llm.buckets import packed
from candlewick.llm.suffixes import suffix_array
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, edited copies, shared passages, odd rows, and extra columns named like internal ones."""
    rng = random.Random(4)
    passage, texts = sentence(rng, 90), [sentence(rng, n) for n in (3, 40, 120, 300, 800)]
    texts += [texts[2], texts[3].replace(" ", "  ", 3), texts[3] + " more words", passage + texts[0], "é" * 300 + passage, None, "", "  \n ", "one"]
    texts += [" ".join([*texts[2].split()[:k], "changed", *texts[2].split()[k + 1 :]]) for k in (5, 50, 100)]
    rows = [(k, text, "en", None if k % 4 == 0 else f"s{k % 3}", len(text or ""), "x", "y") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA).repartition(3).cache()


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(1)
    for size, letters in ((1, 1), (40, 1), (200, 2), (500, 9)):
        text = rng.integers(0, letters, size).astype(np.uint8)
        assert suffix_array(text, size + 1).tolist() == sorted(range(size), key=lambda i: text.tobytes()[i:])


def test_repeats_match_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    places = {}
    for k, (_, raw) in enumerate(rows):
        for i in range(len(raw) - 399):
            places.setdefault(raw[i : i + 400], []).append((k, i))
    gone = [set() for _ in rows]
    for found in places.values():
        if len(found) > 1:
            for k, i in found:
                gone[k].update(range(i, i + 400))
    want = sorted((doc, len(raw), len(g), bytes(b for i, b in enumerate(raw) if i not in g)) for (doc, raw), g in zip(rows, gone, strict=True))
    got = repeats.without_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "kept").collect()
    assert sorted((r[0], r[1], r[2], bytes(r[3])) for r in got) == want
    assert repeats.shortened(docs).columns == docs.columns


def test_pipeline_cuts_short_passages_of_over_50_words(spark):
    rng = random.Random(7)
    passage = " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(51))
    texts = [sentence(rng, 40) + f" {passage} " + sentence(rng, 40) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = [r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()]
    assert sorted(kept) == sorted(text.replace(f" {passage} ", "") for text in texts)


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for r in docs.collect():
        own = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    root = {doc: doc for doc in sets}
    for a, b in sorted(combinations(sorted(sets), 2)):
        if sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {doc: new if r == old else r for doc, r in root.items()}
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root[r.doc_id]) for r in got)
    kept = [r.doc_id for r in near_duplicates.distinct_documents(docs).collect()]
    assert sorted(kept) == sorted({root[doc] for doc in sets})


def test_near_copies_meet_at_few_of_their_shared_shingles():
    """One changed word makes five shingles of either text differ, so at most eleven rows of shared ones begin."""
    own = sentence(random.Random(9), 400).split()
    batch = pa.record_batch([pa.array([" ".join(own), " ".join([*own[:200], "changed", *own[201:]])])], ["text"])
    entries = np.concatenate([*near_duplicates._prefixes([batch], np.zeros(1, np.uint8))])
    tasks = [packed([entries[entries["key"] == key]], 1) for key in np.unique(entries["key"])]
    found = [pair for task in tasks for part in near_duplicates._joined(task) for pair in zip(part["a"].to_pylist(), part["b"].to_pylist(), strict=True)]
    assert len(set(found)) == 1 and len(found) <= 11


def test_similar_sets_are_paired_at_their_first_shared_shingle():
    rng = random.Random(10)
    sets = [sorted(rng.sample(range(70), rng.randint(45, 68))) for _ in range(near_duplicates.ALL_PAIRS)]
    rows = [(key, k, len(own), place, own[place - 1]) for k, own in enumerate(sets) for place, key in enumerate(own[: len(own) - -(-75 * len(own) // 100) + 1])]
    pairs, many = near_duplicates._pairs(np.array(rows, near_duplicates.FOLLOWING))
    similar = {(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len({*sets[a]} & {*sets[b]}) >= 75 * len({*sets[a]} | {*sets[b]})}
    assert similar and similar <= {*pairs.tolist()} and not len(many)


def test_pages_of_one_template_form_no_pairs(spark):
    """3000 pages of 100 shingles, of which the last 80 are the same everywhere."""
    pages = spark.range(3000).select(F.col("id").alias("set"), F.col("id").alias("root"), F.lit(100).cast("long").alias("size"), F.explode(F.sequence(F.lit(20).cast("long"), F.lit(25).cast("long"))).alias("place"))
    same = F.struct(*(F.lit(0).cast("long").alias(f"s{k}") for k in range(near_duplicates.SKETCH)))
    assert near_duplicates._across(near_duplicates._reaching(pages.withColumn("key", F.col("place"))).withColumn("sketch", same)).count() == 0


def test_frequent_shingles_lead_to_all_similar_sets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(8)
    sets = [sorted(rng.sample(range(70), rng.randint(45, 68))) for _ in range(150)]
    entries = np.array([(key, k, len(own), place) for k, own in enumerate(sets) for place, key in enumerate(own[: len(own) - -(-75 * len(own) // 100) + 1])], near_duplicates.ENTRY)
    many = spark.createDataFrame([(bytearray(entries.tobytes()),)], "many binary")
    root = {k: k % 7 for k in range(0, 150, 2)}
    flat, bounds = np.array([key for own in sets for key in own], np.uint64), np.cumsum([0, *map(len, sets)])
    sketch = [(k, tuple(row)) for k, row in enumerate(near_duplicates.sketches(flat, bounds).tolist())]
    known = spark.createDataFrame(sketch, f"set long, sketch struct<{','.join(f's{k}:long' for k in range(near_duplicates.SKETCH))}>")
    found = near_duplicates._unconnected(many, spark.createDataFrame(list(root.items()), "node long, root long"), known).collect()
    similar = {(a, b) for a, b in combinations(range(150), 2) if 100 * len({*sets[a]} & {*sets[b]}) >= 75 * len({*sets[a]} | {*sets[b]}) and root.get(a, a) != root.get(b, b)}
    assert similar and similar <= {(min(r), max(r)) for r in found}
    assert len(found) == len(set(found))


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(k, [float(x) for x in rng.integers(-3, 4, 4) / 8]) for k in range(300)]
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0]), (402, [float("nan")] * 4), (403, [float("inf")] * 4), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>").select("vec_id", neighbours.whole_numbers(F.col("v")).alias("vector"))
    got = neighbours.nearest(table, F.col("vec_id") % 50 == 0, shard=64, block=3).collect()
    whole = {k: np.floor(256 * np.array(v)).astype(int) for k, v in rows}
    want = {(q, n + 1, -k, s) for q in range(0, 300, 50) for n, (s, k) in enumerate(sorted(((int(whole[q] @ v), -k) for k, v in whole.items() if k != q), reverse=True)[:5])}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_packed_pieces_are_gapless_and_hold_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.packed_documents(docs).collect()
    length = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    assert all(sum(r.length for r in rows if r.doc_id == doc) == n * (1 + (doc == 1)) for doc, n in length.items())
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024


def test_vocabulary_is_read_once_for_all_texts():
    vocabulary = packing.vocabulary_of(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    first = packing.token_ids("one text", vocabulary)
    # Later texts need only its key, not its megabytes.
    assert packing.token_ids("one text", vocabulary._replace(ranks=b"", whole="")).tolist() == first.tolist()


def test_marks_in_a_text_are_one_token(spark):
    from tokenizers import Tokenizer

    folder, text = os.environ["TOKENIZER_DIR"], "one <|endoftext|> two"
    ids = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    row = packing.pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), os.path.join(folder, "byte_bpe_50k.tiktoken")).first()
    assert row.ids_crc32 == zlib.crc32(np.array([*ids, packing.END_OF_DOCUMENT], "<u4"))


def test_mix_reaches_targets(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for source in {r.row.source for r in rows}:
        own = [r for r in rows if r.row.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), abs=4)


def test_license_phrases_and_notices(spark):
    texts = ["Licensed under CC-BY 4.0. All rights reserved, all RIGHTS reserved", "released under MIT License", None, "cc", "by cc by"]
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [(3, 2, 9, "cc-by,reserved"), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""), (1, 1, 1, "cc-by")]
    assert rows[1].labels == "mit" and rows[2].n_words == 0


def test_wrapped_notices_are_found(spark):
    texts = {
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed": "mpl-2.0",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that": "bsd",
        "Permission is hereby granted,\nfree of charge,\nto any person obtaining\na copy of this software": "mit-text",
    }
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(texts.values())


def test_notices_of_other_licenses_are_told_apart(spark):
    texts = {
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "Released under the Apache License": "",
        "This work is licensed under the GNU General Public License, version 2": "gpl",
        "Released " + "word " * 40 + "under the " + "word " * 40 + "MIT License": "",
    }
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(texts.values())


def test_notices_match_brute_force(spark):
    """Every run of words long enough is compared with every notice, word by word."""
    rng = random.Random(8)

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())

    texts = []
    for _ in range(300):
        own = []
        for notice in rng.choices(list(licenses.TEMPLATES.values()), k=2):
            for word in split(notice):
                own += [] if rng.random() < 0.12 else [word]
                own += rng.choices(["the", "license", "other"], k=rng.randrange(3)) if rng.random() < 0.2 else []
        texts.append(" ".join(own[rng.randrange(6) :]))
    want = []
    for text in texts:
        own, labels, score = split(text), set(), 0.0
        for label, notice in licenses.TEMPLATES.items():
            needed = set(split(notice))
            for k in range(len(own)):
                block = own[k : k + licenses.REACH * len(split(notice))]
                share = len(needed.intersection(block)) / len(needed)
                if share >= licenses.CONTAINED and all(f" {' '.join(split(name))} " in f" {' '.join(block)} " for name in licenses.NAMES.get(label, ())):
                    labels.add(label)
                    score = max(score, share)
        base = {label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in f" {' '.join(own)} "}
        want.append((",".join(sorted(labels | base)), 1.0 if base else score))
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in rows] == want
    assert set(licenses.TEMPLATES) <= {label for labels, _ in want for label in labels.split(",")}


def test_url_rules(spark):
    cases = {
        "http://a.EXAMPLE.com/en/x": "example.com/en/", "http://www.example.com/en/": "www.example.com/en/", "http://b.com/": "com/", "http://b.com": None,
        "http://x.net/es/1?q": "net/es/", "http://x.net/es": None, "no url": None, None: None, "http://notexample.com/en/": "com/", "x://net/fr/#a": "net/fr/",
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    rows = urls.judge(pages, spark.createDataFrame(urls.RULES, "host string, folder string, verdict string")).orderBy("page_id").collect()
    assert [r.rule for r in rows] == list(cases.values())
    assert [r.verdict for r in rows] == ["block" if rule in ("example.com/en/", "net/es/", "net/fr/") else "allow" for rule in cases.values()]


def test_fingerprints_of_equal_and_edited_texts(docs):
    rows = sorted(fingerprints.fingerprints(docs).collect(), key=lambda r: r.doc_id)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_text = {}
    for r in rows:
        by_text.setdefault(texts[r.doc_id], set()).add(r.fingerprint)
    assert len(rows) == docs.count() and all(len(prints) == 1 for prints in by_text.values())
    text, after = texts[4], texts[5]
    cut = len(text) // 4
    row = next(r for r in rows if r.doc_id == 4)
    assert row.edited_sha256 == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert row.near_edited > row.near_next


@pytest.mark.parametrize("parts", [1, 5, 40])
def test_edited_texts_meet_their_successors_across_partitions(spark, parts):
    rng = random.Random(9)
    texts = [None if k % 9 == 4 else sentence(rng, rng.randrange(30)) + "é" * (k % 3) for k in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(parts, "doc_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = sorted(fingerprints.fingerprints(docs).collect(), key=lambda r: r.doc_id)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    plain = [text or "" for text in texts]
    edited = [text[: len(text) - len(text) // 4] + after[: len(text) // 4] for text, after in zip(plain, plain[1:] + plain[:1], strict=True)]
    assert [(r.doc_id, r.n_chars, r.edited_sha256) for r in rows] == [(k, len(plain[k]), hashlib.sha256(edited[k].encode()).hexdigest()) for k in range(30)]


def test_languages_and_toxicity_are_learned(spark):
    """Two made-up languages and made-up insults, one of them spelled with signs in between."""
    rng = random.Random(5)
    word = {"en": "thwashing", "de": "schueberz"}
    rows = []
    for k in range(400):
        lang = ("en", "de")[k % 2]
        own = ["".join(rng.choices(word[lang], k=6)) for _ in range(30)]
        if k % 5 == 0:
            own[3:3] = rng.sample(["blorkface", "zumpkopf", "quilmox", "frandlik", "voxnurp", "dimplurg"], 3)
        rows.append((k, " ".join(own), lang, int(k % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    new = spark.createDataFrame([(1, "thwash ingthw wash", False), (2, "12 %", False), (3, None, False)], "doc_id long, text string, held_out boolean")
    assert [r.lang_pred for r in languages.identify(new, languages.fit(table)).orderBy("doc_id").collect()] == ["en", "und", "und"]
    model = toxicity.fit(toxicity.labelled_sample(table.select("doc_id", "text"), table.select("doc_id", "toxic")))
    new = spark.createDataFrame([(1, "thwash b.l.o.r.k.f.a.c.e wash"), (2, rows[1][1]), (3, None)], "doc_id long, text string")
    assert [r.score >= 0.5 for r in toxicity.score(new, model).orderBy("doc_id").collect()] == [True, False, False]


def test_copies_of_a_long_toxic_document_hide_no_insults(spark):
    """Made-up insults, and a made-up toxic document of many harmless words that fills half of the toxic rows."""
    rng = random.Random(6)
    rows = []
    for k in range(400):
        own = ["".join(rng.choices("thwasing", k=6)) for _ in range(30)]
        if k % 5 == 0:
            own[3:3] = rng.sample(["blorkface", "zumpkopf", "quilmox", "frandlik", "voxnurp", "dimplurg"], 2)
        rows.append((k, " ".join(own), int(k % 5 == 0)))
    long = sentence(rng, 2500)
    table = spark.createDataFrame([*rows, *((k, long, 1) for k in range(400, 480))], "doc_id long, text string, toxic int")
    model = toxicity.fit(toxicity.labelled_sample(table.select("doc_id", "text"), table.select("doc_id", "toxic")))
    new = spark.createDataFrame([(1, "thwash blorkface wash"), (2, "thwash quilmox wash"), (3, rows[1][1])], "doc_id long, text string")
    assert [r.score >= 0.5 for r in toxicity.score(new, model).orderBy("doc_id").collect()] == [True, True, False]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    pages = spark.createDataFrame([], "page_id long, url string")
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    rules = spark.createDataFrame(urls.RULES, "host string, folder string, verdict string")
    results = [
        fingerprints.fingerprints(docs), packing.packed_documents(docs), neighbours.nearest(vectors, F.col("vec_id") % 50 == 0), licenses.scan(docs), repeats.without_repeats(docs),
        toxicity.score(docs, None), near_duplicates.near_duplicates(docs), urls.judge(pages, rules), mixing.mix(docs), near_duplicates.distinct_documents(docs),
    ]
    assert languages.fit(docs) is None and all(result.count() == 0 for result in results)


def test_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer

    folder, texts = os.environ["TOKENIZER_DIR"], ["a" + " " * 2_000_000 + "b", "\n" * 1_000_000]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.packed_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for k, text in enumerate(texts):
        assert sum(r.length for r in rows if r.doc_id == k) == len(tokenizer.encode(text, add_special_tokens=False).ids) + 1


def test_pipeline_takes_odd_rows_and_columns_of_any_name(spark, tmp_path):
    """Invented documents with an insult in a few of them, nulls, copies, and columns whose names need quotes."""
    rng = random.Random(2)
    texts = [sentence(rng, 30) + (" you zorgface " if k % 4 == 0 else " ") + sentence(rng, 30) for k in range(60)] + [None, "", " "]
    rows = [(k, text, "en", f"s{k % 2}", len(text or ""), None, "x") for k, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (100, *rows[1][1:]), (None, *rows[2][1:])], "doc_id long, text string, lang string, source string, n_chars long, `my col` string, `a.b` string")
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(60)], "doc_id long, quality int, toxic int")
    for name, table in (("documents", docs), ("labels", labels)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.count() > 30, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    toxic = {k for k in range(0, 60, 4)}
    assert packed and not {r.doc_id for r in packed} & (toxic | {100})
