"""License scans: which license notices stand in a document.

Two questions are answered over whole texts.  Fixed phrases are found where
their words follow one another.  Notices that people reword are found by an
exact set-similarity join between text blocks and notice templates: a block
matches when it holds at least ``CONTAINED`` of a template's distinct words and
the names that tell its license from others.  Any run of words up to ``REACH``
times as long as the template is a block, so a notice may be wrapped over
several lines, but its words never stand far apart.

The join orders words by their frequency over all documents, rarest first.  A
template of n words that may miss m of them shares one of its m + 1 rarest
words with every matching block, so only blocks with such a word are looked at
(prefix filter).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.tables import stored
from candlewick.llm.textbytes import LETTERS_DIGITS, Words, counted, joined, texts, words

CONTAINED = 0.8
REACH = 2

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as licenses ask for them or as they are commonly written, by label.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "apache-text": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "epl-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "gpl-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl-text": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "mit": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

#: Phrases without which a notice is that of another license, by label.
NAMES = {
    "apache-2.0": ("apache", "2"),
    "cc-by-4.0": ("creative commons attribution 4",),
    "cc-by-nc": ("cc by nc",),
    "cc-by-sa": ("creative commons attribution sharealike",),
    "epl-2.0": ("eclipse public license", "2"),
    "gpl-3.0": ("gnu general public license", "3"),
    "gpl-text": ("gnu general public license",),
    "lgpl-text": ("gnu lesser general public license",),
    "mit": ("mit license",),
    "mpl-2.0": ("mozilla public license", "2"),
}

SCANNED = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


class Template(NamedTuple):
    """A notice: its words' hashes, rarest first, how many a block must hold, its names, and the most words of a block."""

    label: str
    words: np.ndarray
    needed: int
    names: list[np.ndarray]
    reach: int


def _hashes(text: str) -> np.ndarray:
    return words(*joined([text.encode()]), LETTERS_DIGITS).hash


def word_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """In how many documents each word of a (small) vocabulary of hashes stands, over all documents."""
    vocabulary = np.unique(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for _, data, offsets in texts(batches):
            found = words(data, offsets, LETTERS_DIGITS)
            place = np.searchsorted(vocabulary, found.hash).clip(max=len(vocabulary) - 1)
            hit = vocabulary[place] == found.hash
            total += np.bincount(np.unique(found.doc[hit] * len(vocabulary) + place[hit]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(vocabulary[row.word]): row.n for row in rows}


def ordered_templates(docs: DataFrame, templates: dict[str, str], contained: float, names: dict[str, tuple[str, ...]]) -> list[Template]:
    """Templates with their words in the global order: rarest in ``docs`` first, ties by hash."""
    sets = {label: set(_hashes(text).tolist()) for label, text in templates.items()}
    seen = word_frequencies(docs, np.array(sorted(set().union(*sets.values())), np.uint64))
    return [Template(label, np.array(sorted(own, key=lambda w: (seen.get(w, 0), w)), np.uint64), math.ceil(contained * len(own) - 1e-9), [_hashes(name) for name in names.get(label, ())], REACH * len(_hashes(templates[label]))) for label, own in sets.items()]


def _spelled(found: Words, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase follow one another."""
    starts = np.flatnonzero(found.hash == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        starts = starts[starts + k < len(found.hash)]
        starts = starts[(found.hash[starts + k] == word) & (found.doc[starts + k] == found.doc[starts])]
    return starts


def _places(found: Words, vocabulary: np.ndarray) -> dict[int, np.ndarray]:
    """Where each word of a sorted vocabulary stands."""
    at = np.searchsorted(vocabulary, found.hash).clip(max=len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == found.hash)
    ends = np.cumsum(np.bincount(at[known], minlength=len(vocabulary)))
    return dict(zip(vocabulary.tolist(), np.split(known[np.argsort(at[known], kind="stable")], ends[:-1]), strict=True))


def _containment(found: Words, places: dict[int, np.ndarray], ends: np.ndarray, template: Template) -> tuple[np.ndarray, np.ndarray]:
    """Documents with a block that holds enough of a template and its names, and the shares held; ``ends`` are those of the documents."""
    def between(places: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return np.searchsorted(places, stop) > np.searchsorted(places, first)

    own = [places[word] for word in template.words.tolist()]
    rare = np.sort(np.concatenate(own[: len(own) - template.needed + 1]))
    if not len(rare):
        return rare, np.zeros(0)
    first = np.concatenate(own)
    stop = np.minimum(first + template.reach, ends[found.doc[first]])
    kept = (stop - first >= template.needed) & between(rare, first, stop)
    first, stop, held = first[kept], stop[kept], np.zeros(kept.sum(), np.int64)
    for left, word in zip(range(len(own) - 1, -1, -1), own, strict=True):
        held += between(word, first, stop)
        kept = held + left >= template.needed
        first, stop, held = first[kept], stop[kept], held[kept]
    named = np.ones(len(first), bool)
    for name in template.names:
        named &= between(_spelled(found, name), first, stop - len(name) + 1)
    return found.doc[first[named]], held[named] / len(own)


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, contained: float = CONTAINED, names: dict[str, tuple[str, ...]] = NAMES) -> DataFrame:
    """License phrases and notices of every document.

    ``n_base``, ``first_word`` and ``last_word`` tell the number of phrases
    found and where the first and the last begin, in words from 0;
    ``base_labels`` are the phrases' labels, ``labels`` also those of the
    notices, sorted.  ``score`` is the largest share of a notice that a block
    of the document holds, 1 for a phrase and 0 without either.  A null text is
    empty; every input row gives one row.
    """
    ordered = ordered_templates(docs, templates, contained, names)
    vocabulary = np.unique(np.concatenate([template.words for template in ordered]))
    spelled = [(_hashes(phrase), label) for phrase, label in phrases.items()]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts(batches):
            n = rows.num_rows
            found = words(data, offsets, LETTERS_DIGITS)
            begins = counted(found.doc, n)
            base: list[set[str]] = [set() for _ in range(n)]
            all_labels: list[set[str]] = [set() for _ in range(n)]
            places, score = [], np.zeros(n)
            for phrase, label in spelled:
                starts = _spelled(found, phrase)
                places.append(starts)
                for doc in np.unique(found.doc[starts]).tolist():
                    base[doc].add(label)
            places = np.sort(np.concatenate(places))
            hit = counted(found.doc[places], n)
            score[np.diff(hit) > 0] = 1
            known = _places(found, vocabulary)
            for template in ordered:
                matched, share = _containment(found, known, begins[1:], template)
                np.maximum.at(score, matched, share)
                for doc in np.unique(matched).tolist():
                    all_labels[doc].add(template.label)
            some = np.diff(hit) > 0
            first, last = np.zeros(n, np.int64), np.zeros(n, np.int64)
            first[some] = places[hit[:-1][some]] - begins[:-1][some]
            last[some] = places[hit[1:][some] - 1] - begins[:-1][some]
            columns = [rows.column("doc_id"), pa.array(np.diff(begins)), pa.array(np.diff(hit)), pa.array(first, mask=~some), pa.array(last, mask=~some), pa.array([",".join(sorted(x)) for x in base]), pa.array([",".join(sorted(x | y)) for x, y in zip(base, all_labels, strict=True)]), pa.array(score)]
            yield pa.record_batch(columns, [field.split()[0] for field in SCANNED.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(look, SCANNED)


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document of the corpus."""
    return scan(stored(spark, root, "documents"))
