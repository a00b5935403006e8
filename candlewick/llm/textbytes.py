"""Whole texts as byte arrays: batches, words, hashes and code points.

The operators of this package scan texts inside Arrow batches.  A batch's
texts lie behind one another in one buffer, so words, shingles and n-grams of
thousands of documents are found with a few array operations and no Python
string is built per word.  Batches are cut into slices of about a megabyte of
text, which bounds the memory of a task at any batch size; only a single text
longer than that makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

#: Odd multiplier of the polynomial hash and its inverse modulo 2**64.
STEP = 0x9E3779B97F4A7C15
STEP_INVERSE = pow(STEP, -1, 1 << 64)

_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]``: digits, lower-case letters, anything beyond ASCII.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[48:58] = LETTERS_DIGITS[97:123] = LETTERS_DIGITS[128:] = True

#: Bytes of ``[^\x20\x09-\x0D]``: all but white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


class Words(NamedTuple):
    """Words of a slice in order: first byte, byte after the last, document, 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def texts(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, their text bytes, offsets) in slices of about ``limit`` bytes and at most ``rows`` rows; a null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column).cast(pa.large_string())
        if text.null_count:
            text = text.fill_null("")
        _, places, buffer = text.buffers()
        offsets = np.frombuffer(places, np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(text):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            last = min(last, first + rows)
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of texts given one by one."""
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)], dtype=np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), SLICE_BYTES * 2)
        for name, step in (("_powers", STEP), ("_inverse_powers", STEP_INVERSE)):
            steps = np.full(size, step, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverse_powers


def sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``hashes`` takes the hash of any byte range."""
    powers, _ = _grown(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=out[1:])
    return out


def hashes(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end); equal bytes give equal hashes wherever they stand."""
    return mix((running[end] - running[start]) * _grown(len(running))[1][start])


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Longest runs of bytes of ``kind``, which never cross documents; A-Z are lower-cased first."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    first[edges] = inside[edges]
    start = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    before = edges[edges > 0] - 1
    last[before] = inside[before]
    end = np.flatnonzero(last) + 1
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, doc, hashes(sums(data), start, end))


def counted(doc: np.ndarray, docs: int) -> np.ndarray:
    """Offsets of each document's items in an array ordered by document."""
    return np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=docs))]).astype(np.int64)


def char_starts(data: np.ndarray) -> np.ndarray:
    """Whether each byte begins a code point."""
    return (data & 0xC0) != 0x80
