"""Suffix arrays by induced sorting, a whole bucket at a time.

Suffixes are either smaller or larger than the one after them.  Those that
start a run of smaller ones (leftmost-smaller) are sorted first; the order of
all others follows from theirs in two linear passes over the array.  Instead
of one suffix after another, each pass handles all suffixes of a bucket (those
with the same first byte) at once.
"""

from __future__ import annotations

import numpy as np

from candlewick.llm.textbytes import hashes, sums


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array, ordered by at least their first ``depth`` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    smaller = _smaller(text)
    first = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(first) > 1:
        by_part = _induced(text, smaller, first)
        by_part = by_part[np.isin(by_part, first, assume_unique=True)]
        first = first[_ranked(_names(text, first, by_part), depth)]
    return _induced(text, smaller, first)


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the end of the text is smaller than anything."""
    change = np.flatnonzero(text[1:] != text[:-1])
    run = np.searchsorted(change, np.arange(len(text)))
    grows = np.append(text[change + 1] > text[change], False)
    return grows[run]


def _names(text: np.ndarray, first: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Number the parts between leftmost-smaller suffixes, given in sorted order, so that equal parts get equal numbers."""
    end = np.append(np.minimum(first[1:] + 1, len(text)), len(text))
    part = hashes(sums(text), first, end)
    place = np.searchsorted(first, ordered)
    changed = part[place[1:]] != part[place[:-1]]
    changed |= (end - first)[place[1:]] != (end - first)[place[:-1]]
    names = np.zeros(len(first), np.int64)
    names[place] = np.concatenate([[0], np.cumsum(changed)])
    return names


def _ranked(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of the shortened text, whose letters are the parts.

    Its alphabet is too large for buckets: ranks of twice the length are
    formed from pairs of ranks until all differ or ``depth`` bytes are covered.
    """
    reach = 1
    while True:
        order = np.argsort(names, kind="stable")
        if reach >= depth or (np.diff(names[order]) > 0).all():
            return order
        after = np.zeros(len(names), np.int64)
        after[:-reach] = names[reach:] + 1
        pair = names * (len(names) + 1) + after
        _, names = np.unique(pair, return_inverse=True)
        reach *= 2


def _induced(text: np.ndarray, smaller: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Place all suffixes, given the leftmost-smaller ones in order."""
    n = len(text)
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    heads, tails = ends - sizes, ends.copy()
    out = np.full(n, -1, np.int64)
    letters = text[first]
    order = np.argsort(letters, kind="stable")
    counts = np.bincount(letters, minlength=256)
    starts = tails - counts
    out[np.arange(len(first)) + np.repeat(starts - (np.cumsum(counts) - counts), counts)] = first[order]

    def placed(found: np.ndarray, at: np.ndarray, sign: int) -> None:
        """Append suffixes to their buckets, from the front (sign 1) or the back (-1)."""
        own = text[found]
        order = np.argsort(own, kind="stable")
        counts = np.bincount(own, minlength=256)
        rank = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        where = np.repeat(at, counts)
        out[where + rank if sign > 0 else where - 1 - rank] = found[order]
        at += sign * counts

    # Larger suffixes, from the front.  The last suffix follows from the end of the text.
    placed(np.array([n - 1]), heads, 1)
    for letter in np.flatnonzero(sizes).tolist():
        done = ends[letter] - sizes[letter]
        while done < heads[letter]:
            before = out[done : heads[letter]] - 1
            done = heads[letter]
            before = before[before >= 0]
            placed(before[~smaller[before]], heads, 1)
        before = out[starts[letter] : ends[letter]] - 1
        before = before[before >= 0]
        placed(before[~smaller[before]], heads, 1)
    # Smaller suffixes, from the back; they take the places of those given.
    for letter in np.flatnonzero(sizes)[::-1].tolist():
        done = ends[letter]
        while done > tails[letter]:
            before = out[tails[letter] : done][::-1] - 1
            done = tails[letter]
            before = before[before >= 0]
            placed(before[smaller[before]], tails, -1)
        before = out[ends[letter] - sizes[letter] : heads[letter]][::-1] - 1
        before = before[before >= 0]
        placed(before[smaller[before]], tails, -1)
    return out


def common_prefixes(text: np.ndarray, array: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in text order, the bytes it shares with the one before it in the array, in steps of 8 up to ``most``."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text) + 1].copy().view("<u8").ravel()
    shared = np.zeros(len(text), np.int64)
    left, right = array[1:], array[:-1]
    order = np.argsort(left)
    left, right = left[order], right[order]
    for step in range(0, most, 8):
        inside = np.maximum(left, right) + step + 8 <= len(text)
        left, right = left[inside], right[inside]
        same = words[left + step] == words[right + step]
        left, right = left[same], right[same]
        shared[left] = step + 8
        if not len(left):
            break
    return np.minimum(shared, most)
