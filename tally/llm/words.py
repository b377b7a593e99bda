"""Words and word shingles of many texts at once, as numpy arrays of hashes.

Texts are taken as the UTF-8 bytes of an Arrow string array. Words are maximal
runs of bytes other than space and ``\\x09-\\x0D``; A-Z count as a-z. Working on
bytes is exact, because every byte tested is ASCII and never part of a longer
UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Texts are worked on in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 20

_ORDER = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_places = np.zeros(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _place_table(n: int) -> np.ndarray:
    """An unrelated factor for each place in a word."""
    global _places
    if len(_places) < n:
        _places = mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return _places


def byte_runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, offsets)`` for runs of consecutive texts; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of words before each text."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each lower-cased word, whatever its place in the text.

    Each byte counts times a factor of its place in the word. Powers of one base would
    not do: some pairs of regular words have the same sum for every base.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    letters = data[place + np.repeat(starts, sizes)]
    letters = letters + np.where((letters >= 65) & (letters <= 90), np.uint8(32), np.uint8(0))
    return mix(np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * _place_table(int(sizes.max()))[place], first))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's set starts.

    A shingle is five consecutive words. A text of one to four words has its
    whole word sequence as its one shingle; a text without words has none.
    """
    starts, ends, first = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    counts = np.diff(first)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    for k in range(SHINGLE_WORDS):
        rolled += np.where(left > k, padded[k : k + len(words)] * _ORDER[k], np.uint64(0))
    rolled = mix(rolled + np.repeat(np.minimum(counts, SHINGLE_WORDS), counts).astype(np.uint64))
    short = np.repeat(counts < SHINGLE_WORDS, counts)
    head = np.zeros(len(words), bool)
    head[first[:-1][counts > 0]] = True
    rolled = rolled[np.where(short, head, left >= SHINGLE_WORDS)]
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in zip(at[:-1], at[1:]):
        rolled[a:b].sort()
    new = np.ones(len(rolled), bool)
    new[1:] = rolled[1:] != rolled[:-1]
    new[at[:-1][sizes > 0]] = True
    return rolled[new], np.concatenate([[0], np.cumsum(new)])[at]
