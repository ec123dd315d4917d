"""Whole columns of text as NumPy arrays: words, spans, hashes and shingles, without a Python loop per word.

A batch is cut into slices of bounded size, and each slice is handled as one
byte array holding its texts end to end.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
_LONG_SPAN = 4096
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

#: White space that ends a word: U+0020 and U+0009 to U+000D.
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True

#: As SPACES, and every other ASCII character that is neither letter nor digit.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Texts:
    """Texts laid end to end: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes lie in each text."""
        at = np.flatnonzero(flags)
        return np.diff(np.searchsorted(at, self.bounds))


def texts_of(column: pa.Array) -> Texts:
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return Texts(data[bounds[0]:bounds[-1]], bounds - bounds[0])


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``size`` bytes of ``column``; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(32))) * _M1
    h = (h ^ (h >> np.uint64(29))) * _M2
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``, eight bytes of every span at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    size = end - start
    h = size.astype(np.uint64) * _M2
    live = np.flatnonzero((size > 0) & (size <= _LONG_SPAN))
    at, left = start[live], size[live]
    while len(live):
        block = eight[at]
        short = left < 8
        if short.any():
            keep = (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
            block[short] &= keep
        mixed = (h[live] ^ block) * _M1
        h[live] = mixed ^ (mixed >> np.uint64(31))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(size > _LONG_SPAN):
        h[i] = xxhash.xxh3_64_intdigest(data[start[i]:end[i]])
    return mix(h)


def word_spans(texts: Texts, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that are not ``gaps``; none crosses two texts."""
    if not len(texts.data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gap = gaps[texts.data]
    edge = np.zeros(len(gap) + 1, bool)
    edge[texts.bounds] = True
    first, last = ~gap, ~gap
    first[1:] &= gap[:-1] | edge[1:-1]
    last[:-1] &= gap[1:] | edge[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def repeated(h: np.ndarray) -> np.ndarray:
    """Which values occur more than once.  A small counting table settles most without sorting."""
    out = np.zeros(len(h), bool)
    bits = max(10, int(len(h)).bit_length() + 1)
    slot = (h >> np.uint64(64 - bits)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slot, minlength=1 << bits)[slot] > 1)
    if len(maybe):
        _, which, n = np.unique(h[maybe], return_inverse=True, return_counts=True)
        out[maybe] = n[which] > 1
    return out


def distinct(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each value, in ascending order, and how often the value occurs.

    For mixed hashes, most of which occur once: only those in the slot of a repeated one are sorted with their places.
    """
    ordered = np.sort(h)
    slots = np.zeros(1 << 20, bool)
    slots[ordered[1:][ordered[1:] == ordered[:-1]] >> np.uint64(44)] = True
    maybe = np.flatnonzero(slots[h >> np.uint64(44)])
    _, first, n = np.unique(h[maybe], return_index=True, return_counts=True)
    times = np.ones(len(h), np.int64)
    times[maybe] = 0
    times[maybe[first]] = n
    at = np.flatnonzero(times)
    return at, times[at]


@dataclass
class Shingles:
    """Hashed word shingles: ``hash[i]`` belongs to text ``text[i]``; texts keep their order."""

    hash: np.ndarray
    text: np.ndarray


def shingles(column: pa.Array, width: int = 5) -> Shingles:
    """Shingles of ``width`` words, in lower case and without punctuation.

    A text with fewer words is one shingle; a text without words has none.
    """
    texts = texts_of(pc.utf8_lower(column))
    start, end = word_spans(texts, NOT_ALNUM)
    count = np.diff(np.searchsorted(start, texts.bounds))
    text = np.repeat(np.arange(len(texts)), count)
    words = hash_spans(texts.data, start, end)
    n = len(words)
    rest = np.cumsum(count)[text] - np.arange(n)  # words left in the text, this one included
    head = np.flatnonzero((rest >= width) | ((count[text] == rest) & (count[text] < width)))
    h = np.zeros(len(head), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        word = padded[head + k]
        word[rest[head] <= k] = 0
        h = (h ^ word) * _M1
        h ^= h >> np.uint64(31)
    return Shingles(mix(h), text[head])


def as_long(h: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's signed longs."""
    return h.view(np.int64)
