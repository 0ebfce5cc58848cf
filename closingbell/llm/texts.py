"""Words, word hashes and shingles of whole texts as NumPy arrays, a bounded slice at a time.

Words are the runs ``[^\\x20\\x09-\\x0D]+``; they never cross from one text to the next.
Hashes depend on the word's bytes only, so every task computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LINE_END = np.zeros(256, bool)
_LINE_END[0x0A] = True
_BYTE = np.random.Generator(np.random.PCG64(20_240_517)).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair: polynomial prefix sums, then mixing."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=total[1:])
    return mixed((total[end] - total[start]) * powers(_INVERSE, len(values) + 1)[start])


@dataclass
class Words:
    """The words of ``rows`` consecutive texts, from row ``first`` of their batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray  # of the texts in data, one more than rows
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray  # of each text's words, one more than rows

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def row(self) -> np.ndarray:
        """The text, counted from ``first``, of each word."""
        return np.repeat(np.arange(self.rows), self.counts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``size`` words inside one text."""
        if not len(self.hash):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = np.repeat(self.bounds[1:], self.counts)
        at = np.flatnonzero(np.arange(len(self.hash)) + size <= last)
        return at, run_hashes(self.hash, at, at + size)


def shingle_counts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of each distinct shingle; a text of fewer words is one shingle."""
    at, hashes = words.shingles(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = run_hashes(words.hash, words.bounds[short], words.bounds[short + 1]) if len(short) else np.zeros(0, np.uint64)
    row = np.concatenate((words.row[at], short)).astype(np.uint64)
    keys, counts = np.unique(row << np.uint64(40) | np.concatenate((hashes, whole)) >> np.uint64(24), return_counts=True)
    return (keys >> np.uint64(40)).astype(np.int64), keys & np.uint64((1 << 40) - 1), counts


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string array; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes; a longer text is a range of its own."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, to
        at = to


def runs(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run without a breaking byte inside one text."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(breaks[data], out=inside[1:-1])
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts[edges] |= inside[1:-1][edges]
    ends[edges - 1] |= inside[1:-1][edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def byte_run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each run (ascending and apart), working on about ``SLICE_BYTES`` of them at a time."""
    hashes, at = np.zeros(len(start), np.uint64), 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + SLICE_BYTES, "right")))
        begin = start[at]
        hashes[at:to] = run_hashes(_BYTE[data[begin : end[to - 1]]], start[at:to] - begin, end[at:to] - begin)
        at = to
    return hashes


def word_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a batch of texts, in slices of bounded size."""
    everything, offsets = text_buffers(texts)
    for a, b in slices(offsets, most):
        data, own = everything[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        start, end = runs(data, own, _SEPARATOR)
        yield Words(a, data, own, start, end, byte_run_hashes(data, start, end), np.searchsorted(start, own))


def line_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each line that isn't empty."""
    return runs(words.data, words.offsets, _LINE_END)


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values, by doubling."""
    have = 1
    while have * 2 <= size:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (size - have)], values[size - have :]) if size > have else values


def byte_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``size`` consecutive bytes inside one text, and their bounds by text.

    A shorter text that isn't empty is one shingle.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    start = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], counts)
    end = np.minimum(start + size, np.repeat(offsets[1:], counts))
    return run_hashes(_BYTE[data], start, end), bounds


def anchor_runs(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows with the same anchor: the anchor's word, the first window's word, the number of windows.

    The anchor of ``window`` words is where their smallest hash of ``gram`` consecutive words
    lies, so equal windows have equal anchors, wherever they stand.
    """
    at, hashes = words.shingles(gram)
    span = window - gram + 1
    none = np.zeros(0, np.int64)
    if len(at) < span:
        return none, none, none
    low = np.uint64((1 << 28) - 1)
    smallest = window_minimum(hashes & ~low | np.arange(len(at), dtype=np.uint64), span)
    whole = np.flatnonzero(at[span - 1 :] - at[: len(smallest)] == span - 1)
    anchor, start = at[(smallest[whole] & low).astype(np.int64)], at[whole]
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)))) if len(whole) else none
    return anchor[first], start[first], np.diff(np.append(first, len(whole)))
