"""Vectorised reading of words from whole Arrow text columns.

Texts are scanned as UTF-8 bytes, many documents at a time, so no Python
object is made per word. A word is a longest run of bytes that a table marks
as word bytes; it never crosses from one text into the next. Words and word
windows are named by 64-bit hashes of their lower-cased (A-Z) bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text scanned at once; a single longer text is scanned alone.
SLICE_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Letters, digits and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Everything but ASCII white space.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[32] = NOT_BLANK[9:14] = False

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW = np.random.default_rng(20240229).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {b: np.ones(1, dtype=np.uint64) for b in (_BASE, _INVERSE)}


class Words(NamedTuple):
    """Words of a slice of texts: byte bounds into `data`, and the number of each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self, word: int, length: int = 1) -> bytes:
        """`length` words from `word` on, joined by single spaces."""
        return b" ".join(self.data[self.start[i]:self.end[i]].tobytes() for i in range(word, word + length))


def power(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of texts of about `size` bytes; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1)
        yield row, end, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end
    pa.default_memory_pool().release_unused()  # Python workers stay alive between tasks


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Find the words of the texts that `offsets` delimits in `data`."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = table[data]
    begins = inside[1:-1] & ~inside[:-2]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    begins[edges] = inside[1:-1][edges]
    ends = inside[1:-1] & ~inside[2:]
    edges = edges[edges > 0]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(LOWER[data], start, end, np.searchsorted(start, offsets))


def word_hashes(found: Words) -> np.ndarray:
    """A 64-bit hash of each word's lower-cased bytes; a long text is hashed piece by piece, so memory stays small."""
    out = np.zeros(len(found.start), np.uint64)
    first = 0
    while first < len(out):
        origin = found.start[first]
        last = max(first + 1, int(np.searchsorted(found.end, origin + SLICE_BYTES, side="right")))
        data = found.data[origin:found.end[last - 1]]
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power(_BASE, len(data)), out=total[1:])
        start, end = found.start[first:last] - origin, found.end[first:last] - origin
        out[first:last] = mix((total[end] - total[start]) * power(_INVERSE, len(data))[start])
        first = last
    return out


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` word hashes; run i starts at word i (texts are not told apart here)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        total += hashes[i:i + n] * _WINDOW[i]
    return mix(total)


def shingle_sets(column: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, shingle hashes, text bounds) with each text's distinct shingles in ascending order.

    A text of fewer than `length` words, but not none, has its whole word
    sequence as its only shingle; a text without words has none.
    """
    for row, end, data, offsets in slices(column):
        found = words(data, offsets, NOT_BLANK)
        hashes, first = word_hashes(found), found.first
        counts = np.where(found.counts >= length, found.counts - length + 1, np.minimum(found.counts, 1))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        text = np.repeat(np.arange(end - row), counts)
        at = first[:-1][text] + np.arange(bounds[-1]) - bounds[:-1][text]
        runs = window_hashes(hashes, length)
        out = np.zeros(bounds[-1], np.uint64)
        whole = (found.counts >= length)[text]
        out[whole] = runs[at[whole]]
        for k in range(1, length):
            short = (found.counts == k)[text]
            if short.any():
                out[short] = window_hashes(hashes, k)[at[short]]
        order = np.lexsort((out, text))
        out, text = out[order], text[order]
        new = np.ones(len(out), dtype=bool)
        new[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
        out, text = out[new], text[new]
        yield row, out, np.searchsorted(text, np.arange(end - row + 1))
