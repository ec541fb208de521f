"""Words, shingles and hashes of whole Arrow text columns, vectorised over NumPy.

The helpers work on the bytes that Arrow already holds for a batch, so no
Python string is made per document or per word. A word is a run of bytes other
than space and the five ASCII control characters from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that the vectorised steps take at a time; a longer single text is taken alone.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {}


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole result."""
    h = h + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def power_table(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if size <= 4 * SLICE_BYTES:
            _powers[int(base)] = have
    return have[:n]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def sliced(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``limit`` text bytes, or of one longer row."""
    for batch in batches:
        _, at = buffers(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


@dataclass
class Words:
    """All words of a text column: where each begins and ends, and the first word of each row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  #: n + 1 entries: row i has the words first[i] .. first[i + 1] - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * power_table(_BASE, n), out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * power_table(_INVERSE, n + 1)[self.starts])


def words(column: pa.Array) -> Words:
    """The words of a text column."""
    return words_in(*buffers(column))


def words_in(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray | None = None) -> Words:
    """The words of texts given as one run of bytes and the n + 1 offsets of the texts in it.

    ``word_bytes`` tells for each of the 256 byte values whether words are made of it.
    """
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13)) if word_bytes is None else word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = at[1:-1]
    heads = edges[edges < len(data)]
    begins[heads] = inside[1:-1][heads]
    tails = edges[edges > 0] - 1
    stops[tails] = inside[1:-1][tails]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, at))


@dataclass
class Shingles:
    """Hashes of runs of words, row after row; a row with fewer words has one shingle of them all."""

    hashes: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def shingles(found: Words, size: int) -> Shingles:
    """A hash for every run of ``size`` words within a row, with repeats. A row without words has none."""
    own, counts = found.hashes(), found.counts()
    n = len(own)
    padded = np.concatenate([own, np.zeros(size, np.uint64)])
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined = (joined ^ padded[k : k + n]) * np.uint64(0xD6E8FEB86659FD93)
        joined ^= joined >> np.uint64(32)
    taken = np.where(counts >= size, counts - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    keep = np.arange(n) - found.first[rows] < taken[rows]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for row in short:
        h = np.uint64(counts[row])
        for w in own[found.first[row] : found.first[row + 1]]:
            h = mix(np.array([h ^ w], np.uint64))[0]
        joined[found.first[row]] = h
    keep[found.first[short]] = True
    taken[short] = 1
    return Shingles(mix(joined[keep]), np.concatenate([[0], np.cumsum(taken)]))


def lowered(column: pa.Array) -> pa.Array:
    """The column in lower case."""
    return pc.utf8_lower(column.cast(pa.large_string()))
