"""Words, hashes and byte ranges of many texts at once, as numpy arrays.

Texts arrive as Arrow arrays. They are worked through in slices of a few megabytes, so the
memory of a task does not depend on how many rows Spark hands over at a time; a text longer than
a slice is a slice of its own. A word is a run of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

# The same words as a regular expression for Spark's own functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_count(text: str) -> F.Column:
    """Number of words of column ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RunHashes:
    """Hashes of any run of symbols in a sequence, from the hashes of the symbols."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(symbols * powers(n), out=self.sums[1:])
        self.shift = np.full(n + 1, pow(int(_BASE), -1, 1 << 64), dtype=np.uint64)
        self.shift[0] = 1
        np.multiply.accumulate(self.shift, out=self.shift)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hash of the run from each ``start`` to its ``end``, wherever it stands."""
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])


@dataclass
class Words:
    """The words of a slice of texts: byte range, text number and 64-bit hash of each."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


@dataclass
class Slice:
    """Consecutive texts: rows ``first`` to ``first + len(offsets) - 1`` of their Arrow array."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Slice:
        """The same texts with A-Z, and nothing else, in lower case."""
        return Slice(self.first, _LOWER[self.data], self.offsets)

    def bytes(self) -> Words:
        """Every byte as a word of its own."""
        at = np.arange(len(self.data))
        return Words(at, at + 1, np.repeat(np.arange(self.n), np.diff(self.offsets)), _BYTE_VALUE[self.data])

    def words(self) -> Words:
        return self.runs(~IS_SPACE[self.data])

    def lines(self) -> Words:
        """The texts cut at line feeds; empty lines are left out."""
        return self.runs(self.data != 0x0A)

    def runs(self, inside: np.ndarray, cuts: np.ndarray | None = None) -> Words:
        """Unbroken runs of bytes marked in ``inside``; none crosses from one text into the next.

        A run also ends before each of its bytes that is marked in ``cuts``.
        """
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        if cuts is not None:
            begins |= inside & cuts
        edges = self.offsets[:-1]
        edges = edges[edges < len(self.data)]
        begins[edges] = inside[edges]
        start = np.flatnonzero(begins)
        if not len(start):
            none = np.zeros(0, dtype=np.int64)
            return Words(none, none, none, none.astype(np.uint64))
        at = np.flatnonzero(inside)
        number = np.cumsum(begins)[at] - 1
        first = np.flatnonzero(begins[at])
        length = np.diff(np.append(first, len(at)))
        value = _BYTE_VALUE[self.data[at]] * powers(int(length.max()))[at - start[number]]
        text = np.searchsorted(self.offsets, start, side="right") - 1
        return Words(start, start + length, text, mix(np.add.reduceat(value, first)))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut an Arrow array of texts into slices of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def runs_of(hashes: np.ndarray, text: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every ``k`` consecutive words that lie within one text."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        total *= _BASE
        total += hashes[i:i + n]
    at = np.flatnonzero(text[:n] == text[k - 1:])
    return at, mix(total[at])


def per_text(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` for each of ``n`` texts, as int64."""
    return np.bincount(text, weights=values, minlength=n).astype(np.int64)
