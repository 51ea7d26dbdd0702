"""Words and word sequences of whole columns of texts, as numpy arrays.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All functions work on the UTF-8
bytes of many texts at once, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything but letters and digits; bytes above 127 belong to letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    def series(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return series(_BASE), series(pow(_BASE, -1, 2**64))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``values[start:end]``; equal sequences hash alike
    wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    forward, back = _powers(1 << int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * forward[:len(values)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * back[starts]
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    return h ^ (h >> np.uint64(33))


class Texts:
    """The words of some texts.

    ``starts`` and ``ends`` are byte positions of words in ``data``, and the
    words of text ``i`` are those from ``first[i]`` to ``first[i + 1]``.
    ``lower`` turns A-Z into small letters; ``spaces`` tells for each byte whether
    it separates words.
    """

    def __init__(self, column: pa.Array, lower: bool = False, spaces: np.ndarray = _IS_SPACE) -> None:
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        low, high = int(offsets[0]), int(offsets[-1])
        self.data = np.frombuffer(data, np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
        self.offsets = offsets - low
        if lower:
            capital = (self.data >= 65) & (self.data <= 90)
            self.data = self.data + capital.astype(np.uint8) * np.uint8(32)
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(spaces[self.data], out=inside[:-1])
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[self.offsets] = inside[self.offsets]  # a text's first word doesn't continue the text before
        stops = np.zeros(len(inside), bool)
        stops[1:] = inside[:-1] & ~inside[1:]
        bounds = self.offsets[self.offsets > 0]
        stops[bounds] = inside[bounds - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops)
        self.first = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return sequence_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)

    def room(self, length: int) -> np.ndarray:
        """For each word, whether ``length`` words of its text start there."""
        return np.arange(len(self.starts)) + length <= np.repeat(self.first[1:], self.counts)


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``size`` bytes of text (or one
    longer text), which bounds the memory of working on it."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
