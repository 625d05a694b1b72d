"""Words and word shingles of whole Arrow text columns, found with array arithmetic.

A word is a run of bytes other than the six ASCII white-space characters
(space and ``\\t`` to ``\\r``). Each word gets a 64-bit hash of its bytes with
A-Z folded to lower case; a shingle hash mixes the hashes of consecutive words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    fold = np.arange(256)
    fold[65:91] += 32
    return mix64(fold.astype(np.uint64) + np.uint64(1))


_BYTE_VALUE = _byte_values()
_powers: dict[int, np.ndarray] = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** [0, 1, .. n-1]`` modulo 2**64, kept for the next call."""
    have = _powers[base]
    if len(have) < n:
        have = np.full(max(n, SLICE_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the rolling hashes' base, or of its inverse."""
    return _powers_of(_BASE_INVERSE if inverse else _BASE, n)


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts ``(first row, texts)`` of about ``max_bytes`` at most, NULL as empty text.

    A single text over the limit is a part of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1)
        yield row, column.slice(row, stop - row)
        row = stop


@dataclass
class Words:
    """All words of a column of texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """``(hashes, first)``: one hash per run of ``size`` words inside a text.

        A text of fewer words (but at least one) has one shingle of all its words.
        """
        counts = self.counts
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        total = np.zeros(len(self.hashes), np.uint64)
        last = np.repeat(self.first[1:], counts)
        at = np.arange(len(self.hashes))
        short = np.repeat(counts < size, counts)
        for k in range(size):
            part = padded[k : k + len(total)] * np.uint64(pow(_BASE, k + 1, 1 << 64))
            total += np.where(short & (at + k >= last), np.uint64(0), part) if short.any() else part
        own = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
        keep = at - np.repeat(self.first[:-1], counts) < np.repeat(own, counts)
        return mix64(total[keep]), np.concatenate([[0], np.cumsum(own)])


def find_words(texts: pa.Array) -> Words:
    """The words of a large_string array without NULLs."""
    ends_at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    low, high = int(ends_at[0]), int(ends_at[-1])
    bounds = ends_at - low
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8, high - low, low) if high > low else np.zeros(0, np.uint8)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(texts) + 1, np.int64), none, none, np.zeros(0, np.uint64), data)
    space = _IS_SPACE[data]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:] = space[:-1]
    before[inner] = True
    after[:-1] = space[1:]
    after[inner - 1] = True
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = mix64((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data))[starts])
    return Words(np.searchsorted(starts, bounds), starts, ends, hashes, data)
