"""A hash table of numbers that whole arrays are looked up in."""

from __future__ import annotations

import numpy as np

from munipanel.llm.words import mix64


class Table:
    """A fixed hash table from 64-bit keys to floats, looked up by whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(int(len(keys) * 2).bit_length(), 4)
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.zeros(1 << self.bits, np.float32)
        left, at = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[left[free]] + np.uint64(1)
            mine = self.keys[at] == keys[left] + np.uint64(1)
            self.values[at[mine]] = values[left[mine]]
            left, at = left[~mine], (at[~mine] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, NaN where it is missing."""
        at = self._slot(keys)
        held = self.keys[at]
        out = np.where(held == keys + np.uint64(1), self.values[at], np.float32(np.nan))
        left = np.flatnonzero((held != keys + np.uint64(1)) & (held != 0))
        at = at[left]
        while len(left):
            at = (at + 1) & (len(self.keys) - 1)
            held, asked = self.keys[at], keys[left] + np.uint64(1)
            found = held == asked
            out[left[found]] = self.values[at[found]]
            on = ~found & (held != 0)
            left, at = left[on], at[on]
        return out
