"""Memoization for a Python function of two integers, with vectorized NumPy lookups."""

from collections.abc import Callable
from functools import lru_cache

import numpy as np

_EMPTY_SLOT = -1


class PairCache:
    """A fixed-size hash table that is cleared when half full. Batches must be smaller than half its capacity.

    Use ``one`` to look up a single pair.
    """

    def __init__(self, function: Callable[[int, int], int], slot_bits: int):
        self._function = function
        self._slot_bits = slot_bits
        self._keys = np.full(1 << slot_bits, _EMPTY_SLOT, np.int64)
        self._values = np.zeros(1 << slot_bits, np.int32)
        self._used = 0
        self.one = lru_cache(1 << 16)(function)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the function's result for each pair of non-negative 32-bit integers."""
        keys = left.astype(np.int64) << 32 | right
        if 2 * (self._used + len(keys)) > len(self._keys):
            self._keys[:], self._used = _EMPTY_SLOT, 0
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending):
            self._fill(slots[pending], keys[pending])
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._values[slots]

    def _fill(self, slots: np.ndarray, keys: np.ndarray) -> None:
        """Fill each empty slot with the first key that maps to it, and compute that key's value."""
        is_empty = self._keys[slots] == _EMPTY_SLOT
        if is_empty.any():
            new_slots, first_indices = np.unique(slots[is_empty], return_index=True)
            self._keys[new_slots] = keys[is_empty][first_indices]
            self._values[new_slots] = [
                self._function(key >> 32, key & 0xFFFFFFFF)
                for key in self._keys[new_slots].tolist()
            ]
            self._used += len(new_slots)
