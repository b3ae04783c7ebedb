"""A minimal perfect hash: n distinct 128-bit keys get the slots 0 to n - 1 of flat arrays."""

from __future__ import annotations

import numpy as np

from intentional.llm.text_arrays import mix


class Slots:
    """Slots of distinct keys, which are rows of two uint64.

    Each level hashes the keys that are left into twice as many places.  Keys alone
    in their place keep it; the others go on to the next level.  A key's slot is the
    number of kept places before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, left, begin = [], np.arange(len(keys)), 0
        self.keys = np.empty_like(keys)
        while left.size:
            size = 2 * left.size
            place = self._places(keys[left], len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            slot = begin + np.cumsum(alone) - 1
            self.levels.append(np.where(alone, slot, -1))
            kept = alone[place]
            self.keys[slot[place[kept]]] = keys[left[kept]]
            left, begin = left[~kept], begin + int(alone.sum())

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64(2 * level + 1)
        return (mix(mix(keys[:, 0] * seed + seed) + keys[:, 1]) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for one without a slot: the key kept in a slot is compared with the one asked for."""
        found = np.full(len(keys), -1)
        for level, slots in enumerate(self.levels):
            left = np.flatnonzero(found < 0)
            found[left] = slots[self._places(keys[left], level, len(slots))]
        known = found >= 0
        known[known] = (self.keys[found[known]] == keys[known]).all(axis=1)
        return np.where(known, found, -1)
