"""Batch lookup of 64-bit hashes in a fixed set of keys, optimized for workloads where most lookups miss."""

import numpy as np

from cropstar.llm.batches import ranges


class HashLookup:
    """Sorted key index with a prefilter on the leading bits that rejects most misses in constant time."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._order]
        self._shift = 64 - min(24, len(keys).bit_length() + 6)
        self._occupied = np.zeros(1 << 64 - self._shift, bool)
        self._occupied[keys >> self._shift] = True

    def __len__(self) -> int:
        return len(self._keys)

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (hash indices, key indices) for all matching pairs, in ascending order of hash index."""
        candidate_indices = np.flatnonzero(
            self._occupied.take((hashes >> self._shift).view(np.int64))
        )
        starts = self._keys.searchsorted(hashes[candidate_indices])
        counts = (
            self._keys.searchsorted(hashes[candidate_indices], side="right") - starts
        )
        return np.repeat(candidate_indices, counts), self._order[ranges(starts, counts)]
