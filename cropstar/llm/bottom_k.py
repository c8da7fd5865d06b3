"""Jaccard similarity estimation using bottom-k sketches (the k smallest hashes of a set)."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from cropstar.llm.batches import ranges

# Posting lists up to this length are counted pairwise; longer ones use matrix multiplication in column batches.
_SHORT_LIST_SIZE = 12
_COLUMNS_PER_BATCH = 2048


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the matrix of pairwise intersection sizes using an inverted index. The diagonal is zero."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    lengths = np.diff(starts, append=len(values))

    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    short_lists = np.flatnonzero(lengths <= _SHORT_LIST_SIZE)
    for offset in range(1, lengths[short_lists].max(initial=0)):
        short_lists = short_lists[lengths[short_lists] > offset]
        left_idx = ranges(starts[short_lists], lengths[short_lists] - offset)
        np.add.at(
            overlaps.ravel(),
            set_ids[left_idx] * len(sets) + set_ids[left_idx + offset],
            np.int32(1),
        )
    overlaps = overlaps + overlaps.T

    long_lists = np.flatnonzero(lengths > _SHORT_LIST_SIZE)
    for batch_start in range(0, len(long_lists), _COLUMNS_PER_BATCH):
        batch = long_lists[batch_start : batch_start + _COLUMNS_PER_BATCH]
        incidence = np.zeros((len(sets), len(batch)), np.float32)
        incidence[
            set_ids[ranges(starts[batch], lengths[batch])],
            np.repeat(np.arange(len(batch)), lengths[batch]),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, 0)
    return overlaps


@dataclass(frozen=True)
class SketchFilter:
    """Filter that keeps sketch pairs with an estimated Jaccard similarity of at least ``least_shared / size``."""

    size: int
    least_shared: int

    @classmethod
    def for_similarity(
        cls, similarity: float, size: int, miss_rate: float
    ) -> "SketchFilter":
        """Build the strictest filter whose false negative rate at this similarity is at most ``miss_rate``."""
        pmf = (
            math.comb(size, k) * similarity**k * (1 - similarity) ** (size - k)
            for k in range(size + 1)
        )
        min_overlap = sum(cdf <= miss_rate for cdf in accumulate(pmf))
        if min_overlap == 0:
            raise ValueError(
                f"Sketches of {size} values are too small for this similarity and miss rate."
            )
        return cls(size, min_overlap)

    def passes(self, sketches: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of the candidate pairs that may meet the similarity threshold.

        Two sketches contain every hash in their sets' union up to the smaller of their maximums, or the entire union
        if neither is full. The fraction of those hashes present in both estimates the Jaccard similarity.
        """
        hash_cutoffs = np.array(
            [s[-1] if len(s) == self.size else np.iinfo(np.int64).max for s in sketches]
        )
        sample_sizes = np.array(
            [s.searchsorted(hash_cutoffs, side="right") for s in sketches], np.int32
        )
        overlaps = pairwise_intersection_sizes(sketches)
        return overlaps * self.size >= self.least_shared * (
            sample_sizes + sample_sizes.T - overlaps
        )
