"""Bin packing within a single task: best-fit decreasing and a lower bound on the number of bins."""

from collections import defaultdict

import numpy as np

_ROUNDING_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first (stable order) in the fullest bin that fits."""
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r of the mask is set when some bin has a remaining capacity of exactly r.
    free_space_mask = num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            free_space_mask ^= 0 if bins_by_free_space[free_space] else 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins, given ascending item ``lengths`` and their ``counts``.

    A dual feasible function rescales items so that any set that fit in one bin still does, so the rescaled volume
    is also a bound. This takes the tightest bound from the functions of Fekete and Schepers (2001): sizes are
    rounded down to steps of 1/(k+1) of a bin, each counting as 1/k. Each rounding is combined with a cutoff: items
    below it are ignored, and items that leave less free space than the cutoff count as a full bin.
    """
    cutoffs = np.append(lengths[2 * lengths <= capacity], (capacity + 1) // 2)
    medium_start = lengths.searchsorted(cutoffs)
    large_start = lengths.searchsorted(capacity - cutoffs, side="right")
    full_bins = counts.sum() - np.append(0, np.cumsum(counts))[large_start]

    def compute_bound(sizes: np.ndarray, bin_size: int) -> int:
        cum_volume = np.append(0, np.cumsum(sizes * counts))
        return int(
            (
                full_bins
                + (cum_volume[large_start] - cum_volume[medium_start] + bin_size - 1)
                // bin_size
            ).max()
        )

    bounds = [compute_bound(lengths, capacity)]
    for k in range(1, _ROUNDING_STEPS + 1):
        steps, remainder = np.divmod((k + 1) * lengths, capacity)
        bounds.append(
            compute_bound(
                np.where(remainder == 0, k * lengths, steps * capacity), k * capacity
            )
        )
    return max(bounds)
