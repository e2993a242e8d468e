"""Best-fit decreasing bin packing, with lower bounds for measuring its optimality gap."""

from collections import defaultdict

import numpy as np

# Staircase functions with more steps than this rarely tighten the bound.
MAX_DUAL_FEASIBLE_STEPS = 20


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, largest first, to the fullest bin that fits. Returns 0-based bin ids; ties keep input order."""
    order = np.argsort(-sizes, kind="stable")
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r of the mask is set while some bin has exactly r units of free space.
    free_space_mask, n_bins, assignments = 0, 0, []
    for size in sizes[order].tolist():
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
        assignments.append(bin_id)
    bin_ids = np.empty(len(sizes), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function maps sizes so that items that fit in one bin still fit, so the mapped total bounds the bin
    count. This takes the best of Fekete and Schepers' (2001) two families and their compositions: thresholds, which
    drop items below ``e`` and round those above ``capacity - e`` up to a full bin, and staircases with ``k`` steps.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    e = np.arange((capacity + 1) // 2 + 1)
    dual_functions = [size]
    for k in range(1, MAX_DUAL_FEASIBLE_STEPS + 1):
        step, remainder = np.divmod(size * (k + 1), capacity)
        dual_functions.append(np.where(remainder == 0, size * k, step * capacity))

    n_below = np.concatenate([[0], np.cumsum(counts)])
    n_rounded_up = n_below[-1] - n_below[capacity - e + 1]
    best_bound = 0
    for mapped_sizes in dual_functions:
        total_below = np.concatenate([[0], np.cumsum(counts * mapped_sizes)])
        total_in_range = total_below[capacity - e + 1] - total_below[e]
        best_bound = max(
            best_bound,
            int((n_rounded_up - (-total_in_range // mapped_sizes[capacity])).max()),
        )
    return best_bound


def repack(sizes: np.ndarray, bin_ids: np.ndarray, capacity: int) -> np.ndarray:
    """Repack the items from all partially filled bins, unless doing so would use more bins.

    The returned bin ids start at 0, with full bins first.
    """
    bin_ids = np.unique(bin_ids, return_inverse=True)[1]
    has_free_space = np.bincount(bin_ids, sizes) < capacity
    in_partial_bin = has_free_space[bin_ids]
    repacked_bin_ids = best_fit_decreasing(sizes[in_partial_bin], capacity)
    if repacked_bin_ids.max(initial=-1) < has_free_space.sum():
        bin_ids[in_partial_bin] = len(has_free_space) + repacked_bin_ids
        bin_ids = np.unique(bin_ids, return_inverse=True)[1]
    return np.argsort(np.argsort(-np.bincount(bin_ids, sizes), kind="stable"))[bin_ids]
