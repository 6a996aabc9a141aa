"""Bin packing on a histogram of item sizes.

Items of the same size are interchangeable, so each step handles all bins with the same pattern at
once. Runtime and result size therefore depend on bin capacity rather than on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A packing pattern: the (size, count) pairs in a bin and the number of bins that use it."""

    items: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(counts: np.ndarray) -> list[Pattern]:
    """Pack ``counts[size]`` items of each size >= 1 into bins of capacity ``len(counts) - 1``."""
    fixed_patterns, remaining_counts = fix_dominant_bins(counts)
    return fixed_patterns + best_fit_decreasing(remaining_counts)


def fix_dominant_bins(counts: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Apply the Martello-Toth (1990) reduction; return the fixed bins and the remaining counts.

    A set of items dominates another if the other can be partitioned into subsets that each fit in
    place of one of its items. A set that dominates all others containing the same item appears as a
    bin in some optimal packing, so fixing it preserves optimality. Sets of up to three items are
    considered. Removing items only eliminates competing sets, so a dominant set is fixed as many
    times as the item counts allow.
    """
    counts = counts.copy()
    fixed_patterns = []
    for size in np.flatnonzero(counts)[::-1].tolist():
        while counts[size]:
            candidate_counts = counts[: len(counts) - size].copy()
            candidate_counts[size : size + 1] -= 1
            if (dominant_items := _find_dominant_items(candidate_counts)) is None:
                break
            items = Counter([size, *dominant_items])
            num_bins = int(
                min(
                    counts[item_size] // items_per_bin
                    for item_size, items_per_bin in items.items()
                )
            )
            for item_size, items_per_bin in items.items():
                counts[item_size] -= items_per_bin * num_bins
            fixed_patterns.append(Pattern(tuple(items.items()), num_bins))
    return fixed_patterns, counts


def _find_dominant_items(counts: np.ndarray) -> list[int] | None:
    """Return a dominant item set for a remaining capacity of ``len(counts) - 1``, or None."""
    capacity = len(counts) - 1
    if counts[capacity]:
        return [capacity]
    sizes = np.flatnonzero(counts)
    items = np.repeat(sizes, np.minimum(counts[sizes], 3))
    if len(items) < 2 or items[0] + items[1] > capacity:
        return items[-1:].tolist()
    if len(items) > 2 and items[:3].sum() <= capacity:
        return None

    # At most two items fit. Pair each item with the largest preceding item that fits with it.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, capacity - items, "right"), np.arange(len(items))
        )
        - 1
    )
    largest = int(items[-1])
    if largest >= (items + items[pair_indices])[pair_indices >= 0].max():
        return [largest]
    if pair_indices[-1] < 0:
        return None
    paired_size = int(items[pair_indices[-1]])
    larger_items = items[items > paired_size][:2]
    return (
        [largest, paired_size]
        if len(larger_items) < 2 or larger_items.sum() > capacity
        else None
    )


def best_fit_decreasing(counts: np.ndarray) -> list[Pattern]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    capacity = len(counts) - 1
    by_free_space = [(capacity, Pattern((), int(counts.sum())))]
    for size in np.flatnonzero(counts)[::-1].tolist():
        num_remaining = int(counts[size])
        while num_remaining:
            free_space, pattern = by_free_space.pop(bisect_left(by_free_space, (size,)))
            # The chosen bin remains the best fit until it cannot hold another item of this size.
            items_per_bin = min(free_space // size, num_remaining)
            num_bins = min(pattern.bins, num_remaining // items_per_bin)
            insort(
                by_free_space,
                (
                    free_space - items_per_bin * size,
                    Pattern((*pattern.items, (size, items_per_bin)), num_bins),
                ),
            )
            if num_bins < pattern.bins:
                insort(
                    by_free_space,
                    (free_space, Pattern(pattern.items, pattern.bins - num_bins)),
                )
            num_remaining -= items_per_bin * num_bins
    return [pattern for _, pattern in by_free_space if pattern.items]
