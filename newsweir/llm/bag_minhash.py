"""BagMinHash signatures (Ertl, 2018) for multisets of word shingles.

A shingle that occurs w times has weight levels 1 to w. Each level is a Poisson process of rate 1,
seeded by the shingle, and each of its points is assigned to one signature component. A component
stores the minimum arrival time of its points. Two texts match in a component if and only if the
earliest point of their union belongs to a shared level, which happens with probability equal to
their weighted Jaccard similarity.

To avoid simulating each level separately, levels are grouped into a hierarchy whose nodes cover
levels 1, 2, 3 to 4, 5 to 8 and so on. A node is a single process with the summed rate of its
levels, and each point is assigned to one of those levels uniformly at random. A weight w therefore
needs log2(w) + 1 processes, and a process stops once its time exceeds the largest component of its
text's signature.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsweir.llm.ragged import Ragged, ragged_ranges
from newsweir.llm.words import (
    GOLDEN_GAMMA,
    count_distinct,
    find_runs,
    hash_runs,
    hash_shingles,
    mix64,
)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> tuple[Ragged, np.ndarray]:
    """Return the distinct shingle hashes of each lowercased text and their counts."""
    text_bytes = Ragged.of_bytes(pc.utf8_lower(texts))
    return count_distinct(
        hash_shingles(hash_runs(text_bytes, find_runs(text_bytes)), shingle_size)
    )


def bags_to_sets(shingles: Ragged, counts: np.ndarray) -> Ragged:
    """Convert bags to sets with the same overlap by numbering each shingle's occurrences."""
    occurrences = ragged_ranges(0, counts)
    members = np.repeat(shingles.values, counts) + occurrences.values.astype(np.uint64)
    return Ragged(members.view(np.int64), occurrences.bounds[shingles.bounds])


def compute_signatures(
    shingles: Ragged, counts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a signature of ``num_hashes`` components for each bag. Bags must not be empty."""
    nodes = ragged_ranges(0, np.frexp(counts - 1)[1] + 1)
    shingle_indices = nodes.owners()
    node_indices = nodes.values
    levels_below = (1 << node_indices) >> 1
    rates = np.maximum(levels_below, 1)
    # A shingle covers a node's levels up to this limit: all of them, except in its last node.
    level_limits = counts[shingle_indices] - levels_below
    seeds = mix64(shingles.values[shingle_indices] + node_indices.astype(np.uint64))
    bag_indices = shingles.owners()[shingle_indices]
    last_arrival_times = np.zeros(len(seeds))

    signatures = np.full((len(shingles.lengths), num_hashes), np.inf)
    num_sampled = 0
    while len(seeds):
        # Few processes stay active for long, so later iterations sample more points at a time.
        steps = np.arange(
            num_sampled + 1, num_sampled + num_sampled // 3 + 2, dtype=np.uint64
        )
        num_sampled += len(steps)
        time_bits = mix64(seeds + steps[:, None] * GOLDEN_GAMMA)
        times = np.log(((time_bits >> 11).view(np.int64) + 1) * 2.0**-53) / -rates
        times[0] += last_arrival_times
        if len(steps) > 1:
            times = times.cumsum(axis=0)

        assignment_bits = mix64(time_bits)
        within_weight = (
            (assignment_bits >> 32).view(np.int64) & (rates - 1)
        ) < level_limits
        flat_indices = bag_indices * num_hashes + (
            (assignment_bits & _LOW_32_BITS_MASK) * np.uint64(num_hashes) >> 32
        ).view(np.int64)
        np.minimum.at(
            signatures.ravel(),
            flat_indices.ravel(),
            np.where(within_weight, times, np.inf).ravel(),
        )

        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_indices])
        seeds = seeds[active]
        rates = rates[active]
        level_limits = level_limits[active]
        bag_indices = bag_indices[active]
        last_arrival_times = times[-1][active]
    # Casting to float32 hides last-bit differences in the logarithm across machines.
    return signatures.astype(np.float32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each with its index."""
    bands = signatures.view(np.uint32).reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
