"""Exact Jaccard comparison within small groups of sets, emitting only spanning edges."""

from collections.abc import Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsweir.llm.ragged import Ragged, run_bounds
from newsweir.llm.tasks import Columns, map_partitions
from newsweir.operators.components import min_reachable_nodes

_GROUP_KEYS = ("meeting", "tile")
_MEMBERS_PER_CHUNK = 4096
_GROUPS_PER_BATCH = 1024


def find_similarity_edges(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return edges ``a``-``b`` that connect the roots of similar sets, without listing all pairs.

    ``candidates`` has one row per set per group, with ``members`` as packed 64-bit integers. Groups
    are keyed by ``meeting`` and ``tile``, and each must fit in memory. Its build-side (``host``)
    sets are compared with the remaining probe-side sets, skipping pairs with the same ``root``.
    A pair matches if its Jaccard similarity is at least ``threshold``.
    """

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        edges = (
            _find_spanning_edges(group, threshold) for group in _iter_groups(batches)
        )
        for chunk in batched(edges, _GROUPS_PER_BATCH):
            yield list(np.concatenate(chunk, axis=1))

    grouped = candidates.select(*_GROUP_KEYS, "host", "root", "members").repartition(
        *_GROUP_KEYS
    )
    return map_partitions(
        grouped.sortWithinPartitions(*_GROUP_KEYS),
        compare_partition,
        "a bigint, b bigint",
    )


def _iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            group_ids, tile_ids = (batch[name].to_numpy() for name in _GROUP_KEYS)
            for start, end in pairwise(run_bounds(group_ids, tile_ids).tolist()):
                yield (group_ids[start], tile_ids[start]), batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_slices(), itemgetter(0)):
        first, *rest = map(itemgetter(1), group)
        yield pa.concat_batches([first, *rest]) if rest else first


def _find_spanning_edges(group: pa.RecordBatch, threshold: float) -> np.ndarray:
    sets = Ragged.of_bytes(group["members"], np.int64)
    is_build = group["host"].to_numpy(zero_copy_only=False)
    roots, root_indices = np.unique(group["root"].to_numpy(), return_inverse=True)
    intersections = _count_intersections(sets, root_indices, is_build)
    unions = sets.lengths[is_build][:, None] + sets.lengths[~is_build] - intersections
    left, right = np.nonzero(intersections / unions >= threshold)
    merged = roots[
        min_reachable_nodes(
            root_indices[is_build][left], root_indices[~is_build][right], len(roots)
        )
    ]
    return np.stack([roots, merged])[:, roots != merged]


def _count_intersections(
    sets: Ragged, root_indices: np.ndarray, is_build: np.ndarray
) -> np.ndarray:
    """Compute build-probe intersection sizes across roots as a product of indicator matrices."""
    order = np.argsort(sets.values)
    postings = Ragged(sets.owners()[order], run_bounds(sets.values[order]))
    roots = root_indices[postings.values]
    starts = postings.bounds[:-1]
    cross_root = np.flatnonzero(
        np.minimum.reduceat(roots, starts) < np.maximum.reduceat(roots, starts)
    )

    intersections = np.zeros((is_build.sum(), (~is_build).sum()))
    for offset in range(0, len(cross_root), _MEMBERS_PER_CHUNK):
        chunk = postings.take(cross_root[offset : offset + _MEMBERS_PER_CHUNK])
        indicators = np.zeros((len(is_build), len(chunk.lengths)), np.float32)
        indicators[chunk.values, chunk.owners()] = 1
        intersections += indicators[is_build] @ indicators[~is_build].T
    return intersections
