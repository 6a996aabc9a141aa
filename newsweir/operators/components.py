"""Connected components by iterative graph contraction."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.operators.lookups import join_lookup
from newsweir.storage import materialize, materialized

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 500_000


@materialized
def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the ``root`` node of its component.

    Each iteration merges the connected nodes within each partition, then rewrites the edges to
    link the merged nodes. A node's edges can span partitions, so high-degree nodes do not cause
    skew. Roots are chosen by a hash that is reseeded every iteration, so even a long chain shrinks
    by a constant factor each time.
    """
    root_mappings = []
    while True:
        normalized_edges = edges.where(F.col("a") != F.col("b")).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(normalized_edges.distinct())
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        roots = _merge_within_partitions(edges, num_partitions, seed=len(root_mappings))
        if num_partitions == 1:
            break
        roots = materialize(roots)
        root_mappings.append(roots)
        edges = _replace_with_root(_replace_with_root(edges, "a", roots), "b", roots)

    for mapping in reversed(root_mappings):
        roots = _replace_with_root(mapping, "root", materialize(roots))
    return roots


def _merge_within_partitions(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    partitioned = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    ranked = partitioned.withColumns(
        {f"rank_{end}": F.xxhash64(F.lit(seed), end) for end in "ab"}
    )
    roots = ranked.mapInPandas(
        _find_local_roots, f"node {node_type}, root {node_type}, rank bigint"
    )
    if num_partitions == 1:
        # A single partition emits each node once, so no shuffle is needed.
        return roots.drop("rank")
    return roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))


def _replace_with_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    mapping = roots.select(F.col("node").alias(node_col), F.col("root").alias("_root"))
    joined = join_lookup(df, mapping, [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_root", node_col)).drop("_root")


def _find_local_roots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node reachable within this partition."""
    if not (batches := list(frames)):
        return
    edges = pd.concat(batches)
    endpoint_codes, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
    ranks = np.empty(len(nodes), np.int64)
    ranks[endpoint_codes] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    roots = min_reachable_nodes(
        *np.split(np.argsort(rank_order)[endpoint_codes], 2), len(nodes)
    )
    yield pd.DataFrame({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest reachable node ID for each node in ``range(num_nodes)``."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
