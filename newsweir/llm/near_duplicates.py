"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

Exact duplicates collapse into one node. Nodes whose BagMinHash signatures match in a band share an
LSH bucket. The smallest node in a bucket is its pivot, and buckets with the same pivot form a
candidate group (the ``meeting`` column), so near duplicates are not compared again for every band.
Candidates are verified by exact similarity in two passes:

1. Every node is compared with the pivot. This takes linear time and connects a group of near
   duplicates of any size.
2. In groups that still span multiple clusters, nodes outside the largest cluster are compared with
   all others, in tiles of bounded size. Groups are not capped, so no link within a bucket is lost.

Boilerplate can put many unrelated texts in one group. Before such a group is tiled, nodes that
share too few shingles with other clusters are pruned, which also loses no links.

Aggregates are materialized before they are joined back, so that Spark can split skewed partitions.
"""

from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.llm import bag_minhash
from newsweir.llm.overlaps import find_similarity_edges
from newsweir.llm.ragged import Ragged
from newsweir.llm.tasks import Columns, map_in_slices
from newsweir.llm.words import sanitize_text
from newsweir.operators.components import connected_components
from newsweir.operators.lookups import broadcast_if_small, join_null_safe
from newsweir.storage import materialize, materialized

# Approximate maximum number of shingles on each side of a tile. When the build (``host``) side is
# small, it is cheap to replicate, so the probe side is split into smaller blocks.
_BLOCK_SHINGLES = 1 << 19
_SMALL_BLOCK_SHINGLES = _BLOCK_SHINGLES // 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair of similarity s shares no bucket with probability (1 - s ** band_rows) ** bands. With the
    defaults that is 6 in 100,000 at 0.8, and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_documents: int = 256


@materialized
def find_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its cluster.

    A cluster is a connected component of near duplicates. Words are split on ASCII whitespace and
    lowercased. A text with too few words for a shingle counts as one shingle, so null, empty and
    blank texts form one cluster. Repeated rows are exact duplicates. Rows with a null id are
    clustered normally; a cluster with only null ids has a null ``class_id``. Other columns are
    ignored.
    """
    digests, clusters = _cluster_documents(documents, similarity)
    return digests.join(clusters, "digest").select(
        "doc_id", F.col("leader.doc_id").alias("class_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_classes`` cluster, with all its columns."""
    duplicates = _find_duplicate_rows(documents, similarity)

    def join_documents(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select("doc_id", "digest"))
        same_id = documents["doc_id"].eqNullSafe(keys["doc_id"])
        same_text = _digest(documents["text"]) == keys["digest"]
        return documents.join(keys, same_id & same_text, how)

    unique_rows = join_documents(duplicates, "left_anti")
    repeated_keys = duplicates.filter("leads")
    if repeated_keys.isEmpty():
        return unique_rows
    digest_col = f"digest_{uuid4().hex}"
    canonical_rows = join_documents(repeated_keys, "left_semi").withColumn(
        digest_col, _digest("text")
    )
    return unique_rows.union(
        canonical_rows.dropDuplicates([digest_col]).drop(digest_col)
    )


@materialized
def _find_duplicate_rows(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the keys of non-canonical rows and of canonical rows that occur more than once."""
    digests, clusters = _cluster_documents(documents, similarity)
    # Count before the join so that Spark can split partitions skewed by heavily duplicated texts.
    counts = digests.groupBy("doc_id", "digest").count().join(clusters, "digest")
    is_canonical = F.expr("doc_id <=> leader.doc_id AND digest = leader.digest")
    duplicates = counts.filter(~is_canonical | (F.col("count") > 1))
    return duplicates.select("doc_id", "digest", is_canonical.alias("leads"))


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``digest``, and each digest's canonical row (``leader``)."""
    texts = documents.select(
        "doc_id", _digest("text").alias("digest"), sanitize_text().alias("text")
    )
    bucketed = materialize(_compute_lsh_buckets(texts, similarity))
    nodes = materialize(
        bucketed.groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(F.first(x).alias(x) for x in ("load", "buckets")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _build_candidate_groups(nodes)
    sets = _build_shingle_sets(
        texts, nodes.join(members, "node", "left_semi"), similarity
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        return find_similarity_edges(
            candidates.join(sets, "node"), similarity.threshold
        )

    roots = connected_components(verify_candidates(_replicate_pivots(members)))
    unresolved = _filter_unresolved_groups(members, roots, sets, similarity.threshold)
    roots = connected_components(
        verify_candidates(_assign_tiles(unresolved)).union(roots)
    )

    linked = nodes.select("node", "digest", "doc_id").join(roots, "node")
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    canonical_keys = materialize(
        linked.groupBy("root").agg(F.min(sort_key).alias("leader"))
    )
    singletons = nodes.join(roots, "node", "left_anti").select(
        "digest", sort_key.alias("leader")
    )
    clusters = (
        linked.join(canonical_keys, "root").select("digest", "leader").union(singletons)
    )
    return bucketed.select("doc_id", "digest"), clusters


def _digest(text: Column | str) -> Column:
    return F.substring(F.unhex(F.sha2(sanitize_text(text), 256)), 1, 16)


def _compute_lsh_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's LSH ``buckets`` and ``load``, a clipped shingle count for block sizing."""
    bands = similarity.bands

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        shingles, counts = bag_minhash.build_shingle_bags(
            batch["text"], similarity.shingle_words
        )
        signatures = bag_minhash.compute_signatures(
            shingles, counts, bands * similarity.band_rows
        )
        keys = bag_minhash.compute_band_keys(signatures, bands)
        buckets = Ragged.of_lengths(keys.ravel(), np.full(len(keys), bands)).to_lists()
        min_load = _BLOCK_SHINGLES // similarity.block_documents
        load = shingles.sums(counts).clip(min_load, _BLOCK_SHINGLES)
        return [batch["doc_id"], batch["digest"], load, buckets]

    return map_in_slices(
        texts,
        hash_batch,
        "doc_id bigint, digest binary, load int, buckets array<bigint>",
    )


@materialized
def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets for the given nodes, which is cheaper than storing all shingles."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        bags = bag_minhash.build_shingle_bags(batch["text"], similarity.shingle_words)
        return [batch["node"], bag_minhash.bags_to_sets(*bags).to_binary()]

    node_keys = broadcast_if_small(nodes.select("doc_id", "digest", "node"))
    node_texts = join_null_safe(texts, node_keys, ["doc_id", "digest"]).select(
        "node", "text"
    )
    return map_in_slices(node_texts, shingle_batch, "node bigint, members binary")


@materialized
def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and candidate group (``meeting``), with its assigned ``tile``."""
    entries = nodes.select(F.explode("buckets").alias("bucket"), "node", "load")
    num_blocks = _num_blocks(F.sum("load"), _SMALL_BLOCK_SHINGLES).alias("blocks")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("meeting"), num_blocks, F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    return (
        entries.join(materialize(shared_buckets.drop("count")), "bucket")
        .groupBy("meeting", "node", "load")
        .agg(_node_block_id(F.max("blocks")).alias("tile"))
    )


def _replicate_pivots(members: DataFrame) -> DataFrame:
    """Replicate each pivot to every tile of its group as the build (``host``) side."""
    probe_rows = members.filter("node != meeting").select("meeting", "node", "tile")
    pivots = probe_rows.select(
        "meeting", F.col("meeting").alias("node"), "tile"
    ).distinct()
    return probe_rows.union(pivots).selectExpr(
        "*", "node = meeting AS host", "node AS root"
    )


def _filter_unresolved_groups(
    members: DataFrame, roots: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the members of candidate groups in which two clusters could still merge."""
    non_pivots = members.filter("node != meeting").join(roots, "node", "left")
    root = F.coalesce("root", "node").alias("root")
    unresolved = _filter_multi_cluster_groups(
        non_pivots.select("meeting", "node", "load", root)
    )
    oversized = unresolved.filter(F.col("host_blocks") > 1)
    if oversized.isEmpty():
        return unresolved
    isolated = _find_isolated_nodes(
        sets.join(oversized.select("node", "root").distinct(), "node"), threshold
    )
    # Isolated nodes match no other cluster in the oversized groups, but may in smaller groups.
    candidates = unresolved.join(isolated, "node", "left").filter(
        "host_blocks = 1 OR share IS NULL"
    )
    return _filter_multi_cluster_groups(
        candidates.select("meeting", "node", "load", "root")
    )


@materialized
def _filter_multi_cluster_groups(members: DataFrame) -> DataFrame:
    """Keep groups with multiple clusters, adding the largest one (``main``) and block counts."""
    clusters = members.groupBy("meeting", "root").agg(F.sum("load").alias("load"))
    build_load = F.sum("load") - F.max("load")
    probe_block_size = F.least(
        F.greatest(build_load, F.lit(_SMALL_BLOCK_SHINGLES)), F.lit(_BLOCK_SHINGLES)
    )
    groups = clusters.groupBy("meeting").agg(
        F.max_by("root", "load").alias("main"),
        _num_blocks(F.sum("load"), probe_block_size).alias("blocks"),
        _num_blocks(build_load, _BLOCK_SHINGLES).alias("host_blocks"),
    )
    return members.join(materialize(groups.filter(F.col("host_blocks") > 0)), "meeting")


@materialized
def _find_isolated_nodes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return nodes whose fraction of shingles shared with other clusters is below ``threshold``."""

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        members = Ragged.of_bytes(batch["members"], np.int64)
        return [
            *batch.select(["node", "root"]).take(members.owners()).columns,
            members.values,
        ]

    entries = map_in_slices(
        sets, explode_shingles, "node bigint, root bigint, member bigint"
    )
    shingle_flags = entries.groupBy("member").agg(
        (F.min("root") < F.max("root")).alias("shared")
    )
    return (
        entries.join(materialize(shingle_flags.filter("shared")), "member", "left")
        .groupBy("node")
        .agg((F.count("shared") / F.count("*")).alias("share"))
        .filter(F.col("share") < threshold)
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each block outside a group's largest cluster with every probe block."""

    def with_tile(
        df: DataFrame, row_block: Column, col_block: Column, is_build: bool
    ) -> DataFrame:
        indexed = df.select("*", row_block.alias("down"), col_block.alias("across"))
        tile = F.col("down") * F.col("blocks") + F.col("across")
        return indexed.withColumns({"tile": tile, "host": F.lit(is_build)})

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    build_nodes = members.filter(F.col("root") != F.col("main"))
    build_rows = with_tile(
        build_nodes,
        _node_block_id(F.col("host_blocks")),
        explode_blocks("blocks"),
        True,
    )
    return build_rows.union(
        with_tile(
            members,
            explode_blocks("host_blocks"),
            _node_block_id(F.col("blocks")),
            False,
        )
    )


def _num_blocks(load: Column, block_size: Column | int) -> Column:
    return F.ceil(load / block_size)


def _node_block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)
