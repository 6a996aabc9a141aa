"""Tests that MinHash estimates weighted Jaccard similarity and clusters match brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from newsweir.llm import bag_minhash, near_duplicates, queries
from newsweir.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_classes,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_generated_table,
    random_text,
)
from tests.support import assert_same_rows, data_folder, table, collect_tuples


def count_shingles(text, width=5):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    )


def weighted_jaccard(first, second):
    intersection = sum(
        min(first[key], second[key]) for key in first.keys() & second.keys()
    )
    return intersection / (first.total() + second.total() - intersection)


def brute_force_clusters(rows):
    bags, roots = [count_shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if roots[a] != roots[b] and weighted_jaccard(bags[a], bags[b]) >= 0.8:
            roots = [roots[a] if root == roots[b] else root for root in roots]
    assignments = [
        (doc_id, root) for (doc_id, _), root in zip(rows, roots, strict=True)
    ]
    rows_with_id = [row for row in assignments if row[0] is not None]
    min_id_by_root = {
        root: doc_id for doc_id, root in sorted(rows_with_id, reverse=True)
    }
    return [(doc_id, min_id_by_root.get(root)) for doc_id, root in assignments]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


@pytest.mark.parametrize(
    "texts",
    [
        ("a", "a a a"),
        ("a " * 11 + "b " * 3, "a " * 6 + "b " * 5 + "c"),
        ("a " * 1000 + "b", "a " * 700 + "b " * 90),
        (random_text(3000), random_text(2000)),
    ],
    ids=["one shingle", "light", "heavy", "prose"],
)
def test_signature_match_rate_estimates_weighted_jaccard(texts):
    num_hashes = 16_384
    first, second = bag_minhash.compute_signatures(
        *bag_minhash.build_shingle_bags(pa.array(texts), 1), num_hashes
    )
    similarity = weighted_jaccard(*(count_shingles(text, 1) for text in texts))
    std_error = (similarity * (1 - similarity) / num_hashes) ** 0.5
    assert np.mean(first == second) == pytest.approx(similarity, abs=4 * std_error)


def test_signatures_are_independent_of_batching():
    def compute_minhash(texts):
        return bag_minhash.compute_signatures(
            *bag_minhash.build_shingle_bags(pa.array(texts), 5), 64
        )

    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    assert np.array_equal(
        compute_minhash(texts),
        np.concatenate([compute_minhash([text]) for text in texts]),
    )


def test_clustering_handles_edge_cases_shingle_weights_and_threshold_boundary(
    spark, either_join
):
    words = [f"w{n}" for n in range(300)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, apply_random_edits(random_text(40_000, 1), 100, 0)),
        (21, random_text(50, 2).upper()),
        # Texts with the same shingles but very different counts are not near duplicates.
        *((22, "la " * 50), (23, "la " * 100), (24, "la " * 110)),
        # These pairs share 80 and 79 of 100 shingles.
        *((25, " ".join(words[:104])), (26, " ".join(words[:84]))),
        *((27, " ".join(words[150:254])), (28, " ".join(words[150:233]))),
    ]
    clusters = collect_tuples(find_classes(documents(rows)))
    assert_same_rows(clusters, brute_force_clusters(rows))
    assert {(20, 6), (21, 7), (23, 23), (24, 23), (26, 25), (28, 28), (3, 1)} <= set(
        clusters
    )


@pytest.mark.parametrize("block_documents", [4, 256])
def test_oversized_buckets_do_not_lose_matches(spark, block_documents):
    texts = [
        apply_random_edits(random_text(200), 1 + seed % 6, seed) for seed in range(120)
    ]
    texts += [
        f"{random_text(60, 1)} {random_text(3 + seed % 25, 100 + seed)}"
        for seed in range(80)
    ]
    chain = [f"link{n}" for n in range(400)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [random_text(30, 2)] * 100
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    clusters_df = find_classes(
        documents(rows), SimilarityConfig(block_documents=block_documents)
    )
    assert collect_tuples(clusters_df) == brute_force_clusters(rows)


def test_finds_pair_whose_only_bucket_is_dominated_by_non_matches(spark):
    prefix = random_text(400)
    rows = [(n, f"{prefix} {random_text(4, 10 + n)}") for n in range(40)]
    rows += [(40 + n, text.upper()) for n, text in rows]
    config = SimilarityConfig(threshold=1.0, bands=1, band_rows=1, block_documents=8)
    assert collect_tuples(find_classes(documents(rows), config)) == [
        (n, n % 40) for n in range(80)
    ]


def test_node_unmatched_in_large_group_stays_in_other_candidate_groups(spark):
    sets_df = table(
        "node bigint, members binary",
        [(n, np.array([0, n]).tobytes()) for n in range(6)],
    )
    large_group = ((1, node, 1 << 19) for node in (2, 3, 4))
    small_group = ((0, node, 1) for node in (4, 5))
    members_df = table(
        "meeting bigint, node bigint, load int", [*large_group, *small_group]
    )
    empty_roots_df = table("node bigint, root bigint", [])
    unresolved_df = near_duplicates._filter_unresolved_groups(
        members_df, empty_roots_df, sets_df, 0.8
    )
    assert collect_tuples(unresolved_df, "meeting", "node") == [(0, 4), (0, 5)]


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    input_df = documents(EDGE_CASE_DOCUMENTS)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    expected = [EDGE_CASE_DOCUMENTS[n] for n in (0, 3, 4, 5, 6, 9, 10, 11, 13, 14)]
    assert_same_rows(collect_tuples(deduped_df, "doc_id", "text"), expected)


def test_empty_input_returns_no_clusters(spark):
    assert find_classes(documents([])).isEmpty()


def test_near_duplicate_query_matches_brute_force(spark):
    expected = brute_force_clusters(read_generated_table("documents", "doc_id", "text"))
    assert (
        collect_tuples(queries.near_duplicate_classes(spark, data_folder("sf0.001")))
        == expected
    )
    assert any(doc_id != cluster_id for doc_id, cluster_id in expected)
