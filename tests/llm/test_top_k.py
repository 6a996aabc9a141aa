"""Histogram-based top-k selection matches a brute-force sort of all scores."""

import math
import random

import duckdb
import pytest

from newsweir.llm import queries, queries_sql
from newsweir.llm.top_k import quantize, top_k
from tests.llm.support import documents
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    apply_column_function,
    collect_tuples,
)


def make_vectors_df(rows):
    return documents(rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(query_rows, candidates, k, skip_own_id):
    def drop_nulls(rows):
        return [row for row in rows if None not in row and None not in row[1]]

    results = []
    for query_id, query in drop_nulls(query_rows):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in drop_nulls(candidates)
            if not (skip_own_id and vec_id == query_id)
        )
        results += [
            (query_id, rank, hit, -neg_score)
            for rank, (neg_score, hit) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("largest", "bins"), [(2, 4), (300, 1024), (400_000_000, 1 << 16)]
)
def test_matches_brute_force_with_multiple_tiles_passes_and_ties(spark, largest, bins):
    rng = random.Random(largest)
    rows = [(n, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(120)]
    rows += [(n, rows[0][1]) for n in range(120, 180)]
    query_rows = rows[::9]
    result_df = top_k(
        make_vectors_df(query_rows),
        make_vectors_df(rows),
        5,
        True,
        bins,
        block_values=40,
    )
    assert_same_rows(
        collect_tuples(result_df), brute_force_top_k(query_rows, rows, 5, True)
    )


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark, skip_own_id):
    rows = [
        (1, None),
        (2, [1, None]),
        (None, [9, 9]),
        (3, []),
        (4, [-3]),
        (5, [2, 1, 7]),
    ]
    rows += [(6, [0, 5]), (6, [0, 5])]
    result_df = top_k(make_vectors_df(rows), make_vectors_df(rows), 9, skip_own_id)
    assert_same_rows(
        collect_tuples(result_df), brute_force_top_k(rows, rows, 9, skip_own_id)
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df([(1, [1])])
    empty_df = make_vectors_df([])
    assert top_k(vectors_df, empty_df, 3).isEmpty()
    assert top_k(empty_df, vectors_df, 3).isEmpty()


def test_rejects_vectors_whose_scores_could_overflow(spark):
    vectors_df = make_vectors_df([(1, [2**40])])
    with pytest.raises(ValueError, match="overflow"):
        top_k(vectors_df, vectors_df, 1)


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    inputs = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    assert apply_column_function(quantize, inputs, "array<float>") == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    result_df = queries.top_inner_products(spark, data_dir)
    assert_matches_sql(result_df, connection, queries_sql.TOP_INNER_PRODUCTS)
