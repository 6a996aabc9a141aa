"""Bin packing matches item-by-item references, and packing keeps each token ID exactly once."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsweir.llm import bin_packing, packing, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_generated_table,
    library_ids,
)
from tests.support import assert_same_rows, data_folder, collect_tuples

CAPACITY = 30


def size_histogram(sizes):
    return np.bincount(np.array(sizes, int), minlength=CAPACITY + 1)


def expand_patterns(patterns):
    return [
        list(Counter(dict(items)).elements())
        for items, bins in patterns
        for _ in range(bins)
    ]


@cache
def fewest_bins(sizes, rooms=()):
    if not sizes:
        return len(rooms)
    size, rest = sizes[-1], sizes[:-1]
    states = {
        (*rooms[:i], free - size, *rooms[i + 1 :]) for i, free in enumerate(rooms)
    }
    states.add((*rooms, CAPACITY - size))
    return min(
        fewest_bins(rest, tuple(sorted(state))) for state in states if min(state) >= 0
    )


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*library_ids(text), 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            piece_ids = np.array(ids[max(end - capacity, 0) : end], "<u4")
            metadata = (doc_id, piece_index, end - len(piece_ids), len(piece_ids))
            yield *metadata, zlib.crc32(piece_ids), piece_ids.astype("<u2").tobytes()


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(5, 16), max_size=10))
def test_fix_dominant_bins_preserves_optimal_bin_count(sizes):
    patterns, counts = bin_packing.fix_dominant_bins(size_histogram(sizes))
    bins = expand_patterns(patterns)
    remaining = np.repeat(np.arange(CAPACITY + 1), counts).tolist()
    assert sorted(sum(bins, remaining)) == sorted(sizes)
    assert all(sum(items) <= CAPACITY for items in bins)
    assert len(bins) + fewest_bins(tuple(remaining)) == fewest_bins(
        tuple(sorted(sizes))
    )


@pytest.mark.parametrize(
    ("sizes", "first_bin"),
    [
        ([28, 5, 5], [28]),
        ([20, 10, 1, 1, 1], [20, 10]),
        ([20, 9, 4, 4, 4], [20, 9]),
        ([16, 8, 5, 5, 5], [16, 8, 5]),
    ],
)
def test_fix_dominant_bins_handles_one_to_three_items(sizes, first_bin):
    assert (
        expand_patterns(bin_packing.fix_dominant_bins(size_histogram(sizes))[0])[0]
        == first_bin
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_item_by_item_reference(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = expand_patterns(bin_packing.best_fit_decreasing(size_histogram(sizes)))
    assert sorted(map(sum, bins)) == sorted(loads)
    assert sorted(sum(bins, [])) == sorted(sizes)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    sizes = np.arange(2049)
    counts = (sizes * np.exp(-sizes / 300) * 1e6).astype(np.int64)
    patterns = bin_packing.plan_bins(counts)
    assert sum(len(pattern.items) for pattern in patterns) < 20_000
    assert sum(pattern.bins for pattern in patterns) < 1.02 * (counts @ sizes) / 2048


def test_splits_and_packs_edge_case_documents_without_loss(tokenizer):
    packed_df = packing.pack(
        packing.split_into_pieces(documents(EDGE_CASE_DOCUMENTS), tokenizer, 200, 0),
        200,
    )
    expected = list(expected_pieces(EDGE_CASE_DOCUMENTS, 200))
    assert_same_rows(collect_tuples(packed_df.drop("sequence_id", "offset")), expected)
    assert max(sequence_lengths(packed_df)) <= 200

    sequences = defaultdict(bytes)
    for sequence_id, _, ids in collect_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        sequences[sequence_id] += ids
    assert (
        dict(
            collect_tuples(packing.assemble_sequences(packed_df), "sequence_id", "ids")
        )
        == sequences
    )


def test_packing_is_independent_of_partitioning(tokenizer, setting):
    docs_df = documents((n, "word " * (n % 3)) for n in range(300))
    expected = collect_tuples(
        packing.pack(packing.split_into_pieces(docs_df, tokenizer, 16, 0), 16)
    )
    setting("spark.sql.shuffle.partitions", "7")
    pieces_df = packing.split_into_pieces(docs_df.repartition(3), tokenizer, 16, 0)
    assert collect_tuples(packing.pack(pieces_df, 16)) == expected


def test_skewed_piece_lengths_do_not_skew_partitions(tokenizer, setting):
    setting("spark.sql.shuffle.partitions", "8")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = documents(
        [(0, "word " * 100_000), *((n, "word") for n in range(1, 8000))]
    )
    packed_df = packing.pack(packing.split_into_pieces(docs_df, tokenizer, 512, 0), 512)
    token_counts = [
        row[1]
        for row in packed_df.groupBy(F.spark_partition_id()).sum("length").collect()
    ]
    assert max(token_counts) < sum(token_counts) / 3


def test_empty_input_returns_no_sequences(tokenizer):
    assert packing.pack(
        packing.split_into_pieces(documents([]), tokenizer, 8, 0), 8
    ).isEmpty()


def test_rejects_pieces_exceeding_capacity(tokenizer):
    with pytest.raises(ValueError, match="between 1 and 2"):
        packing.pack(
            packing.split_into_pieces(documents([(1, "a b c")]), tokenizer, 8, 0), 2
        )


def test_query_packs_all_documents_with_little_unused_capacity(spark):
    packed_df = queries.packed_pieces(spark, data_folder("sf0.001"))
    expected = expected_pieces(
        read_generated_table("documents", "doc_id", "text"), 2048
    )
    assert_same_rows(
        collect_tuples(packed_df.drop("sequence_id", "offset")),
        [row[:-1] for row in expected],
    )
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 2048
    assert len(lengths) <= sum(lengths) / 2048 + 2
