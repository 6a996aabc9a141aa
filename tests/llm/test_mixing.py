"""Tests for source mixing quotas, scheduling and blocks against reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsweir.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_generated_table,
    random_text,
)
from tests.support import assert_same_rows, data_folder, collect_tuples

SCHEMA = "doc_id bigint, text string, source string"
ROWS = [
    (n, random_text(5 + n % 40, n), ("hot", "hot", "b", None)[n % 4])
    for n in range(200)
]
WEIGHTS = {"hot": 1, "b": 5, None: 2}


def count_tokens(text):
    return len((text or "").encode().split())


def reference_allocation(sizes, weights, budget_ratio, max_epochs):
    capped = set()
    while True:
        remaining = budget_ratio * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            x: (
                max_epochs * sizes[x]
                if x in capped
                else remaining * weights[x] / uncapped_weight
            )
            for x in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 500), st.integers(1, 5))),
    st.sampled_from([0.5, 1.5, 3]),
)
def test_quotas_match_iterative_capped_allocation(sources, budget_ratio):
    sizes, weights = (
        {n: source[field] for n, source in enumerate(sources)} for field in (0, 1)
    )
    targets = {
        n: float(x)
        for n, x in mixing.allocate_quotas(sizes, weights, budget_ratio, 2).items()
    }
    assert targets == pytest.approx(
        reference_allocation(sizes, weights, budget_ratio, 2)
    )


@pytest.mark.parametrize("blocks", [[700, 0, 1, 250, 49], [32, 32], []])
def test_schedule_follows_van_der_corput_order_and_keeps_prefixes_proportional(
    spark, blocks
):
    block_sources = [
        source for source, count in enumerate(blocks) for _ in range(count)
    ]
    bits = len(block_sources).bit_length()
    points = (int(f"{step:0{bits}b}"[::-1], 2) for step in range(1 << bits))
    expected, seen = [], Counter()
    for slot, source in enumerate(
        block_sources[point] for point in points if point < len(block_sources)
    ):
        expected.append((slot, source, seen[source]))
        assert abs(seen[source] - slot * blocks[source] / len(block_sources)) < 4
        seen[source] += 1
    assert collect_tuples(mixing.schedule_blocks(spark, blocks)) == expected


def test_blocks_are_full_and_word_order_is_preserved_per_epoch(spark):
    spans_df = mixing.mix_sources(
        documents(ROWS, SCHEMA), WEIGHTS, 1.5, 2, block_words=32
    ).spans
    for key_cols, offset_col in (
        (("source", "slot"), "offset"),
        (("doc_id", "epoch"), "first_word"),
    ):
        word_counts = defaultdict(int)
        for *key, start, words in collect_tuples(
            spans_df, *key_cols, offset_col, "words"
        ):
            assert start == word_counts[*key]
            word_counts[*key] += words
        if offset_col == "offset":
            assert sorted(slot for _, slot in word_counts) == list(
                range(len(word_counts))
            )
            assert sum(words != 32 for words in word_counts.values()) <= len(WEIGHTS)


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, setting):
    def collect_spans(df, seed):
        mix = mixing.mix_sources(df, WEIGHTS, 1.5, 2, block_words=32, seed=seed)
        return collect_tuples(mix.spans, "slot", "offset", "doc_id", "words")

    baseline = collect_spans(documents(ROWS, SCHEMA), 0)
    setting("spark.sql.shuffle.partitions", "5")
    assert collect_spans(documents(ROWS[::-1], SCHEMA).repartition(3), 0) == baseline
    assert collect_spans(documents(ROWS, SCHEMA), 1) != baseline


def test_repeat_replicates_rows_according_to_usage(spark):
    input_df = documents(
        [*ROWS, (200, " ", "b"), (201, "left out", "unweighted")], SCHEMA
    )
    mix = mixing.mix_sources(input_df, WEIGHTS, 1.5, 2)
    usage = collect_tuples(mix.usage(), "doc_id", "size", "taken")
    copies = {
        doc_id: math.floor(sampled / size + 0.5)
        for doc_id, size, sampled in usage
        if size
    }
    assert set(copies.values()) == {0, 1, 2}
    expected = [
        row for row in collect_tuples(input_df) for _ in range(copies.get(row[0], 0))
    ]
    assert collect_tuples(mix.repeat(input_df)) == expected


def test_edge_case_documents_are_sampled_up_to_epoch_limit(spark):
    rows = [
        (*row, source)
        for row, source in zip(EDGE_CASE_DOCUMENTS, cycle(["", None, "é"]))
    ]
    mix = mixing.mix_sources(
        documents(rows, SCHEMA), lambda names: dict.fromkeys(names, 1), 9, 2
    )
    expected = [
        (doc_id, count_tokens(text), 2 * count_tokens(text)) for doc_id, text, _ in rows
    ]
    assert_same_rows(collect_tuples(mix.usage(), "doc_id", "size", "taken"), expected)


def test_empty_input_returns_empty_mix(spark):
    assert mixing.mix_sources(documents([], SCHEMA), {}).usage().isEmpty()


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        mixing.mix_sources(documents(ROWS, SCHEMA), WEIGHTS)


def test_source_mix_query_meets_quotas_to_nearest_word(spark):
    corpus = read_generated_table("documents", "doc_id", "text", "source")
    sizes, sampled = Counter(), Counter()
    for _, text, source in corpus:
        sizes[source] += count_tokens(text)
    targets = reference_allocation(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5, 2
    )

    rows = collect_tuples(queries.source_mix(spark, data_folder("sf0.001")))
    expected = [
        (n, count_tokens(text), sizes[source], targets[source])
        for n, text, source in corpus
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for _, size, _, _, words, source in rows:
        assert 0 <= words <= 2 * size
        sampled[source] += words
    assert sampled == pytest.approx(targets, abs=0.51)
