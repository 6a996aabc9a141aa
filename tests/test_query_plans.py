"""Tests for the physical plan properties that determine whether queries scale."""

import re

import pytest

from newsweir.plans import entities, feeds, headlines, inputs, stored, terms
from tests.support import data_folder, table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query):
        query(spark, data_folder("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", [terms.post_clean_text, terms.post_terms, feeds.post_messages_decode]
)
def test_per_row_queries_avoid_python_udfs_and_shuffles(plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query))


@pytest.mark.parametrize("query", [terms.post_hashed_tfidf, terms.post_term_tfidf])
def test_tfidf_does_not_shuffle_documents(plan_of, query):
    assert "hashpartitioning" not in plan_of(query)


def test_payload_is_parsed_once_with_conditional_reparse(plan_of):
    reparse_line, _ = (
        line
        for line in plan_of(feeds.post_messages_decode).splitlines()
        if "from_json" in line
    )
    assert re.search(r"explode\(array\(transform\(CASE WHEN .*from_json", reparse_line)
    assert plan_of(feeds.post_messages_decode).count("from_json") == 2


def test_offset_gaps_query_prunes_payload_column(plan_of):
    assert "payload" not in plan_of(feeds.message_offset_gaps)


def test_only_words_that_start_an_entity_name_are_located(plan_of):
    plan = plan_of(entities.entity_mentions)
    assert plan.rindex("concat_ws") < plan.index("BroadcastHashJoin [_word")


def test_small_batch_pushes_key_filter_down_to_topics_scan(plan_of):
    batch_df = table("post_id string, turn int", [("k", 1), ("m", 2)])
    plan = plan_of(
        lambda *args: inputs.create_scratch_topics_table(*args).new_posts(
            batch_df, ["turn"]
        )
    )
    assert "In(post_id, [k,m])" in plan


@pytest.mark.parametrize(
    "query",
    [
        headlines.feed_search_previews,
        headlines.trending_keywords,
        stored.top_entities_by_label,
    ],
)
def test_top_n_queries_apply_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [headlines.feed_search, headlines.feed_search_counts, stored.entity_co_mentions],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(query))
