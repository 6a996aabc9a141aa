"""Compare the skew-resistant operators with plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from newsweir import schemas
from newsweir.operators import (
    feed_health,
    intervals,
    lookups,
    ranking,
    repeats,
    stored_entities,
)
from newsweir.operators.articles import label
from newsweir.operators.components import connected_components
from newsweir.operators.pairs import find_frequent_pairs
from newsweir.operators.search import SearchMatcher, filter_feed
from newsweir.plans.headlines import (
    feed_search,
    feed_search_counts,
    feed_search_previews,
)
from newsweir.plans.streams import stream_search_alerts
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_message_rows,
    messages,
    table,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def articles():
    return label(table(schemas.HEADLINES, odd_rows.TABLES["headlines"]))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_handles_hot_cold_and_null_keys(either_join, monkeypatch, how):
    monkeypatch.setattr(lookups, "HOT_KEYS", 2)
    rows = list(
        enumerate(["hot"] * 3000 + ["absent"] * 1000 + ["cold", "lone", None, None])
    )
    values = {"hot": 1, "cold": 2, None: 3, "unused": 4}
    lookup_df = table("key string, value int", values.items())
    joined_df = lookups.join_lookup(
        table("n int, key string", rows), lookup_df, ["key"], how
    )
    expected = [
        (n, key, values.get(key)) for n, key in rows if how == "left" or key in values
    ]
    assert collect_tuples(joined_df, "n", "key", "value") == expected


def test_wide_rows_exceed_broadcast_threshold(setting):
    setting(lookups.BROADCAST_BYTES_SETTING, "1000")
    assert lookups.fits_broadcast(table("name string", [("short",)]))
    assert not lookups.fits_broadcast(table("name string", [("long" * 300,)]))


def test_ranks_are_consecutive_across_partitions(setting, chance):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "7")
    rows = [(chance.randrange(5), row_id) for row_id in range(200)]
    ranked_df = ranking.rank_all(
        table("score int, n int", rows), [F.desc("score"), "n"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert collect_tuples(ranked_df, "place", "n") == [
        (rank, n) for rank, (_, n) in enumerate(sorted_rows, 1)
    ]


def test_frequent_pairs_handles_baskets_larger_than_block_size(either_join, chance):
    baskets = [chance.sample(range(40), size) for size in [40, 25, 12, *[3] * 30, 1]]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        table("basket int, item int", basket_items * 2), block_items=5
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert_same_rows(collect_tuples(pairs_df), expected)


def test_connected_components_span_multiple_tasks(chance):
    chain = pairwise(chance.sample(range(80), 80))
    star = ((100, leaf) for leaf in range(101, 140))
    edges_df = table("a int, b int", [*chain, *star, (200, 201), (201, 200)])
    components = defaultdict(list)
    for node, root in collect_tuples(
        connected_components(edges_df, edges_per_task=16), "node", "root"
    ):
        components[root].append(node)
    assert sorted(components.values()) == [
        list(range(80)),
        list(range(100, 140)),
        [200, 201],
    ]


@pytest.mark.parametrize("depth", [2, 500])
def test_deduplication_emits_each_id_once_per_period(chance, depth):
    arrivals = [
        (chance.choice("aaaabc"), timestamp_at(seconds=chance.randrange(50)))
        for _ in range(150)
    ]
    rows = [(*arrival, message_id) for message_id, arrival in enumerate(arrivals)]
    initial_state = {"b": timestamp_at(seconds=-3), "gone": timestamp_at(seconds=-1)}
    last_emitted_at = dict(initial_state)
    expected = []
    for story_id, arrived_at, message_id in sorted(rows, key=lambda row: row[1:]):
        if story_id not in last_emitted_at or arrived_at - last_emitted_at[
            story_id
        ] >= timedelta(seconds=10):
            last_emitted_at[story_id] = arrived_at
            expected.append((story_id, arrived_at, message_id))
    deduplicated_df = repeats.deduplicate_within_period(
        table("id string, arrived_at timestamp, message_id bigint", rows),
        table("id string, passed_at timestamp", initial_state.items()),
        seconds=10,
        depth=depth,
    )
    assert_same_rows(collect_tuples(deduplicated_df), expected)


def test_training_sets_span_day_boundaries(chance):
    ticks = [chance.randrange(40) * 500 for _ in range(120)] + [9000] * 30 + [30_000]
    training_sets, pending = [], []
    for tick in sorted(set(ticks)):
        pending += [
            post_no for post_no, post_tick in enumerate(ticks) if post_tick == tick
        ]
        if len(pending) >= 8:
            training_sets, pending = [*training_sets, pending], []
    documents = [
        (post_no, timestamp_at(seconds=30 * tick + post_no % 30))
        for post_no, tick in enumerate(ticks)
    ]
    assignments_df = intervals.assign_training_sets(
        table("post_no bigint, arrived_at timestamp", documents), 8
    )
    expected = [
        (post_no, set_no, len(members), len(members) >= 8)
        for set_no, members in enumerate([*training_sets, pending], 1)
        for post_no in members
    ]
    assert_same_rows(collect_tuples(assignments_df), expected)


def test_finds_offset_gaps_across_block_boundaries(chance):
    boundaries = (-(2**21), 0, 2**21, 3 * 2**21, 2**42, 2**43)
    offsets = sorted(
        {
            boundary + chance.randrange(-4, 4)
            for boundary in boundaries
            for _ in range(7)
        }
    )
    log_df = table(
        "feed string, log_partition int, log_offset bigint, arrived_at timestamp",
        [("post", 0, offset, timestamp_at()) for offset in offsets * 2],
    )
    gaps = collect_tuples(
        feed_health.find_offset_gaps(log_df), "first_missing", "last_missing"
    )
    assert gaps == [
        (low + 1, high - 1) for low, high in pairwise(offsets) if high - low > 1
    ]


def test_field_drift_treats_quoted_values_as_strings_and_keeps_last_duplicate_key():
    messages_df = messages(
        ['{"a": 1, "a": "1", "b": "true", "c": "[\\"", "": -1e3}', "{}", "[]"]
    )
    drift_df = feed_health.count_field_types(
        messages_df.withColumn("feed", F.lit("post"))
    )
    assert collect_tuples(drift_df, "field", "json_type", "share") == [
        ("", "number", 0.5),
        ("a", "string", 0.5),
        ("b", "string", 0.5),
        ("c", "string", 0.5),
    ]


def test_post_duplicated_in_both_tables_is_counted_once():
    entities_df = table(
        schemas.ENTITIES,
        [(n, "hot", "Ada", "PERSON", timestamp_at()) for n in range(30)],
    )
    topics_df = table(
        schemas.TOPICS,
        [(n, "hot", "news", 1, "unknown", timestamp_at()) for n in range(30)],
    )
    assert collect_tuples(
        stored_entities.top_per_topic(entities_df, topics_df), "posts"
    ) == [(1,)]
    assert collect_tuples(stored_entities.approx_reach(entities_df, topics_df)) == [
        ("Ada", "PERSON", 30, 1, 1)
    ]
    assert collect_tuples(
        stored_entities.post_profiles(entities_df, topics_df), "mention_rows"
    ) == [(30,)]


def test_hot_keys_are_broadcast_up_to_byte_limit(spark, setting):
    setting(lookups.BROADCAST_BYTES_SETTING, "100")
    entries = [
        ("hot", 900, "a"),
        ("bulky", 800, "b" * 500),
        (None, 50, "c"),
        ("cold", 1, "d"),
    ]
    lookup_df = table("key string, uses bigint, value string", entries)
    hot_keys_df = lookups._select_hot_keys(
        lookup_df.selectExpr("key", "uses AS _uses"), lookup_df, ["key"]
    )
    assert collect_tuples(hot_keys_df) == [("hot",)]
    joined_df = lookups.join_lookup(
        lookup_df.select("key"), lookup_df, ["key"], frequency="uses"
    )
    assert collect_tuples(joined_df) == collect_tuples(lookup_df)


def test_small_and_large_search_set_strategies_return_same_matches(articles):
    searches_df = table(schemas.FEED_SEARCHES, odd_rows.TABLES["feed_searches"])
    under_limit_df, over_limit_df = (
        SearchMatcher(searches_df, limit).matches(articles) for limit in (100, 3)
    )
    assert collect_tuples(over_limit_df) == collect_tuples(under_limit_df) != []


def test_repeated_regex_group_matches_very_long_title(spark, tmp_path):
    titles = ["wörd " * 20_000, "wörd " * 20_000 + "!", None]
    patterns = [r"^(\w|\s)+$", "!$", r"^(?:\QWÖRD\E )+!\z", r"(\p{javaLowerCase})+"]
    data_dir = write_tables(
        tmp_path,
        {
            "headlines": [
                (headline_no, title, None, None)
                for headline_no, title in enumerate(titles)
            ],
            "story_messages": make_message_rows({"title": title} for title in titles),
            "feed_searches": [
                (search_id, pattern, "All")
                for search_id, pattern in enumerate(patterns)
            ],
        },
    )
    expected_matches = [(0, 0), (1, 1), (2, 1)]
    assert collect_tuples(feed_search_counts(spark, data_dir)) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, None),
    ]
    assert (
        collect_tuples(
            feed_search_previews(spark, data_dir), "search_id", "headline_no"
        )
        == expected_matches
    )
    assert (
        collect_tuples(stream_search_alerts(spark, data_dir), "search_id", "message_id")
        == expected_matches
    )
    assert collect_tuples(
        feed_search(spark, data_dir, patterns[0], "All"), "title"
    ) == [(titles[0],)]


def test_single_invalid_search_has_null_count(articles):
    matcher = SearchMatcher(table(schemas.FEED_SEARCHES, [(1, "(open", "All")]))
    assert collect_tuples(matcher.counts(articles)) == [(1, None)]


def test_empty_keyword_with_all_sentiments_returns_all_rows(articles):
    total = articles.count()
    assert (
        collect_tuples(filter_feed(articles, "", "All"), "shown") == [(total,)] * total
    )
