"""Compare reports with hand-computed results on small inputs containing ties and nulls."""

import math
from datetime import date

import pytest

from newsweir.plans import feeds, headlines, stored, terms
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_message_rows,
    collect_tuples,
    write_tables,
)

MARCH_3 = date(2025, 3, 3)
MARCH_4 = date(2025, 3, 4)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(
            collect_tuples(query(spark, write_tables(tmp_path, tables))), expected
        )

    return assert_query_result


def make_headline_rows(*rows):
    return [
        (headline_no, title, None, time)
        for headline_no, (title, time) in enumerate(rows)
    ]


def make_post_rows(*rows):
    return [
        (n, "id", subreddit, "", "", 0, text, None, timestamp_at())
        for n, (subreddit, text) in enumerate(rows)
    ]


def add_row_numbers(*rows):
    return [(row_number, *row) for row_number, row in enumerate(rows)]


def test_trending_keywords(check):
    jan_1, jan_2, jan_4 = (date(1970, 1, day) for day in (1, 2, 4))
    rows = make_headline_rows(
        ("zebra apple lemon", "86399"),
        ("Zebra zebra apple mango video", "86400"),
        ("zebra", "259200"),
        ("ignored", None),
        (None, "0"),
    )
    expected = [
        *(
            (jan_1, rank, word, 1, 0, 1)
            for rank, word in enumerate(["apple", "lemon", "zebra"], 1)
        ),
        (jan_2, 1, "mango", 1, 0, 1),
        (jan_2, 2, "zebra", 2, 1, 1),
        (jan_4, 1, "zebra", 1, 0, 1),
    ]
    check(headlines.trending_keywords, expected, headlines=rows)


def test_sentiment_trigger_audit(check):
    rows = make_headline_rows(
        ("Window bug, bug", ""), ("bug", ""), ("downwind", ""), (None, "")
    )
    expected = [
        ("bug", "bug", "negative", True, 2, 1),
        ("down", "downwind", "negative", False, 1, 1),
        ("win", "downwind", "positive", False, 1, 0),
        ("win", "window", "positive", False, 1, 0),
    ]
    check(headlines.sentiment_trigger_audit, expected, headlines=rows)


LISTINGS = [
    (1, timestamp_at(), 1, 10, None),
    (1, timestamp_at(), 1, 10, None),
    (1, timestamp_at(), 10, 11, (None, None, None, None)),
    (1, timestamp_at(), 11, 12, ("first", "u", 1, 500)),
    (2, timestamp_at(seconds=30), 12, 12, ("edited", "u", 9, 900)),
    (2, timestamp_at(seconds=30), 11, 10, ("late", None, 2, 500)),
]


def test_newest_stories(check):
    expected = [
        (1, 12, "first", "u", 1, 500),
        (2, 10, "late", None, 2, 500),
        (3, 11, *[None] * 4),
    ]
    check(feeds.newest_stories, expected, story_listings=LISTINGS)


def test_listing_missed_stories(check):
    expected = [
        (10, "fetch_failed", 2, 1, timestamp_at()),
        (12, "below_cutoff", 2, 11, timestamp_at()),
    ]
    check(feeds.listing_missed_stories, expected, story_listings=LISTINGS)


def test_post_interval_counts(check):
    payloads = [
        {"text": ""},
        "junk",
        {"text": None},
        None,
        {"text": "a"},
        {"text": "a"},
    ]
    expected = [(timestamp_at(), 2, 1, 1), (timestamp_at(minutes=1), 2, 2, 3)]
    check(
        feeds.post_interval_counts,
        expected,
        post_messages=make_message_rows(payloads, 0, 15 / 3600),
    )


def test_subreddit_top_terms(check):
    rows = make_post_rows(
        ("a", "all wind sun the"),
        (None, "all sun wind Wind the"),
        ("A", "all once"),
        ("a", None),
    )
    idf = math.log(4 / 3)
    expected = [
        *(("a", 1, "sun", 1, idf), ("a", 2, "wind", 1, idf)),
        *((None, 1, "wind", 2, 2 * idf), (None, 2, "sun", 1, idf)),
    ]
    check(terms.subreddit_top_terms, expected, posts=rows, stop_words=[("the",)])


def test_hash_bucket_words(check):
    rows = make_post_rows(
        ("a", "Solar solar affk the"), (None, "bqwc avob"), ("a", None)
    )
    expected = [(8133, 4, 5, ["solar", "affk", "avob"], 0.4)]
    check(terms.hash_bucket_words, expected, posts=rows, stop_words=[("the",)])


def test_topic_post_counts(check):
    rows = add_row_numbers(
        ("p1", "a", 0, "unknown", timestamp_at()),
        ("p2", "A", 0, "9,8", timestamp_at(hours=1)),
        ("p3", None, 0, None, None),
        ("p4", None, None, None, None),
    )
    expected = [
        (0, 3, 0.75, 2, 2, "9,8", timestamp_at(hours=1)),
        (None, 1, 0.25, 0, 0, None, None),
    ]
    check(stored.topic_post_counts, expected, stored_topics=rows)


def test_latest_entities(check):
    mentions = add_row_numbers(
        ("lost", None, "ORG", timestamp_at(hours=1)),
        *[("p", "Acme", "ORG", timestamp_at())] * 11,
        ("p", "Acme", "ORG", None),
        ("p", "Acme", None, timestamp_at(hours=2)),
    )
    expected = [("ORG", 1, 0, "lost", None, timestamp_at(hours=1), None, None)]
    expected += [
        ("ORG", rank, 13 - rank, "p", "Acme", timestamp_at(), "news", 4)
        for rank in range(2, 11)
    ]
    topics = add_row_numbers(("p", "news", 4, None, None))
    check(
        stored.latest_entities, expected, stored_entities=mentions, stored_topics=topics
    )


def test_entity_daily_trend(check):
    post_days = [("a", 0), ("a", 1), ("b", 0), ("c", 7), ("d", 8)]
    rows = [
        (post_id, "Ada", "PERSON", timestamp_at(days=day)) for post_id, day in post_days
    ]
    rows += [("e", "Ada", "PERSON", None), ("f", None, "PERSON", timestamp_at())]
    expected = [
        ("Ada", "PERSON", MARCH_3, 2, 0, None),
        ("Ada", "PERSON", date(2025, 3, 10), 1, 2, 3.5),
        ("Ada", "PERSON", date(2025, 3, 11), 1, 1, 7.0),
    ]
    check(stored.entity_daily_trend, expected, stored_entities=add_row_numbers(*rows))


def test_entity_dictionary_gaps(check):
    entities = [
        ("Ada", "PERSON"),
        ("Ada", "ORG"),
        ("ada", "PERSON"),
        ("ada", "PERSON"),
        (None, "ORG"),
    ]
    check(
        stored.entity_dictionary_gaps,
        [("Ada", "ORG", 1, 1, True), ("ada", "PERSON", 2, 1, False)],
        stored_entities=add_row_numbers(*(("p", *entity, None) for entity in entities)),
        entity_names=[("Ada", "PERSON"), ("Ada", "PERSON"), (None, "ORG")],
    )


def test_stored_tables_reconcile(check):
    topic_times = [("both", timestamp_at(hours=25)), ("topic", timestamp_at(hours=30))]
    entity_times = [
        ("both", timestamp_at(hours=23)),
        ("both", timestamp_at(hours=26)),
        ("both", None),
        ("lost", None),
    ]
    expected_dated_rows = [
        (MARCH_3, 1, 1, 0, 0, 1, 7200.0),
        (MARCH_4, 1, 0, 1, 0, 0, None),
    ]
    check(
        stored.stored_tables_reconcile,
        [*expected_dated_rows, (None, 1, 0, 0, 1, 0, None)],
        stored_topics=add_row_numbers(
            *((post_id, None, 0, None, time) for post_id, time in topic_times)
        ),
        stored_entities=add_row_numbers(
            *((post_id, "Ada", "ORG", time) for post_id, time in entity_times)
        ),
    )
