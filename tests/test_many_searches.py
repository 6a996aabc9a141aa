"""Test that search sets too large for a single scan return the same rows as the scan strategy."""

import re
from collections import Counter

import pytest

from newsweir import schemas
from newsweir.operators import search
from newsweir.operators.search import SearchMatcher

ARTICLES_SCHEMA = "headline_no bigint, title string, sentiment string"
TITLES = [
    None,
    "",
    "Été à Paris",
    "win, win",
    "win, win",
    "two\nlines",
    "word " * 20_000,
]
KEYWORDS = [
    None,
    "",
    "ÉTÉ",
    "^$",
    "x*",
    "(open",
    r"^(\w|\s)+$",
    r"(\p{javaLowerCase})+",
    "s$",
]


def collect_search_counts(matcher, articles_df):
    return dict(map(tuple, matcher.counts(articles_df).collect()))


def test_scan_and_join_strategies_match_on_edge_cases(spark):
    rows = [
        (n, title, ("positive", "neutral")[n % 2]) for n, title in enumerate(TITLES)
    ]
    articles_df = spark.createDataFrame(rows + rows[3:4], ARTICLES_SCHEMA)
    searches = [
        (keyword, sentiment)
        for keyword in KEYWORDS
        for sentiment in ("All", "positive")
    ]
    searches_df = spark.createDataFrame(
        [(n, *x) for n, x in enumerate(searches)], schemas.FEED_SEARCHES
    )
    scan_matcher = SearchMatcher(searches_df)
    join_matcher = SearchMatcher(searches_df, per_scan=1)

    assert collect_search_counts(join_matcher, articles_df) == collect_search_counts(
        scan_matcher, articles_df
    )
    matches = [
        Counter(matcher.matches(articles_df).collect())
        for matcher in (join_matcher, scan_matcher)
    ]
    assert matches[0] == matches[1]


@pytest.mark.parametrize("titles", [0, 300])
def test_large_search_set_counts_match_python(spark, monkeypatch, titles):
    monkeypatch.setattr(search, "BLOCK_BYTES", 1000)
    rows = [(n, f"Story {n * n}", "neutral") for n in range(titles)]
    searches = [(n, f"y {n}" if n % 3 else f"({n})+$", "All") for n in range(1000)]
    expected = {
        n: sum(bool(re.search(keyword, title)) for _, title, _ in rows)
        for n, keyword, _ in searches
    }
    matcher = SearchMatcher(spark.createDataFrame(searches, schemas.FEED_SEARCHES))
    assert (
        collect_search_counts(matcher, spark.createDataFrame(rows, ARTICLES_SCHEMA))
        == expected
    )
