"""Tests comparing sketch-based approximate queries with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from newsweir.plans import feeds, headlines, stored, terms
from newsweir.plans import shared_sql as shared
from newsweir.plans.headlines_sql import KEYWORD_COUNTS
from tests.support import data_folder, open_duckdb, collect_tuples


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else data_folder(request.param)


def assert_estimates_close(approx_df, exact_result):
    """Assert that the last two columns match within tolerance and the rest match exactly."""
    for actual, expected in zip(
        collect_tuples(approx_df), sorted(exact_result.fetchall()), strict=True
    ):
        assert actual[:-2] == expected[:-2]
        for estimate, count in zip(actual[-2:], expected[-2:], strict=True):
            assert abs(estimate - count) <= max(0.05 * count, min(count, 1))


def test_approx_top_keywords_within_error_bounds(spark, folder):
    exact_counts = {
        row[0]: row[1] for row in open_duckdb(folder).execute(KEYWORD_COUNTS).fetchall()
    }
    total = sum(exact_counts.values())
    approx_rows = collect_tuples(headlines.approx_top_keywords(spark, folder))
    heavy_hitters = {
        keyword for keyword, count in exact_counts.items() if count >= 0.002 * total
    }
    assert heavy_hitters and heavy_hitters <= {row[0] for row in approx_rows}
    for keyword, estimate, reported_total in approx_rows:
        assert reported_total == total
        assert exact_counts[keyword] >= 0.001 * total
        assert abs(estimate - exact_counts[keyword]) <= 0.0005 * total


def test_approx_daily_vocabulary_within_error_bounds(spark, folder):
    exact_sql = f"""
    WITH used AS {shared.term_occurrences("posts", "arrived_at::DATE AS used_on")}
    SELECT day, documents,
        (SELECT count(*) FROM used WHERE used_on = day),
        (SELECT count(DISTINCT term) FROM used WHERE used_on = day),
        (SELECT count(DISTINCT term) FROM used WHERE used_on <= day)
    FROM (SELECT arrived_at::DATE AS day, count(text) AS documents FROM posts GROUP BY day)
    WHERE documents > 0"""
    approx_df = terms.approx_daily_vocabulary(spark, folder)
    assert_estimates_close(approx_df, open_duckdb(folder).execute(exact_sql))


def test_approx_entity_reach_within_error_bounds(spark, folder):
    exact_sql = """
    SELECT entity_text, entity_label, count(*), count(DISTINCT post_id), count(DISTINCT subreddit)
    FROM stored_entities LEFT JOIN stored_topics USING (post_id)
    WHERE entity_text IS NOT NULL AND entity_label IS NOT NULL GROUP BY ALL"""
    approx_df = stored.approx_entity_reach(spark, folder)
    assert_estimates_close(approx_df, open_duckdb(folder).execute(exact_sql))


def test_approx_story_delay_within_error_bounds(spark, folder):
    exact_sql = f"""
    SELECT arrived_at::DATE AS day, list_sort(list(floor(epoch(arrived_at))::BIGINT - stated))
    FROM (
        SELECT *, {shared.json_integer("timestamp", "BIGINT")} AS stated
        FROM {shared.decode_json_objects("story_messages")})
    WHERE stated BETWEEN 0 AND 9999999999 GROUP BY day ORDER BY day"""
    exact = open_duckdb(folder).execute(exact_sql).fetchall()
    approx = collect_tuples(feeds.approx_story_delay(spark, folder))
    for (day, delays), (actual_day, count, *values, max_delay) in zip(
        exact, approx, strict=True
    ):
        assert (actual_day, count, max_delay) == (day, len(delays), delays[-1])
        rank_tolerance = 0.001 * count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert value in delays
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )
