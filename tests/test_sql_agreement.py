"""Check that every named query with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from newsweir.plans import (
    entities_sql,
    feeds_sql,
    headlines_sql,
    stored_sql,
    streams_sql,
    terms_sql,
)
from newsweir.plans.catalog import named_queries
from newsweir.storage import scratch_scope
from tests.support import assert_matches_sql, data_folder, open_duckdb

SQL_STATEMENTS = {
    name.lower(): sql
    for module in (
        entities_sql,
        feeds_sql,
        headlines_sql,
        stored_sql,
        streams_sql,
        terms_sql,
    )
    for name, sql in vars(module).items()
    if name.isupper() and not name.startswith("_")
}

# These queries return rows even for empty input, or loop until their input is exhausted.
EMPTY_INPUT_QUERIES = (
    "dashboard_refresh_job",
    "listing_to_dashboard_job",
    "sentiment_summary_job",
    "sentiment_rule_confusion",
    "entity_dictionary_accuracy",
    "stored_topic_lineages",
    "stream_sentiment_metrics",
    "topic_training_sets",
)

CASES = [
    *product(["odd", "generated"], SQL_STATEMENTS),
    *product(["empty"], EMPTY_INPUT_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_folder, empty_folder):
    """Run the selected cases concurrently, since each one mostly waits on small Spark jobs."""
    data_dirs = {
        "odd": odd_folder,
        "generated": data_folder("sf0.001"),
        "empty": empty_folder,
    }

    def compare_with_sql(tables, name):
        with scratch_scope(spark):
            result_df = named_queries()[name](spark, data_dirs[tables])
            assert_matches_sql(
                result_df, open_duckdb(data_dirs[tables]), SQL_STATEMENTS[name]
            )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test: pool.submit(compare_with_sql, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(request, comparisons, tables, name):
    comparisons[request.node].result()
