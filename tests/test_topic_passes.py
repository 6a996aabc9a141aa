"""Test that each topic training job reads all of its documents exactly once per iteration."""

import pytest

from newsweir.models import lda
from newsweir.models.topics import ITERATIONS, MIN_DOCUMENTS
from newsweir.operators.messages import validate_posts
from newsweir.plans import streams, terms_sql, topics
from newsweir.sources.tables import read_table
from tests.support import data_folder, open_duckdb, collect_tuples


@pytest.fixture
def passes(monkeypatch):
    """Record the number of documents read across all tasks in each training iteration."""
    doc_counts = []
    original_gather = lda._gather_evidence

    def gather_spy(*args):
        totals = original_gather(*args)
        doc_counts.append(totals[-1, 0])
        return totals

    monkeypatch.setattr(lda, "_gather_evidence", gather_spy)
    return doc_counts


def count_posts(folder, source):
    query = f"SELECT count(DISTINCT post_no) FROM {source}"
    return open_duckdb(folder).execute(query).fetchone()[0]


def test_term_model_trains_on_every_post_with_positive_tfidf(spark, odd_folder, passes):
    topics.topic_top_words(spark, odd_folder)
    expected_count = count_posts(
        odd_folder, f"({terms_sql.POST_TERM_TFIDF}) WHERE weight > 0"
    )
    assert passes == [expected_count] * ITERATIONS


def test_backfill_trains_on_every_valid_post(spark, odd_folder, passes):
    topics.post_backfill_job(spark, odd_folder)
    length_filter = "length(id) <= 20 AND coalesce(length(subreddit), 0) <= 100"
    valid_count = count_posts(
        odd_folder, f"posts WHERE text NOTNULL AND {length_filter}"
    )
    assert passes == [valid_count] * ITERATIONS


@pytest.mark.parametrize(
    "query",
    [
        topics.topic_sentiment_profile,
        topics.topic_top_buckets,
        streams.stream_topic_scoring,
        topics.post_topic_mix,
        topics.topic_share_by_day,
    ],
)
def test_hashed_feature_models_train_on_every_post_with_text(
    spark, odd_folder, passes, query
):
    query(spark, odd_folder)
    assert passes == [count_posts(odd_folder, "posts WHERE text NOTNULL")] * ITERATIONS


def test_each_batch_trains_on_reported_post_count(spark, passes):
    batch_metrics = streams.post_stream_batch_figures(spark, data_folder("sf0.001"))
    reported_counts = [
        count
        for _, count in collect_tuples(batch_metrics, "batch_no", "trained_on")
        if count
    ]
    assert reported_counts and passes == [
        count for count in reported_counts for _ in range(ITERATIONS)
    ]


def test_stream_uses_each_valid_post_to_train_one_model(spark, passes):
    folder = data_folder("sf0.001")
    streams.post_stream_job(spark, folder)
    validated_posts = validate_posts(read_table(spark, folder, "post_messages"))
    pending_count = (
        validated_posts.filter("reason IS NULL").count() - sum(passes) / ITERATIONS
    )
    assert passes and 0 <= pending_count < MIN_DOCUMENTS
