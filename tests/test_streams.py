"""Tests for how streaming jobs handle restarts, crashes and late-arriving data."""

import os
import time
from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import IllegalArgumentException, StreamingQueryException

from newsweir import schemas
from newsweir.models.topics import TOPICS, TopicModel
from newsweir.operators.feed_health import find_offset_gaps
from newsweir.plans import inputs, shared_sql, streams, streams_sql
from newsweir.sinks.result_tables import Quarantine
from newsweir.sources import feeds
from newsweir.streaming import dashboard, posts, replay, stories
from newsweir.streaming.job import StreamSettings
from tests.support import (
    StreamingJobHarness,
    assert_matches_sql,
    timestamp_at,
    messages,
    open_duckdb,
    table,
    collect_tuples,
)


def assert_query_matches_sql(spark, data_dir, query):
    sql = getattr(streams_sql, query.__name__.upper())
    assert_matches_sql(query(spark, data_dir), open_duckdb(data_dir), sql)


def make_post_messages(start_id, count):
    texts = ("Ada likes solar panels", "wind and rain", "")
    return messages(
        [
            {"id": f"n{n}", "text": texts[n % 3]}
            for n in range(start_id, start_id + count)
        ],
        start_id,
    )


@pytest.fixture
def every_batch_crashes_once(monkeypatch):
    def replay_with_crashes(archive, job, parts=2):
        crashing_job = SimpleNamespace(run=partial(replay.run_with_crash, job))
        original_replay(archive, crashing_job, parts)

    original_replay = replay.Archive.replay
    monkeypatch.setattr(replay.Archive, "replay", replay_with_crashes)


@pytest.fixture
def start_post_stream(spark, odd_folder, tmp_path):
    """Return a factory that recreates the job over the same tables to simulate a restart."""
    entity_stream = posts.EntityStream(
        inputs.dictionary(spark, odd_folder),
        inputs.create_scratch_entities_table(spark, odd_folder),
        Quarantine(spark, f"{tmp_path}/quarantine"),
    )
    return partial(
        posts.PostStream,
        entity_stream,
        posts.PostStaging(spark, f"{tmp_path}/staged"),
        inputs.load_stop_list(spark, odd_folder),
        inputs.create_scratch_topics_table(spark, odd_folder),
        posts.BatchFigures(spark, f"{tmp_path}/figures"),
    )


@pytest.fixture
def post_stream(start_post_stream):
    return start_post_stream()


@pytest.mark.parametrize(
    "query",
    [
        streams.story_publish_job,
        streams.story_csv_archive_job,
        streams.stream_story_dedup_horizon,
        streams.stream_sentiment_metrics,
        streams.stream_top_keywords,
        streams.stream_term_idf,
        streams.story_latest_upsert,
        streams.stream_headline_labels,
        streams.stream_hourly_sentiment,
        streams.stream_search_alerts,
        streams.stream_entity_windows,
        streams.stream_tfidf_scoring,
    ],
)
def test_crashes_do_not_affect_results(
    spark, odd_folder, every_batch_crashes_once, query
):
    assert_query_matches_sql(spark, odd_folder, query)


@pytest.mark.parametrize(
    "query",
    [
        streams.story_latest_upsert,
        streams.stream_top_keywords,
        streams.stream_hourly_sentiment,
    ],
)
def test_late_arriving_rows_do_not_affect_results(
    spark, odd_folder, monkeypatch, query
):
    original_even_ranges = replay.even_ranges
    monkeypatch.setattr(
        replay, "even_ranges", lambda *args: original_even_ranges(*args)[::-1]
    )
    assert_query_matches_sql(spark, odd_folder, query)


def test_posts_are_buffered_across_crashes_until_training_threshold(spark, post_stream):
    harness = StreamingJobHarness(spark)
    harness.run_with_crash(post_stream, make_post_messages(0, 47))
    duplicate_or_invalid_posts = [
        {"id": "stored", "text": "x"},
        {"id": "n2", "text": "Ada"},
        {"text": "no id"},
    ]
    harness.run(post_stream, messages(duplicate_or_invalid_posts, 47), messages([]))
    assert post_stream.waiting().count() == 49
    assert collect_tuples(post_stream.summary().select("topic_id").distinct()) == [
        (None,)
    ]

    harness.run_with_crash(post_stream, make_post_messages(50, 1))
    harness.run(post_stream, make_post_messages(51, 1))
    summary_by_id = {row.post_id: row for row in post_stream.summary().collect()}
    assert len(summary_by_id) == 49 and "stored" not in summary_by_id
    assert [
        post_id for post_id, row in summary_by_id.items() if row.topic_id is None
    ] == ["n51"]
    assert [
        summary_by_id[post_id].mention_count for post_id in ("n0", "n1", "n2", "n51")
    ] == [1, 0, 1, 1]
    assert summary_by_id["n2"].topic_id == 0
    assert post_stream.topics.read_with_origin().filter("added").count() == 48
    assert collect_tuples(post_stream.figures.read().drop("batch")) == [
        (1, 47, 47, 0, 16, 0, 0, 47),
        (2, 3, 2, 1, 1, 0, 0, 49),
        (4, 1, 1, 0, 0, 50, 48, 0),
        (5, 1, 1, 0, 1, 0, 0, 1),
    ]


def test_model_versions_continue_after_checkpoint_reset_and_staging_is_cleared(
    spark, start_post_stream, tmp_path
):
    for start_id in (0, 50):
        StreamingJobHarness(spark).run(
            start_post_stream(), make_post_messages(start_id, 50)
        )
    version_counts_df = start_post_stream().summary().groupBy("model_version").count()
    assert collect_tuples(version_counts_df) == [(1, 50), (2, 50)]
    assert not list(tmp_path.glob("staged/*"))


def test_failure_between_training_and_reporting_preserves_metrics(
    spark, start_post_stream, monkeypatch
):
    harness = StreamingJobHarness(spark)
    stream_df = harness.deliver(make_post_messages(0, 50))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(posts.BatchFigures, "publish")
        start_post_stream().run(stream_df, harness.settings)
    start_post_stream().run(stream_df, harness.settings)
    metrics_df = start_post_stream().figures.read().drop("batch")
    assert collect_tuples(metrics_df) == [(1, 50, 50, 0, 17, 50, 50, 0)]


def test_topic_scoring_labels_each_post_once(
    spark, odd_folder, every_batch_crashes_once
):
    sent_posts = (
        open_duckdb(odd_folder).execute(streams_sql.POST_STREAM_RESTART).fetchall()
    )
    labelled_ids = collect_tuples(
        streams.stream_topic_scoring(spark, odd_folder), "message_id"
    )
    assert labelled_ids == sorted(row[:1] for row in sent_posts)


def test_landed_csv_files_are_labelled_once(spark, tmp_path):
    job = dashboard.CsvLabeler(spark, str(tmp_path))
    settings = replay.new_stream_settings(spark)
    (tmp_path / "raw").mkdir()
    # The second record is deliberately truncated.
    (tmp_path / "raw" / "a.csv").write_text('"a\nwin",u,1\n"cut\n')
    replay.run_with_crash(job, feeds.stream_lines(spark, f"{tmp_path}/raw"), settings)
    job.run(feeds.stream_lines(spark, f"{tmp_path}/raw"), settings)
    processed_df = spark.read.csv(job.processed, header=True, multiLine=True)
    assert collect_tuples(processed_df, "title", "sentiment") == [
        ("a\nwin", "positive")
    ]
    assert collect_tuples(job.badly_quoted.read(), "line") == [('"cut',)]


def test_published_log_has_consecutive_offsets(spark, odd_folder, tmp_path):
    job = stories.StoryPublisher(spark, str(tmp_path), partitions=2)
    replay.Archive(spark, odd_folder, "story_listings", "polled_at").replay(
        job, parts=3
    )
    partition_offsets = collect_tuples(job.read(), "log_partition", "log_offset")
    partition_sizes = sorted(
        Counter(partition for partition, _ in partition_offsets).items()
    )
    assert partition_offsets == [
        (partition, offset)
        for partition, size in partition_sizes
        for offset in range(size)
    ]
    assert find_offset_gaps(job.read().selectExpr("*", "'story' AS feed")).isEmpty()


def test_replayed_batch_is_not_republished(spark, tmp_path, monkeypatch):
    def make_listings(*story_ids):
        return table(
            schemas.STORY_LISTINGS,
            [(1, timestamp_at(), n, n, ("a", "", 1, 1)) for n in story_ids],
        )

    sent_messages = []
    harness = StreamingJobHarness(spark)
    monkeypatch.setattr(
        feeds, "send_to_topic", lambda df, _: sent_messages.extend(collect_tuples(df))
    )
    job = stories.TopicPublisher("kafka://nowhere/stories", str(tmp_path))
    harness.run_with_crash(job, make_listings(1, 2))
    harness.run(job, make_listings(2, 3))
    assert [message[0] for message in sent_messages] == [1, 2, 3]


def test_post_stream_summarizes_each_new_id(spark, odd_folder):
    reference_sql = f"""
    SELECT id, subreddit, (
        SELECT count(*) FROM ({streams_sql.POST_ENTITIES_STREAM_JOB}) WHERE added AND post_id = id)
    FROM {shared_sql.STREAMED_POSTS}
    WHERE length(id) <= 20 AND coalesce(length(subreddit), 0) <= 100
        AND id NOT IN (SELECT post_id FROM stored_topics)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, message_id) = 1 ORDER BY id"""
    actual = collect_tuples(streams.post_stream_job(spark, odd_folder))
    assert [row[:3] for row in actual] == open_duckdb(odd_folder).execute(
        reference_sql
    ).fetchall()
    assert all(0 <= row[4] < TOPICS for row in actual)
    assert len({row[3:] for row in actual}) == len({row[3:5] for row in actual})


def test_posts_remain_buffered_if_training_fails(spark, post_stream, monkeypatch):
    def raise_training_error(*_):
        raise IllegalArgumentException("Training fails on purpose.")

    harness = StreamingJobHarness(spark)
    with monkeypatch.context() as patch:
        patch.setattr(TopicModel, "fit", raise_training_error)
        harness.run(post_stream, make_post_messages(0, 50))
    assert post_stream.waiting().count() == 50
    harness.run(post_stream, make_post_messages(50, 1), make_post_messages(51, 50))
    assert collect_tuples(post_stream.summary().groupBy("model_version").count()) == [
        (1, 51),
        (2, 50),
    ]


def test_online_model_trains_on_each_post_once(
    spark, odd_folder, every_batch_crashes_once
):
    history_df = streams.stream_topic_model_update(spark, odd_folder)
    versions = collect_tuples(history_df.groupBy("model_version", "posts_seen").count())
    assert [(version, row_count) for version, _, row_count in versions] == [
        (n, TOPICS) for n in range(3)
    ]
    sent_posts = (
        open_duckdb(odd_folder).execute(streams_sql.POST_STREAM_RESTART).fetchall()
    )
    assert versions[-1][1] == len(sent_posts)


def test_id_is_evicted_from_state_after_dedup_horizon(spark, tmp_path):
    job = stories.HorizonDeduplicator(spark, str(tmp_path))
    StreamingJobHarness(spark).run(
        job, messages([{"id": "a"}, {"id": "b"}]), messages([{"id": "c"}], 24)
    )
    assert collect_tuples(job.recent.read(), "id") == [("b",), ("c",)]


def test_running_job_publishes_at_trigger_interval(spark, tmp_path):
    def await_total(expected_total):
        deadline = time.monotonic() + 90
        while collect_tuples(job.read(), "total") != [(expected_total,)]:
            assert query.isActive and time.monotonic() < deadline

    job = dashboard.LiveTotals(spark, f"{tmp_path}/totals")
    harness = StreamingJobHarness(spark)
    settings = StreamSettings(f"{tmp_path}/progress", interval_seconds=1)
    query = job.start(harness.deliver(messages([{"title": "a win"}])), settings)
    try:
        await_total(1)
        harness.deliver(messages([{}] * 7, 1))
        await_total(8)
    finally:
        query.stop()
    assert collect_tuples(job.read()) == [(8, 1, 0, 7, "12%", "0%")]


def test_file_source_backlog_is_skipped_only_on_first_start(spark, tmp_path):
    job = posts.PostOffsetRecorder(spark, str(tmp_path))
    harness = StreamingJobHarness(spark)
    for batch_df in (make_post_messages(0, 1), make_post_messages(1, 2)):
        harness.deliver(batch_df)
        stream_df = feeds.stream_feed_from_latest(
            spark, harness.folder, harness.settings.progress
        )
        job.run(stream_df, harness.settings)
    assert collect_tuples(job.read(), "id") == [("n1",), ("n2",)]


def test_multi_file_table_is_replayed_in_place(spark, odd_folder, tmp_path):
    archived_df = spark.read.parquet(f"{odd_folder}/story_messages.parquet")
    archived_df.repartition(3).write.parquet(f"{tmp_path}/story_messages.parquet")
    oldest_file, *_ = tmp_path.glob("*/part-*")
    os.utime(oldest_file, (1, 1))
    deduplicated_df = streams.stream_story_dedup(spark, str(tmp_path))
    assert_matches_sql(
        deduplicated_df, open_duckdb(odd_folder), streams_sql.STREAM_STORY_DEDUP
    )


def test_topic_url_is_parsed_into_kafka_source_options():
    assert feeds.topic_options("kafka://one:9092,two:9092/posts", "latest", 500) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "posts",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="TOPIC"):
        feeds.topic_options("kafka://one:9092", "latest", None)


def test_kafka_records_convert_to_messages_with_distinct_ids():
    records_df = table(
        "partition int, offset bigint, timestamp timestamp, value binary",
        [
            (partition, offset, timestamp_at(), b"{}")
            for partition in (0, 1)
            for offset in (0, 1)
        ],
    )
    messages_df = feeds.records_to_messages(records_df)
    assert messages_df.dtypes == table(schemas.MESSAGES, []).dtypes
    assert messages_df.select("message_id").distinct().count() == 4
