"""Streaming jobs, each replayed from an archived table with a stop and restart mid-stream."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir import storage
from newsweir.models.topics import TopicModel, build_count_vectors
from newsweir.operators import messages, terms
from newsweir.plans import inputs
from newsweir.schemas import ARTICLE_FIELDS, HEADLINE_FIELDS, STORY_FIELDS
from newsweir.sinks.result_tables import Quarantine
from newsweir.sources import feeds, files
from newsweir.sources.tables import empty_table, read_table
from newsweir.storage import materialize, scratch_folder
from newsweir.streaming import dashboard, features, posts, stories
from newsweir.streaming.replay import (
    Archive,
    even_ranges,
    new_stream_settings,
    period_filters,
    run_with_crash,
)

# Batch boundaries for replaying the March 2025 archive.
MID_MARCH = datetime(2025, 3, 17, tzinfo=UTC)
BATCH_STARTS = (
    datetime(2025, 3, 3, 3, tzinfo=UTC),
    MID_MARCH,
    datetime(2025, 3, 30, 22, tzinfo=UTC),
)


def story_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each top-ranked story once and return the decoded messages."""
    job = stories.StoryPublisher(spark, scratch_folder(spark, "published"))
    Archive(spark, data_dir, "story_listings", "polled_at").replay(job)
    return messages.decode_objects(job.read(), STORY_FIELDS).select(*STORY_FIELDS)


def story_csv_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the story stream to the raw headline CSV and read it back."""
    job = stories.StoryArchiver(spark, scratch_folder(spark, "archive"))
    Archive(spark, data_dir, "story_messages").replay(job)
    return files.read_raw_csv(spark, job.raw_csv).select(*HEADLINE_FIELDS).fillna("")


def story_archive_labelling_job(
    spark: SparkSession, data_dir: str, second_run: datetime = MID_MARCH
) -> DataFrame:
    """Archive stories to CSV and label them in two incremental runs, tagging rows by ``run_no``."""
    output_dir = scratch_folder(spark, "chain")
    archiver = stories.StoryArchiver(spark, output_dir)
    labeler = dashboard.CsvLabeler(spark, output_dir)
    archiver_settings = new_stream_settings(spark)
    labeler_settings = new_stream_settings(spark)
    archive = Archive(spark, data_dir, "story_messages")
    first_run_by_name = {}
    for run_no, stream in enumerate(
        archive.stages(period_filters(archive.order, [second_run])), 1
    ):
        archiver.run(stream, archiver_settings)
        labeler.run(feeds.stream_lines(spark, archiver.raw_csv), labeler_settings)
        for name in storage.list_child_names(spark, labeler.processed):
            first_run_by_name.setdefault(name, run_no)
    run_no_exprs = [
        F.when(F.col("source_file").contains(name), run)
        for name, run in first_run_by_name.items()
    ]
    labeled_df = files.read_processed_csv(spark, labeler.processed)
    return labeled_df.select(
        *ARTICLE_FIELDS, F.coalesce(*run_no_exprs, F.lit(1)).alias("run_no")
    )


def story_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each story's latest title and score from the listing polls."""
    job = stories.StoryTracker(spark, scratch_folder(spark, "stories"))
    Archive(spark, data_dir, "story_listings", "polled_at").replay(job)
    return job.read()


def stream_story_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the story stream, emitting each story once."""
    job = stories.StoryDeduplicator(spark, scratch_folder(spark, "unique"))
    Archive(spark, data_dir, "story_messages").replay(job)
    return job.read()


def stream_story_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the story stream, emitting each story at most once per 24 hours."""
    job = stories.HorizonDeduplicator(spark, scratch_folder(spark, "horizon"))
    Archive(spark, data_dir, "story_messages").replay(job)
    return job.read()


def stream_headline_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label incoming raw CSV records with sentiment."""
    job = dashboard.HeadlineLabeler(spark, scratch_folder(spark, "labels"))
    Archive(spark, data_dir, "headline_lines", "line_no").replay(job)
    return job.read()


def stream_sentiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running article totals and sentiment percentages."""
    job = dashboard.LiveTotals(spark, scratch_folder(spark, "totals"))
    Archive(spark, data_dir, "story_messages").replay(job)
    return job.read()


def stream_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten keywords by running count."""
    job = dashboard.LiveKeywords(spark, scratch_folder(spark, "keywords"))
    Archive(spark, data_dir, "story_messages").replay(job)
    return job.read()


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment counts by publication hour, including late-arriving stories."""
    job = dashboard.HourlySentiment(spark, scratch_folder(spark, "hours"))
    Archive(spark, data_dir, "story_messages").replay(job)
    return job.table.read()


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incoming story against all saved searches."""
    searches_df = read_table(spark, data_dir, "feed_searches")
    job = dashboard.SearchAlerts(spark, scratch_folder(spark, "alerts"), searches_df)
    Archive(spark, data_dir, "story_messages").replay(job)
    return job.read()


def post_entities_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append entity mentions from incoming posts to the entities table and return its rows."""
    job = _entity_stream(spark, data_dir)
    Archive(spark, data_dir, "post_messages", spread=True).replay(job)
    return job.entities.read_with_origin().select(
        "post_id", "entity_text", "entity_label", "added"
    )


def post_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store entities and topics for incoming posts, and summarize each new post."""
    job = _build_post_stream(spark, data_dir)
    Archive(spark, data_dir, "post_messages", spread=True).replay(job, parts=3)
    return job.summary()


def post_stream_batch_figures(
    spark: SparkSession, data_dir: str, batch_starts: Sequence[datetime] = BATCH_STARTS
) -> DataFrame:
    """Run the post stream in batches split at ``batch_starts`` and return per-batch metrics."""
    job = _build_post_stream(spark, data_dir)
    settings = new_stream_settings(spark)
    archive = Archive(spark, data_dir, "post_messages", spread=True)
    for stream in archive.stages(period_filters(archive.order, batch_starts)):
        job.run(stream, settings)
    return job.figures.read().drop("batch")


def post_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between writing a batch and committing it, and return the staged posts."""
    job = posts.PostStaging(spark, scratch_folder(spark, "waiting"))
    archive = Archive(spark, data_dir, "post_messages")
    settings = new_stream_settings(spark)
    *earlier_stages, last_stage = archive.stages(
        even_ranges(archive.read(), archive.order, 3)
    )
    for stream in earlier_stages:
        job.run(stream, settings)
    run_with_crash(job, last_stage, settings)
    return job.read().drop("arrived_at")


def stream_start_at_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = MID_MARCH
) -> DataFrame:
    """Simulate starting at the latest offsets as of ``first_start``; return the consumed posts."""
    job = posts.PostOffsetRecorder(spark, scratch_folder(spark, "receipts"))
    archive = Archive(spark, data_dir, "post_messages")
    settings = new_stream_settings(spark)
    messages_df = archive.read()
    is_backlog = F.col("arrived_at") < first_start
    restart_filters = [
        ~is_backlog & in_range
        for in_range in even_ranges(messages_df.filter(~is_backlog), archive.order, 2)
    ]
    first_stage, *restart_stages = archive.stages([is_backlog, *restart_filters])
    job.run(
        feeds.skip_backlog(
            first_stage, messages_df.filter(is_backlog), settings.progress
        ),
        settings,
    )
    for stream in restart_stages:
        job.run(feeds.skip_backlog(stream, messages_df, settings.progress), settings)
    return job.read()


def stream_entity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entity mentions in sliding 24-hour windows."""
    dictionary = inputs.dictionary(spark, data_dir)
    job = features.EntityWindows(spark, scratch_folder(spark, "windows"), dictionary)
    Archive(spark, data_dir, "posts", "post_no").replay(job)
    return job.table.read()


def stream_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the vocabulary's document frequencies."""
    stop_list = inputs.load_stop_list(spark, data_dir)
    job = features.LiveVocabulary(spark, scratch_folder(spark, "vocabulary"), stop_list)
    Archive(spark, data_dir, "post_messages").replay(job)
    return job.read()


def stream_tfidf_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-bucket IDF weights on archived posts, save them and apply them to incoming posts."""
    weights_path = scratch_folder(spark, "weights")
    terms.fit_bucket_weights(inputs.documents(spark, data_dir)).write.parquet(
        weights_path
    )
    stop_list = inputs.load_stop_list(spark, data_dir)
    job = features.FeatureScorer(
        spark, scratch_folder(spark, "features"), stop_list, weights_path
    )
    Archive(spark, data_dir, "post_messages").replay(job)
    return job.read()


def stream_topic_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a topic model on archived posts, save it and use it to score incoming posts."""
    model = TopicModel.fit(
        materialize(build_count_vectors(inputs.documents(spark, data_dir)))
    )
    if model is None:
        return empty_table(spark, features.TopicScorer.schema)
    model_path = scratch_folder(spark, "model")
    model.save(model_path)
    stop_list = inputs.load_stop_list(spark, data_dir)
    job = features.TopicScorer(
        spark, scratch_folder(spark, "labels"), stop_list, model_path
    )
    Archive(spark, data_dir, "post_messages", spread=True).replay(job)
    return job.read()


def stream_topic_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a topic model per batch and describe each model version's topics."""
    stop_list = inputs.load_stop_list(spark, data_dir)
    job = features.TopicLearner(spark, scratch_folder(spark, "learner"), stop_list)
    Archive(spark, data_dir, "post_messages").replay(job, parts=3)
    return job.read()


def _build_post_stream(spark: SparkSession, data_dir: str) -> posts.PostStream:
    return posts.PostStream(
        _entity_stream(spark, data_dir),
        posts.PostStaging(spark, scratch_folder(spark, "waiting")),
        inputs.load_stop_list(spark, data_dir),
        inputs.create_scratch_topics_table(spark, data_dir),
        posts.BatchFigures(spark, scratch_folder(spark, "figures")),
    )


def _entity_stream(spark: SparkSession, data_dir: str) -> posts.EntityStream:
    return posts.EntityStream(
        inputs.dictionary(spark, data_dir),
        inputs.create_scratch_entities_table(spark, data_dir),
        Quarantine(spark, scratch_folder(spark, "quarantine")),
    )
