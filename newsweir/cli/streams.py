"""Subcommands for streaming jobs. With ``--once``, they process the available data and exit."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from newsweir import schemas
from newsweir.cli import options
from newsweir.cli.options import (
    OUTPUT,
    STOP_WORDS,
    TAGGER,
    WHOLE_TEXT,
    optional,
    required,
)
from newsweir.functions.dates import SECONDS_PER_HOUR
from newsweir.models.evolving_topics import HALF_LIFE
from newsweir.models.pretrained import load_tagger
from newsweir.operators.intervals import INTERVAL_SECONDS
from newsweir.sinks.result_tables import EntitiesTable, Quarantine, TopicsTable
from newsweir.sources import feeds
from newsweir.sources.tables import read_parquet
from newsweir.streaming import dashboard, features, posts, stories
from newsweir.streaming.job import StreamJob, StreamSettings

command = options.Commands()

_STREAM_OPTIONS = (
    required("--progress", "folder for saved progress; reuse it to resume"),
    optional(
        "--interval", "seconds between batches", type=int, default=INTERVAL_SECONDS
    ),
    optional("--once", "stop after what has arrived so far", action="store_true"),
    optional(
        "--batch-limit", "most messages of a topic, or files, per batch", type=int
    ),
)
_FOLDER_SOURCE_OPTIONS = (
    required("--source", "folder where Parquet files land"),
    *_STREAM_OPTIONS,
)
_FEED_SOURCE_OPTIONS = (
    required(
        "--source",
        "kafka://HOST:PORT/TOPIC, jsonl:FOLDER, or a folder of Parquet messages",
    ),
    optional(
        "--skip-backlog", "on the first start, begin at the end", action="store_true"
    ),
    *_STREAM_OPTIONS,
    OUTPUT,
)
_ENTITY_OPTIONS = (TAGGER, WHOLE_TEXT, options.ENTITIES)


@command(
    *_FOLDER_SOURCE_OPTIONS,
    required("--output", "kafka://HOST:PORT/TOPIC, or a folder"),
)
def publish_stories(spark: SparkSession, args: Namespace) -> None:
    """Publish each top story in the listing once."""
    if feeds.is_topic(args.output):
        job = stories.TopicPublisher(args.output, f"{args.progress}/sent")
    else:
        job = stories.StoryPublisher(spark, args.output)
    _run_on_folder(job, schemas.STORY_LISTINGS, spark, args)


@command(
    required("--source", "folder where JSON-lines files land"), *_STREAM_OPTIONS, OUTPUT
)
def load_story_lines(spark: SparkSession, args: Namespace) -> None:
    """Ingest stories from JSON Lines files, recording each one's source file and line number."""
    lines = feeds.stream_lines(spark, args.source, args.batch_limit)
    _run(stories.StoryLineLoader(spark, args.output), lines, args)


@command(*_FOLDER_SOURCE_OPTIONS, OUTPUT)
def track_stories(spark: SparkSession, args: Namespace) -> None:
    """Track the latest title and score of each listed story."""
    _run_on_folder(
        stories.StoryTracker(spark, args.output), schemas.STORY_LISTINGS, spark, args
    )


@command(*_FEED_SOURCE_OPTIONS, options.KEEP_ORDER)
def archive_stories(spark: SparkSession, args: Namespace) -> None:
    """Archive the story feed to the raw headline CSV."""
    _run_on_feed(
        stories.StoryArchiver(spark, args.output, args.keep_order), spark, args
    )


@command(
    *_FEED_SOURCE_OPTIONS, optional("--hours", "forget an id after this long", type=int)
)
def dedup_stories(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the story feed."""
    if args.hours is None:
        job = stories.StoryDeduplicator(spark, args.output)
    else:
        job = stories.HorizonDeduplicator(
            spark, args.output, args.hours * SECONDS_PER_HOUR
        )
    _run_on_feed(job, spark, args)


@command(
    required("--source", "folder where raw CSV files land"), *_STREAM_OPTIONS, OUTPUT
)
def label_new_headlines(spark: SparkSession, args: Namespace) -> None:
    """Label incoming raw CSV files, such as those written by archive-stories."""
    lines = feeds.stream_lines(spark, args.source, args.batch_limit)
    _run(dashboard.CsvLabeler(spark, args.output), lines, args)


@command(*_FOLDER_SOURCE_OPTIONS, OUTPUT)
def label_new_lines(spark: SparkSession, args: Namespace) -> None:
    """Label raw CSV records that arrive as Parquet tables of numbered lines."""
    job = dashboard.HeadlineLabeler(spark, args.output)
    _run_on_folder(job, schemas.HEADLINE_LINES, spark, args)


@command(*_FEED_SOURCE_OPTIONS)
def live_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain running article totals and sentiment percentages."""
    _run_on_feed(dashboard.LiveTotals(spark, args.output), spark, args)


@command(*_FEED_SOURCE_OPTIONS)
def live_keywords(spark: SparkSession, args: Namespace) -> None:
    """Track the ten most frequent keywords."""
    _run_on_feed(dashboard.LiveKeywords(spark, args.output), spark, args)


@command(*_FEED_SOURCE_OPTIONS)
def hourly_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Maintain running sentiment counts by publication hour."""
    _run_on_feed(dashboard.HourlySentiment(spark, args.output), spark, args)


@command(*_FEED_SOURCE_OPTIONS, required("--searches", "Parquet table of searches"))
def search_alerts(spark: SparkSession, args: Namespace) -> None:
    """Match incoming stories against saved searches."""
    searches = read_parquet(spark, args.searches, schemas.FEED_SEARCHES)
    _run_on_feed(dashboard.SearchAlerts(spark, args.output, searches), spark, args)


@command(*_FEED_SOURCE_OPTIONS, *_ENTITY_OPTIONS, STOP_WORDS, options.TOPICS)
def analyze_posts(spark: SparkSession, args: Namespace) -> None:
    """Store the entities of incoming posts, and their topics whenever enough posts are staged."""
    job = posts.PostStream(
        _entity_stream(spark, args),
        posts.PostStaging(spark, f"{args.output}/staged"),
        options.load_stop_list(spark, args),
        TopicsTable(spark, args.topics),
        posts.BatchFigures(spark, f"{args.output}/figures"),
    )
    _run_on_feed(job, spark, args)


@command(*_FEED_SOURCE_OPTIONS, *_ENTITY_OPTIONS)
def store_entities(spark: SparkSession, args: Namespace) -> None:
    """Store the entities of incoming posts, without assigning topics."""
    _run_on_feed(_entity_stream(spark, args), spark, args)


@command(*_FOLDER_SOURCE_OPTIONS, OUTPUT, TAGGER, WHOLE_TEXT)
def entity_windows(spark: SparkSession, args: Namespace) -> None:
    """Count entity mentions in decoded posts over a 24-hour sliding window."""
    tagger = load_tagger(spark, args.tagger)
    job = features.EntityWindows(spark, args.output, tagger, args.lead_chars)
    _run_on_folder(job, schemas.POSTS, spark, args)


@command(*_FEED_SOURCE_OPTIONS, STOP_WORDS)
def live_vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Maintain running document frequencies for the post feed."""
    job = features.LiveVocabulary(
        spark, args.output, options.load_stop_list(spark, args)
    )
    _run_on_feed(job, spark, args)


@command(
    *_FEED_SOURCE_OPTIONS, STOP_WORDS, required("--model", "what fit-weights saved")
)
def score_features(spark: SparkSession, args: Namespace) -> None:
    """Apply saved bucket weights to incoming posts."""
    job = features.FeatureScorer(
        spark, args.output, options.load_stop_list(spark, args), args.model
    )
    _run_on_feed(job, spark, args)


@command(
    *_FEED_SOURCE_OPTIONS, STOP_WORDS, required("--model", "what train-topics saved")
)
def score_topics(spark: SparkSession, args: Namespace) -> None:
    """Label incoming posts with a saved topic model."""
    job = features.TopicScorer(
        spark, args.output, options.load_stop_list(spark, args), args.model
    )
    _run_on_feed(job, spark, args)


@command(
    *_FEED_SOURCE_OPTIONS,
    STOP_WORDS,
    optional(
        "--half-life",
        "days until a post counts half",
        type=float,
        default=HALF_LIFE.days,
    ),
)
def learn_topics(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a topic model with each micro-batch of posts."""
    half_life = timedelta(days=args.half_life)
    job = features.TopicLearner(
        spark, args.output, options.load_stop_list(spark, args), half_life
    )
    _run_on_feed(job, spark, args)


def _entity_stream(spark: SparkSession, args: Namespace) -> posts.EntityStream:
    return posts.EntityStream(
        load_tagger(spark, args.tagger),
        EntitiesTable(spark, args.entities),
        Quarantine(spark, f"{args.output}/quarantine"),
        args.lead_chars,
    )


def _run_on_feed(job: StreamJob, spark: SparkSession, args: Namespace) -> None:
    if args.skip_backlog:
        stream = feeds.stream_feed_from_latest(
            spark, args.source, args.progress, args.batch_limit
        )
    else:
        stream = feeds.stream_feed(spark, args.source, args.batch_limit)
    _run(job, stream, args)


def _run_on_folder(
    job: StreamJob, schema: str, spark: SparkSession, args: Namespace
) -> None:
    _run(job, feeds.stream_folder(spark, args.source, schema, args.batch_limit), args)


def _run(job: StreamJob, stream: DataFrame, args: Namespace) -> None:
    job.run(stream, StreamSettings(args.progress, args.interval, args.once))
