"""Subcommands for batch jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir import schemas
from newsweir.cli import options
from newsweir.cli.options import (
    KEEP_ORDER,
    OUTPUT,
    STOP_WORDS,
    TAGGER,
    optional,
    required,
)
from newsweir.jobs import headlines, posts
from newsweir.models.entity_tagger import EntityTagger
from newsweir.models.pretrained import load_tagger
from newsweir.models.sentiment_classifier import SentimentClassifier
from newsweir.models.topics import MIN_DOCUMENTS, TopicModel, build_count_vectors
from newsweir.operators.search import ANY_SENTIMENT, filter_feed
from newsweir.operators.terms import fit_bucket_weights
from newsweir.plans.catalog import named_queries
from newsweir.sinks.result_tables import EntitiesTable, TopicsTable
from newsweir.sources import feeds, files
from newsweir.sources.tables import read_parquet
from newsweir.storage import materialize

command = options.Commands()

_PROCESSED_INPUT = required("--input", "the processed CSV")
_POSTS_INPUT = required("--input", "Parquet table of posts")
_LABELED_INPUT = required("--input", "Parquet table of hand-labelled texts")
_MODEL_OUTPUT = required("--model", "new folder to save into")
_OPTIONAL_OUTPUT = optional(
    "--output", "new folder for the whole result as Parquet; else it is previewed"
)


@command(required("--input", "raw CSV file or folder"), OUTPUT, KEEP_ORDER)
def label_headlines(spark: SparkSession, args: Namespace) -> None:
    """Clean and label the raw headline CSV."""
    headlines.label_headlines(
        files.read_raw_lines(spark, args.input), args.output, args.keep_order
    )


@command(_PROCESSED_INPUT, OUTPUT, KEEP_ORDER)
def export_records(spark: SparkSession, args: Namespace) -> None:
    """Export the processed CSV as JSON arrays of articles."""
    headlines.export_records(spark, args.input, args.output, args.keep_order)


@command(_PROCESSED_INPUT, _OPTIONAL_OUTPUT)
def sentiment_summary(spark: SparkSession, args: Namespace) -> None:
    """Count articles by sentiment."""
    _write_or_show(headlines.summarize_sentiment(spark, args.input), args)


@command(required("--input", "the exported JSON records"), _OPTIONAL_OUTPUT)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute totals, percentages and top keywords."""
    _write_or_show(
        headlines.build_dashboard(files.read_json_records(spark, args.input)), args
    )


@command(
    _PROCESSED_INPUT,
    optional("--keyword", "regular expression to find in titles"),
    optional("--sentiment", "sentiment to keep", default=ANY_SENTIMENT),
    _OPTIONAL_OUTPUT,
)
def search(spark: SparkSession, args: Namespace) -> None:
    """Filter the articles by title and sentiment."""
    articles = files.read_processed_csv(spark, args.input).select(
        *schemas.ARTICLE_FIELDS
    )
    _write_or_show(filter_feed(articles, args.keyword, args.sentiment), args)


@command(required("--source", "folder where listing polls land"), OUTPUT)
def headline_chain(spark: SparkSession, args: Namespace) -> None:
    """Run the full headline pipeline on new listing polls and show the dashboard."""
    polls = feeds.stream_folder(spark, args.source, schemas.STORY_LISTINGS)
    headlines.run_pipeline(polls, args.output).show(truncate=False, vertical=True)


@command(required("--input", "Parquet table of post messages"), OUTPUT)
def screen_posts(spark: SparkSession, args: Namespace) -> None:
    """Split archived post messages into accepted and quarantined records."""
    posts.screen_messages(
        read_parquet(spark, args.input, schemas.MESSAGES), args.output
    )


@command(
    required("--stored-topics", "Parquet table of earlier topic rows"),
    required("--stored-entities", "Parquet table of earlier entity rows"),
    options.TOPICS,
    options.ENTITIES,
)
def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Seed the topics and entities tables with historical rows."""
    TopicsTable(spark, args.topics).import_rows(
        read_parquet(spark, args.stored_topics, schemas.TOPICS)
    )
    EntitiesTable(spark, args.entities).import_rows(
        read_parquet(spark, args.stored_entities, schemas.ENTITIES)
    )


@command(
    _POSTS_INPUT,
    TAGGER,
    options.WHOLE_TEXT,
    STOP_WORDS,
    options.TOPICS,
    options.ENTITIES,
    OUTPUT,
)
def backfill_posts(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing topics and entities for archived posts."""
    posts.backfill(
        _read_posts(spark, args),
        load_tagger(spark, args.tagger),
        options.load_stop_list(spark, args),
        TopicsTable(spark, args.topics),
        EntitiesTable(spark, args.entities),
        args.output,
        args.lead_chars,
    )


@command(
    options.TOPICS,
    options.ENTITIES,
    optional("ids", "the post ids", nargs="*", metavar="POST_ID"),
    optional("--id-file", "text file with further post ids, one on each line"),
    _OPTIONAL_OUTPUT,
)
def look_up_posts(spark: SparkSession, args: Namespace) -> None:
    """Look up topic and entity rows by post id."""
    post_id_col = F.explode(F.lit(args.ids).cast("array<string>")).alias("post_id")
    post_ids = spark.range(0, 1, 1, 1).select(post_id_col)
    if args.id_file:
        post_ids = post_ids.union(spark.read.text(args.id_file))
    topics = TopicsTable(spark, args.topics)
    entities = EntitiesTable(spark, args.entities)
    _write_or_show(posts.look_up(topics, entities, post_ids), args)


@command(options.TOPICS, options.ENTITIES)
def compact_tables(spark: SparkSession, args: Namespace) -> None:
    """Compact the topics and entities tables into a few large files each."""
    TopicsTable(spark, args.topics).compact()
    EntitiesTable(spark, args.entities).compact()


@command(options.ENTITIES, OUTPUT)
def remove_replays(spark: SparkSession, args: Namespace) -> None:
    """Copy an entities table, dropping the duplicate rows written by replays."""
    posts.remove_replays(
        read_parquet(spark, args.entities, schemas.ENTITIES), args.output
    )


@command(_POSTS_INPUT, STOP_WORDS, _MODEL_OUTPUT)
def fit_weights(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the bucket weights for score-features."""
    fit_bucket_weights(_documents(spark, args)).write.parquet(args.model)


@command(_POSTS_INPUT, STOP_WORDS, _MODEL_OUTPUT)
def train_topics(spark: SparkSession, args: Namespace) -> None:
    """Train and save the topic model for score-topics."""
    model = TopicModel.fit(materialize(build_count_vectors(_documents(spark, args))))
    if model is None:
        raise ValueError(f"Training needs at least {MIN_DOCUMENTS} posts with text.")
    model.save(args.model)


@command(_LABELED_INPUT, _MODEL_OUTPUT)
def train_tagger(spark: SparkSession, args: Namespace) -> None:
    """Train and save an entity tagger for --tagger."""
    EntityTagger.fit(read_parquet(spark, args.input, schemas.LABELED_TEXTS)).save(
        args.model
    )


@command(
    _POSTS_INPUT,
    TAGGER,
    optional("--lead-chars", "read only so much of each", type=int),
    _OPTIONAL_OUTPUT,
)
def tag_posts(spark: SparkSession, args: Namespace) -> None:
    """Extract entities from archived posts with any tagger, using the full text by default."""
    texts = _read_posts(spark, args).select("post_no", "id", "text")
    _write_or_show(
        load_tagger(spark, args.tagger).mentions(texts, "post_no", args.lead_chars),
        args,
    )


@command(_LABELED_INPUT, _MODEL_OUTPUT)
def train_classifier(spark: SparkSession, args: Namespace) -> None:
    """Train and save a sentiment classifier for classify-headlines."""
    classifier = SentimentClassifier.fit(
        read_parquet(spark, args.input, schemas.LABELED_TEXTS)
    )
    if classifier is None:
        raise ValueError("Training needs texts with a verdict.")
    classifier.save(args.model)


@command(
    required("--input", "Parquet table of headlines"),
    required("--model", "a saved classifier"),
    _OPTIONAL_OUTPUT,
)
def classify_headlines(spark: SparkSession, args: Namespace) -> None:
    """Label archived headlines with a trained classifier."""
    texts = read_parquet(spark, args.input, schemas.HEADLINES).withColumnRenamed(
        "title", "text"
    )
    _write_or_show(SentimentClassifier.load(args.model).label(texts), args)


@command(
    optional("name", "the query", choices=sorted(named_queries()), metavar="NAME"),
    required("--data", "the data folder"),
    _OPTIONAL_OUTPUT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory."""
    _write_or_show(named_queries()[args.name](spark, args.data), args)


def _read_posts(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.input, schemas.POSTS, spread=True)


def _documents(spark: SparkSession, args: Namespace) -> DataFrame:
    return options.load_stop_list(spark, args).with_terms(
        _read_posts(spark, args), "post_no"
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
