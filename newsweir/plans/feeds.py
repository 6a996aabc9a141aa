"""Batch queries over stored feeds and listings: decoding, validation and health checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.jobs.posts import screen_messages
from newsweir.models.topics import MIN_DOCUMENTS
from newsweir.operators import feed_health, intervals, listings, messages
from newsweir.schemas import POST_FIELDS
from newsweir.sources.tables import read_table
from newsweir.storage import scratch_folder


def post_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode post messages into typed columns, dropping those without text."""
    posts = messages.decode_posts(_read_post_messages(spark, data_dir), *POST_FIELDS)
    return posts.select("message_id", *POST_FIELDS)


def post_messages_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate post messages and return the quarantined ones."""
    output_dir = scratch_folder(spark, "screened")
    _, quarantine = screen_messages(_read_post_messages(spark, data_dir), output_dir)
    return quarantine


def story_and_post_feeds_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the story and post feeds into a common schema and deduplicate by ID."""
    return messages.deduplicate_across_feeds(_read_feeds(spark, data_dir, spread=True))


def message_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges in each feed."""
    return feed_health.find_offset_gaps(_read_feeds(spark, data_dir, spread=False))


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types observed in each feed to detect schema drift."""
    return feed_health.count_field_types(_read_feeds(spark, data_dir, spread=True))


def approx_story_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay from story publication to arrival in the feed."""
    return feed_health.daily_delay_percentiles(
        read_table(spark, data_dir, "story_messages", spread=True)
    )


def post_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per batch interval, with a running total."""
    return intervals.interval_counts(_read_post_messages(spark, data_dir))


def topic_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the post archive into the training sets that the streaming job would have used."""
    posts = read_table(spark, data_dir, "posts")
    return intervals.assign_training_sets(
        posts.filter(F.col("text").isNotNull()), MIN_DOCUMENTS
    )


def newest_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest stories across all listing polls."""
    return listings.get_latest_stories(read_table(spark, data_dir, "story_listings"))


def listing_missed_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stories that were listed but never published, with the reason for each."""
    return listings.find_unpublished_stories(
        read_table(spark, data_dir, "story_listings")
    )


def _read_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_messages", spread=True)


def _read_feeds(spark: SparkSession, data_dir: str, spread: bool) -> DataFrame:
    return messages.union_feeds(
        read_table(spark, data_dir, "post_messages", spread),
        read_table(spark, data_dir, "story_messages", spread),
    )
