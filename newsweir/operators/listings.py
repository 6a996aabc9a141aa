"""Transformations over polled listings of new stories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweir.functions.payloads import to_json_object
from newsweir.operators.ranking import first_per_key, top_rows

# Only this many entries at the top of each poll are published.
PUBLISHED_RANKS = 10

ENTRY_ORDER = ("polled_at", "poll_id", "list_rank")


def filter_fetched(listings: DataFrame) -> DataFrame:
    """Keep the entries whose story was fetched successfully."""
    return listings.filter(F.col("story").isNotNull())


def filter_publishable(listings: DataFrame) -> DataFrame:
    """Keep the fetched entries ranked in the top ``PUBLISHED_RANKS`` of their poll."""
    return filter_fetched(listings).filter(_is_top_ranked())


def entries_to_messages(entries: DataFrame) -> DataFrame:
    """Convert listing entries to story feed messages, retaining the ``ENTRY_ORDER`` columns."""
    story = F.col("story")
    payload = to_json_object(
        F.col("story_id").alias("id"),
        story["title"].alias("title"),
        story["url"].alias("url"),
        story["score"].alias("score"),
        story["time"].alias("timestamp"),
        story["title"].alias("text"),
    )
    return entries.select(
        F.col("story_id").alias("message_id"),
        F.col("polled_at").alias("arrived_at"),
        payload.cast("binary").alias("payload"),
        *ENTRY_ORDER,
    )


def append_to_log(messages: DataFrame, next_offsets: Sequence[int]) -> DataFrame:
    """Assign messages a ``log_partition`` and consecutive offsets starting at ``next_offsets``.

    The few messages polled together share a partition, so time and offset preserve listing order.
    """
    partition = F.pmod(F.hash("polled_at"), F.lit(len(next_offsets)))
    delta = (
        F.row_number().over(Window.partitionBy("log_partition").orderBy(*ENTRY_ORDER))
        - 1
    )
    base = F.expr(
        f"array({', '.join(f'{offset}L' for offset in next_offsets)})[log_partition]"
    )
    return messages.withColumn("log_partition", partition).withColumn(
        "log_offset", base + delta
    )


def get_latest_stories(listings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest stories by publication time, using the first fetched version of each."""
    stories = first_per_key(filter_fetched(listings), ["story_id"], ENTRY_ORDER)
    stories = stories.select("story_id", "story.*")
    order_by = [F.desc_nulls_last("time"), F.desc("story_id")]
    return top_rows(stories, order_by, limit).select("place", *stories.columns)


def find_unpublished_stories(listings: DataFrame) -> DataFrame:
    """Return the stories never both top-ranked and fetched in the same poll, with the reason."""
    stories = listings.groupBy("story_id").agg(
        F.bool_or(_is_top_ranked() & F.col("story").isNotNull()).alias("published"),
        F.when(F.bool_or(_is_top_ranked()), "fetch_failed")
        .otherwise("below_cutoff")
        .alias("reason"),
        F.count_distinct("poll_id").alias("polls"),
        F.min("list_rank").alias("best_rank"),
        F.min("polled_at").alias("first_listed_at"),
    )
    return stories.filter(~F.col("published")).drop("published")


def latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest entry for each story, with its earliest ``first_seen_at``.

    The output schema matches the input, so this function can also merge per-batch results.
    """
    latest = F.max_by(F.struct(*ENTRY_ORDER, "story"), F.struct(*ENTRY_ORDER))
    return (
        sightings.groupBy("story_id")
        .agg(latest.alias("latest"), F.min("first_seen_at").alias("first_seen_at"))
        .select("story_id", "latest.*", "first_seen_at")
    )


def _is_top_ranked() -> Column:
    return F.col("list_rank").between(1, PUBLISHED_RANKS)
