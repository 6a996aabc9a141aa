"""Decoding and validation of the story and post feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.functions import payloads
from newsweir.operators.rows import with_computed_once
from newsweir.schemas import MAX_POST_ID_CHARS, MAX_SUBREDDIT_CHARS, POST_FIELDS

ARRIVAL_ORDER = ("arrived_at", "message_id")


def decode(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse payloads, adding a ``readable`` flag and one typed column per key in ``fields``.

    A payload is readable if it is a single UTF-8 JSON object. Otherwise, all its fields are null.
    """
    payload, body, plain, quoted = map(F.col, ("payload", "_body", "_plain", "_quoted"))
    parsed = with_computed_once(
        messages, "_json", payloads.parse_fields(payload, fields)
    )
    parsed = parsed.withColumn("_body", payloads.object_of(F.col("_json")))
    fallbacks = F.transform(
        payloads.reparse_if_needed(payload, body, fields), payloads.object_of
    )
    reparsed = with_computed_once(parsed, "_readings", fallbacks).withColumns(
        {"_plain": F.get("_readings", 0), "_quoted": F.get("_readings", 1)}
    )
    return reparsed.select(
        *messages.columns,
        (body.isNotNull() | plain.isNotNull()).alias("readable"),
        *(
            payloads.field_value(body, plain, quoted, name, dtype).alias(name)
            for name, dtype in fields.items()
        ),
    )


def decode_objects(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Replace each payload with its decoded ``fields``, dropping malformed messages."""
    return decode(messages, fields).filter("readable").drop("payload", "readable")


def decode_posts(messages: DataFrame, *field_names: str) -> DataFrame:
    """Decode ``text`` and the requested post fields, dropping messages with null text."""
    fields = {
        name: dtype
        for name, dtype in POST_FIELDS.items()
        if name in (*field_names, "text")
    }
    return decode_objects(messages, fields).filter(F.col("text").isNotNull())


def decode_stories(messages: DataFrame) -> DataFrame:
    """Decode story messages, dropping those without an ID."""
    stories = decode_objects(messages, dict.fromkeys(("id", "title", "url"), "string"))
    return stories.filter(F.col("id").isNotNull()).select(
        "message_id", "id", "arrived_at", "title", "url"
    )


def limit_violation(post_id: Column, subreddit: Column) -> Column:
    """Return the first output table constraint that a row violates, or null if there is none."""
    return (
        F.when(post_id.isNull(), "no_id")
        .when(F.length(post_id) > MAX_POST_ID_CHARS, "id_too_long")
        .when(F.length(subreddit) > MAX_SUBREDDIT_CHARS, "subreddit_too_long")
    )


def post_rejection_reason() -> Column:
    """Return the rejection reason for a decoded post, or null if it is valid."""
    violation = limit_violation(F.col("id"), F.col("subreddit"))
    return F.when(F.col("text").isNull(), "no_text").otherwise(violation)


def validate_posts(
    messages: DataFrame, fields: Mapping[str, str] = POST_FIELDS
) -> DataFrame:
    """Decode every post message and add a rejection ``reason``, which is null for valid posts."""
    reason = F.when(~F.col("readable"), "malformed").otherwise(post_rejection_reason())
    return decode(messages, fields).withColumn("reason", reason).drop("readable")


def split_valid_and_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected DataFrames based on whether ``reason`` is null."""
    is_valid = F.col("reason").isNull()
    return validated.filter(is_valid).drop("reason"), validated.filter(~is_valid)


def union_feeds(post_messages: DataFrame, story_messages: DataFrame) -> DataFrame:
    """Union the post and story feeds, recording each row's source in ``feed``."""
    return post_messages.withColumn("feed", F.lit("post")).unionByName(
        story_messages.withColumn("feed", F.lit("story"))
    )


def deduplicate_across_feeds(feeds: DataFrame) -> DataFrame:
    """Keep the earliest message with text for each ID across feeds, and count its ``copies``."""
    posts = decode_posts(feeds, "id", "subreddit", "title", "score").filter(
        F.col("id").isNotNull()
    )
    earliest = F.min_by(
        F.struct("feed", "message_id", "subreddit", "title", "text", "score"),
        F.struct("arrived_at", "feed", "message_id"),
    )
    deduplicated = posts.groupBy("id").agg(
        earliest.alias("first"), F.count("*").alias("copies")
    )
    return deduplicated.select("id", "first.*", "copies")
