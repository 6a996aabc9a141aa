"""Feed health metrics: offset gaps, schema drift and ingestion latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsweir.functions import payloads
from newsweir.functions.dates import valid_epoch_or_null, utc_day
from newsweir.operators.messages import decode_objects
from newsweir.operators.rows import with_computed_once
from newsweir.schemas import POST_FIELDS
from newsweir.storage import materialize

# Offsets are compared within blocks of 2**21 offsets, then 2**42, then across the log partition.
_BLOCK_BITS = (21, 42, None)

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def find_offset_gaps(feeds: DataFrame) -> DataFrame:
    """Return the missing offset ranges for each feed and log partition.

    One log partition can hold most of a feed, so windows are limited to blocks to avoid skew. Each
    offset is compared with its predecessor in the block, and only the first offset of each block
    is compared again at the next level.
    """
    offset = F.col("log_offset")
    prev_offset = F.col("previous")
    offsets = (
        feeds.groupBy("feed", "log_partition", "log_offset")
        .agg(F.min("arrived_at").alias("resumed_at"))
        .withColumns({"reach": offset, "previous": F.lit(None).cast("bigint")})
    )
    for bits in _BLOCK_BITS:
        block_id = F.lit(0) if bits is None else F.shiftright(offset, bits)
        # Partitioning by the previous offset isolates known gaps, so they pass through unchanged.
        window = Window.partitionBy("feed", "log_partition", block_id, prev_offset)
        offsets = offsets.withColumns(
            {
                "previous": F.coalesce(
                    prev_offset, F.lag("reach").over(window.orderBy(offset))
                ),
                "reach": F.max("reach").over(window),
            }
        ).filter(prev_offset.isNull() | (prev_offset + 1 < offset))
    return offsets.filter(prev_offset.isNotNull()).select(
        "feed",
        "log_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing"),
        "resumed_at",
    )


def count_field_types(feeds: DataFrame) -> DataFrame:
    """Count each feed's JSON objects by top-level key and value type."""
    parsed = with_computed_once(feeds, "json", payloads.parse_members(F.col("payload")))
    objects = parsed.select(
        "feed", payloads.object_of(F.col("json")).alias("body")
    ).dropna()
    # Append a null sentinel to each object's fields to count the objects in the same pass.
    fields = objects.select(
        "feed", F.inline(F.array_append(payloads.member_types(F.col("body")), None))
    )
    counts = materialize(
        fields.groupBy("feed", "field", "json_type").agg(F.count("*").alias("messages"))
    )
    is_total = F.col("field").isNull()
    totals = counts.filter(is_total).select("feed", F.col("messages").alias("objects"))
    # Safe to broadcast: the totals have one row per feed.
    return (
        counts.filter(~is_total)
        .join(F.broadcast(totals), "feed")
        .select(
            *counts.columns,
            (F.col("messages") / F.col("objects")).alias("share"),
            F.col("field").isin(*POST_FIELDS).alias("expected"),
        )
    )


def daily_delay_percentiles(story_messages: DataFrame) -> DataFrame:
    """Estimate percentiles of publication-to-arrival delay, in seconds, per arrival date."""
    stories = decode_objects(story_messages, {"timestamp": "bigint"})
    delay = F.unix_seconds("arrived_at") - valid_epoch_or_null(F.col("timestamp"))
    delays = stories.select(
        utc_day(F.col("arrived_at")).alias("day"), delay.alias("delay")
    )
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "delay", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        delays.filter(F.col("delay").isNotNull())
        .groupBy("day")
        .agg(
            F.count("*").alias("messages"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
            F.max("delay").alias("max_delay"),
        )
    )
