"""Reports on the entities table, some of them joined with the topics table.

An entity is a (name, label) pair. Both must be non-null and are compared exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweir.functions.dates import MICROS_PER_SECOND, micros_between, utc_day
from newsweir.operators.lookups import join_lookup, join_null_safe, filter_by_keys
from newsweir.operators.mentions import ENTITY
from newsweir.operators.pairs import find_frequent_pairs
from newsweir.operators.ranking import top_per_group
from newsweir.operators.stored_topics import deduplicate_posts
from newsweir.storage import materialize

DAYS_PER_WEEK = 7

# HyperLogLog sketches with 2**13 registers have about 1% error; rare entities are nearly exact.
_SKETCH_BITS = 13


def top_per_label(entities: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most mentioned entities for each label."""
    order = [F.desc("mentions"), "entity_text"]
    return top_per_group(
        _count_mentions(entities), ["entity_label"], order, limit
    ).select("entity_label", "place", "entity_text", "mentions", "posts")


def missing_from_dictionary(entities: DataFrame, entity_names: DataFrame) -> DataFrame:
    """Return the stored entities that are not in the dictionary and would no longer be tagged.

    ``name_is_listed`` is true if the dictionary has the name under a different label.
    """
    known_names = entity_names.groupBy("entity_text").agg(
        F.lit(True).alias("name_is_listed")
    )
    return (
        _count_mentions(entities)
        .join(entity_names.distinct(), list(ENTITY), "left_anti")
        .join(known_names, "entity_text", "left")
        .fillna({"name_is_listed": False})
    )


def latest_per_label(
    entities: DataFrame, topics: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the latest mentions for each label, with the post's subreddit and topic, if any."""
    valid_mentions = entities.dropna(subset=["entity_label", "processed_at"])
    order = [F.desc("processed_at"), F.desc("id")]
    latest = materialize(top_per_group(valid_mentions, ["entity_label"], order, limit))
    post_topics = filter_by_keys(
        topics.drop("topic_words", "processed_at"), latest, "post_id"
    )
    return latest.join(deduplicate_posts(post_topics), "post_id", "left").select(
        "entity_label",
        "place",
        "id",
        "post_id",
        "entity_text",
        "processed_at",
        "subreddit",
        "topic_id",
    )


def top_per_forum(entities: DataFrame, topics: DataFrame, limit: int = 10) -> DataFrame:
    """Return each subreddit's top entities by post count, with their share of its posts."""
    post_counts = topics.groupBy("subreddit").count()
    top_entities = _top_by_posts(entities, topics, ["subreddit"], limit)
    return join_null_safe(top_entities, post_counts, ["subreddit"]).select(
        *top_entities.columns, (F.col("posts") / F.col("count")).alias("share")
    )


def top_per_topic(entities: DataFrame, topics: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top entities by post count for each (``topic_id``, ``topic_words``) pair."""
    topic_key = ["topic_id", "topic_words"]
    return _top_by_posts(entities, topics.dropna(subset=topic_key), topic_key, limit)


def entity_cooccurrences(entities: DataFrame) -> DataFrame:
    """Return entity pairs that co-occur in at least two posts, with their Jaccard similarity."""
    basket_items = _drop_incomplete(entities).select(
        F.col("post_id").alias("basket"), F.struct(*ENTITY).alias("item")
    )
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("shared")
    return find_frequent_pairs(basket_items).select(
        F.col("item_a.entity_text").alias("text_a"),
        F.col("item_a.entity_label").alias("label_a"),
        F.col("item_b.entity_text").alias("text_b"),
        F.col("item_b.entity_label").alias("label_b"),
        F.col("shared").alias("posts"),
        (F.col("shared") / union_size).alias("jaccard"),
    )


def daily_trend(entities: DataFrame) -> DataFrame:
    """Compare each entity's daily count of new posts with its mean over the previous seven days."""
    daily_counts = (
        _drop_incomplete(entities)
        .dropna(subset=["processed_at"])
        .groupBy(*ENTITY, "post_id")
        .agg(utc_day(F.min("processed_at")).alias("day"))
        .groupBy(*ENTITY, "day")
        .agg(F.count("*").alias("posts"))
    )
    week = (
        Window.partitionBy(*ENTITY)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    return daily_counts.withColumn(
        "previous_week", F.coalesce(F.sum("posts").over(week), F.lit(0))
    ).withColumn("lift", F.try_divide(F.col("posts") * DAYS_PER_WEEK, "previous_week"))


def approx_reach(entities: DataFrame, topics: DataFrame) -> DataFrame:
    """Estimate the number of distinct posts and subreddits that mention each entity."""
    post_entities = _drop_incomplete(entities).select(*ENTITY, "post_id")
    post_subreddits = topics.groupBy("post_id").agg(
        F.min_by("subreddit", "id").alias("subreddit")
    )
    return (
        join_lookup(post_entities, materialize(post_subreddits), ["post_id"], "left")
        .groupBy(*ENTITY)
        .agg(
            F.count("*").alias("mentions"),
            _estimate_distinct(F.col("post_id")).alias("posts"),
            _estimate_distinct(F.col("subreddit")).alias("subreddits"),
        )
    )


def post_profiles(entities: DataFrame, topics: DataFrame) -> DataFrame:
    """Return one row per post in either table, with its topic and distinct entities."""
    is_complete = F.col("entity_text").isNotNull() & F.col("entity_label").isNotNull()
    sorted_entities = F.sort_array(
        F.collect_list(
            F.when(is_complete, F.struct("entity_label", "entity_text", "mentions"))
        )
    )
    entity_list = F.transform(
        sorted_entities,
        lambda x: F.struct(*(x[col].alias(col) for col in (*ENTITY, "mentions"))),
    )
    post_entities = (
        entities.groupBy("post_id", *ENTITY)
        .agg(F.count("*").alias("mentions"))
        .groupBy("post_id")
        .agg(F.sum("mentions").alias("mention_rows"), entity_list.alias("entities"))
    )
    post_topics = deduplicate_posts(topics.drop("processed_at")).withColumn(
        "has_topic", F.lit(True)
    )
    return post_topics.join(post_entities, "post_id", "full").select(
        "post_id",
        F.col("has_topic").isNotNull().alias("has_topic"),
        "subreddit",
        "topic_id",
        "topic_words",
        F.coalesce("mention_rows", F.lit(0)).alias("mention_rows"),
        F.coalesce("entities", F.array()).alias("entities"),
    )


def reconcile(entities: DataFrame, topics: DataFrame) -> DataFrame:
    """Return daily counts of posts in both tables or only one, and the mean entity-to-topic lag."""
    entity_posts = entities.groupBy("post_id").agg(
        F.lit(True).alias("has_entities"),
        F.min("processed_at").alias("entity_time"),
        F.max("processed_at").alias("last_entity_time"),
    )
    topic_posts = topics.groupBy("post_id").agg(
        F.lit(True).alias("has_topic"),
        F.min_by("processed_at", "id").alias("topic_time"),
    )
    entity_time = F.col("entity_time")
    topic_time = F.col("topic_time")
    return (
        entity_posts.join(topic_posts, "post_id", "full")
        .groupBy(utc_day(F.coalesce(entity_time, topic_time)).alias("day"))
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("has_entities") & F.col("has_topic")).alias("in_both"),
            F.count_if(F.col("has_entities").isNull()).alias("topic_only"),
            F.count_if(F.col("has_topic").isNull()).alias("entities_only"),
            F.count_if(F.col("last_entity_time") > entity_time).alias("replayed"),
            (F.avg(micros_between(entity_time, topic_time)) / MICROS_PER_SECOND).alias(
                "mean_wait_seconds"
            ),
        )
    )


def split_replays(entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the table into original rows and duplicates written by replayed batches.

    All rows from one write share a timestamp, so a mention is a replay if it is later than the
    first row with the same post, name and label. Repeated mentions within a post are preserved.
    """
    mention_key = ["post_id", *ENTITY]
    replayed_keys = (
        entities.groupBy(*mention_key)
        .agg(
            F.min("processed_at").alias("first_write"),
            F.max("processed_at").alias("last_write"),
        )
        .filter(F.col("first_write") < F.col("last_write"))
    )
    joined = join_lookup(entities, materialize(replayed_keys), mention_key, "left")
    is_replay = F.coalesce(F.col("processed_at") > F.col("first_write"), F.lit(False))
    return (
        joined.filter(~is_replay).select(*entities.columns),
        joined.filter(is_replay).select(*entities.columns),
    )


def _drop_incomplete(entities: DataFrame) -> DataFrame:
    return entities.filter(
        F.col("entity_text").isNotNull() & F.col("entity_label").isNotNull()
    )


def _count_mentions(entities: DataFrame) -> DataFrame:
    return (
        _drop_incomplete(entities)
        .groupBy(*ENTITY)
        .agg(F.count("*").alias("mentions"), F.count_distinct("post_id").alias("posts"))
    )


def _top_by_posts(
    entities: DataFrame, topics: DataFrame, group_cols: list[str], limit: int
) -> DataFrame:
    # Deduplicate both sides first to avoid join fan-out.
    post_entities = _drop_incomplete(entities).select("post_id", *ENTITY).distinct()
    post_groups = materialize(topics.select("post_id", *group_cols).distinct())
    counts = (
        join_lookup(post_entities, post_groups, ["post_id"])
        .groupBy(*group_cols, *ENTITY)
        .agg(F.count("*").alias("posts"))
    )
    return top_per_group(counts, group_cols, [F.desc("posts"), *ENTITY], limit).select(
        *group_cols, "place", *ENTITY, "posts"
    )


def _estimate_distinct(value: Column) -> Column:
    # Hash the values first because HyperLogLog sketches ignore empty strings.
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))
