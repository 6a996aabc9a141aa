"""Reporting queries and maintenance jobs for the stored topics and entities tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.jobs.posts import look_up, remove_replays
from newsweir.models.topics import WORDS_PER_TOPIC
from newsweir.operators import stored_entities, stored_topics
from newsweir.operators.rows import union_all
from newsweir.sinks.result_tables import EntitiesTable, TopicsTable
from newsweir.sources.tables import read_table
from newsweir.storage import scratch_folder
from newsweir.streaming.replay import even_ranges

# Minimum number of shared hash buckets for topics from different training runs to match.
SHARED_WORDS = 4


def topic_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and most frequent word list for each topic ID."""
    return stored_topics.posts_per_topic(_read_topics(spark, data_dir))


def subreddit_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic distribution of each subreddit's posts."""
    return stored_topics.topics_per_forum(_read_topics(spark, data_dir))


def stored_topic_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group topics from different training runs into lineages by word overlap."""
    return stored_topics.find_topic_lineages(
        _read_topics(spark, data_dir), WORDS_PER_TOPIC, SHARED_WORDS
    )


def top_entities_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entities per label by mention count."""
    return stored_entities.top_per_label(_read_entities(spark, data_dir))


def top_entities_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entities per subreddit by post count."""
    return stored_entities.top_per_forum(
        _read_entities(spark, data_dir), _read_topics(spark, data_dir)
    )


def top_entities_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five entities per topic by post count."""
    return stored_entities.top_per_topic(
        _read_entities(spark, data_dir), _read_topics(spark, data_dir)
    )


def latest_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest mentions per label, with their subreddit and topic."""
    return stored_entities.latest_per_label(
        _read_entities(spark, data_dir), _read_topics(spark, data_dir)
    )


def post_entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per post with its topic and entities."""
    return stored_entities.post_profiles(
        _read_entities(spark, data_dir), _read_topics(spark, data_dir)
    )


def entity_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity pairs that co-occur in at least two posts."""
    return stored_entities.entity_cooccurrences(_read_entities(spark, data_dir))


def entity_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's daily post count with the preceding seven days."""
    return stored_entities.daily_trend(_read_entities(spark, data_dir))


def approx_entity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct post and subreddit counts per entity."""
    return stored_entities.approx_reach(
        _read_entities(spark, data_dir), _read_topics(spark, data_dir)
    )


def entity_dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored entities missing from the entity dictionary, as candidate additions."""
    entity_names_df = read_table(spark, data_dir, "entity_names")
    return stored_entities.missing_from_dictionary(
        _read_entities(spark, data_dir), entity_names_df
    )


def stored_entities_replay_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the entities table with replay duplicates removed."""
    deduplicated_df, _ = remove_replays(
        _read_entities(spark, data_dir), scratch_folder(spark, "cleanup")
    )
    return deduplicated_df


def stored_tables_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the entities and topics tables by day."""
    return stored_entities.reconcile(
        _read_entities(spark, data_dir), _read_topics(spark, data_dir)
    )


def post_lookup_job(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Populate the topics and entities tables, then look up the oldest and newest posts."""
    topics_table = TopicsTable(spark, scratch_folder(spark, "topics"))
    entities_table = EntitiesTable(spark, scratch_folder(spark, "entities"))
    source_by_table = {
        topics_table: _read_topics(spark, data_dir),
        entities_table: _read_entities(spark, data_dir),
    }
    for table, df in source_by_table.items():
        for batch_no, range_filter in enumerate(even_ranges(df, "id", 2)):
            table.import_rows(df.filter(range_filter), f"load-{batch_no}")

    posts_df = read_table(spark, data_dir, "posts").selectExpr(
        "post_no AS id", "id AS post_id"
    )
    lookup_keys_df = union_all(
        df.orderBy(sort_order("id")).select("post_id").limit(count)
        for df in (*source_by_table.values(), posts_df)
        for sort_order in (F.asc, F.desc)
    )
    return look_up(topics_table, entities_table, lookup_keys_df)


def _read_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_topics")


def _read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_entities")
