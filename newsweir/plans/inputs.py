"""Input loaders and scratch tables shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from newsweir.operators.mentions import EntityDictionary
from newsweir.operators.terms import StopList
from newsweir.sinks.result_tables import EntitiesTable, TopicsTable
from newsweir.sources.tables import read_table
from newsweir.storage import scratch_folder


def load_stop_list(spark: SparkSession, data_dir: str) -> StopList:
    """Load the stop word list from ``data_dir``."""
    return StopList(read_table(spark, data_dir, "stop_words"))


def dictionary(spark: SparkSession, data_dir: str) -> EntityDictionary:
    """Load the entity dictionary from ``data_dir``."""
    return EntityDictionary(read_table(spark, data_dir, "entity_names"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived posts with non-null text, tokenize them and remove stop words."""
    posts_df = read_table(spark, data_dir, "posts", spread=True)
    return load_stop_list(spark, data_dir).with_terms(posts_df, "post_no")


def create_scratch_topics_table(spark: SparkSession, data_dir: str) -> TopicsTable:
    """Create a scratch topics table seeded from ``stored_topics``."""
    topics_table = TopicsTable(spark, scratch_folder(spark, "topics"))
    topics_table.import_rows(read_table(spark, data_dir, "stored_topics"))
    return topics_table


def create_scratch_entities_table(spark: SparkSession, data_dir: str) -> EntitiesTable:
    """Create a scratch entities table seeded from ``stored_entities``."""
    entities_table = EntitiesTable(spark, scratch_folder(spark, "entities"))
    entities_table.import_rows(read_table(spark, data_dir, "stored_entities"))
    return entities_table
