"""The topics and entities tables, and the quarantine table for rejected messages.

A row's ``id`` is a hash of its identifying columns rather than a sequence number, so it needs no
coordination between tasks and is deterministic when a batch is replayed. Each table supports only
one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir import schemas
from newsweir.functions.entities import is_valid_entity_name
from newsweir.operators.ranking import first_per_key
from newsweir.sinks.batch_tables import BatchTable
from newsweir.sinks.keyed_tables import KeyedTable

# Batch name for a table's initial load.
IMPORTED = "imported"


class ResultTable(KeyedTable):
    """A table keyed by post that can be seeded with existing rows."""

    def import_rows(self, existing_df: DataFrame, batch: str = IMPORTED) -> None:
        """Import existing rows unchanged unless already imported, then compact as needed."""
        if not self.has(batch):
            self.write(
                self.read([]).unionByName(existing_df, allowMissingColumns=True), batch
            )
        self.tidy()

    def read_with_origin(self) -> DataFrame:
        """Read all rows, with an ``added`` flag that is false for imported rows."""
        return self.read().withColumn("added", F.col("batch") != IMPORTED)


class TopicsTable(ResultTable):
    """Topic assignments, one row per post. Existing assignments are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{schemas.TOPICS}, model_version bigint", "post_id"
        )

    def new_posts(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the first row by ``order_by`` for each ``post_id`` not already in the table."""
        existing_ids = self.lookup(df).select("post_id")
        return first_per_key(df, ["post_id"], order_by).join(
            existing_ids, "post_id", "left_anti"
        )

    def last_version(self) -> int:
        """Return the highest ``model_version``, or 0 if there is none. Scans the whole column."""
        return self.read().agg(F.max("model_version")).first()[0] or 0

    def insert_once(
        self, assignments: DataFrame, order_by: Sequence[str], batch: str
    ) -> None:
        """Insert the first assignment by ``order_by`` for each new ``post_id``."""
        self.append(self.new_posts(assignments, order_by), batch)

    def append(self, assignments: DataFrame, batch: str) -> None:
        """Append assignments that are known to be new, adding ``id`` and ``processed_at``."""
        metadata_cols = {
            "id": F.xxhash64("post_id"),
            "processed_at": F.current_timestamp(),
        }
        if "model_version" not in assignments.columns:
            metadata_cols["model_version"] = F.lit(None).cast("bigint")
        self.write(assignments.withColumns(metadata_cols), batch)


class EntitiesTable(ResultTable):
    """Entity mentions, one row per mention."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.ENTITIES, "post_id")

    def append(self, mentions: DataFrame, batch: str) -> None:
        """Append the mentions with valid entity names, adding ``id`` and ``processed_at``."""
        metadata_cols = {
            "id": F.xxhash64(*mentions.columns),
            "processed_at": F.current_timestamp(),
        }
        valid_df = mentions.filter(is_valid_entity_name(F.col("entity_text")))
        self.write(valid_df.withColumns(metadata_cols), batch)

    def with_added_mentions(self, posts: DataFrame) -> DataFrame:
        """Add ``mention_count``, the number of non-imported mentions for each ``post_id``."""
        added_by_post = self.read_with_origin().filter("added").groupBy("post_id")
        counts = added_by_post.agg(F.count("*").alias("mention_count"))
        return posts.join(counts, "post_id", "left").fillna({"mention_count": 0})


class Quarantine(BatchTable):
    """Rejected messages, stored with their original payload and the rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "message_id bigint, payload binary, reason string"
        )


def union_result_tables(topics: DataFrame, entities: DataFrame) -> DataFrame:
    """Union topic and entity rows, with a ``source`` column identifying each row's table."""
    combined_df = topics.withColumn("source", F.lit("topics")).unionByName(
        entities.withColumn("source", F.lit("entities")), allowMissingColumns=True
    )
    return combined_df.select(
        *("source", "id", "post_id", "processed_at"),
        *("subreddit", "topic_id", "topic_words", "entity_text", "entity_label"),
    )
