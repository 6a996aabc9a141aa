"""Post streaming jobs: write entities in every batch and topics once enough posts are pending."""

import logging
from itertools import takewhile
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.entities import LEAD_CHARS
from newsweir.functions.text import clean_text
from newsweir.models.topics import MIN_DOCUMENTS, TopicModel, build_count_vectors
from newsweir.operators import messages
from newsweir.operators.mentions import Tagger
from newsweir.operators.terms import StopList
from newsweir.sinks.batch_tables import Batch, BatchTable
from newsweir.sinks.result_tables import EntitiesTable, Quarantine, TopicsTable
from newsweir.storage import materialize
from newsweir.streaming.job import AppendingJob, StreamJob

logger = logging.getLogger(__name__)

_STORED_FIELDS = dict.fromkeys(("id", "subreddit", "text"), "string")


class ValidatedBatch(NamedTuple):
    """A batch's valid posts, with its total and rejected message counts."""

    posts: DataFrame
    messages: int
    rejected: int


class BatchFigures(BatchTable):
    """Metrics table with one row per non-empty batch of the post stream."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "batch_no int, messages bigint, accepted bigint, rejected bigint, entity_rows bigint, "
            "trained_on bigint, topic_rows bigint, waiting bigint"
        )
        super().__init__(spark, path, schema)

    def publish(self, batch: Batch, counts: dict[str, int]) -> None:
        """Write a batch's counts, with a 1-based ``batch_no``."""
        count_exprs = [f"{count}L AS {name}" for name, count in counts.items()]
        metrics_df = self.spark.range(0, 1, 1, 1).selectExpr(
            f"{batch.number + 1} AS batch_no", *count_exprs
        )
        self.write(metrics_df, batch.name)


class PostOffsetRecorder(AppendingJob):
    """Records each post's log partition and offset, to verify a consumer's coverage."""

    schema = "message_id bigint, log_partition int, log_offset bigint, id string"

    def transform(self, stream: DataFrame) -> DataFrame:
        return messages.decode_posts(stream, "id")


class PostStaging(AppendingJob):
    """Stages cleaned posts for topic training, so that none are lost if the job stops."""

    schema = "message_id bigint, arrived_at timestamp, id string, subreddit string, cleaned_text string"

    def transform(self, stream: DataFrame) -> DataFrame:
        return messages.decode_posts(stream, "id", "subreddit")

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        super().store(
            batch_df.withColumn("cleaned_text", clean_text(F.col("text"))), batch
        )


class EntityStream(StreamJob):
    """Appends the entity mentions of valid posts and quarantines invalid messages."""

    def __init__(
        self,
        tagger: Tagger,
        entities: EntitiesTable,
        quarantine: Quarantine,
        lead_chars: int | None = LEAD_CHARS,
    ):
        self._tagger = tagger
        self._lead_chars = lead_chars
        self.entities = entities
        self.quarantine = quarantine

    def transform(self, stream: DataFrame) -> DataFrame:
        rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias(
            "payload"
        )
        return messages.validate_posts(stream, _STORED_FIELDS).select(
            *messages.ARRIVAL_ORDER, *_STORED_FIELDS, "reason", rejected_payload
        )

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        self.admit(batch_df, batch)
        self.entities.tidy()

    def admit(self, batch_df: DataFrame, batch: Batch) -> ValidatedBatch | None:
        """Write a batch and return its valid posts and counts, or None if the batch is empty."""
        batch_df = materialize(batch_df)
        total_count, rejected_count = batch_df.agg(
            F.count("*"), F.count("reason")
        ).first()
        if not total_count:
            return None
        valid_df, rejected_df = messages.split_valid_and_rejected(batch_df)
        self.quarantine.write(rejected_df, batch.name)
        texts_df = valid_df.select("message_id", F.col("id").alias("post_id"), "text")
        mentions_df = self._tagger.mentions(texts_df, "message_id", self._lead_chars)
        self.entities.append(mentions_df, batch.name)
        return ValidatedBatch(valid_df, total_count, rejected_count)


class PostStream(StreamJob):
    """Runs the entity stream and trains a topic model on the pending posts once there are enough.

    Pending posts are those staged since the last batch that wrote topics. All state therefore
    lives in the tables, and writing the topics is what marks the posts as processed.

    Topic ids are specific to each model; ``model_version`` continues from the table's latest.
    """

    def __init__(
        self,
        entity_stream: EntityStream,
        staging: PostStaging,
        stop_list: StopList,
        topics: TopicsTable,
        metrics: BatchFigures,
        min_documents: int = MIN_DOCUMENTS,
    ):
        self._entity_stream = entity_stream
        self._staging = staging
        self._stop_list = stop_list
        self._minimum = min_documents
        self._last_version: int | None = None
        self.topics = topics
        self.figures = metrics

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._entity_stream.transform(stream)

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        # Metrics are written last, and none of the data they count is cleaned up before then.
        if not self.figures.has(batch.name):
            validated = self._entity_stream.admit(batch_df, batch)
            if validated is None:
                return
            self._staging.store(validated.posts, batch)
            self._report(batch, validated, self._train_if_due(batch))
        staged = self._staging.table.batches()
        self._staging.table.retire(staged[: len(staged) - len(self._untrained())])
        self.topics.tidy()
        self._entity_stream.entities.tidy()

    def waiting(self) -> DataFrame:
        """Read the staged posts that have not been used for training yet."""
        return self._staging.table.read(self._untrained())

    def summary(self) -> DataFrame:
        """Summarize each post that was not in the initial tables; pending posts have null topics."""
        pending_df = (
            self.waiting().drop("cleaned_text").withColumnRenamed("id", "post_id")
        )
        trained_df = self.topics.read_with_origin().filter("added")
        new_posts_df = trained_df.unionByName(
            self.topics.new_posts(pending_df, messages.ARRIVAL_ORDER),
            allowMissingColumns=True,
        )
        return self._entity_stream.entities.with_added_mentions(new_posts_df).select(
            "post_id",
            "subreddit",
            "mention_count",
            "model_version",
            "topic_id",
            "topic_words",
        )

    def _untrained(self, before: str | None = None) -> list[str]:
        newest_first = reversed(self._staging.table.batches(before))
        return list(takewhile(lambda name: not self.topics.has(name), newest_first))

    def _train_if_due(self, batch: Batch) -> int:
        """Train if enough posts are pending, including this batch's, and return their count."""
        pending_df = self._staging.table.read(
            [*self._untrained(before=batch.name), batch.name]
        )
        pending_count = pending_df.count()
        if pending_count >= self._minimum and not self.topics.has(batch.name):
            self._train(pending_df, batch)
        return pending_count

    def _train(self, pending_df: DataFrame, batch: Batch) -> None:
        posts_df = pending_df.withColumnsRenamed(
            {"id": "post_id", "cleaned_text": "text"}
        )
        documents_df = self._stop_list.with_terms(posts_df, "message_id")
        try:
            vectors_df = materialize(
                build_count_vectors(
                    documents_df, "post_id", "subreddit", *messages.ARRIVAL_ORDER
                )
            )
            model = TopicModel.fit(vectors_df, self._minimum)
        except (Py4JJavaError, PySparkException):
            logger.exception(
                "Training failed in batch %s; its posts keep waiting.", batch.name
            )
            return
        version = (self._last_version or self.topics.last_version()) + 1
        assignments_df = model.assign(vectors_df).drop("topic_mix")
        assignments_df = assignments_df.withColumn(
            "model_version", F.lit(version).cast("bigint")
        )
        self.topics.insert_once(assignments_df, messages.ARRIVAL_ORDER, batch.name)
        self._last_version = version

    def _report(
        self, batch: Batch, validated: ValidatedBatch, pending_count: int
    ) -> None:
        trained_count = pending_count if self.topics.has(batch.name) else 0
        counts = {
            "messages": validated.messages,
            "accepted": validated.messages - validated.rejected,
            "rejected": validated.rejected,
            "entity_rows": self._entity_stream.entities.read([batch.name]).count(),
            "trained_on": trained_count,
            "topic_rows": (
                self.topics.read([batch.name]).count() if trained_count else 0
            ),
            "waiting": pending_count - trained_count,
        }
        self.figures.publish(batch, counts)
        summary = ", ".join(f"{name} {count}" for name, count in counts.items())
        logger.info(
            "Batch %d: %s of the %d needed.", batch.number + 1, summary, self._minimum
        )
