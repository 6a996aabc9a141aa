"""Streaming jobs that score incoming posts with saved models, or update statistics and models."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.entities import LEAD_CHARS
from newsweir.functions.numbers import inverse_document_frequency
from newsweir.models import evolving_topics
from newsweir.models.evolving_topics import OnlineTopicModel
from newsweir.models.topics import TOPICS, TopicModel, build_count_vectors
from newsweir.operators import mentions, terms
from newsweir.operators.mentions import ENTITY, Tagger
from newsweir.operators.messages import decode_posts
from newsweir.operators.terms import StopList
from newsweir.sinks.batch_tables import Batch, BatchTable, MergedTable, adding_up
from newsweir.streaming.job import AppendingJob, StreamJob


class FeatureScorer(AppendingJob):
    """Appends each post's TF-IDF per bucket, using the saved output of ``fit_bucket_weights``."""

    schema = "message_id bigint, bucket int, term_count bigint, weight double"

    def __init__(
        self, spark: SparkSession, output: str, stop_list: StopList, weights_path: str
    ):
        super().__init__(spark, output)
        self._stop_list = stop_list
        self._weights = spark.read.schema("bucket int, idf double").parquet(
            weights_path
        )

    def store(self, df: DataFrame, batch: Batch) -> None:
        documents_df = _documents(df, self._stop_list)
        super().store(
            terms.compute_bucket_tfidf(documents_df, "message_id", self._weights), batch
        )


class TopicScorer(AppendingJob):
    """Appends each post's dominant topic, using a fixed saved model so topic IDs are stable."""

    schema = "message_id bigint, topic_id int, topic_share double, topic_words string"

    def __init__(
        self, spark: SparkSession, output: str, stop_list: StopList, model: str
    ):
        super().__init__(spark, output)
        self._stop_list = stop_list
        self._model = TopicModel.load(model)

    def store(self, df: DataFrame, batch: Batch) -> None:
        vectors_df = build_count_vectors(_documents(df, self._stop_list), "message_id")
        scored_df = self._model.assign(vectors_df)
        super().store(
            scored_df.withColumn("topic_share", F.array_max("topic_mix")), batch
        )


class TopicLearner(AppendingJob):
    """Updates a saved online topic model with each micro-batch.

    Writes model versions to ``<output>/model`` and one row per version and topic to
    ``<output>/history``.
    """

    schema = (
        "model_version bigint, topic_id int, posts_seen bigint, share double, topic_words string, "
        "similarity_to_previous double"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_list: StopList,
        half_life: timedelta = evolving_topics.HALF_LIFE,
    ):
        super().__init__(spark, f"{output}/history")
        self._stop_list = stop_list
        self._half_life = half_life
        self._versions = BatchTable(spark, f"{output}/model", evolving_topics.SCHEMA)

    def model(self, before: str | None = None) -> OnlineTopicModel:
        """Load the latest model version, or the latest one preceding the batch named ``before``."""
        return OnlineTopicModel.from_table(self._versions.read_newest(before))

    def store(self, df: DataFrame, batch: Batch) -> None:
        previous_model = self.model(before=batch.name)
        vectors_df = build_count_vectors(_documents(df, self._stop_list), "arrived_at")
        model = previous_model.updated(vectors_df, self._half_life)
        if model is previous_model:
            return
        self._versions.supersede(model.to_table(df.sparkSession), batch.name)
        history = {
            "model_version": [len(self.table.batches(before=batch.name))] * TOPICS,
            "topic_id": range(TOPICS),
            "posts_seen": [model.documents] * TOPICS,
            "share": model.topic_shares(),
            "topic_words": model.topic_words(),
            "similarity_to_previous": model.similarity(previous_model),
        }
        super().store(
            df.sparkSession.createDataFrame(pa.table(history), self.schema), batch
        )


class LiveVocabulary(StreamJob):
    """Adds each micro-batch's document frequencies to a stored vocabulary."""

    # Sentinel term added to every post to track the total post count. Real terms are never empty.
    _EVERY_POST = ""

    def __init__(self, spark: SparkSession, output: str, stop_list: StopList):
        self._stop_list = stop_list
        self.table = MergedTable(
            spark, output, "term string, df bigint", adding_up("term")
        )

    def store(self, df: DataFrame, batch: Batch) -> None:
        all_terms = F.array_union("terms", F.lit([self._EVERY_POST]))
        terms_df = _documents(df, self._stop_list).select(
            F.explode(all_terms).alias("term")
        )
        self.table.apply(terms_df.groupBy("term").agg(F.count("*").alias("df")), batch)

    def read(self) -> DataFrame:
        """Read each term with its document frequency (``df``) and ``idf`` over all posts so far."""
        counts_df = self.table.read()
        is_total = F.col("term") == self._EVERY_POST
        num_posts = counts_df.filter(is_total).select("df").scalar()
        idf = inverse_document_frequency(F.col("df"), num_posts)
        return counts_df.filter(~is_total).withColumn("idf", idf)


class EntityWindows(StreamJob):
    """Counts entity mentions in decoded posts per sliding window. Late data is never dropped."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tagger: Tagger,
        lead_chars: int | None = LEAD_CHARS,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        self._tagger = tagger
        self._lead_chars = lead_chars
        self._window = (length, slide)
        schema = (
            "window_start timestamp, entity_text string, entity_label string, "
            "mentions bigint, posts bigint"
        )
        self.table = MergedTable(
            spark, output, schema, adding_up("window_start", *ENTITY)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("post_no", "arrived_at", "text")

    def store(self, df: DataFrame, batch: Batch) -> None:
        mentions_df = self._tagger.mentions(df, "post_no", self._lead_chars)
        self.table.apply(mentions.counts_in_windows(mentions_df, *self._window), batch)


def _documents(messages_df: DataFrame, stop_list: StopList) -> DataFrame:
    return stop_list.with_terms(decode_posts(messages_df), "message_id")
