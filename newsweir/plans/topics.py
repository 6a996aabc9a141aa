"""Topic models over the post archive. Results are empty if there are too few documents to train."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.dates import utc_day
from newsweir.functions.sentiment import SENTIMENTS, title_sentiment
from newsweir.jobs.posts import backfill
from newsweir.models import topics
from newsweir.models.holdout import is_holdout
from newsweir.models.topics import TopicModel, build_count_vectors
from newsweir.plans import inputs
from newsweir.sources.tables import empty_table, read_table
from newsweir.storage import materialize, scratch_folder


def topic_top_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six hash buckets of each topic by weight."""
    model, _ = _train(inputs.documents(spark, data_dir))
    if model is None:
        return empty_table(spark, "topic_id int, place int, bucket int, weight double")
    return model.top_buckets()


def topic_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on unhashed terms and return the top six words of each topic by weight."""
    return topics.top_words(inputs.documents(spark, data_dir), "post_no")


def post_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's topic distribution and dominant topic."""
    model, count_vectors = _train(inputs.documents(spark, data_dir), "post_no")
    if model is None:
        schema = (
            "post_no bigint, topic_mix array<double>, topic_id int, topic_words string"
        )
        return empty_table(spark, schema)
    return model.assign(count_vectors)


def topic_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's daily share of documents, using one model for all days."""
    documents = inputs.documents(spark, data_dir).withColumn(
        "day", utc_day(F.col("arrived_at"))
    )
    model, count_vectors = _train(documents, "day")
    if model is None:
        return empty_table(
            spark,
            "day date, topic_id int, day_documents bigint, documents bigint, share double, "
            "topic_words string",
        )
    return model.tally(count_vectors, "day").select(
        "day",
        "topic_id",
        F.col("in_group").alias("day_documents"),
        "documents",
        (F.col("documents") / F.col("in_group")).alias("share"),
        "topic_words",
    )


def topic_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by topic and title sentiment."""
    documents = inputs.documents(spark, data_dir)
    labeled_df = documents.withColumn("sentiment", title_sentiment(F.col("title")))
    model, count_vectors = _train(labeled_df, "sentiment")
    if model is None:
        return empty_table(
            spark,
            "topic_id int, sentiment string, documents bigint, sentiment_documents bigint, "
            "topic_words string",
        )
    return model.tally(count_vectors, "sentiment", always=SENTIMENTS).select(
        "topic_id",
        "sentiment",
        "documents",
        F.col("in_group").alias("sentiment_documents"),
        "topic_words",
    )


def topic_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a grid of topic and iteration counts on the holdout set."""
    count_vectors = materialize(
        build_count_vectors(inputs.documents(spark, data_dir), "post_no")
    )
    held_out = is_holdout("post_no")
    return topics.evaluate_param_grid(
        count_vectors.filter(~held_out), count_vectors.filter(held_out)
    )


def post_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the topics and entities tables from the archive and return the new posts."""
    topic_table = inputs.create_scratch_topics_table(spark, data_dir)
    entity_table = inputs.create_scratch_entities_table(spark, data_dir)
    backfill(
        read_table(spark, data_dir, "posts", spread=True),
        inputs.dictionary(spark, data_dir),
        inputs.load_stop_list(spark, data_dir),
        topic_table,
        entity_table,
        scratch_folder(spark, "backfill"),
    )
    added_df = entity_table.with_added_mentions(
        topic_table.read_with_origin().filter("added")
    )
    return added_df.select(
        "post_id", "subreddit", "mention_count", "topic_id", "topic_words"
    )


def _train(
    documents: DataFrame, *keep_cols: str
) -> tuple[TopicModel | None, DataFrame]:
    count_vectors = materialize(build_count_vectors(documents, *keep_cols))
    return TopicModel.fit(count_vectors), count_vectors
