"""Named entity recognition queries, using a dictionary or a trained tagger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.entities import LEAD_CHARS
from newsweir.functions.sentiment import title_sentiment
from newsweir.models.entity_tagger import EntityTagger
from newsweir.models.holdout import is_holdout
from newsweir.operators import mentions
from newsweir.plans import inputs
from newsweir.sources.tables import read_table
from newsweir.storage import scratch_folder, scratch_scope


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dictionary entities in the first ``LEAD_CHARS`` characters of each post."""
    dictionary = inputs.dictionary(spark, data_dir)
    return dictionary.mentions(_read_post_texts(spark, data_dir), "post_no", LEAD_CHARS)


def entity_mentions_whole_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dictionary entities in the full text of each post, regardless of length."""
    return inputs.dictionary(spark, data_dir).mentions(
        _read_post_texts(spark, data_dir), "post_no"
    )


def post_entity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's entities as ``name::label`` strings and as decoded names and labels."""
    posts = read_table(spark, data_dir, "posts")
    return mentions.with_entity_lists(
        posts, entity_mentions(spark, data_dir), "post_no"
    )


def entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that mention each entity, by title sentiment."""
    texts = read_table(spark, data_dir, "posts", spread=True).select(
        "post_no", "text", title_sentiment(F.col("title")).alias("sentiment")
    )
    matches = inputs.dictionary(spark, data_dir).mentions(texts, "post_no", LEAD_CHARS)
    return mentions.sentiment_by_entity(matches)


def entity_dictionary_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate dictionary tagging against the manual annotations."""
    annotated = _read_annotated_texts(spark, data_dir)
    dictionary = inputs.dictionary(spark, data_dir)
    predictions = dictionary.mentions(
        annotated.select("text_id", "text"), "text_id", LEAD_CHARS
    )
    return mentions.evaluate_tagging(predictions, annotated)


def entity_tagger_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tagger, then tag the holdout set, truncating all texts to ``LEAD_CHARS``."""
    return _tag_holdout(_read_annotated_texts(spark, data_dir), LEAD_CHARS)


def entity_tagger_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trained tagger against the manual annotations on full-length holdout texts."""
    annotated = _read_annotated_texts(spark, data_dir)
    return mentions.evaluate_tagging(
        _tag_holdout(annotated), annotated.filter(is_holdout("text_id"))
    )


def entity_learned_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the full text of each post with a tagger trained on all annotated texts."""
    tagger = _train_tagger(_read_annotated_texts(spark, data_dir))
    predictions = tagger.mentions(_read_post_texts(spark, data_dir), "post_no")
    return mentions.mentions_to_spans(predictions, "post_no", "post_id")


def _read_post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts", spread=True)
    return posts.select("post_no", F.col("id").alias("post_id"), "text")


def _read_annotated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = read_table(spark, data_dir, "labeled_texts", spread=True)
    return texts.dropna(subset=["text", "spans"])


def _tag_holdout(annotated: DataFrame, lead_chars: int | None = None) -> DataFrame:
    in_holdout = is_holdout("text_id")
    tagger = _train_tagger(annotated.filter(~in_holdout), lead_chars)
    texts = annotated.filter(in_holdout).select("text_id", "text")
    return mentions.mentions_to_spans(
        tagger.mentions(texts, "text_id", lead_chars), "text_id"
    )


def _train_tagger(annotated: DataFrame, lead_chars: int | None = None) -> EntityTagger:
    spark = annotated.sparkSession
    model_path = scratch_folder(spark, "tagger")
    with scratch_scope(spark):
        EntityTagger.fit(annotated, lead_chars).save(model_path)
    return EntityTagger.load(spark, model_path)
