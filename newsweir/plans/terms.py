"""Text features for the post archive: cleaning, tokenization, feature hashing and TF-IDF."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.text import clean_text
from newsweir.models.topics import build_count_vectors
from newsweir.operators import terms
from newsweir.plans import inputs
from newsweir.sources.tables import read_table
from newsweir.storage import materialize


def post_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each post's text, strip URLs and non-letters, and collapse whitespace."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    return posts.select(
        "post_no", "id", clean_text(F.col("text")).alias("cleaned_text")
    )


def post_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post and remove stop words."""
    return inputs.documents(spark, data_dir).select("post_no", "word_count", "terms")


def post_hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF per post and hash bucket. These are the topic model's features."""
    documents = materialize(
        build_count_vectors(inputs.documents(spark, data_dir), "post_no")
    )
    weights = materialize(terms.fit_bucket_weights(documents))
    return terms.compute_bucket_tfidf(documents, "post_no", weights)


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's vocabulary with occurrence counts, document frequencies and IDF."""
    return terms.build_vocabulary(inputs.documents(spark, data_dir))


def post_term_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF per post and unhashed term."""
    return terms.compute_term_tfidf(inputs.documents(spark, data_dir), "post_no")


def subreddit_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms of each subreddit by TF-IDF."""
    return terms.top_terms(inputs.documents(spark, data_dir), "subreddit")


def hash_bucket_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each hash bucket back to its terms and report collision statistics."""
    return terms.describe_buckets(inputs.documents(spark, data_dir))


def stored_topic_words_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the hash bucket indices of the stored topics into words."""
    topics = read_table(spark, data_dir, "stored_topics")
    decoded_df = terms.with_readable_words(topics, inputs.documents(spark, data_dir))
    return decoded_df.select("post_id", "topic_id", "readable_words")


def approx_daily_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily vocabulary growth."""
    return terms.vocabulary_growth(inputs.documents(spark, data_dir))
