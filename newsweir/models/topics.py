"""The topic model: latent Dirichlet allocation over TF-IDF weights of hashed terms."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import Self

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.feature import IDF, IDFModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.numbers import (
    MIN_DOCUMENT_FREQUENCY,
    inverse_document_frequency,
)
from newsweir.functions.vectors import largest_position, sparse_entries, sparse_vector
from newsweir.models.lda import LdaModel, corpus_of
from newsweir.operators.lookups import join_lookup
from newsweir.operators.ranking import rank_all
from newsweir.operators.terms import BUCKETS, UNKNOWN_WORDS, bucket_hasher, term_counts
from newsweir.sources.tables import empty_table
from newsweir.storage import materialize, materialized

TOPICS = 8
ITERATIONS = 10
WORDS_PER_TOPIC = 6
MIN_DOCUMENTS = 50
SEED = 7

# While one fit updates its topics between iterations, the others keep the cluster busy.
_CONCURRENT_FITS = 3


def build_count_vectors(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Hash each document's ``terms`` into a ``counts`` vector, retaining ``passthrough_cols``."""
    return bucket_hasher().transform(documents).select(*passthrough_cols, "counts")


@dataclass(frozen=True)
class TopicModel:
    """Fitted IDF and LDA models. Methods take the output of ``build_count_vectors``."""

    weights: IDFModel
    lda: LdaModel

    @classmethod
    def fit(cls, counts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> Self | None:
        """Train on materialized ``counts``. Return None with fewer than ``min_documents`` rows."""
        num_docs = counts.count()
        if num_docs < min_documents:
            return None
        idf_model = _fit_idf(counts)
        return cls(idf_model, _fit_lda(idf_model.transform(counts), num_docs, BUCKETS))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        return cls(IDFModel.load(f"{path}/weights"), LdaModel.load(f"{path}/topics"))

    def save(self, path: str) -> None:
        """Save the model to a directory that does not already contain one."""
        self.weights.save(f"{path}/weights")
        self.lda.save(f"{path}/topics")

    def top_buckets(self) -> DataFrame:
        """Return each topic's top hash buckets and their probabilities."""
        return _top_features_per_topic(self.lda, WORDS_PER_TOPIC).withColumnRenamed(
            "index", "bucket"
        )

    def topic_words(self, topic_id: Column) -> Column:
        """Return a topic's top hash buckets as a comma-separated string."""
        return F.coalesce(
            F.get(F.lit(self._word_lists), topic_id), F.lit(UNKNOWN_WORDS)
        )

    def assign(self, counts: DataFrame) -> DataFrame:
        """Replace ``counts`` with ``topic_mix``, the dominant ``topic_id`` and its ``topic_words``.

        A document with no positive weights gets an all-zero distribution, and therefore topic 0.
        """
        distributions = self.weights.transform(counts).select(
            *counts.drop("counts").columns,
            self.lda.mix(F.col("features")).alias("topic_mix"),
        )
        assignments = distributions.withColumn(
            "topic_id", largest_position(F.col("topic_mix"))
        )
        return assignments.withColumn(
            "topic_words", self.topic_words(F.col("topic_id"))
        )

    def tally(
        self, counts: DataFrame, group_col: str, always: tuple[str, ...] = ()
    ) -> DataFrame:
        """Count ``documents`` by group and dominant topic, including topics with a zero count.

        Groups in ``always`` are included even if they have no documents.
        """
        assignments = self.assign(counts).select(group_col, "topic_id")
        if always:
            single_row = counts.sparkSession.range(0, 1, 1, 1)
            required_groups = single_row.select(
                F.explode(F.lit(list(always))).alias(group_col)
            )
            assignments = assignments.unionByName(
                required_groups, allowMissingColumns=True
            )
        topic_counts = F.array(
            *(F.count_if(F.col("topic_id") == topic) for topic in range(TOPICS))
        )
        return (
            assignments.groupBy(group_col)
            .agg(F.count("topic_id").alias("in_group"), topic_counts.alias("per_topic"))
            .select(
                group_col,
                "in_group",
                F.posexplode("per_topic").alias("topic_id", "documents"),
            )
            .withColumn("topic_words", self.topic_words(F.col("topic_id")))
        )

    @cached_property
    def _word_lists(self) -> list[str]:
        topics = self.lda.heaviest(WORDS_PER_TOPIC)
        return [",".join(str(bucket) for bucket, _ in topic) for topic in topics]


@materialized
def top_words(documents: DataFrame, key: str) -> DataFrame:
    """Train LDA on unhashed terms and return each topic's top terms."""
    spark = documents.sparkSession
    num_docs = documents.count()
    vocab, features = build_term_features(documents, key, num_docs)
    if num_docs < MIN_DOCUMENTS or vocab.isEmpty():
        return empty_table(spark, "topic_id int, place int, term string, weight double")
    top_features = _top_features_per_topic(
        _fit_lda(features, num_docs, vocab.count()), WORDS_PER_TOPIC
    )
    # Safe to broadcast: there are only a few rows per topic, regardless of vocabulary size.
    top_terms = vocab.join(F.broadcast(top_features), "index")
    return top_terms.select("topic_id", "place", "term", "weight")


def build_term_features(
    documents: DataFrame, key: str, num_docs: int
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary (``term`` to ``index``) and the documents' TF-IDF ``features``.

    Each vector's ``indices`` and ``values`` are also returned as columns. Building the vector is
    slow, and selecting only those two columns avoids that cost.

    Raises:
        ValueError: If a model over this vocabulary would exceed ``spark.driver.maxResultSize``.
    """
    counts = materialize(term_counts(documents, key))
    doc_freqs = counts.groupBy("term").agg(F.count("*").alias("df"))
    vocab = rank_all(
        doc_freqs.filter(F.col("df") >= MIN_DOCUMENT_FREQUENCY), ["term"]
    ).select("term", "df", (F.col("place") - 1).cast("int").alias("index"))
    vocab_size = vocab.count()
    _check_result_size(documents.sparkSession, vocab_size)

    tf_idf = F.col("term_count") * inverse_document_frequency(
        F.col("df"), F.lit(num_docs)
    )
    entries = F.sort_array(F.collect_list(F.struct("index", tf_idf.alias("value"))))
    features = (
        join_lookup(counts, vocab, ["term"], frequency="df")
        .groupBy(key)
        .agg(entries.alias("entries"))
        .select(
            sparse_vector(vocab_size, F.col("entries")).alias("features"),
            F.col("entries.index").alias("indices"),
            F.col("entries.value").alias("values"),
        )
    )
    return vocab, features


def evaluate_param_grid(
    train_df: DataFrame,
    held_out_df: DataFrame,
    topic_counts: tuple[int, ...] = (4, 8, 16),
    iteration_counts: tuple[int, ...] = (10, 30),
) -> DataFrame:
    """Train a model per parameter combination and compute held-out log perplexity; lower is better.

    Both inputs are materialized outputs of ``build_count_vectors``. All combinations share one
    cached corpus. Longer runs warm-start from shorter ones, which gives the same result as
    training from scratch.
    """
    spark = train_df.sparkSession
    schema = (
        "topics int, iterations int, training_documents bigint, held_out_documents bigint, "
        "log_perplexity double, best boolean"
    )
    num_train_docs = train_df.count()
    if num_train_docs < MIN_DOCUMENTS:
        return empty_table(spark, schema)
    idf_model = _fit_idf(train_df)
    held_out_df = materialize(idf_model.transform(held_out_df).select("features"))
    entries = held_out_df.select(F.inline(sparse_entries(F.col("features"))))
    held_out_weight = entries.agg(F.sum("value")).first()[0]
    if not held_out_weight:
        return empty_table(spark, schema)

    def fit_and_score(topics: int) -> dict[int, float]:
        lda = LdaModel.untrained(BUCKETS, topics, SEED)
        log_perplexities = {}
        for iterations in sorted(iteration_counts):
            lda = lda.trained(corpus, iterations)
            likelihood = held_out_df.agg(
                F.sum(lda.log_likelihood(F.col("features")))
            ).first()[0]
            log_perplexities[iterations] = -likelihood / held_out_weight
        return log_perplexities

    with (
        corpus_of(idf_model.transform(train_df), num_train_docs) as corpus,
        ThreadPoolExecutor(_CONCURRENT_FITS) as pool,
    ):
        futures = {
            topics: pool.submit(inheritable_thread_target(spark)(fit_and_score), topics)
            for topics in topic_counts
        }
    grid = list(product(topic_counts, iteration_counts))
    scores = [futures[topics].result()[iterations] for topics, iterations in grid]
    _, best = min(zip(scores, grid, strict=True))
    sizes = (num_train_docs, held_out_df.count())
    return spark.createDataFrame(
        [
            (*params, *sizes, score, params == best)
            for params, score in zip(grid, scores, strict=True)
        ],
        schema,
    )


def _fit_idf(counts: DataFrame) -> IDFModel:
    idf = IDF(
        minDocFreq=MIN_DOCUMENT_FREQUENCY, inputCol="counts", outputCol="features"
    )
    return idf.fit(counts)


def _fit_lda(features: DataFrame, documents: int, columns: int) -> LdaModel:
    with corpus_of(features, documents) as corpus:
        return LdaModel.untrained(columns, TOPICS, SEED).trained(corpus, ITERATIONS)


def _check_result_size(spark: SparkSession, columns: int) -> None:
    """Check that the matrix collected in each iteration fits the driver's result size limit."""
    config_key = "spark.driver.maxResultSize"
    required_bytes = 8 * TOPICS * columns
    max_bytes = spark.sparkContext.getConf()._jconf.getSizeAsBytes(config_key, "1g")
    if 0 < max_bytes < required_bytes:
        raise ValueError(
            f"A topic model of {columns} terms takes {required_bytes >> 20} MiB. "
            f"Raise {config_key}, or train on hashed buckets."
        )


def _top_features_per_topic(lda: LdaModel, top_n: int) -> DataFrame:
    rows = [
        {"topic_id": topic_id, "place": rank, "index": index, "weight": weight}
        for topic_id, topic in enumerate(lda.heaviest(top_n))
        for rank, (index, weight) in enumerate(topic, 1)
    ]
    schema = "topic_id int, place int, index int, weight double"
    return SparkSession.active().createDataFrame(pa.Table.from_pylist(rows), schema)
