"""An online topic model that adapts to new posts while keeping topic ids stable.

MLlib cannot resume training from a saved model. This module implements streaming variational Bayes
(Broderick et al., 2013) with exponential decay: the decayed sufficient statistics (``evidence``) of
earlier batches are the prior for the next. A post's weight decays with the time since its arrival,
so decay is independent of batch size. Tasks infer per-document topic distributions and Spark sums
the evidence per hash bucket, so the driver collects one row per bucket regardless of batch size.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.numbers import MIN_DOCUMENT_FREQUENCY
from newsweir.models.dirichlet import exp_expected_logs
from newsweir.models.topics import ITERATIONS, SEED, TOPICS, WORDS_PER_TOPIC
from newsweir.operators.terms import BUCKETS
from newsweir.storage import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRIOR = 1 / TOPICS

# Passes per batch for incremental updates. The first batch uses the full ITERATIONS.
UPDATE_PASSES = 3

# Time for a post's weight to decay by half.
HALF_LIFE = timedelta(days=7)

# Updates to each document's topic distribution per pass, enough for approximate convergence.
_INFERENCE_STEPS = 20

SCHEMA = (
    "documents bigint, frequencies array<bigint>, evidence array<double>, as_of double"
)


@dataclass(frozen=True)
class OnlineTopicModel:
    """The state of an incrementally trained topic model.

    Attributes:
        documents: Number of documents seen.
        frequencies: Document frequency of each bucket.
        evidence: Decayed sufficient statistics: the weight attributed to each bucket and topic.
        as_of: Latest arrival time, in epoch seconds, up to which decay has been applied.
    """

    documents: int
    frequencies: np.ndarray
    evidence: np.ndarray
    as_of: float

    @classmethod
    def from_table(cls, state: DataFrame) -> Self:
        """Restore a model from ``to_table`` output. An empty table gives an untrained model."""
        table = state.toArrow()
        if not table.num_rows:
            return cls(
                0, np.zeros(BUCKETS, np.int64), np.zeros((BUCKETS, TOPICS)), -np.inf
            )
        return cls(
            table["documents"][0].as_py(),
            table["frequencies"][0].values.to_numpy(),
            table["evidence"][0].values.to_numpy().reshape(BUCKETS, TOPICS),
            table["as_of"][0].as_py(),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame matching ``SCHEMA``."""
        row = {
            "documents": [self.documents],
            "frequencies": [self.frequencies],
            "evidence": [self.evidence.ravel()],
            "as_of": [self.as_of],
        }
        return spark.createDataFrame(pa.table(row))

    def updated(self, counts: DataFrame, half_life: timedelta = HALF_LIFE) -> Self:
        """Return the model updated on a ``build_count_vectors`` batch with ``arrived_at``."""
        arrival = F.col("arrived_at").cast("double").alias("arrival")
        vectors = counts.select(F.unwrap_udt("counts").alias("v"), arrival)
        docs = materialize(vectors.select("v.indices", "v.values", "arrival"))
        batch_size, latest_arrival = docs.agg(F.count("*"), F.max("arrival")).first()
        if not batch_size:
            return self
        buckets = docs.select(
            F.explode("indices").alias("bucket"), F.lit(1).alias("documents")
        )
        frequencies = self.frequencies + _sum_per_bucket(buckets)[:, 0].astype(np.int64)
        num_docs = self.documents + batch_size
        idf = np.log((num_docs + 1) / (frequencies + 1)) * (
            frequencies >= MIN_DOCUMENT_FREQUENCY
        )

        as_of = max(self.as_of, latest_arrival)
        half_life_s = half_life.total_seconds()
        decayed = self.evidence * 0.5 ** ((as_of - self.as_of) / half_life_s)
        docs = docs.withColumn(
            "freshness", F.pow(0.5, (as_of - F.col("arrival")) / half_life_s)
        )
        # Add noise to break the symmetry between topics that have no evidence yet.
        evidence = self.evidence + np.random.default_rng(SEED).gamma(
            100, 0.01, decayed.shape
        )
        for _ in range(UPDATE_PASSES if self.evidence.any() else ITERATIONS):
            evidence = decayed + _gather_evidence(docs, idf, evidence)
        return type(self)(num_docs, frequencies, evidence, as_of)

    def topic_words(self) -> list[str]:
        """Return each topic's top-weighted buckets as a comma-separated string."""
        top_buckets = np.argsort(-self.evidence, axis=0, kind="stable")[
            :WORDS_PER_TOPIC
        ]
        return [",".join(map(str, buckets)) for buckets in top_buckets.T]

    def topic_shares(self) -> list[float]:
        """Return each topic's share of the total weight."""
        return (self.evidence.sum(axis=0) / (self.evidence.sum() or 1.0)).tolist()

    def similarity(self, previous: Self) -> list[float | None]:
        """Return per-topic cosine similarity to ``previous``; None where either vector is zero."""
        norms = np.linalg.norm(self.evidence, axis=0) * np.linalg.norm(
            previous.evidence, axis=0
        )
        dots = (self.evidence * previous.evidence).sum(axis=0)
        return [
            float(dot / norm) if norm else None
            for dot, norm in zip(dots, norms, strict=True)
        ]


def _gather_evidence(
    docs: DataFrame, idf: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    topic_weights = exp_expected_logs(evidence + PRIOR, axis=0)
    topic_cols = [f"topic_{topic}" for topic in range(TOPICS)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(topic_weights)
        for batch in batches:
            total += _attribute_to_topics(batch, idf, topic_weights)
        buckets = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([buckets, *total[buckets].T], ["bucket", *topic_cols])

    schema = ", ".join(["bucket bigint", *(f"{name} double" for name in topic_cols)])
    return _sum_per_bucket(docs.mapInArrow(aggregate_partition, schema))


def _sum_per_bucket(df: DataFrame) -> np.ndarray:
    value_cols = df.drop("bucket").columns
    buckets, *sums = df.groupBy("bucket").sum(*value_cols).toArrow().columns
    dense = np.zeros((BUCKETS, len(value_cols)))
    dense[buckets.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return dense


def _attribute_to_topics(
    batch: pa.RecordBatch, idf: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Run the E-step: infer document-topic distributions and allocate term weights to topics."""
    lengths = batch["indices"].value_lengths().to_numpy()
    decay_factors = batch["freshness"].to_numpy()[lengths > 0]
    lengths = lengths[lengths > 0]
    buckets = batch["indices"].flatten().to_numpy()
    tfidf = batch["values"].flatten().to_numpy() * idf[buckets]
    starts = np.cumsum(lengths) - lengths
    term_topics = topic_weights[buckets]
    doc_topics = np.ones((len(lengths), topic_weights.shape[1]))
    for _ in range(_INFERENCE_STEPS):
        stats = np.repeat(doc_topics, lengths, axis=0) * term_topics
        stats *= (tfidf / stats.sum(axis=1))[:, None]
        doc_topics = exp_expected_logs(np.add.reduceat(stats, starts) + PRIOR, axis=1)
    stats *= np.repeat(decay_factors, lengths)[:, None]
    return np.column_stack(
        [np.bincount(buckets, topic, len(topic_weights)) for topic in stats.T]
    )
