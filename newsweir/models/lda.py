"""Latent Dirichlet allocation by variational Bayes (Hoffman, Blei and Bach, 2010).

The priors, learning rate and convergence criterion match MLlib's online optimizer, which spends
most of its time processing documents one by one. Here tasks run vectorized inference on blocks of
documents, and Spark sums the sufficient statistics per feature, so each iteration collects one row
per feature to the driver regardless of corpus size.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir import storage
from newsweir.models import dirichlet, mixes

# The learning rate at iteration n is (offset + n) ** -decay. There are only a few iterations, so
# the offset is small.
LEARNING_OFFSET = 1.0
LEARNING_DECAY = 0.51

# Minimum number of documents that justifies sending the topic matrix to an additional task.
_DOCUMENTS_WORTH_A_TASK = 500
_MOST_TASK_DOCUMENTS = 250_000

_PARTS = ("indices", "values")
_SCHEMA = "concentration array<double>, mix_prior array<double>, iterations bigint, coverage double"


class Corpus(NamedTuple):
    """Binary-packed training documents and their count."""

    packed: DataFrame
    documents: int


@contextmanager
def corpus_of(weighted: DataFrame, about: int) -> Iterator[Corpus]:
    """Pack, repartition and cache sparse ``features``. ``about`` is the approximate row count.

    If the input has ``indices`` and ``values`` columns, they are read instead of the vector.
    """
    # Vectors are small but CPU-intensive, so size-based partitioning can leave most cores idle.
    num_cores = weighted.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(about / (num_cores * _MOST_TASK_DOCUMENTS))
    num_partitions = max(
        1, min(num_cores * num_waves, about // _DOCUMENTS_WORTH_A_TASK)
    )
    has_array_cols = set(_PARTS) <= set(weighted.columns)
    array_cols = map(F.col, _PARTS) if has_array_cols else _parts(F.col("features"))
    entries = F.arrow_udf(mixes.pack, "binary")(*array_cols)
    packed = (
        weighted.select(entries.alias("entries")).repartition(num_partitions).persist()
    )
    try:
        yield Corpus(packed, packed.count())
    finally:
        packed.unpersist()


@dataclass(frozen=True, eq=False)
class LdaModel:
    """An LDA topic model over sparse feature vectors.

    Attributes:
        concentration: Dirichlet parameters of the topics, with shape (features, topics).
        mix_prior: Dirichlet prior on a document's topic distribution, one value per topic.
        iterations: Number of completed training iterations.
        coverage: Minimum fraction of the corpus processed in any iteration.
    """

    concentration: np.ndarray
    mix_prior: np.ndarray
    iterations: int = 0
    coverage: float = 1.0

    @classmethod
    def untrained(cls, columns: int, topics: int, seed: int) -> Self:
        """Initialize near-uniform topics, with random noise to break symmetry."""
        noise = np.random.default_rng(seed).gamma(100, 0.01, (columns, topics))
        return cls(noise, np.full(topics, 1 / topics))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved ``LdaModel`` or MLlib ``LocalLDAModel``."""
        spark = SparkSession.active()
        if storage.exists(spark, f"{path}/metadata"):
            model = LocalLDAModel.load(path)
            arrays = (
                model.topicsMatrix().toArray(),
                model.estimatedDocConcentration().toArray(),
            )
            return cls(*arrays, model.getMaxIter(), model.getSubsamplingRate())
        concentration, prior, *progress = (
            spark.read.schema(_SCHEMA).parquet(path).first()
        )
        return cls(
            np.reshape(concentration, (-1, len(prior))), np.array(prior), *progress
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        row = {
            "concentration": [self.concentration.ravel()],
            "mix_prior": [self.mix_prior],
            "iterations": [self.iterations],
            "coverage": [self.coverage],
        }
        SparkSession.active().createDataFrame(pa.table(row)).write.parquet(path)

    def getSubsamplingRate(self) -> float:
        """Return ``coverage``. Named for compatibility with MLlib models."""
        return self.coverage

    def trained(self, corpus: Corpus, iterations: int) -> Self:
        """Continue training up to a total of ``iterations``, each a full pass over the corpus."""
        model = self
        while model.iterations < iterations:
            model = model._iterated(corpus)
        return model

    def heaviest(self, top_n: int) -> list[list[tuple[int, float]]]:
        """Return the ``top_n`` features of each topic as (index, probability) pairs."""
        probabilities = self.concentration / self.concentration.sum(axis=0)
        return [
            [
                (int(index), float(topic[index]))
                for index in (-topic).argsort(kind="stable")[:top_n]
            ]
            for topic in probabilities.T
        ]

    def mix(self, features: Column) -> Column:
        """Return a sparse vector's topic distribution, or zeros if it has no positive weights."""
        affinity, prior = self._affinity(), self.mix_prior

        def infer_distribution(indices: pa.Array, values: pa.Array) -> pa.Array:
            result = np.zeros((len(values), len(prior)))
            for rows, _, _, gamma in mixes.infer(
                mixes.pack(indices, values), affinity, prior
            ):
                result[rows] = gamma / gamma.sum(axis=1, keepdims=True)
            offsets = np.arange(0, result.size + 1, len(prior), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, result.ravel())

        return F.arrow_udf(infer_distribution, "array<double>")(*_parts(features))

    def log_likelihood(self, features: Column) -> Column:
        """Return the variational lower bound on the log likelihood of a sparse vector."""
        affinity, prior = self._affinity(), self.mix_prior
        max_log_probs = dirichlet.expected_logs(self.concentration, axis=0).max(axis=1)

        def compute_lower_bound(indices: pa.Array, values: pa.Array) -> pa.Array:
            result = np.zeros(len(values))
            packed = mixes.pack(indices, values)
            for rows, columns, weights, gamma in mixes.infer(packed, affinity, prior):
                topic_weights = dirichlet.exp_expected_logs(gamma, axis=1)
                ratios = np.einsum(
                    "det,dt->de", affinity.take(columns, axis=0), topic_weights
                )
                likelihood_term = (
                    weights * (np.log(ratios) + max_log_probs[columns])
                ).sum(axis=1)
                result[rows] = likelihood_term - dirichlet.kl_divergence(gamma, prior)
            return pa.array(result)

        return F.arrow_udf(compute_lower_bound, "double")(*_parts(features))

    def _affinity(self) -> np.ndarray:
        return mixes.compute_topic_affinities(
            dirichlet.expected_logs(self.concentration, axis=0)
        )

    def _iterated(self, corpus: Corpus) -> Self:
        totals = _gather_evidence(corpus.packed, self._affinity(), self.mix_prior)
        stats, (log_sums, nonempty_docs, processed_docs) = totals[:-3], totals[-3:]
        rate = (LEARNING_OFFSET + self.iterations + 1) ** -LEARNING_DECAY
        concentration = (1 - rate) * self.concentration + rate * (
            stats + 1 / len(log_sums)
        )
        prior = self.mix_prior
        if nonempty_docs.any():
            updated_prior = prior + rate * dirichlet.newton_step(
                prior, log_sums / nonempty_docs
            )
            prior = updated_prior if (updated_prior > 0).all() else prior
        coverage = min(
            self.coverage, float(processed_docs[0]) / max(corpus.documents, 1)
        )
        return type(self)(concentration, prior, self.iterations + 1, coverage)


def _gather_evidence(
    packed: DataFrame, affinity: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Aggregate the sufficient statistics for each feature and topic.

    Three extra rows are appended: the sum of the expected log topic proportions, the number of
    non-empty documents, and the total number of documents.
    """
    shape = (len(affinity) + 3, len(prior))
    topic_cols = [f"topic_{topic}" for topic in range(len(prior))]
    affinity_bc = packed.sparkSession.sparkContext.broadcast(affinity)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, order="F")
        for documents in mixes.coalesce_arrays(batch["entries"] for batch in batches):
            totals[-1] += len(documents)
            for rows, columns, weights, gamma in mixes.infer(
                documents, affinity_bc.value, prior
            ):
                contributions = mixes.split(
                    affinity_bc.value.take(columns, axis=0), weights, gamma
                )
                for total, contribution in zip(totals.T, contributions, strict=True):
                    np.add.at(total, columns.ravel(), contribution)
                totals[-3] += dirichlet.expected_logs(gamma, axis=1).sum(axis=0)
                totals[-2] += len(rows)
        nonzero = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [nonzero, *(total[nonzero] for total in totals.T)], ["index", *topic_cols]
        )

    schema = ", ".join(["index bigint", *(f"{name} double" for name in topic_cols)])
    try:
        stats = (
            packed.mapInArrow(compute_stats, schema)
            .groupBy("index")
            .sum(*topic_cols)
            .toArrow()
        )
    finally:
        affinity_bc.destroy()
    indices, *sums = (column.to_numpy() for column in stats.columns)
    dense = np.zeros(shape)
    dense[indices] = np.column_stack(sums)
    return dense


def _parts(vector: Column) -> tuple[Column, Column]:
    vector_struct = F.unwrap_udt(vector)
    return vector_struct["indices"], vector_struct["values"]
