"""A quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing the fit to
a fixed-size linear system. Each partition computes partial sums of the normal equations, so all
labelled rows are used without leaving their executors. Isotonic regression, fitted on out-of-fold
scores, then maps ridge scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.llm.tasks import Columns, make_arrow_udf, map_partitions
from newsweir.llm.text_statistics import STATISTICS, compute_text_statistics
from newsweir.storage import materialize, scratch_scope

NUM_FEATURES = 256
NUM_FOLDS = 4
RIDGE = 0.1
# Kernel bandwidth, in standard deviations of the statistics.
BANDWIDTH = 4.0

# Ridge scores can overshoot their 0 and 1 targets, so calibration bins cover this wider range.
_SCORE_RANGE = (-1.0, 2.0)
_BINS_PER_UNIT = 1000
# Avoid scaling statistics that are nearly constant in training up to unit variance.
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class FourierFeatureMap:
    """Random Fourier features of standardized statistics; inner products approximate the kernel."""

    means: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> Self:
        """Sample a feature map for a Gaussian kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(means), num_features)) / bandwidths[:, None]
        )
        return cls(means, frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        centred = (
            statistics.flatten().to_numpy().reshape(len(statistics), len(self.means))
            - self.means
        )
        return np.cos(centred @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends only on the number of features."""

    features: FourierFeatureMap
    weights: np.ndarray
    base_rate: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text_statistics: Column | str) -> Column:
        """Return the probability of label 1, given a text's ``statistics``."""
        return make_arrow_udf(self._probability, "double")(text_statistics)

    def keep_good(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows whose text scores at least ``threshold``, preserving all columns.

        Rows are scored independently, without a shuffle. Null text is treated as empty.
        """
        return documents.filter(
            self.score(compute_text_statistics("text")) >= threshold
        )

    def _probability(self, statistics: pa.Array) -> pa.Array:
        scores = self.base_rate + (self.features(statistics) * self.weights).sum(axis=1)
        return pa.array(
            np.interp(scores, self.ridge_scores, self.probabilities).clip(0, 1)
        )


def fit(
    examples: DataFrame,
    num_features: int = NUM_FEATURES,
    bandwidth: float = BANDWIDTH,
    ridge: float = RIDGE,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to all rows that have ``statistics`` and a ``label`` of 0 or 1.

    Other rows and columns are ignored. Duplicate rows each count, and share a fold to prevent
    leakage. With only one class, every text gets that label as its score; with no examples, every
    text scores 0.5.
    """
    labelled = examples.filter(F.col("label").isin(0, 1))
    with scratch_scope(examples.sparkSession):
        # Materialize first, since filtering on lazily computed statistics would recompute them.
        stored = materialize(
            labelled.select("statistics", F.col("label").cast("double"))
        )
        examples = stored.dropna().withColumn(
            "fold", F.pmod(F.hash("statistics"), F.lit(NUM_FOLDS))
        )
        base_rate, means, stddevs = _compute_moments(examples)
        fourier_map = FourierFeatureMap.draw(
            means, bandwidth * stddevs, num_features, seed
        )

        by_fold = _build_normal_equations(examples, fourier_map, base_rate)
        total = by_fold.sum(axis=0)
        fold_weights = np.stack(
            [_solve_ridge(total - held_out, ridge) for held_out in by_fold]
        )
        bins = _compute_calibration_bins(examples, fourier_map, fold_weights, base_rate)
    curve = fit_isotonic(bins or [(0.0, base_rate, 1)])
    return QualityModel(fourier_map, _solve_ridge(total, ridge), base_rate, *curve)


def fit_isotonic(bins: list[tuple[float, float, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators; return each pool's mean score and mean label, both increasing.

    ``bins`` contains (score sum, label sum, row count) tuples in ascending score order.
    """
    pools: list[np.ndarray] = []
    for sums in bins:
        pool = np.array(sums, float)
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, label_sums, counts = np.transpose(pools)
    return score_sums / counts, label_sums / counts


def _compute_moments(examples: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    def agg_statistics(func_name: str) -> Column:
        exprs = (
            f"ifnull({func_name}(statistics[{i}]), 0)" for i in range(len(STATISTICS))
        )
        return F.expr(f"array({', '.join(exprs)})")

    base_rate = F.coalesce(F.avg("label"), F.lit(0.5))
    base_rate, means, stddevs = examples.agg(
        base_rate, agg_statistics("avg"), agg_statistics("std")
    ).first()
    return base_rate, np.array(means), np.maximum(stddevs, _MIN_STDDEV)


def _build_normal_equations(
    examples: DataFrame, fourier_map: FourierFeatureMap, base_rate: float
) -> np.ndarray:
    """Return each fold's Gram matrix of the features, with centred labels as the last column."""
    size = len(fourier_map.phases) + 1
    upper = np.triu_indices(size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((NUM_FOLDS, size, size))
        for batch in batches:
            targets = batch["label"].to_numpy() - base_rate
            rows = np.column_stack([fourier_map(batch["statistics"]), targets])
            for fold in range(NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows.T @ fold_rows
        values = sums[:, *upper].ravel()
        yield [np.flatnonzero(values), values[values != 0]]

    partial_sums = map_partitions(examples, sum_partition, "cell int, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    values = np.zeros(NUM_FOLDS * len(upper[0]))
    values[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    sums = np.zeros((NUM_FOLDS, size, size))
    sums[:, *upper] = sums[:, *upper[::-1]] = values.reshape(NUM_FOLDS, -1)
    return sums


def _solve_ridge(augmented_gram: np.ndarray, ridge: float) -> np.ndarray:
    gram = augmented_gram[:-1, :-1]
    moments = augmented_gram[:-1, -1]
    return np.linalg.solve(gram + ridge * np.eye(len(gram)), moments)


def _compute_calibration_bins(
    examples: DataFrame,
    fourier_map: FourierFeatureMap,
    fold_weights: np.ndarray,
    base_rate: float,
) -> list[tuple[float, float, int]]:
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = base_rate + (
            fourier_map(statistics) * fold_weights[folds.to_numpy()]
        ).sum(axis=1)
        return pa.array(scores.clip(*_SCORE_RANGE))

    scored = examples.withColumn(
        "score", make_arrow_udf(score_out_of_fold, "double")("statistics", "fold")
    )
    bins = scored.groupBy(F.floor(F.col("score") * _BINS_PER_UNIT)).agg(
        F.sum("score"), F.sum("label"), F.count("*")
    )
    return [row[1:] for row in sorted(bins.collect())]
