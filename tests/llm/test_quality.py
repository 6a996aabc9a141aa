"""The quality classifier matches closed-form ridge regression and is accurate on held-out data."""

import math
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsweir.llm import quality, queries, recipe
from newsweir.llm.text_statistics import STATISTICS, measure, compute_text_statistics
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_generated_table,
    random_text,
)
from tests.support import data_folder, table, collect_tuples

EXAMPLES_SCHEMA = "statistics array<float>, label int"


def test_computes_statistics_for_short_text():
    (values,) = measure(pa.array(["Éa b b 7.\nx+\nx+"])).to_pylist()
    assert dict(zip(STATISTICS, values, strict=True)) == pytest.approx(
        {
            "log_characters": math.log(16),
            "log_word_length": math.log(3.5),
            "log_line_words": math.log(3),
            "upper_case": 1 / 15,
            "other_letters": 5 / 15,
            "digits": 1 / 15,
            "punctuation": 1 / 15,
            "symbols": 2 / 15,
            "blanks": 5 / 15,
            "repeated_words": 2 / 6,
            "repeated_word_triples": 0,
            "repeated_lines": 1 / 3,
            "word_concentration": 2 / 6,
            "words_ending_sentences": 1 / 6,
            "lines_ending_sentences": 1 / 3,
            "one_byte_words": 2 / 6,
        }
    )


def test_statistics_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    unbatched = [measure(pa.array([text]))[0].as_py() for text in texts]
    assert measure(pa.array(texts)).to_pylist() == unbatched
    assert unbatched[0] == [0] * len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 3))
    features = quality.FourierFeatureMap.draw(np.zeros(3), np.full(3, 2.0), 8192, 0)(
        pa.array(list(points))
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_regression_pools_adjacent_violators():
    scores, labels = quality.fit_isotonic(
        [(0.0, 0, 2), (1.0, 1, 1), (6.0, 1, 3), (3.0, 1, 1)]
    )
    assert (scores.tolist(), labels.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_distributed_fit_matches_closed_form_and_learns_nonlinear_boundary(spark):
    points = np.zeros((900, len(STATISTICS)), np.float32)
    points[:, :2] = np.random.default_rng(2).standard_normal((900, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    train_rows = [
        *zip(points[:600].tolist(), labels[:600].tolist(), strict=True),
        (None, 1),
    ]
    model = quality.fit(
        table(EXAMPLES_SCHEMA, [*train_rows, (points[0].tolist(), None)]).repartition(3)
    )

    features = model.features(pa.array(list(points[:600])))
    gram = features.T @ features + quality.RIDGE * np.eye(quality.NUM_FEATURES)
    expected_weights = np.linalg.solve(
        gram, features.T @ (labels[:600] - labels[:600].mean())
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)

    test_df = table(
        EXAMPLES_SCHEMA, zip(points[600:].tolist(), labels[600:].tolist(), strict=True)
    )
    predictions = collect_tuples(test_df.select(model.score("statistics"), "label"))
    assert np.mean([round(score) == label for score, label in predictions]) > 0.88


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([1, 1], 1.0), ([0], 0.0)])
def test_empty_or_single_class_training_set_gives_constant_score(spark, labels, score):
    model = quality.fit(
        table(EXAMPLES_SCHEMA, [([0.0] * len(STATISTICS), label) for label in labels])
    )
    scores = collect_tuples(
        documents(EDGE_CASE_DOCUMENTS).select(model.score(compute_text_statistics()))
    )
    assert scores == [(score,)] * len(EDGE_CASE_DOCUMENTS)
    assert model.keep_good(documents([]), 0.3).isEmpty()


def test_filter_drops_low_quality_documents_and_preserves_columns(spark):
    prose = [(n, random_text(80 + n, n)) for n in range(60)]
    spam = [(n, f"{random_text(1, n).upper()}!! " * n) for n in range(60, 120)]
    label = (F.col("doc_id") < 60).cast("int").alias("label")
    train_df = documents(prose[5:] + spam[5:]).select(
        compute_text_statistics().alias("statistics"), label
    )
    test_df = documents([*prose[:5], prose[0], *spam[:5]])
    filtered_df = quality.fit(train_df).keep_good(test_df, 0.3)
    assert collect_tuples(filtered_df) == collect_tuples(test_df.filter("doc_id < 60"))


def test_query_is_accurate_on_holdout_without_label_leakage(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    rows = collect_tuples(queries.quality_scores(spark, data_dir))
    assert [row[:1] for row in rows] == read_generated_table(
        "documents", "doc_id", folder="sf0.01"
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    labels = dict(read_generated_table("labels", "doc_id", "quality", folder="sf0.01"))
    correct = [labels[row[0]] == row[3] for row in rows if row[1] and row[0] in labels]
    assert len(correct) > 50 and np.mean(correct) > 0.95

    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    flipped = F.when(recipe.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_labels_df = recipe.read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rescored_rows = collect_tuples(queries.quality_scores(spark, str(tmp_path)))
    assert [row[2] for row in rescored_rows] == pytest.approx(
        [row[2] for row in rows], abs=1e-6
    )
