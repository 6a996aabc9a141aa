"""Test that LDA training reads each document once per iteration and inference matches MLlib."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from newsweir.models import dirichlet, lda, mixes, topics
from newsweir.models.lda import LdaModel, corpus_of
from newsweir.models.topics import TopicModel, build_count_vectors
from newsweir.operators.terms import BUCKETS
from tests.support import collect_tuples
from tests.test_topic_models import make_topic_documents


def build_features(documents_df):
    return build_count_vectors(documents_df).withColumnRenamed("counts", "features")


def reference_topic_inference(documents, affinity, prior):
    mixtures = np.zeros((len(documents), len(prior)))
    packed = mixes.pack(*map(pa.array, zip(*documents, strict=True)))
    for row_indices, _, _, batch_mixtures in mixes.infer(packed, affinity, prior):
        mixtures[row_indices] = batch_mixtures
    return mixtures


def test_iteration_counts_each_term_weight_exactly_once():
    features_df = build_features(make_topic_documents(1100))
    initial = LdaModel.untrained(BUCKETS, 4, seed=1)
    with corpus_of(features_df, 1100) as corpus:
        trained = initial.trained(corpus, 1)
    rate = (lda.LEARNING_OFFSET + 1) ** -lda.LEARNING_DECAY
    sufficient_stats = (
        trained.concentration - (1 - rate) * initial.concentration
    ) / rate - 1 / 4
    expected = sum(row.features.toArray() for row in features_df.collect())
    assert sufficient_stats.sum(axis=1) == pytest.approx(expected, rel=1e-5, abs=1e-9)


def test_loaded_mllib_model_reproduces_topic_distributions_and_likelihood(tmp_path):
    features_df = build_features(make_topic_documents(100))
    mllib_model = LDA(
        k=4, maxIter=10, seed=1, subsamplingRate=1.0, learningOffset=1.0
    ).fit(features_df)
    mllib_model.save(f"{tmp_path}/topics")
    model = LdaModel.load(f"{tmp_path}/topics")
    features_col = F.col("features")
    comparison_df = mllib_model.transform(features_df).select(
        vector_to_array("topicDistribution"), model.mix(features_col)
    )
    for expected, actual in comparison_df.collect():
        assert actual == pytest.approx(expected, abs=0.01)
    expected = mllib_model.logLikelihood(features_df) - mllib_model.logLikelihood(
        features_df.limit(0)
    )
    actual = features_df.agg(F.sum(model.log_likelihood(features_col))).first()[0]
    assert actual == pytest.approx(expected, rel=1e-4)


def test_batch_inference_matches_single_document_inference_across_weight_scales():
    rng = np.random.default_rng(0)
    prior = np.full(8, 0.05)
    affinity = mixes.compute_topic_affinities(
        dirichlet.expected_logs(rng.gamma(1, 5, (3000, 8)), axis=0)
    )
    documents = [
        (rng.choice(3000, length, replace=False), rng.random(length) * scale)
        for length in (0, 1, 7, 8, 9, 30, 3000)
        for scale in (0.0, 0.01, 5.0, 1e6)
    ]
    batch_mixtures = reference_topic_inference(documents, affinity, prior)
    for document, mixture in zip(documents, batch_mixtures, strict=True):
        assert (
            mixture.tolist()
            == reference_topic_inference([document], affinity, prior)[0].tolist()
        )
        weight = document[1].sum()
        assert mixture.sum() == pytest.approx(weight and weight + prior.sum(), rel=1e-5)


def test_newton_steps_converge_to_true_dirichlet_prior():
    prior = np.full(3, 0.1)
    true_prior = np.array([0.2, 0.5, 3.0])
    for _ in range(20):
        prior = prior + dirichlet.newton_step(
            prior, dirichlet.expected_logs(true_prior, axis=0)
        )
    assert prior == pytest.approx(true_prior)


def test_param_grid_warm_start_matches_training_from_scratch(monkeypatch):
    train_df, held_out_df = (
        build_count_vectors(make_topic_documents(80, seed)) for seed in (1, 2)
    )
    (baseline,) = collect_tuples(
        topics.evaluate_param_grid(train_df, held_out_df, (4,), (3,))
    )
    calls, original = [], lda._gather_evidence
    monkeypatch.setattr(
        lda, "_gather_evidence", lambda *args: calls.append(1) or original(*args)
    )
    short_run, long_run = collect_tuples(
        topics.evaluate_param_grid(train_df, held_out_df, (4,), (3, 2))
    )
    assert len(calls) == 3
    assert long_run[4] == pytest.approx(baseline[4]) and long_run[4] < short_run[4]


def test_top_buckets_are_independent_of_partitioning():
    counts_df = build_count_vectors(make_topic_documents(200))
    single_partition, multi_partition = (
        collect_tuples(TopicModel.fit(counts_df.repartition(n)).top_buckets())
        for n in (1, 5)
    )
    assert [row[:3] for row in single_partition] == [row[:3] for row in multi_partition]
    assert [row[3] for row in single_partition] == pytest.approx(
        [row[3] for row in multi_partition]
    )
