"""Tests for features and topic models. Topic IDs are arbitrary, so assertions check structure."""

import math
import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from newsweir import schemas
from newsweir.functions.text import clean_text
from newsweir.models import topics
from newsweir.models.evolving_topics import OnlineTopicModel
from newsweir.models.topics import TOPICS, TopicModel, build_count_vectors
from newsweir.operators import terms
from newsweir.plans import streams, streams_sql, terms_sql
from newsweir.plans import topics as queries
from newsweir.sources.tables import read_table
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    timestamp_at,
    data_folder,
    open_duckdb,
    table,
    collect_tuples,
)

TOPIC_VOCABULARIES = [
    [f"{theme}{letter}" for letter in "abcdefghij"]
    for theme in ("sun", "sea", "tax", "art")
]


def make_topic_documents(count, seed=1):
    """Generate documents that each sample their terms from a single topic vocabulary."""
    rng = random.Random(seed)
    rows = [
        (doc_id, rng.choices(TOPIC_VOCABULARIES[doc_id % 4], k=12))
        for doc_id in range(count)
    ]
    return table("n bigint, terms array<string>", rows)


def vectorize_with_arrival_time(documents, day):
    return build_count_vectors(
        documents.withColumn("arrived_at", F.lit(timestamp_at(days=day))), "arrived_at"
    )


def topic_similarity_ratio(weights, topic_by_doc):
    """Return the ratio of mean intra-topic to mean inter-topic document cosine similarity."""
    vectors = defaultdict(lambda: np.zeros(terms.BUCKETS))
    for doc_id, bucket, _, weight in weights:
        if weight:
            vectors[doc_id][bucket] = weight
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    topic_ids = np.array([topic_by_doc[doc_id] for doc_id in vectors])
    similarities = unit_vectors @ unit_vectors.T
    same_topic = topic_ids[:, None] == topic_ids
    return (
        similarities[same_topic & ~np.eye(len(same_topic), dtype=bool)].mean()
        / similarities[~same_topic].mean()
    )


def assert_coherent(top_features, weights):
    """Assert that topics differ and their top features co-occur more often than by chance."""
    docs_by_feature = defaultdict(set)
    features_by_topic = defaultdict(list)
    for doc_id, feature, *_ in weights:
        docs_by_feature[feature].add(doc_id)
    for topic, _, feature, weight in collect_tuples(top_features):
        features_by_topic[topic].append((feature, weight))
    assert list(features_by_topic) == list(range(TOPICS))
    doc_set_pairs = []
    for features, feature_weights in (
        zip(*ranked, strict=True) for ranked in features_by_topic.values()
    ):
        assert len(set(features)) == topics.WORDS_PER_TOPIC
        assert (
            list(feature_weights) == sorted(feature_weights, reverse=True)
            and feature_weights[-1] > 0
            and sum(feature_weights) <= 1
        )
        doc_set_pairs += combinations(
            (docs_by_feature[feature] for feature in features), 2
        )
    expected_cooccurrences = sum(len(a) * len(b) for a, b in doc_set_pairs) / len(
        set().union(*docs_by_feature.values())
    )
    assert sum(len(a & b) for a, b in doc_set_pairs) >= 2 * expected_cooccurrences
    assert len({frozenset(dict(ranked)) for ranked in features_by_topic.values()}) >= 4


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


def test_bucket_tfidf_matches_mllib_pipeline(spark):
    small_folder = data_folder("sf0.001")
    posts = read_table(spark, small_folder, "posts")
    posts = posts.withColumn("cleaned", clean_text(posts.text)).filter("cleaned != ''")
    stages = [
        Tokenizer(inputCol="cleaned", outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="kept"),
        HashingTF(inputCol="kept", outputCol="counts", numFeatures=terms.BUCKETS),
        IDF(inputCol="counts", outputCol="weights", minDocFreq=2),
    ]
    expected = [
        (row.post_no, int(bucket), float(weight))
        for row in Pipeline(stages=stages).fit(posts).transform(posts).collect()
        for bucket, weight in zip(row.weights.indices, row.weights.values, strict=True)
    ]
    documents = terms.StopList(
        read_table(spark, small_folder, "stop_words")
    ).with_terms(posts, "post_no")
    actual = terms.compute_bucket_tfidf(
        documents, "post_no", terms.fit_bucket_weights(documents)
    )
    assert_same_rows(collect_tuples(actual.drop("term_count")), expected)


def test_long_and_short_stop_lists_remove_the_same_words(either_join):
    stop_words = table(schemas.STOP_WORDS, odd_rows.TABLES["stop_words"])
    posts = table("n int, text string", enumerate(odd_rows.TEXTS))
    short_list_df, long_list_df = (
        terms.StopList(stop_words, threshold).with_terms(posts, "n")
        for threshold in (100, 1)
    )
    assert collect_tuples(long_list_df) == collect_tuples(short_list_df)


def test_topic_distributions_sum_to_one_and_cluster_similar_posts(spark, folder):
    weights = open_duckdb(folder).execute(terms_sql.POST_HASHED_TFIDF).fetchall()
    nonzero_weight_ids = {post_no for post_no, *_, weight in weights if weight}
    rows = collect_tuples(queries.post_topic_mix(spark, folder))
    assert (
        len(rows) == read_table(spark, folder, "posts").dropna(subset=["text"]).count()
    )
    for post_no, distribution, topic_id, _ in rows:
        assert sum(distribution) == pytest.approx(float(post_no in nonzero_weight_ids))
        assert topic_id == distribution.index(max(distribution))
    assert len({row[2:] for row in rows}) == len({row[2] for row in rows})
    assert topic_similarity_ratio(weights, {row[0]: row[2] for row in rows}) >= 1.2


def test_saved_model_clusters_similar_streaming_posts(spark, folder):
    weights = open_duckdb(folder).execute(streams_sql.STREAM_TFIDF_SCORING).fetchall()
    nonzero_weight_ids = {message_id for message_id, *_, weight in weights if weight}
    predictions = collect_tuples(streams.stream_topic_scoring(spark, folder))
    for message_id, topic_id, share, _ in predictions:
        assert (
            1 / TOPICS <= share <= 1
            if message_id in nonzero_weight_ids
            else topic_id == share == 0
        )
    assert (
        topic_similarity_ratio(weights, {row[0]: row[1] for row in predictions}) >= 1.2
    )


def test_top_buckets_are_coherent(spark, folder):
    weights = open_duckdb(folder).execute(terms_sql.POST_HASHED_TFIDF).fetchall()
    assert_coherent(queries.topic_top_buckets(spark, folder), weights)


def test_top_words_are_coherent(spark, folder):
    weights = open_duckdb(folder).execute(terms_sql.POST_TERM_TFIDF).fetchall()
    assert_coherent(queries.topic_top_words(spark, folder), weights)


def test_large_vocabulary_has_unique_feature_index_per_term(spark):
    shared_terms_expr = (
        "transform(sequence(1, 3000), n -> concat(id div 2, 'x', n)) AS terms"
    )
    documents = spark.range(180).selectExpr("id", shared_terms_expr)
    vocabulary, features = topics.build_term_features(documents, "id", 180)
    assert vocabulary.selectExpr("count(DISTINCT index)", "max(index)").first() == (
        270_000,
        269_999,
    )
    vector = features.first().features
    assert (vector.size, vector.numNonzeros()) == (270_000, 3000)


@pytest.mark.parametrize("documents", [100, 10_000])
def test_training_does_not_subsample_documents(documents):
    assert (
        TopicModel.fit(
            build_count_vectors(make_topic_documents(documents))
        ).lda.getSubsamplingRate()
        == 1
    )


def test_fit_requires_fifty_documents_and_save_load_preserves_distributions(tmp_path):
    assert TopicModel.fit(build_count_vectors(make_topic_documents(49))) is None
    counts = build_count_vectors(make_topic_documents(50), "n")
    model = TopicModel.fit(counts)
    model.save(str(tmp_path))
    assert collect_tuples(
        TopicModel.load(str(tmp_path)).assign(counts)
    ) == collect_tuples(model.assign(counts))


def test_identical_texts_get_identical_topic_distributions(spark, odd_folder):
    posts = read_table(spark, odd_folder, "posts")
    distributions = queries.post_topic_mix(spark, odd_folder).join(posts, "post_no")
    text_distributions = collect_tuples(
        distributions.select("text", "topic_mix").distinct()
    )
    assert len(text_distributions) == len(odd_rows.TEXTS) - 1
    assert dict(text_distributions)["the and of"] == [0.0] * TOPICS


@pytest.mark.parametrize(
    ("query", "group"),
    [
        (queries.topic_share_by_day, "day"),
        (queries.topic_sentiment_profile, "sentiment"),
    ],
)
def test_each_group_lists_all_topics_and_counts_sum_to_total(
    spark, odd_folder, query, group
):
    actual = query(spark, odd_folder)
    counts_by_group = defaultdict(list)
    for *key, documents in collect_tuples(
        actual, group, f"{group}_documents", "documents"
    ):
        counts_by_group[tuple(key)].append(documents)
    assert all(
        len(counts) == TOPICS and sum(counts) == total
        for (_, total), counts in counts_by_group.items()
    )
    documents = read_table(spark, odd_folder, "posts").dropna(subset=["text"])
    assert sum(total for _, total in counts_by_group) == documents.count()


def test_held_out_perplexity_prefers_sufficient_topic_count():
    training, held_out = (
        build_count_vectors(make_topic_documents(80, seed)) for seed in (1, 2)
    )
    two_topic_row, six_topic_row = collect_tuples(
        topics.evaluate_param_grid(training, held_out, (2, 6), (10,))
    )
    assert (two_topic_row[:4], two_topic_row[5], six_topic_row[5]) == (
        (2, 10, 80, 80),
        False,
        True,
    )
    assert 0 < six_topic_row[4] < two_topic_row[4] < math.inf


def test_only_lowest_perplexity_params_are_marked_best(spark, odd_folder):
    rows = collect_tuples(queries.topic_count_selection(spark, odd_folder))
    split_sizes = open_duckdb(odd_folder).execute(
        "SELECT count_if(post_no % 5 != 0), count_if(post_no % 5 = 0) FROM posts WHERE text NOTNULL"
    )
    assert [row[:2] for row in rows] == list(product((4, 8, 16), (10, 30)))
    assert {row[2:4] for row in rows} == {split_sizes.fetchone()}
    assert all(0 < row[4] < math.inf for row in rows)
    assert [row for row in rows if row[5]] == [min(rows, key=lambda row: row[4])]


def test_online_model_recovers_topics_and_keeps_ids_stable(spark):
    empty_model = OnlineTopicModel.from_table(spark.range(0))
    first_model = empty_model.updated(
        vectorize_with_arrival_time(make_topic_documents(200), 0)
    )
    restored_model = OnlineTopicModel.from_table(first_model.to_table(spark))
    second_model = restored_model.updated(
        vectorize_with_arrival_time(make_topic_documents(200, seed=2), 1)
    )
    assert second_model.documents == 400
    top_buckets_by_topic = [
        set(map(int, words.split(","))) for words in second_model.topic_words()
    ]
    for vocabulary in TOPIC_VOCABULARIES:
        buckets = set(map(terms.bucket_hasher().indexOf, vocabulary))
        assert any(top_buckets <= buckets for top_buckets in top_buckets_by_topic)
    for share, similarity in zip(
        second_model.topic_shares(), second_model.similarity(first_model), strict=True
    ):
        assert share < 0.05 or similarity > 0.9


@pytest.mark.parametrize("later_documents", [2, 30_000])
def test_sufficient_stats_decay_over_time_regardless_of_batch_size(
    spark, later_documents
):
    first_model = OnlineTopicModel.from_table(spark.range(0)).updated(
        vectorize_with_arrival_time(make_topic_documents(40), 0)
    )
    later_batch = spark.range(later_documents).selectExpr("array('unrelated') AS terms")
    second_model = first_model.updated(vectorize_with_arrival_time(later_batch, 7))
    nonzero_mask = first_model.evidence.any(axis=1)
    assert second_model.evidence[nonzero_mask] == pytest.approx(
        first_model.evidence[nonzero_mask] / 2
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.topic_top_buckets,
        queries.topic_top_words,
        queries.post_topic_mix,
        queries.topic_share_by_day,
        queries.topic_sentiment_profile,
        queries.topic_count_selection,
        streams.stream_topic_scoring,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()
