"""Term extraction, feature hashing and TF-IDF weighting for posts.

A document is a post with non-null text. Functions that take ``documents`` expect the ``terms``
column added by ``StopList.with_terms``. Per-document counts are computed within each row, so only
per-term totals are shuffled.
"""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweir.functions.dates import utc_day
from newsweir.functions.numbers import inverse_document_frequency
from newsweir.functions.text import WORD_PATTERN, text_words
from newsweir.functions.vectors import sparse_entries
from newsweir.operators.lookups import join_lookup, collect_if_small
from newsweir.operators.ranking import top_per_group
from newsweir.operators.rows import (
    count_source_rows,
    count_occurrences,
    explode_occurrences,
    row_count,
)
from newsweir.storage import materialize

BUCKETS = 10_000
UNKNOWN_WORDS = "unknown"

# Stop lists up to this size are inlined into the tokenizer expression; larger ones are joined.
MAX_INLINE_STOP_WORDS = 10_000

# HyperLogLog sketches with 2**14 registers count distinct terms to within about 1%.
_SKETCH_BITS = 14


class StopList:
    """Stop words to exclude when extracting terms."""

    def __init__(
        self, stop_words: DataFrame, max_inline_words: int = MAX_INLINE_STOP_WORDS
    ):
        # Entries with characters outside a-z can never match a token.
        self._table = stop_words.filter(
            F.col("word").rlike(rf"\A{WORD_PATTERN}\z")
        ).select("word")
        self._inlined = collect_if_small(self._table, max_inline_words)

    def with_terms(self, posts: DataFrame, key: str) -> DataFrame:
        """Return the posts with non-null text, adding ``word_count`` and ``terms`` in text order.

        ``key`` is the name of a column that uniquely identifies each row.
        """
        documents = posts.filter(F.col("text").isNotNull())
        tokenized = documents.withColumn("words", text_words(F.col("text")))
        if self._inlined is None:
            tokenized = tokenized.join(self._stopped_words(tokenized, key), key, "left")
            stop_words = F.coalesce("stopped", F.array())
            terms = F.filter("words", lambda word: ~F.array_contains(stop_words, word))
        else:
            stop_words_sql = "', '".join(row.word for row in self._inlined)
            terms = F.expr(f"filter(words, word -> word NOT IN ('{stop_words_sql}'))")
        return tokenized.select(
            *posts.columns, F.size("words").alias("word_count"), terms.alias("terms")
        )

    def _stopped_words(self, tokenized: DataFrame, key: str) -> DataFrame:
        words = tokenized.select(
            key, F.explode(F.array_distinct("words")).alias("word")
        )
        stop_words = join_lookup(words, self._table, ["word"])
        return stop_words.groupBy(key).agg(F.collect_set("word").alias("stopped"))


def bucket_hasher() -> HashingTF:
    """Return the transformer that hashes ``terms`` into a vector of per-bucket ``counts``."""
    return HashingTF(inputCol="terms", outputCol="counts", numFeatures=BUCKETS)


def bucket_counts(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per document and non-empty hash bucket, with its ``term_count``.

    The input may have a precomputed ``counts`` vector instead of ``terms``.
    """
    hashed = (
        bucket_hasher().transform(documents)
        if "terms" in documents.columns
        else documents
    )
    return hashed.select(*keep_cols, F.inline(sparse_entries(F.col("counts")))).select(
        *keep_cols,
        F.col("index").alias("bucket"),
        F.col("value").cast("bigint").alias("term_count"),
    )


def fit_bucket_weights(documents: DataFrame) -> DataFrame:
    """Return the ``idf`` of each non-empty bucket."""
    frequencies = bucket_counts(documents).groupBy("bucket").count()
    idf = inverse_document_frequency(F.col("count"), row_count(documents))
    return frequencies.select("bucket", idf.alias("idf"))


def compute_bucket_tfidf(
    documents: DataFrame, key: str, weights: DataFrame
) -> DataFrame:
    """Multiply each document's bucket counts by the IDF ``weights``; unseen buckets get zero."""
    weight = F.col("term_count") * F.coalesce("idf", F.lit(0.0))
    # The weights have at most one row per bucket, so they are small enough to broadcast.
    return (
        bucket_counts(documents, key)
        .join(F.broadcast(weights), "bucket", "left")
        .select(key, "bucket", "term_count", weight.alias("weight"))
    )


def term_frequencies(documents: DataFrame, *group_cols: str) -> DataFrame:
    """Return each term's ``occurrences`` and document frequency (``df``) per group."""
    return (
        explode_occurrences(documents.select(*group_cols, "terms"), "terms", "term")
        .groupBy(*group_cols, "term")
        .agg(count_occurrences().alias("occurrences"), count_source_rows().alias("df"))
    )


def build_vocabulary(documents: DataFrame) -> DataFrame:
    """Return every term with its ``occurrences``, ``df`` and ``idf``."""
    idf = inverse_document_frequency(F.col("df"), row_count(documents))
    return term_frequencies(documents).withColumn("idf", idf)


def term_counts(documents: DataFrame, key: str) -> DataFrame:
    """Count each distinct term per document by run-length encoding the sorted terms."""
    sorted_terms = F.col("ordered")
    run_ends = F.filter(
        F.sequence(F.lit(0), F.size(sorted_terms)),
        lambda i: ~F.get(sorted_terms, i).eqNullSafe(F.get(sorted_terms, i + 1)),
    )
    runs = (
        documents.select(key, F.sort_array("terms").alias("ordered"))
        .withColumn("ends", run_ends)
        .select(
            key,
            F.inline(
                F.transform(
                    "ends",
                    lambda end, run_index: F.struct(
                        F.get(sorted_terms, end).alias("term"),
                        (
                            end - F.coalesce(F.get("ends", run_index - 1), F.lit(-1))
                        ).alias("length"),
                    ),
                )
            ),
        )
    )
    return runs.select(key, "term", F.col("length").cast("bigint").alias("term_count"))


def compute_term_tfidf(documents: DataFrame, key: str) -> DataFrame:
    """Return the TF-IDF weight of each term in each document, without feature hashing."""
    counts = materialize(term_counts(documents, key))
    idf = inverse_document_frequency(F.col("df"), row_count(documents))
    weights = (
        counts.groupBy("term").agg(F.count("*").alias("df")).withColumn("idf", idf)
    )
    weighted = join_lookup(counts, materialize(weights), ["term"], frequency="df")
    return weighted.select(key, "term", "term_count", _tfidf_weight("term_count"))


def top_terms(documents: DataFrame, group_col: str, limit: int = 10) -> DataFrame:
    """Return the terms with the highest positive TF-IDF weight in each group of documents."""
    group_frequencies = materialize(term_frequencies(documents, group_col))
    idf = inverse_document_frequency(F.col("df"), row_count(documents))
    weights = materialize(
        group_frequencies.groupBy("term")
        .agg(F.sum("df").alias("df"), F.count("*").alias("groups"))
        .select("term", "groups", idf.alias("idf"))
    )
    weighted = (
        join_lookup(group_frequencies, weights, ["term"], frequency="groups")
        .select(group_col, "term", "occurrences", _tfidf_weight("occurrences"))
        .filter(F.col("weight") > 0)
    )
    # Weights that differ only by floating-point noise count as ties.
    order = [F.round("weight", 6).desc(), "term"]
    return top_per_group(weighted, [group_col], order, limit).select(
        group_col, "place", "term", "occurrences", "weight"
    )


def describe_buckets(documents: DataFrame, limit: int = 3) -> DataFrame:
    """Summarize each non-empty bucket with its distinct term count and most frequent terms."""
    by_term = (
        documents.select(F.explode_outer("terms").alias("term"))
        .dropna()
        .groupBy("term")
    )
    totals = by_term.agg(F.count("*").alias("occurrences")).withColumn(
        "terms", F.array("term")
    )
    terms = bucket_counts(totals, "term", "occurrences")
    bucket_stats = terms.groupBy("bucket").agg(
        F.count("*").alias("distinct_terms"), F.sum("occurrences").alias("occurrences")
    )
    bucket_top_terms = (
        top_per_group(terms, ["bucket"], [F.desc("occurrences"), "term"], limit)
        .groupBy("bucket")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias(
                "top_terms"
            ),
            F.max("occurrences").alias("top_occurrences"),
        )
    )
    top_share = F.col("top_occurrences") / F.col("occurrences")
    return bucket_stats.join(bucket_top_terms, "bucket").select(
        *bucket_stats.columns, "top_terms", top_share.alias("top_share")
    )


def with_readable_words(topics: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``readable_words`` by mapping each bucket in ``topic_words`` to its most frequent term.

    Many rows share the same bucket list, so each distinct list is mapped only once.
    """
    word_lookup = describe_buckets(documents, 1).select(
        F.col("bucket").cast("string").alias("piece"),
        F.col("top_terms")[0].alias("word"),
    )
    lists = topics.groupBy("topic_words").agg(F.count("*").alias("uses"))
    buckets = lists.select(
        "*", F.posexplode(F.split("topic_words", ",")).alias("place", "piece")
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    decoded = (
        join_lookup(buckets, materialize(word_lookup), ["piece"], "left")
        .groupBy("topic_words", "uses")
        .agg(F.array_join(ordered_words, ",", UNKNOWN_WORDS).alias("readable_words"))
    )
    return join_lookup(
        topics, materialize(decoded), ["topic_words"], "left", "uses"
    ).drop("uses")


def vocabulary_growth(documents: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct term counts by arrival date.

    The cumulative estimate merges one HyperLogLog sketch per day, which avoids shuffling terms.
    """
    daily_stats = (
        documents.select(utc_day(F.col("arrived_at")).alias("day"), "terms")
        .select("day", F.posexplode_outer("terms").alias("place", "term"))
        .groupBy("day")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("documents"),
            F.count("term").alias("term_occurrences"),
            F.hll_sketch_agg("term", _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("day"))
    return daily_stats.select(
        "day",
        "documents",
        "term_occurrences",
        F.hll_sketch_estimate("sketch").alias("distinct_terms"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_terms_so_far"),
    )


def _tfidf_weight(count_col: str) -> Column:
    return (F.col(count_col) * F.col("idf")).alias("weight")
