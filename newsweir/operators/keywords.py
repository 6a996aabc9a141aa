"""Keyword statistics over articles.

Ties are broken by first occurrence: by ``headline_no``, then by position in the title.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweir.functions.dates import publication_day
from newsweir.functions.text import extract_title_keywords
from newsweir.operators.ranking import rank_all, top_per_group, top_rows
from newsweir.operators.rows import (
    count_source_rows,
    count_occurrences,
    explode_occurrences,
)

TOP_KEYWORDS = 10

# A frequent-items sketch of this size has a maximum error of 0.03% of all occurrences.
SKETCH_ITEMS = 10_000

# Partial sketches are first merged in this many groups, so no single task has to merge them all.
_SKETCH_GROUPS = 1000


def frequency_order() -> list[Column]:
    """Return the keyword sort order: ``occurrences`` descending, then ``first_seen`` ascending."""
    return [F.desc("occurrences"), F.asc("first_seen")]


def count_keywords(articles: DataFrame, *group_cols: str) -> DataFrame:
    """Return each keyword's occurrence count, article count and first occurrence per group."""
    tokenized = articles.select(
        *group_cols, "headline_no", _keywords().alias("keywords")
    )
    headline_no_if_first = F.when(
        F.col("first_place").isNotNull(), F.col("headline_no")
    )
    first_seen = F.struct(
        F.min("headline_no").alias("headline_no"),
        F.min_by("first_place", headline_no_if_first).alias("place"),
    )
    return (
        explode_occurrences(tokenized, "keywords", "keyword")
        .groupBy(*group_cols, "keyword")
        .agg(
            count_occurrences().alias("occurrences"),
            count_source_rows().alias("articles"),
            first_seen.alias("first_seen"),
        )
    )


def rank_keywords(articles: DataFrame) -> DataFrame:
    """Rank all keywords by frequency."""
    return rank_all(count_keywords(articles), frequency_order()).select(
        "keyword",
        "occurrences",
        "articles",
        F.col("first_seen.headline_no").alias("first_headline_no"),
        "place",
    )


def top_keywords(articles: DataFrame, limit: int = TOP_KEYWORDS) -> DataFrame:
    """Return the most frequent keywords.

    Articles read from files are numbered per ``source_file``, so ties are broken by file name
    first.
    """
    if "source_file" in articles.columns:
        counts = (
            count_keywords(articles, "source_file")
            .groupBy("keyword")
            .agg(
                F.sum("occurrences").alias("occurrences"),
                F.min(F.struct("source_file", "first_seen")).alias("first_seen"),
            )
        )
    else:
        counts = count_keywords(articles)
    return top_rows(counts, frequency_order(), limit).select(
        "place", "keyword", "occurrences"
    )


def top_keywords_per_sentiment(
    articles: DataFrame, limit: int = TOP_KEYWORDS
) -> DataFrame:
    """Return the most frequent keywords for each sentiment."""
    counts = count_keywords(articles, "sentiment")
    return top_per_group(counts, ["sentiment"], frequency_order(), limit).select(
        "sentiment", "place", "keyword", "occurrences"
    )


def rising_keywords(articles: DataFrame, limit: int = TOP_KEYWORDS) -> DataFrame:
    """Return the keywords with the largest day-over-day increase for each publication day."""
    counts = (
        articles.withColumn("day", publication_day(F.col("time")))
        .filter(F.col("day").isNotNull())
        .select("day", F.explode(_keywords()).alias("keyword"))
        .groupBy("day", "keyword")
        .agg(F.count("*").alias("occurrences"))
    )
    prev_day = (
        Window.partitionBy("keyword").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    increases = (
        counts.withColumn(
            "previous", F.coalesce(F.sum("occurrences").over(prev_day), F.lit(0))
        )
        .withColumn("rise", F.col("occurrences") - F.col("previous"))
        .filter(F.col("rise") > 0)
    )
    return top_per_group(increases, ["day"], [F.desc("rise"), "keyword"], limit).select(
        "day", "place", "keyword", "occurrences", "previous", "rise"
    )


def approx_frequent_keywords(
    articles: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Estimate which keywords make up at least ``min_share`` of all occurrences.

    Each task keeps one mergeable sketch, so neither memory nor shuffle grows with the vocabulary.
    """
    max_tracked = F.lit(SKETCH_ITEMS)
    k = F.lit(min(SKETCH_ITEMS, math.ceil(2 / min_share)))
    sketch = F.call_function("approx_top_k_accumulate", F.col("keyword"), max_tracked)
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    return (
        articles.select(F.explode(_keywords()).alias("keyword"))
        .groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("occurrences"))
        .groupBy(F.lit("all"))
        .agg(merged.alias("sketch"), F.sum("occurrences").alias("total_occurrences"))
        .select(F.inline(top_k).alias("keyword", "estimate"), "total_occurrences")
        .filter(F.col("estimate") >= min_share * F.col("total_occurrences"))
    )


def _keywords() -> Column:
    return extract_title_keywords(F.col("clean_title"))
