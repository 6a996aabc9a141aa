"""User searches that filter articles by a regex on the raw title and by sentiment."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from newsweir.functions import patterns
from newsweir.operators.lookups import collect_if_small
from newsweir.operators.ranking import top_per_group
from newsweir.operators.rows import row_count, union_all, with_computed_once
from newsweir.schemas import ARTICLE_FIELDS
from newsweir.storage import materialize

ANY_SENTIMENT = "All"

# Maximum number of searches to inline into a single scan of the articles.
SEARCHES_PER_SCAN = 200

# Target size of an article block when searches are joined, including a fixed per-row overhead.
BLOCK_BYTES = 16 << 20
_ROW_BYTES = 64


def filter_feed(
    articles: DataFrame, keyword: str | None = None, sentiment: str = ANY_SENTIMENT
) -> DataFrame:
    """Return the articles that match a search, with the total match count in ``shown``.

    Null article fields become empty strings. An empty keyword, or the sentiment ``All``, disables
    that filter.

    Raises:
        ValueError: If the keyword is an invalid or unsupported regular expression.
    """
    if keyword:
        regex_check = articles.sparkSession.range(0, 1, 1, 1).filter(
            patterns.is_valid_regex(F.lit(keyword))
        )
        if regex_check.isEmpty() or patterns.is_unsupported(keyword):
            raise ValueError(f"The keyword {keyword!r} is no valid regular expression.")
        articles = articles.filter(patterns.matches_pattern(F.col("title"), keyword))
    if sentiment != ANY_SENTIMENT:
        labelled = with_computed_once(articles, "sentiment", F.col("sentiment"))
        articles = labelled.filter(F.col("sentiment") == sentiment)
    return articles.fillna("", list(ARTICLE_FIELDS)).withColumn(
        "shown", row_count(articles)
    )


class SearchMatcher:
    """Matches articles against a table of searches.

    Regex patterns have no join key, so they are inlined as literals: each is compiled once per
    task and the articles are not shuffled. With more than ``per_scan`` searches, the table is
    joined to each block of articles instead, which shuffles the articles once per matcher.

    A search with an invalid regex matches nothing and does not raise an error.
    """

    def __init__(self, searches: DataFrame, per_scan: int = SEARCHES_PER_SCAN):
        pattern = F.nullif(F.col("keyword"), F.lit(""))
        searches = searches.select(
            "search_id",
            F.col("sentiment").alias("wanted"),
            pattern.alias("pattern"),
            (pattern.isNull() | patterns.is_valid_regex(pattern)).alias("valid"),
        )
        inlined = collect_if_small(searches.filter("valid"), per_scan)
        if inlined is None:
            searches = searches.withColumn(
                "matcher", patterns.select_matcher(F.col("pattern"))
            )
            is_supported = F.col("matcher").isNotNull()
        else:
            inlined = [
                row for row in inlined if not patterns.is_unsupported(row.pattern or "")
            ]
            is_supported = F.col("search_id").isin([row.search_id for row in inlined])
        self._searches = searches.withColumn("valid", F.col("valid") & is_supported)
        self._few = inlined

    def matches(self, articles: DataFrame) -> DataFrame:
        """Return one row per article and matching search, adding ``search_id``."""
        if self._few is None:
            return _join_searches(articles, self._searches.filter("valid"))
        return _apply_inline_searches(articles, self._few)

    def counts(self, articles: DataFrame) -> DataFrame:
        """Count the articles that match each search; the count is null for an invalid search."""
        totals = (
            self.matches(articles.select("title", "sentiment"))
            .groupBy("search_id")
            .count()
        )
        match_count = F.when(F.col("valid"), F.coalesce("count", F.lit(0)))
        return self._searches.join(totals, "search_id", "left").select(
            "search_id", match_count.alias("shown")
        )

    def previews(self, articles: DataFrame, limit: int = 10) -> DataFrame:
        """Return the first ``limit`` matches for each search, ordered by ``headline_no``."""
        preview_cols = ("headline_no", "title", "sentiment")
        matches = self.matches(articles.select(*preview_cols))
        return top_per_group(matches, ["search_id"], ["headline_no"], limit).select(
            "search_id", "place", *preview_cols
        )


def _apply_inline_searches(articles: DataFrame, searches: Iterable[Row]) -> DataFrame:
    hits = [
        F.when(_matches_search(row.pattern, row.wanted), row.search_id)
        for row in searches
    ]
    exploded = articles.withColumn(
        "search_id", F.explode(F.array(*hits).cast("array<bigint>"))
    )
    return exploded.filter(F.col("search_id").isNotNull())


def _join_searches(articles: DataFrame, searches: DataFrame) -> DataFrame:
    """Join every search to each block of articles, filtering out non-matches within the task."""
    searches = materialize(searches)
    with_ids = materialize(
        articles.withColumn("_serial", F.monotonically_increasing_id())
    )
    total_bytes = F.coalesce(
        F.sum(F.octet_length("title")), F.lit(0)
    ) + _ROW_BYTES * F.count("*")
    parallelism = articles.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        parallelism, math.ceil(with_ids.agg(total_bytes).first()[0] / BLOCK_BYTES)
    )
    salted = with_ids.withColumn("_block", F.pmod(F.hash("_serial"), F.lit(num_blocks)))
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def find_matches(matcher: str) -> DataFrame:
        replicated = searches.filter(F.col("matcher") == matcher).withColumn(
            "_block", block_ids
        )
        title_matches = patterns.matches_pattern_with(
            matcher, F.col("title"), F.col("pattern")
        )
        # Repartition explicitly: Spark sizes tasks by bytes, which underestimates the work here.
        left, right = (
            df.repartitionById(num_blocks, "_block") for df in (replicated, salted)
        )
        # A sort-merge join holds each left row fixed while scanning the right rows for that key.
        return (
            left.join(right.hint("merge"), "_block")
            .filter(F.col("wanted").isin(F.lit(ANY_SENTIMENT), F.col("sentiment")))
            .filter(F.col("pattern").isNull() | title_matches)
            .select(*articles.columns, "search_id")
        )

    return union_all(map(find_matches, patterns.MATCHERS))


def _matches_search(pattern: str | None, wanted: str) -> Column:
    cond = F.lit(True) if wanted == ANY_SENTIMENT else F.col("sentiment") == wanted
    return (
        cond
        if pattern is None
        else cond & patterns.matches_pattern(F.col("title"), pattern)
    )
