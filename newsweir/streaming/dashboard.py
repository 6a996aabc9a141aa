"""Streaming jobs that update the dashboard's tables and metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir import schemas, storage
from newsweir.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    valid_epoch_or_null,
)
from newsweir.functions.text import extract_title_keywords
from newsweir.operators import articles, keywords
from newsweir.operators.messages import ARRIVAL_ORDER, decode_objects
from newsweir.operators.ranking import top_rows
from newsweir.operators.rows import with_computed_once
from newsweir.operators.search import SearchMatcher
from newsweir.sinks.batch_tables import Batch, BatchTable, MergedTable, newest_wins
from newsweir.sinks.files import write_article_csv
from newsweir.sources.lines import assemble_csv_records
from newsweir.streaming.job import AppendingJob, StreamJob


class HeadlineLabeler(AppendingJob):
    """Incrementally labels numbered headline lines and appends them to ``<output>/articles``."""

    schema = f"line_no bigint, {schemas.string_schema(schemas.ARTICLE_FIELDS)}"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, f"{output}/articles")
        self.badly_quoted = BatchTable(
            spark, f"{output}/badly_quoted", schemas.HEADLINE_LINES
        )

    def store(self, df: DataFrame, batch: Batch) -> None:
        headlines_df, malformed_df = articles.parse_lines(df)
        super().store(articles.label(headlines_df), batch)
        self.badly_quoted.write(malformed_df, batch.name)


class CsvLabeler(StreamJob):
    """Incrementally labels raw CSV files, such as the story archiver's output.

    Takes a stream of physical lines and writes one directory of CSV files with headers to
    ``<output>/processed`` per micro-batch.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.processed = f"{output}/processed"
        schema = "source_file string, headline_no bigint, line string"
        self.badly_quoted = BatchTable(spark, f"{output}/badly_quoted", schema)

    def store(self, df: DataFrame, batch: Batch) -> None:
        spark = df.sparkSession
        batch_path = f"{self.processed}/batch={batch.name}"
        if storage.exists(spark, batch_path):
            return
        headlines_df, malformed_df = articles.parse_lines(assemble_csv_records(df))
        self.badly_quoted.write(malformed_df, batch.name)
        with storage.publishing(spark, batch_path) as staging_path:
            write_article_csv(articles.label(headlines_df), staging_path)


class LiveTotals(AppendingJob):
    """Publishes the article totals and sentiment percentages after every micro-batch."""

    schema = (
        "total bigint, positive bigint, negative bigint, neutral bigint, "
        "positive_pct string, negative_pct string"
    )
    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return articles.totals(_decode_articles(stream_df))

    def store(self, df: DataFrame, batch: Batch) -> None:
        self.table.supersede(df, batch.name)

    def read(self) -> DataFrame:
        """Read the latest totals and percentages."""
        return self.table.read_newest()


class LiveKeywords(AppendingJob):
    """Publishes the most frequent keywords after every micro-batch.

    Counts never decrease, so the new top keywords must come from the previous top keywords or those
    updated in this batch. The rest of the vocabulary does not need to be read from the state store.
    """

    schema = (
        "place int, keyword string, occurrences bigint, "
        "first_seen struct<arrived_at: timestamp, message_id: bigint, position: int>"
    )
    output_mode = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        exploded_keywords = F.posexplode(extract_title_keywords(F.col("clean_title")))
        return (
            _decode_articles(stream_df)
            .select(*ARRIVAL_ORDER, exploded_keywords.alias("position", "keyword"))
            .groupBy("keyword")
            .agg(
                F.count("*").alias("occurrences"),
                F.min(F.struct(*ARRIVAL_ORDER, "position")).alias("first_seen"),
            )
        )

    def store(self, df: DataFrame, batch: Batch) -> None:
        candidates_df = (
            df.unionByName(self.table.read_newest(before=batch.name).drop("place"))
            .groupBy("keyword")
            .agg(
                F.max("occurrences").alias("occurrences"),
                F.min("first_seen").alias("first_seen"),
            )
        )
        top_keywords_df = top_rows(
            candidates_df, keywords.frequency_order(), keywords.TOP_KEYWORDS
        )
        self.table.supersede(top_keywords_df, batch.name)

    def read(self) -> DataFrame:
        """Read the latest top keywords."""
        return self.table.read_newest().drop("first_seen")


class HourlySentiment(StreamJob):
    """Counts articles by publication hour and sentiment.

    There is no watermark, so late data is never dropped. State grows by three rows per hour.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        schema = "hour_start timestamp, sentiment string, articles bigint, late bigint"
        self.table = MergedTable(
            spark, output, schema, newest_wins("hour_start", "sentiment")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        epoch_seconds = F.coalesce(
            valid_epoch_or_null(F.col("timestamp")), valid_epoch_or_null(F.col("time"))
        )
        published_at = F.coalesce(F.timestamp_seconds(epoch_seconds), "arrived_at")
        delay_micros = micros_between(F.col("published_at"), F.col("arrived_at"))
        articles_df = _decode_articles(stream_df, timestamp="bigint", time="bigint")
        return (
            with_computed_once(articles_df, "published_at", published_at)
            .groupBy(
                F.window("published_at", "1 hour")["start"].alias("hour_start"),
                "sentiment",
            )
            .agg(
                F.count("*").alias("articles"),
                F.count_if(delay_micros > SECONDS_PER_HOUR * MICROS_PER_SECOND).alias(
                    "late"
                ),
            )
        )

    def store(self, df: DataFrame, batch: Batch) -> None:
        self.table.apply(df, batch)


class SearchAlerts(AppendingJob):
    """Appends one row for each match between an incoming story and a search.

    Searches with an empty keyword are excluded because they would alert on every story.
    """

    schema = "search_id bigint, message_id bigint, title string, sentiment string"

    def __init__(self, spark: SparkSession, output: str, searches: DataFrame):
        super().__init__(spark, output)
        self._searches = SearchMatcher(searches.filter(F.col("keyword") != ""))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _decode_articles(stream_df).select("message_id", "title", "sentiment")

    def store(self, df: DataFrame, batch: Batch) -> None:
        super().store(self._searches.matches(df), batch)


def _decode_articles(messages_df: DataFrame, **extra_fields: str) -> DataFrame:
    return articles.label(
        decode_objects(messages_df, {"title": "string", **extra_fields})
    )
