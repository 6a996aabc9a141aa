"""Headline pipeline: raw CSV to processed CSV, to JSON records, to dashboard metrics.

Keyword ties are broken by first occurrence. For that to match feed order, every step must sort its
output, which ``keep_order`` enables. Without it, these steps avoid a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir import storage
from newsweir.operators import articles, keywords
from newsweir.schemas import ARTICLE_FIELDS
from newsweir.sinks.files import write_json_records, write_processed_csv, write_table
from newsweir.sources import feeds, files
from newsweir.streaming.job import StreamSettings
from newsweir.streaming.stories import StoryArchiver, StoryPublisher

PREVIEW_ROWS = 10


def label_headlines(lines: DataFrame, output_dir: str, keep_order: bool = False) -> str:
    """Label raw CSV records, print a preview, and return the path of the processed CSV.

    Overwrites ``<output_dir>/processed`` and ``<output_dir>/badly_quoted``.
    """
    headlines_df, malformed_df = articles.parse_lines(lines)
    processed_path = f"{output_dir}/processed"
    write_processed_csv(
        articles.label(_sort_by_file_order(headlines_df, keep_order)), processed_path
    )
    write_table(malformed_df, f"{output_dir}/badly_quoted")
    processed_df = files.read_processed_csv(lines.sparkSession, processed_path)
    processed_df.select(*ARTICLE_FIELDS).show(PREVIEW_ROWS, truncate=False)
    return processed_path


def export_records(
    spark: SparkSession, processed_path: str, output_dir: str, keep_order: bool = False
) -> str:
    """Export the processed CSV as JSON to ``<output_dir>/records`` and return that path.

    Nulls are replaced with empty strings.
    """
    filled_df = files.read_processed_csv(spark, processed_path).fillna("")
    records_path = f"{output_dir}/records"
    write_json_records(_sort_by_file_order(filled_df, keep_order), records_path)
    return records_path


def summarize_sentiment(spark: SparkSession, processed_path: str) -> DataFrame:
    """Count articles by sentiment. The result is empty if the processed CSV is missing."""
    return articles.count_by_sentiment(files.read_processed_csv(spark, processed_path))


def build_dashboard(records: DataFrame) -> DataFrame:
    """Return one row of dashboard metrics: totals, percentages and top keywords.

    Raises:
        ValueError: If ``sentiment`` is missing or all null, as it is for files that lack the key.
    """
    if "sentiment" not in records.columns or (
        records.filter(F.col("sentiment").isNotNull()).isEmpty()
        and not records.isEmpty()
    ):
        raise ValueError(
            "The article records lack the 'sentiment' column; label them first."
        )
    top_keywords_df = keywords.top_keywords(records).agg(
        F.sort_array(F.collect_list(F.struct("place", "keyword", "occurrences")))
    )
    totals_df = articles.totals(records)
    return totals_df.withColumn("leaders", top_keywords_df.scalar()).select(
        *totals_df.columns,
        F.col("leaders.keyword").alias("top_keywords"),
        F.col("leaders.occurrences").alias("top_counts"),
    )


def run_pipeline(listing_stream: DataFrame, output_dir: str) -> DataFrame:
    """Run the full pipeline on the available polls and return the dashboard.

    Reruns process new polls without creating duplicates: the two streaming steps resume from their
    checkpoints in ``output_dir``, and the batch steps overwrite their output.
    """
    spark = listing_stream.sparkSession

    def build_stream_settings(step: str) -> StreamSettings:
        return StreamSettings(f"{output_dir}/progress/{step}", until_caught_up=True)

    messages_path = f"{output_dir}/messages"
    archiver = StoryArchiver(spark, output_dir, keep_order=True)
    for folder in (messages_path, archiver.raw_csv):
        storage.make_folder(spark, folder)
    StoryPublisher(spark, messages_path).run(
        listing_stream, build_stream_settings("publisher")
    )
    archiver.run(
        feeds.stream_feed(spark, messages_path), build_stream_settings("archiver")
    )
    lines = files.read_raw_lines(spark, archiver.raw_csv)
    processed_path = label_headlines(lines, output_dir, keep_order=True)
    records_path = export_records(spark, processed_path, output_dir, keep_order=True)
    return build_dashboard(files.read_json_records(spark, records_path))


def _sort_by_file_order(records: DataFrame, keep_order: bool) -> DataFrame:
    return records.orderBy(*files.FILE_ORDER) if keep_order else records
