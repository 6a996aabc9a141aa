"""Streaming sources for message feeds.

A feed is ``kafka://HOST:PORT/TOPIC``, ``jsonl:FOLDER`` for a landing directory of JSON Lines files,
or the path of a landing directory of Parquet message files.

Kafka requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from newsweir import schemas, storage
from newsweir.operators.lookups import broadcast_if_small
from newsweir.sources.lines import SPLIT, read_physical_lines

_KAFKA_PREFIX = "kafka://"
_LINES_PREFIX = "jsonl:"

# A Kafka record's message ID is its partition, shifted left by this many bits, plus its offset.
_OFFSET_BITS = 47


def is_topic(feed: str) -> bool:
    """Return whether a feed is a Kafka topic rather than a directory."""
    return feed.startswith(_KAFKA_PREFIX)


def stream_folder(
    spark: SparkSession, folder: str, schema: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder``, at most ``batch_limit`` files per micro-batch."""
    return _file_reader(spark, batch_limit).schema(schema).parquet(folder)


def stream_lines(
    spark: SparkSession, folder: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream the physical lines of the text files that land under ``folder``."""
    return read_physical_lines(_file_reader(spark, batch_limit), folder)


def stream_feed(
    spark: SparkSession, feed: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream a feed from the beginning. ``batch_limit`` caps the messages or files per batch."""
    if is_topic(feed):
        return _stream_topic(spark, topic_options(feed, "earliest", batch_limit))
    if feed.startswith(_LINES_PREFIX):
        lines_df = stream_lines(spark, feed.removeprefix(_LINES_PREFIX), batch_limit)
        return lines_to_messages(lines_df).drop(*SPLIT)
    return stream_folder(spark, feed, schemas.MESSAGES, batch_limit)


def stream_feed_from_latest(
    spark: SparkSession, feed: str, progress: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream a feed, skipping the backlog that existed when ``progress`` was first used."""
    if is_topic(feed):
        return _stream_topic(spark, topic_options(feed, "latest", batch_limit))
    if feed.startswith(_LINES_PREFIX):
        folder = feed.removeprefix(_LINES_PREFIX)
        lines_df = _skip_existing_files(
            stream_lines(spark, folder, batch_limit), folder, progress
        )
        return lines_to_messages(lines_df).drop(*SPLIT)
    backlog_df = spark.read.schema(schemas.MESSAGES).parquet(
        feed, recursiveFileLookup="true"
    )
    return skip_backlog(stream_feed(spark, feed, batch_limit), backlog_df, progress)


def skip_backlog(
    stream_df: DataFrame, backlog_df: DataFrame, progress: str
) -> DataFrame:
    """Keep only the messages after each log partition's maximum offset in ``backlog_df``.

    The end offsets are saved to ``progress`` on the first run only, so messages that arrive while
    the job is stopped are not skipped.
    """
    end_offsets_df = backlog_df.groupBy("log_partition").agg(
        F.max("log_offset").alias("log_end")
    )
    end_offsets_df = _get_or_create_snapshot(end_offsets_df, f"{progress}/backlog_ends")
    is_new = F.col("log_end").isNull() | (F.col("log_offset") > F.col("log_end"))
    joined_df = stream_df.join(
        broadcast_if_small(end_offsets_df), "log_partition", "left"
    )
    return joined_df.filter(is_new).select(*stream_df.columns)


def send_to_topic(messages: DataFrame, feed: str) -> None:
    """Write messages to a Kafka topic, keyed by message ID since retries can cause duplicates."""
    servers, topic = _parse_topic_address(feed)
    records_df = messages.select(
        F.col("message_id").cast("string").alias("key"), F.col("payload").alias("value")
    )
    records_df.write.format("kafka").option("kafka.bootstrap.servers", servers).save(
        topic=topic
    )


def topic_options(
    feed: str, starting_offsets: str, batch_limit: int | None
) -> dict[str, str]:
    """Return the Kafka reader options for a topic. Lost offsets do not fail the query."""
    servers, topic = _parse_topic_address(feed)
    rate_limit = (
        {} if batch_limit is None else {"maxOffsetsPerTrigger": str(batch_limit)}
    )
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
        **rate_limit,
    }


def records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
    return records_df.select(
        (partition_bits + F.col("offset")).alias("message_id"),
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def lines_to_messages(lines_df: DataFrame) -> DataFrame:
    """Convert physical lines to the message schema, keeping the ``SPLIT`` columns.

    Each file split becomes its own log partition. The arrival time is the file's modification time.
    Message IDs increase within a file, starting from a hash of its path.
    """
    # A split of n bytes contains at most n + 1 lines.
    position = 2 * F.col("split_start") + F.col("place")
    return lines_df.select(
        (F.shiftrightunsigned(F.xxhash64("source_file"), 2) + position).alias(
            "message_id"
        ),
        F.hash(*SPLIT).alias("log_partition"),
        F.col("place").alias("log_offset"),
        F.col("landed_at").alias("arrived_at"),
        F.col("line").alias("payload"),
        *SPLIT,
    )


def _file_reader(spark: SparkSession, batch_limit: int | None) -> DataStreamReader:
    # With the default maxFileAge, Spark skips files a week older than the newest one it has seen.
    reader = spark.readStream.option("recursiveFileLookup", "true").option(
        "maxFileAge", "36500d"
    )
    return (
        reader
        if batch_limit is None
        else reader.option("maxFilesPerTrigger", batch_limit)
    )


def _skip_existing_files(df: DataFrame, folder: str, progress: str) -> DataFrame:
    files_df = df.sparkSession.read.format("binaryFile").load(
        folder, recursiveFileLookup="true"
    )
    paths_df = files_df.select(F.col("_metadata.file_path").alias("source_file"))
    backlog_df = _get_or_create_snapshot(paths_df, f"{progress}/backlog_files")
    return df.join(broadcast_if_small(backlog_df), "source_file", "left_anti")


def _get_or_create_snapshot(df: DataFrame, snapshot_path: str) -> DataFrame:
    """Read the snapshot at ``snapshot_path``, creating it from ``df`` if it does not exist."""
    spark = df.sparkSession
    if not storage.exists(spark, snapshot_path):
        with storage.publishing(spark, snapshot_path) as staging_path:
            df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(snapshot_path)


def _stream_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    return records_to_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def _parse_topic_address(feed: str) -> tuple[str, str]:
    servers, _, topic = feed.removeprefix(_KAFKA_PREFIX).partition("/")
    if not (servers and topic):
        raise ValueError(f"Expected {_KAFKA_PREFIX}HOST:PORT/TOPIC, got {feed!r}.")
    return servers, topic
