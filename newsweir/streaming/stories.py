"""Story streaming jobs: publishing, archiving, deduplication and edit tracking."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir import schemas, storage
from newsweir.functions.dates import SECONDS_PER_DAY
from newsweir.operators import listings, messages, repeats
from newsweir.operators.lookups import filter_by_keys
from newsweir.sinks.batch_tables import Batch, MergedTable
from newsweir.sinks.files import write_raw_csv
from newsweir.sinks.result_tables import Quarantine
from newsweir.sources import feeds
from newsweir.sources.lines import with_line_numbers
from newsweir.streaming.job import AppendingJob, StreamJob

LOG_ORDER = ("arrived_at", "log_offset", "log_partition")
LOG_PARTITIONS = 256


def deduplicate_stream(
    stream: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Emit only the first row per key, ordered by ``order_cols``. Requires ``update`` output mode.

    ``dropDuplicates`` would keep an arbitrary row within a batch and send all duplicates of a key
    to one task. This aggregation keeps the first row and combines duplicates before the shuffle.
    A key is new if the first and latest batches containing it have the same timestamp.
    """
    value_cols = [name for name in stream.columns if name != key]
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(
            F.min_by(F.struct(*value_cols), F.struct(*order_cols)).alias("first"),
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("latest_batch"),
        )
        .filter(F.col("first_batch") == F.col("latest_batch"))
        .select(key, "first.*")
    )


class StoryPublisher(AppendingJob):
    """Appends each of the listing's top stories once, as JSON, to a file-based log."""

    schema = schemas.MESSAGES
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output: str, partitions: int = LOG_PARTITIONS
    ):
        super().__init__(spark, output)
        self._partitions = partitions
        self._next_offsets: Counter[int] = Counter()
        self._read_up_to = ""

    def transform(self, stream: DataFrame) -> DataFrame:
        return _new_story_messages(stream)

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        # Scan the full log on startup; after that, read only the previous batch.
        if unread := [
            name for name in self.table.batches(batch.name) if name > self._read_up_to
        ]:
            end_offsets_df = (
                self.table.read(unread)
                .groupBy("log_partition")
                .agg(F.max("log_offset") + 1)
            )
            self._next_offsets |= Counter(dict(end_offsets_df.collect()))
            self._read_up_to = unread[-1]
        next_offsets = [
            self._next_offsets[partition] for partition in range(self._partitions)
        ]
        super().store(listings.append_to_log(batch_df, next_offsets), batch)


class TopicPublisher(StreamJob):
    """Publishes each of the listing's top stories once, as JSON, to a broker topic.

    Each sent batch leaves a commit marker in ``marker_dir``, so a batch is only resent if the job
    stops mid-send.
    """

    output_mode = "update"

    def __init__(self, topic: str, marker_dir: str):
        self._topic = topic
        self._receipts = marker_dir

    def transform(self, stream: DataFrame) -> DataFrame:
        return _new_story_messages(stream)

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        marker_path = f"{self._receipts}/{batch.name}"
        if storage.exists(spark, marker_path):
            # The batch must still be evaluated so that its ids are recorded in the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            feeds.send_to_topic(batch_df, self._topic)
            storage.make_folder(spark, marker_path)


class StoryLineLoader(AppendingJob):
    """Loads every line of JSON Lines files as a story, with its source file and line number."""

    schema = (
        "source_file string, line_no bigint, readable boolean, id string, title string, "
        "url string, score int, timestamp bigint, text string"
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        fields = schemas.STORY_FIELDS | {"id": "string"}
        return messages.decode(feeds.lines_to_messages(stream), fields).drop("payload")

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        super().store(
            with_line_numbers(storage.materialize(batch_df), "log_offset"), batch
        )


class StoryArchiver(StreamJob):
    """Appends each well-formed story message to the raw headline CSV in ``<output>/raw``.

    With ``keep_order`` the files preserve log order, at the cost of sorting each batch.
    """

    def __init__(self, spark: SparkSession, output: str, keep_order: bool = False):
        self.raw_csv = f"{output}/raw"
        self.quarantine = Quarantine(spark, f"{output}/unreadable")
        self._keep_order = keep_order

    def transform(self, stream: DataFrame) -> DataFrame:
        decoded_df = messages.decode(
            stream, dict.fromkeys(schemas.HEADLINE_FIELDS, "string")
        )
        return decoded_df.withColumn(
            "payload", F.when(~F.col("readable"), F.col("payload"))
        )

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        try:
            self._archive(batch_df.persist(), batch)
        finally:
            batch_df.unpersist()

    def _archive(self, batch_df: DataFrame, batch: Batch) -> None:
        headlines_df = batch_df.filter("readable")
        if self._keep_order:
            headlines_df = headlines_df.orderBy(*LOG_ORDER)
        spark = batch_df.sparkSession
        batch_dir = f"{self.raw_csv}/{batch.name}"
        if not storage.exists(spark, batch_dir):
            with storage.publishing(spark, batch_dir) as staging_dir:
                write_raw_csv(headlines_df, staging_dir)
        malformed_df = batch_df.filter(~F.col("readable")).withColumn(
            "reason", F.lit("malformed")
        )
        self.quarantine.write(malformed_df, batch.name)


class StoryDeduplicator(AppendingJob):
    """Deduplicates stories by id, no matter how late the duplicates arrive."""

    schema = (
        "id string, message_id bigint, arrived_at timestamp, title string, url string"
    )
    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            messages.decode_stories(stream), "id", messages.ARRIVAL_ORDER
        )


class HorizonDeduplicator(AppendingJob):
    """Drops a story's duplicates for a fixed period after it is emitted, then expires its id.

    Emitted stories go to ``<output>/passed``; unexpired ids are kept in ``<output>/recent``.
    """

    schema = (
        "message_id bigint, id string, arrived_at timestamp, title string, url string"
    )

    def __init__(
        self, spark: SparkSession, output: str, horizon_seconds: int = SECONDS_PER_DAY
    ):
        super().__init__(spark, f"{output}/passed")
        self._horizon = horizon_seconds
        self.recent = MergedTable(
            spark,
            f"{output}/recent",
            "id string, arrived_at timestamp",
            self._forget_expired,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return messages.decode_stories(stream)

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        stories_df = storage.materialize(batch_df)
        seen_df = filter_by_keys(
            self.recent.unmerged(before=batch.name), stories_df, "id"
        )
        deduped_df = repeats.deduplicate_within_period(
            stories_df, repeats.latest_pass_times(seen_df), self._horizon
        )
        super().store(deduped_df, batch)
        self.recent.apply(deduped_df.select("id", "arrived_at"), batch)

    def _forget_expired(self, state_df: DataFrame) -> DataFrame:
        latest_arrival = state_df.agg(F.max("arrived_at")).scalar()
        is_expired = repeats.is_period_expired(
            F.col("arrived_at"), latest_arrival, self._horizon
        )
        return state_df.filter(~is_expired).select("id", "arrived_at")


class StoryTracker(StreamJob):
    """Tracks each story's latest title and score, even when polls arrive out of order."""

    def __init__(self, spark: SparkSession, output: str):
        schema = f"{schemas.STORY_LISTINGS}, first_seen_at timestamp"
        self.table = MergedTable(spark, output, schema, listings.latest_sightings)

    def transform(self, stream: DataFrame) -> DataFrame:
        return listings.filter_fetched(stream).withColumn(
            "first_seen_at", F.col("polled_at")
        )

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.apply(listings.latest_sightings(batch_df), batch)

    def read(self) -> DataFrame:
        """Read the current state of every story."""
        return self.table.read().select(
            "story_id",
            "story.*",
            "first_seen_at",
            F.col("polled_at").alias("last_seen_at"),
        )


def _new_story_messages(polls_df: DataFrame) -> DataFrame:
    entries_df = listings.filter_publishable(polls_df)
    return listings.entries_to_messages(
        deduplicate_stream(entries_df, "story_id", listings.ENTRY_ORDER)
    )
