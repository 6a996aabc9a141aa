"""Base classes for streaming jobs: settings, checkpointing and micro-batch handling."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsweir import storage
from newsweir.operators.intervals import INTERVAL_SECONDS
from newsweir.sinks.batch_tables import Batch, BatchTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        progress: The checkpoint root for offsets and state. Reusing it resumes the stream.
        interval_seconds: The trigger interval between micro-batches.
        until_caught_up: Process the available data and then stop, instead of waiting for more.
    """

    progress: str
    interval_seconds: int = INTERVAL_SECONDS
    until_caught_up: bool = False

    def trigger(self) -> dict[str, bool | str]:
        """Return the arguments for ``DataStreamWriter.trigger``."""
        if self.until_caught_up:
            return {"availableNow": True}
        return {"processingTime": f"{self.interval_seconds} seconds"}


class StreamJob(ABC):
    """Base class for a streaming query that stores each micro-batch under its batch name.

    Spark replays a batch if the job stopped before committing it. ``store`` then receives the same
    rows under the same batch name, so it must be idempotent.
    """

    output_mode = "append"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def store(self, df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch of the transformed stream."""

    def start(self, stream_df: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it from the checkpoint in ``settings.progress``."""
        spark = stream_df.sparkSession
        first_start = _first_start_time(spark, settings.progress)

        def process_batch(df: DataFrame, batch_id: int) -> None:
            with storage.scratch_scope(spark):
                self.store(df, Batch(first_start, batch_id))
            logger.info("%s stored batch %d.", type(self).__name__, batch_id)

        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**settings.trigger())
            .foreachBatch(process_batch)
            .start(checkpointLocation=f"{settings.progress}/checkpoint")
        )

    def run(self, stream_df: DataFrame, settings: StreamSettings) -> None:
        """Start the job and block until it terminates."""
        query = self.start(stream_df, settings)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class AppendingJob(StreamJob):
    """A job that appends each transformed micro-batch to a table with the declared ``schema``."""

    schema: str

    def __init__(self, spark: SparkSession, output: str):
        self.table = BatchTable(spark, output, self.schema)

    def store(self, df: DataFrame, batch: Batch) -> None:
        self.table.write(df, batch.name)

    def read(self) -> DataFrame:
        """Read all rows written by the job."""
        return self.table.read().drop("batch")


def _first_start_time(spark: SparkSession, progress_dir: str) -> str:
    marker_dir = f"{progress_dir}/first_start"
    if not storage.list_child_names(spark, marker_dir):
        storage.make_folder(spark, f"{marker_dir}/{storage.timestamp_name()}")
    return storage.list_child_names(spark, marker_dir)[0]
