"""Replay an archived table through a streaming job, to backfill history or test recovery.

The table is read in place, one range of rows at a time. The job is started for each range and
stops once it has caught up, so every replay also resumes from a checkpoint.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.operators.rows import union_all
from newsweir.sinks.batch_tables import Batch
from newsweir.sources.tables import read_table, stream_table
from newsweir.storage import scratch_folder
from newsweir.streaming.job import StreamJob, StreamSettings


@dataclass(frozen=True)
class Archive:
    """A table in a data directory, ordered by a non-null timestamp or numeric column.

    Set ``spread`` for jobs with heavy per-row work, to distribute each range across all cores.
    """

    spark: SparkSession
    data_dir: str
    name: str
    order: str = "arrived_at"
    spread: bool = False

    def replay(self, job: StreamJob, parts: int = 2) -> None:
        """Run a job over the whole table, in up to ``parts`` batches of roughly equal size."""
        settings = new_stream_settings(self.spark)
        for stream in self.stages(even_ranges(self.read(), self.order, parts)):
            job.run(stream, settings)

    def read(self) -> DataFrame:
        """Read the table as a static DataFrame."""
        return read_table(self.spark, self.data_dir, self.name)

    def stages(self, ranges: Sequence[Column]) -> list[DataFrame]:
        """Return cumulative streams covering the first range, the first two ranges, and so on.

        Spark tracks a source's progress per file, but ranges do not align with file boundaries.
        Each range is therefore a separate source that exposes no files until its stage is reached.
        """
        table_args = (self.spark, self.data_dir, self.name)
        parts = len(ranges) if self.spread else 1
        active, inactive = (
            [
                stream_table(*table_args, visible, parts).filter(predicate)
                for predicate in ranges
            ]
            for visible in (True, False)
        )
        return [
            union_all(active[:count] + inactive[count:])
            for count in range(1, len(ranges) + 1)
        ]


def even_ranges(table: DataFrame, order: str, parts: int) -> list[Column]:
    """Return up to ``parts`` predicates that split a table into ranges of roughly equal size."""
    is_timestamp = dict(table.dtypes)[order] == "timestamp"
    fractions = [part / parts for part in range(1, parts)]
    quantiles = F.percentile_approx(
        F.unix_micros(order) if is_timestamp else order, fractions
    )
    bounds = table.agg(quantiles).first()[0] if fractions else None
    if not bounds:
        return [F.lit(True)]
    bounds = [
        F.timestamp_micros(F.lit(bound)) if is_timestamp else bound
        for bound in sorted(set(bounds))
    ]
    order_col = F.col(order)
    inner_ranges = [
        (order_col > low) & (order_col <= high) for low, high in pairwise(bounds)
    ]
    return [order_col <= bounds[0], *inner_ranges, order_col > bounds[-1]]


def period_filters(order: str, starts: Sequence[datetime]) -> list[Column]:
    """Return predicates for the time before ``starts[0]`` and the period beginning at each start."""
    time_col = F.col(order)
    inner_ranges = [
        (time_col >= start) & (time_col < end) for start, end in pairwise(starts)
    ]
    return [time_col < starts[0], *inner_ranges, time_col >= starts[-1]]


def new_stream_settings(spark: SparkSession) -> StreamSettings:
    """Return settings for a fresh run, with its checkpoint in a scratch directory."""
    return StreamSettings(scratch_folder(spark, "progress"), until_caught_up=True)


def run_with_crash(job: StreamJob, stream: DataFrame, settings: StreamSettings) -> None:
    """Run a job, fail it after a batch is written but before it is committed, then restart it."""
    failing_job = _FailAfterStoreJob(job)
    try:
        failing_job.run(stream, settings)
    except StreamingQueryException:
        if not failing_job.has_stored:
            raise
    job.run(stream, settings)


class _FailAfterStoreJob(StreamJob):
    """Wraps a job and injects a failure right after it writes a batch."""

    def __init__(self, job: StreamJob):
        self._job = job
        self.output_mode = job.output_mode
        self.has_stored = False

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._job.transform(stream)

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        self._job.store(batch_df, batch)
        self.has_stored = True
        raise InterruptedError(
            f"Stopped on purpose after storing batch {batch.number}."
        )
