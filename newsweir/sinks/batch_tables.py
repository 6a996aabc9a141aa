"""Parquet tables with one partition per batch.

Partitions are published atomically, and a replayed batch leaves its partition unchanged. This makes
every write idempotent without a transactional table format.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsweir import storage
from newsweir.sources.tables import empty_table

COMPACT_EVERY = 100

# Versions to retain when each batch is a full snapshot, as readers may have just listed older ones.
KEPT_VERSIONS = 10

Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Batch:
    """A micro-batch, identified by its number and the time its stream was first started.

    Numbers reset with a new checkpoint; the start time prevents collisions with earlier partitions.
    """

    first_start: str
    number: int

    @property
    def name(self) -> str:
        """The batch's partition value. Names sort in write order."""
        return f"{self.first_start}-{self.number:010d}"


class BatchTable:
    """An append-only table, partitioned by the column ``batch``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, batch string"

    def write(self, df: DataFrame, batch: str) -> None:
        """Write the table's columns from ``df`` as the given batch, unless it already exists.

        ``df`` is evaluated either way, because that is what updates the streaming state.
        """
        writer = df.select(*self._columns).write
        if self.has(batch):
            writer.format("noop").mode("append").save()
            return
        with storage.publishing(self.spark, self._folder(batch)) as staging_dir:
            writer.parquet(staging_dir)

    def batches(self, before: str | None = None) -> list[str]:
        """List the stored batches in order, optionally only those earlier than ``before``."""
        folders = storage.list_child_names(self.spark, self.path)
        names = [
            name.removeprefix("batch=") for name in folders if name.startswith("batch=")
        ]
        return [name for name in names if before is None or name < before]

    def has(self, batch: str) -> bool:
        """Return whether the batch exists."""
        return storage.exists(self.spark, self._folder(batch))

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or all by default. A table that was never written is empty."""
        folders = list(
            map(self._folder, self.batches() if batches is None else batches)
        )
        if not folders:
            return empty_table(self.spark, self._schema)
        return (
            self.spark.read.schema(self._schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def read_newest(self, before: str | None = None) -> DataFrame:
        """Read the latest batch, for tables in which each batch is a full snapshot."""
        return self.read(self.batches(before)[-1:]).drop("batch")

    def retire(self, batches: Sequence[str]) -> None:
        """Remove the given obsolete batches from the table."""
        for batch in batches:
            storage.retire(self.spark, self._folder(batch))

    def supersede(self, df: DataFrame, batch: str) -> None:
        """Write a new snapshot and remove all but the latest ``KEPT_VERSIONS``."""
        self.write(df, batch)
        self.retire(self.batches()[:-KEPT_VERSIONS])

    def _folder(self, batch: str) -> str:
        return f"{self.path}/batch={batch}"


class MergedTable:
    """A merge-on-read table with one row per key, backed by an append-only change log.

    Write cost scales with the changes rather than the table size. Every ``compact_every`` batches
    the table is compacted into a full snapshot, which readers start from. Batches older than the
    previous snapshot are then removed.

    ``merge`` reduces rows to one per key. It must accept its own output as part of its input.
    """

    _WHOLE = "-whole"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Merge,
        compact_every: int = COMPACT_EVERY,
    ):
        self._log = BatchTable(spark, path, schema)
        self._merge = merge
        self._compact_every = compact_every

    def apply(self, changes: DataFrame, batch: Batch) -> None:
        """Upsert ``changes`` into the table. Reapplying a batch has no effect."""
        if (batch.number + 1) % self._compact_every:
            self._log.write(changes, batch.name)
            return
        batch_df = changes.withColumn("batch", F.lit(batch.name))
        snapshot_df = self._merge(
            self.unmerged(before=batch.name).unionByName(batch_df)
        )
        self._log.write(snapshot_df, batch.name + self._WHOLE)
        old_batches = self._log.batches(before=batch.name)
        self._log.retire(
            old_batches[: len(old_batches) - len(self._since_whole(old_batches))]
        )

    def unmerged(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot and subsequent changes, so callers can filter before merging."""
        return self._log.read(self._since_whole(self._log.batches(before)))

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self._merge(self.unmerged())

    def _since_whole(self, names: Sequence[str]) -> list[str]:
        latest_snapshot = max(
            (name for name in names if name.endswith(self._WHOLE)), default=""
        )
        return [name for name in names if name >= latest_snapshot]


def adding_up(*keys: str) -> Merge:
    """Return a merge function that sums every value column, grouped by ``keys``."""

    def merge(df: DataFrame) -> DataFrame:
        count_cols = df.drop(*keys, "batch").columns
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_cols))

    return merge


def newest_wins(*keys: str) -> Merge:
    """Return a merge function that keeps the row from the latest batch for each key."""

    def merge(df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*df.drop(*keys, "batch").columns), "batch")
        return (
            df.groupBy(*keys).agg(latest_row.alias("newest")).select(*keys, "newest.*")
        )

    return merge
