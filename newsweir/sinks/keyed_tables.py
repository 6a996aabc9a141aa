"""Batch tables whose key lookups stay fast as batches accumulate.

Size-tiered compaction merges small folders into larger ones, so the folder count is logarithmic in
the table size. A compacted folder is sharded by key hash into sorted files with Bloom filters, so
a lookup opens one of its files per key and skips most of that file.

A compacted folder is published atomically, with a manifest of the folders it replaces and the
batches it contains. Readers then skip the replaced folders, whether or not they have been removed
yet, and replayed batches are still detected.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir import storage
from newsweir.operators.lookups import filter_by_keys, collect_if_small
from newsweir.sinks.batch_tables import BatchTable
from newsweir.sources.tables import empty_table

# Number of similarly sized folders that triggers compaction of a tier.
TIER_FOLDERS = 8
FILE_BYTES = 128 << 20

# Lookups of up to this many keys use file pruning; larger ones join against a table scan.
SOUGHT_KEYS = 1000

_LOWEST_TIER_BYTES = 1 << 20
_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class _FolderMetadata:
    """Metadata for a partition folder. Folders are immutable once published."""

    name: str
    size: int
    files: list[str]
    batches: frozenset[str]
    replaces: Sequence[str] = ()
    shards: int | None = None

    def files_for(self, hashes: Sequence[int]) -> list[str]:
        if self.shards is None:
            return self.files
        shard_ids = {key_hash % self.shards for key_hash in hashes}
        return [name for name in self.files if int(name.split("-")[1]) in shard_ids]


class KeyedTable(BatchTable):
    """An append-only table optimized for lookups on the string column ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        file_bytes: int = FILE_BYTES,
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._file_bytes = file_bytes
        self._described: dict[str, _FolderMetadata] = {}

    def batches(self, before: str | None = None) -> list[str]:
        names = sorted(name for folder in self._current() for name in folder.batches)
        return [name for name in names if before is None or name < before]

    def has(self, batch: str) -> bool:
        return any(batch in folder.batches for folder in self._current())

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        if batches is None:
            return self._scan([folder.name for folder in self._current()])
        folder_names = [
            f.name for f in self._current() if not f.batches.isdisjoint(batches)
        ]
        return self._scan(folder_names).filter(F.col("batch").isin(*batches))

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``wanted``."""
        keys = wanted.select(self._key).dropna()
        rows = collect_if_small(
            keys.select(F.hex(self._key), F.xxhash64(self._key)), SOUGHT_KEYS
        )
        if rows is None:
            return filter_by_keys(self.read(), keys, self._key)
        if not rows:
            return self._scan([])
        hex_keys, hashes = zip(*rows, strict=True)
        files = [
            f"{f.name}/{name}" for f in self._current() for name in f.files_for(hashes)
        ]
        # Building the IN list as a SQL string takes one JVM call instead of one per key.
        in_list = ", ".join(f"string(X'{hex_key}')" for hex_key in set(hex_keys))
        return self._scan(files).filter(f"{self._key} IN ({in_list})")

    def tidy(self) -> None:
        """Compact each full tier and shard any batch that exceeds the target file size."""
        self.retire_replaced()
        while candidates := self._due():
            self._merge(candidates)
            self.retire_replaced()

    def compact(self) -> None:
        """Compact the whole table into one folder. If interrupted, rerun it to finish."""
        self.merge_all()
        self.retire_replaced()

    def merge_all(self) -> None:
        """Publish one folder that replaces all others. This is the first step of ``compact``."""
        self.retire_replaced()
        folders = self._current()
        if len(folders) > 1 or any(folder.shards is None for folder in folders):
            self._merge(folders)

    def retire_replaced(self) -> None:
        """Remove the folders that compaction has replaced."""
        active_names = {folder.name for folder in self._current()}
        for name in self._described.keys() - active_names:
            storage.retire(self.spark, self._folder(name))

    def _due(self) -> list[_FolderMetadata]:
        tiers = defaultdict(list)
        for folder in self._current():
            if folder.shards is None and folder.size > self._file_bytes:
                return [folder]
            size_ratio = max(folder.size / _LOWEST_TIER_BYTES, 1)
            tiers[int(math.log(size_ratio, TIER_FOLDERS))].append(folder)
        return next((tier for tier in tiers.values() if len(tier) >= TIER_FOLDERS), [])

    def _merge(self, folders: Sequence[_FolderMetadata]) -> None:
        names = [folder.name for folder in folders]
        num_shards = max(
            1, math.ceil(sum(folder.size for folder in folders) / self._file_bytes)
        )
        batches = sorted(name for folder in folders for name in folder.batches)
        manifest = json.dumps(
            {"batches": batches, "replaces": names, "shards": num_shards}
        )
        shard_id = F.pmod(F.xxhash64(self._key), F.lit(num_shards)).cast("int")
        df = self._scan(names).withColumnRenamed("batch", "first_batch")
        writer = (
            df.repartitionById(num_shards, shard_id)
            .sortWithinPartitions(self._key)
            .write
        )
        writer.option(f"parquet.bloom.filter.enabled#{self._key}", "true")
        writer.option("parquet.bloom.filter.adaptive.enabled", "true")
        with storage.publishing(
            self.spark, self._folder(f"merged-{storage.timestamp_name()}")
        ) as staging_dir:
            writer.parquet(staging_dir)
            storage.write_bytes(
                self.spark, f"{staging_dir}/{_MANIFEST}", manifest.encode()
            )

    def _scan(self, names: Sequence[str]) -> DataFrame:
        """Read folders or individual files, with ``batch`` set to each row's original batch."""
        if not names:
            return empty_table(self.spark, self._schema)
        reader = self.spark.read.schema(f"first_batch string, {self._schema}")
        df = reader.option("basePath", self.path).parquet(*map(self._folder, names))
        return df.withColumn("batch", F.coalesce("first_batch", "batch")).drop(
            "first_batch"
        )

    def _current(self) -> list[_FolderMetadata]:
        """List the active folders, excluding those replaced by compaction."""
        cached = self._described
        self._described = {
            x: cached.get(x) or self._describe(x) for x in super().batches()
        }
        replaced = {
            name for folder in self._described.values() for name in folder.replaces
        }
        return [
            folder for name, folder in self._described.items() if name not in replaced
        ]

    def _describe(self, name: str) -> _FolderMetadata:
        folder = self._folder(name)
        contents = storage.list_child_names(self.spark, folder)
        files = [file for file in contents if file.endswith(".parquet")]
        manifest = {"batches": [name]}
        if _MANIFEST in contents:
            manifest = json.loads(
                storage.read_bytes(self.spark, f"{folder}/{_MANIFEST}")
            )
        size = storage.folder_bytes(self.spark, folder)
        batches = frozenset(manifest.pop("batches"))
        return _FolderMetadata(name, size, files, batches, **manifest)
