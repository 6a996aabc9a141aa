"""Read and write binary shard files directly from Spark tasks, with a Parquet index.

The index has one row per byte range, with at least ``file``, ``offset`` and ``length`` columns.
Tasks access the files through PyArrow, so the directory must be on a file system that PyArrow
supports: a shared mount, HDFS, S3, GCS or Azure.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir import storage
from newsweir.llm.ragged import run_bounds
from newsweir.llm.tasks import Columns, map_partitions, get_shuffle_partitions

# Ranges that start in the same aligned block of this size can share one read request.
REQUEST_BYTES = 2 << 20

# Reading across a gap up to this size is cheaper than a new request.
GAP_BYTES = 64 << 10


@dataclass
class ShardFile:
    """The output file of a single task attempt."""

    name: str
    stream: pa.NativeFile

    def append(self, content: bytes) -> int:
        """Append ``content`` to the file and return its start offset."""
        offset = self.stream.tell()
        self.stream.write(content)
        return offset


def write_shards(
    df: DataFrame,
    output_dir: str,
    suffix: str,
    write_func: Callable[[Iterator[pa.RecordBatch], ShardFile], Iterable[Columns]],
    index_schema: str,
) -> None:
    """Write each partition to a shard using ``write_func``, which yields the shard's index rows.

    Each task attempt writes its own file. Spark commits the index rows of one attempt, and only
    files listed in the index are kept, so failed or retried tasks leave no orphan files.
    """
    spark = df.sparkSession
    storage.make_folder(spark, f"{output_dir}/shards")
    with storage.draft_beside(spark, f"{output_dir}/shards") as staging_dir:
        storage.make_folder(spark, staging_dir)

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            if (first_batch := next(batches, None)) is None:
                return
            name = f"{TaskContext.get().partitionId():06d}-{uuid4().hex[:12]}{suffix}"
            file_system, path = _locate(f"{staging_dir}/{name}")
            with closing(
                file_system.open_output_stream(path, None, REQUEST_BYTES)
            ) as stream:
                yield from write_func(
                    chain([first_batch], batches), ShardFile(name, stream)
                )

        map_partitions(df, write_partition, index_schema).write.parquet(
            f"{output_dir}/index"
        )
        # Safe to collect: there is at most one file name per task.
        for (name,) in (
            read_index(spark, output_dir, index_schema)
            .select("file")
            .distinct()
            .collect()
        ):
            storage.rename(
                spark, f"{staging_dir}/{name}", f"{output_dir}/shards/{name}"
            )


def read_index(spark: SparkSession, input_dir: str, index_schema: str) -> DataFrame:
    """Read the Parquet index of a shard directory."""
    return spark.read.schema(index_schema).parquet(f"{input_dir}/index")


def read_ranges(
    entries: DataFrame,
    input_dir: str,
    parse_func: Callable[[pa.RecordBatch, list[memoryview]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Read the byte ranges in ``entries`` and pass the index rows and bytes to ``parse_func``.

    Ranges are sorted, and nearby ones are coalesced into one request. Work is partitioned by
    request rather than by file, so many tasks can read one large file in parallel.
    """
    spark = entries.sparkSession
    shards_dir = storage.qualify_path(spark, f"{input_dir}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, path = _locate(shards_dir)
        for request in chain.from_iterable(map(coalesce_ranges, batches)):
            starts = request["offset"].to_numpy()
            ends = starts + request["length"].to_numpy()
            with file_system.open_input_file(f"{path}/{request['file'][0]}") as file:
                buffer = memoryview(file.read_at(ends.max() - starts[0], starts[0]))
            spans = zip(starts - starts[0], ends - starts[0], strict=True)
            yield from parse_func(request, [buffer[start:end] for start, end in spans])

    offset_bucket = F.floor(F.col("offset") / REQUEST_BYTES)
    partitioned_df = entries.repartition(
        get_shuffle_partitions(spark), "file", offset_bucket
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions("file", "offset"), read_partition, schema
    )


def coalesce_ranges(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows, already sorted by file and offset, into one batch per read request."""
    starts = entries["offset"].to_numpy()
    ends = starts + entries["length"].to_numpy()
    gap_group_ids = np.cumsum(starts - np.roll(ends, 1) > GAP_BYTES)
    file_ids = entries["file"].dictionary_encode().indices.to_numpy()
    for start_row, end_row in pairwise(
        run_bounds(file_ids, starts // REQUEST_BYTES, gap_group_ids)
    ):
        yield entries.slice(start_row, end_row - start_row)


def _locate(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{path}"
    )
