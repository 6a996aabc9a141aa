"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsweir import schemas, storage

# The minimum compressed size that justifies a task, and the maximum a scan assigns to one task.
_LEAST_TASK_BYTES = 512 << 10
_MOST_TASK_BYTES = 128 << 20


def read_parquet(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema.

    Set ``spread`` for expensive per-row work. A single mid-sized file may have one row group and so
    run as one task; it is then repartitioned to use idle cores. Larger tables are never shuffled.
    """
    df = spark.read.schema(schema).parquet(path)
    return _repartition_scan(df, path) if spread else df


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the table ``name`` from ``data_dir``. See ``read_parquet`` for ``spread``."""
    return read_parquet(
        spark, f"{data_dir}/{name}.parquet", schemas.TABLES[name], spread
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, shown: bool = True, ranges: int = 1
) -> DataFrame:
    """Stream the table ``name`` from ``data_dir``. If ``shown`` is false, no files are matched.

    Set ``ranges`` for expensive per-row work on one of that many row ranges. A range may cover only
    a few of the table's files, so mid-sized ranges are repartitioned to use idle cores.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).option(
        "recursiveFileLookup", "true"
    )
    # A streaming source cannot take a single file path, but accepts a glob matching only that file.
    df = reader.parquet(
        f"{data_dir}/{{{name}}}.parquet", pathGlobFilter="*" if shown else "-"
    )
    return _repartition_scan(df, f"{data_dir}/{name}.parquet", ranges)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from the query plan."""
    fields = StructType.fromDDL(schema).fields
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(null_columns).limit(0)


def _repartition_scan(df: DataFrame, path: str, ranges: int = 1) -> DataFrame:
    num_bytes = storage.file_bytes(df.sparkSession, path)
    if num_bytes is None and ranges > 1 and storage.exists(df.sparkSession, path):
        num_bytes = storage.folder_bytes(df.sparkSession, path) // ranges
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        num_bytes is not None
        and 2 * _LEAST_TASK_BYTES <= num_bytes < num_cores * _MOST_TASK_BYTES
    ):
        return df.repartition(min(num_cores, num_bytes // _LEAST_TASK_BYTES))
    return df
