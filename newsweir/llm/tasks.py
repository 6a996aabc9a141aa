"""Run vectorized Python in Spark tasks on size-bounded slices of Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsweir import storage
from newsweir.llm.ragged import run_bounds

Columns = Sequence[pa.Array | np.ndarray | list]

# Text processing uses tens of bytes of memory per input byte. Slices this small keep the
# working set in the CPU cache.
SLICE_BYTES = 256 << 10

# By default Spark sends batches of up to 64 MB, and the JVM and Python each hold several copies.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func``, which yields lists of columns, to each partition's non-empty batches."""
    prepare_session(df.sparkSession)
    result_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(list(columns), schema=result_schema)

    return df.mapInArrow(process_partition, schema)


def map_in_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of at most ``slice_bytes`` of text, not counting the last row."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, slice_bytes)), schema
    )


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays in a UDF that applies it one slice at a time."""
    prepare_session(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        table = pa.table({str(index): column for index, column in enumerate(columns)})
        slices = slice_batches(table.to_batches(), slice_bytes)
        return pa.concat_arrays([func(*batch.columns) for batch in slices])

    return F.arrow_udf(apply_in_slices, return_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, based on the byte size of their string and binary values."""
    for batch in batches:
        row_sizes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds((np.cumsum(row_sizes) - row_sizes) // slice_bytes)
        ):
            yield batch.slice(start, end - start)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that can be read without Python workers."""
    arrow_schema = ddl_to_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prepare_session(spark: SparkSession) -> None:
    """Ship newsweir to the executors and limit the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark.sparkContext)


@cache
def _ship_package(context: SparkContext) -> None:
    """Make the package importable on executors, so workers can cache a tokenizer across tasks."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The package was loaded from an archive, which spark-submit already distributes.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{storage.process_folder(spark)}/code-{uuid4().hex}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
