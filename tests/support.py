"""Shared test helpers."""

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsweir import schemas
from newsweir.sources.feeds import stream_folder
from newsweir.storage import scratch_folder
from newsweir.streaming.job import StreamJob
from newsweir.streaming.replay import new_stream_settings, run_with_crash

EPOCH = datetime(2025, 3, 3, tzinfo=UTC)


class StreamingJobHarness:
    """Manage the input directory and checkpoint of a streaming job under test."""

    def __init__(self, spark: SparkSession):
        self.folder = scratch_folder(spark, "inbox")
        self.settings = new_stream_settings(spark)

    def deliver(self, df: DataFrame) -> DataFrame:
        """Append rows to the input directory and return a stream that reads it."""
        df.coalesce(1).write.mode("append").parquet(self.folder)
        return stream_folder(df.sparkSession, self.folder, df.schema.toDDL())

    def run(self, job: StreamJob, *batches: DataFrame) -> None:
        """Append each batch in turn and run the job on the available input."""
        for df in batches:
            job.run(self.deliver(df), self.settings)

    def run_with_crash(self, job: StreamJob, df: DataFrame) -> None:
        """Append rows and run the job, injecting one crash before it completes."""
        run_with_crash(job, self.deliver(df), self.settings)


def data_folder(name: str) -> str:
    """Return the path of a generated test dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of the test data."""
    return EPOCH + timedelta(**offset)


def table(schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a small DataFrame."""
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, rows))


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(schemas.TABLES[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_message_rows(
    payloads: Iterable, start_id: int = 0, hours_apart: float = 1
) -> list[tuple]:
    """Wrap payloads as consecutive message rows, encoding dicts as JSON and strings as UTF-8."""
    serialized = (
        json.dumps(item) if isinstance(item, dict) else item for item in payloads
    )
    encoded = (item.encode() if isinstance(item, str) else item for item in serialized)
    return [
        (
            msg_id,
            msg_id % 2,
            msg_id // 2,
            timestamp_at(hours=msg_id * hours_apart),
            payload,
        )
        for msg_id, payload in enumerate(encoded, start_id)
    ]


def messages(payloads: Iterable, start_id: int = 0) -> DataFrame:
    """Build a DataFrame of consecutive messages spaced one hour apart."""
    return table(schemas.MESSAGES, make_message_rows(payloads, start_id))


def apply_column_function(
    function, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a single-column function to ``values`` and collect the results."""
    df = table(f"value {data_type}", [(value,) for value in values])
    return df.select(function(F.col("value"))).toArrow()[0].to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, in deterministic order and with UTC timestamps."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows([tuple(row.values()) for row in arrow_table.to_pylist()])


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same columns and rows as a SQL query, ignoring row order."""
    expected = connection.execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_tuples(df), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two row lists match within floating-point tolerance, ignoring order."""
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=False
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r} != {expected_row!r}"
    assert len(actual) == len(expected)


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        value = float(f"{value:.9g}")
    elif isinstance(value, list | dict):
        value = repr(value)
    return (value is not None, value)
