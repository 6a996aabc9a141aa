"""Readers for the headline pipeline's file formats: raw CSV, processed CSV and JSON records.

The readers add ``source_file`` and ``headline_no``, which together identify a record's position.
Downstream steps can sort by these columns to preserve the input order.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from newsweir import storage
from newsweir.functions.csv_records import DIALECT
from newsweir.schemas import ARTICLE_FIELDS, HEADLINE_FIELDS, string_schema
from newsweir.sources.lines import assemble_csv_records, read_physical_lines
from newsweir.sources.tables import empty_table

FILE_ORDER = ("source_file", "headline_no")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the story archiver's output. Empty fields are null; a missing path returns no rows."""
    return _read_files(spark, _csv_reader(spark, header=False), path, HEADLINE_FIELDS)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read arbitrary raw CSV files as unparsed records in ``line``, for per-record validation.

    Large files are read in parallel, even if they contain multiline records.
    """
    return assemble_csv_records(read_physical_lines(spark.read, path))


def read_processed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the processed CSV. Empty fields are null; a missing path returns no rows."""
    return _read_files(spark, _csv_reader(spark, header=True), path, ARTICLE_FIELDS)


def read_json_records(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read files that each contain a JSON array of articles. A missing path returns no rows.

    If ``numbered`` is true, the records already have ``headline_no`` and no position is added.
    """
    reader = spark.read.format("json").option("multiLine", "true")
    return _read_files(spark, reader, path, ARTICLE_FIELDS, numbered)


def _csv_reader(spark: SparkSession, header: bool) -> DataFrameReader:
    return spark.read.format("csv").options(header=header, multiLine=True, **DIALECT)


def _read_files(
    spark: SparkSession,
    reader: DataFrameReader,
    path: str,
    fields: tuple[str, ...],
    numbered: bool = False,
) -> DataFrame:
    numbered_schema = f"headline_no bigint, {string_schema(fields)}"
    if not storage.exists(spark, path):
        return empty_table(spark, f"source_file string, {numbered_schema}")
    reader = reader.schema(numbered_schema if numbered else string_schema(fields))
    df = reader.load(path, recursiveFileLookup="true")
    return df if numbered else _with_position(df)


def _with_position(df: DataFrame) -> DataFrame:
    """Add a split ID (file path and offset) and a row ID that increases within each split."""
    offset = F.lpad(F.col("_metadata.file_block_start").cast("string"), 15, "0")
    return df.select(
        F.concat_ws("#", "_metadata.file_path", offset).alias("source_file"),
        F.monotonically_increasing_id().alias("headline_no"),
        *df.columns,
    )
