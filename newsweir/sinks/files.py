"""Writers for the headline pipeline's CSV and JSON files, and for batch job output tables.

Records may contain line breaks, so the CSV and JSON files are not splittable. File sizes are
therefore limited to suit a single task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from newsweir import storage
from newsweir.functions.csv_records import DIALECT
from newsweir.functions.payloads import to_json_object
from newsweir.schemas import ARTICLE_FIELDS, HEADLINE_FIELDS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS_PER_CSV_FILE = 250_000
BYTES_PER_JSON_FILE = 16 << 20


def write_raw_csv(headlines: DataFrame, output_dir: str) -> None:
    """Write headerless ``title,url,time`` records to a new directory."""
    # Quote all fields so a leading U+FEFF in the first title is not read as a byte order mark.
    _write_csv(headlines.select(*HEADLINE_FIELDS), output_dir, quoteAll=True)


def write_processed_csv(articles: DataFrame, output_dir: str) -> None:
    """Write the articles as CSV, overwriting any previous output."""
    with storage.replacing(articles.sparkSession, output_dir) as staging_dir:
        write_article_csv(articles, staging_dir)


def write_article_csv(articles: DataFrame, output_dir: str) -> None:
    """Write the five article fields to a new directory as CSV files with headers."""
    _write_csv(articles.select(*ARTICLE_FIELDS), output_dir, header=True)


def write_json_records(
    df: DataFrame,
    output_dir: str,
    numbered: bool = False,
    file_bytes: int = BYTES_PER_JSON_FILE,
) -> None:
    """Write articles as one JSON array per file, overwriting any previous output.

    If ``numbered`` is true, each record also includes its ``headline_no``, which preserves the
    ordering information without a sort.
    """
    fields = ("headline_no", *ARTICLE_FIELDS) if numbered else ARTICLE_FIELDS
    objects = df.select(to_json_object(*fields).alias("value"))
    arrays = objects.mapInArrow(
        lambda batches: _to_json_arrays(batches, file_bytes), "value string"
    )
    with storage.replacing(df.sparkSession, output_dir) as staging_dir:
        arrays.write.option("maxRecordsPerFile", 1).text(staging_dir)


def write_table(df: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet, overwriting any previous output, and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with storage.replacing(spark, output_dir) as staging_dir:
        df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def _write_csv(df: DataFrame, output_dir: str, **options: bool) -> None:
    writer = df.write.option("maxRecordsPerFile", RECORDS_PER_CSV_FILE)
    writer.options(**DIALECT, **options).csv(output_dir)


def _to_json_arrays(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive JSON objects into arrays, avoiding the shuffle of a ``groupBy``."""
    buffer, remaining_bytes = [], file_bytes
    for batch in batches:
        objects = batch["value"].cast("binary")
        while len(objects):
            end_offsets = np.cumsum(pc.binary_length(objects))
            count = min(np.searchsorted(end_offsets, remaining_bytes) + 1, len(objects))
            buffer.append(objects[:count])
            objects = objects[count:]
            remaining_bytes = remaining_bytes - end_offsets[count - 1]
            if remaining_bytes <= 0:
                yield _to_json_array(buffer)
                buffer, remaining_bytes = [], file_bytes
    if buffer:
        yield _to_json_array(buffer)


def _to_json_array(chunks: list[pa.Array]) -> pa.RecordBatch:
    objects = pa.concat_arrays(chunks)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(objects)], objects), b",")
    json_array = pc.binary_join_element_wise(b"[", joined, b"]", b"")
    return pa.record_batch({"value": json_array.view(pa.string())})
