"""Split-aware text file readers for physical lines and multiline CSV records.

A record is multiline if its first line opens a quoted field, the following lines stay inside that
field, and one of them closes the record. Otherwise each line is a separate record, so an unclosed
quote does not consume the records after it.

A task cannot tell whether its input starts inside a record. Each chunk of consecutive lines is
therefore scanned under both quote states, and one summary row per chunk resolves the actual state.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from newsweir.functions import csv_records
from newsweir.operators.lookups import broadcast_if_small
from newsweir.storage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT = ("source_file", "split_start")

# Sentinels for a multiline record's start row: it started in an earlier chunk, or there is none.
_EARLIER_CHUNK = -1
_NONE = -2

_CHUNK_KEY = (*SPLIT, "piece")
_CHUNK_SCAN_SCHEMA = (
    "piece bigint, piece_lines bigint, row bigint, has_stop boolean, completes boolean, "
    "first_if_outside bigint, open_if_outside bigint, first_if_inside bigint, open_if_inside bigint"
)
_RESOLVED_CHUNK_SCHEMA = (
    "source_file string, split_start bigint, piece bigint, "
    "lines_before bigint, continued bigint, open_from bigint"
)


def read_physical_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read or stream each LF-delimited ``line`` with its ``SPLIT`` and index in it, ``place``."""
    df = reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").cast("binary").alias("line"),
    )
    return df.mapInArrow(_number_within_splits, f"{df.schema.toDDL()}, place bigint")


def with_line_numbers(df: DataFrame, index_col: str = "place") -> DataFrame:
    """Add a 1-based ``line_no`` per file. ``df`` must be materialized and contain whole files."""
    file_window = Window.partitionBy("source_file").orderBy("split_start")
    lines_before = (F.sum("count").over(file_window) - F.col("count")).alias(
        "lines_before"
    )
    offsets_df = broadcast_if_small(
        df.groupBy(*SPLIT).count().select(*SPLIT, lines_before)
    )
    line_no = F.col("lines_before") + F.col(index_col) + 1
    return (
        df.join(offsets_df, list(SPLIT))
        .withColumn("line_no", line_no)
        .drop("lines_before")
    )


def assemble_csv_records(df: DataFrame) -> DataFrame:
    """Assemble the output of ``read_physical_lines`` into CSV records.

    Returns ``source_file``, ``headline_no`` (the 0-based index of the record's first line) and
    ``line`` (the record without its line terminator). Only lines of multiline records are shuffled.
    """
    df = df.select(*SPLIT, "place", F.col("line").cast("string"))
    df = df.withColumns(csv_records.classify_line(F.col("line")))
    df = materialize(
        df.mapInArrow(
            _scan_both_quote_states, f"{df.schema.toDDL()}, {_CHUNK_SCAN_SCHEMA}"
        )
    )
    chunks_by_file = df.filter("row = 0").drop("line").groupBy("source_file")
    boundaries_df = broadcast_if_small(
        materialize(
            chunks_by_file.applyInArrow(
                _resolve_record_boundaries, _RESOLVED_CHUNK_SCHEMA
            )
        )
    )

    first_row = F.expr("if(continued IS NULL, first_if_outside, first_if_inside)")
    first_line = (
        F.when(
            F.col("row") >= F.col("open_from"),
            F.col("lines_before") + F.col("open_from"),
        )
        .when(first_row == _EARLIER_CHUNK, F.col("continued"))
        .when(first_row != _NONE, F.col("lines_before") + first_row)
    )
    lines_df = df.join(boundaries_df, list(_CHUNK_KEY)).withColumn("first", first_line)
    lines_df = lines_df.selectExpr(
        "source_file", "lines_before + row AS headline_no", "line", "first"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("headline_no", "line")))["line"]
    multiline_groups = lines_df.filter("first IS NOT NULL").groupBy(
        "source_file", "first"
    )
    single_line_df = lines_df.filter("first IS NULL").drop("first")
    records_df = single_line_df.union(
        multiline_groups.agg(F.array_join(sorted_lines, "\n"))
    )
    stripped_line = F.expr(
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    return records_df.withColumn("line", stripped_line)


def _chunk_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice Arrow batches into chunks at file split boundaries."""
    for batch in batches:
        is_new_split = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in SPLIT)
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(is_new_split) + 1, batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def _number_within_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    line_counts = {}
    for chunk in _chunk_by_split(batches):
        split_key = tuple(chunk[name][0].as_py() for name in SPLIT)
        start = line_counts.get(split_key, 0)
        line_counts[split_key] = start + chunk.num_rows
        yield chunk.append_column(
            "place", pa.array(np.arange(start, line_counts[split_key]))
        )


def _scan_both_quote_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_by_split(batches):
        num_rows = chunk.num_rows
        opens, stays, closes = (
            np.asarray(chunk[flag]) for flag in ("opens", "stays", "closes")
        )
        boundaries = np.flatnonzero(~stays)
        new_columns = {
            "piece": chunk["place"][0].as_py(),
            "piece_lines": num_rows,
            "row": np.arange(num_rows),
            "has_stop": len(boundaries) > 0,
            "completes": closes[boundaries[:1]].any(),
        }
        # A boundary row matters only if it can open a record, or if one can be open before it.
        boundaries = boundaries[
            opens[boundaries] | np.append(True, opens[boundaries])[:-1]
        ].tolist()
        for state, open_row in (("outside", _NONE), ("inside", _EARLIER_CHUNK)):
            start_rows = np.full(num_rows, _NONE if boundaries else open_row)
            for row in boundaries:
                if open_row != _NONE and closes[row]:
                    start_rows[max(open_row, 0) : row + 1] = open_row
                    open_row = _NONE
                else:
                    open_row = row if opens[row] else _NONE
            new_columns |= {
                f"first_if_{state}": start_rows,
                f"open_if_{state}": open_row,
            }
        for name, values in new_columns.items():
            chunk = chunk.append_column(name, pa.array(np.full(num_rows, values)))
        yield chunk


def _resolve_record_boundaries(table: pa.Table) -> pa.Table:
    """Scan one file's chunks in order and resolve the records that span chunk boundaries."""
    chunks = table.sort_by(
        [("split_start", "ascending"), ("piece", "ascending")]
    ).to_pylist()
    line_count, open_row, pending = 0, _NONE, []
    for chunk in chunks:
        chunk["lines_before"] = line_count
        line_count += chunk["piece_lines"]
        pending.append(chunk)
        if not chunk["has_stop"]:
            continue
        if starts_inside := open_row != _NONE and chunk["completes"]:
            start_chunk, *continuations = pending
            start_chunk["open_from"] = open_row
            for continuation in continuations:
                continuation["continued"] = start_chunk["lines_before"] + open_row
        open_row = chunk["open_if_inside" if starts_inside else "open_if_outside"]
        pending = [chunk]
    new_fields = [
        pa.field(name, pa.int64())
        for name in ("lines_before", "continued", "open_from")
    ]
    return pa.Table.from_pylist(
        chunks, pa.schema([*table.select(_CHUNK_KEY).schema, *new_fields])
    )
