"""Distributed ordering that avoids sending all rows, or all rows of one key, to a single task."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweir.llm.tasks import get_shuffle_partitions

# Using many parts per task reduces the skew from hashing parts to tasks.
_PARTS_PER_TASK = 16


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    sort_hash: Column,
    tiebreakers: Sequence[str],
    amount: Column,
    load: Column | int = 1,
) -> DataFrame:
    """Add ``_before``, the exclusive prefix sum of ``amount`` per key, ordered by ``sort_hash``.

    Each key's hash range is split into parts, in proportion to the key's share of the load. The
    parts are summed in parallel and offset by the totals of the preceding parts, so the result
    does not depend on the input partitioning.

    Args:
        df: Input rows. Scanned three times (only once with all columns), so materialize them first.
        keys: Non-null grouping columns of bounded cardinality. One row per key and
            ``_PARTS_PER_TASK`` rows per shuffle partition are broadcast.
        sort_hash: A 64-bit hash of the row.
        tiebreakers: Columns that order rows with equal hashes.
        amount: The value each row adds to the offsets of subsequent rows.
        load: The positive cost of sorting a row, such as its size in bytes, if it varies by row.
    """
    part_counts = _compute_part_counts(df, keys, F.lit(load))
    normalized_hash = F.shiftright(sort_hash, 32) / 2.0**32 + 0.5
    partitioned = df.join(F.broadcast(part_counts), list(keys)).select(
        *(df[name] for name in df.columns),
        F.floor(normalized_hash * F.col("_parts")).alias("_part"),
    )

    part_offsets = _compute_part_offsets(partitioned, keys, amount)
    window = Window.partitionBy(*keys, "_part").orderBy(sort_hash, *tiebreakers)
    running_total = F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        partitioned.withColumn("_within", running_total - amount)
        .join(F.broadcast(part_offsets), [*keys, "_part"])
        .select(*df.columns, (F.col("_shift") + F.col("_within")).alias("_before"))
    )


def with_id_ranges(
    df: DataFrame, id_col: str, num_ranges: int, output_col: str
) -> DataFrame:
    """Bucket the integer ``id_col`` into up to ``num_ranges`` ranges with similar row counts.

    Adds the range index as ``output_col``, which is non-decreasing in the id. Nulls go to range 0.
    """
    percentiles = F.expr(
        f"array({', '.join(f'{i / num_ranges!r}D' for i in range(num_ranges))})"
    )
    quantiles = F.percentile_approx(
        F.col(id_col).cast("double"), percentiles, max(10_000, 10 * num_ranges)
    )
    boundaries = sorted(set((df.agg(quantiles).first()[0] or [])[1:]))
    if not boundaries:
        return df.withColumn(output_col, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="_id", outputCol=output_col
    )
    input_df = df.withColumn(
        "_id", F.coalesce(F.col(id_col).cast("double"), F.lit(-math.inf))
    )
    return (
        bucketizer.transform(input_df)
        .withColumn(output_col, F.col(output_col).cast("int"))
        .drop("_id")
    )


def _compute_part_counts(df: DataFrame, keys: Sequence[str], load: Column) -> DataFrame:
    """Return the number of ``_parts`` for each key, proportional to its load."""
    spark = df.sparkSession
    totals = df.groupBy(*keys).agg(F.sum(load).alias("_load")).toArrow()
    loads = totals["_load"].to_numpy()
    part_counts = np.ceil(
        loads / loads.sum() * _PARTS_PER_TASK * get_shuffle_partitions(spark)
    )
    return spark.createDataFrame(
        totals.drop("_load").append_column("_parts", pa.array(part_counts))
    )


def _compute_part_offsets(
    partitioned: DataFrame, keys: Sequence[str], amount: Column
) -> DataFrame:
    """Return each part's start offset (``_shift``), summed on the driver to avoid a shuffle."""
    totals = (
        partitioned.groupBy(*keys, "_part").agg(F.sum(amount).alias("_total")).toArrow()
    )
    totals = totals.sort_by("_part")
    totals_pdf = totals.to_pandas()
    offsets = pa.array(
        totals_pdf.groupby(list(keys))["_total"].cumsum() - totals_pdf["_total"]
    )
    offset_table = totals.drop("_total").append_column("_shift", offsets)
    return partitioned.sparkSession.createDataFrame(offset_table)
