"""First-per-key, top-N and ranking operators that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweir.storage import materialize

Order = Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each key's first row by ascending ``order_by``. Each task shuffles one row per key."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return (
        df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(*df.columns)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based rank in ``place``.

    For limits up to 1000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``limit`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def top_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows overall, with a 1-based rank in ``place``."""
    top_n = df.orderBy(*order_by).limit(limit)
    return top_n.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def rank_all(df: DataFrame, order_by: Order) -> DataFrame:
    """Add each row's 1-based rank in a total order as ``place``, without a single-partition sort.

    Range partitions are numbered in parallel, then offset by the sizes of the preceding ones.
    """
    ranged = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    stats = ranged.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_serial").alias("low")
    )
    rows_before = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = stats.select("_range", (rows_before - F.col("low") + 1).alias("_shift"))
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    return ranged.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias("place")
    )
