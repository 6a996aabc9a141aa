"""Lookup joins that handle skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from newsweir.storage import materialize, materialized

BROADCAST_BYTES_SETTING = "spark.newsweir.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Maximum number of hot keys. Any less frequent key covers at most about 1 / HOT_KEYS of the rows.
HOT_KEYS = 50_000

# Fraction of rows sampled to detect hot keys when key frequencies are unknown.
# Sampling only affects which join strategy a row gets; every row is still joined.
COUNTED_SHARE = 0.01

_BYTES_PER_FIELD = 16


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size threshold in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table with a flat schema and check whether it is within the broadcast threshold."""
    return table.agg(_total_bytes(table)).first()[0] <= broadcast_limit(
        table.sparkSession
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is within the threshold; otherwise return it unchanged."""
    return F.broadcast(table) if fits_broadcast(table) else table


def collect_if_small(table: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect a table to the driver, or return None if it has more than ``max_rows`` rows."""
    rows = table.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table, handling skew in the join keys.

    A small table is broadcast in full. For a large one, only the hot keys' entries are broadcast,
    so their rows avoid the shuffle and the rest are partitioned evenly. The join is null-safe.

    Args:
        df: The DataFrame to enrich.
        table: The lookup table. It is read more than once, so materialize it if it is expensive.
        keys: The join key columns.
        how: ``inner`` or ``left``.
        frequency: An optional column of ``table`` holding each key's row count in ``df``.
            Providing it avoids sampling ``df``.
    """
    if fits_broadcast(table):
        return join_null_safe(df, F.broadcast(table), keys, how)

    if frequency is None:
        sampled = df.select(*keys).sample(COUNTED_SHARE, seed=0)
        uses = sampled.groupBy(*keys).agg(F.count("*").alias("_uses"))
    else:
        uses = table.select(*keys, F.col(frequency).alias("_uses"))
    hot_keys = F.broadcast(_select_hot_keys(uses, table, keys))
    hot_lookup = F.broadcast(
        materialize(join_null_safe(table, hot_keys, keys, "left_semi"))
    )
    hot_rows = join_null_safe(df, hot_keys, keys, "left_semi")
    other_rows = join_null_safe(df, hot_keys, keys, "left_anti")
    return join_null_safe(hot_rows, hot_lookup, keys, how).unionByName(
        join_null_safe(other_rows, table, keys, how)
    )


def filter_by_keys(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to the keys in ``wanted``, broadcasting them if they fit.

    The key range is pushed down to the scan. IDs mostly increase over time, so for a batch of
    recent IDs, Parquet min/max statistics let Spark skip older files.
    """
    keys = wanted.select(key)
    size_bytes, min_key, max_key = keys.agg(
        _total_bytes(keys), F.min(key), F.max(key)
    ).first()
    keys = (
        F.broadcast(keys)
        if size_bytes <= broadcast_limit(keys.sparkSession)
        else keys.distinct()
    )
    return table.filter(F.col(key).between(min_key, max_key)).join(
        keys, key, "left_semi"
    )


def build_key_filter(
    table: DataFrame, wanted: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform equivalent to ``filter_by_keys`` for DataFrames derived from ``table``.

    If nearly all keys are in ``wanted``, the excluded keys are broadcast for an anti-join instead.
    Wide rows are therefore shuffled only when both key sets are too large to broadcast.
    """
    keys = wanted.select(key)
    if not fits_broadcast(keys):
        excluded = materialize(table.select(key).dropna().join(keys, key, "left_anti"))
        if fits_broadcast(excluded):
            return lambda df: df.dropna(subset=key).join(
                F.broadcast(excluded), key, "left_anti"
            )
    return lambda df: filter_by_keys(df, keys, key)


@materialized
def _select_hot_keys(
    uses: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select the keys with the most rows per byte of lookup data, up to the broadcast threshold."""
    top_keys = materialize(
        uses.orderBy(F.desc("_uses")).limit(HOT_KEYS).dropDuplicates(list(keys))
    )
    entries = join_null_safe(table, broadcast_if_small(top_keys), keys, "left_semi")
    grouped = join_null_safe(top_keys, entries, keys, "left").groupBy(*keys, "_uses")
    by_rows_per_byte = Window.orderBy((F.col("_uses") / F.col("_bytes")).desc(), *keys)
    return (
        grouped.agg(_total_bytes(table).alias("_bytes"))
        .withColumn("_bytes", F.sum("_bytes").over(by_rows_per_byte))
        .filter(F.col("_bytes") <= broadcast_limit(table.sparkSession))
        .select(*keys)
    )


def _total_bytes(table: DataFrame) -> Column:
    row_bytes = F.lit(_BYTES_PER_FIELD * len(table.columns)).cast("bigint")
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return F.coalesce(F.sum(row_bytes), F.lit(0))
