"""DataFrame helpers that avoid re-evaluating expensive expressions.

Catalyst pushes a filter below a projection by inlining the projected expression, and it infers
such filters from joins and from ``explode``. For JSON parsing or tokenization this multiplies the
work. These helpers rely on the fact that predicates on a generator's output are not pushed down.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters."""
    return df.withColumn(col_name, F.explode(F.array(expr)))


def explode_occurrences(df: DataFrame, array_col: str, item_col: str) -> DataFrame:
    """Explode ``array_col`` so that both occurrences and source rows can be counted.

    Emits one row per distinct item, with its index by first appearance in ``first_place``, plus
    one row per occurrence with a null ``first_place``. A plain hash aggregate can then compute
    both counts, avoiding a distinct count and its extra shuffle.
    """
    with_distinct = df.withColumn("_distinct", F.array_distinct(array_col))
    keep_cols = [name for name in df.columns if name != array_col]
    exploded = with_distinct.select(
        *keep_cols,
        F.size("_distinct").alias("_distinct_items"),
        F.posexplode(F.concat("_distinct", array_col)).alias("_place", item_col),
    )
    distinct_index = F.when(F.col("_place") < F.col("_distinct_items"), F.col("_place"))
    return exploded.select(*keep_cols, item_col, distinct_index.alias("first_place"))


def count_occurrences() -> Column:
    """Count occurrences in the output of ``explode_occurrences``."""
    return F.count_if(F.col("first_place").isNull())


def count_source_rows() -> Column:
    """Count source rows in the output of ``explode_occurrences``."""
    return F.count("first_place")


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery, for use in another DataFrame."""
    return df.agg(F.count("*")).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
