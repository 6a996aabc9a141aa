"""Conversions between MLlib vectors and plain arrays, without a Python UDF."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def sparse_entries(vector: Column) -> Column:
    """Return a sparse vector's entries as an array of (``index``, ``value``) structs."""
    vector_struct = F.unwrap_udt(vector)
    return F.arrays_zip(
        vector_struct["indices"].alias("index"), vector_struct["values"].alias("value")
    )


def sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector from (``index``, ``value``) structs sorted by ascending index.

    Spark cannot cast to a vector, but its JSON reader can produce one.
    """
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    wrapper_schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))), wrapper_schema
    )["vector"]


def largest_position(values: Column) -> Column:
    """Return the zero-based argmax, using the first index on ties and 0 if there are no values."""
    return F.coalesce(F.array_position(values, F.array_max(values)) - 1, F.lit(0)).cast(
        "int"
    )
