"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLD_OUT_ONE_IN = 5


def is_holdout(id_col: str) -> Column:
    """Return whether a row is in the holdout set, based only on its id for reproducibility."""
    return F.col(id_col) % HOLD_OUT_ONE_IN == 0
