"""Tests for per-key offsets against a plain Python running sum."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsweir.llm.ordering import with_offsets


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_offsets_match_running_sums_with_skewed_keys(spark, count):
    input_df = spark.range(count).selectExpr(
        "id",
        "if(id % 4 = 0, id % 40, -1) AS key",
        "xxhash64(id div 3) AS draw",
        "id % 7 AS amount",
    )
    result_rows = with_offsets(
        input_df, ["key"], F.col("draw"), ["id"], F.col("amount")
    ).collect()

    assert len(result_rows) == count
    totals = Counter()
    for row in sorted(result_rows, key=lambda row: (row.draw, row.id)):
        assert row["_before"] == totals[row.key]
        totals[row.key] += row.amount
