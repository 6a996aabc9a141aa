"""Python tasks receive their input in size-limited Arrow batches."""

from newsweir.llm import tasks
from tests.support import collect_tuples


def batch_sizes(spark):
    texts_df = spark.range(0, 200, 1, 1).selectExpr("repeat('x', 100000) AS text")
    sizes_df = tasks.map_partitions(
        texts_df, lambda batches: ([[x.nbytes]] for x in batches), "n bigint"
    )
    return [size for (size,) in collect_tuples(sizes_df)]


def test_batch_size_is_bounded_for_long_texts(spark):
    assert max(batch_sizes(spark)) < 1.1 * tasks.BATCH_BYTES


def test_respects_session_batch_size_config(spark, setting):
    setting("spark.sql.execution.arrow.maxBytesPerBatch", "32MB")
    assert len(batch_sizes(spark)) == 1
