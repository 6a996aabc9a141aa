"""Check that compute-heavy jobs use all cores even when a replayed archive range spans few files."""

import pytest
from pyspark.sql import functions as F

from newsweir import schemas
from newsweir.plans import streams
from newsweir.sources import tables
from newsweir.streaming import features, posts
from tests import odd_rows
from tests.support import make_message_rows, table, collect_tuples, write_tables

MESSAGE_COUNT = 600


@pytest.mark.parametrize(
    ("query", "job"),
    [
        (streams.stream_topic_scoring, features.TopicScorer),
        (streams.post_stream_batch_figures, posts.PostStream),
        (streams.post_stream_job, posts.PostStream),
        (streams.post_entities_stream_job, posts.EntityStream),
    ],
)
def test_replay_delivers_each_message_once_and_uses_all_cores(
    spark, tmp_path, monkeypatch, query, job
):
    other_tables = {
        name: rows for name, rows in odd_rows.TABLES.items() if name != "post_messages"
    }
    data_dir = write_tables(tmp_path, other_tables)
    batches = []
    # The posts are synthetic test data.
    message_rows = make_message_rows(
        {"id": f"p{n}", "text": "sun and sea"} for n in range(MESSAGE_COUNT)
    )
    table(schemas.MESSAGES, message_rows).coalesce(1).write.parquet(
        f"{data_dir}/post_messages.parquet"
    )

    def record_partition_ids(_, rows, batch):
        batches.append(
            collect_tuples(rows.select("message_id", F.spark_partition_id()))
        )

    monkeypatch.setattr(tables, "_LEAST_TASK_BYTES", 16)
    monkeypatch.setattr(job, "store", record_partition_ids)
    query(spark, data_dir)
    assert sorted(message_id for batch in batches for message_id, _ in batch) == list(
        range(MESSAGE_COUNT)
    )
    partition_ids = {partition_id for _, partition_id in max(batches, key=len)}
    assert len(partition_ids) == spark.sparkContext.defaultParallelism
