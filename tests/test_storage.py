"""Tests for output publishing, scratch storage and incrementally written batch tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from newsweir import schemas, storage
from newsweir.sinks import batch_tables
from newsweir.sinks.batch_tables import (
    Batch,
    BatchTable,
    MergedTable,
    adding_up,
    newest_wins,
)
from newsweir.sinks.files import write_table
from newsweir.sinks.result_tables import TopicsTable
from newsweir.sources.tables import read_parquet
from tests.support import table, collect_tuples

COUNTS_SCHEMA = "key string, n bigint"


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    write_table(table(COUNTS_SCHEMA, [("old", 1)]), f"{tmp_path}/out")
    original_paths = sorted(tmp_path.rglob("*"))
    with pytest.raises(InterruptedError), storage.replacing(
        spark, f"{tmp_path}/out"
    ) as staging_dir:
        table(COUNTS_SCHEMA, [("new", 2)]).write.parquet(staging_dir)
        raise InterruptedError
    assert sorted(tmp_path.rglob("*")) == original_paths
    assert collect_tuples(read_parquet(spark, f"{tmp_path}/out", COUNTS_SCHEMA)) == [
        ("old", 1)
    ]


def test_rerun_overwrites_previous_output_and_preserves_unrelated_files(
    spark, tmp_path
):
    write_table(table(COUNTS_SCHEMA, [("old", 1)]), f"{tmp_path}/out")
    notes_path = tmp_path / "out" / "notes.txt"
    notes_path.write_text("mine")
    write_table(table(COUNTS_SCHEMA, [("new", 2)]), f"{tmp_path}/out")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out/part-*")) == [("new", 2)]
    assert {path.parent.name for path in tmp_path.rglob("part-*")} == {"out"}
    assert notes_path.read_text() == "mine"


def test_output_from_another_process_is_moved_to_backup(spark, tmp_path):
    table(COUNTS_SCHEMA, [("old", 1)]).write.parquet(f"{tmp_path}/out")
    write_table(table(COUNTS_SCHEMA, [("new", 2)]), f"{tmp_path}/out")
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out", recursiveFileLookup=True)
    ) == [("new", 2)]
    (backup_dir,) = (tmp_path / storage.SUPERSEDED).iterdir()
    assert collect_tuples(spark.read.parquet(str(backup_dir))) == [("old", 1)]


def test_materialized_result_survives_intermediate_table_cleanup(spark):
    intermediate_dfs = []

    @storage.materialized
    def double_ids():
        intermediate_dfs.append(storage.materialize(spark.range(2)))
        return intermediate_dfs[0].selectExpr("2 * id AS twice")

    assert collect_tuples(double_ids()) == [(0,), (2,)]
    assert not any(
        storage.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_second_concurrent_writer_to_same_directory_fails(spark, tmp_path):
    with pytest.raises(OSError), storage.publishing(
        spark, f"{tmp_path}/part"
    ) as staging_dir:
        Path(staging_dir).mkdir()
        (tmp_path / "part").mkdir()


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    outer_df = storage.materialize(spark.range(1))
    with storage.scratch_scope(spark):
        inner_path, *_ = storage.materialize(spark.range(1)).inputFiles()
        assert storage.shared_folder(spark).removeprefix("file:") in inner_path
        assert storage.exists(spark, inner_path)
    assert not storage.exists(spark, inner_path)
    assert outer_df.count() == 1


def test_cluster_does_not_fall_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_batch_writes_are_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, f"{tmp_path}/with space, and comma", COUNTS_SCHEMA)
    assert batch_table.read().isEmpty()
    for batch_name in ("1", "2", "2"):
        batch_table.write(table(COUNTS_SCHEMA, [("a", 1)]), batch_name)
    assert collect_tuples(batch_table.read()) == [("a", 1, "1"), ("a", 1, "2")]


def test_uncommitted_files_from_killed_writer_are_ignored(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table(COUNTS_SCHEMA, [("half written", 1)]).write.parquet(f"{tmp_path}/_draft-0")
    batch_table.write(table(COUNTS_SCHEMA, [("a", 1)]), "first")
    direct_read_df = spark.read.parquet(str(tmp_path))
    assert (
        collect_tuples(batch_table.read())
        == collect_tuples(direct_read_df)
        == [("a", 1, "first")]
    )


@pytest.mark.parametrize(("merge", "expected"), [(adding_up, 10), (newest_wins, 4)])
def test_compaction_and_replays_preserve_merged_table_contents(
    spark, tmp_path, merge, expected
):
    merged_table = MergedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, merge("key"), compact_every=2
    )
    merged_table.apply(table(COUNTS_SCHEMA, [("once", 7)]), Batch("start", 0))
    for batch_id in (1, 1, 2, 3, 3, 4, 4):
        merged_table.apply(
            table(COUNTS_SCHEMA, [("often", batch_id)]), Batch("start", batch_id)
        )
    assert collect_tuples(merged_table.read()) == [("often", expected), ("once", 7)]
    assert merged_table.unmerged().count() == 3
    assert len(list(tmp_path.iterdir())) == 4


def test_supersede_retains_only_latest_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "KEPT_VERSIONS", 2)
    metrics_table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    for version in range(4):
        metrics_table.supersede(
            table(COUNTS_SCHEMA, [("total", version)]), str(version)
        )
    assert (metrics_table.batches(), collect_tuples(metrics_table.read_newest())) == (
        ["2", "3"],
        [("total", 3)],
    )


def test_topics_table_keeps_first_topic_per_post(spark, tmp_path):
    def insert_batch(batch_name, *rows):
        schema = "post_id string, topic_id int, turn int, subreddit string, topic_words string"
        topics_table.insert_once(
            table(schema, [(*row, None, None) for row in rows]), ["turn"], batch_name
        )

    topics_table = TopicsTable(spark, str(tmp_path))
    topics_table.import_rows(
        table(schemas.TOPICS, [(1, "stored", None, None, None, None)])
    )
    insert_batch("first", ("stored", 1, 0), ("new", 2, 9), ("new", 3, 8))
    insert_batch("second", ("new", 4, 0), ("NEW", 5, 0))
    stored_df = topics_table.read()
    assert collect_tuples(stored_df, "post_id", "topic_id") == [
        ("NEW", 5),
        ("new", 3),
        ("stored", None),
    ]
    assert collect_tuples(stored_df.filter("processed_at IS NULL"), "post_id") == [
        ("stored",)
    ]
