"""Tests for keyed table compaction: data integrity, lookup file pruning and crash recovery."""

import shutil

import pytest

from newsweir import storage
from newsweir.sinks import keyed_tables
from newsweir.sinks.keyed_tables import KeyedTable
from tests.support import table, collect_tuples

SCHEMA = "key string, n bigint"


def make_keyed_table(spark, path, num_batches):
    keyed_table = KeyedTable(spark, str(path), SCHEMA, "key")
    for batch_id in range(num_batches):
        keyed_table.write(
            table(SCHEMA, [("same", 0), (f"k{batch_id}", batch_id)]), f"b{batch_id}"
        )
    return keyed_table


def keys(*values):
    return table("key string", zip(values))


def test_lookup_file_count_stays_bounded_as_batches_accumulate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "TIER_FOLDERS", 4)
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    for batch_id in range(14):
        keyed_table.write(table(SCHEMA, [(f"k{batch_id}", batch_id)]), f"b{batch_id}")
        keyed_table.tidy()
        assert len(keyed_table.lookup(keys("k0")).inputFiles()) < 4
    assert collect_tuples(keyed_table.lookup(keys("k0", "k13", "K0"))) == [
        ("k0", 0, "b0"),
        ("k13", 13, "b13"),
    ]
    assert collect_tuples(keyed_table.read(["b5"])) == [("k5", 5, "b5")]
    assert len(list(tmp_path.rglob("*.parquet"))) < 4
    assert spark.read.parquet(str(tmp_path)).count() == 14


def test_large_table_lookup_reads_at_most_one_file_per_key(
    spark, tmp_path, monkeypatch
):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, "key", file_bytes=4000)
    keyed_table.write(
        table(SCHEMA, [(f"it's 🚀\\{n}", n) for n in range(5000)]), "large"
    )
    keyed_table.tidy()
    assert len(keyed_table.read().inputFiles()) > 8
    keys_df = keys("it's 🚀\\7", "it's 🚀\\4321", "it's 🚀\\7", None)
    assert len(keyed_table.lookup(keys_df).inputFiles()) <= 2
    assert collect_tuples(keyed_table.lookup(keys_df), "n") == [(7,), (4321,)]
    assert keyed_table.lookup(keys()).isEmpty()
    monkeypatch.setattr(keyed_tables, "SOUGHT_KEYS", 1)
    assert collect_tuples(keyed_table.lookup(keys_df), "n") == [(7,), (4321,)]


@pytest.mark.parametrize(
    ("step", "calls"), [("rename", 0), ("retire", 0), ("retire", 2)]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, step, calls
):
    expected = collect_tuples(make_keyed_table(spark, tmp_path, 3).read())
    original_step = getattr(storage, step)
    allowed_calls = iter(range(calls))

    def fail_after_allowed_calls(*args):
        if next(allowed_calls, None) is None:
            raise InterruptedError
        original_step(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, step, fail_after_allowed_calls)
        make_keyed_table(spark, tmp_path, 0).compact()
    assert collect_tuples(make_keyed_table(spark, tmp_path, 0).read()) == expected

    make_keyed_table(spark, tmp_path, 0).compact()
    assert collect_tuples(make_keyed_table(spark, tmp_path, 3).read()) == expected
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_compaction_hides_but_retains_batches_from_another_process(spark, tmp_path):
    expected = collect_tuples(make_keyed_table(spark, tmp_path / "mine", 2).read())
    external_dir = shutil.copytree(tmp_path / "mine", tmp_path / "theirs")
    make_keyed_table(spark, external_dir, 0).compact()
    assert collect_tuples(make_keyed_table(spark, external_dir, 0).read()) == expected
    assert spark.read.parquet(str(external_dir)).count() == len(expected)
    assert len(list((external_dir / storage.SUPERSEDED).iterdir())) == 2
