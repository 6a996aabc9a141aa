"""End-to-end CLI tests using input and output files on disk."""

import re
import shutil
from itertools import product
from pathlib import Path

import pytest

from newsweir.cli import build_parser, main
from newsweir.plans.catalog import named_queries
from newsweir.schemas import ARTICLE_FIELDS
from newsweir.session import DEFAULTS
from newsweir.sources.files import read_processed_csv
from tests.support import collect_tuples


@pytest.fixture
def run(odd_folder, tmp_path, setting):
    """Return a CLI runner that expands the ``{data}`` and ``{work}`` directory placeholders."""
    for key, value in DEFAULTS.items():
        setting(key, value)
    for name in ("story_listings", "post_messages"):
        (tmp_path / name).mkdir()
        shutil.copy(f"{odd_folder}/{name}.parquet", tmp_path / name)
    return lambda cmd: main(
        [arg.format(data=odd_folder, work=tmp_path) for arg in cmd.split()]
    )


def test_individual_steps_match_named_query_dashboard(spark, run, tmp_path):
    output_args = "--output {work} --keep-order"
    run(
        "publish-stories --source {work}/story_listings --output {work}/feed"
        " --progress {work}/publisher --once"
    )
    run(
        "archive-stories --source {work}/feed --progress {work}/archiver --once "
        + output_args
    )
    run("label-headlines --input {work}/raw " + output_args)
    run("export-records --input {work}/processed " + output_args)
    run("dashboard --input {work}/records --output {work}/by_steps")
    run("query listing_to_dashboard_job --data {data} --output {work}/by_query")
    steps_df, query_df = (
        spark.read.parquet(f"{tmp_path}/by_{mode}") for mode in ("steps", "query")
    )
    assert collect_tuples(steps_df) == collect_tuples(query_df)
    assert steps_df.first().total > 0

    run(
        "label-new-headlines --source {work}/raw --output {work}/new --progress {work}/seen --once"
    )
    batch_rows, streaming_rows = (
        collect_tuples(
            read_processed_csv(spark, f"{tmp_path}/{subdir}"), *ARTICLE_FIELDS
        )
        for subdir in ("processed", "new/processed")
    )
    assert streaming_rows == batch_rows


def test_post_stream_writes_tables_idempotently(spark, run, tmp_path):
    table_args = " --topics {work}/topics --entities {work}/entities"
    run(
        "import-tables --stored-topics {data}/stored_topics.parquet"
        " --stored-entities {data}/stored_entities.parquet" + table_args
    )
    snapshots = []
    for _ in range(2):
        run(
            "analyze-posts --source {work}/post_messages --progress {work}/progress --once"
            " --tagger names:{data}/entity_names.parquet --stop-words {data}/stop_words.parquet"
            " --output {work}" + table_args
        )
        names = ("topics", "entities", "quarantine")
        snapshots.append(
            [collect_tuples(spark.read.parquet(f"{tmp_path}/{name}")) for name in names]
        )
    assert all(snapshots[0]) and snapshots[0] == snapshots[1]
    assert {"stored", "escaped"} <= {row[1] for row in snapshots[0][0]}

    run("compact-tables" + table_args)
    run("look-up-posts stored escaped absent --output {work}/found" + table_args)
    actual = set(
        collect_tuples(spark.read.parquet(f"{tmp_path}/found"), "post_id", "source")
    )
    assert actual == {
        ("absent", "none"),
        *product(("escaped", "stored"), ("entities", "topics")),
    }


def test_invalid_keyword_exits_with_clear_error(run):
    with pytest.raises(SystemExit, match="no valid regular expression"):
        run("search --input {work}/processed --keyword (open")


def test_trigger_interval_defaults_to_thirty_seconds():
    args = build_parser().parse_args(
        "live-totals --source a --progress b --output c".split()
    )
    assert (args.interval, args.once) == (30, False)


def test_documented_queries_match_catalog():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", docs, re.MULTILINE)) == set(named_queries())
