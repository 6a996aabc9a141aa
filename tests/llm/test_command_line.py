"""End-to-end tests for the corpus CLI commands."""

import pytest

from newsweir.llm.__main__ import main
from newsweir.session import DEFAULTS
from tests.support import data_folder

INPUT_ARGS = "--input {data}/documents.parquet"


@pytest.fixture
def run(spark, tmp_path, setting):
    """Provide a function that runs a command in a new output directory and returns its path."""
    for key, value in DEFAULTS.items():
        setting(key, value)

    def run_command(line):
        args = line.format(data=data_folder("sf0.001"), work=tmp_path).split()
        main([*args, "--output", f"{tmp_path}/{args[0]}"])
        return f"{tmp_path}/{args[0]}"

    return run_command


@pytest.mark.parametrize(
    ("line", "column"),
    [
        (f"count-tokens {INPUT_ARGS} --cache {{work}}/cache", "n_tokens"),
        (f"pack {INPUT_ARGS} --end-id 0", "doc_ids"),
        (f"keep-quality {INPUT_ARGS} --labels {{data}}/labels.parquet", "lang"),
        (f"dedup {INPUT_ARGS}", "lang"),
        (f"redact {INPUT_ARGS}", "lang"),
        (f"fingerprints {INPUT_ARGS}", "fingerprint"),
        (f"mix src0=3 src1=1 {INPUT_ARGS}", "lang"),
        (
            "search --input {data}/embeddings.parquet --queries {data}/embeddings.parquet",
            "rank",
        ),
    ],
)
def test_command_writes_output_table(spark, run, line, column):
    assert spark.read.parquet(run(line)).first()[column] is not None


def test_binary_outputs_include_index(spark, run):
    assert (
        spark.read.parquet(
            run(f"write-tokens {INPUT_ARGS} --end-id 2") + "/index"
        ).count()
        > 0
    )
    warc_dir = run("write-warc --input {data}/pages.parquet")
    assert (
        spark.read.parquet(
            run(f"read-warc --input {warc_dir} --where page_id<3")
        ).count()
        == 3
    )
