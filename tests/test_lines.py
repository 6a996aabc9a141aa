"""Test that split reads of text files yield the same records and line numbers as sequential reads.

The corrupt records are synthetic test data.
"""

import csv
import random
import re

import pytest

from newsweir.operators.articles import parse_lines
from newsweir.schemas import HEADLINE_FIELDS
from newsweir.sources import feeds, files
from newsweir.sources.lines import read_physical_lines
from newsweir.streaming import posts, stories
from newsweir.streaming.replay import new_stream_settings, run_with_crash
from tests import odd_rows
from tests.support import collect_tuples

FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
RECORD_OR_LINE_PATTERN = re.compile(
    rf"(?!\Z)({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+|[^\n]*?)\r?(?:\n|\Z)"
)


def read_records(spark, path):
    lines_df = files.read_raw_lines(spark, str(path))
    return [line for *_, line in collect_tuples(lines_df, *files.FILE_ORDER, "line")]


def test_multi_partition_read_of_single_file_matches_python_csv(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    rng = random.Random(0)
    values = [*odd_rows.TITLES[1:-1], "\n", '\n"\n', ",\r\n,", "a long field\n" * 250]
    records = [rng.choices(values, k=3) for _ in range(60)]
    csv_path = tmp_path / "raw.csv"
    with csv_path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(records)

    assert read_physical_lines(spark.read, str(csv_path)).rdd.getNumPartitions() > 5
    headlines_df, malformed_df = parse_lines(files.read_raw_lines(spark, str(csv_path)))
    actual = [
        row[1:] for row in collect_tuples(headlines_df, "headline_no", *HEADLINE_FIELDS)
    ]
    assert actual == [tuple(value or None for value in record) for record in records]
    assert malformed_df.isEmpty()


@pytest.mark.parametrize("piece_lines", [1, 3, 10_000])
def test_record_boundaries_match_sequential_read(spark, tmp_path, setting, piece_lines):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(piece_lines))
    rng = random.Random(piece_lines)
    fragments = ['"', '"', ",", "a", "\n", "\n", "\r\n", '\n"\n']
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(10)]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    expected = [
        record for text in texts for record in RECORD_OR_LINE_PATTERN.findall(text)
    ]
    assert read_records(spark, tmp_path) == expected


def test_unclosed_quote_does_not_consume_subsequent_records(spark, tmp_path):
    (tmp_path / "raw.csv").write_bytes(b'a,"cut\r\nb,c\n')
    assert read_records(spark, tmp_path) == ['a,"cut', "b,c"]


def test_bom_is_stripped_only_at_start_of_file(spark, tmp_path):
    (tmp_path / "raw.csv").write_bytes('\ufeff"a"\n\ufeffb'.encode())
    assert read_records(spark, tmp_path) == ['"a"', "\ufeffb"]


def test_jsonl_line_numbers_are_stable_across_splits_and_crashes(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "100")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = [(b'{"id": %d}' % n, b"", b'{"id": "\xe9"}')[n % 3] for n in range(1, 61)]
    (input_dir / "a.jsonl").write_bytes(b"\n".join(lines) + b"\n")
    job = stories.StoryLineLoader(spark, f"{tmp_path}/lines")
    run_with_crash(
        job, feeds.stream_lines(spark, str(input_dir)), new_stream_settings(spark)
    )
    expected = [(n, False, None) if n % 3 else (n, True, str(n)) for n in range(1, 61)]
    assert collect_tuples(job.read(), "line_no", "readable", "id") == expected


def test_jsonl_directory_feed_can_skip_backlog(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    settings = new_stream_settings(spark)
    input_dir.mkdir()
    latest_job, earliest_job = (
        posts.PostOffsetRecorder(spark, f"{tmp_path}/{name}")
        for name in ("late", "whole")
    )
    for name in ("old", "new"):
        (input_dir / name).write_text(f'{{"id": "{name}", "text": ""}}\n' * 2)
        stream_df = feeds.stream_feed_from_latest(
            spark, f"jsonl:{input_dir}", settings.progress
        )
        latest_job.run(stream_df, settings)
    assert collect_tuples(latest_job.read(), "id", "log_offset") == [
        ("new", 0),
        ("new", 1),
    ]
    earliest_job.run(
        feeds.stream_feed(spark, f"jsonl:{input_dir}"), new_stream_settings(spark)
    )
    assert len(set(collect_tuples(earliest_job.read(), "message_id"))) == 4
