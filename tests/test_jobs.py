"""Tests for batch job outputs, including behavior on rerun and restart."""

import json

import pytest

from newsweir import schemas
from newsweir.jobs import headlines
from newsweir.operators.articles import label, parse_lines
from newsweir.plans import entities_sql
from newsweir.plans.topics import post_backfill_job
from newsweir.sinks.files import write_json_records, write_raw_csv
from newsweir.sources import files
from newsweir.sources.tables import read_parquet, read_table
from tests.support import (
    StreamingJobHarness,
    timestamp_at,
    open_duckdb,
    table,
    collect_tuples,
)


def test_label_headlines_previews_quarantines_and_overwrites(spark, tmp_path, capsys):
    long_title = "a great title " * 20
    for lines in (["old,u,1"], [f"{long_title},u,2", '"cut off', ""]):
        output_path = headlines.label_headlines(
            table("line string", zip(lines)), str(tmp_path)
        )
    processed_df = files.read_processed_csv(spark, output_path)
    assert collect_tuples(processed_df, "time", "sentiment") == [("2", "positive")]
    assert collect_tuples(spark.read.csv(output_path, header=True), "time") == [("2",)]
    assert collect_tuples(
        read_parquet(spark, f"{tmp_path}/badly_quoted", "line string")
    ) == [('"cut off',)]
    assert long_title in capsys.readouterr().out


def test_both_raw_csv_readers_preserve_leading_bom_in_title(spark, tmp_path):
    records = [("\ufefftitle", None, "1")]
    raw_dir = f"{tmp_path}/raw"
    write_raw_csv(
        table(schemas.string_schema(schemas.HEADLINE_FIELDS), records), raw_dir
    )
    parsed_df, _ = parse_lines(files.read_raw_lines(spark, raw_dir))
    for df in (parsed_df, files.read_raw_csv(spark, raw_dir)):
        assert collect_tuples(df, *schemas.HEADLINE_FIELDS) == records


def test_missing_processed_file_returns_empty_results(spark, tmp_path):
    assert headlines.summarize_sentiment(spark, f"{tmp_path}/missing").isEmpty()
    records_path = headlines.export_records(spark, f"{tmp_path}/missing", str(tmp_path))
    assert files.read_json_records(spark, records_path).isEmpty()


def test_exported_files_are_json_arrays_of_bounded_size(spark, tmp_path, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    articles_df = label(
        table(schemas.HEADLINES, [(n, f"title {n}", "", "") for n in range(20)])
    )
    write_json_records(articles_df.coalesce(1), f"{tmp_path}/out", file_bytes=300)
    part_files = tmp_path.glob("out/part-*")
    arrays = [json.loads(file.read_text()) for file in part_files]
    assert list(map(len, arrays)) == [4] * 5
    assert {tuple(record) for array in arrays for record in array} == {
        schemas.ARTICLE_FIELDS
    }


def test_dashboard_rejects_records_without_sentiment(spark, tmp_path):
    (tmp_path / "news.json").write_text('[{"title": "unlabelled"}]')
    for records_df in (
        files.read_json_records(spark, str(tmp_path)),
        table("title string", []),
    ):
        with pytest.raises(ValueError, match="sentiment"):
            headlines.build_dashboard(records_df)


def test_pipeline_rerun_adds_only_new_stories(spark, tmp_path):
    def deliver_poll(poll_id, *titles):
        entries = [
            (
                poll_id,
                timestamp_at(minutes=poll_id),
                rank,
                len(title),
                (title, None, 1, 1),
            )
            for rank, title in enumerate(titles, 1)
        ]
        return harness.deliver(table(schemas.STORY_LISTINGS, entries))

    harness = StreamingJobHarness(spark)
    headlines.run_pipeline(deliver_poll(1, "zebra win"), str(tmp_path))
    dashboard_df = headlines.run_pipeline(
        deliver_poll(2, "apple", "zebra win"), str(tmp_path)
    )
    assert collect_tuples(dashboard_df) == [
        (2, 1, 0, 1, "50%", "0%", ["zebra", "apple"], [1, 1])
    ]


def test_backfill_inserts_first_valid_row_per_new_id(spark, odd_folder):
    expected_sql = f"""
    SELECT id, subreddit, (
        SELECT count(*) FROM ({entities_sql.ENTITY_MENTIONS}) AS found
        WHERE found.post_no = posts.post_no AND NOT contains(entity_text, '::'))
    FROM posts
    WHERE text IS NOT NULL AND length(id) <= 20 AND coalesce(length(subreddit), 0) <= 100
        AND id NOT IN (SELECT post_id FROM stored_topics)
    QUALIFY post_no = min(post_no) OVER (PARTITION BY id) ORDER BY id"""
    inserted = collect_tuples(post_backfill_job(spark, odd_folder))
    assert [row[:3] for row in inserted] == open_duckdb(odd_folder).execute(
        expected_sql
    ).fetchall()
    assert all(
        0 <= topic < 8 and len(set(words.split(","))) == 6
        for *_, topic, words in inserted
    )
