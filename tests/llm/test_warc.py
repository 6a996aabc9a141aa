"""Archives are valid WARC, round-trip every payload, and are read with coalesced range requests."""

import gzip
import hashlib
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from newsweir.llm import queries, queries_sql, shards, warc
from tests.llm.support import documents, random_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    table,
    collect_tuples,
)

SCHEMA = "page_id bigint, url string, html string"

# Synthetic test data, including the header and record injection attempts.
PAGES = [
    (1, "https://a.example/1", "é" * 500),
    (5, "https://a.example/5", "é" * 500),
    (5, "https://a.example/5", "é" * 500),
    (None, "https://a.example/none", "é" * 500),
    (6, "https://a.example/6", "x" * 999),
    (7, "https://a.example/7", "x" * 999),
    (8, None, None),
    (9, "", ""),
    (10, "https://a.example/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00"),
    (None, "https://a.example/long", random_text(100_000)),
]


def test_edge_case_pages_round_trip(spark, tmp_path, either_join):
    output_dir = f"{tmp_path}/out"
    warc.write_archives(documents(PAGES, SCHEMA), output_dir)
    index_df = warc.read_index(spark, output_dir)
    records_df = warc.read_records(index_df, output_dir)

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = len(payload) == 1000 and page_id != 5
        record_fields = ("revisit", 5) if is_revisit else ("response", None)
        payload_fields = (hashlib.sha1(payload).hexdigest(), len(payload))
        expected.append(
            (page_id, *record_fields, *payload_fields, None if is_revisit else payload)
        )
    assert_same_rows(collect_tuples(records_df.drop("url")), expected)
    assert collect_tuples(records_df.drop("payload")) == collect_tuples(
        index_df.drop("file", "offset", "length")
    )
    urls = dict(collect_tuples(records_df.filter("page_id >= 8"), "page_id", "url"))
    assert urls == {
        8: warc.NO_URL,
        9: "",
        10: "https://a.example/a%20b%0D%0AWARC-Type:%20revisit",
    }

    resolved_df = warc.read_records(
        warc.resolve_revisits(index_df.filter("page_id = 1"), output_dir), output_dir
    )
    assert set(collect_tuples(resolved_df, "page_id", "payload")) == {
        (5, "é".encode() * 500)
    }


def test_archives_can_be_read_sequentially_without_index(spark, tmp_path):
    warc.write_archives(table(SCHEMA, PAGES), f"{tmp_path}/out")
    headers = []
    for path in tmp_path.glob("out/shards/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            headers.append(dict(re.findall(r"([\w-]+): ([^\r]*)", header.decode())))
            remaining = remaining[int(headers[-1]["Content-Length"]) :].removeprefix(
                b"\r\n\r\n"
            )
    assert sum(header["WARC-Type"] != "warcinfo" for header in headers) == len(PAGES)
    response_ids = {
        header["WARC-Record-ID"] for header in headers if header.get("Page-ID") == "5"
    }
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } == response_ids


def test_coalesces_nearby_ranges_into_one_request():
    distant_offset = shards.GAP_BYTES + 400
    boundary = shards.REQUEST_BYTES
    offsets = [0, 100, 250, distant_offset, boundary - 100, boundary, boundary]
    entries = pa.record_batch(
        {"file": [*"aaaaaab"], "offset": offsets, "length": [100] * 7}
    )
    requests = [
        request["offset"].to_pylist() for request in shards.coalesce_ranges(entries)
    ]
    assert requests == [
        [0, 100, 250],
        [distant_offset],
        [boundary - 100],
        [boundary],
        [boundary],
    ]


def test_parses_only_selected_records_and_detects_corruption(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    warc.write_archives(table(SCHEMA, PAGES[4:6]).coalesce(1), output_dir)
    (path,) = tmp_path.glob("out/shards/*")
    # The last record is deliberately corrupted.
    path.write_bytes(path.read_bytes()[:-30] + bytes(30))
    index_df = warc.read_index(spark, output_dir)
    assert collect_tuples(
        warc.read_records(index_df.filter("page_id = 6"), output_dir), "page_id"
    ) == [(6,)]
    with pytest.raises(PySparkException):
        warc.read_records(index_df, output_dir).collect()


def test_discards_shard_from_uncommitted_task_attempt(spark, tmp_path):
    def write_shard(batches, file):
        file.append(b"bytes")
        if next(batches)["id"][0].as_py() == 1:
            yield [[file.name]]

    shards.write_shards(
        spark.range(0, 2, 1, 2), str(tmp_path), ".bin", write_shard, "file string"
    )
    assert [path.name[:6] for path in tmp_path.rglob("*.bin")] == ["000001"]


def test_empty_input_returns_no_records(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    warc.write_archives(documents([], SCHEMA), output_dir)
    assert warc.read_records(warc.read_index(spark, output_dir), output_dir).isEmpty()


def test_query_matches_reference_sql(spark, tmp_path):
    pages_df = spark.read.parquet(f"{data_folder('sf0.001')}/pages.parquet")
    duplicates_df = pages_df.selectExpr(
        "page_id + 1000", "url", "if(page_id > 2, html, NULL)"
    )
    pages_df.union(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
    records_df = queries.warc_records(spark, str(tmp_path))
    assert_matches_sql(records_df, connection, queries_sql.WARC_RECORDS)
