"""Token files round-trip losslessly and in order."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from newsweir.llm import queries, varbytes
from newsweir.llm.ragged import Ragged
from newsweir.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_generated_table,
    library_ids,
    random_text,
)
from tests.support import assert_same_rows, data_folder, collect_tuples

UINT32_VALUES = st.integers(0, 2**32 - 1) | st.sampled_from(
    [0, 1, 255, 256, 65535, 65536]
)


def make_ragged_array(rows):
    lengths = np.array([len(row) for row in rows], np.int64)
    return Ragged.of_lengths(np.array(sum(rows, []), np.uint32), lengths)


@settings(deadline=None)
@given(st.lists(st.lists(UINT32_VALUES)))
def test_varbyte_encoding_round_trips(rows):
    control, data = varbytes.encode(make_ragged_array(rows))
    decoded = varbytes.decode(
        control.values, data.values, make_ragged_array(rows).lengths
    )
    assert [row.tolist() for row in decoded.rows()] == rows


def test_varbyte_encoding_separates_control_and_data_bytes():
    control, data = varbytes.encode(
        make_ragged_array([[0, 7, 0x0102, 0x030405, 9], [], [1]])
    )
    assert [row.tolist() for row in control.rows()] == [
        [0b11_10_01_00, 0b01],
        [],
        [0b01],
    ]
    assert [row.tolist() for row in data.rows()] == [[7, 2, 1, 5, 4, 3, 0, 9], [], [1]]


def test_edge_case_documents_round_trip_in_doc_id_order(spark, tokenizer, tmp_path):
    output_dir = f"{tmp_path}/a folder"
    write_token_files(documents(EDGE_CASE_DOCUMENTS), output_dir, tokenizer, 2, files=4)
    rows = collect_tuples(
        read_token_files(spark, output_dir), "start", "n_tokens", "doc_id", "ids"
    )
    starts, lengths, doc_ids, _ = zip(*rows, strict=True)
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    expected = [
        (n, np.array([*library_ids(text), 2], "<u4").tobytes())
        for n, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([row[2:] for row in rows], expected)
    subset_df = read_token_files(spark, output_dir, between=(-(2**62), 2))
    assert collect_tuples(subset_df, "start", "n_tokens", "doc_id", "ids") == rows[2:5]


def test_frequent_tokens_get_low_ranks_and_encode_compactly(tokenizer, tmp_path):
    text = random_text(20_000)
    write_token_files(documents([(1, text)]), f"{tmp_path}/out", tokenizer, 2)
    counts = Counter(library_ids(text))
    top_counts = [
        counts[token] for token in np.fromfile(tmp_path / "out/ranks.u32", "<u4")[:50]
    ]
    assert top_counts == sorted(counts.values(), reverse=True)[:50]
    (shard,) = tmp_path.glob("out/shards/*")
    assert shard.stat().st_size < 1.3 * counts.total()


def test_detects_corrupted_shard(spark, tokenizer, tmp_path):
    write_token_files(
        documents([(1, random_text(50))]), f"{tmp_path}/out", tokenizer, 2
    )
    (shard,) = tmp_path.glob("out/shards/*")
    # The last byte is deliberately corrupted.
    shard.write_bytes(shard.read_bytes()[:-1] + b"\xfe")
    with pytest.raises(PySparkException, match="damaged"):
        read_token_files(spark, f"{tmp_path}/out").collect()


def test_empty_input_writes_empty_dataset_that_is_not_overwritten(
    spark, tokenizer, tmp_path
):
    write_token_files(documents([]), f"{tmp_path}/out", tokenizer, 2)
    with pytest.raises(OSError, match="Could not publish"):
        write_token_files(documents([(1, "a")]), f"{tmp_path}/out", tokenizer, 2)
    assert read_token_files(spark, f"{tmp_path}/out").isEmpty()


def test_query_round_trips_every_document(spark):
    expected, start = [], 0
    for doc_id, text in sorted(read_generated_table("documents", "doc_id", "text")):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_tuples(queries.token_file_contents(spark, data_folder("sf0.001")))
        == expected
    )
