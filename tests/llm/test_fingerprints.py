"""Tests that fingerprints match a reference implementation and stay close under small edits."""

import math
from collections import Counter
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from newsweir.llm import fingerprints
from newsweir.llm.fingerprints import (
    fingerprint_distance,
    differences,
    digests,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_generated_table,
    random_text,
)
from tests.support import assert_same_rows, table, collect_tuples

MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51)


def byte_by_byte(text):
    data = bytes(4) + (text or "").encode() + bytes(4)
    counts = Counter(
        (data[pos] + (data[pos + second] << 8) + (data[pos + third] << 16))
        * factor
        % 2**32
        >> 24
        for (second, third), factor in zip(
            combinations(range(1, 5), 2), MULTIPLIERS, strict=True
        )
        for pos in range(len(data) - 4)
    )
    sorted_counts = sorted(counts[bucket] for bucket in range(256))
    quartiles = sorted_counts[63], sorted_counts[127], sorted_counts[191]
    q1_ratio, q2_ratio = (
        min(16 * value // max(quartiles[2], 1), 15) for value in quartiles[:2]
    )
    body = sum(
        sum(counts[n] > value for value in quartiles) << 2 * n for n in range(256)
    )
    header = [int(math.log(len(data) - 7, 1.25)), q1_ratio << 4 | q2_ratio]
    return bytes(header) + body.to_bytes(64, "little")


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_digests_match_reference_implementation(texts):
    assert digests(pa.array(texts)).to_pylist() == list(map(byte_by_byte, texts))


def test_fingerprint_covers_full_text_of_edge_case_documents(spark):
    result_df = documents(EDGE_CASE_DOCUMENTS).select("doc_id", fingerprint("text"))
    assert_same_rows(
        collect_tuples(result_df),
        [(n, byte_by_byte(text).hex()) for n, text in EDGE_CASE_DOCUMENTS],
    )
    assert collect_tuples(documents([]).select(fingerprint("text"))) == []


@settings(deadline=None)
@given(st.binary(min_size=66, max_size=66), st.binary(min_size=66, max_size=66))
def test_distance_is_symmetric_bounded_and_zero_only_for_equal_digests(first, second):
    forward, reverse = differences(
        pa.array([first, second]), pa.array([second, first])
    ).to_pylist()
    assert 0 <= forward == reverse <= fingerprints.MAX_DISTANCE
    assert (forward == 0) == (first == second)


def test_invalid_fingerprints_have_null_distance_and_similarity(spark):
    zeros = "00" * 66
    other = "0310" + "1b" + "00" * 63
    pairs_df = table(
        "n int, other string", enumerate([zeros, other, "ff" * 66, None, "ab", "xyz"])
    )
    pairs_df = pairs_df.selectExpr("*", f"'{zeros}' AS blank")
    result_df = pairs_df.select(
        "n",
        fingerprint_distance("blank", "other"),
        fingerprint_similarity("blank", "other"),
    )
    expected_valid = [(0, 0, 1.0), (1, 35, 1 - 35 / 512), (2, 512, 0.0)]
    assert collect_tuples(result_df) == [
        *expected_valid,
        *((n, None, None) for n in (3, 4, 5)),
    ]


def test_edited_text_is_closer_than_unrelated_document():
    texts = sorted(
        {
            text
            for (text,) in read_generated_table("documents", "text")
            if len(text) > 500
        },
        key=len,
    )
    edited_texts = [
        text[: len(text) * 9 // 10] + random_text(len(text) // 70) for text in texts
    ]
    original, edited, unrelated = (
        digests(pa.array(batch))
        for batch in (texts, edited_texts, texts[3:] + texts[:3])
    )
    is_closer = (
        differences(original, edited).to_numpy()
        < differences(original, unrelated).to_numpy()
    )
    assert is_closer.mean() > 0.97
