"""Tests for row-level transformations, using examples and Python reference implementations."""

import csv
import json
import re
from datetime import date
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.functions import vector_to_array

from newsweir.functions import dates, entities, numbers, sentiment, text, vectors
from newsweir.operators.articles import parse_lines
from newsweir.operators.messages import decode
from newsweir.sources.files import read_raw_lines
from tests import odd_rows
from tests.support import timestamp_at, apply_column_function, messages, collect_tuples

# Each example is a batch of values to amortize the fixed overhead of a Spark job.
fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)

_FRAGMENTS = st.sampled_from(
    [
        "http",
        "HTTP://a.test",
        "video",
        "Growth",
        *' \t\n\r\x0b\x1c\x85\u00a0\u2028,"\\%-İ\u212a',
    ]
)
TEXT_BATCHES = st.lists(
    st.lists(_FRAGMENTS | st.text(max_size=3), max_size=8).map("".join),
    min_size=30,
    max_size=60,
)


def test_clean_title_strips_punctuation_and_preserves_spaces():
    titles = [None, "P – Formal", " Self-hosted ", "a\u00a0b", "\u212aelvin"]
    assert apply_column_function(text.clean_title, titles) == [
        None,
        "p  formal",
        " selfhosted ",
        "ab",
        "elvin",
    ]


def test_clean_text_splits_on_punctuation_and_removes_urls():
    posts = [
        None,
        "",
        "Self-made HTTP://a.test/x http",
        "http://a.test\u00a0tail",
        "\u212aelvin",
    ]
    assert apply_column_function(text.clean_text, posts) == [
        "",
        "",
        "self made http",
        "tail",
        "kelvin",
    ]


@fast_settings
@given(TEXT_BATCHES)
def test_clean_text_matches_python_and_is_idempotent(posts):
    words = [
        re.findall("[a-z]+", re.sub(r"http\S+", "", post.lower())) for post in posts
    ]
    cleaned = [" ".join(post_words) for post_words in words]
    assert apply_column_function(text.text_words, posts) == words
    assert apply_column_function(text.clean_text, posts + cleaned) == cleaned + cleaned


@fast_settings
@given(TEXT_BATCHES)
def test_keyword_extraction_matches_python(titles):
    def extract_keywords(title):
        words = re.sub(r"[^a-zA-Z\s]", "", title, flags=re.ASCII).lower().split()
        return [
            word for word in words if len(word) >= 5 and word not in text.FILLER_WORDS
        ]

    actual = apply_column_function(
        lambda title: text.extract_title_keywords(text.clean_title(title)), titles
    )
    assert actual == [extract_keywords(title) for title in titles]


def test_title_sentiment_matches_substrings_and_prioritizes_positive():
    labels = {
        "Baldwin Effect": "positive",
        "swinging into failure": "positive",
        "A B-U-G took it": "negative",
        "w in": "neutral",
        None: "neutral",
    }
    assert apply_column_function(sentiment.title_sentiment, labels) == list(
        labels.values()
    )


def test_site_of_extracts_hostname():
    expected = [
        None,
        None,
        "example.test",
        "www.example.test",
        None,
        None,
        "example.test",
    ]
    assert apply_column_function(text.site_of, odd_rows.URLS) == expected


def test_format_percent_rounds_half_to_even():
    ratios = [(part, total) for total in (1, 3, 8, 200) for part in range(total + 1)]
    ratios.append((10**15 + 1, 8 * 10**15))
    actual = apply_column_function(
        lambda ratio: numbers.format_percent(ratio.part, ratio.total),
        [*ratios, (0, 0)],
        "struct<part: bigint, total: bigint>",
    )
    assert actual == [
        *(f"{round(Fraction(100 * part, total))}%" for part, total in ratios),
        "0%",
    ]


def test_utc_day_uses_utc_date_boundaries():
    timestamps = [
        timestamp_at(microseconds=-1),
        timestamp_at(),
        timestamp_at(hours=23, minutes=59),
    ]
    expected = [date(2025, 3, 2), date(2025, 3, 3), date(2025, 3, 3)]
    assert apply_column_function(dates.utc_day, timestamps, "timestamp") == expected


def test_publication_day_accepts_only_well_formed_epoch_seconds():
    times = ["86400", "1741000000000", " 1", "1\n", "-1", "٣", None]
    assert apply_column_function(dates.publication_day, times) == [
        date(1970, 1, 2),
        *[None] * 6,
    ]


def test_decode_entities_drops_entries_without_exactly_two_parts():
    encoded = [["Ada::PERSON", "a::b::ORG", "bare", "x:::ORG"]]
    assert apply_column_function(
        entities.decode_entities, encoded, "array<string>"
    ) == [
        [
            {"entity_text": "Ada", "entity_label": "PERSON"},
            {"entity_text": "x", "entity_label": ":ORG"},
        ]
    ]


def test_largest_position_returns_first_index_on_ties():
    distributions = [[0.2, 0.4, 0.4], [0.0, 0.0], [], None]
    assert apply_column_function(
        vectors.largest_position, distributions, "array<double>"
    ) == [1, 0, 0, 0]


def test_sparse_vector_preserves_exact_values():
    dense = apply_column_function(
        lambda entries: vector_to_array(vectors.sparse_vector(3, entries)),
        [[(0, 1 / 3), (2, 1e-300)], []],
        "array<struct<index: int, value: double>>",
    )
    assert dense == [[1 / 3, 0.0, 1e-300], [0.0, 0.0, 0.0]]


@fast_settings
@given(TEXT_BATCHES)
def test_python_csv_writer_records_round_trip(spark, tmp_path_factory, values):
    records = [("first", "", ""), *zip(values, values[1:], values[2:], strict=False)]
    path = tmp_path_factory.mktemp("csv") / "raw.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(records)
    headlines_df, malformed_df = parse_lines(read_raw_lines(spark, str(path)))
    expected = [tuple(value or None for value in record) for record in records]
    assert [row[2:] for row in collect_tuples(headlines_df)] == expected
    assert malformed_df.isEmpty()


def test_payload_is_readable_iff_python_parses_a_json_object():
    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload.decode()), dict)
        except (AttributeError, ValueError):
            return False

    messages_df = messages(odd_rows.BROKEN_PAYLOADS + odd_rows.UNUSUAL_PAYLOADS)
    for fields in ({"text": "string"}, {"score": "int"}):
        for payload, readable in collect_tuples(
            decode(messages_df, fields), "payload", "readable"
        ):
            assert readable == is_json_object(payload), payload


def test_decode_keeps_last_value_of_duplicate_key():
    messages_df = messages(['{"text": "a", "score": 1, "text": null, "score": 2}'])
    assert collect_tuples(
        decode(messages_df, {"text": "string", "score": "int"}), "text", "score"
    ) == [(None, 2)]


def test_decode_preserves_numeric_literals_in_string_fields():
    literals = [
        "10000000.0",
        "1.50",
        "1.5",
        "1e3",
        "-0",
        "1E400",
        "42",
        '"n1.50"',
        '"1.5"',
    ]
    messages_df = messages(
        f'{{"other": "\\" -1", "id": {value}, "score": 7}}' for value in literals
    )
    decoded_df = decode(messages_df, {"id": "string", "score": "int"})
    assert collect_tuples(decoded_df, "id", "score") == sorted(
        (value.strip('"'), 7) for value in literals
    )


def test_invalid_score_is_null_on_both_decode_paths():
    scores = [
        '{"k": 1, "k": 2}',
        '"12"',
        '"n12"',
        "3.0",
        "1e2",
        "2147483648",
        "true",
        "[1]",
    ]
    messages_df = messages(
        f'{{"id": {id_}, "score": {score}}}' for score in scores for id_ in ("1", "1.0")
    )
    decoded_df = decode(messages_df, {"id": "string", "score": "int"})
    assert set(collect_tuples(decoded_df, "readable", "score")) == {(True, None)}
