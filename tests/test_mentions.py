"""Tests comparing dictionary-based entity tagging with a brute-force search."""

import random

import pytest

from newsweir import schemas
from newsweir.functions.entities import ENTITY_LABELS
from newsweir.operators import mentions
from newsweir.operators.mentions import EntityDictionary
from tests import odd_rows
from tests.support import assert_same_rows, table, collect_tuples

ENTITY_NAMES = [
    *odd_rows.TABLES["entity_names"],
    (" ", "EVENT"),
    ("++", "ORG"),
    ("Ada Ada", "ORG"),
]


def brute_force_mentions(text):
    def is_word_boundary(char):
        return not (char.isalpha() or char.isdecimal())

    matches = {
        (start, start + len(name), name, label)
        for name, label in ENTITY_NAMES
        if name and label in ENTITY_LABELS
        for start in range(len(text))
        if text.startswith(name, start)
        and is_word_boundary(text[:start][-1:])
        and is_word_boundary(text[start + len(name) :][:1])
    }
    return [
        (start, name, label)
        for start, end, name, label in matches
        if not any(
            a <= start and end <= b and b - a > end - start for a, b, *_ in matches
        )
    ]


@pytest.mark.parametrize("lead_chars", [None, 50])
def test_finds_mentions_across_segment_boundaries(either_join, monkeypatch, lead_chars):
    monkeypatch.setattr(mentions, "SEGMENT_CHARS", 7)
    rng = random.Random(3)
    fragments = [name for name, _ in ENTITY_NAMES if name] + [
        *"    .,\n🚀é7",
        " Times Square",
    ]
    texts = list(enumerate("".join(rng.choices(fragments, k=40)) for _ in range(60)))
    mentions_df = EntityDictionary(table(schemas.ENTITY_NAMES, ENTITY_NAMES)).mentions(
        table("n int, text string", [*texts, (-1, None), (-2, "")]), "n", lead_chars
    )
    expected = [
        (n, *match)
        for n, text in texts
        for match in brute_force_mentions(text[:lead_chars])
    ]
    assert_same_rows(collect_tuples(mentions_df), expected)


def test_empty_dictionary_returns_no_mentions():
    dictionary = EntityDictionary(table(schemas.ENTITY_NAMES, []))
    assert dictionary.mentions(table("n int, text string", [(1, "Ada")]), "n").isEmpty()
