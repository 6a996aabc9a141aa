"""Pattern spans match a regex reference, and learned formats detect secrets without a keyword.

All credentials in this module are synthetic.
"""

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from newsweir.llm import queries
from newsweir.llm.automata import Automaton
from newsweir.llm.ragged import Ragged
from newsweir.llm.secret_scans import SecretScanner, label_tokens
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_generated_table,
    random_text,
)
from tests.support import data_folder, apply_column_function, table, collect_tuples

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
ALPHANUMERIC = string.ascii_letters + string.digits


def by_patterns(text, whole_match=False):
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def keys(prefix, alphabet, length, count, seed=0):
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def log_likelihoods(automaton, values):
    return automaton.log_likelihoods(Ragged.of_bytes(pa.array(values)))


def scan_spans(scanner, texts):
    results = apply_column_function(scanner.spans, texts)
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in results
    ]


def test_automaton_keeps_fixed_prefix_states_and_merges_random_suffix_states():
    automaton = Automaton.infer(
        key.encode() for key in keys("zq_", string.digits, 20, 200)
    )
    assert 4 <= len(automaton.successors) <= 8
    assert np.exp(automaton.log_probabilities).sum(axis=1) == pytest.approx(1)
    unseen = log_likelihoods(automaton, keys("zq_", string.digits, 20, 30, seed=1))
    wrong_prefix = log_likelihoods(
        automaton, keys("_qz", string.digits, 20, 30, seed=1)
    )
    wrong_suffix = log_likelihoods(
        automaton, keys("zq_", string.ascii_letters, 20, 30, seed=1)
    )
    assert unseen.min() > max(wrong_prefix.max(), wrong_suffix.max()) + 10


def test_log_likelihoods_are_independent_of_batching():
    values = ["", *random_text(60).split(), "x" * 5000]
    automaton = Automaton.infer(value.encode() for value in values[:40])
    unbatched = [log_likelihoods(automaton, [value])[0] for value in values]
    assert log_likelihoods(automaton, values).tolist() == unbatched


def test_pattern_spans_match_regex_reference(spark):
    fragments = [
        *(
            "password",
            "PassWD",
            "secret",
            "ſecret",
            "to\u212aen",
            "Token",
            "api_key",
            "APIKEY",
        ),
        *("AKIA", "ABCDEFG", "0123abcd", "f", "x.y/z+", "é", "😀", "\n", *"==::\"'  "),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += ["a" * 15, "a" * 16, "AKIA" + "Z" * 13, "AKIA" + "Z" * 14, "0" * 300_000]
    texts += [f"token=secret : {'x' * 12}", f"{random_text(40_000)} passwd:{'f' * 16}"]
    texts += [text for _, text in EDGE_CASE_DOCUMENTS]
    expected = list(map(by_patterns, texts))
    assert {span[0] for spans in expected[:3000] for span in spans} == set(RULES)
    assert scan_spans(SecretScanner(), texts) == expected


def test_format_learned_from_assignments_is_detected_without_keyword(spark):
    train_keys = enumerate(keys("demo_", ALPHANUMERIC, 24, 150))
    corpus_df = documents(
        (n, f"{random_text(300, n)} token = '{key}' end") for n, key in train_keys
    )
    scanner = SecretScanner.learn(label_tokens(corpus_df))

    test_keys = keys("demo_", ALPHANUMERIC, 24, 100, seed=1)
    assert (
        scan_spans(scanner, [f"é {key}." for key in test_keys])
        == [[("format", 2, 31)]] * 100
    )
    non_secrets = [random_text(3000, 999), "INTERNATIONALISATION 555-010-0199"]
    assert not any(scan_spans(scanner, non_secrets + keys("", ALPHANUMERIC, 29, 50)))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    corpus_df = documents(enumerate(keys("", "0123456789abcdef", 20, 200)))
    assert label_tokens(corpus_df.coalesce(1), 10).count() == 10
    (first,), (second,) = (
        SecretScanner.learn(label_tokens(corpus_df.repartition(n), 10), 10).formats
        for n in (1, 3)
    )
    assert np.array_equal(first.log_probabilities, second.log_probabilities)


def test_learns_no_formats_from_empty_or_null_examples(spark):
    assert SecretScanner.learn(label_tokens(documents([]))) == SecretScanner()
    nulls_df = table("label string, value string", [(None, "a"), ("a", None)])
    assert SecretScanner.learn(nulls_df) == SecretScanner()


def test_redact_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f"é password=x{'ab12' * 5}x, AKIA{'Q' * 14} é",
        "f" * 16,
        None,
        "",
        random_text(50),
    ]
    redacted = ["é password=[SECRET], [SECRET] é", "[SECRET]", *texts[2:]]
    assert apply_column_function(SecretScanner().redact, texts) == redacted


def test_query_reports_pattern_spans_with_few_false_positives(spark):
    texts = dict(read_generated_table("documents", "doc_id", "text", folder="sf0.01"))
    rows = collect_tuples(queries.secret_spans(spark, data_folder("sf0.01")))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *counts, digest, spans, _ in rows:
        expected = by_patterns(texts[doc_id], whole_match=True)
        serialized = [":".join(map(str, span)) for span in expected]
        assert counts == [sum(span[0] == kind for span in expected) for kind in RULES]
        assert digest == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.startswith(tuple(RULES))
        ] == serialized
    assert sum(row[-1] for row in rows) <= 2


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [f"é Token = '{'ab12' * 4}'", "password = short_value", None]
    documents(enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_tuples(
        queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    assert actual == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(["assign:2:27,hex:11:27", "", ""])
    ]
