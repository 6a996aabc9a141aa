"""Tests that evaluate the entity taggers and sentiment classifier on held-out texts."""

import math
import re

import pytest

from newsweir import schemas
from newsweir.functions.entities import ENTITY_LABELS, LEAD_CHARS
from newsweir.functions.sentiment import SENTIMENTS
from newsweir.models.entity_tagger import EntityTagger
from newsweir.models.pretrained import PretrainedTagger, load_tagger
from newsweir.models.sentiment_classifier import SentimentClassifier
from newsweir.operators.mentions import mentions_to_spans
from newsweir.plans import entities, headlines
from newsweir.sources.tables import read_table
from tests.support import data_folder, table, collect_tuples, write_tables


def assert_valid_spans(spans, texts, max_offset=LEAD_CHARS):
    last_end_by_key = {}
    for key, start, end, name, label in spans:
        assert last_end_by_key.get(key, 0) <= start < end <= max_offset
        assert texts[key][start:end] == name and label in ENTITY_LABELS
        last_end_by_key[key] = end


def test_tagger_finds_seen_and_unseen_entities_in_held_out_texts(spark):
    data_dir = data_folder("sf0.1")
    rows = collect_tuples(
        read_table(spark, data_dir, "labeled_texts").dropna(subset=["text", "spans"])
    )
    texts = {text_id: text for text_id, text, *_ in rows}
    gold_spans = {
        (text_id, start, end, text[start:end], label)
        for text_id, text, _, spans in rows
        for start, end, label in map(dict.values, spans)
        if label in ENTITY_LABELS
    }
    held_out = {span for span in gold_spans if span[0] % 5 == 0}
    predicted = collect_tuples(entities.entity_tagger_training(spark, data_dir))
    assert_valid_spans(predicted, texts)
    correct = held_out.intersection(predicted)
    assert 2 * len(correct) / (len(predicted) + len(held_out)) > 0.88
    assert (
        len({span[3] for span in correct} - {span[3] for span in gold_spans - held_out})
        > 20
    )


def test_tagger_learns_names_and_contexts(either_join, spark, tmp_path):
    names = ["Ada Lovel", "Bo Finch", "Cy Marsh", "Di Stone", "Ed Brook"]
    train_rows = [
        (0, f"we told {name} so", None, [(8, 8 + len(name), "PERSON")])
        for name in names
    ]
    train_rows += [
        (0, "eBuy", None, [(0, 4, label)]) for label in ("PRODUCT", "ORG", "PRODUCT")
    ]
    EntityTagger.fit(table(schemas.LABELED_TEXTS, train_rows)).save(str(tmp_path))
    texts = [
        (1, "🚀 they told Zoë Quill of eBuy"),
        (2, "Zoë Quill"),
        (3, None),
        (4, ""),
    ]
    tagger = load_tagger(spark, str(tmp_path))
    spans_df = mentions_to_spans(
        tagger.mentions(table("n int, text string", texts), "n"), "n"
    )
    assert collect_tuples(spans_df) == [
        (1, 12, 21, "Zoë Quill", "PERSON"),
        (1, 25, 29, "eBuy", "PRODUCT"),
    ]


def test_tagger_handles_edge_case_annotations_and_posts(spark, odd_folder):
    posts_df = read_table(spark, odd_folder, "posts")
    tagged = collect_tuples(entities.entity_learned_tagging(spark, odd_folder))
    assert {row[:2] for row in tagged} <= set(collect_tuples(posts_df, "post_no", "id"))
    spans = [(post_no, *span) for post_no, _, *span in tagged]
    assert_valid_spans(
        spans, dict(collect_tuples(posts_df, "post_no", "text")), math.inf
    )
    assert any(start > LEAD_CHARS for _, start, *_ in spans)
    assert {span[3:] for span in spans} == {("Ada", "PERSON"), ("Jordan", "GPE")}


def test_tagger_accuracy_is_reported_per_label(spark, odd_folder):
    scores = {
        row[0]: row[1:]
        for row in collect_tuples(entities.entity_tagger_accuracy(spark, odd_folder))
    }
    assert scores["PERSON"] == (1, 1, 1, 1.0, 1.0)
    assert scores["GPE"] == (1, 0, 0, 0.0, None)
    assert scores["EVENT"] == (0, 0, 0, None, None)


def test_tagger_learns_and_detects_span_at_offset_1500(spark, tmp_path):
    rows = [
        (text_id, "x " * 750 + "Zed", None, [(1500, 1503, "ORG")]) for text_id in (1, 5)
    ]
    data_dir = write_tables(tmp_path, {"labeled_texts": rows})
    assert ("ORG", 1, 1, 1, 1.0, 1.0) in collect_tuples(
        entities.entity_tagger_accuracy(spark, data_dir)
    )
    assert entities.entity_tagger_training(spark, data_dir).isEmpty()


def test_tagger_finds_unseen_entities_throughout_long_text(spark):
    names = ["Ada Lovel", "Bo Finch", "Cy Marsh", "Di Stone"]
    train_rows = [
        (0, f"we told {name} so", None, [(8, 8 + len(name), "PERSON")])
        for name in names
    ]
    tagger = EntityTagger.fit(table(schemas.LABELED_TEXTS, train_rows))
    mentions_df = tagger.mentions(
        table("n int, text string", [(1, "we told Jo Kerr so " * 20_000)]), "n"
    )
    assert collect_tuples(mentions_df, "start_char") == [
        (8 + 19 * n,) for n in range(20_000)
    ]


def test_pretrained_tagger_applies_char_limit_and_drops_unsupported_labels():
    def load_model():
        pattern = re.compile("(?P<PERSON>Ada)|(?P<DATE>Monday)")
        return lambda texts: (
            [(*match.span(), match.lastgroup) for match in pattern.finditer(text)]
            for text in texts
        )

    texts = [(1, "🚀 Ada, Monday"), (2, " " * LEAD_CHARS + "Ada"), (3, None), (4, "")]
    tagger = PretrainedTagger(load_model)
    texts_df = table("n bigint, text string", texts)
    assert collect_tuples(tagger.mentions(texts_df, "n", LEAD_CHARS)) == [
        (1, 2, "Ada", "PERSON")
    ]
    assert collect_tuples(tagger.mentions(texts_df, "n"), "n", "start_char") == [
        (1, 2),
        (2, LEAD_CHARS),
    ]


def test_load_tagger_supports_custom_model(spark, odd_folder, tmp_path):
    # Stub model that tags the first character of every text as an organization.
    module_path = tmp_path / "first_character.py"
    module_path.write_text(
        "def load():\n    return lambda texts: [[(0, 1, 'ORG')] for _ in texts]\n"
    )
    spark.sparkContext.addPyFile(str(module_path))
    texts_df = read_table(spark, odd_folder, "posts").select("post_no", "text")
    mentions_df = load_tagger(spark, "python:first_character:load").mentions(
        texts_df, "post_no"
    )
    expected = [
        (post_no, text[0]) for post_no, text in collect_tuples(texts_df) if text
    ]
    assert collect_tuples(mentions_df, "post_no", "entity_text") == expected


def test_classifier_beats_majority_class_baseline_on_held_out_texts(spark):
    data_dir = data_folder("sf0.01")
    gold_labels = dict(
        collect_tuples(
            read_table(spark, data_dir, "labeled_texts"), "text_id", "sentiment"
        )
    )
    predictions = collect_tuples(
        headlines.sentiment_classifier_training(spark, data_dir)
    )
    assert all(1 / 3 <= confidence <= 1 for *_, confidence in predictions)
    evaluated = {
        text_id: label
        for text_id, label, _ in predictions
        if gold_labels[text_id] in SENTIMENTS
    }
    assert all(text_id % 5 == 0 for text_id in evaluated)
    model_correct = sum(
        label == gold_labels[text_id] for text_id, label in evaluated.items()
    )
    baseline_correct = max(
        sum(gold_labels[text_id] == label for text_id in evaluated)
        for label in SENTIMENTS
    )
    assert model_correct >= baseline_correct + 0.15 * len(evaluated)


@pytest.mark.parametrize("verdicts", [["negative"], ["negative", "neutral"]])
def test_classifier_handles_classes_missing_from_training_data(verdicts):
    rows = [
        (text_id, label, label, None) for text_id, label in enumerate(verdicts * 10)
    ]
    classifier = SentimentClassifier.fit(table(schemas.LABELED_TEXTS, rows))
    predictions_df = classifier.label(
        table("text string", [("NEGATIVE",), ("negative",)])
    )
    upper, lower = collect_tuples(predictions_df, "predicted", "confidence")
    assert upper == lower and upper[0] == "negative" and 0.5 < upper[1] <= 1


def test_rule_and_classifier_are_compared_on_held_out_texts(spark, tmp_path):
    examples = [("a great day", "positive"), ("a new window", "neutral")] * 10 + [
        ("bad", None)
    ]
    rows = [(text_id, *example, None) for text_id, example in enumerate(examples)]
    data_dir = write_tables(tmp_path, {"labeled_texts": rows})
    assert collect_tuples(headlines.sentiment_method_accuracy(spark, data_dir)) == [
        ("classifier", "neutral", 2, 2, 1.0),
        ("classifier", "positive", 2, 2, 1.0),
        ("rule", "neutral", 2, 0, 0.0),
        ("rule", "positive", 2, 2, 1.0),
    ]


def test_classifier_returns_no_predictions_without_labeled_data(spark, empty_folder):
    assert headlines.sentiment_classifier_training(spark, empty_folder).isEmpty()
