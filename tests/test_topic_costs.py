"""Check that the topic jobs avoid operations that would be expensive on a large archive."""

from contextlib import contextmanager

from newsweir.models import lda, topics
from tests.support import collect_tuples
from tests.test_topic_models import make_topic_documents


def test_vocabulary_terms_reach_training_unchanged_without_json_round_trip(
    monkeypatch, capsys
):
    @contextmanager
    def build_and_verify_corpus(weighted_df, corpus_info):
        with lda.corpus_of(
            weighted_df.select("features"), corpus_info
        ) as vector_corpus:
            expected = collect_tuples(vector_corpus.packed)
        with lda.corpus_of(weighted_df, corpus_info) as corpus:
            assert collect_tuples(corpus.packed) == expected
            corpus.packed.explain()
            yield corpus

    monkeypatch.setattr(topics, "corpus_of", build_and_verify_corpus)
    topics.top_words(make_topic_documents(60), "n")
    plan = capsys.readouterr().out
    assert "collect_list" in plan and "from_json" not in plan
