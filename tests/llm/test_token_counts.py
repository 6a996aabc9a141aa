"""Token IDs match the tokenizer library, and the cache avoids tokenizing the same text twice."""

import os

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsweir.llm import queries, tokenizing
from newsweir.llm.token_counts import count_tokens
from newsweir.llm.tokenizing import Tokenizer
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_generated_table,
    library_ids,
    random_text,
)
from tests.support import assert_same_rows, data_folder, table, collect_tuples

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000'.,!<|>-_7aZsé×ß漢😀\u0301\x00",
    *("'s", "'ll", "\n\n", "the", "<|endoftext|>", "endoftext"),
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5)
)
def test_per_word_encoding_matches_library(tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in ids.rows()] == list(map(library_ids, texts))


def test_word_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2000)
    for text in (random_text(300, seed) for seed in range(8)):
        assert tokenizer.encode(pa.array([text])).values.tolist() == library_ids(text)


def test_other_tokenizer_types_match_their_libraries(spark):
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    bpe_file = "word_bpe_49k.json"
    spm_file = "piece_bpe_32k.model"
    processor = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{spm_file}"
    )
    expected = {
        bpe_file: [library_ids(text, bpe_file) for text in texts],
        spm_file: processor.encode(texts),
    }
    for name, ids in expected.items():
        encoded = Tokenizer.load(spark, name).encode(pa.array(texts))
        assert [row.tolist() for row in encoded.rows()] == ids


def test_counts_tokens_for_edge_case_documents(tokenizer, tmp_path, either_join):
    counts_df = count_tokens(documents(EDGE_CASE_DOCUMENTS), tokenizer, str(tmp_path))
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)), False)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(collect_tuples(counts_df), expected)


def test_only_distinct_misses_are_added_to_cache(spark, tokenizer, tmp_path):
    def get_cache_flags(rows, encoder=tokenizer):
        return collect_tuples(
            count_tokens(documents(rows), encoder, str(tmp_path)), "doc_id", "cached"
        )

    def count_cache_entries():
        return spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()

    assert get_cache_flags([(1, "a b"), (2, "a b")]) == [(1, False), (2, False)]
    assert count_cache_entries() == 1
    assert get_cache_flags([(3, "a b"), (3, "c")]) == [(3, False), (3, True)]
    assert get_cache_flags([(4, "c")]) == [(4, True)]
    assert count_cache_entries() == 2
    assert get_cache_flags(
        [(4, "c")], Tokenizer.load(spark, "piece_bpe_32k.model")
    ) == [(4, False)]


def test_normalizes_text_before_counting(tokenizer, tmp_path):
    # The second text is deliberately invalid UTF-8.
    raw_df = table("doc_id bigint, text binary", [(1, b"LOUD WORDS"), (2, b"a\xffb")])
    docs_df = raw_df.withColumn("text", F.col("text").cast("string"))
    counts_df = count_tokens(docs_df, tokenizer, str(tmp_path), normalize=F.lower)
    expected = [(1, len(library_ids("loud words"))), (2, len(library_ids("a\ufffdb")))]
    assert collect_tuples(counts_df, "doc_id", "n_tokens") == expected


def test_empty_input_returns_no_counts(tokenizer, tmp_path):
    assert count_tokens(documents([]), tokenizer, str(tmp_path)).isEmpty()


def test_query_counts_tokens_for_every_document(spark):
    sizes = [
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text in read_generated_table("documents", "doc_id", "text")
    ]
    counts_df = queries.token_counts(spark, data_folder("sf0.001"))
    assert_same_rows(
        collect_tuples(counts_df), [(*row, row[2] > 1024) for row in sizes]
    )
