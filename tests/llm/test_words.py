"""Word splitting and hashing are independent of a word's position in the batch."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from newsweir.llm.ragged import Ragged
from newsweir.llm.words import BLOCK_BYTES, find_runs, hash_runs


@settings(deadline=None)
@given(st.integers(0, 40), st.lists(st.text("ab\x00é \n\x0b\xa0")))
def test_hashes_match_if_and_only_if_words_match(bytes_to_block_end, texts):
    long_word = "a" * (BLOCK_BYTES - bytes_to_block_end)
    texts = [long_word, *texts, long_word, *texts, long_word * 3]
    batch = Ragged.of_bytes(pa.array(texts))
    pairs = {
        pair
        for text, hashes in zip(
            texts, hash_runs(batch, find_runs(batch)).rows(), strict=True
        )
        for pair in zip(text.encode().split(), hashes.tolist(), strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
