"""Tokenize full texts, producing exactly the same ids as the underlying tokenizer library."""

import hashlib
import json
import os
import string
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from newsweir.llm.ragged import Ragged, byte_lookup_table

# Bytes of text to encode per batch. Larger batches deduplicate more words but use more memory.
ENCODING_BYTES = 8 << 20

# Size limit for each worker process's cache of words and their token ids.
MEMORY_BYTES = 16 << 20

_TEXTS_PER_CALL = 64
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file broadcast to the executors. ``version`` is the SHA-256 of its content."""

    version: str
    suffix: str
    content: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, name: str, folder: str | None = None) -> Self:
        """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

        ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer.")
        content = path.read_bytes()
        version = hashlib.sha256(content).hexdigest()
        return cls(version, path.suffix, spark.sparkContext.broadcast(content))

    @property
    def size(self) -> int:
        """The vocabulary size, defined as the largest token id plus one."""
        return _get_encoder(self).size

    @property
    def id_type(self) -> np.dtype:
        """The little-endian token id dtype: uint16 if every id fits, otherwise uint32."""
        return _token_id_dtype(self.size)

    def require_id(self, token_id: int) -> None:
        """Raise a ValueError unless ``token_id`` is in the vocabulary."""
        if not 0 <= token_id < self.size:
            raise ValueError(
                f"The ids run from 0 to {self.size - 1}, so {token_id} is not one."
            )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text without special tokens, truncation or padding. Nulls produce no ids."""
        return _get_encoder(self).encode(texts.fill_null(""))


class _PieceEncoder:
    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._library.vocab_size()

    def encode(self, texts: pa.Array) -> Ragged:
        return _to_ragged(
            [self._library.encode(text) for text in texts.to_pylist()], self.size
        )


class _TextEncoder:
    def __init__(self, content: bytes):
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self.size = max(self._library.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> Ragged:
        id_lists = [
            encoding.ids
            for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL)
            for encoding in self._library.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return _to_ragged(id_lists, self.size)


class _WordEncoder(_TextEncoder):
    """Byte-level BPE encoder that caches token ids per word.

    Byte-level BPE pre-tokenizes text with a regex and never merges across the splits. The regex
    always splits between a letter or digit and punctuation, and between a visible character and
    whitespace. This encoder splits only at those boundaries, so concatenating the ids of the words
    gives the same result as encoding the full text.
    """

    _BLANK = byte_lookup_table(b" \t\r\n")
    _ALPHANUMERIC = byte_lookup_table((string.ascii_letters + string.digits).encode())
    _VISIBLE = byte_lookup_table(range(0x21, 0x7F))
    # UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
    _VISIBLE_PAIR = byte_lookup_table(range(0xC3, 0xE0))

    def __init__(self, content: bytes):
        super().__init__(content)
        self._token_bytes = np.zeros(self.size, np.int64)
        for token, token_id in self._library.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        self._opens_word = self._BLANK | byte_lookup_table(string.punctuation.encode())
        for token_id, token in self._library.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._opens_word &= ~byte_lookup_table(token.content.encode())
        self._words = pa.array([], pa.binary())
        self._ids = _to_ragged([], self.size)

    @staticmethod
    def suits(config: dict) -> bool:
        """Return whether ``config`` is plain byte-level BPE with every byte in its vocabulary."""
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        unsupported_flags = ("lstrip", "rstrip", "single_word")
        return (
            config["normalizer"] is None
            and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(model.get(option) for option in unsupported_options)
            and not any(
                token[flag]
                for token in config["added_tokens"]
                for flag in unsupported_flags
            )
            and model["vocab"].keys()
            >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        )

    def encode(self, texts: pa.Array) -> Ragged:
        text = Ragged.of_bytes(texts)
        word_bounds = self._cuts(text)
        words = Ragged(text.values, word_bounds).to_binary().dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(
            words.indices.to_numpy().astype(np.intp)
        )
        return Ragged(
            token_ids.values,
            token_ids.bounds[np.searchsorted(word_bounds, text.bounds)],
        )

    def _cuts(self, text: Ragged) -> np.ndarray:
        data = text.values
        offsets = np.flatnonzero(self._opens_word[data[2:]]) + 2
        prev_bytes = data[offsets - 1]
        after_visible = (
            self._VISIBLE[prev_bytes] | self._VISIBLE_PAIR[data[offsets - 2]]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = self._ALPHANUMERIC[prev_bytes] | (
            after_visible & self._BLANK[data[offsets]]
        )
        is_boundary[text.bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> Ragged:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        if self._words.nbytes + sum(array.nbytes for array in self._ids) > MEMORY_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            oldest_half = np.arange(len(self._words) // 2)
            self._words, self._ids = self._words.take(oldest_half), self._ids.take(
                oldest_half
            )

        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        new_ids = self._ask_library(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = Ragged(
            np.concatenate([self._ids.values, new_ids.values]),
            np.concatenate(
                [self._ids.bounds, new_ids.bounds[1:] + self._ids.bounds[-1]]
            ),
        )
        # Otherwise Arrow's pool retains the memory of replaced arrays for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _ask_library(self, words: pa.Array) -> Ragged:
        encode = self._library.encode_batch_fast
        id_lists = [
            encode([batch], is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batched(
                words.cast(pa.string()).to_numpy(False), _WORDS_PER_CALL
            )
        ]
        token_ids = _to_ragged(id_lists, self.size).values
        end_offsets = np.cumsum(self._token_bytes[token_ids])
        return Ragged(
            token_ids,
            np.searchsorted(end_offsets, Ragged.of_bytes(words).bounds, side="right"),
        )


@lru_cache(maxsize=2)
def _get_encoder(tokenizer: Tokenizer) -> _PieceEncoder | _TextEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    content = tokenizer.content.value
    if tokenizer.suffix == ".model":
        return _PieceEncoder(content)
    return (_WordEncoder if _WordEncoder.suits(json.loads(content)) else _TextEncoder)(
        content
    )


def _token_id_dtype(size: int) -> np.dtype:
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


def _to_ragged(id_lists: Sequence[list[int]], size: int) -> Ragged:
    lengths = np.fromiter(map(len, id_lists), np.int64)
    return Ragged.of_lengths(
        np.fromiter(chain.from_iterable(id_lists), _token_id_dtype(size)), lengths
    )
