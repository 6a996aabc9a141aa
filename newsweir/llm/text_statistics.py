"""Document-level text quality statistics for any language with whitespace-delimited words."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from newsweir.llm.ragged import Ragged, byte_lookup_table
from newsweir.llm.tasks import make_arrow_udf
from newsweir.llm.words import (
    count_distinct,
    find_runs,
    hash_runs,
    hash_shingles,
    sanitize_text,
)

# Maps each character kind to its Unicode categories or category prefixes.
_CHARACTER_KINDS = {
    "upper_case": ("Lu", "Lt"),
    "other_letters": ("L", "M"),
    "digits": ("N",),
    "punctuation": ("P",),
    "symbols": ("S",),
    "blanks": ("Z", "C"),
}

STATISTICS = (
    "log_characters",
    "log_word_length",
    "log_line_words",
    *_CHARACTER_KINDS,
    "repeated_words",
    "repeated_word_triples",
    "repeated_lines",
    "word_concentration",
    "words_ending_sentences",
    "lines_ending_sentences",
    "one_byte_words",
)

_LINE_BYTES = ~byte_lookup_table(b"\r\n")
_SENTENCE_ENDS = byte_lookup_table(b".!?")
# Code points from here up are ideographs or unassigned, and are clipped to this value.
_CODE_POINT_LIMIT = 0x20000


def compute_text_statistics(text: Column | str = "text") -> Column:
    """Return the ``STATISTICS`` of a text as a float array; all zeros for null or empty text.

    Except for the three log-scaled statistics, each is a ratio between 0 and 1.
    """
    return make_arrow_udf(measure, "array<float>")(sanitize_text(text))


def measure(texts: pa.Array) -> pa.Array:
    """Return the ``STATISTICS`` of each text."""
    text = Ragged.of_bytes(texts)
    char_counts = pc.utf8_length(texts).to_numpy()
    word_runs = find_runs(text)
    line_runs = find_runs(text, _LINE_BYTES)
    words = hash_runs(text, word_runs)
    lines = hash_runs(text, line_runs)
    vocabulary, frequencies = count_distinct(words)

    def match_ratio(mask: np.ndarray, items: Ragged) -> np.ndarray:
        return _safe_ratio(items.sums(mask), items.lengths)

    columns = [
        np.log1p(char_counts),
        np.log1p(_safe_ratio(char_counts, words.lengths)),
        np.log1p(_safe_ratio(words.lengths, lines.lengths)),
        *_safe_ratio(_count_character_kinds(text, char_counts).T, char_counts),
        _safe_ratio(words.lengths - vocabulary.lengths, words.lengths),
        _duplicate_ratio(hash_shingles(words, 3)),
        _duplicate_ratio(lines),
        _safe_ratio(
            np.sqrt(vocabulary.sums(frequencies * (frequencies - 1))), words.lengths
        ),
        match_ratio(_SENTENCE_ENDS[text.values[word_runs.ends - 1]], words),
        match_ratio(_SENTENCE_ENDS[text.values[line_runs.ends - 1]], lines),
        match_ratio(word_runs.ends - word_runs.starts == 1, words),
    ]
    values = np.stack(columns, axis=1).astype(np.float32).ravel()
    return Ragged.of_lengths(values, np.full(len(texts), len(STATISTICS))).to_lists()


def _count_character_kinds(text: Ragged, char_counts: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer(str(text.values, "utf-8").encode("utf-32-le"), "<u4")
    num_kinds = len(_CHARACTER_KINDS)
    bin_indices = np.repeat(np.arange(len(char_counts)) * num_kinds, char_counts)
    bin_indices += _build_character_kind_table().take(code_points, mode="clip")
    return np.bincount(bin_indices, minlength=len(char_counts) * num_kinds).reshape(
        -1, num_kinds
    )


@cache
def _build_character_kind_table() -> np.ndarray:
    @cache
    def get_kind_index(category: str) -> int:
        return [
            category.startswith(prefixes) for prefixes in _CHARACTER_KINDS.values()
        ].index(True)

    categories = map(unicodedata.category, map(chr, range(_CODE_POINT_LIMIT + 1)))
    return np.fromiter(map(get_kind_index, categories), np.uint8)


def _duplicate_ratio(hashes: Ragged) -> np.ndarray:
    return _safe_ratio(
        hashes.lengths - count_distinct(hashes)[0].lengths, hashes.lengths
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
