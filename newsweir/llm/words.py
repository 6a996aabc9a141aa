"""Text sanitization, word tokenization and hashing."""

from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsweir.llm.ragged import Ragged, byte_lookup_table, ragged_ranges

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_BYTES = ~byte_lookup_table(b" \t\n\v\f\r")

# Operations with high memory overhead per input byte process text in blocks of this size.
BLOCK_BYTES = 1 << 16

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class ByteRuns(NamedTuple):
    """Byte ranges within a batch of texts. Text ``i`` has runs ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def find_runs(texts: Ragged, byte_mask: np.ndarray = WORD_BYTES) -> ByteRuns:
    """Find the maximal runs of bytes matching ``byte_mask`` in each text (words by default)."""
    is_match = byte_mask.take(texts.values)
    continues_run = np.zeros(len(is_match) + 1, bool)
    continues_run[1:-1] = is_match[:-1] & is_match[1:]
    continues_run[texts.bounds] = False
    starts = np.flatnonzero(is_match & ~continues_run[:-1])
    ends = np.flatnonzero(is_match & ~continues_run[1:]) + 1
    return ByteRuns(starts, ends, np.searchsorted(starts, texts.bounds))


def hash_runs(texts: Ragged, runs: ByteRuns) -> Ragged:
    """Return the 64-bit hashes of each text's runs. Identical byte sequences have equal hashes."""
    # A run's polynomial hash is the difference of two prefix sums, normalized by its start offset.
    powers, inverses = _gamma_power_tables()
    start_sums, end_sums, shifts = np.zeros((3, len(runs.starts)), np.uint64)
    sums = np.zeros(1, np.uint64)
    for offset in range(0, len(texts.values), BLOCK_BYTES):
        block = texts.values[offset : offset + BLOCK_BYTES] + np.uint8(1)
        sums = np.append(
            sums[-1:], block * powers[: len(block)] * _gamma_power(offset)
        ).cumsum()
        start_slice = slice(
            *np.searchsorted(runs.starts, [offset, offset + BLOCK_BYTES])
        )
        end_slice = slice(
            *np.searchsorted(runs.ends, [offset, offset + BLOCK_BYTES], "right")
        )
        start_sums[start_slice] = sums[runs.starts[start_slice] - offset]
        shifts[start_slice] = inverses[
            runs.starts[start_slice] - offset
        ] * _gamma_power(-offset)
        end_sums[end_slice] = sums[runs.ends[end_slice] - offset]
    return Ragged(mix64((end_sums - start_sums) * shifts), runs.bounds)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` word hashes. Shorter or empty texts get one shingle."""
    words = words.padded(0, np.maximum(width - words.lengths, 0))
    starts = ragged_ranges(words.bounds[:-1], words.lengths - width + 1)
    num_windows = len(words.values) - width + 1
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_GAMMA + words.values[offset : offset + num_windows]
    return Ragged(mix64(hashes[starts.values]), starts.bounds)


def count_distinct(hashes: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct values of each row and their counts within that row."""
    sorted_rows = Ragged(hashes.values.copy(), hashes.bounds)
    for row in sorted_rows.rows():
        row.sort()
    is_edge = np.ones(len(sorted_rows.values) + 1, bool)
    is_edge[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_edge[sorted_rows.bounds] = True
    edges = np.flatnonzero(is_edge)
    distinct = Ragged(
        sorted_rows.values[edges[:-1]], np.searchsorted(edges, sorted_rows.bounds)
    )
    return distinct, np.diff(edges)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _gamma_power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(GOLDEN_GAMMA), exponent, 1 << 64))


@cache
def _gamma_power_tables() -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(BLOCK_BYTES, _gamma_power(sign))) for sign in (1, -1)
    )
