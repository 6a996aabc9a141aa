"""Quartile bucket digests: short fingerprints that change little when a text changes little.

The design follows Oliver, Cheng and Chen (2013); the hash and the layout are this module's own.
Triplets from every window of five bytes are counted into 256 buckets. A fingerprint is 66 bytes in
hex: the length of the text on a logarithmic scale, the ratios between the quartiles of the counts,
and two bits for each bucket that say which quarter it lies in.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsweir.llm.ragged import Ragged
from newsweir.llm.tasks import make_arrow_udf
from newsweir.llm.words import BLOCK_BYTES, sanitize_text

BUCKETS = 256
FINGERPRINT_BYTES = 2 + BUCKETS // 4

# Distances are capped at this value, roughly the distance between two random fingerprints.
MAX_DISTANCE = 512

_WINDOW_SIZE = 5
# A triplet is a window's first byte and two of the other four.
_TRIPLETS = tuple(combinations(range(1, _WINDOW_SIZE), 2))
# One odd multiplier per triplet pattern: the 32-bit xxHash primes and a MurmurHash3 constant.
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51)
_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Distance penalty for a bucket whose quartile codes differ by 0, 1, 2 or 3.
_QUARTILE_COSTS = np.array([0, 1, 2, 6], np.uint8)
# Distance penalty per step between two lengths or two ratios. The first step costs only 1.
_STEP_COST = 12
_LENGTH_STEP = 1.25


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of the full text, regardless of length. Null is treated as empty.

    The result depends only on the text, so equal texts have equal fingerprints. Texts under about
    50 bytes fill too few buckets to be distinguished reliably.
    """
    return F.lower(F.hex(make_arrow_udf(digests, "binary")(sanitize_text(text))))


def fingerprint_distance(first: Column | str, second: Column | str) -> Column:
    """Return how far two fingerprints are apart, from 0 to ``MAX_DIFFERENCE``.

    The result is null if either is null or not a fingerprint.
    """
    return make_arrow_udf(differences, "int")(F.unhex(first), F.unhex(second))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Convert ``fingerprint_distance`` to a similarity from 0 (unrelated) to 1 (identical)."""
    return 1 - fingerprint_distance(first, second) / MAX_DISTANCE


def digests(texts: pa.Array) -> pa.Array:
    """Return the binary fingerprint of each text."""
    text_bytes = Ragged.of_bytes(texts)
    counts = _count_triplets(text_bytes)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    quartile_codes = sum(
        (counts > quartiles[:, [i]]).astype(np.uint8) for i in range(3)
    )
    ratios = np.minimum(16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1), 15)

    packed = np.empty((len(texts), FINGERPRINT_BYTES), np.uint8)
    packed[:, 0] = np.log1p(text_bytes.lengths) / np.log(_LENGTH_STEP)
    packed[:, 1] = ratios[:, 0] << 4 | ratios[:, 1]
    packed[:, 2:] = (quartile_codes.reshape(len(texts), -1, 4) << _SHIFTS).sum(axis=2)
    return Ragged.of_lengths(
        packed.ravel(), np.full(len(texts), FINGERPRINT_BYTES)
    ).to_binary()


def differences(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the difference of each pair of fingerprints, given as bytes."""
    sides = Ragged.of_bytes(first), Ragged.of_bytes(second)
    is_valid = np.logical_and(*(side.lengths == FINGERPRINT_BYTES for side in sides))
    (first_headers, first_codes), (second_headers, second_codes) = (
        _unpack(side.take(np.flatnonzero(is_valid)).values) for side in sides
    )
    steps = np.abs(first_headers - second_headers)
    distances = np.zeros(len(is_valid), np.int32)
    distances[is_valid] = np.where(steps > 1, (steps - 1) * _STEP_COST + 1, steps).sum(
        axis=1
    )
    distances[is_valid] += _QUARTILE_COSTS[np.abs(first_codes - second_codes)].sum(
        (1, 2), np.int32
    )
    return pa.array(np.minimum(distances, MAX_DISTANCE), mask=~is_valid)


def _count_triplets(text_bytes: Ragged) -> np.ndarray:
    """Count triplets per bucket over every window that overlaps a text, zero-padding both ends."""
    padded = text_bytes.padded(0, _WINDOW_SIZE - 1)
    data = np.append(np.zeros(_WINDOW_SIZE - 1, np.uint8), padded.values)
    counts = np.zeros(len(text_bytes.lengths) * BUCKETS, np.int64)
    for block_start in range(0, len(padded.values), BLOCK_BYTES):
        first = data[block_start : block_start + BLOCK_BYTES + _WINDOW_SIZE - 1].astype(
            np.uint32
        )
        second = first << 8
        third = first << 16
        num_windows = len(first) - _WINDOW_SIZE + 1
        windows_per_text = np.diff(
            padded.bounds.clip(block_start, block_start + num_windows)
        )
        row_offsets = np.repeat(np.arange(0, len(counts), BUCKETS), windows_per_text)
        for (second_offset, third_offset), multiplier in zip(
            _TRIPLETS, _MULTIPLIERS, strict=True
        ):
            triplets = (
                first[:num_windows]
                | second[second_offset:][:num_windows]
                | third[third_offset:][:num_windows]
            )
            buckets = triplets * np.uint32(multiplier) >> 24
            counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    return counts.reshape(-1, BUCKETS)


def _unpack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    packed = values.reshape(-1, FINGERPRINT_BYTES).astype(np.int16)
    headers = np.stack([packed[:, 0], packed[:, 1] >> 4, packed[:, 1] & 15], axis=1)
    return headers, packed[:, 2:, None] >> _SHIFTS & 3
