"""Detect credentials in text using regex patterns and formats learned from examples.

The regexes match secrets with a recognizable keyword or shape. One automaton per label is trained
on labelled credentials, which default to the regex matches in the corpus. Every long token is then
scored by its likelihood ratio as a credential versus ordinary text, which detects the same formats
when no keyword is present.
"""

import heapq
import math
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.llm.automata import Automaton
from newsweir.llm.ragged import Ragged, byte_lookup_table, ragged_ranges
from newsweir.llm.tasks import Columns, make_arrow_udf, map_partitions, slice_batches
from newsweir.llm.words import find_runs, sanitize_text
from newsweir.storage import materialize, scratch_scope

# Maps each kind to its regex and minimum secret length. The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
LEARNED_KIND = "format"
KINDS = (*PATTERNS, LEARNED_KIND)
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double, match_start: bigint>>"

# Label for negative examples (tokens that are not credentials).
ORDINARY = "ordinary"

EXAMPLES_PER_LABEL = 1000
MAX_EXAMPLE_LENGTH = 256
# Minimum log-likelihood ratio for classifying a token as a secret.
MARGIN = 12.0
PLACEHOLDER = "[SECRET]"

_TOKEN_BYTES = byte_lookup_table(
    (string.ascii_letters + string.digits + "+/_-").encode()
)
_MIN_TOKEN_LENGTH = 12
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class SecretScanner:
    """Scanner that scores learned credential formats against a baseline model of ordinary tokens.

    With no learned formats, detection uses only the regex patterns.
    """

    formats: tuple[Automaton, ...] = ()
    ordinary: Automaton | None = None
    margin: float = MARGIN

    @classmethod
    def learn(
        cls,
        examples_df: DataFrame,
        max_per_label: int = EXAMPLES_PER_LABEL,
        margin: float = MARGIN,
    ) -> Self:
        """Train one automaton per ``label`` on its ``value`` strings. Expects only a few labels.

        Each is trained on a bounded sample: the ``max_per_label`` distinct values with the lowest
        hashes, among those of at most ``MAX_EXAMPLE_LENGTH`` bytes. Rows with a null are ignored.
        """
        within_max_length = F.octet_length("value") <= MAX_EXAMPLE_LENGTH
        valid_df = (
            examples_df.select("label", "value").dropna().filter(within_max_length)
        )
        with scratch_scope(examples_df.sparkSession):
            distinct_df = materialize(valid_df.distinct())
            automata = {
                label: Automaton.infer(
                    _sample_by_hash(distinct_df, label, count, max_per_label)
                )
                for label, count in sorted(
                    distinct_df.groupBy("label").count().collect()
                )
            }
        baseline = automata.pop(ORDINARY, None)
        return cls(tuple(automata.values()), baseline, margin)

    def spans(self, text: Column | str = "text") -> Column:
        """Return all secret spans in a text, sorted by start offset and then by ``KINDS`` order.

        A span covers only the secret, excluding its keyword. It has a ``kind``, a ``start`` and an
        exclusive ``end`` in code points, and a ``score``: its log-likelihood ratio as a credential.
        ``match_start`` is the start of the full match, which for an assignment is the keyword.
        Matches of one pattern are leftmost and non-overlapping; different kinds may overlap.
        Null or empty text has no spans.
        """
        return make_arrow_udf(self._describe, SPANS_TYPE, _SLICE_BYTES)(
            sanitize_text(text)
        )

    def redact(self, text: Column | str = "text") -> Column:
        """Replace secrets with ``PLACEHOLDER``, merging overlapping spans.

        Nulls and texts without secrets are returned unchanged.
        """
        redacted = make_arrow_udf(self._replace, "string", _SLICE_BYTES)(
            sanitize_text(text)
        )
        return F.coalesce(redacted, text)

    def scores(self, tokens: Ragged) -> np.ndarray:
        """Return each token's log-likelihood ratio of its best format versus the baseline.

        The baseline is the more likely of ordinary text and uniformly random characters.
        """
        baseline_loglik = (tokens.lengths + 1) * -math.log(_TOKEN_BYTES.sum() + 1)
        if self.ordinary is not None:
            baseline_loglik = np.maximum(
                baseline_loglik, self.ordinary.log_likelihoods(tokens)
            )
        secret_loglik = np.full(len(baseline_loglik), -np.inf)
        for automaton in self.formats:
            secret_loglik = np.maximum(secret_loglik, automaton.log_likelihoods(tokens))
        return secret_loglik - baseline_loglik

    def _find(self, text: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted ``_find_candidates`` rows classified as secrets, and their scores."""
        spans = _find_candidates(text)
        scores = self.scores(_extract_span_bytes(text, spans))
        is_secret = (spans[:, 2] < len(PATTERNS)) | (scores >= self.margin)
        spans = spans[is_secret]
        scores = scores[is_secret]
        order = np.lexsort((spans[:, 2], spans[:, 0]))
        return spans[order], scores[order]

    def _describe(self, texts: pa.Array) -> pa.Array:
        text = Ragged.of_bytes(texts)
        spans, scores = self._find(text)
        spans_by_text = Ragged(spans, np.searchsorted(spans[:, 0], text.bounds))
        continuation_offsets = np.flatnonzero(text.values & 0xC0 == 0x80)
        text_starts, starts, ends, match_starts = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                text.bounds[spans_by_text.owners()],
                spans[:, 0],
                spans[:, 1],
                spans[:, 3],
            )
        )
        kinds = pa.array(KINDS).take(spans[:, 2])
        fields = [
            kinds,
            starts - text_starts,
            ends - text_starts,
            scores,
            match_starts - text_starts,
        ]
        structs = pa.StructArray.from_arrays(
            fields, ["kind", "start", "end", "score", "match_start"]
        )
        return pa.ListArray.from_arrays(
            pa.array(spans_by_text.bounds, pa.int32()), structs
        )

    def _replace(self, texts: pa.Array) -> pa.Array:
        text = Ragged.of_bytes(texts)
        spans, _ = self._find(text)
        span_bounds = np.searchsorted(spans[:, 0], text.bounds)
        redacted: list[bytes | None] = [None] * len(texts)
        for row in np.flatnonzero(np.diff(span_bounds)):
            segments, offset = [], text.bounds[row]
            for start, end in spans[
                span_bounds[row] : span_bounds[row + 1], :2
            ].tolist():
                if start >= offset:
                    segments.append(text.values[offset:start])
                offset = max(offset, end)
            segments.append(text.values[offset : text.bounds[row + 1]])
            redacted[row] = PLACEHOLDER.encode().join(segments)
        return pa.array(redacted, pa.string())


def label_tokens(
    documents_df: DataFrame, max_per_label: int = EXAMPLES_PER_LABEL
) -> DataFrame:
    """Sample ``label`` and ``value`` training examples for ``SecretScanner.learn`` from all texts.

    Regex matches are labelled with their kind, and other long tokens as ``ORDINARY``. Each task
    emits only the values that could be in the global sample of ``max_per_label`` per label.
    """
    labels = (*PATTERNS, ORDINARY)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        samples: list[list[tuple[int, bytes]]] = [[] for _ in labels]
        for batch in slice_batches(batches, _SLICE_BYTES):
            text = Ragged.of_bytes(batch["text"])
            spans = _find_candidates(text)
            spans = spans[spans[:, 1] - spans[:, 0] <= MAX_EXAMPLE_LENGTH]
            for kind, sample in enumerate(samples):
                values = (
                    _extract_span_bytes(text, spans[spans[:, 2] == kind])
                    .to_binary()
                    .to_numpy(False)
                )
                hashed_values = {
                    *sample,
                    *zip(map(zlib.crc32, values), values, strict=True),
                }
                sample[:] = heapq.nsmallest(max_per_label, hashed_values)
        for label, sample in zip(labels, samples, strict=True):
            yield [[label] * len(sample), [value for _, value in sample]]

    texts_df = documents_df.select(sanitize_text().alias("text"))
    return map_partitions(texts_df, sample_partition, "label string, value string")


def _sample_by_hash(
    examples_df: DataFrame, label: str, count: int, sample_size: int
) -> list[bytes]:
    """Return the ``sample_size`` values with the lowest hashes among a label's ``count`` values."""
    value = F.col("value").cast("binary")
    # Hashes are uniform, so the sample falls well below this threshold and tasks can drop the rest.
    hash_threshold = 2**32 * (2 * sample_size + 50) / count
    candidates_df = examples_df.filter(
        (F.col("label") == label) & (F.crc32(value) < hash_threshold)
    ).select(value)
    return [
        row.value
        for row in candidates_df.orderBy(F.crc32("value"), "value").take(sample_size)
    ]


def _find_candidates(text: Ragged) -> np.ndarray:
    """Return spans for regex-matched secrets and for long tokens not contained in one.

    Each row is (start, end, kind, full match start), with byte offsets into the concatenated texts.
    """
    matches = np.array(sorted(_matches(text)), np.int64).reshape(-1, 4)
    runs = find_runs(text, _TOKEN_BYTES)
    long_runs = np.flatnonzero(runs.ends - runs.starts >= _MIN_TOKEN_LENGTH)
    kinds = np.full_like(long_runs, KINDS.index(LEARNED_KIND))
    tokens = np.column_stack(
        [runs.starts[long_runs], runs.ends[long_runs], kinds, runs.starts[long_runs]]
    )
    running_max_end = np.maximum.accumulate(np.append(0, matches[:, 1]))
    is_covered = (
        tokens[:, 1]
        <= running_max_end[np.searchsorted(matches[:, 0], tokens[:, 0], "right")]
    )
    return np.concatenate([matches, tokens[~is_covered]])


def _matches(text: Ragged) -> Iterator[tuple[int, int, int, int]]:
    column = text.to_binary()
    for kind, (pattern, min_length) in enumerate(PATTERNS.values()):
        regex = re.compile(pattern.encode())
        # Prefilter rows with Arrow: it is much faster than Python but can't return all offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(column, pattern)
        ).to_pylist():
            for match in regex.finditer(text.values, *text.bounds[row : row + 2]):
                start, end = match.span(regex.groups)
                if end - start >= min_length:
                    yield start, end, kind, match.start()


def _extract_span_bytes(text: Ragged, spans: np.ndarray) -> Ragged:
    byte_offsets = ragged_ranges(spans[:, 0], spans[:, 1] - spans[:, 0])
    return Ragged(text.values[byte_offsets.values], byte_offsets.bounds)
