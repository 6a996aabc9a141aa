"""Vectorized inference of document topic distributions within a task.

Each document's result depends only on its own weights and the topics, not on the other documents
in its batch.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Convergence threshold on the mean absolute change per topic in one update, as in MLlib.
TOLERANCE = 1e-3

_ENTRY_DTYPE = np.dtype([("index", "<i4"), ("weight", "<f4")])

# Approximate limits on the document bytes buffered per task and the array elements per block.
_MAX_BATCH_BYTES = 16 << 20
_BLOCK_ELEMENTS = 1 << 19

# Documents that have not converged after this many SQUAREM iterations fall back to plain
# fixed-point updates in double precision, which always converge.
_MAX_SQUAREM_ITERATIONS = 100
_MAX_STEP_LENGTH = 64

# Lower bound on log values, so that the product of two exponentiated values does not underflow.
_MIN_LOG_VALUE = -40.0


def pack(indices: pa.Array, values: pa.Array) -> pa.Array:
    """Serialize each document's positive weights into one binary value for fast transfer."""
    weights = values.flatten().to_numpy()
    positive = np.flatnonzero(weights > 0)
    entries = np.empty(len(positive), _ENTRY_DTYPE)
    entries["index"], entries["weight"] = (
        indices.flatten().to_numpy()[positive],
        weights[positive],
    )
    offsets = np.searchsorted(
        positive, np.append(0, np.cumsum(values.value_lengths().to_numpy()))
    )
    buffers = [
        None,
        pa.py_buffer(offsets * _ENTRY_DTYPE.itemsize),
        pa.py_buffer(entries.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(values), buffers).cast(
        pa.binary()
    )


def coalesce_arrays(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Concatenate arrays of packed documents into size-bounded batches to fill inference blocks."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= _MAX_BATCH_BYTES:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def compute_topic_affinities(log_probs: np.ndarray) -> np.ndarray:
    """Exponentiate expected log probabilities, scaling each feature by its maximum over topics."""
    log_ratios = log_probs - log_probs.max(axis=1, keepdims=True)
    return np.exp(np.maximum(log_ratios, _MIN_LOG_VALUE)).astype(np.float32)


def infer(
    packed: pa.Array, affinity: np.ndarray, prior: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Infer topic distributions for non-empty documents, bucketed into blocks by length.

    Yields:
        For each block, the documents' positions in ``packed``, their feature indices, their
        zero-padded weights and their variational Dirichlet parameters (gamma).
    """
    _, offsets, data = (packed := packed.cast(pa.large_binary())).buffers()
    bounds = (
        np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
        // _ENTRY_DTYPE.itemsize
    )
    entries = np.frombuffer(data or b"", _ENTRY_DTYPE, bounds[-1])
    lengths = np.diff(bounds)
    pad_multiple = 1 << np.maximum(np.frexp(lengths)[1] - 2, 3)
    widths = -(-lengths // pad_multiple) * pad_multiple
    for width in np.unique(widths[widths > 0]).tolist():
        bucket = np.flatnonzero(widths == width)
        max_rows = 1 + _BLOCK_ELEMENTS // (width * len(prior))
        for rows in np.array_split(bucket, -(-len(bucket) // max_rows)):
            mask = np.arange(width) < lengths[rows, None]
            block = entries.take(bounds[rows, None] + np.arange(width) * mask)
            indices = block["index"].astype(np.intp)
            weights = block["weight"] * mask
            affinities = affinity.take(indices, axis=0).transpose(0, 2, 1).copy()
            yield rows, indices, weights, _iterate_until_converged(
                affinities, weights, prior.astype(np.float32)
            )


def split(
    affinities: np.ndarray, weights: np.ndarray, gamma: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the weights assigned to each topic. ``affinities`` is (documents, entries, topics)."""
    topic_scores = affinities.transpose(2, 0, 1).copy()
    topic_scores *= _exp_digamma(gamma.astype(np.float32)).T[:, :, None]
    scale = weights / sum(topic_scores)
    return ((scores * scale).ravel().astype(np.float64) for scores in topic_scores)


def _iterate_until_converged(
    affinities: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Update each document's variational Dirichlet parameters (gamma) until they converge.

    ``affinities`` has shape (documents, topics, entries). Convergence is accelerated by
    extrapolating from pairs of updates (SQUAREM; Varadhan and Roland, 2008).
    """

    def update_gamma(current: np.ndarray) -> np.ndarray:
        topic_weights = _exp_digamma(current)
        scaled_weights = weights / np.einsum("dte,dt->de", affinities, topic_weights)
        return (
            np.einsum("dte,de->dt", affinities, scaled_weights) * topic_weights + priors
        )

    result, rows = np.empty(affinities.shape[:2]), np.arange(len(affinities))
    gamma, priors = np.ones(result.shape, np.float32), np.tile(prior, (len(rows), 1))
    for iteration in count():
        gamma_1 = update_gamma(gamma)
        gamma_2 = update_gamma(gamma_1)
        delta_1 = gamma_1 - gamma
        delta_2 = gamma_2 - gamma_1
        is_active = np.einsum("dt->d", np.abs(delta_2)) > TOLERANCE * len(prior)
        if iteration < _MAX_SQUAREM_ITERATIONS:
            gamma = np.maximum(_extrapolate(gamma, delta_1, delta_2 - delta_1), priors)
        else:
            gamma = gamma_2.astype(np.float64)
        if not is_active.all():
            result[rows[~is_active]] = gamma_2[~is_active]
            if not is_active.any():
                return result
            active = np.flatnonzero(is_active)
            rows, gamma, affinities, weights = (
                x.take(active, 0) for x in (rows, gamma, affinities, weights)
            )
            priors = priors[: len(active)]
        gamma = update_gamma(gamma)


def _extrapolate(
    start: np.ndarray, delta: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    ratio = np.einsum("dt,dt->d", delta, delta) / (
        np.einsum("dt,dt->d", curvature, curvature) + 1e-12
    )
    step_length = np.sqrt(ratio).clip(1, _MAX_STEP_LENGTH)[:, None]
    return start + step_length * (2 * delta + step_length * curvature)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Return ``exp(digamma(x))`` to about five digits, without taking a logarithm."""
    z = x + 1.5
    return (z + z / (24 * z * z + 3.3)) * np.exp(
        np.maximum(-1 / x - 1 / (x + 1), _MIN_LOG_VALUE)
    )
