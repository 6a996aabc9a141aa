"""Ragged arrays: variable-length rows stored in one flat array for vectorized NumPy operations."""

import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``; the rows cover all values."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split ``values`` into consecutive rows of the given lengths."""
        bounds = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=bounds[1:])
        return cls(values, bounds)

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.dtype | type = np.uint8) -> Self:
        """View a string or binary column as rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> Self:
        """View a numeric list column as a ragged array. The column must not contain nulls."""
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def rows(self) -> Iterator[np.ndarray]:
        """Yield a view of each row."""
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def sums(self, amounts: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum ``amounts``, which has one entry per value, by row."""
        totals = np.zeros(len(self.bounds) - 1, dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            amounts, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def take(self, rows: np.ndarray) -> "Ragged":
        """Return the given rows, in the given order."""
        starts = self.bounds[rows]
        indices = ragged_ranges(starts, self.bounds[1:][rows] - starts)
        return Ragged(self.values[indices.values], indices.bounds)

    def padded(self, fill_value: int, counts: np.ndarray | int = 1) -> "Ragged":
        """Return the rows with ``fill_value`` appended to each, ``counts`` times."""
        values = np.insert(self.values, np.repeat(self.bounds[1:], counts), fill_value)
        return Ragged.of_lengths(values, self.lengths + counts)

    def to_binary(self) -> pa.Array:
        """Return a binary column containing the raw bytes of each row."""
        offsets = pa.py_buffer(self.bounds * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        column = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        return column.cast(pa.binary())

    def to_lists(self) -> pa.Array:
        """Return the rows as an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def checksums(self) -> np.ndarray:
        """Return the CRC-32 of each row, encoded as little-endian unsigned 32-bit integers."""
        widened = Ragged(self.values.astype("<u4", copy=False), self.bounds)
        return np.fromiter(map(zlib.crc32, widened.rows()), np.int64)


def ragged_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> Ragged:
    """Return one row of consecutive integers for each start and length."""
    bounds = Ragged.of_lengths(lengths, lengths).bounds
    values = np.repeat(starts - bounds[:-1], lengths)
    values += np.arange(len(values))
    return Ragged(values, bounds)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def byte_lookup_table(byte_values: bytes | range) -> np.ndarray:
    """Return a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))
