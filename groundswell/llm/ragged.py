"""Ragged arrays: one variable-length numeric list per Arrow batch row, backed by a single flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values = values
        self.bounds = bounds.astype(np.int64, copy=False)

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split values into consecutive rows of the given sizes."""
        return cls(values, _sizes_to_offsets(sizes))

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Build rows of consecutive integers with the given starts and sizes."""
        bounds = _sizes_to_offsets(sizes)
        return cls(
            np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes), bounds
        )

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type | str
    ) -> RaggedArray:
        """View each string or binary value as a row of ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Serialize each row as binary, which Spark transfers much faster than an array."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_longs(self) -> pa.Array:
        """Convert each row of 64-bit values to an ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same row offsets and the given values."""
        return RaggedArray(values, self.bounds)

    def sums(self) -> np.ndarray:
        """Sum each row of integers or booleans."""
        return np.diff(_sizes_to_offsets(self.values)[self.bounds])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Select rows by index."""
        value_indices = RaggedArray.ranges(
            self.bounds[row_indices], self.sizes[row_indices]
        )
        return value_indices.holding(self.values[value_indices.values])

    def distinct(self) -> RaggedArray:
        """Deduplicate the values in each row and sort them in ascending order."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1])


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets
