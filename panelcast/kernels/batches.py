"""Conversions between Arrow list columns and rectangular numpy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Values up to 2 to this power can be squared and summed without overflow.
MAX_SAFE_EXPONENT = 480

# Series values per block: enough to amortise numpy's call overhead, few enough to stay in cache.
VALUES_PER_BLOCK = 1 << 15


class SeriesBatch:
    """A batch of variable-length series, as a view of a numeric Arrow list column."""

    def __init__(self, column: pa.ListArray):
        offsets = column.offsets.to_numpy()
        self.values = column.values.cast(pa.float64(), safe=False).to_numpy(
            zero_copy_only=False
        )
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        non_finite_idx = np.flatnonzero(~np.isfinite(self.values))
        all_finite = np.diff(np.searchsorted(non_finite_idx, offsets)) == 0
        not_null = column.is_valid().to_numpy(zero_copy_only=False)
        self.usable = np.flatnonzero(not_null & all_finite & (self.lengths > 0))

    def __len__(self) -> int:
        return len(self.lengths)

    def row(self, row: int) -> np.ndarray:
        return self.values[self.starts[row] : self.starts[row] + self.lengths[row]]

    def matrix(self, rows: np.ndarray) -> np.ndarray:
        """Return the given series as matrix rows, zero-padded to the longest series."""
        position = np.arange(self.lengths[rows].max())
        values = self.values.take(self.starts[rows, None] + position, mode="clip")
        return np.where(position < self.lengths[rows, None], values, 0.0)

    def blocks(self, *group_keys: np.ndarray) -> Iterator[np.ndarray]:
        """Yield blocks of row indices of usable series, grouped by length and ``group_keys``."""
        rows = self.usable
        if not len(rows):
            return
        keys = np.stack([self.lengths, *group_keys])[:, rows]
        order = np.lexsort(keys)
        boundaries = np.flatnonzero(np.diff(keys[:, order]).any(axis=0)) + 1
        for group in np.split(rows[order], boundaries):
            block_size = max(1, VALUES_PER_BLOCK // self.lengths[group[0]])
            yield from np.split(group, range(block_size, len(group), block_size))


def compute_scale_factors(values: np.ndarray) -> np.ndarray:
    """Return a power-of-two divisor per row that prevents overflow when squaring.

    Dividing by it is exact, and it is 1 for values of ordinary magnitude.
    """
    max_abs = np.abs(values).max(
        axis=tuple(range(1, values.ndim)), keepdims=True, initial=0.0
    )
    return np.ldexp(1.0, np.maximum(np.frexp(max_abs)[1] - MAX_SAFE_EXPONENT, 0))


def settings(column: pa.Array) -> np.ndarray:
    """Convert a numeric per-series setting to a numpy array, filling nulls with 0."""
    return column.fill_null(0).to_numpy()


def to_list_array(
    n_rows: int, results: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Array:
    """Reassemble ``(row indices, values)`` blocks into one list column in batch order.

    Each row's values are flattened. NaN becomes a null element, and a row that is missing from
    every block becomes a null list.
    """
    chunks = [pa.nulls(1, pa.list_(pa.float64()))]
    take_indices = np.zeros(n_rows, np.int64)
    next_index = 1
    for rows, values in results:
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * values[0].size
        chunks.append(
            pa.ListArray.from_arrays(
                offsets, pa.array(values.ravel(), from_pandas=True)
            )
        )
        take_indices[rows] = next_index + np.arange(len(rows))
        next_index += len(rows)
    return pa.concat_arrays(chunks).take(take_indices)
