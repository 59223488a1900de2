"""Conversions between Arrow batches and NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_pairs(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Explode a list column into row indices and values. Null lists are treated as empty."""
    sizes = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.repeat(np.arange(len(lists)), sizes), np.asarray(pc.list_flatten(lists))


def to_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def slice_batches(batches: Batches, max_rows: int) -> Batches:
    """Split batches into non-empty slices, for operations with high per-row memory usage."""
    step = max(max_rows, 1)
    return (
        batch.slice(offset, step)
        for batch in batches
        for offset in range(0, len(batch), step)
    )


def coalesce_batches(batches: Batches, min_bytes: int) -> Iterator[pa.Table]:
    """Combine small batches into tables of about ``min_bytes`` to amortise per-call overhead."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            pending.append(batch)
        if sum(part.nbytes for part in pending) >= min_bytes:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)
