"""Helpers for iterating over Arrow batches in bounded memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.kernels.batches import Batches


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per ``key`` value. The input must be sorted by ``key``, a non-null numeric column."""
    pending: list[pa.RecordBatch] = []
    pending_key = None
    for batch in batches:
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(
            np.append(len(keys) > 0, keys[1:] != keys[:-1])
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if pending and keys[start] != pending_key:
                yield _concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            pending_key = keys[start]
    if pending:
        yield _concat_batches(pending)


def slice_by_bytes(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches into slices holding about ``max_bytes`` of a string or binary column, or one oversized value."""
    for batch in batches:
        slice_ids = (
            np.cumsum(
                pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
            )
            // max_bytes
        )
        for start, size in zip(
            *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
        ):
            yield batch.slice(start, size)


def _concat_batches(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)
