"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into slices of about ``limit`` text bytes, so that a task never unpacks many long texts at once."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(sizes)]
        for begin, end in zip(edges, edges[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Joins batches that are sorted by an integer ``key`` to larger ones, so that no group of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= rows:
            joined = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            keys = joined.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield joined.slice(0, cut)
            held, count = [joined.slice(cut)], len(joined) - cut
            rows = max(rows, 2 * count)  # a long group is put together only when it has doubled
    if count:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
