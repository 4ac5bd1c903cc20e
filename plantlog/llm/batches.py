"""Arrow batches inside tasks: bounded slices of text, and rows gathered by key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once in a task.  A longer text is handled alone.
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that hold about ``limit`` bytes of ``column`` at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column as strings; a null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys``, regrouped so that no key is cut; with each row's group number.

    Holds one batch and one group in memory.  Many small groups come together
    in one table, which suits array code better than a call for each group.
    """
    held: list[pa.RecordBatch] = []

    def numbered(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        for k in keys:
            v = table.column(k).to_numpy()
            new[1:] |= v[1:] != v[:-1]
        return np.cumsum(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        same = held and all(batch.column(k)[batch.num_rows - 1].as_py() == held[-1].column(k)[held[-1].num_rows - 1].as_py() for k in keys)
        held.append(batch)
        if same:
            continue
        table = pa.Table.from_batches(held)
        group = numbered(table)
        cut = int(np.searchsorted(group, group[-1]))
        if cut:
            yield table.slice(0, cut), group[:cut]
        held = table.slice(cut).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, numbered(table)
