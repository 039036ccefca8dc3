"""Cutting Arrow batches so that a Python worker's memory does not grow with their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def row_runs(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of neighbouring texts, a new run after every ``most`` bytes.

    Texts are never cut: a longer one ends its run. What Arrow holds without need goes
    back to the system after each run. No rows give no runs; a NULL has no bytes.
    """
    held = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(held):
        before = held[first - 1] if first else 0
        last = min(int(np.searchsorted(held, before + most)) + 1, len(held))
        yield first, last - first
        pa.default_memory_pool().release_unused()
        first = last
