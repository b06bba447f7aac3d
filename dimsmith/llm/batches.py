"""Arrow batches cut by the size of their texts, so that a task holds a few megabytes of them at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000


def by_size(batches: Iterable[pa.RecordBatch], text: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with at most ``most`` bytes in column ``text``, or one row where that is longer."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as bytes, null as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]
