"""Bounded pieces of Arrow batches, so that a task's memory does not depend on text lengths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut each batch where its texts reach ``limit`` bytes; a longer text forms a slice alone."""
    for batch in batches:
        start, size = 0, 0
        for row, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if size and size + (length or 0) > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length or 0
        if start < batch.num_rows:
            yield batch.slice(start)
