"""Text columns of Arrow batches as NumPy byte arrays, for operators that read raw text
inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offsets between them. Null is empty."""
    binary = pc.fill_null(column, "").cast(pa.large_string()).cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[binary.offset : binary.offset + len(binary) + 1]
    if data is None or len(binary) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def bounded(batches: Iterable[pa.RecordBatch], columns: tuple[str, ...], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts hold about ``most_bytes`` (a longer
    text stands alone), so memory does not depend on how Spark batches the rows."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                    for c in columns)
        before, start = np.concatenate([[0], np.cumsum(sizes)]), 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(before, before[start] + most_bytes, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end
