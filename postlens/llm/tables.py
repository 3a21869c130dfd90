"""Helpers of this package for tables of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as the table has such a column."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_slices(batch: pa.RecordBatch, column: str = "text",
                most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most so many bytes of text, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start] - sizes[start]
        stop = max(int(np.searchsorted(ends, before + most_bytes, side="right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop
