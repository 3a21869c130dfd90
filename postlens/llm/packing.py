"""Packing of documents into near-equal windows by Karmarkar-Karp multiway differencing.

Every task packs the documents it reads, so nothing is shuffled. A document first fills whole
windows of its own; what is left is cut into pieces of at most a few to the window. The pieces of
some thousand documents at a time are divided among as few windows as hold them. Each piece starts
as a partial partition with one filled window. The two partitions with the largest differences
between their windows are merged, the fullest windows of one with the emptiest of the other, until
one partition is left. If its fullest window exceeds the capacity, the division is repeated with
more windows.

Defined results for odd rows: a null or empty text has only its end token; repeated rows and ids
are packed each on its own.
"""

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postlens.llm.tables import text_slices
from postlens.llm.tokens import Tokenizer

PIECES = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_ids(tokenizer: Tokenizer,
                 batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids and a final 0) per row; texts of some megabytes are encoded together."""
    for part in text_slices(batch):
        ids, starts = tokenizer.column(part.column("text"))
        for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
            yield doc_id, np.append(ids[starts[k]:starts[k + 1]], np.uint32(0))


def _difference(sizes: list[int], windows: int) -> tuple[int, list[list[int]]]:
    """The fullest window's size, and each window's items, after differencing."""
    heap = []
    for i, size in enumerate(sizes):
        # windows are ordered from full to empty; empty ones at the end are left out
        heap.append((-size, i, np.array([size]), [[i]]))
    heapq.heapify(heap)
    tie = len(sizes)
    while len(heap) > 1:
        _, _, a, a_items = heapq.heappop(heap)
        _, _, b, b_items = heapq.heappop(heap)
        if len(a) + len(b) <= windows:
            sums, items = np.concatenate([a, b]), a_items + b_items
        else:
            sums = np.zeros(windows, dtype=np.int64)
            sums[:len(a)] = a
            sums[windows - len(b):] += b[::-1]
            items = a_items + [[] for _ in range(windows - len(a))]
            for k, more in enumerate(b_items):
                items[windows - 1 - k] = items[windows - 1 - k] + more
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        least = int(sums[-1]) if len(sums) == windows else 0
        heapq.heappush(heap, (least - int(sums[0]), tie, sums, [items[k] for k in order]))
        tie += 1
    _, _, sums, items = heap[0]
    return int(sums[0]), items


def near_equal_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items of each window: as few windows as differencing fits within ``capacity``."""
    if not sizes:
        return []
    total = sum(sizes)
    windows = -(-total // capacity)
    while True:
        fullest, items = _difference(sizes, windows)
        if fullest <= capacity:
            return items
        windows += max(1, windows * (fullest - capacity) // (4 * capacity))


def pack_documents(docs: DataFrame, capacity: int = 1024, most_pieces: int = 1024,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document: where its ids lie in the document and in a sequence.

    ``docs`` has ``doc_id`` and ``text``. A document's ids end with id 0. Columns: doc_id, start,
    length, ids_crc32 (of little-endian 32-bit ids), doc_tokens, sequence_id, offset. ``most_pieces``
    bounds how many pieces are divided at once, and with it a task's memory.
    """
    cut = capacity // 4
    names = ["doc_id", *PIECES]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(tokenizer_dir)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        waiting: list[tuple] = []

        def divide() -> None:
            nonlocal sequence
            for window in near_equal_windows([p[2] for p in waiting], capacity):
                offset = 0
                for k in window:
                    rows.append((*waiting[k], sequence, offset))
                    offset += waiting[k][2]
                sequence += 1
            waiting.clear()

        def table() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
            rows.clear()
            return out

        for batch in batches:
            for doc_id, ids in document_ids(tokenizer, batch):
                n = len(ids)
                whole = n - n % capacity
                starts = [*range(0, whole, capacity), *range(whole, n, cut)]
                for start, stop in zip(starts, [*starts[1:], n], strict=True):
                    piece = (doc_id, start, stop - start, zlib.crc32(ids[start:stop]), n)
                    if stop - start == capacity:
                        rows.append((*piece, sequence, 0))
                        sequence += 1
                    else:
                        waiting.append(piece)
                if len(waiting) >= most_pieces:
                    divide()
            yield table()
        divide()
        yield table()

    schema = StructType([StructField(c, LongType()) for c in names])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema)
