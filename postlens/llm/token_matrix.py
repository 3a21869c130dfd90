"""Packed token-id rows by best-fit-decreasing, with the offsets that keep documents apart.

Every task packs the documents it reads. A document longer than a row is split without loss: whole
rows are filled first and the rest joins the other pieces. Pieces are placed from long to short,
each in the row whose free space it fits best. A segment tree over free space finds that row in
logarithmic time.

Each output row holds what a training step reads: ``input_ids`` (little-endian unsigned 16-bit ids,
padded with id 0), ``position_ids`` (same layout, starting again at 0 with every segment) and
``segment_ends`` (cumulative segment lengths, starting with 0). ``doc_ids`` and ``doc_starts`` say
which part of which document a segment is, so that documents can be put together again.

Defined results for odd rows: a null or empty text is a segment of its end token alone; repeated
rows and ids are packed each on its own.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.packing import document_ids
from postlens.llm.tokens import Tokenizer

SCHEMA = ("row_id long, n_tokens int, input_ids binary, position_ids binary, "
          "segment_ends array<int>, doc_ids array<long>, doc_starts array<long>")


class FreeSpace:
    """Open rows by free space: a segment tree over 0..capacity that counts rows per space."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._add(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The row with the least free space of at least ``size``, and that space."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # right children: what lies further right starts above
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        space = node - self.leaves
        self._add(space, -1)
        return self.rows[space].pop(), space


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items of each row, longest first."""
    free, rows = FreeSpace(capacity), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = free.take(sizes[item])
        if found is None:
            found = len(rows), capacity
            rows.append([])
        row, space = found
        rows[row].append(item)
        free.put(row, space - sizes[item])
    return rows


def pack_token_rows(docs: DataFrame, capacity: int = 1024, most_tokens: int = 1 << 21,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Rows of at most ``capacity`` ids that hold every token of ``docs`` (doc_id, text) once.

    A document's ids end with id 0. ``most_tokens`` bounds the pieces that wait to be placed, and
    with them a task's memory.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(tokenizer_dir)
        row_id = TaskContext.get().partitionId() << 33
        waiting: list[tuple[int | None, int, np.ndarray]] = []
        held = 0

        def place() -> pa.RecordBatch:
            nonlocal row_id, held
            rows = best_fit_decreasing([len(p[2]) for p in waiting], capacity)
            ids = np.zeros((len(rows), capacity), dtype="<u2")
            positions = np.zeros((len(rows), capacity), dtype="<u2")
            ends = []
            for r, items in enumerate(rows):
                ends.append([0])
                for k in items:
                    at, piece = ends[-1][-1], waiting[k][2]
                    ids[r, at:at + len(piece)] = piece
                    positions[r, at:at + len(piece)] = np.arange(len(piece))
                    ends[-1].append(at + len(piece))
            out = pa.RecordBatch.from_arrays([
                pa.array(range(row_id, row_id + len(rows)), pa.int64()),
                pa.array([e[-1] for e in ends], pa.int32()),
                pa.array([r.tobytes() for r in ids], pa.binary()),
                pa.array([r.tobytes() for r in positions], pa.binary()),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array([[waiting[k][0] for k in items] for items in rows],
                         pa.list_(pa.int64())),
                pa.array([[waiting[k][1] for k in items] for items in rows],
                         pa.list_(pa.int64())),
            ], [field.split()[0] for field in SCHEMA.split(", ")])
            row_id += len(rows)
            waiting.clear()
            held = 0
            return out

        for batch in batches:
            for doc_id, ids in document_ids(tokenizer, batch):
                for start in range(0, len(ids), capacity):
                    waiting.append((doc_id, start, ids[start:start + capacity]))
                held += len(ids)
                if held >= most_tokens:
                    yield place()
        yield place()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)
