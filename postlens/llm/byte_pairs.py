"""Byte-pair encoding and decoding of whole texts by a vocabulary's merge ranks.

A text is cut by a split pattern, and each piece is merged by itself: of all neighbouring pairs
whose joined bytes are in the vocabulary, the one with the lowest rank is joined first, the leftmost
of equals. A segment tree over the piece's byte positions holds the rank of the pair that starts at
each position, so the next pair is at its root. Joining two neighbours changes at most three pairs,
each a walk from a leaf to the root, and a piece of n bytes takes n log n steps however long it is.
Most pieces are short words: those new to a task are merged together, one merge of each at a time, on
trees that lie side by side in one array.

Defined results for odd rows: a null or empty text has no ids, a null list of ids no bytes; equal
texts have equal ids; an id outside the vocabulary stops the job.
"""

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.llm.tables import text_slices
from postlens.llm.tokens import SPLIT

POSITION = 40  # bits of a tree entry that hold the position, below the rank
NO_RANK = 1 << 22
NO_PAIR = NO_RANK << POSITION
LONG_PIECE = 64
PIECES = 4_000  # merged together


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file.

    By default ``byte_bpe_multi_50k.tiktoken`` of the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece. A piece that is itself a token stays whole."""
    if piece in ranks:
        return (ranks[piece],)
    n, rank = len(piece), ranks.get
    leaves = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    tree = [NO_PAIR] * leaves
    tree += [rank(piece[i:i + 2], NO_RANK) << POSITION | i for i in range(n - 1)]
    tree += [NO_PAIR] * (2 * leaves - len(tree))
    for node in range(leaves - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    def update(start: int, entry: int) -> None:
        node = start + leaves
        tree[node] = entry
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            if other < entry:
                entry = other
            if tree[node] == entry:
                break
            tree[node] = entry

    while tree[1] < NO_PAIR:
        left = tree[1] & ((1 << POSITION) - 1)
        right = after[left]
        stop = after[left] = after[right]
        update(right, NO_PAIR)
        if stop < n:
            before[stop] = left
            update(left, rank(piece[left:after[stop]], NO_RANK) << POSITION | left)
        else:
            update(left, NO_PAIR)
        if left:
            start = before[left]
            update(start, rank(piece[start:stop], NO_RANK) << POSITION | start)

    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return tuple(ids)


class ShortPieces:
    """Merges many pieces of up to 64 bytes at once; the merges of each are those of merge_piece."""

    def __init__(self, ranks: dict[bytes, int]):
        joins = array("q", [NO_PAIR, NO_RANK])
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if token[:i] in ranks and token[i:] in ranks:
                    joins.extend((ranks[token[:i]] << 32 | ranks[token[i:]], rank))
        pairs, joined = np.frombuffer(joins, dtype=np.int64).reshape(-1, 2).T
        order = np.argsort(pairs)
        self.pairs, self.joined = pairs[order], joined[order]
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int64)

    def _entries(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tree entries of pairs of tokens at positions ``at``; -1 stands for no token."""
        pair = left << 32 | right
        place = np.searchsorted(self.pairs, pair)
        rank = np.where(self.pairs[place] == pair, self.joined[place], NO_RANK)
        return np.where(rank < NO_RANK, rank << POSITION | at, NO_PAIR)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each piece has."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        leaves = 1 << int(sizes.max() - 1).bit_length()
        width = leaves + 1  # the last position of a row has no token
        starts = np.arange(width) < sizes[:, None]
        token = np.full(starts.shape, -1, dtype=np.int64)
        token[starts] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        at = np.broadcast_to(np.arange(leaves), (len(pieces), leaves))
        tree = np.full((len(pieces), 2 * leaves), NO_PAIR)
        tree[:, leaves:] = np.where(
            token[:, 1:] < 0, NO_PAIR, self._entries(token[:, :-1], token[:, 1:], at))
        for node in range(leaves - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        after = np.broadcast_to(np.arange(1, width + 1), starts.shape).copy()
        before = after - 2
        rows = np.arange(len(pieces))

        def update(rows: np.ndarray, start: np.ndarray, entry: np.ndarray | int) -> None:
            node = start + leaves
            tree[rows, node] = entry
            for _ in range(leaves.bit_length() - 1):
                entry = np.minimum(entry, tree[rows, node ^ 1])
                node = node >> 1
                tree[rows, node] = entry

        while True:
            first = tree[rows, 1]
            rows, first = rows[first < NO_PAIR], first[first < NO_PAIR]
            if not len(rows):
                return token[starts], starts.sum(axis=1)
            left, joined = first & ((1 << POSITION) - 1), first >> POSITION
            right = after[rows, left]
            stop = after[rows, right]
            after[rows, left], before[rows, stop] = stop, left
            token[rows, left], starts[rows, right] = joined, False
            update(rows, right, NO_PAIR)
            next_token = token[rows, stop]
            update(rows, left, np.where(next_token < 0, NO_PAIR,
                                        self._entries(joined, next_token, left)))
            inner = left > 0
            some, start = rows[inner], before[rows, left][inner]
            update(some, start, self._entries(token[some, start], joined[inner], start))


class PieceIds(dict):
    """Ids of the pieces met so far; a full store starts anew, and long pieces are not kept."""

    def __init__(self, ranks: dict[bytes, int], most: int = 250_000):
        self.ranks, self.most, self.short = ranks, most, ShortPieces(ranks)
        self.numbers = list(range(max(ranks.values()) + 1))  # one object for each id

    def __missing__(self, piece: str) -> tuple[int, ...]:
        return merge_piece(piece.encode("utf-8", "surrogatepass"), self.ranks)

    def learn(self, texts: list[list[str]]) -> None:
        """Merge the pieces that are new in these texts, pieces of similar length together."""
        if len(self) > self.most:
            self.clear()
        groups = defaultdict(list)
        for piece in [p for p in set().union(*texts) if p not in self]:
            coded = piece.encode("utf-8", "surrogatepass")
            if coded in self.ranks:
                self[piece] = (self.ranks[coded],)
            elif len(coded) <= LONG_PIECE:
                groups[(len(coded) - 1).bit_length()].append((piece, coded))
        for group in (g[i:i + PIECES] for g in groups.values() for i in range(0, len(g), PIECES)):
            pieces, coded = zip(*group, strict=True)
            ids, counts = self.short.merge(coded)
            ids, stops = [self.numbers[i] for i in ids.tolist()], np.cumsum(counts).tolist()
            self.update(zip(pieces, (tuple(ids[a:b]) for a, b in pairwise([0, *stops])),
                            strict=True))

    def encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        self.learn(texts)
        return [np.fromiter(chain.from_iterable(map(self.__getitem__, t)), np.int32) for t in texts]


def _lists(parts: list[np.ndarray], values: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    flat = np.concatenate(parts) if parts else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, values))


def token_ids(text: Column, path: str | None = None, pattern: str = SPLIT) -> Column:
    """The token ids of a text column as ``array<int>``; strings of special tokens are plain text.

    ``path`` is a rank file as in :func:`read_ranks`, readable by every executor.
    """
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, split = PieceIds(read_ranks(path)), regex.compile(pattern)
        for texts in batches:
            coded = []
            for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
                coded += pieces.encode([split.findall(t.as_py() or "") for t in part.column(0)])
            yield _lists(coded, pa.int32())

    return encode(text)


def token_bytes(ids: Column, path: str | None = None) -> Column:
    """The bytes that token ids stand for: of a whole text's ids, its UTF-8 bytes."""
    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = read_ranks(path)
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        vocabulary = pa.array(tokens, pa.binary())
        for lists in batches:
            lists = pc.fill_null(lists, pa.scalar([], lists.type))
            starts = np.cumsum([0, *pc.list_value_length(lists).to_pylist()], dtype=np.int32)
            words = pa.ListArray.from_arrays(pa.array(starts), vocabulary.take(lists.flatten()))
            yield pc.binary_join(words, pa.scalar(b"", pa.binary()))

    return decode(ids)
