"""Log-probabilities of texts: prediction by partial matching over bytes, and a word baseline.

The byte model has all contexts of up to four bytes that occur in the training texts, each with the
counts of the bytes that followed it. A byte is coded in the longest known context. One that never
followed there is reached by an escape, whose probability is estimated from the number of different
followers; the shorter context then leaves out the bytes that the longer one would have coded.

The baseline counts words over the whole corpus. Neither model has a bound on its size, so both meet
the texts in a join. Texts are read in blocks: a block sends each of its different words once, with
the texts it occurs in, and gets back its count. In the same way it gets the log-probability of
each different byte after four others. The most frequent of these go to every task beforehand, which
changes no result and spares most of the traffic.

Defined results for odd rows: a null or empty text has one token, its end, and byte
log-probability 0; a null id counts as empty text when rows are held out; repeated rows are each
scored.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.tables import text_slices
from postlens.llm.toxicity import held_out

WORD, GRAM, TEXTS = range(3)
END = xxhash.xxh64_intdigest(b"") - (1 << 63)  # no word is empty
BLOCK_BYTES, PART_CHARS = 4 << 20, 1 << 19
ORDER = 4
#: what a block sends along for each of its texts
OWN = np.dtype([("doc_id", "<i8"), ("has_id", "<i8"), ("held_out", "<i8"), ("n_tokens", "<i8"),
                ("score", "<f8")])


class Words:
    """Some texts as one run of word numbers; ``keys`` has the hash of each different word."""

    def __init__(self, rows: list[str]):
        texts = pa.array(rows, pa.large_string())
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        text = np.repeat(np.arange(len(rows)), pc.list_value_length(split).to_numpy())
        words = split.flatten()
        kept = pc.not_equal(pc.binary_length(words), 0)
        coded = words.filter(kept).dictionary_encode()
        self.text = text[kept.to_numpy(zero_copy_only=False)]
        self.word = coded.indices.to_numpy(zero_copy_only=False)
        self.keys = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()),
                                np.uint64, len(coded.dictionary)).view(np.int64)


class Bytes:
    """Some texts as one run of bytes; each follows ORDER zero bytes, its first context."""

    def __init__(self, rows: list[str]):
        _, ends, data = pa.array(["\0" * ORDER + t for t in rows], pa.large_string()).buffers()
        self.ends = np.frombuffer(ends, np.int64)[:len(rows) + 1]
        self.data = np.frombuffer(data, np.uint8)
        self.text = np.repeat(np.arange(len(rows)), np.diff(self.ends) - ORDER)

    def grams(self) -> pa.Array:
        """Each byte of the texts with the ORDER bytes before it, as one number."""
        gram = np.zeros(max(len(self.data) - ORDER, 0), np.int64)
        for k in range(ORDER + 1):
            gram = gram << 8 | self.data[k:k + len(gram)]
        ours = np.ones(len(gram), bool)
        for k in range(ORDER):  # the zeros of the next text
            ours[self.ends[1:-1] - ORDER + k] = False
        return pa.array(gram[ours])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        for part in text_slices(batch, most_bytes=BLOCK_BYTES):
            yield part, [t or "" for t in part.column("text").to_pylist()]


def _bytes(rows: list[str]) -> Iterator[tuple[int, Bytes]]:
    """The texts' bytes in smaller parts, each with the number of its first text.

    Working on them takes many times their size.
    """
    start = size = 0
    for stop, text in enumerate(rows, 1):
        size += len(text)
        if size >= PART_CHARS or stop == len(rows):
            yield start, Bytes(rows[start:stop])
            start, size = stop, 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of bytes after their contexts, once per block.

    Held-out texts teach nothing: their bytes are listed with a count of 0, their words not at all.
    """
    for part, rows in _blocks(batches):
        out = part.column("held_out").to_pylist()
        learned = [t for t, o in zip(rows, out, strict=True) if not o]
        others = [t for t, o in zip(rows, out, strict=True) if o]
        words = Words(learned)
        found = [(pc.value_counts(b.grams()), weight) for weight, texts in ((1, learned), (0, others))
                 for _, b in _bytes(texts)]
        grams = pa.table({
            "key": pa.chunked_array([f.field("values") for f, _ in found]),
            "n": pa.chunked_array([pc.multiply(f.field("counts"), weight) for f, weight in found]),
        }).group_by("key").aggregate([("n", "sum")])
        keys = [pa.array(words.keys), pa.array([END]), *grams["key"].chunks]
        n = [pa.array(np.bincount(words.word, minlength=len(words.keys))), pa.array([len(learned)]),
             *grams["n_sum"].chunks]
        kind = np.repeat(np.array([WORD, GRAM], np.int32), [len(words.keys) + 1, len(grams)])
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.concat_arrays(keys),
                                          pa.concat_arrays(n)], ["kind", "key", "n"])


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the wanted keys, 0 for unknown ones; ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Followers:
    """Counts ``n`` of bytes after contexts of one width; a key is a context and a byte."""

    def __init__(self, key: np.ndarray, n: np.ndarray, width: int):
        self.mask = (1 << 8 * (width + 1)) - 1
        self.key, which = np.unique(key & self.mask, return_inverse=True)
        self.n = np.bincount(which, n, len(self.key))
        self.context, self.first = np.unique(self.key >> 8, return_index=True)
        self.total = self.sums(self.n)
        self.kinds = np.diff(self.first, append=len(self.key))
        self.taken = np.zeros(len(self.context))

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first) if len(values) else np.zeros(0)


def follower_levels(key: np.ndarray, n: np.ndarray, longest: int, shortest: int = 0,
                    shorter: tuple[Followers, ...] = ()) -> tuple[Followers, ...]:
    """Followers of contexts of all widths, longest first; ``shorter`` has those below shortest."""
    key, n = key[n > 0], n[n > 0]
    levels = (*(Followers(key, n, w) for w in range(longest, shortest - 1, -1)), *shorter)
    for level, below in pairwise(levels):
        # what the followers of a context count in the next shorter one, which leaves them out
        level.taken = level.sums(_find(below.key, below.n, level.key & below.mask))
    return levels


def log_probability(levels: tuple[Followers, ...], key: np.ndarray) -> np.ndarray:
    """log10 P of the last byte of each key after the ORDER bytes before it."""
    found, coded = np.zeros(len(key)), np.zeros(len(key), bool)
    kinds, taken = np.zeros((2, len(key)))
    for level in levels:
        context = (key & level.mask) >> 8
        n = _find(level.key, level.n, key & level.mask)
        total = np.maximum(_find(level.context, level.total, context) - taken, 1)
        new = _find(level.context, level.kinds, context) - kinds
        here = ~coded & (n > 0)
        found[here] += np.log10((n[here] - 0.5) / total[here])
        coded |= here
        # the escape takes half a count from each follower
        escape = ~coded & (new > 0)
        found[escape] += np.log10(new[escape] / (2 * total[escape]))
        kinds += new
        taken = _find(level.context, level.taken, context)
    # UTF-8 never uses some bytes, so there is always one that is new everywhere
    found[~coded] -= np.log10(256 - kinds[~coded])
    return found


def gram_costs(grams: DataFrame) -> DataFrame:
    """(key, n, cost): log10 P of each of ``grams`` (key, n), learned from their counts.

    Strings that share the three bytes before the last one, at most 65,536, meet in one task.
    Contexts of up to two bytes go to every task: their number depends on the alphabet only.
    """
    low = (grams.where("n > 0").groupBy(F.col("key").bitwiseAND((1 << 24) - 1).alias("key"))
           .agg(F.sum("n").alias("n")).toPandas())
    shared = grams.sparkSession.sparkContext.broadcast(
        (low["key"].to_numpy(np.int64), low["n"].to_numpy(np.int64)))

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = follower_levels(*shared.value, ORDER - 2)

        def scored(key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            levels = follower_levels(key, n, ORDER, ORDER - 1, short)
            return pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(n), pa.array(log_probability(levels, key))],
                ["key", "n", "cost"])

        rest = np.zeros((2, 0), np.int64)
        for batch in batches:
            rest = np.hstack([rest, [batch.column(c).to_numpy() for c in ("key", "n")]])
            group = rest[0] >> 8 & (1 << 24) - 1
            if len(group) and (whole := np.searchsorted(group, group[-1])):
                yield scored(*rest[:, :whole])
                rest = rest[:, whole:]
        yield scored(*rest)

    group = F.shiftright("key", 8).bitwiseAND((1 << 24) - 1)
    return (grams.select("key", "n", group.alias("group")).repartition("group")
            .sortWithinPartitions("group").select("key", "n")
            .mapInArrow(cost, "key long, n long, cost double"))


def _least_count(costs: DataFrame, rows: int) -> int:
    """A count that at most ``rows`` of ``costs`` reach."""
    step = F.floor(4 * F.log2(F.col("n") + 1)).alias("step")
    least = None
    for r in sorted(costs.groupBy(step).agg(F.count(F.lit(1)).alias("rows"), F.min("n").alias("n"))
                    .collect(), reverse=True):
        rows -= r["rows"]
        if rows < 0:
            break
        least = r["n"]
    return (1 << 62) if least is None else least


def _requests(frequent):
    """Per block one row with its texts' own figures, and one per different word or byte string."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        keys, costs = frequent.value
        for part, rows in _blocks(batches):
            block, size = Words(rows), len(rows)
            score, rare = [], [np.zeros((2, 0), np.int64)]
            for first, some in _bytes(rows):
                coded = some.grams().dictionary_encode()
                gram = coded.dictionary.to_numpy()
                which = coded.indices.to_numpy()
                cost = _find(keys, costs, gram)  # never 0 for a known one
                score.append(np.bincount(some.text, cost[which], some.ends.size - 1))
                left = np.flatnonzero((cost == 0)[which])
                rare.append(np.stack([gram[which[left]], some.text[left] + first]))
            gram, text = np.hstack(rare)
            gram, which = np.unique(gram, return_inverse=True)
            tokens = np.bincount(block.text, minlength=size) + 1
            own = np.empty(size, OWN)
            own["doc_id"] = pc.fill_null(part.column("doc_id"), 0)
            own["has_id"] = part.column("doc_id").is_valid()
            own["held_out"] = part.column("held_out")
            own["n_tokens"], own["score"] = tokens, np.concatenate(score)
            names = ["block", "kind", "key", "places"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([TEXTS], pa.int32()), pa.array([number]),
                 pa.array([own.tobytes()])], names)
            for kind, asked, code, at in ((WORD, block.keys, block.word, block.text),
                                          (GRAM, gram, which, text)):
                # a place is a text's number in the block and how often it has the word
                place, times = np.unique(code.astype(np.int64) * size + at, return_counts=True)
                ends = np.searchsorted(place, np.arange(len(asked) + 1) * size) * 8
                packed = np.column_stack([place % size, times]).astype("<u4")
                n = len(asked)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, number)), pa.array(np.full(n, kind, np.int32)),
                     pa.array(asked), pa.Array.from_buffers(pa.binary(), n, [
                         None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)])], names)
            number += 1

    return send


def _joined(column: pa.ChunkedArray) -> memoryview:
    """All values of a binary column, one after the other."""
    whole = column.combine_chunks()
    if not len(whole):
        return memoryview(b"")
    _, ends, data = whole.buffers()
    ends = np.frombuffer(ends, np.int32)[whole.offset:whole.offset + len(whole) + 1]
    return memoryview(data)[ends[0]:ends[-1]]


def score_texts(docs: DataFrame, frequent: int = 1 << 18) -> DataFrame:
    """Scores of ``docs`` (doc_id, held_out, text) by models of all texts that are not held out.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score. Words are known
    by 64-bit hashes. ``frequent`` bounds how many byte strings' log-probabilities go to every task,
    16 bytes each; the others are joined.
    """
    counts = (docs.select("held_out", "text").mapInArrow(_count, "kind int, key long, n long")
              .groupBy("kind", "key").agg(F.sum("n").alias("n")).checkpoint())
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    costs = gram_costs(counts.where(F.col("kind") == GRAM).select("key", "n")).checkpoint()
    least = _least_count(costs, frequent)
    top = costs.where(F.col("n") >= least).select("key", "cost").orderBy("key").toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        (top["key"].to_numpy(np.int64), top["cost"].to_numpy(np.float64)))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)),
                                F.coalesce(F.sum((F.col("n") > 0).cast("int")), F.lit(0))).first()
    texts = words.where(F.col("key") == END).first()
    n_ends = texts["n"] if texts else 0
    norm = np.log10(total + 0.5 * (distinct + 1))

    def answer(rows: pa.Table) -> pa.Table:
        own = pc.equal(rows.column("kind"), TEXTS)
        texts = np.frombuffer(rows.filter(own).column("places")[0].as_py(), OWN)
        rows = rows.filter(pc.invert(own)).combine_chunks()
        places = np.frombuffer(_joined(rows.column("places")), "<u4").reshape(-1, 2)
        width = pc.binary_length(rows.column("places")).to_numpy() // 8
        value = np.repeat(pc.fill_null(rows.column("value"), 0).to_numpy(), width)
        word = np.repeat(rows.column("kind").to_numpy() == WORD, width)
        add = lambda kind, weight: np.bincount(places[kind, 0], weight, minlength=len(texts))
        n, times = value[word], places[word, 1]
        base = add(word, times * (np.log10(n + 0.5) - norm)) + np.log10(n_ends + 0.5) - norm
        known = add(word, times * (n > 0)) + (n_ends > 0)
        score = texts["score"] + add(~word, places[~word, 1] * value[~word])
        return pa.table({
            "doc_id": pa.array(texts["doc_id"], mask=texts["has_id"] == 0),
            "held_out": texts["held_out"] == 1, "n_tokens": texts["n_tokens"],
            "n_known": known.astype(np.int64), "train_tokens": np.full(len(texts), total, np.int64),
            "base_score": base, "score": score})

    asked = docs.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(
        _requests(shared), "block long, kind int, key long, places binary")
    values = (words.select(F.lit(WORD).alias("kind"), "key", F.col("n").cast("double").alias("value"))
              .union(costs.where(F.col("n") < least).select(F.lit(GRAM), "key", "cost")))
    return (asked.join(values, ["kind", "key"], "left")
            .select("block", "kind", "value", "places")
            .groupBy("block").applyInArrow(answer, "doc_id long, held_out boolean, n_tokens long, "
                                           "n_known long, train_tokens long, base_score double, "
                                           "score double"))


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of all ``docs`` (doc_id, text), learned from those outside the held-out fifth."""
    return score_texts(docs.select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "text"))
