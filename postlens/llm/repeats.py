"""Removal of long substrings that occur more than once in a corpus.

A byte goes if a string of 400 bytes covers it that starts anywhere else as well. A suffix array of
every byte would hold hundreds of times the corpus, so suffixes are sampled by their content: of
the short grams in each string of 400 bytes the one with the smallest hash is its anchor. Equal
strings have equal anchors, and neighbouring strings mostly share one. Neighbours with the same
anchor form a stretch, and only stretches whose anchor occurs twice or more take part. They are
partitioned by their anchor and sorted by anchor and content. Equal stretches then lie side by side
and are repeated as a whole; different ones with one anchor are compared string by string, by
64-bit hashes.

Defined results for odd rows: null and empty texts have no bytes and lose none; repeated rows are
copies of each other and lose everything from 400 bytes on.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH, GRAM = 400, 32
TABLE_BITS = 26
PART = 1 << 16  # bytes of the table that one group of rows fills
SYMBOLS = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hashes:
    """Hashes of all substrings of one length, from running sums; tables grow with the texts."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def all(self, data: np.ndarray, length: int) -> np.ndarray:
        if len(data) >= len(self.up):
            n = 2 * len(data) + 1
            self.up, self.down = _powers(FACTOR, n), _powers(INVERSE, n)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(SYMBOLS[data] * self.up[:len(data)], out=sums[1:])
        found = (sums[length:] - sums[:-length]) * self.down[:len(sums) - length]
        return (found ^ found >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _sliding(values: np.ndarray, width: int, best: np.ufunc, empty: int) -> np.ndarray:
    """The best of each ``width`` neighbouring values, from running bests within blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, empty, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).reshape(-1)
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return best(behind[:n - width + 1], ahead[width - 1:n])


def anchors(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each string of LENGTH bytes, and all places of anchors among the grams."""
    width = LENGTH - GRAM + 1
    anchor = _sliding(grams, width, np.minimum, (1 << 64) - 1)
    around = np.zeros(len(anchor) + 2 * (width - 1), np.uint64)
    around[width - 1:width - 1 + len(anchor)] = anchor
    return anchor, _sliding(around, width, np.maximum, 0) == grams


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 1_000):
            yield batch.slice(i, 1_000)


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = Hashes()
    for part in _texts(batches):
        found = [np.empty(0, np.uint64)]
        for text in part.column("text").to_pylist():
            if len(data := _bytes(text or "")) >= LENGTH:
                grams = hashes.all(data, GRAM)
                found.append(grams[anchors(grams)[1]])
        anchor, n = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(n)],
                                         ["anchor", "n"])


def _stretches(table):
    """Neighbouring strings with one anchor as (anchor, content, digest, begin)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for part in _texts(batches):
            rows = []
            for text in part.column("text").to_pylist():
                raw = (text or "").encode()
                if len(raw) < LENGTH:
                    continue
                anchor, _ = anchors(hashes.all(np.frombuffer(raw, np.uint8), GRAM))
                begins = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
                ends = np.append(begins[1:], len(anchor))
                own = anchor[begins]
                bit = own & np.uint64((1 << TABLE_BITS) - 1)
                again = np.flatnonzero(table.value[bit >> np.uint64(3)]
                                       >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                digest = hashlib.md5(raw).digest()
                rows += [(int(own[k].view(np.int64)), raw[begins[k]:ends[k] + LENGTH - 1], digest,
                          int(begins[k])) for k in again]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(),
                                                          pa.int64()), strict=True)],
                ["anchor", "content", "digest", "begin"])

    return cut


def _covered(repeated: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges covered by the strings that start where ``repeated`` is set."""
    starts = np.flatnonzero(repeated)
    if not len(starts):
        return []
    new = np.flatnonzero(np.diff(starts, prepend=-LENGTH - 1) > LENGTH)
    last = np.append(new[1:], len(starts)) - 1
    return list(zip(starts[new].tolist(), (starts[last] + LENGTH).tolist(), strict=True))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(digest, from, to) of repeated bytes, from stretches sorted by anchor and content."""
    hashes = Hashes()
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns),
                                                    strict=True))
    out: list[tuple[bytes, int, int]] = []

    def table() -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[]] * 3
        batch = pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()),
                                            strict=True)], ["digest", "from", "to"])
        out.clear()
        return batch

    for _, same_anchor in groupby(rows, itemgetter(0)):
        stretches = [(content, [(digest, begin) for _, _, digest, begin in same])
                     for content, same in groupby(same_anchor, itemgetter(1))]
        if len(stretches) == 1 and len(stretches[0][1]) > 1:
            ranges = [[(0, len(stretches[0][0]))]]
        else:
            found = [hashes.all(np.frombuffer(c, np.uint8), LENGTH) for c, _ in stretches]
            _, which, n = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
            parts = np.split(n[which] > 1, np.cumsum([len(f) for f in found])[:-1])
            ranges = [[(0, len(c))] if len(places) > 1 else _covered(part)
                      for (c, places), part in zip(stretches, parts, strict=True)]
        for (_, places), covered in zip(stretches, ranges, strict=True):
            out += [(digest, begin + a, begin + b) for digest, begin in places for a, b in covered]
        if len(out) >= 20_000:
            yield table()
    yield table()


def table_parts(anchors: DataFrame) -> DataFrame:
    """(part, bits): a table with a bit per anchor hash, as at most 128 strings of PART bytes.

    Its size is fixed, however many anchors there are, and a bit set by another anchor only adds a
    comparison.
    """

    def fill(octets: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(PART, np.uint8)
        bits[octets["octet"] % PART] = octets["bits"]
        return pd.DataFrame({"part": [octets["octet"].iloc[0] // PART], "bits": [bits.tobytes()]})

    low = F.col("anchor").bitwiseAND((1 << TABLE_BITS) - 1)
    octets = (anchors.select(low.alias("low")).groupBy(F.expr("low >> 3").alias("octet"))
              .agg(F.expr("bit_or(1 << cast(low & 7 as int))").alias("bits")))
    return octets.groupBy(F.expr(f"octet div {PART}")).applyInPandas(fill, "part long, bits binary")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(digest, ranges) per different text with repeated bytes; ``digest`` is the text's MD5."""
    texts = docs.select("text")
    counts = (texts.mapInArrow(_count_anchors, "anchor long, n long").groupBy("anchor")
              .agg(F.sum("n").alias("n")).where("n > 1"))
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    for row in table_parts(counts).collect():
        table[row.part * PART:][:PART] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table)
    return (texts.mapInArrow(_stretches(shared),
                             "anchor long, content binary, digest binary, begin long")
            .repartition("anchor").sortWithinPartitions("anchor", "content")
            .mapInArrow(_compare, "digest binary, from long, to long").distinct()
            .groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("from", "to")))
                                   .alias("ranges")))


def without_ranges(text: str | None, ranges) -> tuple[int, int, int, bytes]:
    """Bytes of the text, bytes and runs removed, and what is left; ranges are in order."""
    raw = (text or "").encode()
    kept, done, removed, spans = [], 0, 0, 0
    for r in ranges if ranges is not None else ():
        start, end = r["from"], r["to"]
        if start > done or not spans:
            kept.append(raw[done:start])
            spans += 1
            done = start
        removed += max(end - done, 0)
        done = max(done, end)
    return len(raw), removed, spans, b"".join([*kept, raw[done:]])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row of ``docs``."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, ranges, strict=True):
            *numbers, kept = without_ranges(text, found)
            rows.append((*numbers, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    ranges = repeated_ranges(docs).withColumnRenamed("digest", "__digest")
    return (docs.select("doc_id", "text")
            .join(ranges, F.unhex(F.md5("text")) == F.col("__digest"), "left")
            .select("doc_id", cut("text", "ranges").alias("found")).select("doc_id", "found.*"))
