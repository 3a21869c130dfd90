"""Benchmark items found in documents, also with other numbers, names and units.

Texts are reduced to templates: words in lower case without punctuation at their ends, and a typed
placeholder for each number and unit after a number. The names are those of the item: words with a
capital, unless they are common words that open a sentence. Any word of a document can stand for a
name, in any case; where a window has over two names, other ones need capitals, as too few words
would be left to tell the window by. The item's own names are found in any case everywhere.

Windows of five template words are hashed and joined with those of the benchmark. A small table of
the benchmark's hashes keeps other windows out of the shuffle.

A window whose placeholders stand for the item's own values counts as it is. One with other values
counts if the whole copy replaces them consistently: each value of the item by one value, and
different values by different ones. An item is in a document if 0.8 of its windows count.

Defined results for odd rows: null and empty texts, and items of fewer than five words, match
nothing; repeated documents are each reported, a repeated item id is one item with the windows of
all its texts.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from postlens.llm.tables import free_name, text_slices
from postlens.operators.bits import KeyBits

WINDOW = 5
TABLE_BITS = 22
#: Units of measure that follow a number.
UNITS = frozenset("""
    mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l ms s sec min h hr hrs hour hours minute
    minutes second seconds day days week weeks month months year years kb mb gb tb w kw v a hz
    khz mhz ghz mph kmh percent dollar dollars euro euros cent cents meter meters metre metres
    kilometer kilometers kilometre kilometres mile miles inch inches foot feet gram grams
    kilogram kilograms pound pounds ounce ounces liter liters litre litres degree degrees
""".split())
#: Words that are no names where they open a sentence.
OPENERS = frozenset("""
    a about after all also although an and another any are as at because before both but by can
    could did do does during each either every few finally first for from had has have he her here
    his how however i if in is it its let many most my next no not now of on one only or our she
    should since so some suppose that the their then there these they this those to two under until
    was we were what when where which while who whom whose why will with would you your
    answer assume calculate choose compute consider describe determine evaluate explain find give
    given identify list name select solve write
""".split())
PLAIN, CAPITAL, NUMBER, MEASURE = range(4)
ANY_CASE = 2
NUMBER_CODE, NAME_CODE, UNIT_CODE = (np.uint64(xxhash.xxh64_intdigest(f"<{kind}>"))
                                     for kind in ("number", "name", "unit"))
EDGES = re.compile(r"^\W+|\W+$")
WEIGHTS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW)], np.uint64)


def _kind(bare: str) -> int:
    if bare[:1].isdigit():
        return NUMBER
    if bare.lower() in UNITS:
        return MEASURE
    return CAPITAL if bare[:1].isupper() else PLAIN


class Windows:
    """All windows of a column of texts: each one's text number, word position and first word.

    A mask has a bit for each word of a window that is taken as a name.
    """

    def __init__(self, texts: pa.Array):
        split = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(
            zero_copy_only=False))
        coded = split.flatten().dictionary_encode()
        word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        raw = coded.dictionary.to_pylist()
        bare = [EDGES.sub("", w) for w in raw]
        low = [b.lower() for b in bare]
        code = np.fromiter((xxhash.xxh64_intdigest(b) for b in low), np.uint64, len(low))
        kind = np.fromiter(map(_kind, bare), np.int8, len(bare))
        stops = np.fromiter((w[-1:] in ".!?:" for w in raw), bool, len(raw))
        named = np.fromiter(map(bool, bare), bool, len(bare))
        opener = np.fromiter((w in OPENERS for w in low), bool, len(low))

        kept = named[word]
        text, word = text[kept], word[kept]
        code, kind, stops = code[word], kind[word], stops[word]
        inside = np.zeros(len(word), bool)  # whether the word before belongs to the same text
        inside[1:] = text[1:] == text[:-1]
        after_stop, after_number = np.zeros((2, len(word)), bool)
        after_stop[1:], after_number[1:] = stops[:-1], kind[:-1] == NUMBER
        unit = (kind == MEASURE) & inside & after_number
        code = np.select([kind == NUMBER, unit], [NUMBER_CODE, UNIT_CODE], code)
        self.low, self.word = low, word
        self.typed = (kind == NUMBER) | unit
        self.capital = kind == CAPITAL
        self.name = self.capital & ((inside & ~after_stop) | ~opener[word])

        n = max(len(word) - WINDOW + 1, 0)
        self.plain = np.zeros(n, np.uint64)
        for k, weight in enumerate(WEIGHTS):
            self.plain += code[k:k + n] * weight
        # what a name in place of the k-th word adds
        self.named = [(NAME_CODE - code[k:k + n]) * weight for k, weight in enumerate(WEIGHTS)]
        self.begins = np.flatnonzero(text[:n] == text[WINDOW - 1:]) if n else np.empty(0, np.int64)
        self.text = text
        self.first = np.searchsorted(text, np.arange(len(texts)))

    def hashes(self, begins: np.ndarray, mask: int) -> np.ndarray:
        found = self.plain[begins]
        for k in _places(mask):
            found += self.named[k][begins]
        return (found ^ found >> np.uint64(32)).view(np.int64)

    def values(self, begin: int, mask: int) -> list[str]:
        """What the placeholders of a window stand for."""
        return [self.low[self.word[begin + k]] for k in range(WINDOW)
                if self.typed[begin + k] or mask >> k & 1]

    def columns(self, ids: pa.Array, begins: np.ndarray, mask: int, window: np.ndarray) -> list:
        text = self.text[begins]
        return [ids.take(pa.array(text)), pa.array(begins - self.first[text]), pa.array(window),
                pa.array([self.values(b, mask) for b in begins], pa.list_(pa.string()))]


def _places(mask: int) -> list[int]:
    return [k for k in range(WINDOW) if mask >> k & 1]


def _bit(hashes: np.ndarray) -> np.ndarray:
    return hashes & ((1 << TABLE_BITS) - 1)


def _parts(rows: DataFrame, key: str, cut, *more: StructField) -> DataFrame:
    """(key, position, window, slots, more) from ``cut``, which takes some texts at a time."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                for columns in cut(batch.column(key), Windows(batch.column("text"))):
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = StructType([rows.schema[key], StructField("position", LongType()),
                         StructField("window", LongType()),
                         StructField("slots", ArrayType(StringType())), *more])
    return rows.select(key, "text").mapInArrow(each, schema)


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """Each window with its names as placeholders and, if it has any, also with the names as words.

    ``whole`` is the same for both.
    """

    def cut(ids: pa.Array, found: Windows) -> Iterator[list]:
        masks = sum((found.name[found.begins + k].astype(np.int64) << k for k in range(WINDOW)))
        for mask in np.unique(masks).tolist():
            begins = found.begins[masks == mask]
            whole = found.hashes(begins, mask)
            for form in {mask, 0}:
                yield [*found.columns(ids, begins, form, found.hashes(begins, form)),
                       pa.array(whole), pa.array(np.full(len(begins), form))]

    return _parts(benchmark, "item_id", cut, StructField("whole", LongType()),
                  StructField("mask", LongType()))


def _document_windows(docs: DataFrame, key: str, table: np.ndarray) -> DataFrame:
    """The windows whose hashes are set in ``table``, which has a bit for each mask."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    used = int(np.bitwise_or.reduce(table))
    masks = [m for m in range(1 << WINDOW) if used >> m & 1]

    def cut(ids: pa.Array, found: Windows) -> Iterator[list]:
        for mask in masks:
            places, begins = _places(mask), found.begins
            fits = found.capital if len(places) > ANY_CASE else ~found.typed
            for k in places:
                begins = begins[fits[begins + k]]
            window = found.hashes(begins, mask)
            known = np.flatnonzero(shared.value[_bit(window)] & np.uint32(1 << mask))
            yield found.columns(ids, begins[known], mask, window[known])

    return _parts(docs, key, cut)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
               least: float = 0.8) -> DataFrame:
    """(key, item_id, share, reworded) for each benchmark item found in a document.

    ``docs`` has ``key`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. ``share`` is the
    share of the item's windows found, ``reworded`` whether some have other values.
    """
    items = (_item_windows(benchmark)
             .withColumnsRenamed({"position": "item_position", "slots": "item_slots"})
             .checkpoint())
    low = F.col("window").bitwiseAND((1 << TABLE_BITS) - 1)
    bits = items.select(low.alias("b"), "mask").distinct().toPandas()
    table = np.zeros(1 << TABLE_BITS, np.uint32)
    np.bitwise_or.at(table, bits["b"].to_numpy(np.int64),
                     np.uint32(1) << bits["mask"].to_numpy(np.uint32))

    sizes = items.groupBy("item_id").agg(F.countDistinct("whole").alias("n_windows"))
    found = _document_windows(docs, key, table).join(items, "window")
    pairs = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))
    differs = ~F.col("slots").eqNullSafe(F.col("item_slots"))
    # windows of one copy lie at the same distance in the document as in the item
    copies = (found.groupBy(key, "item_id", (F.col("position") - F.col("item_position")).alias("at"))
              .agg(F.collect_set(F.when(~differs, F.col("whole"))).alias("same"),
                   F.collect_set(F.when(differs, F.col("whole"))).alias("other"),
                   F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")))
    each = lambda side: F.size(F.array_distinct(F.col(f"pairs.{side}")))
    consistent = (each("item") == F.size("pairs")) & (each("doc") == F.size("pairs"))
    counted = copies.select(
        key, "item_id", (consistent & (F.size("other") > 0)).alias("reworded"),
        F.explode(F.when(consistent, F.concat("same", "other")).otherwise(F.col("same")))
        .alias("window"))
    return (counted.groupBy(key, "item_id")
            .agg(F.countDistinct("window").alias("n"), F.max("reworded").alias("reworded"))
            .join(sizes, "item_id")
            .select(key, "item_id", (F.col("n") / F.col("n_windows")).alias("share"), "reworded")
            .where(F.col("share") >= least))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns kept, that hold no benchmark item.

    Documents are known by their text's digest, so null and repeated ids don't matter. Only texts
    that may hold an item are shuffled, to be told apart by their digests; the others pass through.
    """
    digest, name = F.md5("text"), free_name(docs, "leaked")
    leaks = find_leaks(docs.select(digest.alias("digest"), "text"), benchmark, "digest", least)
    leaked = leaks.select(F.col("digest").alias(name)).distinct().checkpoint()
    suspect = KeyBits(leaked, name).may_hold(F.coalesce(digest, F.lit("")))
    held = docs.where(suspect).join(leaked, digest == F.col(name), "left_anti")
    return docs.where(~suspect).unionByName(held)
