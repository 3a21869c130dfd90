"""Quality rules whose thresholds follow each language and source.

Texts are measured by their symbols, repeated lines, repeated word sequences and word length. What
is usual differs between languages and sources, so there are no fixed cutoffs: each measure's
quantiles are sketched per (lang, source), and a text fails if it lies far outside the middle half
of its own group. The sketches are merged per language and over all rows; groups of few texts use
the next larger group's thresholds.

Defined results for odd rows: a null text has no words and fails the base rules; null languages
and sources are groups of their own; repeated rows each get their verdict.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]"
WINDOW = 8
#: Per measure, the least width that counts as the middle half's.
MEASURES = {"symbol_share": 0.02, "dup_line_share": 0.1, "repeat_share": 0.05, "word_length": 0.2}
REACH = 3.0
LEAST_TEXTS = 200


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur twice or more in the text."""
    last = F.size(words) - WINDOW
    windows = F.transform(F.sequence(F.lit(0), last),
                          lambda i: F.xxhash64(F.slice(words, i + 1, F.lit(WINDOW))))

    def covered(sorted_windows: Column) -> Column:
        at = lambda i: F.get(sorted_windows, i)["w"]
        same = lambda i, j: F.coalesce(at(i) == at(j), F.lit(False))
        twice = F.filter(sorted_windows, lambda x, i: same(i, i - 1) | same(i, i + 1))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda s, i: F.struct(
                (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")),
            lambda s: s["n"])

    def count(w: Column) -> Column:
        pairs = F.transform(w, lambda x, i: F.struct(x.alias("w"), i.alias("i")))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
            _let(F.array_sort(pairs), covered))

    return F.when(last < 1, 0).otherwise(_let(windows, count))


def text_measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    symbols = F.length(F.regexp_replace(text, "[^#*$%&|<>]+", ""))
    long = lambda c, name: c.cast("long").alias(name)
    return _let(F.struct(words.alias("words"), lines.alias("lines")), lambda x: F.struct(
        long(F.size(x["words"]), "n_words"),
        long(F.length(F.array_join(x["words"], "")), "word_chars"),
        long(symbols, "n_symbols"),
        long(F.size(x["lines"]), "n_lines"),
        long(F.size(x["lines"]) - F.size(F.array_distinct(x["lines"])), "n_dup_lines"),
        long(_repeated_words(x["words"]), "n_repeat_words")))


def _thresholds(sketches: DataFrame, level: str, keys: list[str]) -> DataFrame:
    """Lower and upper bound of each measure, as one struct named after the level."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])
    bounds = []
    for measure, least in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.25, 0.75))
        width = REACH * F.greatest(high - low, F.lit(least))
        bounds += [(low - width).alias(f"{measure}_from"), (high + width).alias(f"{measure}_to")]
    return merged.select(*[F.col(k).alias(f"{level}_{k}") for k in keys],
                         F.col("n").alias(f"{level}_n"), F.struct(*bounds).alias(level))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text, lang, source).

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept. ``base_failed`` marks texts of fewer than 20 words or with over 30% repeated words.
    """
    n_words = F.greatest("n_words", F.lit(1))
    measured = (docs.select("doc_id", "lang", "source", text_measures(F.col("text")).alias("m"))
                .select("doc_id", "lang", "source", "m.*")
                .withColumns({
                    "base_failed": (F.col("n_words") < 20)
                    | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
                    "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
                    "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
                    "repeat_share": F.col("n_repeat_words") / n_words,
                    "word_length": F.col("word_chars") / n_words})
                .checkpoint())
    sketches = (measured.where(~F.col("base_failed")).groupBy("lang", "source")
                .agg(F.count(F.lit(1)).alias("n"),
                     *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
                .checkpoint())
    group, lang, every = (_thresholds(sketches, *level) for level in (
        ("own", ["lang", "source"]), ("lang_wide", ["lang"]), ("overall", [])))
    limits = (group.join(lang, F.col("own_lang").eqNullSafe(F.col("lang_wide_lang")), "left")
              .join(F.broadcast(every))  # a single row
              .select("own_lang", "own_source",
                      F.when(F.col("own_n") >= LEAST_TEXTS, F.col("own"))
                      .when(F.col("lang_wide_n") >= LEAST_TEXTS, F.col("lang_wide"))
                      .otherwise(F.col("overall")).alias("limit")))
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & F.col(m).between(F.col(f"limit.{m}_from"), F.col(f"limit.{m}_to"))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("own_lang"))
                          & F.col("source").eqNullSafe(F.col("own_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept")))
