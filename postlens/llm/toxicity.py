"""Toxicity scores from two class-conditional Kneser-Ney word models.

One model is fitted on texts labelled toxic, one on ordinary texts. Each predicts a word from the
word before it. Pairs of words count by how many different words they follow within the class, and
single words likewise, so a passage copied into many documents counts once. What the discounts
take from a class's pairs goes to the pairs of both classes together, from there to the class's
single words, and at last to single words of both classes. A rare expression therefore says little
either way, while words that are ordinary one by one and toxic in some order are told apart.

A text is compared by its length-normalised log-likelihoods under the two models, over the whole
text and over its most telling words, and a logistic curve fitted on texts the models have not
seen turns the difference into a score between 0 and 1.

Defined results for odd rows: a null or empty text gets the score of zero evidence; null ids and
repeated ids of labels are resolved before fitting (null ids are ignored, a repeated id is toxic if
any of its labels is); with only one class among the labels, every text scores 0.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.settings import fresh_dir

LETTERS = re.compile(r"[^\W\d_]+")
STRONGEST = 2


@dataclass
class WordModels:
    """Both classes' models over numbered words; number 0 stands for any word not kept.

    ``words`` holds each word's probability by itself, toxic and ordinary. ``left`` holds the share
    of a word's followers that the discounts took, and ``pairs`` what each kept pair retains: toxic,
    ordinary, and both classes together. ``keys`` are the pairs' sorted numbers.
    """

    numbers: dict[str, int]
    words: np.ndarray
    left: np.ndarray
    keys: np.ndarray
    pairs: np.ndarray

    def ratios(self, words: list[str]) -> np.ndarray:
        """log P(word | word before, toxic) - log P(word | word before, ordinary), word by word."""
        number = self.numbers.get
        ids = np.array([number("", 0), *(number(w, 0) for w in words)], dtype=np.int64)
        before, ids = ids[:-1], ids[1:]
        key = before * self.words.shape[1] + ids
        at = np.searchsorted(self.keys, key)
        kept = self.pairs[:, at] * (self.keys[at] == key)
        p = kept[:2] + self.left[:2, before] * (kept[2] + self.left[2, before] * self.words[:, ids])
        return np.log(p[0] / p[1])


@dataclass
class ToxicityModel:
    """Word models of both classes, and the logistic curve over a text's two averages."""

    models: WordModels | None = None
    intercept: float = -30.0
    slopes: tuple[float, float] = (0.0, 0.0)

    def averages(self, text: str | None) -> tuple[float, float]:
        """Mean log-likelihood difference over all words, and over the strongest ones."""
        words = LETTERS.findall((text or "").lower())
        if not words or self.models is None:
            return 0.0, 0.0
        ratios = self.models.ratios(words)
        top = np.sort(ratios)[-STRONGEST:]
        return float(ratios.mean()), float(top[top > 0].sum() / STRONGEST)

    def score(self, text: str | None) -> float:
        whole, strongest = self.averages(text)
        z = self.intercept + self.slopes[0] * whole + self.slopes[1] * strongest
        return 1.0 / (1.0 + math.exp(-min(max(z, -30.0), 30.0)))


def _discounted(n: np.ndarray) -> np.ndarray:
    """Counts of 1, 2 and more lose 1, 1.5 and 2."""
    return n - np.minimum(n, 1) - 0.5 * (n > 1) - 0.5 * (n > 2)


def word_models(words: pa.Table, pairs: pa.Table) -> WordModels | None:
    """The two models from counts per class; None if a class has no word that follows two others.

    ``words`` has ``word``, ``toxic`` and ``ordinary`` (different words before it),
    ``toxic_next`` and ``ordinary_next`` (the counts of all pairs it begins) and ``size``, how many
    words the row stands for; the words not kept share a row without a word. ``pairs`` has
    ``before``, ``word``, ``toxic`` and ``ordinary`` for pairs counted twice or more.
    """
    def rows(table: pa.Table, *names: str) -> np.ndarray:
        return np.array([table[n].to_numpy() for n in names], dtype=float).reshape(len(names), -1)

    others = words.filter(pc.is_null(words["word"]))
    words = words.filter(pc.is_valid(words["word"]))
    count = rows(words, "toxic", "ordinary")
    kept = _discounted(count)
    if kept.sum(axis=1).min() <= 0:
        return None
    rest, rest_size = rows(others, "toxic", "ordinary").sum(), rows(others, "size").sum() + 1
    total, size = count.sum() + rest, len(words) + 1
    backoff = 1.0 - kept.sum() / total
    shared = np.append(rest / rest_size, count.sum(axis=0)) + 0.5
    single = np.tile(backoff * shared / (total + 0.5 * (len(words) + rest_size)), (2, 1))
    single[:, 1:] += (1.0 - backoff) * kept / kept.sum(axis=1, keepdims=True)

    known = words["word"].combine_chunks()
    before, after = (pc.index_in(pairs[c], value_set=known).to_numpy().astype(np.int64) + 1
                     for c in ("before", "word"))
    keys = before * size + after
    order = np.argsort(keys)
    before, keys = before[order], keys[order]
    found = rows(pairs, "toxic", "ordinary")[:, order]
    follows = np.ones((3, size))
    follows[:2, 1:] = rows(words, "toxic_next", "ordinary_next")
    follows[2, 1:] = follows[:2, 1:].sum(axis=0)
    share = _discounted(np.vstack([found, found.sum(axis=0)])) / np.maximum(follows[:, before], 1)
    left = 1.0 - np.array([np.bincount(before, weights=s, minlength=size) for s in share])
    # A last key that no pair reaches keeps every search inside the arrays.
    return WordModels(dict(zip(known.to_pylist(), range(1, size), strict=True)), single, left,
                      np.append(keys, np.iinfo(np.int64).max), np.column_stack([share, np.zeros(3)]))


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression (intercept first), by Newton steps.

    Both classes carry the same total weight, whatever their sizes.
    """
    a = np.column_stack([np.ones(len(x)), x])
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    w = np.zeros(a.shape[1])
    penalty = np.diag([1e-6] + [ridge] * x.shape[1])
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(a @ w, -30, 30)))
        grad = a.T @ (weight * (p - y)) + penalty @ w
        step = np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + penalty, grad)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(doc_id, toxic, text) of at most ``rows`` labelled documents, picked by a hash of the id."""
    picked = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .where(F.col("text").isNotNull()).dropDuplicates(["doc_id"]))


def _word_counts(texts: DataFrame) -> tuple[pa.Table, pa.Table]:
    """Counts of words and of repeated pairs per class, from ``toxic`` and ``text``."""
    letters = F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")
    path = fresh_dir(texts.sparkSession, "word-pairs")
    (texts.select("toxic", letters.alias("w"))
     .select("toxic", F.explode(F.arrays_zip(
         F.concat(F.array(F.lit(""), F.lit("")), F.col("w")).alias("first"),
         F.concat(F.array(F.lit("")), F.col("w")).alias("before"),
         F.col("w").alias("word"))).alias("three"))
     .where("three.word is not null")
     .select("toxic", F.xxhash64("three.first").alias("first"), "three.before", "three.word")
     .distinct()
     .groupBy("before", "word")
     .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
     .write.parquet(path))
    pairs = texts.sparkSession.read.parquet(path)
    repeated, none = F.col("toxic") + F.col("ordinary") > 1, F.lit(0)
    after = pairs.select("word", (F.col("toxic") > 0).cast("int").alias("toxic"),
                         (F.col("ordinary") > 0).cast("int").alias("ordinary"),
                         none.alias("toxic_next"), none.alias("ordinary_next"),
                         repeated.alias("paired"))
    ahead = pairs.select("before", none, none, "toxic", "ordinary", repeated)
    totals = [F.sum(c).alias(c) for c in ("toxic", "ordinary", "toxic_next", "ordinary_next")]
    words = after.union(ahead).groupBy("word").agg(*totals, F.max("paired").alias("paired"))
    # Words that no discount leaves anything of behave alike and come as one row.
    told = F.col("paired") | (F.greatest("toxic", "ordinary") > 1)
    words = (words.withColumn("word", F.when(told, F.col("word"))).groupBy("word")
             .agg(*totals, F.count("*").alias("size")))
    return words.toArrow(), pairs.where(repeated).toArrow()


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> ToxicityModel:
    """Fit the two word models and the score curve on labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (1 or 0).
    ``rows`` bounds the labelled sample, and so the broadcast ids and the model's size. One fifth
    of the sample fits the curve; the word models see the other four.
    """
    sample = (_sample(docs, labels, rows)
              .withColumn("fold", F.pmod(F.xxhash64(F.col("doc_id"), F.lit("fold")), F.lit(5)))
              .checkpoint())
    model = ToxicityModel(word_models(*_word_counts(sample.where("fold > 0"))))
    if model.models is None:
        return model

    @F.pandas_udf("array<double>")
    def averages(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(model.averages(t)))

    seen = sample.select("toxic", (F.col("fold") == 0).alias("held"),
                         averages("text").alias("x")).toPandas()
    held = seen[seen["held"]]
    if held["toxic"].nunique() < 2:
        held = seen
    y = held["toxic"].to_numpy(dtype=float)
    intercept, *slopes = fit_curve(np.array(held["x"].tolist()), y)
    model.intercept, model.slopes = float(intercept), tuple(map(float, slopes))
    return model


def toxicity_score(model: ToxicityModel, spark):
    """A column function ``text -> score`` that uses the fitted model on the executors."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out third: rows whose id, hashed as text, does not leave 1 mod 3."""
    return labels.where(~held_out(F.col("doc_id"), 3))


def held_out(doc_id, parts: int):
    """Whether crc32 of the id's text leaves remainder 1; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == 1


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``."""
    spark = docs.sparkSession
    score = toxicity_score(fit_toxicity(docs, training_labels(labels)), spark)
    return (docs.select("doc_id", held_out(F.col("doc_id"), 3).alias("held_out"),
                        score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose score is below ``threshold``."""
    score = toxicity_score(fit_toxicity(docs, training_labels(labels)), docs.sparkSession)
    return docs.where(score("text") < threshold)
