"""Sentiment models: an MLlib text classifier, and scoring with a caller's model.

The trained classifier is an MLlib ``Pipeline``: tokens as in search, word
bigrams (so "not good" differs from "good"), hashed term frequencies, IDF and
complement naive Bayes. Fitting is two aggregation passes over the labelled
rows (document frequencies, then per-label term weights), with no iterative
optimisation, so its cost grows linearly with the data. Complement naive
Bayes weighs each label against the other labels' term counts, which keeps
the neutral label from being swamped by the polar ones. The saved
``PipelineModel`` scores a stream as it scores a table.

A caller's own Python model runs in an iterator pandas UDF: the model is
built once per task, texts arrive in Arrow batches, and each row is guarded
so that a failing row becomes ``neutral`` instead of failing the task.
"""

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, NGram, RegexTokenizer,
                                SQLTransformer, StringIndexer)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from postlens.functions.sentiment import LABELS
from postlens.functions.text import TOKEN_PATTERN

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def latest_labels(labelled: DataFrame) -> DataFrame:
    """(post_id, text, label, labeled_at): per post the latest non-null label.

    Among labels given at the same time the smallest wins. One ``min_by``
    aggregate per post, combined before the shuffle.
    """
    key = F.struct((-F.unix_micros("labeled_at")).alias("newest_first"), F.col("label"))
    return (labelled.where(F.col("label").isNotNull())
            .groupBy("post_id")
            .agg(F.min_by(F.struct("text", "label", "labeled_at"), key).alias("r"))
            .select("post_id", "r.text", "r.label", "r.labeled_at"))


def sentiment_pipeline(num_features: int = 1 << 18, smoothing: float = 0.2) -> Pipeline:
    """An unfitted text -> label pipeline; input column ``text``, output ``predicted``."""
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, coalesce(text, '') AS model_text FROM __THIS__"),
        RegexTokenizer(inputCol="model_text", outputCol="words", pattern=TOKEN_PATTERN,
                       gaps=False, toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep"),
        NaiveBayes(featuresCol="features", labelCol="label_index", modelType="complement",
                   smoothing=smoothing, predictionCol="prediction"),
    ])


def train(rows: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on (text, label) rows; the result scores rows without labels."""
    fitted = sentiment_pipeline(**params).fit(rows)
    indexer, classifier = fitted.stages[-2], fitted.stages[-1]
    features = fitted.stages[:-2]
    return PipelineModel(stages=features + [classifier, IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels)])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with a ``predicted`` label, one of the trained labels."""
    return model.transform(rows)


def evaluate(scored: DataFrame) -> DataFrame:
    """(label, support, precision, recall) over rows with ``label`` and ``predicted``."""
    spark = scored.sparkSession
    base = spark.createDataFrame([(lab,) for lab in LABELS], "label string")
    support = scored.groupBy("label").agg(F.count(F.lit(1)).alias("support"))
    called = scored.groupBy(F.col("predicted").alias("label")).agg(F.count(F.lit(1)).alias("called"))
    right = (scored.where(F.col("label") == F.col("predicted")).groupBy("label")
             .agg(F.count(F.lit(1)).alias("tp")))
    joined = (base.join(support, "label", "left").join(called, "label", "left")
              .join(right, "label", "left").fillna(0, ["support", "called", "tp"]))
    return joined.select(
        "label", F.col("support").cast("long").alias("support"),
        F.when(F.col("called") > 0, F.col("tp") / F.col("called")).otherwise(F.lit(0.0)).alias("precision"),
        F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0)).alias("recall"))


def _first_label(out) -> str:
    if isinstance(out, str):
        out = [out]
    if out is None or len(out) == 0:
        return "neutral"
    first = out[0]
    return first if first in ("positive", "negative") else "neutral"


def score_with_model(posts: DataFrame, model_factory, text_col: str = "text",
                     out_col: str = "sentiment") -> DataFrame:
    """Label posts with a caller's model; a row whose scoring fails becomes ``neutral``.

    ``model_factory()`` is called once per task and returns a callable from a
    text to the model's labels (a list, first label counts) or one label.
    """
    @pandas_udf("string")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = None
        for texts in batches:
            if model is None:
                model = model_factory()
            out = []
            for text in texts:
                try:
                    out.append(_first_label(model(text)))
                except Exception:
                    out.append("neutral")
            yield pd.Series(out)

    return posts.withColumn(out_col, label(F.col(text_col)))



def score_with_pipeline(posts: DataFrame, model: PipelineModel, text_col: str = "text",
                        out_col: str = "sentiment") -> DataFrame:
    """Label posts with a fitted MLlib pipeline whose output column is ``predicted``.

    Rows the model cannot score (no text) and predictions outside the three
    labels become ``neutral``; the input columns are kept unchanged.
    """
    keep = posts.columns
    scored = model.transform(posts.withColumnRenamed(text_col, "text") if text_col != "text" else posts)
    label = F.when(F.col(text_col).isNotNull() & F.col("predicted").isin(*LABELS),
                   F.col("predicted")).otherwise(F.lit("neutral"))
    return scored.select(*[c for c in keep if c != out_col], label.alias(out_col))
