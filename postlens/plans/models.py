"""Model jobs: train and evaluate the text classifier, cluster map points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.time import utc_instant
from postlens.operators import model
from postlens.settings import fresh_dir
from postlens.sources.tables import read_table

MODEL_COLUMNS = ("post_id", "text", "label")


def sentiment_model_train(spark: SparkSession, root: str, model_path: str = None) -> DataFrame:
    """Train on every post's latest label, save the model, and label the training posts."""
    rows = model.latest_labels(read_table(spark, root, "labeled_posts")).select(*MODEL_COLUMNS)
    rows = rows.persist()
    try:
        fitted = model.train(rows)
    finally:
        rows.unpersist()
    fitted.write().overwrite().save(model_path or fresh_dir(spark, "sentiment-model"))
    return model.predict(fitted, rows).select("post_id", "label", "predicted")


def sentiment_model_eval(spark: SparkSession, root: str,
                         split_at="2026-05-30T00:00:00") -> DataFrame:
    """Train on labels before ``split_at``, report per-label precision and recall after it."""
    rows = model.latest_labels(read_table(spark, root, "labeled_posts"))
    cut = utc_instant(split_at)
    train_rows = rows.where(F.col("labeled_at") < cut).select(*MODEL_COLUMNS).persist()
    try:
        fitted = model.train(train_rows)
    finally:
        train_rows.unpersist()
    scored = model.predict(fitted, rows.where(F.col("labeled_at") >= cut).select(*MODEL_COLUMNS))
    return model.evaluate(scored)


def map_point_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Geolocated posts grouped into ``k`` spatial clusters: one summary row per cluster."""
    from postlens.operators.search import map_points
    from postlens.operators.spatial import cluster_points, cluster_summary
    from postlens.plans.posts import posts

    points = map_points(posts(spark, root)).select("partition", "offset", "id", "longitude", "latitude")
    return cluster_summary(cluster_points(points, k=k))


def sentiment_custom_model(spark: SparkSession, root: str, model_path: str = None) -> DataFrame:
    """Score the topic's posts with a supplied MLlib model instead of the lexicon.

    With no ``model_path`` the model is first trained on the hand-labelled
    posts, as :func:`sentiment_model_train` does.
    """
    from pyspark.ml import PipelineModel

    from postlens.operators.decode import decode_frame
    from postlens.functions.text import clean_text
    from postlens.sources.tables import read_topic

    if model_path is None:
        model_path = fresh_dir(spark, "sentiment-model")
        rows = model.latest_labels(read_table(spark, root, "labeled_posts")).select(*MODEL_COLUMNS)
        model.train(rows).write().overwrite().save(model_path)
    fitted = PipelineModel.load(model_path)
    posts = decode_frame(read_topic(spark, root)).select(
        "partition", "offset", F.col("id_str").alias("id"), clean_text(F.col("text")).alias("text"))
    return model.score_with_pipeline(posts, fitted)
