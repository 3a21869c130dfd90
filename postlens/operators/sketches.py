"""Frequency estimates in fixed memory: the most common hashtags from mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.hashtags import tag_rows


def heavy_hitters(items: DataFrame, column: str = "tag", k: int = 20,
                  tracked: int = 10_000) -> DataFrame:
    """(value, est_n): the ``k`` most frequent values of a column, with estimated counts.

    Sketches of at most ``tracked`` values are built per task and merged. With no more different
    values than that the counts are exact; beyond it the error is at most about 3.5 / ``tracked``
    of all rows.
    """
    top = items.agg(F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(tracked)})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias(column), F.col("t.count").alias("est_n")))


def approx_top_tags(posts: DataFrame, k: int = 20) -> DataFrame:
    """(tag, est_n): the ``k`` tags carried by most posts, by estimate."""
    return heavy_hitters(tag_rows(posts), "tag", k).orderBy(F.desc("est_n"), "tag")
