"""Counts and sentiment gauges over event-time buckets.

Every aggregate here is algebraic (count, sum), so Spark combines partially
before the shuffle and a hot bucket costs one partial row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.sentiment import label_score
from postlens.functions.time import utc_bucket

GRAINS = {"hour": 3600, "day": 86400}


def _bucketed(posts: DataFrame, grain: str, column: str = "timestamp") -> DataFrame:
    seconds = GRAINS[grain]
    return (posts.where(F.col(column).isNotNull())
            .withColumn("bucket", utc_bucket(F.col(column), seconds)))


def trend(posts: DataFrame, grain: str = "hour") -> DataFrame:
    """Posts per UTC hour or day of event time: (bucket, n)."""
    return (_bucketed(posts, grain).groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n")))


def sentiment_trend(posts: DataFrame, grain: str = "day") -> DataFrame:
    """Posts per event-time bucket and label: (bucket, sentiment, n)."""
    return (_bucketed(posts, grain).groupBy("bucket", "sentiment")
            .agg(F.count(F.lit(1)).alias("n")))


def sentiment_gauge(posts: DataFrame) -> DataFrame:
    """One row: n posts and the mean score (positive 1, neutral 0, negative -1)."""
    return posts.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(label_score(F.col("sentiment")).cast("double")).alias("avg_score"))


def sentiment_gauge_by(posts: DataFrame, grain: str = "day") -> DataFrame:
    """The gauge per event-time bucket: (bucket, n, avg_score)."""
    return (_bucketed(posts, grain).groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(label_score(F.col("sentiment")).cast("double")).alias("avg_score")))
