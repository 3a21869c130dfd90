"""Author activity: per-author summaries, activity sessions and distinct authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from postlens.functions.geo import has_point
from postlens.functions.sentiment import label_score
from postlens.functions.time import utc_day


def author_post_counts(posts: DataFrame) -> DataFrame:
    """(username, n, n_geo, first_event, last_event) per non-null username."""
    return (posts.where(F.col("username").isNotNull())
            .groupBy("username")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(has_point(F.col("location"))).alias("n_geo"),
                 F.min("timestamp").alias("first_event"),
                 F.max("timestamp").alias("last_event")))


def author_sentiment_gauge(posts: DataFrame) -> DataFrame:
    """(username, n, avg_score): each author's posts and mean sentiment score.

    Scores are positive 1, neutral 0 and negative -1, as on the overall
    gauge. Count and sum combine before the shuffle, so a prolific author
    costs one partial row per task.
    """
    return (posts.where(F.col("username").isNotNull())
            .groupBy("username")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(label_score(F.col("sentiment")).cast("double")).alias("avg_score")))


def approx_distinct_authors(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(bucket, est_authors): HyperLogLog++ estimate of distinct usernames per UTC day.

    The sketch has a fixed size per day whatever the number of authors, and
    sketches merge before the shuffle. ``rsd`` is the relative standard
    deviation; 0.01 keeps estimates well within five per cent.
    """
    return (posts.where(F.col("username").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy(utc_day(F.col("timestamp")).alias("bucket"))
            .agg(F.approx_count_distinct("username", rsd).cast("double").alias("est_authors")))


def user_sessions(posts: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """(username, session_start, session_end, n): sessions split by gaps of ``gap_seconds``.

    Two consecutive posts of a user less than the gap apart share a session;
    ``session_end`` is the last post plus the gap.

    Posts in one time slice as long as the gap are always less than the gap
    apart. They are first summed up per user and slice, before the shuffle, so
    that only these summaries are ordered, however much an author posts.
    """
    gap = gap_seconds * 1_000_000
    t = F.unix_micros("timestamp")
    slices = (posts.where(F.col("username").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy("username", F.floor(t / F.lit(gap)).alias("slice"))
              .agg(F.min(t).alias("first"), F.max(t).alias("last"), F.count(F.lit(1)).alias("n")))
    by_user = Window.partitionBy("username").orderBy("slice")
    before = F.lag("last").over(by_user)
    starts = slices.withColumn("starts", (before.isNull() | (F.col("first") - before >= gap))
                               .cast("int"))
    return (starts.withColumn("session", F.sum("starts").over(by_user))
            .groupBy("username", "session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
            .select("username", F.timestamp_micros("first").alias("session_start"),
                    F.timestamp_micros(F.col("last") + gap).alias("session_end"), "n"))
