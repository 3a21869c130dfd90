"""Delivery quality of the message topic: replays, lag and late arrivals.

Arrival is the broker timestamp; event time is the post's own parsed time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.time import parse_event_time, utc_day
from postlens.operators.decode import decode_frame


def arrivals(messages: DataFrame) -> DataFrame:
    """(partition, offset, arrival, event_time) of every message, replays included."""
    decoded = decode_frame(messages, keep=("partition", "offset", "timestamp"))
    return decoded.select(
        "partition", "offset", F.col("timestamp").alias("arrival"),
        parse_event_time(F.col("created_at")).alias("event_time"))


def _lag_seconds() -> F.Column:
    return (F.unix_micros("arrival") - F.unix_micros("event_time")) / F.lit(1_000_000.0)


def ingest_lag_percentiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(bucket, n, p50, p90, p99) of arrival lag in seconds per UTC event day.

    Quantiles come from ``percentile_approx``: a mergeable summary of fixed
    size per day with rank error about ``1 / accuracy``.
    """
    timed = arrivals(messages).where(F.col("event_time").isNotNull())
    lag = _lag_seconds()
    return (timed.groupBy(utc_day(F.col("event_time")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("bucket", "n",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def late_row_report(messages: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """(bucket, n, n_late): messages per UTC event day and those arriving late."""
    timed = arrivals(messages).where(F.col("event_time").isNotNull())
    late = _lag_seconds() > F.lit(late_seconds)
    return (timed.groupBy(utc_day(F.col("event_time")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late")))


def duplicate_post_report(posts: DataFrame, arrival_col: str = "arrival") -> DataFrame:
    """(id, copies, first_arrival, last_arrival) for ids delivered two or more times."""
    return (posts.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(arrival_col).alias("first_arrival"),
                 F.max(arrival_col).alias("last_arrival"))
            .where(F.col("copies") >= 2))
