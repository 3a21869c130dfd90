"""Hashtag analytics: rankings, daily counts, co-occurrence and tag clusters.

Tags are case-folded and counted once per post (:func:`post_tags`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from postlens.functions.hashtags import post_tags
from postlens.functions.sentiment import label_score
from postlens.functions.time import utc_day


def tag_rows(posts: DataFrame, *cols) -> DataFrame:
    """One row per (post, tag) with the requested post columns."""
    return posts.select(*cols, F.explode(post_tags(F.col("hashtags"))).alias("tag"))


def tag_counts(posts: DataFrame) -> DataFrame:
    """(tag, n): posts carrying each tag. Partial aggregation absorbs hot tags."""
    return tag_rows(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def top_hashtags(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used tags: (rank, tag, n), n descending then tag ascending.

    The ranking runs on the per-tag counts, which are one row per distinct
    tag; ``orderBy().limit()`` plans a per-partition top-k followed by a
    merge of ``k`` rows per partition, so no task sees every tag.
    """
    top = tag_counts(posts).orderBy(F.col("n").desc(), F.col("tag").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("tag").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "tag", "n")


def hashtag_daily_counts(posts: DataFrame) -> DataFrame:
    """(bucket, tag, n): posts per UTC event day carrying each tag."""
    rows = tag_rows(posts.where(F.col("timestamp").isNotNull()),
                    utc_day(F.col("timestamp")).alias("bucket"))
    return rows.groupBy("bucket", "tag").agg(F.count(F.lit(1)).alias("n"))


def hashtag_sentiment_daily(posts: DataFrame) -> DataFrame:
    """(bucket, tag, sentiment, n): posts per UTC event day, tag and sentiment label.

    Shows which tags carry the good and the bad news each day. A hot tag or
    day is absorbed by partial counting before the shuffle.
    """
    rows = tag_rows(posts.where(F.col("timestamp").isNotNull()),
                    utc_day(F.col("timestamp")).alias("bucket"), "sentiment")
    return (rows.groupBy("bucket", "tag", "sentiment").agg(F.count(F.lit(1)).alias("n"))
            .select("bucket", "tag", "sentiment", "n"))


def hashtag_sentiment_gauge(posts: DataFrame) -> DataFrame:
    """(tag, n, avg_score): posts carrying each tag and their mean sentiment score.

    Scores are positive 1, neutral 0 and negative -1, as on the overall
    gauge; count and sum combine before the shuffle, so the most common tag
    costs one partial row per task.
    """
    rows = tag_rows(posts, "sentiment")
    return (rows.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(label_score(F.col("sentiment")).cast("double")).alias("avg_score")))


def tag_pairs(posts: DataFrame) -> DataFrame:
    """One row per post and unordered pair of its distinct tags, tag_a < tag_b."""
    tags = F.col("tags")
    n = F.size(tags)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(
            F.sequence(i + 1, n - 1),
            lambda j: F.struct(F.get(tags, i).alias("tag_a"), F.get(tags, j).alias("tag_b")))))
    return (posts.select(F.array_sort(post_tags(F.col("hashtags"))).alias("tags")).where(F.size("tags") >= 2)
            .select(F.inline(pairs)))


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """(tag_a, tag_b, n): posts carrying both tags of each pair."""
    return tag_pairs(posts).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n"))


def hashtag_bursts(posts: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """(bucket, rank, tag, n, n_before, rise): per hour, the tags that rise most above their average.

    ``n`` is the hour's posts with the tag, ``n_before`` those of the ``hours`` before it, and
    ``rise`` what ``n`` exceeds their hourly average by. Equal rises go by larger ``n``, then by tag.
    Posts are counted per hour and tag first, so the windows see one row for each of these, however
    common a tag is. Rises are compared as whole numbers.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    counts = (tag_rows(posts.where(F.col("timestamp").isNotNull()), hour.alias("hour"))
              .groupBy("hour", "tag").agg(F.count(F.lit(1)).alias("n")))
    before = Window.partitionBy("tag").orderBy("hour").rangeBetween(-hours, -1)
    rising = (counts.withColumn("n_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumn("excess", F.col("n") * hours - F.col("n_before")).where("excess > 0"))
    best = Window.partitionBy("hour").orderBy(F.desc("excess"), F.desc("n"), "tag")
    return (rising.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("bucket"), "rank", "tag", "n",
                    "n_before", (F.col("n") - F.col("n_before") / F.lit(float(hours))).alias("rise")))
