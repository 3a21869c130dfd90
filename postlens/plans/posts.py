"""Jobs over a folder of tables: the topic's posts and what the web app asks of them.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
tables (``topic_messages``, ``sentiment_lexicon`` ...), and returns a
DataFrame. Search parameters default to the app's stock views and can be
overridden.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.geo import geo_point as _geo_point
from postlens.functions.geo import grid_cell, has_point
from postlens.functions.hashtags import coerce_hashtags as _coerce
from postlens.functions.hashtags import extract_hashtags as _extract
from postlens.functions.sentiment import Lexicon, classify, label_score
from postlens.functions.text import clean_text
from postlens.functions.text import squeeze_whitespace as _squeeze
from postlens.functions.text import strip_urls as _strip
from postlens.functions.time import parse_event_time as _parse_time
from postlens.functions.time import render_timestamp as _render
from postlens.operators import authors, decode, delivery, enrich, hashtags, search, trends
from postlens.operators.documents import shape_documents
from postlens.sources.tables import read_table, read_topic

KEY = ("partition", "offset")


def lexicon(spark: SparkSession, root: str) -> Lexicon:
    return Lexicon.from_table(read_table(spark, root, "sentiment_lexicon"))


def enriched(spark: SparkSession, root: str, keep=KEY, clock=None) -> DataFrame:
    """Every message of the topic as an enriched post."""
    return enrich.enrich_posts(read_topic(spark, root), lexicon(spark, root), keep, clock)


def posts(spark: SparkSession, root: str, keep=KEY, once=(), clock=None) -> DataFrame:
    """Storable posts: enriched messages with an id and a text; replays kept."""
    return enrich.storable_posts(read_topic(spark, root), lexicon(spark, root), keep, clock, once=once)


# Enrichment and its parts ---------------------------------------------------

def enrich_posts(spark: SparkSession, root: str) -> DataFrame:
    return enriched(spark, root)


def message_decode(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_messages(read_topic(spark, root))


def author_fields(spark: SparkSession, root: str) -> DataFrame:
    return decode.author_fields(read_topic(spark, root))


def _decoded(spark, root):
    return decode.decode_frame(read_topic(spark, root))


def geo_point(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root).select(
        *KEY, _geo_point(F.col("coordinates.coordinates")).alias("location"))


def strip_urls(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root).select(*KEY, _strip(F.col("text")).alias("text"))


def squeeze_whitespace(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root).select(*KEY, _squeeze(F.col("text")).alias("text"))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root).select(
        *KEY, "created_at", _parse_time(F.col("created_at")).alias("timestamp"))


def extract_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root).select(
        *KEY, _extract(F.col("entities.hashtags")).alias("hashtags"))


def coerce_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root).select(
        *KEY, _coerce(_extract(F.col("entities.hashtags"))).alias("hashtags"))


def render_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root).select(
        *KEY, _render(_parse_time(F.col("created_at"))).alias("timestamp_text"))


def stamp_processed_at(spark: SparkSession, root: str, clock=None) -> DataFrame:
    """Each message's processing time: the job's start, or a fixed ``clock``."""
    return enriched(spark, root, clock=clock).select(*KEY, "processed_at")


def sentiment_classify(spark: SparkSession, root: str) -> DataFrame:
    lex = lexicon(spark, root)
    return _decoded(spark, root).select(
        *KEY, classify(clean_text(F.col("text")), lex).alias("sentiment"))


def storable_filter(spark: SparkSession, root: str) -> DataFrame:
    return posts(spark, root).select(*KEY, "id", "text", "timestamp", "username", "sentiment")


def stamp_stored_at(spark: SparkSession, root: str, clock=None) -> DataFrame:
    """Each document's write time: the job's start, or a fixed ``clock``."""
    return document_shape(spark, root, clock).select(*KEY, "created_at")


def document_shape(spark: SparkSession, root: str, clock=None) -> DataFrame:
    return shape_documents(posts(spark, root), keep=KEY, clock=clock)


# Retrieval ---------------------------------------------------------------------

def keyword_search(spark: SparkSession, root: str, keywords=("Flood", "road"),
                   mode: str = "any") -> DataFrame:
    return (search.keyword_search(posts(spark, root, once=("text",)), list(keywords), mode)
            .select(*KEY, "id", "text", "timestamp", "sentiment"))


def map_points(spark: SparkSession, root: str, west=-97.9, south=30.1, east=-97.6,
               north=30.4) -> DataFrame:
    return (search.map_points(posts(spark, root, once=("text",)), west, south, east, north)
            .select(*KEY, "id", "text", "timestamp", "sentiment", "longitude", "latitude"))


def time_range(spark: SparkSession, root: str, start="2026-05-08T00:00:00",
               end="2026-05-10T00:00:00") -> DataFrame:
    return (search.time_range(posts(spark, root, once=("timestamp",)), start, end)
            .select(*KEY, "id", "timestamp", "sentiment"))


# Trends and gauges ---------------------------------------------------------------

def trend_hourly(spark: SparkSession, root: str) -> DataFrame:
    return trends.trend(posts(spark, root), "hour")


def trend_daily(spark: SparkSession, root: str) -> DataFrame:
    return trends.trend(posts(spark, root), "day")


def sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.sentiment_trend(posts(spark, root), "day")


def sentiment_gauge(spark: SparkSession, root: str) -> DataFrame:
    return trends.sentiment_gauge(posts(spark, root))


def sentiment_gauge_daily(spark: SparkSession, root: str) -> DataFrame:
    return trends.sentiment_gauge_by(posts(spark, root), "day")


def keyword_sentiment_daily(spark: SparkSession, root: str, keyword: str = "flood") -> DataFrame:
    """How sentiment moves day by day in posts that mention a keyword."""
    return trends.sentiment_trend(search.keyword_search(
        posts(spark, root, once=("text", "timestamp")), [keyword]), "day")


def keyword_trend_hourly(spark: SparkSession, root: str, keyword: str = "shelter") -> DataFrame:
    return trends.trend(search.keyword_search(
        posts(spark, root, once=("text", "timestamp")), [keyword]), "hour")


# Hashtags --------------------------------------------------------------------------

def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.top_hashtags(posts(spark, root), 20)


def hashtag_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_daily_counts(posts(spark, root))


def hashtag_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_sentiment_daily(posts(spark, root))


def hashtag_sentiment_gauge(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_sentiment_gauge(posts(spark, root))


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_cooccurrence(posts(spark, root))


def hashtag_bursts(spark: SparkSession, root: str) -> DataFrame:
    """What is trending: per hour, the ten hashtags that rise most above the day before."""
    return hashtags.hashtag_bursts(posts(spark, root))


def hashtag_clusters(spark: SparkSession, root: str) -> DataFrame:
    from postlens.operators.graph import hashtag_clusters as clusters
    return clusters(posts(spark, root))


def approx_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    from postlens.operators.sketches import approx_top_tags
    return approx_top_tags(posts(spark, root), k=20)


# Authors and map -------------------------------------------------------------------

def author_post_counts(spark: SparkSession, root: str) -> DataFrame:
    return authors.author_post_counts(posts(spark, root))


def author_sentiment_gauge(spark: SparkSession, root: str) -> DataFrame:
    return authors.author_sentiment_gauge(posts(spark, root))


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    return authors.approx_distinct_authors(posts(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return authors.user_sessions(posts(spark, root))


def map_grid_counts(spark: SparkSession, root: str, cells_per_degree: int = 100) -> DataFrame:
    """Posts and mean sentiment per map grid cell (0.01 degree by default)."""
    located = posts(spark, root).where(has_point(F.col("location")))
    return (located.groupBy(
                grid_cell(F.col("location.longitude"), cells_per_degree).alias("cell_lon"),
                grid_cell(F.col("location.latitude"), cells_per_degree).alias("cell_lat"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(label_score(F.col("sentiment")).cast("double")).alias("avg_score")))


def viewport_points_batch(spark: SparkSession, root: str) -> DataFrame:
    viewports = read_table(spark, root, "map_viewports")
    return search.points_in_viewports(posts(spark, root), viewports).select(
        "viewport_id", *KEY, "id", "longitude", "latitude")


# Delivery ----------------------------------------------------------------------------

def duplicate_post_report(spark: SparkSession, root: str) -> DataFrame:
    topic = read_topic(spark, root)
    decoded = (decode.decode_frame(topic, keep=("timestamp",))
               .withColumnRenamed("timestamp", "arrival")
               .where(F.col("id_str").isNotNull() & F.col("text").isNotNull()))
    delivered = decoded.select("arrival", F.col("id_str").alias("id"))
    return delivery.duplicate_post_report(delivered)


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    return delivery.late_row_report(read_topic(spark, root))


def ingest_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return delivery.ingest_lag_percentiles(read_topic(spark, root))
