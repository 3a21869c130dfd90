"""Enrichment: one enriched post per message, and the storable subset.

Enrichment is a single narrow projection over the decoded message: no
shuffle, no state and no Python, so it pipelines inside one stage on tables
and streams alike.
"""

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.geo import geo_point
from postlens.functions.hashtags import extract_hashtags
from postlens.functions.sentiment import Lexicon, classify
from postlens.functions.text import clean_text
from postlens.functions.time import parse_event_time
from postlens.operators.decode import decode_frame


def clock_column(clock=None) -> Column:
    """Processing time: the query's (or micro-batch's) start, or a fixed clock.

    ``clock`` may be a ``datetime`` (naive means UTC) or a timestamp Column.
    """
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, Column):
        return clock
    if isinstance(clock, _dt.datetime):
        if clock.tzinfo is None:
            clock = clock.replace(tzinfo=_dt.timezone.utc)
        micros = int(clock.timestamp() * 1_000_000)
        return F.timestamp_micros(F.lit(micros))
    raise TypeError("clock must be None, a datetime or a Column")


def enrich_decoded(decoded: DataFrame, lexicon: Lexicon, keep=("partition", "offset"),
                   clock=None, label: Column = None, once=()) -> DataFrame:
    """Enriched columns from a frame with the decoded post view's fields.

    Columns named in ``once`` (``text``, ``timestamp``) are computed in a step of their own. Name
    those that later filters read: the optimiser moves filters below a projection together with the
    expressions they need, which would clean a text or parse a time again for every mention.
    """
    derived = {"text": clean_text(F.col("text")), "timestamp": parse_event_time(F.col("created_at"))}
    if once:
        step = F.array(F.struct(*[derived[c].alias(f"_{c}") for c in once]))
        decoded = decoded.select("*", F.inline(step))
        derived |= {c: F.col(f"_{c}") for c in once}
    cleaned = derived["text"]
    sentiment = classify(cleaned, lexicon) if label is None else label
    return decoded.select(
        *[F.col(c) for c in keep],
        F.col("id_str").alias("id"),
        cleaned.alias("text"),
        derived["timestamp"].alias("timestamp"),
        geo_point(F.col("coordinates.coordinates")).alias("location"),
        extract_hashtags(F.col("entities.hashtags")).alias("hashtags"),
        F.col("user.screen_name").alias("username"),
        F.col("user.location").alias("user_location"),
        clock_column(clock).alias("processed_at"),
        sentiment.alias("sentiment"),
    )


def enrich_posts(messages: DataFrame, lexicon: Lexicon, keep=("partition", "offset"),
                 clock=None, value_col: str = "value") -> DataFrame:
    """Map every message to one enriched post.

    Columns: ``keep``, then id, text (links removed, white space squeezed),
    timestamp (UTC event time), location, hashtags, username, user_location,
    processed_at and sentiment. Undecodable messages keep their row with null
    fields and a neutral label.
    """
    return enrich_decoded(decode_frame(messages, keep, value_col), lexicon, keep, clock)


def storable(posts: DataFrame) -> DataFrame:
    """Posts that have both an id and a text (an empty text counts as present)."""
    return posts.where(F.col("id").isNotNull() & F.col("text").isNotNull())


def storable_posts(messages: DataFrame, lexicon: Lexicon, keep=("partition", "offset"),
                   clock=None, value_col: str = "value", once=()) -> DataFrame:
    """``storable(enrich_posts(...))``, with the test on the decoded fields.

    Cleaning keeps a text's nullness, so testing the raw id and text is the
    same rule; it spares the optimiser from re-running the cleaning
    expressions inside the filter it pushes below the projection.
    """
    decoded = decode_frame(messages, keep, value_col)
    decoded = decoded.where(F.col("id_str").isNotNull() & F.col("text").isNotNull())
    return enrich_decoded(decoded, lexicon, keep, clock, once=once)
