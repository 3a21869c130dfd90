"""Feeds that stop, fail and start again: nothing is lost or repeated. All posts are made up."""

import os
import signal
import subprocess
import sys
import threading
import time

import pytest
from pyspark.sql import functions as F

from postlens.operators.enrich import enrich_posts, storable_posts
from postlens.plans import posts, streams
from postlens.sources.tables import read_topic
from postlens.streaming import jobs
from tests.test_streaming import (LEXICON, day, scratch, small_topic, topic_stream,
                                  )


def documents(df):
    return sorted((tuple(map(str, r)) for r in df.drop("created_at", "batch_id").collect()))


def test_feed_to_documents_equals_shaped_posts(spark, sf0001):
    stored = streams.feed_to_documents(spark, sf0001)
    expected = posts.document_shape(spark, sf0001).drop("partition", "offset")
    assert stored.columns == expected.columns
    assert documents(stored) == documents(expected) and stored.count() > 0


def test_published_posts_read_back_as_they_were(spark, sf0001):
    got = streams.enriched_feed_publish(spark, sf0001)
    fields = ["id", "text", "timestamp", "location", "hashtags", "username", "user_location", "sentiment"]
    want = posts.posts(spark, sf0001).select(F.col("id").alias("key"), *fields)
    assert got.columns == want.columns and got.count() == want.count() > 0
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_rows_are_printed_by_the_tasks(spark, tmp_path):
    folder, seen = small_topic(spark), str(tmp_path)

    def write_line(line):
        with open(f"{seen}/{os.getpid()}", "a") as lines:
            lines.write(line + "\n")

    printer = jobs.ConsolePrinter(write_line)
    jobs.stream_enrich(topic_stream(spark, folder), LEXICON, scratch(spark, "console"),
                       trigger="available_now", printer=printer).awaitTermination()
    assert printer.printed == [(0, 25), (1, 25), (2, 25)]
    printed = spark.read.json(seen)
    want = enrich_posts(read_topic(spark, folder), LEXICON)
    assert printed.select("id", "text").exceptAll(want.select("id", "text")).count() == 0
    assert printed.count() == 75 and str(os.getpid()) not in os.listdir(seen)
