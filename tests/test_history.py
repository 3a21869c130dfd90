"""The merged post history and replaced stores against plain Python. All posts are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from postlens.operators.hashtags import hashtag_bursts
from postlens.sources.versions import current_version, read_current, replace_store
from tests.test_streaming import scratch

POST = ("text string, timestamp timestamp, location struct<longitude:double,latitude:double>, "
        "hashtags array<string>, username string, user_location string, sentiment string")
DOCUMENT = ("id string, text string, username string, timestamp string, hashtags array<string>, "
            "sentiment struct<label:string>, created_at string")


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 5, day, hour, minute)


def post(text, when=None):
    return (text, when, (1.5, None), ["Rain", None], "ann", None, "neutral")


def test_readers_see_the_old_store_until_the_new_one_is_whole(spark):
    folder = scratch(spark, "versions")
    assert current_version(spark, folder) is None
    with pytest.raises(ValueError):
        read_current(spark, folder)
    replace_store(spark.range(5), folder)
    reader = read_current(spark, folder)
    broken = F.when(F.col("id") == 4, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id"))
    with pytest.raises(Exception, match="made-up failure"):
        replace_store(spark.range(9).select(broken.alias("id")), folder)
    assert read_current(spark, folder).count() == 5
    replace_store(read_current(spark, folder).where("id > 1"), folder)
    assert read_current(spark, folder).count() == 3 and reader.count() == 5


def test_bursts_equal_a_plain_count(spark):
    rows = [(at(4 + h // 24, h % 24, 5), [t.upper() if h % 2 else t, t, "", None])
            for h in range(60) for t in "abcdefghijklmn" for _ in range((h * ord(t)) % 4)]
    rows += [(None, ["a"]), (at(4), None)]
    posts = spark.createDataFrame(rows, "timestamp timestamp, hashtags array<string>")
    counts = {}
    for when, tags in rows:
        for tag in {t.lower() for t in tags or [] if t} if when else ():
            key = when.replace(minute=0), tag
            counts[key] = counts.get(key, 0) + 1
    want = []
    for hour in sorted({h for h, _ in counts}):
        found = []
        for (h, tag), n in counts.items():
            if h == hour:
                before = sum(counts.get((hour - dt.timedelta(hours=k), tag), 0) for k in range(1, 25))
                if 24 * n > before:
                    found.append((before - 24 * n, -n, tag, before))
        want += [(hour, i, tag, -n, before, -n - before / 24)
                 for i, (_, n, tag, before) in enumerate(sorted(found)[:10], 1)]
    assert sorted(map(tuple, hashtag_bursts(posts).collect())) == want
