"""Scalar rules on small hand-made inputs, including the awkward cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.functions.geo import geo_point
from postlens.functions.hashtags import coerce_hashtags, post_tags
from postlens.functions.sentiment import Lexicon, classify, normalize_label
from postlens.functions.text import clean_text, squeeze_whitespace, strip_urls, tokens
from postlens.functions.time import parse_event_time, render_timestamp, utc_day, utc_hour


def one_col(spark, values, typ, fn):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


CLEANING = [
    ("see http://t.co/a  now", "see now"),
    ("www.http://x y", "www. y"),
    ("awww.so cute", "a cute"),
    ("(http://a.b), ok", "( ok"),
    ("http://a.b", ""),
    ("a\x0bb\tc\nd", "a b c d"),
    ("\x01 hi \x02", "hi"),
    ("HTTP://X.CO stays", "HTTP://X.CO stays"),
    ("http:// x", "http:// x"),
    ("a\xa0b", "a\xa0b"),
    ("a &amp; b", "a &amp; b"),
    ("zero​width  stays", "zero​width stays"),
    (None, None),
]


def test_clean_text_cases(spark):
    got = one_col(spark, [i for i, _ in CLEANING], "string", clean_text)
    assert got == [o for _, o in CLEANING]


def test_strip_urls_only_removes_links(spark):
    got = one_col(spark, ["a  https://x.y/z?q=1\tb", "www.a.b\nc", "x https://"], "string", strip_urls)
    assert got == ["a  \tb", "\nc", "x https://"]


def test_squeeze_is_idempotent_and_has_no_double_spaces(spark):
    values = ["  a \t\t b  ", "\r\n", "", "a\x0c\x0cb", "\x00x\x1f"]
    once = one_col(spark, values, "string", squeeze_whitespace)
    twice = one_col(spark, once, "string", squeeze_whitespace)
    assert once == twice == ["a b", "", "", "a b", "x"]
    assert all("  " not in v for v in once)


EVENT_TIMES = [
    ("Thu Sep 12 03:04:05 +0000 2013", dt.datetime(2013, 9, 12, 3, 4, 5)),
    ("Thu Sep 12 23:04:05 -0600 2013", dt.datetime(2013, 9, 13, 5, 4, 5)),
    ("Mon Sep 2 03:04:05 +0000 2013", dt.datetime(2013, 9, 2, 3, 4, 5)),
    ("thu sep 12 03:04:05 +0000 2013", dt.datetime(2013, 9, 12, 3, 4, 5)),
    ("Sun May 03 09:49:29 +0100 2026", dt.datetime(2026, 5, 3, 8, 49, 29)),
    ("Mon Sep 12 03:04:05 +0000 2013", None),
    ("Sat Feb 30 03:04:05 +0000 2013", None),
    ("2013-09-12", None),
    (None, None),
    ("Thu Sep 12 03:04:05 +0000 2013 junk", None),
    ("Thursday September 12 03:04:05 +0000 2013", None),
    ("Thu Sep 12 03:04:05 GMT 2013", None),
    ("Thu Sep 12 24:04:05 +0000 2013", None),
    ("Thu Sep  12 03:04:05 +0000 2013", None),
    ("not a date", None),
    ("", None),
    ("Thu Sep 12 03:04:60 +0000 2013", None),
    ("Thu Sep 12 03:60:05 +0000 2013", None),
    ("Thu Sep 12 03:04:05 -2359 2013", dt.datetime(2013, 9, 13, 3, 3, 5)),
    ("Thu Sep 12 03:04:05 +2400 2013", None),
    ("Thu Abc 12 03:04:05 +0000 2013", None),
    ("Abc Sep 12 03:04:05 +0000 2013", None),
    ("Mon Jan 1 00:00:00 +0000 0001", dt.datetime(1, 1, 1)),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_parse_event_time_cases(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(i,) for i, _ in EVENT_TIMES], "x string")
        got = [r[0] for r in df.select(F.unix_seconds(parse_event_time(F.col("x")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = [None if o is None else int(o.replace(tzinfo=dt.timezone.utc).timestamp())
            for _, o in EVENT_TIMES]
    assert got == want


def test_render_and_buckets_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1778288725,), (None,)], "s long").select(
            F.timestamp_seconds("s").alias("t"))
        row = df.select(render_timestamp(F.col("t")).alias("r"),
                        F.unix_seconds(utc_hour(F.col("t"))).alias("h"),
                        F.unix_seconds(utc_day(F.col("t"))).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row[0]["r"] == "2026-05-09 01:05:25.0"
    assert row[0]["h"] == 1778288400 and row[0]["d"] == 1778284800
    assert row[1]["r"] is None


def test_geo_point_cases(spark):
    got = one_col(spark, [None, [], [1.5], [1.5, 2.5, 9.0], [500.0, 500.0], [0.0, 0.0]],
                  "array<double>", geo_point)
    as_tuples = [None if g is None else (g.longitude, g.latitude) for g in got]
    assert as_tuples == [None, (None, None), (1.5, None), (1.5, 2.5), (500.0, 500.0), (0.0, 0.0)]


def test_coerce_hashtags_lists(spark):
    got = one_col(spark, [["A", " a", "A"], ["a", None], None, []], "array<string>", coerce_hashtags)
    assert got == [["A", " a", "A"], ["a"], [], []]


def test_coerce_hashtags_strings(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(v,) for v in ["a, b,,", "a,,b", "a, ", "", ",", None]], "x string")
    got = [r[0] for r in df.select(coerce_hashtags(F.col("x"), T.StringType())).collect()]
    assert got == [["a", "b"], ["a", "", "b"], ["a", ""], [""], [], []]


def test_coerce_hashtags_other_types(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(5,)], "x int")
    assert df.select(coerce_hashtags(F.col("x"), T.IntegerType())).first()[0] == []


def test_tokens_and_tags(spark):
    got = one_col(spark, ["Flood, #FLOOD café naïve isn't under_score 3.5"], "string", tokens)
    assert got == [["flood", "flood", "café", "naïve", "isn", "t", "under_score", "3", "5"]]
    tags = one_col(spark, [["Flood", "flood", None, "", "Rain"], None], "array<string>", post_tags)
    assert [sorted(t) for t in tags] == [["flood", "rain"], []]


def test_normalize_label_cases(spark):
    rows = [(["positive"], None), (["negative", "positive", "positive"], None),
            (["other", "positive"], None), (["Positive"], None), ([], None), (None, None),
            ([None, "positive"], None), ([" positive"], None), (["positive"], "timeout")]
    df = spark.createDataFrame(rows, "s array<string>, e string")
    got = [r[0] for r in df.select(normalize_label(F.col("s"), F.col("e"))).collect()]
    assert got == ["positive", "negative"] + ["neutral"] * 7


# A small word list made up for these tests.
LEXICON = Lexicon({"great": 1, "good": 1, "safe": 1, "thankful": 1, "terrible": -1,
                   "damage": -1, "awful": -1, "bad": -1}, frozenset({"not"}))

SENTENCES = [
    ("Great work by the crews", "positive"),
    ("Terrible damage downtown", "negative"),
    ("Water level update", "neutral"),
    ("So thankful and safe", "positive"),
    ("This is not good", "negative"),
    ("Awful night. Great morning", "negative"),
    ("Good news and bad news", "neutral"),
    ("... Great!", "positive"),
    ("3.5 bad", "negative"),
    ("", "neutral"),
    (None, "neutral"),
    ("!!! ??", "neutral"),
    ("not not good", "negative"),
    ("GREAT", "positive"),
]


def test_classify_cases(spark):
    got = one_col(spark, [t for t, _ in SENTENCES], "string", lambda c: classify(c, LEXICON))
    assert got == [label for _, label in SENTENCES]


def test_lexicon_size_is_bounded(spark):
    big = spark.range(30).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("term"),
                                 F.lit(1).alias("weight"), F.lit(False).alias("negator"))
    with pytest.raises(ValueError):
        Lexicon.from_table(big, max_terms=10)
    assert len(Lexicon.from_table(big, max_terms=30).weights) == 30


def test_grid_cell_of_a_far_off_coordinate(spark):
    from postlens.functions.geo import grid_cell
    row = spark.createDataFrame([(1e15, -0.005)], "a double, b double").select(
        grid_cell(F.col("a")), grid_cell(F.col("b"))).first()
    assert tuple(row) == (10 ** 17, -1)
