"""Property tests: generated inputs checked against the rules written out in Python.

Each example sends a whole generated list through Spark at once, so a few
examples cover hundreds of cases without one Spark job per case.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions.hashtags import coerce_hashtags
from postlens.functions.text import clean_text, tokens
from postlens.functions.time import parse_event_time

PROPERTY_SETTINGS = settings(max_examples=8, deadline=None,
                             suppress_health_check=[HealthCheck.function_scoped_fixture])

_NON_WS = "[^ \t\n\x0b\f\r]"

# Characters that make cleaning interesting: ASCII white space, line
# terminators the JVM treats specially, no-break and zero-width spaces,
# control characters, link prefixes, accents and an emoji.
_PIECES = st.sampled_from([
    " ", "  ", "\t", "\n", "\x0b", "\f", "\r", "\x00", "\x1f", " ", "​", " ",
    "\u0085", "http://", "https://", "HTTP://", "www.", "x.co/a", "Flood", "road", "café",
    "_", "42", ".", "!", "#", ",", "\U0001F30A", "a", "b",
])
_TEXTS = st.lists(st.lists(_PIECES, max_size=12).map("".join), min_size=1, max_size=60)


def clean_rule(text: str) -> str:
    text = re.sub(rf"https?://{_NON_WS}+", "", text)
    text = re.sub(rf"www\.{_NON_WS}+", "", text)
    text = re.sub("[ \t\n\x0b\f\r]+", " ", text)
    return re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", text)


def token_rule(text: str) -> list:
    return [t.lower() for t in re.findall(r"[^\W]+", text)]


@PROPERTY_SETTINGS
@given(texts=_TEXTS)
@example(texts=["abc \u2028", "x  \u0085", "a \n", " \u2029 ", "www.x\u2028 y"])
def test_cleaning_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_text(F.col("t")).alias("c")).collect()}
    assert [got[i] for i in range(len(texts))] == [clean_rule(t) for t in texts]


@PROPERTY_SETTINGS
@given(texts=_TEXTS)
def test_tokens_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: list(r.k) for r in df.select("i", tokens(F.col("t")).alias("k")).collect()}
    assert [got[i] for i in range(len(texts))] == [token_rule(t) for t in texts]


_INSTANTS = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31))
_OFFSETS = st.integers(min_value=-(23 * 60 + 59), max_value=23 * 60 + 59)
_WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def _render(local: dt.datetime, offset_minutes: int, weekday: str, case) -> str:
    sign = "-" if offset_minutes < 0 else "+"
    hh, mm = divmod(abs(offset_minutes), 60)
    text = (f"{weekday} {local.strftime('%b')} {local.day:02d} {local:%H:%M:%S} "
            f"{sign}{hh:02d}{mm:02d} {local.year:04d}")
    return case(text)


@PROPERTY_SETTINGS
@given(cases=st.lists(st.tuples(_INSTANTS, _OFFSETS, st.integers(0, 6),
                                st.sampled_from([str, str.lower, str.upper]),
                                st.sampled_from(["", "\n", " ", " "])),
                      min_size=1, max_size=60))
def test_event_time_parses_the_written_instant(spark, cases):
    rows, want = [], []
    for i, (local, offset, shift, case, tail) in enumerate(cases):
        local = local.replace(microsecond=0)
        right = _WEEKDAYS[(local.isoweekday() % 7)]
        weekday = _WEEKDAYS[(local.isoweekday() + shift) % 7]
        rows.append((i, _render(local, offset, weekday, case) + tail))
        ok = weekday == right and tail == ""
        want.append(local - dt.timedelta(minutes=offset) if ok else None)
    df = spark.createDataFrame(rows, "i int, t string")
    got = {r.i: r.ts for r in df.select(
        "i", F.unix_micros(parse_event_time(F.col("t"))).alias("us")).select(
        "i", F.col("us").alias("ts")).collect()}
    epoch = dt.datetime(1970, 1, 1)
    expect = [None if w is None else int((w - epoch).total_seconds()) * 1_000_000 for w in want]
    assert [got[i] for i in range(len(rows))] == expect


def coerce_rule(text):
    if text is None:
        return []
    if text == "":
        return [""]
    stripped = re.sub(r",+\Z", "", text)
    if stripped == "":
        return []
    return [re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", p) for p in stripped.split(",")]


@PROPERTY_SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.lists(
    st.sampled_from([",", " ", "\t", "\n", " ", "Flood", "road", "a b"]), max_size=8).map("".join)),
    min_size=1, max_size=60))
def test_comma_lists_split_and_trim_like_the_jvm(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: list(r.h) for r in df.select(
        "i", coerce_hashtags(F.col("v"), df.schema["v"].dataType).alias("h")).collect()}
    assert [got[i] for i in range(len(values))] == [coerce_rule(v) for v in values]
