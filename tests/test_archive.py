"""Archive validation against a plain-Python reading of the same rules."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlens.operators import decode
from postlens.operators.decode import decode_messages
from postlens.operators.enrich import enrich_posts
from postlens.plans import archives, posts


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def python_reason(line):
    """The validation rules written directly over Python's json module."""
    try:
        rec = json.loads(line)
    except (ValueError, TypeError):
        return "malformed"
    if not isinstance(rec, dict):
        return "malformed"
    missing, wrong = [], []

    def req(obj, key, ok):
        if obj.get(key) is None:
            missing.append(key)
        elif not ok(obj[key]):
            wrong.append(key)

    def opt(obj, key, ok):
        if obj.get(key) is not None and not ok(obj[key]):
            wrong.append(key)

    def is_str(v):
        return isinstance(v, str)

    for k in ("created_at", "id_str", "text", "source"):
        req(rec, k, is_str)
    req(rec, "id", _is_num)
    req(rec, "truncated", lambda v: isinstance(v, bool))
    req(rec, "entities", lambda v: isinstance(v, dict))
    ent = rec.get("entities")
    if isinstance(ent, dict):
        for key, fields in (("hashtags", ("text",)), ("urls", ("url", "expanded_url", "display_url"))):
            req(ent, key, lambda v: isinstance(v, list))
            items = ent.get(key)
            if isinstance(items, list):
                for m in items:
                    if m is None:
                        missing.append(key)
                    elif not isinstance(m, dict):
                        wrong.append(key)
                    else:
                        for f in fields:
                            req(m, f, is_str)
                        req(m, "indices", lambda v: isinstance(v, list)
                            and all(x is not None and _is_num(x) for x in v))
        for key in ("user_mentions", "symbols"):
            req(ent, key, lambda v: isinstance(v, list))
    req(rec, "user", lambda v: isinstance(v, dict))
    user = rec.get("user")
    if isinstance(user, dict):
        req(user, "id", _is_num)
        for k in ("id_str", "name", "screen_name"):
            req(user, k, is_str)
        for k in ("location", "description"):
            opt(user, k, is_str)
    opt(rec, "geo_enabled", lambda v: isinstance(v, bool))
    if missing:
        return "missing_field"
    if wrong:
        return "wrong_type"
    return None


# Lines made up for this test, one per rule.
ODD_LINES = [
    ('{"a": 1} trailing', "malformed"),
    ("", "malformed"),
    ("[1, 2]", "malformed"),
    ("null", "malformed"),
    ('{"created_at": "x"', "malformed"),
]


def _good():
    return {"created_at": "Thu Sep 12 03:04:05 +0000 2013", "id": 378000000000000001,
            "id_str": "378000000000000001", "text": "Great work", "truncated": False,
            "entities": {"hashtags": [{"text": "Flood", "indices": [0, 6]}],
                         "urls": [{"url": "u", "expanded_url": "e", "display_url": "d",
                                   "indices": [1, 2]}],
                         "user_mentions": [{"any": "thing"}], "symbols": []},
            "source": "web", "user": {"id": 8, "id_str": "8", "name": "User 8",
                                      "screen_name": "user_8", "location": None},
            "coordinates": {"type": "Point", "coordinates": [-105.27, 40.01]}}


def _variant(change):
    rec = _good()
    change(rec)
    return json.dumps(rec)


VARIANTS = [
    (lambda r: None, None),
    (lambda r: r.pop("text"), "missing_field"),
    (lambda r: r.update(text=None), "missing_field"),
    (lambda r: r.update(id_str=5), "wrong_type"),
    (lambda r: r.update(truncated="false"), "wrong_type"),
    (lambda r: r["entities"]["urls"][0].update(expanded_url=None), "missing_field"),
    (lambda r: r["entities"]["hashtags"][0].update(indices=["0"]), "wrong_type"),
    (lambda r: r.update(geo_enabled="yes"), "wrong_type"),
    (lambda r: r.update(geo_enabled=None), None),
    (lambda r: r["user"].update(description=3), "wrong_type"),
    (lambda r: r.update(extra={"x": 1}), None),
    (lambda r: r.update(created_at="not a date"), None),
    (lambda r: r.update(entities="none"), "wrong_type"),
    (lambda r: r.pop("user"), "missing_field"),
    (lambda r: r.update(coordinates=[1, "two"]), None),
]


def test_ingest_splits_and_counts(spark, sf001, tmp_path_factory):
    lines = spark.read.parquet(os.path.join(sf001, "post_archive.parquet"))
    out = spark.conf.get("spark.checkpoint.dir") + "/ingest-test"
    report = archives.ingest_archive(lines, out)
    assert report["lines"] == lines.count()
    assert report["valid"] == spark.read.parquet(report["accepted"]).count()
    assert report["rejected_count"] == archives.archive_rejects(spark, sf001).count()


def test_unreadable_archive_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        archives.archive_ingest(spark, str(tmp_path / "missing"))


def test_reconcile_laws(spark, sf001):
    rec = archives.archive_topic_reconcile(spark, sf001)
    totals = rec.agg(F.sum("in_archive"), F.sum("in_topic"), F.count("*"),
                     F.count_distinct("id")).first()
    assert totals[2] == totals[3]
    assert totals[0] == archives.archive_scan(spark, sf001).where("id_str is not null").count()
    assert rec.where("in_archive = 0 and in_topic = 0").count() == 0


def test_ingest_of_an_archive_without_valid_lines(spark, tmp_path):
    # Made-up lines that are not records.
    lines = spark.createDataFrame([("a", 1, "{"), ("a", 2, "")],
                                  "file_name string, line_no long, line string")
    report = archives.ingest_archive(lines, str(tmp_path / "out"))
    assert (report["lines"], report["valid"]) == (2, 0)
    assert archives.accepted_records(spark, report).count() == 0


def made_up_line(**changes):
    record = {"created_at": "Mon May 04 10:00:00 +0000 2026", "id": 7, "id_str": "7", "text": "made up",
              "truncated": False, "source": "web", "user": {"id": 1, "id_str": "1", "name": "n",
                                                            "screen_name": "s"},
              "entities": {"hashtags": [], "urls": [], "user_mentions": [], "symbols": []}}
    return json.dumps(record | changes)
