"""Jobs whose results SQL states poorly, checked against brute-force Python."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from postlens.functions.hashtags import post_tags
from postlens.operators import authors, graph, sketches
from postlens.operators import model as model_ops
from postlens.plans import models, posts


@pytest.fixture(scope="module")
def post_rows(spark, sf001):
    return posts.posts(spark, sf001).select(
        "partition", "offset", "id", "username", "timestamp", "hashtags",
        post_tags(F.col("hashtags")).alias("tags")).collect()


def test_hashtag_clusters_match_union_find(spark, sf001, post_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in post_rows:
        for t in r.tags:
            parent.setdefault(t, t)
        for t in r.tags[1:]:
            a, b = find(r.tags[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    want = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r.tag: (r.cluster, r.size) for r in posts.hashtag_clusters(spark, sf001).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # A path graph made up for the test: its diameter defeats naive label passes.
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
                                  + [("x", "y")], "src string, dst string")
    comps = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert set(comps.values()) == {"n0000", "x"}
    assert len(comps) == 303


def test_user_sessions_match_python(spark, sf001, post_rows):
    times = collections.defaultdict(list)
    for r in post_rows:
        if r.username is not None and r.timestamp is not None:
            times[r.username].append(r.timestamp)
    want = set()
    gap = dt.timedelta(minutes=30)
    for user, ts in times.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev >= gap:
                want.add((user, start, prev + gap, n))
                start, n = t, 0
            n += 1
            prev = t
        want.add((user, start, prev + gap, n))
    got = {(r.username, r.session_start, r.session_end, r.n)
           for r in posts.user_sessions(spark, sf001).collect()}
    assert got == want


def test_user_sessions_across_slices(spark):
    # Made-up timeline: sessions that cross hour slices, repeats and a long gap.
    base = dt.datetime(2026, 5, 4, 0, 50)
    offsets = [0, 5, 20, 35, 64, 65, 200, 229, 259, 290]
    rows = [("u", base + dt.timedelta(minutes=m)) for m in offsets] + [("v", base)]
    rows += [("u", base + dt.timedelta(minutes=65))]
    df = spark.createDataFrame(rows, "username string, timestamp timestamp")
    got = sorted((r.username, r.session_start, r.n)
                 for r in authors.user_sessions(df).collect())
    m = [base + dt.timedelta(minutes=x) for x in offsets]
    # 229 -> 259 is exactly 30 minutes, so 259 starts a new session.
    assert got == [("u", m[0], 7), ("u", m[6], 2), ("u", m[8], 1), ("u", m[9], 1), ("v", base, 1)]


def test_approx_top_hashtags_error_bound(spark, sf001, post_rows):
    n_posts = len(post_rows)
    exact = collections.Counter(t for r in post_rows for t in r.tags)
    got = {r.tag: r.est_n for r in posts.approx_top_hashtags(spark, sf001).collect()}
    assert len(got) <= 20
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.01 * n_posts
    twentieth = sorted(exact.values(), reverse=True)[19]
    for tag, n in exact.items():
        if n > twentieth + 0.02 * n_posts:
            assert tag in got


def test_heavy_hitters_with_few_counters(spark):
    # Made-up stream: one dominant value among many rare ones.
    items = spark.createDataFrame([("hot",)] * 500 + [(f"r{i}",) for i in range(500)], "tag string")
    got = {r.tag: r.est_n for r in sketches.heavy_hitters(items.repartition(4)).collect()}
    assert 500 - 1000 / 11 <= got["hot"] <= 500


def test_approx_distinct_authors_within_five_percent(spark, sf001, post_rows):
    exact = collections.defaultdict(set)
    for r in post_rows:
        if r.username is not None and r.timestamp is not None:
            day = r.timestamp.replace(hour=0, minute=0, second=0, microsecond=0)
            exact[day].add(r.username)
    got = {r.bucket: r.est_authors for r in posts.approx_distinct_authors(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, users in exact.items():
        assert abs(got[day] - len(users)) <= 0.05 * len(users)


def test_ingest_lag_percentile_ranks(spark, sf001):
    from postlens.operators.delivery import arrivals
    from postlens.sources.tables import read_topic

    rows = arrivals(read_topic(spark, sf001)).where("event_time is not null").collect()
    lags = collections.defaultdict(list)
    for r in rows:
        day = r.event_time.replace(hour=0, minute=0, second=0, microsecond=0)
        lags[day].append((r.arrival - r.event_time).total_seconds())
    for r in posts.ingest_lag_percentiles(spark, sf001).collect():
        values = sorted(lags[r.bucket])
        assert r.n == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_top_hashtags_ranks(spark, sf001, post_rows):
    exact = collections.Counter(t for r in post_rows for t in r.tags)
    want = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.rank, r.tag, r.n) for r in posts.top_hashtags(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, t, n) for i, (t, n) in enumerate(want)]


def test_sentiment_model_train_agreement(spark, sf001):
    scored = models.sentiment_model_train(spark, sf001).collect()
    assert {r.predicted for r in scored} <= {"positive", "negative", "neutral"}
    agree = sum(r.label == r.predicted for r in scored) / len(scored)
    assert agree >= 0.75


def test_sentiment_model_eval_shape(spark, sf001):
    rows = models.sentiment_model_eval(spark, sf001).collect()
    assert sorted(r.label for r in rows) == ["negative", "neutral", "positive"]
    for r in rows:
        assert 0.0 <= r.precision <= 1.0 and 0.0 <= r.recall <= 1.0


def test_sentiment_model_eval_held_out_accuracy(spark):
    from tests.conftest import data_root

    sf = os.path.join(data_root(), "sf0.1")
    rows = models.sentiment_model_eval(spark, sf).collect()
    labelled = model_ops.latest_labels(spark.read.parquet(os.path.join(sf, "labeled_posts.parquet")))
    held_out = labelled.where(F.col("labeled_at") >= F.lit("2026-05-30 00:00:00").cast("timestamp"))
    assert sum(r.support for r in rows) == held_out.count()
    assert min(r.support for r in rows) >= 300
    for r in rows:
        assert r.precision >= 0.6 and r.recall >= 0.6, r


def test_caller_model_failures_become_neutral(spark):
    from postlens.operators.model import score_with_model

    def factory():
        # A made-up model: fails on some texts, answers in lists or plain strings.
        def model(text):
            if "boom" in text:
                raise RuntimeError("model failure")
            if "yay" in text:
                return ["positive", "negative"]
            if "meh" in text:
                return "Positive"
            return []
        return model

    df = spark.createDataFrame([("yay",), ("boom",), ("meh",), ("other",), (None,)], "text string")
    got = [r.sentiment for r in score_with_model(df, factory).collect()]
    assert got == ["positive", "neutral", "neutral", "neutral", "neutral"]
