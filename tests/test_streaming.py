"""Streams over small topic folders: equality with batch, restarts, failures, late data."""

import datetime as dt
import json
import time
import uuid

import pytest
from pyspark.sql import functions as F

from postlens.functions.sentiment import Lexicon
from postlens.operators.enrich import enrich_posts, storable_posts
from postlens.plans import posts, streams
from postlens.schemas import TOPIC_SCHEMA
from postlens.sources.files import list_names
from postlens.sources.tables import read_topic, stream_table
from postlens.streaming import jobs

# A made-up word list for these streams.
LEXICON = Lexicon({"great": 1, "awful": -1}, frozenset({"not"}))


def scratch(spark, label):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{label}-{uuid.uuid4().hex[:8]}"


def message(partition, offset, post_id, when, text="great flood", arrival=None):
    # A made-up post in the topic's message shape.
    record = {"created_at": when.strftime("%a %b %d %H:%M:%S +0000 %Y"), "id_str": str(post_id),
              "text": text, "entities": {"hashtags": [{"text": "Flood", "indices": [0, 5]}]},
              "user": {"screen_name": f"user_{post_id % 3}"}}
    return (str(post_id).encode(), json.dumps(record).encode(), "social-posts", partition, offset,
            arrival or when, 0)


def write_topic_files(spark, folder, batches):
    """Each list of messages becomes its own Parquet file in the topic folder."""
    for i, rows in enumerate(batches):
        (spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{folder}/topic_messages.parquet"))
        time.sleep(0.05)
    return folder


def topic_stream(spark, folder, files_per_trigger=1):
    return stream_table(spark, folder, "topic_messages", TOPIC_SCHEMA, files_per_trigger)


def day(d, h=12):
    return dt.datetime(2026, 5, d, h, 0, 0)


def small_topic(spark, n_files=3, per_file=25):
    folder = scratch(spark, "topic")
    batches = [[message(0, f * per_file + i, 1000 + f * per_file + i, day(4 + f, i % 24))
                for i in range(per_file)] for f in range(n_files)]
    return write_topic_files(spark, folder, batches)


def test_stream_enrich_equals_batch(spark, sf001):
    streamed = streams.stream_enrich(spark, sf001).drop("processed_at")
    batch = posts.enrich_posts(spark, sf001).drop("processed_at")
    assert streamed.count() == batch.count() == read_topic(spark, sf001).count()
    assert streamed.exceptAll(batch).count() == 0


def test_feed_to_store_equals_storable_posts(spark, sf001):
    stored = streams.feed_to_store(spark, sf001)
    assert stored.groupBy("source_partition", "source_offset").count().where("count > 1").count() == 0
    assert stored.where("batch_id is null").count() == 0
    expected = posts.posts(spark, sf001).drop("processed_at")
    got = (stored.drop("processed_at", "batch_id")
           .withColumnRenamed("source_partition", "partition")
           .withColumnRenamed("source_offset", "offset"))
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert expected.count() == got.count()


def test_new_checkpoint_over_a_full_store_is_refused(spark):
    folder = small_topic(spark, n_files=1)
    out = scratch(spark, "refuse")
    jobs.feed_to_store(topic_stream(spark, folder), LEXICON, f"{out}/store", f"{out}/ck",
                       trigger="available_now").awaitTermination()
    with pytest.raises(ValueError):
        jobs.feed_to_store(topic_stream(spark, folder), LEXICON, f"{out}/store", f"{out}/ck2",
                           trigger="available_now")


class FailingOnce:
    """A writer that fails the first time it sees batch 1."""

    def __init__(self, store):
        self.store, self.failed = store, False

    def __call__(self, batch, batch_id):
        if batch_id == 1 and not self.failed:
            self.failed = True
            # Write part of the batch first, as a crashing writer would.
            batch.limit(3).write.mode("overwrite").parquet(self.store.partition_path(batch_id))
            raise OSError("made-up write failure")
        self.store._write(batch, batch_id)


def test_live_trend_drops_only_late_rows(spark):
    folder = scratch(spark, "late")
    write_topic_files(spark, folder, [
        [message(0, 0, 1, day(1, 10))],
        [message(0, 1, 2, day(3, 10)), message(0, 2, 3, day(3, 11))],
        [message(0, 3, 4, day(3, 12))],
        [message(0, 4, 5, day(1, 10))],
    ])
    out = scratch(spark, "late-out")
    jobs.live_trend(storable_posts(topic_stream(spark, folder), LEXICON), f"{out}/data",
                    f"{out}/ck").awaitTermination()
    got = {r.bucket: r.n for r in jobs.current_view(spark, f"{out}/data", ["bucket"]).collect()}
    assert got == {day(1, 10): 1, day(3, 10): 1, day(3, 11): 1, day(3, 12): 1}


def test_dedupe_survives_restart(spark):
    folder = scratch(spark, "dedupe")
    write_topic_files(spark, folder, [[message(0, i, 10 + i % 5, day(4)) for i in range(10)]])
    out = scratch(spark, "dedupe-out")
    jobs.dedupe_by_id(storable_posts(topic_stream(spark, folder), LEXICON), f"{out}/data",
                      f"{out}/ck").awaitTermination()
    write_topic_files(spark, folder, [[message(0, 10 + i, 10 + i, day(20)) for i in range(7)]])
    jobs.dedupe_by_id(storable_posts(topic_stream(spark, folder), LEXICON), f"{out}/data",
                      f"{out}/ck").awaitTermination()
    ids = [r.id for r in spark.read.parquet(f"{out}/data").collect()]
    assert sorted(ids) == [str(i) for i in range(10, 17)]


def test_live_views_equal_batch(spark, sf001):
    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(streams.live_sentiment_trend(spark, sf001)) == rows(posts.sentiment_trend(spark, sf001))
    assert rows(streams.live_trend(spark, sf001)) == rows(posts.trend_hourly(spark, sf001))
    assert rows(streams.live_gauge(spark, sf001)) == rows(posts.sentiment_gauge(spark, sf001))
    assert rows(streams.live_user_sessions(spark, sf001)) == rows(posts.user_sessions(spark, sf001))
    live = streams.live_keyword_matches(spark, sf001)
    batch = posts.keyword_search(spark, sf001, keywords=["flood"]).select(*live.columns)
    assert rows(live) == rows(batch)
    tags = streams.live_hashtag_counts(spark, sf001)
    assert tags.agg(F.sum("n")).first()[0] > 0


def test_topic_subscribe_copies_every_row(spark, sf001):
    got = streams.topic_subscribe(spark, sf001)
    src = read_topic(spark, sf001)
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0


def test_live_sessions_merge_across_batches(spark):
    from postlens.operators.authors import user_sessions

    def at(h, m):
        return dt.datetime(2026, 5, 4, h, m, 0)

    folder = scratch(spark, "sessions")
    # Ids 3, 6, 9 and 12 belong to user_0, ids 1 and 4 to user_1. The second file
    # brings posts that bridge user_0's two sessions into one.
    write_topic_files(spark, folder, [
        [message(0, 0, 3, at(10, 0)), message(0, 1, 6, at(11, 0)), message(0, 2, 1, at(10, 0))],
        [message(0, 3, 12, at(10, 45)), message(0, 4, 9, at(10, 20)), message(0, 5, 4, at(10, 30))],
    ])
    out = scratch(spark, "sessions-out")
    jobs.live_user_sessions(storable_posts(topic_stream(spark, folder), LEXICON), f"{out}/data",
                            f"{out}/ck").awaitTermination()
    live = jobs.latest_batch(spark, f"{out}/data")
    got = sorted(tuple(r) for r in live.select("username", "session_start", "session_end", "n")
                 .collect())
    assert got == [("user_0", at(10, 0), at(11, 30), 4),
                   ("user_1", at(10, 0), at(10, 30), 1),
                   ("user_1", at(10, 30), at(11, 0), 1)]
    batch = user_sessions(storable_posts(read_topic(spark, folder), LEXICON))
    assert sorted(tuple(r) for r in batch.collect()) == got


def test_batches_do_not_grow_with_the_number_of_files(spark, sf0001):
    root = scratch(spark, "many-files")
    read_topic(spark, sf0001).repartition(40).write.parquet(f"{root}/topic_messages.parquet")
    archive = spark.read.parquet(f"{sf0001}/post_archive.parquet")
    archive.repartition(40).write.parquet(f"{root}/post_archive.parquet")
    spark.read.parquet(f"{sf0001}/sentiment_lexicon.parquet").write.parquet(
        f"{root}/sentiment_lexicon.parquet")
    messages = read_topic(spark, root).count()

    printed = streams.console_sink(spark, root).collect()
    assert 1 < len(printed) <= 8 and sum(r.rows for r in printed) == messages
    filled = streams.archive_backfill(spark, root)
    folder = filled.inputFiles()[0].rsplit("/data/", 1)[0]
    assert 1 < len([n for n in list_names(spark, f"{folder}/ck/commits") if n.isdigit()]) <= 8
    assert filled.count() == streams.archive_backfill(spark, sf0001).count()
    resumed = streams.stream_resume(spark, root)
    assert 1 < resumed.select("batch_id").distinct().count() <= 4
    assert resumed.count() == streams.feed_to_store(spark, root).count()


def few_files(spark, tables):
    root = small_topic(spark)
    spark.read.parquet(f"{tables}/sentiment_lexicon.parquet").write.parquet(
        f"{root}/sentiment_lexicon.parquet")
    return root


def test_resumed_feed_uses_all_cores_with_few_files(spark, sf0001):
    resumed = streams.stream_resume(spark, few_files(spark, sf0001))
    assert resumed.count() == 75
    # every task with rows writes one file
    assert len(resumed.inputFiles()) >= 3 * spark.sparkContext.defaultParallelism


def test_a_batch_has_several_files_for_each_core(spark, sf0001):
    cores = spark.sparkContext.defaultParallelism
    root = scratch(spark, "some-files")
    read_topic(spark, sf0001).repartition(4 * cores).write.parquet(f"{root}/topic_messages.parquet")
    spark.read.parquet(f"{sf0001}/sentiment_lexicon.parquet").write.parquet(
        f"{root}/sentiment_lexicon.parquet")
    printed = streams.console_sink(spark, root).collect()
    assert [r.rows for r in printed] == [read_topic(spark, root).count()]
