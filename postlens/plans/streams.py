"""Streaming jobs run over the folder of tables until every present file is consumed.

The topic table stands in for the message topic and the archive table for
the archive folder; each is read with the file stream source and the job runs
with an ``availableNow`` trigger, so it stops once all present files are
processed. Outputs and checkpoints go to a fresh folder under the session's
checkpoint directory, and the jobs return what they wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.enrich import enrich_posts as _enrich
from postlens.operators.enrich import storable_posts
from postlens.operators.messages import read_post_messages
from postlens.plans.posts import lexicon
from postlens.schemas import TOPIC_SCHEMA
from postlens.settings import fresh_dir
from postlens.sources.files import count_files, is_file
from postlens.sources.tables import (files_per_trigger, read_topic, stream_table, stream_topic,
                                     table_path)
from postlens.streaming import jobs
from postlens.streaming.control import run_until_stopped
from postlens.streaming.store import batch_counts as _batch_counts
from postlens.streaming.store import read_store
from postlens.streaming.topics import TopicSink, read_published

ARCHIVE_LINES = "file_name string, line_no long, line string"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _posts_stream(spark, root, max_files_per_trigger=None):
    return storable_posts(stream_topic(spark, root, max_files_per_trigger), lexicon(spark, root))


def topic_subscribe(spark: SparkSession, root: str, max_files_per_trigger: int = None) -> DataFrame:
    """Every topic row exactly once, its seven columns unchanged."""
    out = fresh_dir(spark, "topic-subscribe")
    limit = max_files_per_trigger or files_per_trigger(spark, root, "topic_messages")
    _run(jobs.copy_topic(stream_topic(spark, root, limit), f"{out}/data", f"{out}/ck"))
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{out}/data")


def stream_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every message enriched and printed untruncated in Append mode; returns the printed rows."""
    out = fresh_dir(spark, "stream-enrich")
    _run(jobs.stream_to_store(stream_topic(spark, root), lexicon(spark, root), f"{out}/data",
                              f"{out}/ck", trigger="available_now", prepare=jobs.print_rows))
    return read_store(spark, f"{out}/data").drop("batch_id")


def _dealt_topic(spark: SparkSession, root: str, max_files_per_trigger: int) -> DataFrame:
    """The topic as a stream whose batches are dealt evenly over the cores.

    A file is mostly read by one task. Without this, a batch of few or uneven files leaves cores idle
    while its messages are enriched.
    """
    return (stream_topic(spark, root, max_files_per_trigger)
            .repartition(spark.sparkContext.defaultParallelism))


def console_sink(spark: SparkSession, root: str, max_files_per_trigger: int = None) -> DataFrame:
    """Print every enriched message untruncated; returns the rows printed per batch."""
    out = fresh_dir(spark, "console")
    printer = jobs.ConsolePrinter()
    limit = max_files_per_trigger or files_per_trigger(spark, root, "topic_messages")
    _run(jobs.stream_enrich(stream_topic(spark, root, limit), lexicon(spark, root),
                            f"{out}/ck", trigger="available_now", printer=printer))
    return spark.createDataFrame(printer.printed, "batch_id long, rows long")


def _feed(spark, root, out, **kw):
    _run(jobs.feed_to_store(stream_topic(spark, root), lexicon(spark, root), f"{out}/store",
                            f"{out}/ck", trigger="available_now", **kw))


def feed_to_store(spark: SparkSession, root: str) -> DataFrame:
    """The main job: storable enriched messages appended per micro-batch."""
    out = fresh_dir(spark, "feed")
    _feed(spark, root, out)
    return read_store(spark, f"{out}/store").select(
        "source_partition", "source_offset", "batch_id", "id", "text", "timestamp", "location",
        "hashtags", "username", "user_location", "processed_at", "sentiment")


def feed_to_documents(spark: SparkSession, root: str) -> DataFrame:
    """The main job as a document feed; the documents of all committed batches."""
    out = fresh_dir(spark, "feed-documents")
    _run(jobs.feed_to_documents(stream_topic(spark, root), lexicon(spark, root), f"{out}/documents",
                                f"{out}/ck", trigger="available_now"))
    return read_store(spark, f"{out}/documents", committed=True).drop("batch_id")


def enriched_feed_publish(spark: SparkSession, root: str, topic: str = "enriched-posts") -> DataFrame:
    """Every storable message published as an enriched post to another topic, and read back."""
    out = fresh_dir(spark, "feed-publish")
    sink = TopicSink(f"{out}/topic", topic, failed=f"{out}/failed")
    _run(jobs.publish_posts(stream_topic(spark, root), lexicon(spark, root), sink, f"{out}/ck",
                            trigger="available_now"))
    return read_post_messages(read_published(spark, f"{out}/topic", topic))


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored by each micro-batch of the main job."""
    out = fresh_dir(spark, "feed-counts")
    _feed(spark, root, out)
    return _batch_counts(spark, f"{out}/store")


def batch_error_policy(spark: SparkSession, root: str, on_error: str = "skip",
                       timeout: float = 600.0) -> DataFrame:
    """The main job under a skip-on-failure policy with a write timeout; its batch log."""
    out = fresh_dir(spark, "feed-policy")
    _feed(spark, root, out, on_error=on_error, timeout=timeout)
    return _batch_counts(spark, f"{out}/store")


def batch_cap(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The original storage step: at most ``n`` enriched rows of a micro-batch."""
    out = fresh_dir(spark, "feed-cap")
    rows = _enrich(stream_topic(spark, root), lexicon(spark, root))
    from postlens.streaming.store import BatchStore
    query = (rows.writeStream.option("checkpointLocation", f"{out}/ck")
             .foreachBatch(BatchStore(f"{out}/store", cap=n)).trigger(availableNow=True).start())
    _run(query)
    return read_store(spark, f"{out}/store").select(
        "partition", "offset", "id", "text", "timestamp", "sentiment")


def stream_to_store(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched message stored under its micro-batch id."""
    out = fresh_dir(spark, "stream-store")
    _run(jobs.stream_to_store(stream_topic(spark, root), lexicon(spark, root), f"{out}/store",
                              f"{out}/ck", trigger="available_now"))
    return read_store(spark, f"{out}/store").select(
        "partition", "offset", "batch_id", "id", "text", "timestamp", "sentiment")


def archive_backfill(spark: SparkSession, root: str, max_files_per_trigger: int = None) -> DataFrame:
    """The archive streamed a bounded number of files per trigger through validation and enrichment."""
    out = fresh_dir(spark, "backfill")
    limit = max_files_per_trigger or files_per_trigger(spark, root, "post_archive")
    lines = stream_table(spark, root, "post_archive", ARCHIVE_LINES, limit)
    _run(jobs.archive_backfill(lines, lexicon(spark, root), f"{out}/data", f"{out}/ck"))
    return spark.read.parquet(f"{out}/data")


def archive_to_topic(spark: SparkSession, root: str, topic: str = "social-posts",
                     max_files_per_trigger: int = None) -> DataFrame:
    """Replay the archive into a topic; returns the published (key, value) pairs."""
    out = fresh_dir(spark, "archive-topic")
    lines = stream_table(spark, root, "post_archive", ARCHIVE_LINES, max_files_per_trigger)
    sink = TopicSink(f"{out}/topic", topic, failed=f"{out}/failed")
    _run(jobs.replay_archive(lines, sink, f"{out}/rejected", f"{out}/ck"))
    return read_published(spark, f"{out}/topic", topic)


def _live(spark, root, start, keys, label):
    """Run a live view to the end of the topic; ``keys`` None means a Complete-mode view."""
    out = fresh_dir(spark, label)
    _run(start(_posts_stream(spark, root), f"{out}/data", f"{out}/ck"))
    if keys is None:
        return jobs.latest_batch(spark, f"{out}/data")
    return jobs.current_view(spark, f"{out}/data", keys)


def live_trend(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root, jobs.live_trend, ["bucket"], "live-trend")


def live_gauge(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root, jobs.live_gauge, None, "live-gauge")


def live_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root, jobs.live_hashtag_counts, None, "live-tags")


def live_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root, jobs.live_sentiment_trend, None, "live-sentiment")


def live_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Author activity sessions (30-minute gaps) maintained on the stream."""
    return _live(spark, root, jobs.live_user_sessions, None, "live-sessions")


def live_keyword_matches(spark: SparkSession, root: str, keyword: str = "flood") -> DataFrame:
    out = fresh_dir(spark, "live-keyword")
    _run(jobs.live_keyword_matches(_posts_stream(spark, root), [keyword], f"{out}/data", f"{out}/ck"))
    return spark.read.parquet(f"{out}/data")


def stream_dedupe_by_id(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "dedupe")
    _run(jobs.dedupe_by_id(_posts_stream(spark, root), f"{out}/data", f"{out}/ck"))
    return spark.read.parquet(f"{out}/data")


def stream_resume(spark: SparkSession, root: str, batches_per_run: int = 2,
                  max_files_per_trigger: int = None) -> DataFrame:
    """The main job stopped every ``batches_per_run`` micro-batches and resumed to the topic's end.

    A topic that is a single file is first laid out as one file per core, since a file is the least
    that a micro-batch can take. By default a batch takes a quarter of the files, so that the number of
    restarts does not grow with the topic.
    """
    out = fresh_dir(spark, "stream-resume")
    cores = spark.sparkContext.defaultParallelism
    if is_file(spark, table_path(root, "topic_messages")):
        read_topic(spark, root).repartition(cores).write.parquet(table_path(out, "topic_messages"))
        root, tables = out, root
    else:
        tables = root
    limit = max_files_per_trigger or -(-count_files(spark, table_path(root, "topic_messages")) // 4)
    stopped = True
    while stopped:
        stream = _dealt_topic(spark, root, limit)
        query = jobs.feed_to_store(stream, lexicon(spark, tables), f"{out}/store", f"{out}/ck",
                                   trigger="available_now")
        stopped = run_until_stopped(
            query, lambda: len(query.recentProgress) >= batches_per_run, poll_seconds=0.1)
    return read_store(spark, f"{out}/store").select(
        "source_partition", "source_offset", "batch_id", "id", "text", "timestamp", "sentiment")
