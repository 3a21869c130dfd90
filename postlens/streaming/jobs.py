"""Streaming jobs over a post topic: enrichment to console or store, and live views.

Each job takes a streaming DataFrame with the topic source's columns (Kafka,
or a folder of topic files) and returns a started ``StreamingQuery``. Every
query has its own checkpoint folder, so a restart resumes from the last
committed micro-batch instead of re-reading the topic.
"""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postlens.functions.hashtags import post_tags
from postlens.functions.sentiment import Lexicon, label_score
from postlens.operators.documents import shape_documents
from postlens.operators.enrich import enrich_posts, storable_posts
from postlens.operators.messages import post_messages
from postlens.operators.search import keyword_search
from postlens.sources.sinks import append_documents
from postlens.streaming.store import BatchStore, read_store, refuse_foreign_store
from postlens.streaming.topics import TopicSink

log = logging.getLogger(__name__)


def _trigger(writer, trigger):
    """Apply a trigger: ``"available_now"``, ``"once"``, or a processing-time interval."""
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def store_columns(posts: DataFrame) -> DataFrame:
    """Enriched posts keyed by their source position, for the post store."""
    return (posts.withColumnRenamed("partition", "source_partition")
            .withColumnRenamed("offset", "source_offset"))


def feed_to_store(messages: DataFrame, lexicon: Lexicon, store: str, checkpoint: str,
                  trigger="10 seconds", on_error: str = "fail", timeout: float = None,
                  cap: int = None, cap_order=None, query_name: str = None, writer=None):
    """The main job: enrich the topic, drop rows without id or text, store every batch.

    Rows keep ``source_partition`` and ``source_offset``; nothing is
    de-duplicated by id. A new checkpoint over a non-empty store is refused.
    ``writer`` stores each batch elsewhere.
    """
    spark = messages.sparkSession
    refuse_foreign_store(spark, store, checkpoint)
    rows = store_columns(storable_posts(messages, lexicon))
    stream = (rows.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(BatchStore(store, on_error=on_error, timeout=timeout, cap=cap,
                                       cap_order=cap_order, writer=writer)))
    if query_name:
        stream = stream.queryName(query_name)
    return _trigger(stream, trigger).start()


def collection_writer(**options):
    """A batch writer for a MongoDB collection; ``options`` name the server and the collection.

    A document's ``_id`` is its message's place in the topic. A batch that runs again therefore
    replaces its own documents, while a replayed message, which has a place of its own, adds one.
    """
    place = F.concat_ws("-", "source_partition", "source_offset")

    def write(batch: DataFrame, batch_id: int) -> None:
        documents = shape_documents(batch.withColumn("_id", place), keep=("_id",))
        append_documents(documents, "", "mongodb", operationType="replace", upsertDocument="true",
                         idFieldList="_id", **options)

    return write


def feed_to_documents(messages: DataFrame, lexicon: Lexicon, documents: str, checkpoint: str,
                      trigger="10 seconds", on_error: str = "fail", timeout: float = None,
                      fmt: str = "parquet", writer=None):
    """The main job as a document feed: every storable message appended as a store document.

    Nothing is updated or removed, so a replayed message adds a document. Each batch is a part of the
    collection with a commit record. A batch that broke off and runs again replaces its part, and
    ``read_store(..., committed=True)`` leaves out parts without a record, so every document is seen
    once. ``writer`` stores batches elsewhere, such as :func:`collection_writer`.
    """
    refuse_foreign_store(messages.sparkSession, documents, checkpoint)
    rows = store_columns(storable_posts(messages, lexicon))
    store = BatchStore(documents, fmt, on_error, timeout, prepare=shape_documents, writer=writer)
    return _trigger(rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                    .foreachBatch(store), trigger).start()


def publish_posts(messages: DataFrame, lexicon: Lexicon, sink: TopicSink, checkpoint: str,
                  trigger="10 seconds"):
    """Publish every storable message as an enriched post to another topic."""
    posts = post_messages(storable_posts(messages, lexicon))
    return _trigger(posts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                    .foreachBatch(sink), trigger).start()


def stream_to_store(messages: DataFrame, lexicon: Lexicon, store: str, checkpoint: str,
                    trigger="10 seconds", on_error: str = "fail", prepare=None):
    """Every enriched message (no filter) stored under its micro-batch id.

    With ``prepare=print_rows`` the rows are also printed as they are written.
    """
    spark = messages.sparkSession
    refuse_foreign_store(spark, store, checkpoint)
    rows = enrich_posts(messages, lexicon)
    return _trigger(rows.writeStream.outputMode("append")
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(BatchStore(store, on_error=on_error, prepare=prepare)),
                    trigger).start()


def _write_lines(lines: pa.Array, write_line) -> None:
    """Write each line; ``print`` gets them together, as it hands on every call's text at once."""
    lines = lines.to_pylist()
    for text in ["\n".join(lines)] if lines and write_line is print else lines:
        write_line(text)


def print_rows(rows: DataFrame, write_line=print) -> DataFrame:
    """The same rows; each is printed whole, as JSON, by the task that reads it.

    No row passes through the driver. Tasks print to their executor's log, which in a local session
    is the console. ``write_line`` takes each row's text.
    """
    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _write_lines(batch.column(0), write_line)
            yield batch.select(range(1, batch.num_columns))

    return rows.select(F.to_json(F.struct("*")), "*").mapInArrow(show, rows.schema)


class ConsolePrinter:
    """``foreachBatch`` sink that prints every row from the tasks, as :func:`print_rows` does.

    Only the printed text leaves the JVM, and only its number of rows comes back. ``printed`` has
    (batch id, rows) of each batch.
    """

    def __init__(self, write_line=print):
        self.write_line, self.printed = write_line, []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_line = self.write_line

        def show(lines: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in lines:
                _write_lines(part.column(0), write_line)
                yield pa.RecordBatch.from_pydict({"rows": [part.num_rows]})

        printed = batch.select(F.to_json(F.struct("*"))).mapInArrow(show, "rows long")
        self.printed.append((batch_id, printed.agg(F.sum("rows")).first()[0] or 0))


def stream_enrich(messages: DataFrame, lexicon: Lexicon, checkpoint: str, sink: str = "console",
                  path: str = None, trigger="5 seconds", printer: ConsolePrinter = None):
    """Enrich every message and print it untruncated (or append it to files) in Append mode.

    Bound a batch at the source, by files or offsets per trigger.
    """
    rows = enrich_posts(messages, lexicon)
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if sink == "console":
        writer = writer.foreachBatch(printer or ConsolePrinter())
    else:
        writer = writer.format(sink).option("path", path)
    return _trigger(writer, trigger).start()


def archive_backfill(lines: DataFrame, lexicon: Lexicon, path: str, checkpoint: str,
                     trigger="available_now"):
    """Enrich the valid lines of a streamed archive and append them to a table.

    ``lines`` is a stream of (file_name, line_no, line) rows; the reader sets
    how many files each trigger takes. Lines failing validation are left out.
    """
    from postlens.operators.archive import validate_lines

    valid = validate_lines(lines).where(F.col("reason").isNull()).select("file_name", "line_no", "line")
    rows = enrich_posts(valid, lexicon, keep=("file_name", "line_no"), value_col="line")
    return _trigger(rows.writeStream.outputMode("append").format("parquet")
                    .option("checkpointLocation", checkpoint).option("path", path), trigger).start()


def replay_archive(lines: DataFrame, sink: TopicSink, rejected: str, checkpoint: str,
                   trigger="available_now"):
    """Publish the valid records of a streamed archive as keyed messages.

    ``lines`` is as in :func:`archive_backfill`. Refused lines are logged and kept with their reasons
    under ``rejected``; failed sends are handled by ``sink``. Neither ends the replay.
    """
    from postlens.operators.archive import LINE_KEY, encode_lines

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            refused, seen = batch.where(F.col("reason").isNotNull()), Observation()
            (refused.select(*LINE_KEY, "line", "reason", "detail")
             .observe(seen, F.count(F.lit(1)).alias("lines"))
             .write.mode("overwrite").parquet(f"{rejected}/batch_id={batch_id}"))
            log.info("archive batch %s: %s lines refused", batch_id, seen.get["lines"])
            sink(batch.where(F.col("reason").isNull()), batch_id)
        finally:
            batch.unpersist()

    return _trigger(encode_lines(lines).writeStream.option("checkpointLocation", checkpoint)
                    .foreachBatch(publish), trigger).start()


def copy_topic(messages: DataFrame, path: str, checkpoint: str, trigger="available_now"):
    """Append the topic's rows, unchanged, to a Parquet folder (a topic subscriber)."""
    return _trigger(messages.writeStream.outputMode("append").format("parquet")
                    .option("checkpointLocation", checkpoint).option("path", path), trigger).start()


# Live views ------------------------------------------------------------------------


class UpdateLog:
    """``foreachBatch`` sink for Update / Complete mode: each batch's rows under its id.

    The current view is, per key, the row of the latest batch that emitted
    it (:func:`current_view`); in Complete mode that is simply the last batch.
    """

    def __init__(self, path: str):
        self.store = BatchStore(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store(batch, batch_id)


def latest_batch(spark, path: str) -> DataFrame:
    """The rows of the last batch of an :class:`UpdateLog` folder: a Complete-mode result.

    In Complete mode every batch holds the whole result, and a key can vanish
    from it (two sessions merging into one), so only the last batch counts.
    """
    return current_view(spark, path, [])


def current_view(spark, path: str, keys) -> DataFrame:
    """Latest emitted row per key of an :class:`UpdateLog` folder (Update mode)."""
    rows = read_store(spark, path)
    value_cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    if not keys:
        last = rows.agg(F.max("batch_id").alias("batch_id"))
        return rows.join(last, "batch_id").select(*value_cols)
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
            .select(*keys, "v.*"))


def _start_update(df: DataFrame, mode: str, path: str, checkpoint: str, trigger):
    refuse_foreign_store(df.sparkSession, path, checkpoint)
    return _trigger(df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                    .foreachBatch(UpdateLog(path)), trigger).start()


def live_trend(posts: DataFrame, path: str, checkpoint: str, grain: str = "1 hour",
               lateness: str = "1 hour", trigger="available_now"):
    """Hourly post counts on event time, one-hour lateness, Update mode.

    The watermark lets Spark evict a window's state once the watermark
    passes its end; posts older than the watermark may be dropped.
    """
    counts = (posts.where(F.col("timestamp").isNotNull())
              .withWatermark("timestamp", lateness)
              .groupBy(F.window("timestamp", grain).alias("w"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("bucket"), "n"))
    return _start_update(counts, "update", path, checkpoint, trigger)


def live_gauge(posts: DataFrame, path: str, checkpoint: str, trigger="available_now"):
    """The overall sentiment gauge, recomputed in Complete mode."""
    gauge = posts.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(label_score(F.col("sentiment")).cast("double")).alias("avg_score"))
    return _start_update(gauge, "complete", path, checkpoint, trigger)


def live_hashtag_counts(posts: DataFrame, path: str, checkpoint: str, trigger="available_now"):
    """Posts per hour and case-folded tag, Complete mode."""
    tags = (posts.where(F.col("timestamp").isNotNull())
            .select("timestamp", F.explode(post_tags(F.col("hashtags"))).alias("tag")))
    counts = (tags.groupBy(F.window("timestamp", "1 hour").alias("w"), "tag")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), "tag", "n"))
    return _start_update(counts, "complete", path, checkpoint, trigger)


def live_sentiment_trend(posts: DataFrame, path: str, checkpoint: str, trigger="available_now"):
    """Posts per UTC day and label, Complete mode."""
    counts = (posts.where(F.col("timestamp").isNotNull())
              .groupBy(F.window("timestamp", "1 day").alias("w"), "sentiment")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("bucket"), "sentiment", "n"))
    return _start_update(counts, "complete", path, checkpoint, trigger)


def live_keyword_matches(posts: DataFrame, keywords, path: str, checkpoint: str,
                         trigger="available_now"):
    """Posts matching watched keywords, appended as they arrive."""
    hits = keyword_search(posts, keywords).select("partition", "offset", "id", "text", "timestamp")
    return _trigger(hits.writeStream.outputMode("append").format("parquet")
                    .option("checkpointLocation", checkpoint).option("path", path), trigger).start()


def dedupe_by_id(posts: DataFrame, path: str, checkpoint: str, trigger="available_now"):
    """Each post id once for the whole run; the de-duplication state is checkpointed.

    Without a watermark the state keeps every id seen, which is what catches
    replays days later; its size grows with the number of distinct ids, so
    deployments use the RocksDB state store.
    """
    first = posts.dropDuplicates(["id"]).select("id", "partition", "offset", "text",
                                                "timestamp", "sentiment")
    return _trigger(first.writeStream.outputMode("append").format("parquet")
                    .option("checkpointLocation", checkpoint).option("path", path), trigger).start()


def live_user_sessions(posts: DataFrame, path: str, checkpoint: str, gap_seconds: int = 1800,
                       trigger="available_now"):
    """Each author's activity sessions kept current, Complete mode, no lateness limit.

    Posts less than ``gap_seconds`` apart share a session and ``session_end``
    is the last post plus the gap. Spark's session windows also join posts
    exactly one gap apart, so the window is one microsecond (the timestamp
    resolution) shorter than the gap and the microsecond is added back to
    the end. The state per author is one entry per session, not per post,
    so a prolific author costs as many entries as sessions.
    """
    window_us = gap_seconds * 1_000_000 - 1
    sessions = (posts.where(F.col("username").isNotNull() & F.col("timestamp").isNotNull())
                .groupBy("username",
                         F.session_window("timestamp", f"{window_us} microseconds").alias("s"))
                .agg(F.count(F.lit(1)).alias("n"))
                .select("username", F.col("s.start").alias("session_start"),
                        F.timestamp_micros(F.unix_micros("s.end") + 1).alias("session_end"), "n"))
    return _start_update(sessions, "complete", path, checkpoint, trigger)
