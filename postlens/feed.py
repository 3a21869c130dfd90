"""The document feed as a program: ``python -m postlens.feed --help``.

It subscribes to the message topic from the earliest offset, enriches every message and appends each
micro-batch to the document collection, until SIGTERM, Ctrl-C or a stop file ends it. The query then
finishes its current batch, and the session closes. Started again with the same checkpoint, the feed
goes on where it stopped.
"""

import argparse
import logging

from pyspark.sql import SparkSession

from postlens.functions.sentiment import Lexicon
from postlens.sources.tables import read_table, stream_topic, subscribe
from postlens.streaming.control import run_until_stopped, stop_on_file, stop_on_signal
from postlens.streaming.jobs import feed_to_documents


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postlens.feed", description=__doc__.split("\n\n")[1])
    parser.add_argument("tables", help="folder with sentiment_lexicon.parquet, and with "
                        "topic_messages.parquet unless --servers is given")
    parser.add_argument("documents", help="folder of the document collection")
    parser.add_argument("checkpoint", help="folder of the feed's progress, its own for each feed")
    parser.add_argument("--servers", help="Kafka brokers to read the topic from")
    parser.add_argument("--topic", default="social-posts")
    parser.add_argument("--interval", default="10 seconds", help="time between micro-batches")
    parser.add_argument("--files-per-batch", type=int, help="most topic files in a micro-batch")
    parser.add_argument("--on-error", choices=("fail", "skip"), default="fail",
                        help="what a failed write does to the feed")
    parser.add_argument("--stop-file", help="the feed stops once this file exists")
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Feed documents until a stop is asked for; returns whether one was."""
    topic = (subscribe(spark, options.servers, options.topic) if options.servers
             else stream_topic(spark, options.tables, options.files_per_batch))
    lexicon = Lexicon.from_table(read_table(spark, options.tables, "sentiment_lexicon"))
    by_file = stop_on_file(spark, options.stop_file) if options.stop_file else lambda: False
    with stop_on_signal() as by_signal:
        query = feed_to_documents(topic, lexicon, options.documents, options.checkpoint,
                                  trigger=options.interval, on_error=options.on_error)
        return run_until_stopped(query, lambda: by_signal() or by_file())


def main() -> None:
    options = arguments().parse_args()
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("postlens-feed").getOrCreate()
    try:
        run(spark, options)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
