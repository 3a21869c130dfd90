"""Readers for the tables a deployment keeps in one folder, as batch or stream.

Each table is ``<root>/<name>.parquet`` (a file or a folder of part files).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schemas import TOPIC_SCHEMA
from postlens.sources.files import count_files, is_file
from postlens.sources.sinks import subscriber_options


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table of the folder, as it is laid out."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema,
                 max_files_per_trigger: int = None) -> DataFrame:
    """Read one table of the folder as a file stream.

    A table written as a folder of part files is watched directly. The file
    source cannot watch a single file, so a one-file table is read by watching
    its folder with a glob that admits only that file.
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def files_per_trigger(spark: SparkSession, root: str, name: str, batches: int = 8) -> int:
    """A limit of files per trigger with which a table takes at most ``batches`` micro-batches.

    Planning, commit and the source's own log cost each micro-batch the same however little it reads,
    so their number must not grow with the folder. A file is mostly read by one task, and a batch ends
    with its slowest one while other cores wait. It therefore takes at least four files per core.
    """
    files = count_files(spark, table_path(root, name))
    return max(-(-files // batches), 4 * spark.sparkContext.defaultParallelism)


def read_topic(spark: SparkSession, root: str) -> DataFrame:
    """The message topic as a table with the stream source's seven columns."""
    return read_table(spark, root, "topic_messages").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields])


def stream_topic(spark: SparkSession, root: str, max_files_per_trigger: int = None) -> DataFrame:
    """The message topic dump folder as a stream with the topic source's columns."""
    return stream_table(spark, root, "topic_messages", TOPIC_SCHEMA, max_files_per_trigger)


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """The post topic of a Kafka cluster as a stream; options as in ``subscriber_options``."""
    return (spark.readStream.format("kafka")
            .options(**subscriber_options(bootstrap_servers, topic, **options)).load())
