"""Stores that are replaced as a whole, while others read them.

A store is a folder of numbered versions, each a complete table. A version counts once its marker
exists under ``_current``, an empty file that storage creates at once or not at all. Readers take the
highest marked version, so they see the old store or the new one, never a mixture, and a job that
breaks off leaves the old one in place. One job replaces a store at a time. Older versions stay until
their owner removes them.
"""

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.files import create_marker, list_names


def _versions(spark: SparkSession, store: str, markers: bool) -> list[int]:
    names = list_names(spark, f"{store}/_current" if markers else store)
    return [int(n.removeprefix("version=")) for n in names if n.startswith("version=")]


def current_version(spark: SparkSession, store: str) -> str | None:
    """The folder of the store's current version; None before the first."""
    marked = _versions(spark, store.rstrip("/"), markers=True)
    return f"{store.rstrip('/')}/version={max(marked)}" if marked else None


def replace_store(rows: DataFrame, store: str, partition_by=(), fmt: str = "parquet") -> str:
    """Write ``rows`` as the store's next version and switch readers to it; returns its folder.

    ``rows`` may be read from the store itself.
    """
    spark, store = rows.sparkSession, store.rstrip("/")
    number = max(_versions(spark, store, markers=False), default=0) + 1
    path = f"{store}/version={number}"
    rows.write.mode("errorifexists").partitionBy(*partition_by).format(fmt).save(path)
    create_marker(spark, f"{store}/_current/version={number}")
    return path


def read_current(spark: SparkSession, store: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """The rows of the store's current version."""
    path = current_version(spark, store)
    if path is None:
        raise ValueError(f"store {store} has no version yet")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.format(fmt).load(path)
