"""A document corpus turned into packed training sequences.

``STAGES`` are applied in order: toxic documents go, one document of each near-duplicate group
stays, documents that hold benchmark items go, personal data is replaced by its kind, and what is
left is packed. Every stage takes ``(spark, docs, root)`` and works on all documents that the
stage before kept. ``root`` is the folder of the other tables.
"""

from pyspark.sql import DataFrame, SparkSession

from postlens.llm.decontaminate import drop_leaks
from postlens.llm.packing import pack_documents
from postlens.llm.personal import redact_personal_data
from postlens.llm.simhash import keep_one_per_group
from postlens.llm.toxicity import drop_toxic
from postlens.settings import fresh_dir
from postlens.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, root, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return redact_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written to the shared folder."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
