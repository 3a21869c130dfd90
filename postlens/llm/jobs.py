"""The training-data operators applied to a folder of tables, one job each.

Every job takes ``(spark, folder)`` and reads whole tables: ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    byte_pairs,
    clusters,
    decontaminate,
    packing,
    personal,
    ppm,
    quality,
    repeats,
    simhash,
    token_matrix,
    toxicity,
    whitening,
)
from postlens.sources.tables import read_table


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, fitted on two thirds of the labels."""
    return toxicity.score_documents(read_table(spark, root, "documents"),
                                    read_table(spark, root, "labels"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document by fingerprints within three bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document, by its language's and source's thresholds."""
    return quality.apply_quality_rules(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal.find_personal_data(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontaminate.find_leaks(read_table(spark, root, "documents"),
                                    read_table(spark, root, "benchmark"))


def token_matrices(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of 1,024 token ids."""
    return token_matrix.pack_token_rows(read_table(spark, root, "documents"))


def text_log_probability(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a byte model and a word baseline."""
    return ppm.score_documents(read_table(spark, root, "documents"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without substrings that occur twice in the corpus."""
    return repeats.remove_repeats(read_table(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds of exact k-means."""
    return clusters.cluster_vectors(read_table(spark, root, "embeddings"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 16 directions of largest variance, each scaled to variance one."""
    return whitening.whiten_vectors(read_table(spark, root, "embeddings"))


def byte_pair_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    ids = F.col("ids")
    coded = read_table(spark, root, "documents").select(
        "doc_id", byte_pairs.token_ids(F.col("text")).alias("ids"))
    return coded.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.token_bytes(ids), 256).alias("decoded_sha256"))
