"""Jobs over the JSON-lines archive table (``post_archive``: file_name, line_no, line)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import archive
from postlens.operators.decode import decode_frame
from postlens.settings import fresh_dir
from postlens.sources.tables import read_table, read_topic

log = logging.getLogger(__name__)


def _lines(spark, root):
    return read_table(spark, root, "post_archive")


def archive_validate(spark: SparkSession, root: str) -> DataFrame:
    return archive.valid_lines(_lines(spark, root))


def archive_rejects(spark: SparkSession, root: str) -> DataFrame:
    return archive.rejected_lines(_lines(spark, root))


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    return archive.scan_records(_lines(spark, root))


def archive_count(spark: SparkSession, root: str) -> DataFrame:
    return archive.count_lines(_lines(spark, root))


def message_encode(spark: SparkSession, root: str) -> DataFrame:
    return archive.encode_messages(_lines(spark, root))


def ingest_archive(lines: DataFrame, out_dir: str) -> dict:
    """Validate an archive once and write accepted records and quarantined lines.

    One pass parses and checks every line and writes a single table
    partitioned by ``status``: ``accepted`` rows carry the typed record,
    ``rejected`` rows the raw line with its reason. The rejected lines are then
    written once more on their own, as the quarantine table. Logs and returns
    the total, accepted and rejected counts, with the tables' paths.
    """
    checked = archive.validate_lines(lines)
    accepted = F.col("reason").isNull()
    out = checked.select(
        *archive.LINE_KEY,
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(accepted, F.struct(*archive.typed_record(F.col("rec")))).alias("record"),
        F.when(~accepted, F.col("line")).alias("line"),
        "reason", "detail")
    out = out.select(*archive.LINE_KEY, "status", "record.*", "line", "reason", "detail")
    out.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    spark = lines.sparkSession
    counts = spark.read.schema(out.schema).parquet(out_dir).groupBy("status").count().collect()
    by_status = {r["status"]: r["count"] for r in counts}
    acc, rej = by_status.get("accepted", 0), by_status.get("rejected", 0)
    quarantine = f"{out_dir}-rejected"
    (spark.read.schema(out.schema).parquet(out_dir).where("status = 'rejected'")
     .select(*archive.LINE_KEY, "line", "reason", "detail").write.mode("overwrite").parquet(quarantine))
    log.info("archive: %s lines, %s accepted, %s rejected (see %s)", acc + rej, acc, rej, quarantine)
    return {"accepted": f"{out_dir}/status=accepted", "rejected": quarantine,
            "lines": acc + rej, "valid": acc, "rejected_count": rej,
            "folder": out_dir, "schema": out.schema}


def accepted_records(spark: SparkSession, report: dict) -> DataFrame:
    """The accepted rows of an ingest run; none if every line was rejected."""
    return (spark.read.schema(report["schema"]).parquet(report["folder"])
            .where("status = 'accepted'").drop("status"))


def archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the archive into accepted and quarantine tables; return the accepted rows."""
    report = ingest_archive(_lines(spark, root), fresh_dir(spark, "archive-ingest"))
    accepted = accepted_records(spark, report)
    return accepted.select(
        *archive.LINE_KEY, "id", "id_str", "created_at", "text", "truncated", "source",
        F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name"),
        F.col("user.location").alias("user_location"))


def archive_topic_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """(id, in_archive, in_topic): valid archive lines and topic messages per post id.

    Each side is counted per id first (partial aggregation), so the full
    outer join meets at most one row per id from each side.
    """
    records = archive.scan_records(_lines(spark, root))
    in_archive = (records.where(F.col("id_str").isNotNull()).groupBy(F.col("id_str").alias("id"))
                  .agg(F.count(F.lit(1)).alias("in_archive")))
    decoded = decode_frame(read_topic(spark, root), keep=())
    in_topic = (decoded.where(F.col("id_str").isNotNull()).groupBy(F.col("id_str").alias("id"))
                .agg(F.count(F.lit(1)).alias("in_topic")))
    return (in_archive.join(in_topic, "id", "full_outer")
            .select("id", F.coalesce("in_archive", F.lit(0)).alias("in_archive"),
                    F.coalesce("in_topic", F.lit(0)).alias("in_topic")))
