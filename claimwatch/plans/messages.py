"""Batch jobs over the raw claim message archive: decode, validate, enrich, conform, replay,
backfill, export and delivery audit."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimwatch.operators import messages as M
from claimwatch.session import checkpoint_root, run_dir
from claimwatch.sources.sinks import write_claims, write_errors, write_partitions
from claimwatch.sources.tables import read_messages, read_table

log = logging.getLogger(__name__)


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct message: usable JSON object or not, and its top-level keys."""
    return M.parse_messages(read_messages(spark, root))


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per parsable claim object: first failing validation check and the absent required keys."""
    return M.validate_messages(read_messages(spark, root))


def dead_letter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter rows for every message that cannot be stored."""
    classified = M.classify_messages(read_messages(spark, root))
    return M.dead_letter_rows(classified, F.col("publish_time")).select(
        "message_id", "claim_id", "error_code", "raw_message", "raw_claim")


def enrich_messages(spark: SparkSession, root: str) -> DataFrame:
    """Submission lag, heuristic risk score and flag per parsable claim object."""
    return M.enrich_messages(read_messages(spark, root))


def conform_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid claims on the 21 typed warehouse columns, stamped with their publish time."""
    classified = M.classify_messages(read_messages(spark, root))
    return M.conform_messages(classified, F.col("publish_time"))


def archive_id(messages: DataFrame) -> str:
    """A name for an archive by the messages in it: the same wherever it lies, another for any other archive."""
    found = messages.agg(F.count("*"), F.sum(F.xxhash64("message_id", "publish_time", "payload").cast("decimal(38,0)"))).first()
    return hashlib.sha1(str(tuple(found)).encode()).hexdigest()[:16]


def replay_ingest(spark: SparkSession, root: str, claims_path: str | None = None,
                  errors_path: str | None = None) -> DataFrame:
    """Re-run ingestion over the whole archive in batch and rewrite what it produces.

    Each message is stamped with its queue publish time, so the output is a pure function of
    the archive: rerunning rewrites the same (day, archive) partitions with the same rows.
    Partitions written by the live stream or from other archives are never touched.
    """
    checkpoint_root(spark)
    out = run_dir(spark, root, "replay_ingest")
    messages = read_messages(spark, root)
    batch = f"replay-{archive_id(messages)}"
    classified = M.classify_messages(messages).persist()
    write_claims(M.conform_messages(classified, F.col("publish_time")), claims_path or f"{out}/claims", batch)
    write_errors(M.dead_letter_rows(classified, F.col("publish_time")), errors_path or f"{out}/errors", batch)
    result = classified.select("message_id", "claim_id", F.col("error_code").isNull().alias("stored"), "error_code").checkpoint()
    classified.unpersist()
    return result


def load_history(spark: SparkSession, root: str, claims_path: str) -> tuple[DataFrame, int]:
    """Add an archive to a claims table without validation; the rows, keyed by message, and how many were written.

    Loading an archive again replaces its own rows; those of other archives stay.
    """
    messages = read_messages(spark, root)
    rows, written = M.backfill_rows(messages), Observation("backfill")
    write_claims(rows.observe(written, F.count("*").alias("rows")), claims_path, f"backfill-{archive_id(messages)}")
    return rows, int(written.get["rows"])


def backfill_history(spark: SparkSession, root: str, claims_path: str | None = None) -> DataFrame:
    """Bulk-load archived messages into the claims table without validation, and log how many rows were written."""
    path = claims_path or f"{run_dir(spark, root, 'backfill')}/claims"
    rows, written = load_history(spark, root, path)
    log.info("%d claims written to %s", written, path)
    return rows.select("message_id", "claim_id", "claim_amount", "days_to_submission", "processing_timestamp",
                       "fraud_risk_score", "high_risk_flag", "synthetic_label_is_fraud")


def export_claim_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored claims as JSON queue messages; the payloads are also written as text, one per line."""
    encoded = M.encode_messages(read_table(spark, root, "claim_facts"))
    path = out or f"{run_dir(spark, root, 'export')}/messages"
    encoded.select("payload").write.mode("overwrite").text(path)
    return encoded


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per day: deliveries, distinct messages, redeliveries and republished payloads."""
    return M.delivery_audit(read_messages(spark, root))
