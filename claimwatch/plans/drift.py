"""Drift monitoring and the retraining decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.functions.time import DEFAULT_AS_OF, date_lit
from claimwatch.operators import drift as DR
from claimwatch.session import shared_dir
from claimwatch.sources.tables import read_if_exists, read_table


def drift_windows(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows in the baseline and recent periods and whether both suffice."""
    return DR.drift_windows(read_table(spark, root, "claim_facts"), as_of)


def ks_drift(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Two-sample KS drift test per model feature."""
    return DR.ks_drift(read_table(spark, root, "claim_facts"), as_of)


def retrain_decision(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether drift or new frauds call for retraining."""
    return DR.retrain_decision(read_table(spark, root, "claim_facts"), as_of)


def retrain_decision_log(spark: SparkSession, root: str, first_day: str = "2026-07-01", last_day: str = "2026-12-31",
                         log: str | None = None) -> DataFrame:
    """Record the retraining decision of every day in a lasting log, and return the log for these days.

    A day that was logged before keeps its record.
    """
    log = log or shared_dir(spark, root, "retrain_decisions")
    new = DR.retrain_history(read_table(spark, root, "claim_facts"), first_day, last_day)
    logged = read_if_exists(lambda: spark.read.parquet(log))
    if logged is not None:
        new = new.join(logged.select("run_at"), "run_at", "left_anti")
    new.coalesce(1).write.mode("append").parquet(log)  # one row per day
    return spark.read.parquet(log).where(F.to_date("run_at").between(date_lit(first_day), date_lit(last_day)))


# Reference SQL (DuckDB) for the period sizes.
DRIFT_WINDOWS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE processing_timestamp >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 60 DAY
                            AND processing_timestamp <= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 30 DAY) AS b,
         count(*) FILTER (WHERE processing_timestamp >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 7 DAY) AS r
  FROM claim_facts)
SELECT 'baseline' AS period, b AS rows, b >= 100 AND r >= 100 AS sufficient FROM c
UNION ALL SELECT 'recent', r, b >= 100 AND r >= 100 FROM c
"""
