"""Histories of patients and providers as of a given time, each job with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwatch.operators import history
from claimwatch.sources.tables import read_table


def alert_case_files(spark: SparkSession, root: str) -> DataFrame:
    """What an investigator should know of patient and provider when opening an alert."""
    return history.alert_case_files(read_table(spark, root, "fraud_alerts"), read_table(spark, root, "claim_registry"))


ALERT_CASE_FILES_SQL = """
WITH frauds AS (
    SELECT c.claim_id, c.patient_id, c.provider_id, min(a.resolution_timestamp) AS known
    FROM fraud_alerts a JOIN claim_registry c USING (claim_id)
    WHERE upper(trim(a.resolution)) = 'CONFIRMED_FRAUD' GROUP BY ALL),
opened AS (
    SELECT a.alert_id, a.alert_timestamp AS t, c.claim_id, c.patient_id, c.provider_id
    FROM fraud_alerts a JOIN claim_registry c USING (claim_id) WHERE a.investigated IS NOT TRUE),
patient AS (
    SELECT o.alert_id, count(c.claim_id) AS n, sum(c.claim_amount::DECIMAL(18, 2)) AS amount
    FROM opened o JOIN claim_registry c ON c.patient_id = o.patient_id AND c.claim_id != o.claim_id
        AND c.ingest_ts >= o.t - INTERVAL 90 DAY AND c.ingest_ts < o.t GROUP BY 1),
provider AS (
    SELECT o.alert_id, count(c.claim_id) AS n, sum(c.claim_amount::DECIMAL(18, 2)) AS amount
    FROM opened o JOIN claim_registry c ON c.provider_id = o.provider_id AND c.claim_id != o.claim_id
        AND c.ingest_ts >= o.t - INTERVAL 90 DAY AND c.ingest_ts < o.t GROUP BY 1)
SELECT o.alert_id, o.patient_id, o.provider_id,
    coalesce(p.n, 0), coalesce(p.amount, 0)::DOUBLE, coalesce(v.n, 0), coalesce(v.amount, 0)::DOUBLE,
    (SELECT count(*) FROM frauds f WHERE f.patient_id = o.patient_id AND f.known < o.t),
    (SELECT count(*) FROM frauds f WHERE f.provider_id = o.provider_id AND f.known < o.t)
FROM opened o LEFT JOIN patient p USING (alert_id) LEFT JOIN provider v USING (alert_id)
"""


def claim_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What earlier claims say about each stored claim's provider and patient, for training."""
    return history.claim_history_features(read_table(spark, root, "claim_facts"))


CLAIM_HISTORY_FEATURES_SQL = """
WITH labels AS (
    SELECT claim_id, max(synthetic_label_is_fraud) AS label FROM claim_facts GROUP BY 1),
claims AS (
    SELECT claim_id, processing_timestamp AS t, patient_id, provider_id, claim_amount::DECIMAL(18, 2) AS amount, label
    FROM claim_facts JOIN labels USING (claim_id) WHERE processing_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY processing_timestamp, claim_amount DESC, patient_id, provider_id) = 1),
provider AS (
    SELECT c.claim_id, count(*) AS n, count(e.label) AS labelled, count(*) FILTER (e.label = 1) AS frauds
    FROM claims c JOIN claims e ON e.provider_id = c.provider_id AND e.t < c.t GROUP BY 1),
patient AS (
    SELECT c.claim_id, count(*) AS n, sum(e.amount) AS amount, count(DISTINCT e.provider_id) AS providers
    FROM claims c JOIN claims e ON e.patient_id = c.patient_id AND e.t < c.t AND e.t >= c.t - INTERVAL 30 DAY GROUP BY 1)
SELECT c.claim_id, coalesce(v.n, 0), CASE WHEN v.labelled > 0 THEN v.frauds / v.labelled END,
    coalesce(p.n, 0), coalesce(p.amount, 0)::DOUBLE, coalesce(p.providers, 0)
FROM claims c LEFT JOIN provider v USING (claim_id) LEFT JOIN patient p USING (claim_id)
"""
