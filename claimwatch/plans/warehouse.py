"""Warehouse reports and monitoring jobs over a folder of tables.

Each job takes the session and the folder holding the Parquet tables and returns a DataFrame;
jobs that also persist a result write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.functions.time import DEFAULT_AS_OF, DEFAULT_DAY
from claimwatch.operators import features as FE
from claimwatch.operators import reports as R
from claimwatch.session import run_dir
from claimwatch.sources.tables import read_table


def facts(spark, root) -> DataFrame:
    return read_table(spark, root, "claim_facts")


def errors(spark, root) -> DataFrame:
    return read_table(spark, root, "claim_errors")


def count_claims(spark: SparkSession, root: str) -> DataFrame:
    """Rows in the claims fact table and in the dead-letter table."""
    return R.count_claims(facts(spark, root), errors(spark, root))


def claims_in_window(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, since_days: float = 30,
                     until_days: float | None = None) -> DataFrame:
    """Stored claims processed in a trailing range ending at ``as_of``."""
    return R.claims_in_window(facts(spark, root), as_of, since_days, until_days)


def daily_volume(spark: SparkSession, root: str, min_count: int = 10) -> DataFrame:
    """Claims stored per day with every day shown; empty days fail, thin days warn."""
    return R.daily_volume(facts(spark, root), min_count)


def error_rate(spark: SparkSession, root: str, max_pct: float = 5.0) -> DataFrame:
    """Daily share of incoming claims that were dead-lettered."""
    return R.error_rate(facts(spark, root), errors(spark, root), max_pct)


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Daily claims by high-risk flag."""
    return R.risk_distribution(facts(spark, root))


def error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter error texts ranked by frequency."""
    return R.error_breakdown(errors(spark, root))


def data_quality_daily(spark: SparkSession, root: str, day=DEFAULT_DAY, out: str | None = None,
                       fail_on_error: bool = True) -> DataFrame:
    """The daily data-quality job: volume, error-rate and risk checks for ``day`` as one table.

    The report is written to a quality-report table partitioned by day (dynamic overwrite, so a
    rerun replaces that day only). A FAIL check raises after writing, unless ``fail_on_error`` is off.
    """
    report = R.quality_report(facts(spark, root), errors(spark, root), day)
    path = out or run_dir(spark, root, "quality_reports")
    (report.withColumn("report_day", F.lit(str(day)).cast("date")).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("report_day").parquet(path))
    written = spark.read.parquet(path).where(F.col("report_day") == F.lit(str(day)).cast("date")).drop("report_day")
    if fail_on_error and written.where(F.col("status") == "FAIL").limit(1).count():
        raise RuntimeError(f"data-quality check failed for {day}")
    return written


def latest_claims(spark: SparkSession, root: str, day=DEFAULT_DAY, limit: int = 100) -> DataFrame:
    """A day's claims, most recently processed first."""
    return R.latest_claims(facts(spark, root), day, limit)


def high_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Every flagged claim ordered by fraud score, no limit."""
    return R.high_risk_report(facts(spark, root))


def recent_claims(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, lookback_minutes: float = 60,
                  limit: int = 10) -> DataFrame:
    """Newest claims processed within the last hour, with minutes since processing."""
    return R.recent_claims(facts(spark, root), as_of, lookback_minutes, limit)


def latest_ingested(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Most recently ingested claims."""
    return R.latest_ingested(facts(spark, root), limit)


def latest_submitted(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    """Claims with the newest submission dates."""
    return R.latest_submitted(facts(spark, root), limit)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Claims and share per training label value."""
    return R.label_distribution(facts(spark, root))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and blank or placeholder values per fact column."""
    return R.missing_profile(facts(spark, root))


def fraud_trends_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Labelled fraud rate per provider region."""
    return R.fraud_trends_by_region(facts(spark, root))


def fraud_trends_by_procedure(spark: SparkSession, root: str) -> DataFrame:
    """Labelled fraud rate per procedure code."""
    return R.fraud_trends_by_procedure(facts(spark, root))


def approx_amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Weekly approximate amount percentiles for dashboards."""
    return R.approx_amount_percentiles(facts(spark, root))


def approx_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients per provider."""
    return R.approx_distinct_patients(facts(spark, root))


def new_fraud_count(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Frauds stored in the last seven days."""
    return R.new_fraud_count(facts(spark, root), as_of)


def training_readiness(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether the last thirty days can support retraining."""
    return R.training_readiness(facts(spark, root), as_of)


def capped_sample(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    """A repeatable sample of at most ``n`` whole fact rows."""
    return R.capped_sample(facts(spark, root), n)


def dedup_claims(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per claim (its earliest write) with its copy count; writes the deduplicated table."""
    claims = facts(spark, root)
    path = out or run_dir(spark, root, "claims_deduplicated")
    R.dedup_claims(claims).drop("copies").write.mode("overwrite").parquet(path)
    copies = claims.groupBy("claim_id").agg(F.count("*").alias("copies"))
    return (spark.read.parquet(path).select("claim_id", "processing_timestamp", "claim_status", "claim_amount")
            .join(copies, "claim_id"))


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every stored claim as the seven model features."""
    return FE.feature_rows(facts(spark, root))


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled, usable claims as training rows."""
    return FE.training_set(facts(spark, root))


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with exact-median and zero imputation."""
    return FE.impute_features(FE.training_set(facts(spark, root)))


def stratified_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact stratified train/test split of the training rows."""
    rows = FE.training_set(facts(spark, root))
    return FE.stratified_split(rows, "is_fraud", test_size, seed).select("claim_id", "is_fraud", "split")


def class_balance(spark: SparkSession, root: str, test_size: float = 0.2) -> DataFrame:
    """Rows, frauds and fraud rate for all usable rows, the train and test splits and after
    oversampling. The split and oversampling sizes follow exactly from the class counts."""
    rows = FE.training_set(facts(spark, root))
    c = rows.agg(F.count_if(F.col("is_fraud") == 1).alias("n1"), F.count_if(F.col("is_fraud") != 1).alias("n0"))
    t0, t1 = FE.split_quotas(F.col("n0"), F.col("n1"), test_size)
    q = c.select("n0", "n1", t0.alias("t0"), t1.alias("t1"))
    big = F.greatest("t0", "t1")
    stage = lambda name, frauds, non: F.struct(F.lit(name).alias("stage"), (frauds + non).cast("long").alias("rows"),
                                               frauds.cast("long").alias("frauds"), non.cast("long").alias("non_frauds"))
    rows_arr = F.array(stage("all", F.col("n1"), F.col("n0")), stage("train", F.col("t1"), F.col("t0")),
                       stage("test", F.col("n1") - F.col("t1"), F.col("n0") - F.col("t0")), stage("resampled", big, big))
    out = q.select(F.inline(rows_arr))
    return out.withColumn("fraud_rate", F.try_divide(F.col("frauds").cast("double"), F.col("rows")))


def weak_labels(spark: SparkSession, root: str, seed: int = 42, fraud_rate: float = 0.05) -> DataFrame:
    """Stored claims with seeded, noisy rule-based labels for experiments without real labels."""
    from claimwatch.operators.labels import weak_label
    return weak_label(facts(spark, root), seed, fraud_rate).select(
        "claim_id", "processing_timestamp", "weak_score", "weak_label")


# Reference SQL (DuckDB, tables as views named after them) stating what the jobs above return;
# tests compare each job with its statement.
AS_OF_SQL = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
UTC_DAY = "CAST({c} AT TIME ZONE 'UTC' AS DATE)"

COUNT_CLAIMS_SQL = """
SELECT (SELECT count(*) FROM claim_facts) AS claims, (SELECT count(*) FROM claim_errors) AS errors
"""

NEW_FRAUD_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE synthetic_label_is_fraud = 1) AS new_fraud_cases
FROM claim_facts WHERE processing_timestamp >= {AS_OF_SQL} - INTERVAL 7 DAY
"""

TRAINING_READINESS_SQL = f"""
WITH c AS (
  SELECT count(*) AS total_claims, count(*) FILTER (WHERE synthetic_label_is_fraud = 1) AS fraud_claims
  FROM claim_facts WHERE processing_timestamp >= {AS_OF_SQL} - INTERVAL 30 DAY)
SELECT total_claims, fraud_claims, total_claims >= 1000 AND fraud_claims >= 50 AS ready,
       CASE WHEN total_claims < 1000 THEN 'not_enough_claims' WHEN fraud_claims < 50 THEN 'not_enough_fraud' END AS reason
FROM c
"""

DAILY_VOLUME_SQL = f"""
WITH d AS (SELECT {UTC_DAY.format(c='processing_timestamp')} AS day, count(*) AS claims
           FROM claim_facts WHERE processing_timestamp IS NOT NULL GROUP BY 1),
     r AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT r.day, coalesce(d.claims, 0) AS claims,
       CASE WHEN coalesce(d.claims, 0) = 0 THEN 'FAIL' WHEN coalesce(d.claims, 0) < 10 THEN 'WARN' ELSE 'OK' END AS status
FROM r LEFT JOIN d USING (day)
"""

ERROR_RATE_SQL = f"""
WITH c AS (SELECT {UTC_DAY.format(c='processing_timestamp')} AS day, count(*) AS claims FROM claim_facts
           WHERE processing_timestamp IS NOT NULL GROUP BY 1),
     e AS (SELECT {UTC_DAY.format(c='error_timestamp')} AS day, count(*) AS errors FROM claim_errors
           WHERE error_timestamp IS NOT NULL GROUP BY 1),
     j AS (SELECT coalesce(c.day, e.day) AS day, coalesce(claims, 0) AS claims, coalesce(errors, 0) AS errors
           FROM c FULL OUTER JOIN e ON c.day = e.day)
SELECT day, claims, errors,
       CASE WHEN claims + errors = 0 THEN 0.0 ELSE 100.0 * errors / (errors + claims) END AS error_pct,
       CASE WHEN claims + errors = 0 THEN false ELSE 100.0 * errors / (errors + claims) > 5 END AS warning
FROM j
"""

RISK_DISTRIBUTION_SQL = f"""
SELECT {UTC_DAY.format(c='processing_timestamp')} AS day, high_risk_flag,
       CASE WHEN high_risk_flag THEN 'High Risk' ELSE 'Normal' END AS label, count(*) AS claims
FROM claim_facts WHERE processing_timestamp IS NOT NULL GROUP BY 1, 2
"""

ERROR_BREAKDOWN_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, error ASC) AS rank, error, count(*) AS errors,
       max(error_timestamp) AS last_seen
FROM claim_errors GROUP BY error
"""

DATA_QUALITY_DAILY_SQL = """
WITH c AS (SELECT count(*) AS claims, count(*) FILTER (WHERE high_risk_flag) AS high FROM claim_facts
           WHERE processing_timestamp >= TIMESTAMPTZ '2026-12-31 00:00:00+00'
             AND processing_timestamp < TIMESTAMPTZ '2027-01-01 00:00:00+00'),
     e AS (SELECT count(*) AS errors FROM claim_errors
           WHERE error_timestamp >= TIMESTAMPTZ '2026-12-31 00:00:00+00'
             AND error_timestamp < TIMESTAMPTZ '2027-01-01 00:00:00+00'),
     v AS (SELECT claims, high, errors,
                  CASE WHEN claims + errors = 0 THEN 0.0 ELSE 100.0 * errors / (errors + claims) END AS pct FROM c, e)
SELECT 'daily_volume' AS "check", CAST(claims AS DOUBLE) AS value,
       CASE WHEN claims = 0 THEN 'FAIL' WHEN claims < 10 THEN 'WARN' ELSE 'OK' END AS status FROM v
UNION ALL SELECT 'error_rate', pct, CASE WHEN pct > 5 THEN 'WARN' ELSE 'OK' END FROM v
UNION ALL SELECT 'high_risk_claims', CAST(high AS DOUBLE), 'INFO' FROM v
UNION ALL SELECT 'normal_claims', CAST(claims - high AS DOUBLE), 'INFO' FROM v
"""

LATEST_CLAIMS_SQL = """
SELECT row_number() OVER (ORDER BY processing_timestamp DESC, claim_id ASC) AS rank, claim_id, processing_timestamp,
       claim_amount, fraud_risk_score, high_risk_flag
FROM claim_facts
WHERE processing_timestamp >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND processing_timestamp < TIMESTAMPTZ '2027-01-01 00:00:00+00'
ORDER BY rank LIMIT 100
"""

RECENT_CLAIMS_SQL = f"""
SELECT row_number() OVER (ORDER BY processing_timestamp DESC, claim_id ASC) AS rank, claim_id, processing_timestamp,
       (epoch_us({AS_OF_SQL}) - epoch_us(processing_timestamp)) // 60000000 AS age_minutes,
       claim_amount, fraud_risk_score
FROM claim_facts
WHERE processing_timestamp >= {AS_OF_SQL} - INTERVAL 1 HOUR AND processing_timestamp <= {AS_OF_SQL}
ORDER BY rank LIMIT 10
"""

LATEST_SUBMITTED_SQL = """
SELECT row_number() OVER (ORDER BY submission_date DESC NULLS LAST, claim_id ASC, processing_timestamp ASC NULLS LAST) AS rank,
       claim_id, submission_date, claim_amount, claim_status
FROM claim_facts ORDER BY rank LIMIT 5
"""

LABEL_DISTRIBUTION_SQL = """
SELECT synthetic_label_is_fraud, count(*) AS claims,
       round(CAST(100.0 * count(*) / sum(count(*)) OVER () AS DECIMAL(18, 6)), 2)::DOUBLE AS pct
FROM claim_facts GROUP BY 1
"""

FRAUD_TRENDS_BY_REGION_SQL = """
SELECT provider_region, count(*) FILTER (WHERE synthetic_label_is_fraud IS NOT NULL) AS claims,
       count(*) FILTER (WHERE synthetic_label_is_fraud = 1) AS frauds,
       CAST(count(*) FILTER (WHERE synthetic_label_is_fraud = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE synthetic_label_is_fraud IS NOT NULL), 0) AS fraud_rate
FROM claim_facts GROUP BY 1
"""

FRAUD_TRENDS_BY_PROCEDURE_SQL = """
WITH x AS (SELECT DISTINCT rid, code, synthetic_label_is_fraud FROM (
             SELECT row_number() OVER () AS rid, unnest(procedure_codes) AS code, synthetic_label_is_fraud FROM claim_facts)
           WHERE code IS NOT NULL)
SELECT code AS procedure_code, count(*) FILTER (WHERE synthetic_label_is_fraud IS NOT NULL) AS claims,
       count(*) FILTER (WHERE synthetic_label_is_fraud = 1) AS frauds,
       CAST(count(*) FILTER (WHERE synthetic_label_is_fraud = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE synthetic_label_is_fraud IS NOT NULL), 0) AS fraud_rate
FROM x GROUP BY 1
"""

FEATURE_ROWS_SQL = """
SELECT claim_id, processing_timestamp, claim_amount, patient_age, days_to_submission,
       CASE WHEN claim_status = 'DENIED' THEN 1 ELSE 0 END AS status_denied,
       CASE WHEN claim_status = 'PAID' THEN 1 ELSE 0 END AS status_paid,
       CASE WHEN place_of_service = 'ER' THEN 1 ELSE 0 END AS is_er,
       CASE WHEN place_of_service = 'Inpatient' THEN 1 ELSE 0 END AS is_inpatient,
       synthetic_label_is_fraud AS label
FROM claim_facts
"""

TRAINING_SET_SQL = """
SELECT claim_id, claim_amount, patient_age, days_to_submission,
       CASE WHEN claim_status = 'DENIED' THEN 1 ELSE 0 END AS status_denied,
       CASE WHEN claim_status = 'PAID' THEN 1 ELSE 0 END AS status_paid,
       CASE WHEN place_of_service = 'ER' THEN 1 ELSE 0 END AS is_er,
       CASE WHEN place_of_service = 'Inpatient' THEN 1 ELSE 0 END AS is_inpatient,
       CASE WHEN synthetic_label_is_fraud = 1 THEN 1 ELSE 0 END AS is_fraud
FROM claim_facts
WHERE synthetic_label_is_fraud IS NOT NULL AND claim_amount IS NOT NULL AND patient_age IS NOT NULL
"""

CLASS_BALANCE_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE synthetic_label_is_fraud = 1) AS n1,
                  count(*) FILTER (WHERE synthetic_label_is_fraud <> 1) AS n0
           FROM claim_facts
           WHERE synthetic_label_is_fraud IS NOT NULL AND claim_amount IS NOT NULL AND patient_age IS NOT NULL),
     t AS (SELECT n0, n1, n0 + n1 AS n, (n0 + n1) - ((n0 + n1 + 4) // 5) AS tr FROM c),
     f AS (SELECT n0, n1, n, tr, tr * n0 // n AS a0, tr * n1 // n AS a1, (tr * n0) % n AS r0, (tr * n1) % n AS r1 FROM t),
     q AS (SELECT n0, n1,
                  a0 + CASE WHEN a0 + a1 < tr AND r1 < r0 THEN 1 ELSE 0 END AS t0,
                  a1 + CASE WHEN a0 + a1 < tr AND r1 >= r0 THEN 1 ELSE 0 END AS t1 FROM f),
     s AS (SELECT 'all' AS stage, n1 AS frauds, n0 AS non_frauds FROM q
           UNION ALL SELECT 'train', t1, t0 FROM q
           UNION ALL SELECT 'test', n1 - t1, n0 - t0 FROM q
           UNION ALL SELECT 'resampled', greatest(t0, t1), greatest(t0, t1) FROM q)
SELECT stage, frauds + non_frauds AS rows, frauds, non_frauds,
       CAST(frauds AS DOUBLE) / nullif(frauds + non_frauds, 0) AS fraud_rate
FROM s
"""

HIGH_RISK_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY fraud_risk_score DESC NULLS LAST, claim_id, processing_timestamp) AS rank,
       claim_id, fraud_risk_score, claim_amount, provider_region
FROM claim_facts WHERE high_risk_flag
"""

LATEST_INGESTED_SQL = """
SELECT row_number() OVER (ORDER BY ingest_ts DESC, claim_id, processing_timestamp ASC NULLS LAST) AS rank,
       claim_id, ingest_ts, claim_amount, patient_age, synthetic_label_is_fraud
FROM claim_facts WHERE ingest_ts IS NOT NULL ORDER BY rank LIMIT 20
"""
