"""Evaluation of the heuristic rule score that the stream job stores, against the fraud label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwatch.operators import metrics as MT
from claimwatch.sources.tables import read_table

# Thresholds of the rule precision/recall sweep: 0.1, 0.2, ..., 0.9.
SWEEP = [round(0.1 * i, 1) for i in range(1, 10)]


def _scored(spark, root) -> DataFrame:
    return MT.rule_scored(read_table(spark, root, "claim_facts"))


def rule_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the rule score at thresholds 0.5 (>) and 0.3 (>=)."""
    return MT.confusion(_scored(spark, root))


def rule_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1, support, accuracy and averages of the rule score."""
    return MT.classification_report(MT.confusion(_scored(spark, root)))


def rule_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the rule score (ties count half)."""
    return MT.roc_auc(_scored(spark, root))


def rule_threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the rule score over thresholds 0.1 to 0.9."""
    return MT.threshold_report(_scored(spark, root), SWEEP)


def weekly_auc_drop(spark: SparkSession, root: str, baseline_auc: float = 0.5966) -> DataFrame:
    """Weekly rule-score AUC, flagging weeks more than 10% below the baseline."""
    return MT.weekly_auc_drop(read_table(spark, root, "claim_facts"), baseline_auc)


# Reference SQL (DuckDB) for the rule evaluations.
RULE_SCORED_SQL = """
SELECT round(least(
         CASE WHEN claim_amount > 5000 THEN 0.3 ELSE 0 END
       + CASE WHEN patient_age < 2 AND claim_amount > 10000 THEN 0.4 ELSE 0 END
       + CASE WHEN days_to_submission > 60 THEN 0.2 ELSE 0 END, 1.0), 1) AS score,
       CASE WHEN synthetic_label_is_fraud = 1 THEN 1 ELSE 0 END AS actual, processing_timestamp
FROM claim_facts
WHERE synthetic_label_is_fraud IS NOT NULL AND claim_amount IS NOT NULL AND patient_age IS NOT NULL
"""

RULE_CONFUSION_MATRIX_SQL = f"""
WITH s AS ({RULE_SCORED_SQL})
SELECT 0.5 AS threshold, count(*) FILTER (WHERE actual = 0 AND NOT score > 0.5) AS tn,
       count(*) FILTER (WHERE actual = 0 AND score > 0.5) AS fp, count(*) FILTER (WHERE actual = 1 AND NOT score > 0.5) AS fn,
       count(*) FILTER (WHERE actual = 1 AND score > 0.5) AS tp FROM s
UNION ALL
SELECT 0.3, count(*) FILTER (WHERE actual = 0 AND NOT score >= 0.3), count(*) FILTER (WHERE actual = 0 AND score >= 0.3),
       count(*) FILTER (WHERE actual = 1 AND NOT score >= 0.3), count(*) FILTER (WHERE actual = 1 AND score >= 0.3) FROM s
"""

RULE_ROC_AUC_SQL = f"""
WITH s AS ({RULE_SCORED_SQL}),
     p AS (SELECT score, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg FROM s GROUP BY 1),
     c AS (SELECT score, pos, neg, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM p)
SELECT sum(pos) AS positives, sum(neg) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM c
"""

RULE_THRESHOLD_REPORT_SQL = f"""
WITH s AS ({RULE_SCORED_SQL}),
     t AS (SELECT round(0.1 * i, 1) AS threshold FROM range(1, 10) r(i)),
     m AS (SELECT threshold, count(*) FILTER (WHERE actual = 1 AND score >= threshold) AS tp,
                  count(*) FILTER (WHERE actual = 0 AND score >= threshold) AS fp,
                  count(*) FILTER (WHERE actual = 1 AND NOT score >= threshold) AS fn,
                  count(*) FILTER (WHERE actual = 0 AND NOT score >= threshold) AS tn
           FROM t, s GROUP BY threshold)
SELECT threshold, tp, fp, fn, tn, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall
FROM m
"""
