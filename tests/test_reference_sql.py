"""Each job equals its reference SQL run on DuckDB over the same tables (regular and odd data)."""

import pytest

from claimwatch.plans import drift, evaluation, history, modeling, monitoring, operational, warehouse
from tests.helpers import duck_rows, same_rows, spark_rows

PAIRS = [
    (warehouse.count_claims, warehouse.COUNT_CLAIMS_SQL),
    (warehouse.new_fraud_count, warehouse.NEW_FRAUD_COUNT_SQL),
    (warehouse.training_readiness, warehouse.TRAINING_READINESS_SQL),
    (warehouse.daily_volume, warehouse.DAILY_VOLUME_SQL),
    (warehouse.error_rate, warehouse.ERROR_RATE_SQL),
    (warehouse.risk_distribution, warehouse.RISK_DISTRIBUTION_SQL),
    (warehouse.error_breakdown, warehouse.ERROR_BREAKDOWN_SQL),
    (warehouse.data_quality_daily, warehouse.DATA_QUALITY_DAILY_SQL),
    (warehouse.latest_claims, warehouse.LATEST_CLAIMS_SQL),
    (warehouse.high_risk_report, warehouse.HIGH_RISK_REPORT_SQL),
    (warehouse.recent_claims, warehouse.RECENT_CLAIMS_SQL),
    (warehouse.latest_ingested, warehouse.LATEST_INGESTED_SQL),
    (warehouse.latest_submitted, warehouse.LATEST_SUBMITTED_SQL),
    (warehouse.label_distribution, warehouse.LABEL_DISTRIBUTION_SQL),
    (warehouse.fraud_trends_by_region, warehouse.FRAUD_TRENDS_BY_REGION_SQL),
    (warehouse.fraud_trends_by_procedure, warehouse.FRAUD_TRENDS_BY_PROCEDURE_SQL),
    (warehouse.feature_rows, warehouse.FEATURE_ROWS_SQL),
    (warehouse.training_set, warehouse.TRAINING_SET_SQL),
    (warehouse.class_balance, warehouse.CLASS_BALANCE_SQL),
    (operational.claim_lookup, operational.CLAIM_LOOKUP_SQL),
    (operational.patient_history, operational.PATIENT_HISTORY_SQL),
    (operational.provider_history, operational.PROVIDER_HISTORY_SQL),
    (operational.claims_by_status, operational.CLAIMS_BY_STATUS_SQL),
    (operational.top_high_risk, operational.TOP_HIGH_RISK_SQL),
    (operational.active_alerts, operational.ACTIVE_ALERTS_SQL),
    (operational.claim_alerts, operational.CLAIM_ALERTS_SQL),
    (operational.provider_rollup, operational.PROVIDER_ROLLUP_SQL),
    (operational.providers_by_risk, operational.PROVIDERS_BY_RISK_SQL),
    (operational.risk_tiers, operational.RISK_TIERS_SQL),
    (operational.review_route, operational.REVIEW_ROUTE_SQL),
    (operational.diagnosis_code_rows, operational.DIAGNOSIS_CODE_ROWS_SQL),
    (operational.procedure_code_rows, operational.PROCEDURE_CODE_ROWS_SQL),
    (operational.delete_claims, operational.DELETE_CLAIMS_SQL),
    (operational.alert_worklist, operational.ALERT_WORKLIST_SQL),
    (evaluation.rule_confusion_matrix, evaluation.RULE_CONFUSION_MATRIX_SQL),
    (evaluation.rule_roc_auc, evaluation.RULE_ROC_AUC_SQL),
    (evaluation.rule_threshold_report, evaluation.RULE_THRESHOLD_REPORT_SQL),
    (drift.drift_windows, drift.DRIFT_WINDOWS_SQL),
    (modeling.serving_features, modeling.SERVING_FEATURES_SQL),
    (monitoring.ingest_latency_daily, monitoring.INGEST_LATENCY_DAILY_SQL),
    (monitoring.provider_anomaly_weekly, monitoring.PROVIDER_ANOMALY_WEEKLY_SQL),
    (monitoring.false_positive_trends, monitoring.FALSE_POSITIVE_TRENDS_SQL),
    (monitoring.duplicate_billing_pairs, monitoring.DUPLICATE_BILLING_PAIRS_SQL),
    (monitoring.patient_overuse, monitoring.PATIENT_OVERUSE_SQL),
    (history.alert_case_files, history.ALERT_CASE_FILES_SQL),
    (history.claim_history_features, history.CLAIM_HISTORY_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, scale):
    from tests.conftest import data_dir
    root = data_dir(scale)
    got = spark_rows(job(spark, root))
    want = duck_rows(sql, root)
    assert len(got) == len(want)
    assert same_rows(got, want)
