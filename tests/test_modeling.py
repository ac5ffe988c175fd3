"""The modelling jobs from training to alerts, with a small forest, and the jobs that keep lasting records."""

import pytest
from pyspark.sql import functions as F

from claimwatch.functions.time import ts_lit
from claimwatch.operators import drift as DR
from claimwatch.plans import drift, operational
from claimwatch.sources.runs import last_run
from claimwatch.sources.tables import read_table
from tests.helpers import same_rows, spark_rows


def test_decision_log_agrees_with_single_runs(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    rows = {str(r.day): r for r in drift.retrain_decision_log(spark, sf001, log=log).withColumn("day", F.to_date("run_at")).collect()}
    assert len(rows) == 184
    facts = read_table(spark, sf001, "claim_facts")
    for day in ("2026-07-01", "2026-10-05", "2026-12-31"):
        at = f"{day}T08:00:00Z"
        known = facts.where(F.col("processing_timestamp") <= ts_lit(at))
        one, drifted = DR.retrain_decision(known, at).first(), DR.ks_drift(known, at).where("drift").count()
        assert (rows[day].retrain, rows[day].reason, rows[day].new_fraud_cases) == (one.retrain, one.reason, one.new_fraud_cases)
        assert rows[day].drifted_features == (None if one.reason == "insufficient_data" else drifted)
    assert drift.retrain_decision_log(spark, sf001, log=log).count() == 184


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_repeated_store_run_changes_nothing(spark, request, scale, tmp_path):
    root = request.getfixturevalue(scale)
    store = str(tmp_path / "store")
    first = spark_rows(operational.operational_store_run(spark, root, store=store))
    alerts = spark_rows(operational.stored(spark, store, "fraud_alerts"))
    assert len({r[0] for r in first}) == len(first) and any(r[1] for r in first)
    gone = read_table(spark, root, "claim_deletions").select("claim_id")
    for table in ("claim_registry", "diagnosis_codes", "procedure_codes"):
        assert operational.stored(spark, store, table).join(gone, "claim_id", "left_semi").isEmpty()
    runs = last_run(spark, store)
    assert same_rows(first, spark_rows(operational.operational_store_run(spark, root, store=store)))
    assert last_run(spark, store) == runs  # nothing was written
    assert same_rows(alerts, spark_rows(operational.stored(spark, store, "fraud_alerts")))
    patient = operational.stored(spark, store, "claim_registry").where("patient_id is not null").first().patient_id
    found = operational.patient_history(spark, root, ids=[patient], store=store).select("patient_id").distinct().collect()
    assert [r.patient_id for r in found] == [patient]
