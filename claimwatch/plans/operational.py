"""Investigator queries and keyed maintenance jobs on the operational store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.functions.time import DEFAULT_AS_OF
from claimwatch.operators import operational as O
from claimwatch.schemas import ALERT_COLUMNS, REGISTRY_COLUMNS
from claimwatch.session import checkpoint_root, run_dir, shared_dir
from claimwatch.sources.runs import last_run, read_runs, write_run
from claimwatch.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def claim_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Registry records of every claim that has an alert."""
    return O.claim_lookup(_t(spark, root, "claim_registry"), _t(spark, root, "fraud_alerts"))


def patient_history(spark: SparkSession, root: str, limit: int = 100, ids: list[str] | None = None,
                    store: str | None = None) -> DataFrame:
    """The most recent claims of each patient, or of those in ``ids``, as given or as now in ``store``."""
    registry = _t(spark, root, "claim_registry") if store is None else stored(spark, store, "claim_registry")
    return O.patient_history(registry if ids is None else registry.where(F.col("patient_id").isin(ids)), limit)


def provider_history(spark: SparkSession, root: str, limit: int = 100, ids: list[str] | None = None,
                     store: str | None = None) -> DataFrame:
    """The newest claims of each provider, or of those in ``ids``, as given or as now in ``store``."""
    registry = _t(spark, root, "claim_registry") if store is None else stored(spark, store, "claim_registry")
    return O.provider_history(registry if ids is None else registry.where(F.col("provider_id").isin(ids)), limit)


def claims_by_status(spark: SparkSession, root: str, status: str = "DENIED", limit: int = 100) -> DataFrame:
    """Newest claims in one status."""
    return O.claims_by_status(_t(spark, root, "claim_registry"), status, limit)


def top_high_risk(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Which claims an investigator should open first."""
    return O.top_high_risk(_t(spark, root, "claim_registry"), limit)


def active_alerts(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Newest uninvestigated alerts."""
    return O.active_alerts(_t(spark, root, "fraud_alerts"), limit)


def claim_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of every registered claim, newest first."""
    return O.claim_alerts(_t(spark, root, "fraud_alerts"), _t(spark, root, "claim_registry"))


def alert_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Open alerts with claim, provider and patient details in priority order."""
    return O.alert_worklist(_t(spark, root, "fraud_alerts"), _t(spark, root, "claim_registry"),
                            _t(spark, root, "providers"), _t(spark, root, "patients"))


def risk_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Risk level and fraud decision of each registered claim's stored score."""
    return O.risk_tiers(_t(spark, root, "claim_registry"))


def review_route(spark: SparkSession, root: str) -> DataFrame:
    """Review routing of each registered claim."""
    return O.review_route(_t(spark, root, "claim_registry"))


def providers_by_risk(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Providers ranked by stored risk score and volume."""
    return O.providers_by_risk(_t(spark, root, "providers"), limit)


def diagnosis_code_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keyed diagnosis-code child rows of every stored claim."""
    return O.diagnosis_rows(_t(spark, root, "claim_facts"))


def procedure_code_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keyed procedure-code child rows of every stored claim."""
    return O.procedure_rows(_t(spark, root, "claim_facts"))


def open_store(spark: SparkSession, root: str, folder: str) -> str:
    """A folder for an operational store, which begins with the registry and the alerts in ``root``.

    Claims, their codes and deletions are only ever added. An alert that changes is added again, and
    its newest row counts.
    """
    if last_run(spark, folder) < 0:
        write_run(spark, folder, {name: _t(spark, root, name) for name in ("claim_registry", "fraud_alerts")})
    return folder


def operational_store(spark: SparkSession, root: str) -> str:
    """The lasting store of the tables in ``root``, which every job and lookup may share."""
    return open_store(spark, root, shared_dir(spark, root, "operational_store"))


def stored(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """A store's table as it is now: claims and codes without deleted claims, alerts by their newest row."""
    rows = read_runs(spark, store, table)
    if rows is None or table == "deleted_claims":
        return rows
    if table == "fraud_alerts":
        newest = rows.groupBy("alert_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c not in ("alert_id", "run")]), "run").alias("a"))
        return newest.select("alert_id", "a.*").select(*ALERT_COLUMNS)
    deleted = read_runs(spark, store, "deleted_claims")
    return (rows if deleted is None else rows.join(deleted, "claim_id", "left_anti")).drop("run")


def kept_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A job's report as it was before the job changed the tables that it comes from."""
    checkpoint_root(spark)
    return df.checkpoint()


def create_alerts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Open a HIGH_RISK_SCORE alert for each flagged claim without one and append them to the
    alerts table. Running again on the same store finds the new alerts and adds nothing."""
    store = open_store(spark, root, store or run_dir(spark, root, "alerts_store"))
    new = kept_report(spark, O.create_alerts(stored(spark, store, "claim_registry"), stored(spark, store, "fraud_alerts"), as_of))
    if not new.isEmpty():
        write_run(spark, store, {"fraud_alerts": new.select(*ALERT_COLUMNS)})
    return new


def resolve_alerts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Apply investigator updates: alerts that change are added anew, beside the updates of unknown
    alerts for follow-up. Returns all alerts as they are then."""
    store = open_store(spark, root, store or run_dir(spark, root, "alerts_store"))
    alerts = stored(spark, store, "fraud_alerts")
    snapshot, unknown = O.resolve_alerts(alerts, _t(spark, root, "alert_updates"), as_of)
    changed = kept_report(spark, snapshot.select(*ALERT_COLUMNS).exceptAll(alerts))
    if not changed.isEmpty():
        write_run(spark, store, {"fraud_alerts": changed, "unknown_alert_updates": unknown})
    return stored(spark, store, "fraud_alerts").select("alert_id", "investigated", "investigator_id", "resolution",
                                                       "resolution_timestamp", "last_updated")


def delete_claims(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Remove requested claims and their code rows; alerts stay. Only the deleted ids are written: readers
    leave out the claims and codes that have them, and a later insert does not bring them back."""
    store = open_store(spark, root, store or run_dir(spark, root, "registry_store"))
    done = kept_report(spark, O.delete_claims(_t(spark, root, "claim_deletions"), stored(spark, store, "claim_registry"), stored(spark, store, "fraud_alerts")))
    gone = done.where("found").select("claim_id")
    if not gone.isEmpty():
        write_run(spark, store, {"deleted_claims": gone})
    return done


def provider_rollup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Recompute provider counters and risk score from the registry and write the refreshed master."""
    refreshed = O.provider_rollup(_t(spark, root, "providers"), _t(spark, root, "claim_registry"), as_of)
    path = out or f"{run_dir(spark, root, 'provider_rollup')}/providers"
    refreshed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("provider_id", "total_claims", "flagged_claims", "risk_score", "last_updated")


def patient_rollup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Recompute patient totals and demographics from the registry and write the refreshed master."""
    refreshed = O.patient_rollup(_t(spark, root, "patients"), _t(spark, root, "claim_registry"), as_of)
    path = out or f"{run_dir(spark, root, 'patient_rollup')}/patients"
    refreshed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("patient_id", "total_claims", "total_claim_amount", "high_risk_claims",
                                           "patient_age", "patient_gender", "last_updated")


def insert_operational_claims(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                              store: str | None = None) -> DataFrame:
    """Insert warehouse claims into the keyed registry, refusing existing keys, in-batch repeats,
    missing required values and over-long fields.

    Accepted claims, their diagnosis and procedure rows appear together; the
    returned table lists every claim with its decision (rejected ones with their reason).
    """
    store = open_store(spark, root, store or run_dir(spark, root, "registry_store"))
    taken, deleted = stored(spark, store, "claim_registry").select("claim_id"), stored(spark, store, "deleted_claims")
    if deleted is not None:
        taken = taken.union(deleted.select("claim_id"))
    decisions = kept_report(spark, O.insert_claims(_t(spark, root, "claim_facts"), taken, as_of))
    accepted = decisions.where("accepted").select("row.*")
    if not accepted.isEmpty():
        write_run(spark, store, {"claim_registry": accepted.select(*REGISTRY_COLUMNS), "diagnosis_codes": O.diagnosis_rows(accepted),
                                 "procedure_codes": O.procedure_rows(accepted)})
    return decisions.select("claim_id", "accepted", "reason", "last_updated")


def operational_store_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          store: str | None = None) -> DataFrame:
    """The daily run over the lasting store: insert new claims, open alerts, apply investigators'
    updates, remove deleted claims. Returns each claim left in the store, whether it was ``added``
    to the given registry, and its alerts. A repeated run leaves the same claims and alerts."""
    store = open_store(spark, root, store) if store else operational_store(spark, root)
    insert_operational_claims(spark, root, as_of, store)
    create_alerts(spark, root, as_of, store)
    resolve_alerts(spark, root, as_of, store)
    delete_claims(spark, root, store)
    return O.store_summary(stored(spark, store, "claim_registry"), stored(spark, store, "fraud_alerts"), _t(spark, root, "claim_registry"))


# Reference SQL (DuckDB, tables as views named after them) for the lookups above.
CLAIM_LOOKUP_SQL = """
SELECT claim_id, patient_id, provider_id, claim_amount, fraud_risk_score, high_risk_flag, claim_status
FROM claim_registry WHERE claim_id IN (SELECT claim_id FROM fraud_alerts)
"""

PATIENT_HISTORY_SQL = """
SELECT * FROM (
  SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY service_date DESC NULLS LAST, claim_id) AS rank,
         claim_id, claim_amount, service_date, fraud_risk_score, high_risk_flag
  FROM claim_registry) WHERE rank <= 100
"""

PROVIDER_HISTORY_SQL = """
SELECT * FROM (
  SELECT provider_id, row_number() OVER (PARTITION BY provider_id ORDER BY submission_date DESC NULLS LAST, claim_id) AS rank,
         claim_id, patient_id, claim_amount, submission_date, claim_status, fraud_risk_score
  FROM claim_registry) WHERE rank <= 100
"""

CLAIMS_BY_STATUS_SQL = """
SELECT row_number() OVER (ORDER BY submission_date DESC NULLS LAST, claim_id) AS rank,
       claim_id, patient_id, provider_id, claim_amount, submission_date
FROM claim_registry WHERE claim_status = 'DENIED' ORDER BY rank LIMIT 100
"""

TOP_HIGH_RISK_SQL = """
SELECT row_number() OVER (ORDER BY fraud_risk_score DESC NULLS LAST, claim_id) AS rank,
       claim_id, patient_id, provider_id, claim_amount, fraud_risk_score, submission_date
FROM claim_registry WHERE high_risk_flag ORDER BY rank LIMIT 100
"""

ACTIVE_ALERTS_SQL = """
SELECT row_number() OVER (ORDER BY alert_timestamp DESC, alert_id) AS rank,
       alert_id, claim_id, alert_timestamp, alert_type, severity, fraud_score, reason
FROM fraud_alerts WHERE investigated = false ORDER BY rank LIMIT 100
"""

CLAIM_ALERTS_SQL = """
SELECT claim_id, row_number() OVER (PARTITION BY claim_id ORDER BY alert_timestamp DESC, alert_id) AS rank,
       alert_id, alert_timestamp, alert_type, severity, investigated
FROM fraud_alerts WHERE claim_id IN (SELECT claim_id FROM claim_registry)
"""

PROVIDER_ROLLUP_SQL = """
SELECT p.provider_id, coalesce(c.total, 0) AS total_claims, coalesce(c.flagged, 0) AS flagged_claims,
       CAST(coalesce(c.flagged, 0) AS DOUBLE) / nullif(coalesce(c.total, 0), 0) AS risk_score,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS last_updated
FROM providers p LEFT JOIN (
  SELECT provider_id, count(*) AS total, count(*) FILTER (WHERE high_risk_flag) AS flagged
  FROM claim_registry GROUP BY 1) c USING (provider_id)
"""

PROVIDERS_BY_RISK_SQL = """
SELECT row_number() OVER (ORDER BY risk_score DESC NULLS LAST, total_claims DESC NULLS LAST, provider_id) AS rank,
       provider_id, provider_name, risk_score, total_claims, flagged_claims
FROM providers ORDER BY rank LIMIT 20
"""

RISK_TIERS_SQL = """
SELECT claim_id, fraud_risk_score,
       CASE WHEN fraud_risk_score IS NULL THEN NULL WHEN fraud_risk_score >= 0.8 THEN 'CRITICAL'
            WHEN fraud_risk_score >= 0.5 THEN 'HIGH' WHEN fraud_risk_score >= 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       fraud_risk_score > 0.5 AS is_fraud
FROM claim_registry
"""

REVIEW_ROUTE_SQL = """
SELECT claim_id, fraud_risk_score,
       CASE WHEN fraud_risk_score IS NULL THEN NULL WHEN fraud_risk_score > 0.7 THEN 'REVIEW_NOW'
            WHEN fraud_risk_score >= 0.3 THEN 'REVIEW_24H' ELSE 'AUTO_APPROVE' END AS route
FROM claim_registry
"""

DIAGNOSIS_CODE_ROWS_SQL = """
SELECT DISTINCT claim_id, CAST(pos - 1 AS BIGINT) AS code_sequence, code AS diagnosis_code
FROM (SELECT claim_id, unnest(diagnosis_codes) AS code, unnest(range(1, len(diagnosis_codes) + 1)) AS pos FROM claim_facts)
WHERE code IS NOT NULL
"""

PROCEDURE_CODE_ROWS_SQL = """
SELECT DISTINCT claim_id, CAST(pos - 1 AS BIGINT) AS code_sequence, code AS procedure_code
FROM (SELECT claim_id, unnest(procedure_codes) AS code, unnest(range(1, len(procedure_codes) + 1)) AS pos FROM claim_facts)
WHERE code IS NOT NULL
"""

DELETE_CLAIMS_SQL = """
SELECT d.claim_id, d.claim_id IN (SELECT claim_id FROM claim_registry) AS found,
       (SELECT count(*) FROM fraud_alerts a WHERE a.claim_id = d.claim_id) AS alerts_kept
FROM (SELECT DISTINCT claim_id FROM claim_deletions) d
"""

ALERT_WORKLIST_SQL = """
SELECT row_number() OVER (ORDER BY
         CASE upper(trim(a.severity)) WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 WHEN 'LOW' THEN 4 ELSE 5 END,
         a.fraud_score DESC NULLS LAST, a.alert_timestamp, a.alert_id) AS priority,
       a.alert_id, a.severity, a.fraud_score, a.claim_id, r.claim_amount, r.provider_id, p.provider_name,
       r.patient_id, t.patient_age
FROM fraud_alerts a
LEFT JOIN claim_registry r ON r.claim_id = a.claim_id
LEFT JOIN providers p ON p.provider_id = r.provider_id
LEFT JOIN patients t ON t.patient_id = r.patient_id
WHERE a.investigated IS NOT true
"""
