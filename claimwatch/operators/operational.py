"""Investigator lookups, alerts, rollups and keyed writes on the operational store.

Keyed semantics (unique claim and alert ids, cascading deletes) are enforced with anti and semi
joins on the key. Per-key "latest" choices are ``max_by``/``min_by`` aggregates, which combine
map-side, so a key with a third of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwatch.functions import columns as C
from claimwatch.functions.ranking import ranked, top_k, top_k_per_group
from claimwatch.functions.time import DEFAULT_AS_OF, ts_lit
from claimwatch.schemas import ALERT_COLUMNS, REGISTRY_COLUMNS


def claim_lookup(registry: DataFrame, ids: DataFrame) -> DataFrame:
    """Registry records of the claims in ``ids`` (a table with a claim_id column); unknown ids give nothing."""
    wanted = ids.select("claim_id").where(F.col("claim_id").isNotNull())
    return (registry.join(wanted, "claim_id", "left_semi")
            .select("claim_id", "patient_id", "provider_id", "claim_amount", "fraud_risk_score",
                    "high_risk_flag", "claim_status"))


def patient_history(registry: DataFrame, limit: int = 100) -> DataFrame:
    """Each patient's claims by service date, newest first, at most ``limit`` per patient."""
    rows = registry.select("patient_id", "claim_id", "claim_amount", "service_date", "fraud_risk_score", "high_risk_flag")
    out = top_k_per_group(rows, ["patient_id"], [F.col("service_date").desc_nulls_last(), F.col("claim_id").asc()], limit)
    return out.select("patient_id", "rank", "claim_id", "claim_amount", "service_date", "fraud_risk_score", "high_risk_flag")


def provider_history(registry: DataFrame, limit: int = 100) -> DataFrame:
    """Each provider's newest claims by submission date, at most ``limit`` per provider."""
    rows = registry.select("provider_id", "claim_id", "patient_id", "claim_amount", "submission_date",
                           "claim_status", "fraud_risk_score")
    out = top_k_per_group(rows, ["provider_id"], [F.col("submission_date").desc_nulls_last(), F.col("claim_id").asc()], limit)
    return out.select("provider_id", "rank", "claim_id", "patient_id", "claim_amount", "submission_date",
                      "claim_status", "fraud_risk_score")


def claims_by_status(registry: DataFrame, status: str = "DENIED", limit: int = 100) -> DataFrame:
    """Newest claims in one exact status, by submission date."""
    rows = registry.where(F.col("claim_status") == status).select(
        "claim_id", "patient_id", "provider_id", "claim_amount", "submission_date")
    return top_k(rows, [F.col("submission_date").desc_nulls_last(), F.col("claim_id").asc()], limit)


def top_high_risk(registry: DataFrame, limit: int = 100) -> DataFrame:
    """Flagged claims by fraud score, highest first: the investigator's first reads."""
    rows = registry.where(F.col("high_risk_flag")).select(
        "claim_id", "patient_id", "provider_id", "claim_amount", "fraud_risk_score", "submission_date")
    return top_k(rows, [F.col("fraud_risk_score").desc_nulls_last(), F.col("claim_id").asc()], limit)


def active_alerts(alerts: DataFrame, limit: int = 100) -> DataFrame:
    """Newest alerts nobody has investigated (investigated = false; null is not open here)."""
    rows = alerts.where(F.col("investigated") == F.lit(False)).select(
        "alert_id", "claim_id", "alert_timestamp", "alert_type", "severity", "fraud_score", "reason")
    return top_k(rows, [F.col("alert_timestamp").desc(), F.col("alert_id").asc()], limit)


def claim_alerts(alerts: DataFrame, registry: DataFrame) -> DataFrame:
    """Every alert of a registered claim, numbered newest first within the claim."""
    rows = (alerts.join(registry.select("claim_id"), "claim_id", "left_semi")
            .select("claim_id", "alert_id", "alert_timestamp", "alert_type", "severity", "investigated"))
    out = ranked(rows, [F.col("alert_timestamp").desc(), F.col("alert_id").asc()], by=["claim_id"], name="rank")
    return out.select("claim_id", F.col("rank").cast("int").alias("rank"), "alert_id", "alert_timestamp",
                      "alert_type", "severity", "investigated")


def alert_id(claim_id, alert_type) -> Column:
    """Deterministic alert id of (claim, type): a UUID-shaped SHA-256 prefix, 36 characters."""
    h = F.sha2(F.concat_ws("|", C.col_of(claim_id), C.col_of(alert_type)), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


HIGH_RISK_ALERT = "HIGH_RISK_SCORE"
MODEL_ALERT = "MODEL_SCORE"


def create_alerts(registry: DataFrame, alerts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """New HIGH_RISK_SCORE alerts for flagged claims that have none yet, in the alerts layout."""
    now = ts_lit(as_of)
    existing = alerts.where(F.col("alert_type") == HIGH_RISK_ALERT).select("claim_id")
    flagged = registry.where(F.col("high_risk_flag")).join(existing, "claim_id", "left_anti")
    # A registry holds each claim once, but repeats in the input must still yield one alert.
    flagged = flagged.groupBy("claim_id").agg(F.max("fraud_risk_score").alias("fraud_risk_score"))
    score = F.coalesce(F.col("fraud_risk_score"), F.lit(0.0))
    return flagged.select(
        alert_id(F.col("claim_id"), F.lit(HIGH_RISK_ALERT)).alias("alert_id"),
        "claim_id", now.alias("alert_timestamp"), F.lit(HIGH_RISK_ALERT).alias("alert_type"),
        C.risk_level(score).alias("severity"), score.alias("fraud_score"), F.lit("").alias("reason"),
        F.lit(False).alias("investigated"), F.lit(None).cast("string").alias("investigator_id"),
        F.lit(None).cast("string").alias("resolution"), F.lit(None).cast("timestamp").alias("resolution_timestamp"),
        now.alias("last_updated"))


def latest_updates(updates: DataFrame) -> DataFrame:
    """The deciding update per alert: latest recorded_at, ties to the larger update_id."""
    key = F.struct("recorded_at", "update_id")
    row = F.struct("update_id", "investigator_id", "resolution", "resolution_timestamp", "recorded_at")
    return updates.groupBy("alert_id").agg(F.max_by(row, key).alias("u"))


def resolve_alerts(alerts: DataFrame, updates: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Apply investigator updates: returns (new alerts snapshot, updates of unknown alerts).

    An updated alert becomes investigated; non-null update fields replace the stored ones, the
    resolution trimmed and upper-cased; last_updated becomes as_of. Other alerts are unchanged.
    """
    now = ts_lit(as_of)
    latest = latest_updates(updates)
    joined = alerts.join(latest, "alert_id", "left")
    has = F.col("u").isNotNull()
    resolution = F.upper(F.trim(F.col("u.resolution")))
    cols = {c: F.col(c) for c in ALERT_COLUMNS}
    cols["investigated"] = F.when(has, F.lit(True)).otherwise(F.col("investigated"))
    cols["investigator_id"] = F.when(has, F.coalesce(F.col("u.investigator_id"), F.col("investigator_id"))).otherwise(F.col("investigator_id"))
    cols["resolution"] = F.when(has, F.coalesce(resolution, F.col("resolution"))).otherwise(F.col("resolution"))
    cols["resolution_timestamp"] = F.when(has, F.coalesce(F.col("u.resolution_timestamp"), F.col("resolution_timestamp"))).otherwise(F.col("resolution_timestamp"))
    cols["last_updated"] = F.when(has, now).otherwise(F.col("last_updated"))
    snapshot = joined.select(*[cols[c].alias(c) for c in ALERT_COLUMNS])
    unknown = updates.dropDuplicates(["update_id"]).join(alerts.select("alert_id"), "alert_id", "left_anti")
    return snapshot, unknown


def provider_rollup(providers: DataFrame, registry: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Providers with counters recomputed from the registry: total, flagged and flagged share."""
    counts = registry.groupBy("provider_id").agg(F.count(F.lit(1)).alias("_total"),
                                                 F.count_if(F.col("high_risk_flag")).alias("_flagged"))
    joined = providers.join(counts, "provider_id", "left")
    total = F.coalesce("_total", F.lit(0)).cast("long")
    flagged = F.coalesce("_flagged", F.lit(0)).cast("long")
    return joined.select(
        "provider_id", "npi", "provider_name", "provider_type", "region", "active",
        F.try_divide(flagged.cast("double"), total).alias("risk_score"),
        total.alias("total_claims"), flagged.alias("flagged_claims"), ts_lit(as_of).alias("last_updated"))


def patient_rollup(patients: DataFrame, registry: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patients with totals recomputed from the registry and demographics from their latest claim.

    The amount total is summed in cents, so it is exact; age and gender come from the latest
    processed claim that has them (ties to the larger claim_id), else the stored values stay.
    """
    key = F.struct("processing_timestamp", "claim_id")
    agg = registry.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_total"),
        F.sum(C.cents("claim_amount")).alias("_cents"),
        F.count_if(F.col("high_risk_flag")).alias("_high"),
        F.max_by("patient_age", F.when(F.col("patient_age").isNotNull(), key)).alias("_age"),
        F.max_by("patient_gender", F.when(F.col("patient_gender").isNotNull(), key)).alias("_gender"))
    joined = patients.join(agg, "patient_id", "left")
    return joined.select(
        "patient_id", F.coalesce("_age", "patient_age").alias("patient_age"),
        F.coalesce("_gender", "patient_gender").alias("patient_gender"), "member_since",
        F.coalesce("_total", F.lit(0)).cast("long").alias("total_claims"),
        F.coalesce(C.dollars("_cents"), F.lit(0.0)).alias("total_claim_amount"),
        F.coalesce("_high", F.lit(0)).cast("long").alias("high_risk_claims"),
        ts_lit(as_of).alias("last_updated"))


def providers_by_risk(providers: DataFrame, limit: int = 20) -> DataFrame:
    """Providers by stored risk score, then claim volume, both descending."""
    rows = providers.select("provider_id", "provider_name", "risk_score", "total_claims", "flagged_claims")
    out = top_k(rows, [F.col("risk_score").desc_nulls_last(), F.col("total_claims").desc_nulls_last(),
                       F.col("provider_id").asc()], limit)
    return out.select("rank", "provider_id", "provider_name", "risk_score", "total_claims", "flagged_claims")


SEVERITY_ORDER = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def alert_worklist(alerts: DataFrame, registry: DataFrame, providers: DataFrame, patients: DataFrame) -> DataFrame:
    """Every open alert (investigated false or null) with claim, provider and patient details, ranked
    by severity, then score (nulls last), then age of the alert. Missing matches give nulls."""
    open_alerts = alerts.where(~F.coalesce(F.col("investigated"), F.lit(False))).select(
        "alert_id", "severity", "fraud_score", "claim_id", "alert_timestamp")
    claims = registry.select("claim_id", "claim_amount", "provider_id", "patient_id")
    rows = (open_alerts.join(claims, "claim_id", "left")
            .join(providers.select("provider_id", "provider_name"), "provider_id", "left")
            .join(patients.select("patient_id", "patient_age"), "patient_id", "left"))
    sev = F.upper(F.trim(F.col("severity")))
    sev_rank = F.coalesce(F.nullif(F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), sev), F.lit(0)),
                          F.lit(len(SEVERITY_ORDER) + 1))
    out = ranked(rows.withColumn("_sev", sev_rank),
                 [F.col("_sev").asc(), F.col("fraud_score").desc_nulls_last(), F.col("alert_timestamp").asc(),
                  F.col("alert_id").asc()], name="priority")
    return out.select("priority", "alert_id", "severity", "fraud_score", "claim_id", "claim_amount",
                      "provider_id", "provider_name", "patient_id", "patient_age")


def risk_tiers(registry: DataFrame) -> DataFrame:
    """Stored score mapped to the scoring service's risk level and fraud decision."""
    s = F.col("fraud_risk_score")
    return registry.select("claim_id", "fraud_risk_score", C.risk_level(s).alias("risk_level"),
                           C.is_fraud(s).alias("is_fraud"))


def review_route(registry: DataFrame) -> DataFrame:
    """Routing of each claim: immediate review, review within a day, or automatic approval."""
    return registry.select("claim_id", "fraud_risk_score", C.review_route("fraud_risk_score").alias("route"))


def code_rows(claims: DataFrame, array_col: str, value_name: str) -> DataFrame:
    """Child rows (claim_id, code_sequence, code) of an ordered code array, one set per distinct
    (claim, position, code); null elements keep their position but give no row."""
    exploded = claims.select("claim_id", F.posexplode(array_col).alias("code_sequence", value_name))
    return (exploded.where(F.col(value_name).isNotNull())
            .select("claim_id", F.col("code_sequence").cast("long").alias("code_sequence"), value_name)
            .dropDuplicates(["claim_id", "code_sequence", value_name]))


def diagnosis_rows(claims: DataFrame) -> DataFrame:
    return code_rows(claims, "diagnosis_codes", "diagnosis_code")


def procedure_rows(claims: DataFrame) -> DataFrame:
    return code_rows(claims, "procedure_codes", "procedure_code")


# Column length limits of the operational claims table, in characters.
LENGTH_LIMITS = {"claim_id": 36, "patient_id": 20, "provider_id": 20, "billing_npi": 20,
                 "claim_status": 20, "provider_region": 10, "patient_gender": 1, "place_of_service": 50}
REQUIRED_VALUES = ["patient_id", "provider_id", "claim_amount"]
CODE_ARRAYS = ["diagnosis_codes", "procedure_codes"]


def insert_claims(candidates: DataFrame, registry: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Decide, per distinct claim_id, whether its first write may enter the keyed registry.

    The claim's candidates are its rows with the earliest processing_timestamp (nulls last).
    reason, first match: exists (key already stored), null_required (every candidate lacks a
    required value), too_long (every complete candidate exceeds a length limit), else null =
    accepted. Returns one row per claim with the chosen candidate, whole, in ``row``: the registry
    layout and the candidate's own code arrays.

    One aggregate does it: the minimum of struct(time key, flag) is the earliest candidate with
    the smallest flag, so the flag there is true only when every candidate has it.
    """
    now = ts_lit(as_of)
    null_req = F.greatest(*[F.col(c).isNull() for c in REQUIRED_VALUES])
    too_long = F.greatest(*[F.coalesce(F.length(c) > n, F.lit(False)) for c, n in LENGTH_LIMITS.items()])
    tkey = [F.col("processing_timestamp").isNull().alias("t0"), F.col("processing_timestamp").alias("t1")]
    registry_row = F.struct(*[F.coalesce(F.col("fraud_risk_score"), F.lit(0.0)).alias("fraud_risk_score")
                              if c == "fraud_risk_score" else
                              F.coalesce(F.col("high_risk_flag"), F.lit(False)).alias("high_risk_flag")
                              if c == "high_risk_flag" else
                              now.alias("last_updated") if c == "last_updated" else F.col(c)
                              for c in [*REGISTRY_COLUMNS, *CODE_ARRAYS]])
    bad = null_req | too_long
    decided = candidates.groupBy("claim_id").agg(
        F.min(F.struct(*tkey, null_req.alias("f"))).alias("_nr"),
        F.min(F.struct(*tkey, bad.alias("f"))).alias("_bad"),
        F.min_by(registry_row, F.struct(*tkey, bad.alias("b"), C.row_hash(*REGISTRY_COLUMNS[:-1], *CODE_ARRAYS).alias("h"))).alias("row"))
    exists = registry.select("claim_id").distinct().withColumn("_exists", F.lit(True))
    out = decided.join(exists, "claim_id", "left")
    reason = (F.when(F.col("_exists").isNotNull(), "exists")
              .when(F.col("_nr.f"), "null_required").when(F.col("_bad.f"), "too_long"))
    return out.select("claim_id", reason.isNull().alias("accepted"), reason.alias("reason"),
                      F.when(reason.isNull(), now).alias("last_updated"), "row")


def delete_claims(deletions: DataFrame, registry: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per distinct requested claim: whether it is registered, and how many alerts stay behind."""
    wanted = deletions.select("claim_id").distinct()
    found = registry.select("claim_id").distinct().withColumn("found", F.lit(True))
    kept = alerts.groupBy("claim_id").agg(F.count(F.lit(1)).alias("alerts_kept"))
    return (wanted.join(found, "claim_id", "left").join(kept, "claim_id", "left")
            .select("claim_id", F.coalesce("found", F.lit(False)).alias("found"),
                    F.coalesce("alerts_kept", F.lit(0)).cast("long").alias("alerts_kept")))


def store_summary(registry: DataFrame, alerts: DataFrame, before: DataFrame) -> DataFrame:
    """Each registered claim: whether ``before`` lacked it, and how many alerts it has, in all and open."""
    counts = alerts.groupBy("claim_id").agg(F.count("*").alias("alerts"),
                                            F.count_if(~F.coalesce("investigated", F.lit(False))).alias("open_alerts"))
    known = before.select("claim_id").distinct().withColumn("_known", F.lit(True))
    return (registry.select("claim_id").distinct().join(known, "claim_id", "left").join(counts, "claim_id", "left")
            .select("claim_id", F.col("_known").isNull().alias("added"),
                    F.coalesce("alerts", F.lit(0)).alias("alerts"), F.coalesce("open_alerts", F.lit(0)).alias("open_alerts")))
