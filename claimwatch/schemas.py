"""Declared schemas of every table the jobs read or write.

Tables are always read with these schemas, never inferred, so a job fails loudly on a layout
change instead of guessing.
"""

from pyspark.sql import types as T

S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampType()
CODES = T.ArrayType(T.StringType())


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw queue archive: one row per delivery.
CLAIM_MESSAGES = _struct(("message_id", L), ("publish_time", TS), ("payload", T.BinaryType()))

# The 17 fields a claim message carries, in message order.
MESSAGE_FIELDS = [
    "claim_id", "patient_id", "provider_id", "billing_npi", "claim_amount", "diagnosis_codes",
    "procedure_codes", "service_date", "submission_date", "claim_status", "provider_region",
    "patient_age", "patient_gender", "place_of_service", "notes", "ingest_ts",
    "synthetic_label_is_fraud",
]

# Warehouse fact table: 21 columns, one row per stored claim write.
CLAIM_FACTS = _struct(
    ("claim_id", S), ("patient_id", S), ("provider_id", S), ("billing_npi", S), ("claim_amount", D),
    ("diagnosis_codes", CODES), ("procedure_codes", CODES), ("service_date", DATE),
    ("submission_date", DATE), ("claim_status", S), ("provider_region", S), ("patient_age", L),
    ("patient_gender", S), ("place_of_service", S), ("notes", S), ("ingest_ts", TS),
    ("processing_timestamp", TS), ("days_to_submission", L), ("fraud_risk_score", D),
    ("high_risk_flag", B), ("synthetic_label_is_fraud", L),
)
FACT_COLUMNS = CLAIM_FACTS.fieldNames()

# Dead-letter table.
CLAIM_ERRORS = _struct(("claim_id", S), ("error", S), ("error_timestamp", TS), ("raw_claim", S),
                       ("raw_message", S))

# Operational store.
CLAIM_REGISTRY = _struct(
    ("claim_id", S), ("patient_id", S), ("provider_id", S), ("billing_npi", S), ("claim_amount", D),
    ("service_date", DATE), ("submission_date", DATE), ("claim_status", S), ("provider_region", S),
    ("patient_age", L), ("patient_gender", S), ("place_of_service", S), ("ingest_ts", TS),
    ("processing_timestamp", TS), ("fraud_risk_score", D), ("high_risk_flag", B), ("last_updated", TS),
)
REGISTRY_COLUMNS = CLAIM_REGISTRY.fieldNames()

PROVIDERS = _struct(
    ("provider_id", S), ("npi", S), ("provider_name", S), ("provider_type", S), ("region", S),
    ("active", B), ("risk_score", D), ("total_claims", L), ("flagged_claims", L), ("last_updated", TS),
)
PATIENTS = _struct(
    ("patient_id", S), ("patient_age", L), ("patient_gender", S), ("member_since", DATE),
    ("total_claims", L), ("total_claim_amount", D), ("high_risk_claims", L), ("last_updated", TS),
)
FRAUD_ALERTS = _struct(
    ("alert_id", S), ("claim_id", S), ("alert_timestamp", TS), ("alert_type", S), ("severity", S),
    ("fraud_score", D), ("reason", S), ("investigated", B), ("investigator_id", S), ("resolution", S),
    ("resolution_timestamp", TS), ("last_updated", TS),
)
ALERT_COLUMNS = FRAUD_ALERTS.fieldNames()
ALERT_UPDATES = _struct(
    ("update_id", L), ("alert_id", S), ("investigator_id", S), ("resolution", S),
    ("resolution_timestamp", TS), ("recorded_at", TS),
)
SCORING_REQUESTS = _struct(
    ("request_id", L), ("received_at", TS), ("claim_id", S), ("claim_amount", D), ("patient_age", L),
    ("days_to_submission", L), ("claim_status", S), ("place_of_service", S),
)
CLAIM_DELETIONS = _struct(("claim_id", S), ("requested_at", TS), ("requested_by", S), ("reason", S))

PAPER_CLAIMS = _struct(
    ("claim_id", S), ("patient_id", S), ("provider_id", S), ("procedure_codes", CODES),
    ("service_date", DATE), ("claim_amount", D), ("received_at", TS),
)

DIAGNOSIS_ROWS = _struct(("claim_id", S), ("code_sequence", L), ("diagnosis_code", S))
PROCEDURE_ROWS = _struct(("claim_id", S), ("code_sequence", L), ("procedure_code", S))

TABLES = {
    "claim_messages": CLAIM_MESSAGES,
    "claim_facts": CLAIM_FACTS,
    "claim_errors": CLAIM_ERRORS,
    "claim_registry": CLAIM_REGISTRY,
    "providers": PROVIDERS,
    "patients": PATIENTS,
    "fraud_alerts": FRAUD_ALERTS,
    "alert_updates": ALERT_UPDATES,
    "scoring_requests": SCORING_REQUESTS,
    "claim_deletions": CLAIM_DELETIONS,
    "paper_claims": PAPER_CLAIMS,
    "diagnosis_codes": DIAGNOSIS_ROWS,
    "procedure_codes": PROCEDURE_ROWS,
}
