"""Streams that act on the operational store: model-score alerts and the store feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.functions import columns as C
from claimwatch.operators import operational as O
from claimwatch.operators import training as TR
from claimwatch.schemas import REGISTRY_COLUMNS
from claimwatch.session import configure, run_dir
from claimwatch.plans.operational import open_store, stored
from claimwatch.sources.runs import last_run, read_runs, write_run
from claimwatch.sources.tables import read_table, read_table_stream
from claimwatch.streaming.sinks import append_batch, run_to_completion, try_read

ALERT_OUTPUT = "alert_id string, claim_id string, fraud_score double, alert_type string, severity string, investigated boolean"


def model_alerts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One MODEL_SCORE alert per claim whose model score exceeds ``threshold`` (its highest score)."""
    best = (scored.where(F.col("fraud_score") > threshold)
            .groupBy("claim_id").agg(F.max("fraud_score").alias("fraud_score")))
    return best.select(O.alert_id(F.col("claim_id"), F.lit(O.MODEL_ALERT)).alias("alert_id"), "claim_id", "fraud_score",
                       F.lit(O.MODEL_ALERT).alias("alert_type"),
                       F.when(F.col("fraud_score") >= 0.8, "CRITICAL").otherwise("HIGH").alias("severity"),
                       F.lit(False).alias("investigated"), F.current_timestamp().alias("alert_timestamp"))


def alert_micro_batch(batch: DataFrame, batch_id: int, model, alerts_path: str) -> None:
    spark = batch.sparkSession
    scored = TR.score_serving(model, batch.select("claim_id", *C.NUMERIC_FEATURES, "claim_status", "place_of_service"))
    new = model_alerts(scored)
    existing = try_read(spark, alerts_path)
    if existing is not None:
        new = new.join(existing.where(F.col("batch_id") < batch_id).select("alert_id"), "alert_id", "left_anti")
    append_batch(new, alerts_path, batch_id)


def score_stream_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score stored claims as they arrive with the live model and open an alert per predicted fraud.

    The model is loaded once when the query starts; alert ids are a hash of claim and type, and
    each batch skips ids earlier batches wrote, so neither a replay nor a restart repeats an alert.
    """
    from claimwatch.plans.modeling import live_model
    configure(spark)
    out = out or run_dir(spark, root, "score_stream_alerts")
    _, model = live_model(spark, root)
    stream = read_table_stream(spark, root, "claim_facts")
    q = (stream.writeStream.foreachBatch(lambda df, bid: alert_micro_batch(df, bid, model, f"{out}/alerts"))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    run_to_completion(q)
    return spark.read.schema(ALERT_OUTPUT).parquet(f"{out}/alerts")  # declared, as there may be no alert at all


def sync_micro_batch(batch: DataFrame, batch_id: int, store: str, base: dict) -> None:
    """Insert a batch of stored claims into the registry with its code rows and decisions, and recount
    the providers and patients whose claims it added.

    The batch is one run of the store (run 0 is its beginning). One that finished before is skipped,
    so a replay leaves its decisions as they were.
    """
    spark, run = batch.sparkSession, batch_id + 1
    if run <= last_run(spark, store):
        return
    registry = stored(spark, store, "claim_registry")
    decided = O.insert_claims(batch, registry).persist()
    try:
        accepted = decided.where(F.col("accepted")).select("row.*").select(*REGISTRY_COLUMNS)
        claims = registry.select(*REGISTRY_COLUMNS).unionByName(accepted)
        touched = lambda df, key: df.join(accepted.select(key).distinct(), key, "left_semi")
        write_run(spark, store, {
            "decisions": decided.select("claim_id", "accepted", "reason", "last_updated"), "claim_registry": accepted,
            "diagnosis_codes": O.diagnosis_rows(decided.where("accepted").select("row.*")),
            "procedure_codes": O.procedure_rows(decided.where("accepted").select("row.*")),
            "providers": O.provider_rollup(touched(base["providers"], "provider_id"), touched(claims, "provider_id")),
            "patients": O.patient_rollup(touched(base["patients"], "patient_id"), touched(claims, "patient_id"))}, run)
    finally:
        decided.unpersist()


def sync_operational_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Feed the operational store from the stream of stored claims; returns each claim's insert decision."""
    configure(spark)
    out = out or run_dir(spark, root, "sync_operational_store")
    store = open_store(spark, root, f"{out}/store")
    base = {name: read_table(spark, root, name) for name in ("providers", "patients")}
    stream = read_table_stream(spark, root, "claim_facts")
    q = (stream.writeStream.foreachBatch(lambda df, bid: sync_micro_batch(df, bid, store, base))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    run_to_completion(q)
    return read_runs(spark, store, "decisions").select("claim_id", "accepted", "reason", "last_updated", (F.col("run") - 1).cast("int").alias("batch_id"))
