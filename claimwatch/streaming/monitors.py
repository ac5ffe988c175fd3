"""Streaming aggregates over the stored claims (and dead letters): per-minute volume, hourly
error share and running per-provider counters.

All three are update-mode streaming aggregations without a watermark, so no row is ever dropped
as late; their state is one row per window or provider, which grows with time or with the
provider dimension, never with the number of claims. Partial aggregation runs before the state
shuffle, so a hot provider or minute costs no hot task. Each micro-batch's updated rows go to an
update log (see ``streaming.sinks``); the current value of a key is its newest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.functions import columns as C
from claimwatch.operators.reports import error_pct
from claimwatch.session import configure, run_dir
from claimwatch.sources.tables import read_table_stream
from claimwatch.streaming.sinks import read_latest, run_to_completion, update_log_writer


def _run_update(agg: DataFrame, out: str, available_now: bool = True):
    writer = (agg.writeStream.outputMode("update").foreachBatch(update_log_writer(f"{out}/updates"))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def window_counts(claims: DataFrame, seconds: int = 60) -> DataFrame:
    """Claims and flagged claims per tumbling window of ingest time (null times excluded)."""
    w = F.window("ingest_ts", f"{seconds} seconds")
    return (claims.where(F.col("ingest_ts").isNotNull()).groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("claims"), F.count_if(F.col("high_risk_flag")).alias("flagged"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "claims", "flagged"))


def windowed_volume(spark: SparkSession, root: str, out: str | None = None, seconds: int = 60) -> DataFrame:
    """Per-minute claim and flagged counts of the claims stream, read back once caught up."""
    configure(spark)
    out = out or run_dir(spark, root, "windowed_volume")
    agg = window_counts(read_table_stream(spark, root, "claim_facts"), seconds)
    run_to_completion(_run_update(agg, out))
    return read_latest(spark, f"{out}/updates", ["window_start"], agg.schema).select("window_start", "window_end", "claims", "flagged")


def hourly_error_counts(claims: DataFrame, errors: DataFrame) -> DataFrame:
    """Stored claims and dead letters per UTC hour from two streams (rows with null times excluded)."""
    c = claims.where(F.col("processing_timestamp").isNotNull()).select(
        F.col("processing_timestamp").alias("ts"), F.lit(1).alias("c"), F.lit(0).alias("e"))
    e = errors.where(F.col("error_timestamp").isNotNull()).select(
        F.col("error_timestamp").alias("ts"), F.lit(0).alias("c"), F.lit(1).alias("e"))
    return (c.unionByName(e).groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.sum("c").cast("long").alias("claims"), F.sum("e").cast("long").alias("errors"))
            .select(F.col("w.start").alias("hour_start"), "claims", "errors"))


def stream_error_monitor(spark: SparkSession, root: str, out: str | None = None, max_pct: float = 5.0) -> DataFrame:
    """Hourly dead-letter share of the two streams, warning above ``max_pct``."""
    configure(spark)
    out = out or run_dir(spark, root, "stream_error_monitor")
    agg = hourly_error_counts(read_table_stream(spark, root, "claim_facts"), read_table_stream(spark, root, "claim_errors"))
    run_to_completion(_run_update(agg, out))
    latest = read_latest(spark, f"{out}/updates", ["hour_start"], agg.schema)
    pct = error_pct("errors", "claims")
    return latest.select("hour_start", "claims", "errors", pct.alias("error_pct"), (pct > max_pct).alias("warning"))


def provider_counters(claims: DataFrame) -> DataFrame:
    """Running totals per provider: claims, flagged claims and the amount in exact cents."""
    return claims.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("total_claims"), F.count_if(F.col("high_risk_flag")).alias("flagged_claims"),
        F.sum(C.cents("claim_amount")).alias("total_cents"))


def stream_provider_counters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-provider running counters maintained from the claims stream, read back once caught up."""
    configure(spark)
    out = out or run_dir(spark, root, "stream_provider_counters")
    agg = provider_counters(read_table_stream(spark, root, "claim_facts"))
    run_to_completion(_run_update(agg, out))
    latest = read_latest(spark, f"{out}/updates", ["provider_id"], agg.schema)
    return latest.select("provider_id", "total_claims", "flagged_claims",
                         F.coalesce(C.dollars("total_cents"), F.lit(0.0)).alias("total_amount"),
                         F.try_divide(F.col("flagged_claims").cast("double"), F.col("total_claims")).alias("risk_score"))
