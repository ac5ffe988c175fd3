"""Streaming jobs: restarts neither lose nor repeat messages, the stream equals the batch replay,
and the streaming aggregates equal the same counts over the whole table."""

import os

from pyspark.sql import functions as F
from claimwatch.operators.reports import error_pct
from claimwatch.sources.tables import read_table
from claimwatch.streaming import monitors as SM


def test_replay_is_idempotent(spark, tmp_path):
    from claimwatch.plans.messages import replay_ingest
    from tests.conftest import data_dir
    root = data_dir("sf0.001")
    c, e = str(tmp_path / "claims"), str(tmp_path / "errors")
    replay_ingest(spark, root, c, e).collect()
    once = (spark.read.parquet(c).count(), spark.read.parquet(e).count())
    replay_ingest(spark, root, c, e).collect()
    assert (spark.read.parquet(c).count(), spark.read.parquet(e).count()) == once


def test_streaming_aggregates_equal_whole_table(spark, tmp_path):
    from tests.conftest import data_dir
    root = data_dir("odd")
    facts = read_table(spark, root, "claim_facts")
    out = str(tmp_path / "wv")
    got = SM.windowed_volume(spark, root, out)
    want = SM.window_counts(facts)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.agg(F.sum("claims")).first()[0] == facts.where(F.col("ingest_ts").isNotNull()).count()

    pc = SM.stream_provider_counters(spark, root, str(tmp_path / "pc"))
    batch = facts.groupBy("provider_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("high_risk_flag")).alias("f"))
    joined = pc.join(batch, "provider_id", "full")
    assert joined.where((F.col("n") != F.col("total_claims")) | (F.col("f") != F.col("flagged_claims"))
                        | F.col("n").isNull() | F.col("total_claims").isNull()).count() == 0

    em = SM.stream_error_monitor(spark, root, str(tmp_path / "em"))
    errors = read_table(spark, root, "claim_errors")
    assert em.agg(F.sum("claims")).first()[0] == facts.where(F.col("processing_timestamp").isNotNull()).count()
    assert em.agg(F.sum("errors")).first()[0] == errors.where(F.col("error_timestamp").isNotNull()).count()
    assert em.where(F.col("warning") != (F.col("error_pct") > 5.0)).count() == 0


def test_store_batches_are_applied_once_and_counted(spark, odd, tmp_path):
    """A replayed batch changes nothing; a run that broke off before its end is not seen and written anew."""
    from claimwatch.plans.operational import open_store, stored
    from claimwatch.sources.runs import last_run, read_runs
    from claimwatch.streaming.operational import sync_micro_batch
    store = open_store(spark, odd, str(tmp_path / "store"))
    base = {name: read_table(spark, odd, name) for name in ("providers", "patients")}
    facts = read_table(spark, odd, "claim_facts")
    half = facts.where(F.pmod(F.hash("claim_id"), F.lit(2)) == 0)
    accepted = lambda: read_runs(spark, store, "decisions").where("accepted").count()
    sync_micro_batch(half, 0, store, base)
    once = accepted()
    sync_micro_batch(half, 0, store, base)
    assert once == accepted() > 0 and last_run(spark, store) == 1
    read_table(spark, odd, "claim_registry").limit(3).withColumn("run", F.lit(2)).write.mode("append").partitionBy("run").parquet(f"{store}/claim_registry")
    claims = stored(spark, store, "claim_registry").count()
    sync_micro_batch(facts, 1, store, base)
    registry = stored(spark, store, "claim_registry")
    assert registry.count() == claims + accepted() - once == registry.select("claim_id").distinct().count()
    counted = read_runs(spark, store, "providers").groupBy("provider_id").agg(F.max_by("total_claims", "run").alias("n"))
    assert not counted.isEmpty() and counted.join(registry.groupBy("provider_id").count(), "provider_id").where("n != count").isEmpty()
