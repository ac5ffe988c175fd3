"""Histories see only the past, and loading archives keeps what others brought."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from claimwatch.operators.history import claim_history_features
from claimwatch.plans.messages import load_history, replay_ingest
from claimwatch.sources.tables import read_table


def test_later_claims_change_no_feature(spark, odd):
    facts = read_table(spark, odd, "claim_facts")
    first = facts.groupBy("claim_id").agg(F.min("processing_timestamp").alias("t"))
    cut = first.select(F.median(F.unix_seconds("t"))).first()[0]
    early = first.where(F.unix_seconds("t") < int(cut)).select("claim_id")
    known = facts.join(early, "claim_id", "left_semi")
    rows = lambda df: {tuple(r) for r in df.collect()}
    alone = rows(claim_history_features(known))
    assert alone and alone == rows(claim_history_features(facts).join(early, "claim_id", "left_semi"))
    assert alone == rows(claim_history_features(known.union(known)))


def archive(spark, path, ids):
    """Messages made up for the test, all of one day."""
    at = dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc)
    claim = '{"claim_id": "c%d", "patient_id": "p", "provider_id": "v", "claim_amount": 5, "service_date": "2026-08-30", ' \
            '"submission_date": "2026-08-31", "claim_status": "PAID", "ingest_ts": "2026-09-01T12:00:00Z"}'
    rows = [(k, at, bytearray((claim % k).encode())) for k in ids]
    spark.createDataFrame(rows, "message_id long, publish_time timestamp, payload binary").coalesce(1).write.mode("overwrite").parquet(f"{path}/claim_messages.parquet")
    return str(path)


@pytest.mark.parametrize("same_place", [True, False])
def test_archives_of_one_day_keep_each_others_rows(spark, tmp_path, same_place):
    claims, replayed, errors = (str(tmp_path / name) for name in ("claims", "replayed", "errors"))
    for turn, ids in enumerate([(1, 2), (3,), (3,)]):
        root = archive(spark, tmp_path / ("archive" if same_place else f"archive{turn}"), ids)
        rows, written = load_history(spark, root, claims)
        assert written == rows.count() == len(ids)
        assert replay_ingest(spark, root, replayed, errors).count() == len(ids)
    for path in (claims, replayed):
        assert sorted(r.claim_id for r in spark.read.parquet(path).select("claim_id").collect()) == ["c1", "c2", "c3"]
