"""Threshold boundaries and keyed-store rules on small rows built by the tests, plus laws over
the sample tables (dedup, capped sample, approximate queries)."""

import datetime as dt

from pyspark.sql import functions as F

from claimwatch.functions import columns as C
from claimwatch.operators import operational as O
from claimwatch.operators import reports as R
from claimwatch.schemas import CLAIM_FACTS, CLAIM_REGISTRY, FRAUD_ALERTS, ALERT_UPDATES
from claimwatch.sources.tables import read_table


def test_score_tiers_and_routes(spark):
    df = spark.createDataFrame([(0.29,), (0.3,), (0.5,), (0.7,), (0.71,), (0.8,), (None,)], "s double")
    got = df.select("s", C.risk_level("s").alias("lvl"), C.is_fraud("s").alias("f"), C.review_route("s").alias("r")).collect()
    table = {r.s: (r.lvl, r.f, r.r) for r in got}
    assert table[0.29] == ("LOW", False, "AUTO_APPROVE")
    assert table[0.3] == ("MEDIUM", False, "REVIEW_24H")
    assert table[0.5] == ("HIGH", False, "REVIEW_24H")
    assert table[0.7] == ("HIGH", True, "REVIEW_24H")
    assert table[0.71] == ("HIGH", True, "REVIEW_NOW")
    assert table[0.8] == ("CRITICAL", True, "REVIEW_NOW")
    assert table[None] == (None, None, None)


def test_rule_score_boundaries(spark):
    rows = [(5000.0, 50, 60), (5000.01, 50, 61), (10000.01, 1, 61), (10000.01, 2, None), (None, 1, 61)]
    df = spark.createDataFrame(rows, "a double, g long, l long")
    got = [r.s for r in df.select(C.rule_score("a", "g", "l").alias("s")).collect()]
    assert got == [0.0, 0.5, 0.9, 0.3, 0.2]


def test_error_pct_boundary(spark):
    df = spark.createDataFrame([(5, 95), (3, 0), (0, 0), (0, 7)], "e long, c long")
    got = [r.p for r in df.select(R.error_pct("e", "c").alias("p")).collect()]
    assert got == [5.0, 100.0, 0.0, 0.0]


def _registry(spark, rows):
    base = {c: None for c in CLAIM_REGISTRY.fieldNames()}
    out = []
    for r in rows:
        d = dict(base, **r)
        out.append(tuple(d[c] for c in CLAIM_REGISTRY.fieldNames()))
    return spark.createDataFrame(out, CLAIM_REGISTRY)


def _facts(spark, rows):
    base = {c: None for c in CLAIM_FACTS.fieldNames()}
    base.update(diagnosis_codes=[], procedure_codes=[])
    return spark.createDataFrame([tuple(dict(base, **r)[c] for c in CLAIM_FACTS.fieldNames()) for r in rows], CLAIM_FACTS)


def test_insert_reasons(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    facts = _facts(spark, [
        dict(claim_id="old", patient_id="p", provider_id="v", claim_amount=1.0, processing_timestamp=t1),
        dict(claim_id="nul", patient_id=None, provider_id="v", claim_amount=1.0, processing_timestamp=t1),
        dict(claim_id="nul", patient_id="p", provider_id="v", claim_amount=1.0, processing_timestamp=t2),
        dict(claim_id="long", patient_id="p", provider_id="v", claim_amount=1.0, patient_gender="MF", processing_timestamp=t1),
        dict(claim_id="ok", patient_id="p", provider_id="v", claim_amount=1.0, processing_timestamp=t1),
        dict(claim_id="ok", patient_id="p", provider_id="v", claim_amount=1.0, processing_timestamp=t1),
        dict(claim_id="mixed", patient_id=None, provider_id="v", claim_amount=1.0, processing_timestamp=t1, diagnosis_codes=["A"]),
        dict(claim_id="bad", patient_id=None, provider_id="v", claim_amount=1.0, processing_timestamp=t1),
        dict(claim_id="bad", patient_id="p", provider_id="v", claim_amount=1.0, patient_gender="MF", processing_timestamp=t1),
        dict(claim_id="mixed", patient_id="p", provider_id="v", claim_amount=2.0, processing_timestamp=t1, diagnosis_codes=["B"]),
    ])
    registry = _registry(spark, [dict(claim_id="old", patient_id="p", provider_id="v", claim_amount=1.0,
                                      last_updated=t1)])
    got = {r.claim_id: r for r in O.insert_claims(facts, registry).collect()}
    assert got["old"].reason == "exists"
    assert got["nul"].reason == "null_required"  # later valid write is never inserted
    assert got["long"].reason == "too_long"
    assert got["ok"].accepted and got["ok"].row.fraud_risk_score == 0.0 and got["ok"].row.high_risk_flag is False
    assert got["mixed"].accepted and got["mixed"].row.claim_amount == 2.0 and got["mixed"].row.diagnosis_codes == ["B"]
    assert got["bad"].reason == "too_long"  # the complete one is too long


def test_resolve_alerts_latest_update(spark):
    t = lambda d: dt.datetime(2026, 1, d)
    alerts = spark.createDataFrame([
        ("a1", "c1", t(1), "MODEL_SCORE", "HIGH", 0.7, None, False, None, None, None, t(1)),
        ("a2", "c2", t(1), "MODEL_SCORE", "LOW", 0.1, None, None, "INV-0001", "KEEP", t(2), t(1)),
    ], FRAUD_ALERTS)
    updates = spark.createDataFrame([
        (1, "a1", "INV-0002", " confirmed_fraud ", t(3), t(5)),
        (2, "a1", "INV-0003", None, None, t(5)),       # same time, larger id wins; null fields keep values
        (2, "a1", "INV-0003", None, None, t(5)),       # exact repeat
        (3, "zz", "INV-0004", "REFERRED", t(3), t(4)),  # unknown alert
    ], ALERT_UPDATES)
    snap, unknown = O.resolve_alerts(alerts, updates, "2027-01-01T00:00:00Z")
    got = {r.alert_id: r for r in snap.collect()}
    assert got["a1"].investigated is True and got["a1"].investigator_id == "INV-0003"
    assert got["a1"].resolution is None
    stamped = snap.where("alert_id = 'a1'").select(F.unix_micros("last_updated")).first()[0]
    assert stamped == int(dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert got["a2"].resolution == "KEEP" and got["a2"].investigated is None
    assert [r.alert_id for r in unknown.collect()] == ["zz"]


def test_create_alerts_runs_once(spark):
    registry = _registry(spark, [dict(claim_id="c1", patient_id="p", provider_id="v", claim_amount=1.0,
                                      high_risk_flag=True, fraud_risk_score=None, last_updated=dt.datetime(2026, 1, 1)),
                                 dict(claim_id="c2", patient_id="p", provider_id="v", claim_amount=1.0,
                                      high_risk_flag=None, fraud_risk_score=0.9, last_updated=dt.datetime(2026, 1, 1))])
    alerts = spark.createDataFrame([], FRAUD_ALERTS)
    first = O.create_alerts(registry, alerts)
    rows = first.collect()
    assert [(r.claim_id, r.severity, r.fraud_score, r.reason, len(r.alert_id)) for r in rows] == [("c1", "LOW", 0.0, "", 36)]
    again = O.create_alerts(registry, alerts.unionByName(first))
    assert again.count() == 0


def test_dedup_law_and_capped_sample(spark, sf001):
    facts = read_table(spark, sf001, "claim_facts")
    d = R.dedup_claims(facts)
    assert d.count() == facts.select("claim_id").distinct().count()
    assert d.agg(F.sum("copies")).first()[0] == facts.count()
    a = R.capped_sample(facts, 500)
    b = R.capped_sample(facts.repartition(11).orderBy(F.rand(3)), 500)
    assert a.count() == 500 and a.exceptAll(b).count() == 0


def test_approximate_queries_within_bounds(spark, sf001):
    facts = read_table(spark, sf001, "claim_facts")
    exact = {r.provider_id: r.n for r in facts.groupBy("provider_id").agg(F.countDistinct("patient_id").alias("n")).collect()}
    for r in R.approx_distinct_patients(facts).collect():
        assert abs(r.patients - exact[r.provider_id]) <= 0.05 * exact[r.provider_id]
    rows = facts.where(F.col("ingest_ts").isNotNull()).select(
        F.date_trunc("week", "ingest_ts").cast("date").alias("w"), "claim_amount").collect()
    by_week = {}
    for r in rows:
        by_week.setdefault(r.w, []).append(r.claim_amount)
    for r in R.approx_amount_percentiles(facts).collect():
        vals = by_week[r.week_start]
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(x <= v for x in vals)
            assert abs(rank - p * len(vals)) <= 0.01 * len(vals) + 1


def test_inserted_claims_and_codes_appear_together(spark, odd, tmp_path):
    from claimwatch.plans.operational import insert_operational_claims, stored
    store = str(tmp_path / "store")
    decisions = insert_operational_claims(spark, odd, store=store)
    registry = stored(spark, store, "claim_registry")
    accepted = decisions.where("accepted").select("claim_id")
    assert registry.groupBy("claim_id").count().where("count > 1").count() == 0
    assert accepted.join(registry, "claim_id", "left_anti").count() == 0
    for table in ("diagnosis_codes", "procedure_codes"):
        assert stored(spark, store, table).join(registry, "claim_id", "left_anti").count() == 0
    # A second run refuses every claim it inserted before.
    again = insert_operational_claims(spark, odd, store=store)
    assert again.where("accepted").count() == 0


def test_unknown_severity_comes_last(spark, sf001):
    """An alert with a made-up severity ranks behind every known one."""
    from claimwatch.operators.operational import alert_worklist
    from claimwatch.sources.tables import read_table

    alerts = read_table(spark, sf001, "fraud_alerts").where("not coalesce(investigated, false)").limit(20)
    odd = alerts.orderBy("alert_id").limit(1).selectExpr(*[f"'URGENT' as {c}" if c == "severity" else c for c in alerts.columns])
    tables = [read_table(spark, sf001, t) for t in ("claim_registry", "providers", "patients")]
    rows = alert_worklist(alerts.union(odd), *tables).orderBy("priority").collect()
    assert rows[-1].severity == "URGENT"


def test_only_missing_data_reads_as_none(spark, tmp_path):
    import pytest

    from claimwatch.sources.tables import read_if_exists

    assert read_if_exists(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    with pytest.raises(Exception):
        read_if_exists(lambda: spark.read.format("no_such_format").load(str(tmp_path)))


def test_quality_run_fails_without_claims(spark, sf001, tmp_path):
    """The report of a day without claims is still written before the run fails."""
    import pytest

    from claimwatch.plans.warehouse import data_quality_daily

    with pytest.raises(RuntimeError):
        data_quality_daily(spark, sf001, "1999-01-01", str(tmp_path / "q"))
    assert spark.read.parquet(str(tmp_path / "q")).where("status = 'FAIL'").count() == 1


def test_monitor_of_an_empty_table(spark, sf001, tmp_path):
    from claimwatch.sources.tables import read_table
    from claimwatch.streaming import windowed_volume

    read_table(spark, sf001, "claim_facts").limit(0).write.parquet(str(tmp_path / "claim_facts.parquet"))
    assert windowed_volume(spark, str(tmp_path)).count() == 0
