"""Jobs without a SQL statement, checked against plain-Python computations over the sample tables."""

import collections
import datetime as dt
import decimal
import statistics

import pyarrow.parquet as pq

from claimwatch.operators.reports import missing_profile
from claimwatch.plans import messages as PM
from claimwatch.plans import operational as PO
from claimwatch.plans import warehouse as PW
from claimwatch.sources.tables import read_table


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def test_delivery_audit(spark, odd):
    msgs = _rows(odd, "claim_messages")
    first = {}
    by_id = {}
    for m in msgs:
        by_id[m["message_id"]] = m
        key = bytes(m["payload"])
        cand = (m["publish_time"], m["message_id"])
        if key not in first or cand < first[key]:
            first[key] = cand
    want = collections.defaultdict(lambda: [0, set(), set()])
    for m in msgs:
        day = m["publish_time"].date()
        want[day][0] += 1
        want[day][1].add(m["message_id"])
        if first[bytes(m["payload"])][1] != m["message_id"]:
            want[day][2].add(m["message_id"])
    got = {r.day: r for r in PM.delivery_audit(spark, odd).collect()}
    assert set(got) == set(want)
    for day, (n, ids, rep) in want.items():
        g = got[day]
        assert (g.deliveries, g.messages, g.redeliveries, g.republished) == (n, len(ids), n - len(ids), len(rep))


def test_impute_medians(spark, odd):
    facts = [r for r in _rows(odd, "claim_facts") if r["synthetic_label_is_fraud"] is not None
             and r["claim_amount"] is not None and r["patient_age"] is not None]
    lags = [r["days_to_submission"] for r in facts if r["days_to_submission"] is not None]
    ages = [r["patient_age"] for r in facts]
    row = PW.impute_features(spark, odd).first()
    assert row.median_lag == (statistics.median(lags) if lags else 0.0)
    assert row.median_age == statistics.median(ages)
    assert PW.impute_features(spark, odd).where("days_to_submission is null or patient_age is null").count() == 0


def test_patient_rollup(spark, odd):
    reg = _rows(odd, "claim_registry")
    patients = _rows(odd, "patients")
    got = {r.patient_id: r for r in PO.patient_rollup(spark, odd).collect()}
    assert len(got) == len(patients)
    for p in patients:
        mine = [r for r in reg if r["patient_id"] == p["patient_id"]]
        g = got[p["patient_id"]]
        assert g.total_claims == len(mine)
        cents = sum(int(decimal.Decimal(str(r["claim_amount"])).scaleb(2).to_integral_value(decimal.ROUND_HALF_UP)) for r in mine)
        assert abs(g.total_claim_amount - cents / 100) < 1e-9
        assert g.high_risk_claims == sum(1 for r in mine if r["high_risk_flag"] is True)
        aged = [r for r in mine if r["patient_age"] is not None]
        if aged:
            best = max(aged, key=lambda r: (r["processing_timestamp"] is not None, r["processing_timestamp"] or 0, r["claim_id"]))
            assert g.patient_age == best["patient_age"]
        else:
            assert g.patient_age == p["patient_age"]


def test_claims_in_window(spark, odd):
    end = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    times = [r["processing_timestamp"] for r in _rows(odd, "claim_facts") if r["processing_timestamp"]]
    inside = lambda t, since, until: end - dt.timedelta(days=since) <= t.astimezone(dt.timezone.utc) and (until is None or t <= end - dt.timedelta(days=until))
    for since, until in ((30, None), (60, 30)):
        want = sum(inside(t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc), since, until) for t in times)
        assert PW.claims_in_window(spark, odd, "2026-12-01T00:00:00Z", since, until).count() == want > 0


def test_missing_profile(spark, odd):
    """One column gets values made up for the test, blanks of other alphabets among them."""
    facts = read_table(spark, odd, "claim_facts")
    made = spark.createDataFrame([("", "a"), (" \t\n", "b"), ("　\xa0", "c"), ("None", "d"), ("none", "e"), ("x ", "f"), (None, "g")], "notes string, claim_id string")
    got = {r.column_name: r for r in missing_profile(facts.unionByName(made, allowMissingColumns=True)).collect()}
    rows = _rows(odd, "claim_facts")
    assert set(got) == set(rows[0])
    for name, r in got.items():
        values = [row[name] for row in rows]
        blanks = sum(v == [] or isinstance(v, str) and (not v.strip() or v == "None") for v in values)
        nulls = sum(v is None for v in values) + {"claim_id": 0, "notes": 1}.get(name, 7)
        assert (r.rows, r.nulls, r.blanks) == (len(rows) + 7, nulls, blanks + 4 * (name == "notes")), name
        assert abs(r.null_pct - 100 * nulls / (len(rows) + 7)) < 1e-9
