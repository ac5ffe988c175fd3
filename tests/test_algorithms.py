"""Exact algorithms checked against brute force on small tables the tests build."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwatch.functions.ranking import ranked, running_sum
from claimwatch.operators import drift as DR
from claimwatch.operators import features as FE
from claimwatch.operators import metrics as MT


def test_ranked_is_exact_with_hot_key_and_copies(spark):
    rows = [("hot", 1)] * 3000 + [("hot", v) for v in range(500)] + [(f"k{i}", i % 7) for i in range(800)] + [(None, 3)] * 20
    df = spark.createDataFrame(rows, "k string, v long")
    r = ranked(df, [F.col("v").desc()], by=["k"], name="r").cache()
    per = r.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("r").alias("d"), F.max("r").alias("m")).collect()
    for row in per:
        assert row.n == row.d == row.m
    hot = [x.v for x in r.where(F.col("k") == "hot").orderBy("r").collect()]
    assert hot == sorted(hot, reverse=True)


def test_running_sum_matches_cumsum(spark):
    vals = [(i % 13, float(i % 5)) for i in range(2000)]
    df = spark.createDataFrame(vals, "g long, x double").dropDuplicates(["g", "x"])
    got = running_sum(df, {"cs": F.col("x")}, [F.col("x").asc()], by=["g"]).collect()
    for row in got:
        xs = sorted(v[1] for v in set(vals) if v[0] == row.g)
        assert row.cs == sum(x for x in xs if x <= row.x)


def test_split_quotas_published_example():
    assert FE.split_quotas(46266, 1226) == (37012, 981)
    assert FE.test_count(47492) == 9499


def test_split_quotas_of_columns_equal_integers(spark):
    rnd = random.Random(5)
    sizes = [(0, 0), (0, 7), (10 ** 12, 10 ** 12 - 1)] + [(rnd.randrange(10 ** rnd.randint(1, 12)), rnd.randrange(10 ** rnd.randint(1, 12))) for _ in range(500)]
    df = spark.createDataFrame(sizes, "n0 long, n1 long")
    t0, t1 = FE.split_quotas(F.col("n0"), F.col("n1"))
    for r in df.select("n0", "n1", t0.alias("t0"), t1.alias("t1")).collect():
        assert (r.t0, r.t1) == FE.split_quotas(r.n0, r.n1)


def test_stratified_split_exact_and_repeatable(spark, sf001):
    from claimwatch.sources.tables import read_table
    rows = FE.training_set(read_table(spark, sf001, "claim_facts"))
    a = FE.stratified_split(rows)
    counts = {(r.split, r.is_fraud): r["count"] for r in a.groupBy("split", "is_fraud").count().collect()}
    n1 = counts.get(("train", 1), 0) + counts.get(("test", 1), 0)
    n0 = counts.get(("train", 0), 0) + counts.get(("test", 0), 0)
    t0, t1 = FE.split_quotas(n0, n1)
    assert (counts[("train", 0)], counts[("train", 1)]) == (t0, t1)
    b = FE.stratified_split(rows.repartition(7))
    key = ["claim_id", "claim_amount", "patient_age", "days_to_submission", "split"]
    assert a.select(*key).exceptAll(b.select(*key)).count() == 0


def _brute_knn(points, k):
    out = {}
    for i, p in enumerate(points):
        d = sorted(math.dist(p, q) for j, q in enumerate(points) if j != i)
        out[i] = d[:k]
    return out


def _ks(a, b):
    xs = sorted(set(a) | set(b))
    n, m = len(a), len(b)
    return max(abs(sum(v <= x for v in a) / n - sum(v <= x for v in b) / m) for x in xs)


def test_ks_statistic_and_p_value(spark):
    rnd = random.Random(9)
    base, recent = [], []
    for i in range(300):
        base.append((rnd.choice([100.0, 200.0, 300.0, 5000.0]), rnd.randint(0, 80), rnd.choice([None, 3, 10, 70])))
    for i in range(200):
        recent.append((rnd.choice([100.0, 300.0, 6000.0, 9000.0]), rnd.randint(20, 95), rnd.choice([3, 10, 70, 90])))
    as_of = "2027-01-01T00:00:00Z"
    rows = [(a, g, l, "PAID", "ER", "2026-11-15 10:00:00") for a, g, l in base] + \
           [(a, g, l, "DENIED", "Office", "2026-12-29 10:00:00") for a, g, l in recent]
    df = spark.createDataFrame(rows, "claim_amount double, patient_age long, days_to_submission long, claim_status string, "
                                     "place_of_service string, ts string").select(
        "*", F.col("ts").cast("timestamp").alias("processing_timestamp"), F.lit(0).cast("long").alias("synthetic_label_is_fraud"))
    got = {r.feature: r for r in DR.ks_drift(df, as_of).collect()}
    for idx, name in enumerate(["claim_amount", "patient_age", "days_to_submission"]):
        a = [r[idx] for r in base if r[idx] is not None]
        b = [r[idx] for r in recent if r[idx] is not None]
        d = _ks(a, b)
        assert abs(got[name].statistic - d) < 1e-12
        lam = d * math.sqrt(len(a) * len(b) / (len(a) + len(b)))
        p = 1.0 if lam < 0.2 else min(1, max(0, 2 * sum((-1) ** (j - 1) * math.exp(-2 * j * j * lam * lam) for j in range(1, 101))))
        assert abs(got[name].p_value - p) < 1e-12
    assert got["status_paid"].statistic == 1.0 and got["status_paid"].drift


def test_roc_auc_ties_half(spark):
    rnd = random.Random(1)
    rows = [(round(rnd.random(), 1), rnd.randint(0, 1)) for _ in range(500)]
    df = spark.createDataFrame(rows, "score double, actual int")
    got = MT.roc_auc(df).first()
    pos = [s for s, a in rows if a == 1]
    neg = [s for s, a in rows if a == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert abs(got.roc_auc - brute) < 1e-12 and got.positives == len(pos)
    assert MT.roc_auc(df.where("actual = 1")).first().roc_auc is None


def test_classification_report_published_counts(spark):
    cm = spark.createDataFrame([(0.5, 9218, 36, 200, 45)], "threshold double, tn long, fp long, fn long, tp long")
    rep = {r.row_name: r for r in MT.classification_report(cm).collect()}
    assert round(rep["1"].precision, 4) == 0.5556 and round(rep["1"].recall, 4) == 0.1837
    assert rep["accuracy"].precision is None and rep["accuracy"].support == 9499
