"""Model-free evaluation: confusion counts, per-class report, exact ROC AUC and threshold sweeps.

Everything works on a scored table (a score column and a 0/1 actual column), so the heuristic
rule, a forest or any other scorer is evaluated the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwatch.functions import columns as C
from claimwatch.functions.ranking import running_sum

# Decision thresholds of the evaluation reports: fraud above 0.5, or at/above 0.3.
THRESHOLDS = [(0.5, False), (0.3, True)]


def predicted(score, threshold: float, inclusive: bool) -> Column:
    s = C.col_of(score)
    return s >= threshold if inclusive else s > threshold


def confusion(scored: DataFrame, score: str = "score", actual: str = "actual",
              thresholds=THRESHOLDS) -> DataFrame:
    """tn, fp, fn, tp per threshold from one aggregate; empty cells are 0."""
    aggs = []
    for i, (t, inc) in enumerate(thresholds):
        p = predicted(score, t, inc)
        a = F.col(actual) == 1
        aggs += [F.count_if(~a & ~p).alias(f"tn{i}"), F.count_if(~a & p).alias(f"fp{i}"),
                 F.count_if(a & ~p).alias(f"fn{i}"), F.count_if(a & p).alias(f"tp{i}")]
    wide = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"tn{i}").alias("tn"), F.col(f"fp{i}").alias("fp"),
                              F.col(f"fn{i}").alias("fn"), F.col(f"tp{i}").alias("tp"))
                     for i, (t, _) in enumerate(thresholds)])
    return wide.select(F.inline(rows))


def fraud_class_scores(cm: DataFrame) -> DataFrame:
    """Fraud-class precision, recall and F1 next to the confusion counts (0 when undefined)."""
    precision = C.safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = C.safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    f1 = C.safe_ratio(2 * precision * recall, precision + recall)
    return cm.select("*", precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def classification_report(cm: DataFrame) -> DataFrame:
    """Per threshold: rows 0, 1, accuracy, macro avg and weighted avg (precision, recall, f1, support)."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p0, r0 = C.safe_ratio(tn, tn + fn), C.safe_ratio(tn, tn + fp)
    p1, r1 = C.safe_ratio(tp, tp + fp), C.safe_ratio(tp, tp + fn)
    f0, f1 = C.safe_ratio(2 * p0 * r0, p0 + r0), C.safe_ratio(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, fn + tp
    n = s0 + s1
    acc = C.safe_ratio(tn + tp, n)
    w = lambda a, b: C.safe_ratio(a * s0 + b * s1, n)
    null = F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("0").alias("row_name"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("row_name"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("row_name"), null.alias("precision"), null.alias("recall"), acc.alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("row_name"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                 ((f0 + f1) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("row_name"), w(p0, p1).alias("precision"), w(r0, r1).alias("recall"),
                 w(f0, f1).alias("f1"), n.alias("support")),
    )
    return cm.select("threshold", F.inline(rows))


def roc_auc(scored: DataFrame, score: str = "score", actual: str = "actual", by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve per group: the share of (positive, negative) pairs where the
    positive scores higher, ties counting half; null when a class is empty.

    Rows collapse to counts per distinct score first; the running count of negatives below each
    score is a range-partitioned running sum, so no group or score sits whole in one task.
    """
    by = list(by or [])
    pos = F.col(actual) == 1
    per_score = scored.where(F.col(score).isNotNull()).groupBy(*by, score).agg(
        F.count_if(pos).alias("_pos"), F.count_if(~pos).alias("_neg"))
    cum = running_sum(per_score, {"_cneg": F.col("_neg")}, [F.col(score).asc()], by=by)
    u = F.col("_pos") * (F.col("_cneg") - F.col("_neg") + F.col("_neg") * 0.5)
    agg = cum.groupBy(*by).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                               F.sum(u).alias("_u"))
    auc = F.try_divide(F.col("_u"), F.col("positives").cast("double") * F.col("negatives"))
    return agg.select(*by, F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"),
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0), auc).alias("roc_auc"))


def threshold_report(scored: DataFrame, thresholds: list[float], score: str = "score", actual: str = "actual") -> DataFrame:
    """tp, fp, fn, tn, precision and recall at each threshold (fraud when score >= t)."""
    cm = confusion(scored, score, actual, [(t, True) for t in thresholds])
    return fraud_class_scores(cm).select("threshold", "tp", "fp", "fn", "tn", "precision", "recall")


def rule_scored(claims: DataFrame) -> DataFrame:
    """Usable claims with the heuristic rule score and the 0/1 actual label."""
    from claimwatch.operators.features import usable
    return usable(claims).select("*", C.rule_score().alias("score"),
                                 (F.col("synthetic_label_is_fraud") == 1).cast("int").alias("actual"))


def weekly_auc_drop(claims: DataFrame, baseline_auc: float = 0.5966, max_drop: float = 0.10) -> DataFrame:
    """Weekly ROC AUC of the rule score; a week drops when its AUC falls below (1 - max_drop) x baseline."""
    from claimwatch.functions.time import week_start
    scored = rule_scored(claims.where(F.col("processing_timestamp").isNotNull())).withColumn(
        "week_start", week_start("processing_timestamp"))
    auc = roc_auc(scored, by=["week_start"])
    return auc.select("week_start", "positives", "negatives", "roc_auc",
                      F.coalesce(F.col("roc_auc") < (1 - max_drop) * baseline_auc, F.lit(False)).alias("dropped"))
