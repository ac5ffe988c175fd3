"""Distribution drift between a baseline and a recent period, and the retraining decision.

One scan tags each claim with its period; features are unpivoted to (feature, value) and
collapsed to counts per distinct value before any ordering, so the two-sample Kolmogorov-Smirnov
statistic is exact with ties and its cost follows distinct values, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwatch.functions import columns as C
from claimwatch.functions.ranking import running_sum
from claimwatch.functions.time import DEFAULT_AS_OF, date_lit, minus, ts_lit

# Drift periods in days before as_of: baseline [60, 30] inclusive, recent the last 7 days.
BASELINE_DAYS = (60, 30)
RECENT_DAYS = 7
MIN_PERIOD_ROWS = 100
MIN_FEATURE_VALUES = 10
ALPHA = 0.05
MIN_NEW_FRAUDS = 100


def tag_periods(claims: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Claims in either period with a ``period`` column (baseline or recent) and the 7 features."""
    now = ts_lit(as_of)
    ts = F.col("processing_timestamp")
    lo, hi = BASELINE_DAYS
    base = (ts >= minus(now, days=lo)) & (ts <= minus(now, days=hi))
    recent = ts >= minus(now, days=RECENT_DAYS)
    period = F.when(base, "baseline").when(recent, "recent")
    return (claims.where(ts >= minus(now, days=max(lo, RECENT_DAYS)))
            .select(period.alias("period"), "claim_status", "place_of_service", "claim_amount", "patient_age", "days_to_submission",
                    *C.flag_columns(), "synthetic_label_is_fraud")
            .where(F.col("period").isNotNull()))


def _period_counts(tagged: DataFrame) -> DataFrame:
    return tagged.agg(F.count_if(F.col("period") == "baseline").alias("baseline_rows"),
                      F.count_if(F.col("period") == "recent").alias("recent_rows"),
                      F.count_if((F.col("period") == "recent") & (F.col("synthetic_label_is_fraud") == 1))
                      .alias("new_fraud_cases"))


def drift_windows(claims: DataFrame, as_of=DEFAULT_AS_OF, min_rows: int = MIN_PERIOD_ROWS) -> DataFrame:
    """Rows per period and whether both periods hold at least ``min_rows``."""
    c = _period_counts(tag_periods(claims, as_of))
    ok = (F.col("baseline_rows") >= min_rows) & (F.col("recent_rows") >= min_rows)
    rows = F.array(F.struct(F.lit("baseline").alias("period"), F.col("baseline_rows").alias("rows")),
                   F.struct(F.lit("recent").alias("period"), F.col("recent_rows").alias("rows")))
    return c.select(F.inline(rows), ok.alias("sufficient"))


def ks_drift(claims: DataFrame, as_of=DEFAULT_AS_OF, alpha: float = ALPHA,
             min_values: int = MIN_FEATURE_VALUES) -> DataFrame:
    """Two-sided two-sample KS test per feature between the periods (nulls dropped).

    D = max_x |F_b(x) - F_r(x)| over the pooled distinct values; p is asymptotic (see
    ``ks_p_value``); drift when p < alpha. Features with fewer than ``min_values`` on a side get no row.
    """
    tagged = tag_periods(claims, as_of)
    long = tagged.select("period", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in C.FEATURES])).alias("kv"))
    long = long.select("period", "kv.feature", "kv.value").where(F.col("value").isNotNull())
    per_value = long.groupBy("feature", "value").agg(
        F.count_if(F.col("period") == "baseline").alias("_b"), F.count_if(F.col("period") == "recent").alias("_r"))
    return ks_test(per_value, ["feature"], alpha, min_values)


def ks_test(per_value: DataFrame, by: list[str], alpha: float = ALPHA, min_values: int = MIN_FEATURE_VALUES) -> DataFrame:
    """The KS test of each group in ``by`` from the counts ``_b`` (baseline) and ``_r`` (recent) of each distinct ``value``."""
    cum = running_sum(per_value, {"_cb": F.col("_b"), "_cr": F.col("_r")}, [F.col("value").asc()], by=by)
    totals = per_value.groupBy(*by).agg(F.sum("_b").alias("n"), F.sum("_r").alias("m"))
    joined = cum.join(totals, by)
    gap = F.abs(F.col("_cb").cast("double") * F.col("m") - F.col("_cr").cast("double") * F.col("n"))
    stat = joined.groupBy(*by, "n", "m").agg(F.max(gap).alias("_gap"))
    d = F.col("_gap") / (F.col("n").cast("double") * F.col("m"))
    out = stat.where((F.col("n") >= min_values) & (F.col("m") >= min_values)).select(
        *by, F.col("n").cast("long").alias("n_baseline"), F.col("m").cast("long").alias("n_recent"),
        d.alias("statistic"))
    p = C.ks_p_value(F.col("statistic"), F.col("n_baseline"), F.col("n_recent"))
    return out.select("*", p.alias("p_value"), (p < alpha).alias("drift"))


def retrain_decision(claims: DataFrame, as_of=DEFAULT_AS_OF, min_rows: int = MIN_PERIOD_ROWS,
                     min_new_frauds: int = MIN_NEW_FRAUDS, alpha: float = ALPHA) -> DataFrame:
    """One row: drift_detected, new_fraud_cases, retrain and reason.

    Insufficient drift data (either period under ``min_rows``) means no retraining whatever the
    fraud count; otherwise drift wins as the reason, then at least ``min_new_frauds`` recent frauds.
    The KS summary and the period counts are two one-row aggregates combined by a union and a
    final aggregate, not a join.
    """
    ks = ks_drift(claims, as_of, alpha).agg(F.max(F.col("drift").cast("int")).alias("_drift"))
    counts = _period_counts(tag_periods(claims, as_of))
    both = (ks.select("_drift", *[F.lit(None).cast("long").alias(c) for c in ("baseline_rows", "recent_rows", "new_fraud_cases")])
            .unionByName(counts.select(F.lit(None).cast("int").alias("_drift"), "baseline_rows", "recent_rows", "new_fraud_cases")))
    one = both.agg(F.max("_drift").alias("_drift"), F.max("baseline_rows").alias("b"), F.max("recent_rows").alias("r"),
                   F.max("new_fraud_cases").alias("new_fraud_cases"))
    drift = F.coalesce(F.col("_drift") == 1, F.lit(False))
    insufficient = (F.col("b") < min_rows) | (F.col("r") < min_rows)
    frauds = F.col("new_fraud_cases") >= min_new_frauds
    retrain = F.when(insufficient, F.lit(False)).otherwise(drift | frauds)
    reason = (F.when(insufficient, "insufficient_data").when(drift, "data_drift").when(frauds, "new_fraud_cases"))
    return one.select(drift.alias("drift_detected"), F.col("new_fraud_cases").cast("long").alias("new_fraud_cases"),
                      retrain.alias("retrain"), reason.alias("reason"))


DAY, HOUR = 86_400_000_000, 3_600_000_000  # microseconds


def _served_runs(counts: DataFrame, first: Column, last: Column) -> DataFrame:
    """Repeat counts of rows for every daily run whose baseline or recent period holds them.

    ``_floor`` and ``_ceil`` are the last run not after the rows' time and the first not before it.
    """
    def runs(name: str, start: Column, end: Column) -> Column:
        start, end = F.greatest(start, first), F.least(end, last)
        days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(days, lambda day: F.struct(day.alias("run"), F.lit(name).alias("period")))

    far, near = BASELINE_DAYS
    both = F.concat(runs("baseline", F.col("_ceil") + near, F.col("_floor") + far),
                    runs("recent", F.col("_ceil"), F.col("_floor") + RECENT_DAYS))
    return counts.select("*", F.inline(both))


def retrain_history(claims: DataFrame, first_day: str, last_day: str, run_hour: int = 8, min_rows: int = MIN_PERIOD_ROWS,
                    min_new_frauds: int = MIN_NEW_FRAUDS, alpha: float = ALPHA) -> DataFrame:
    """The retraining decision of each daily run between two days, as it was at ``run_hour`` UTC that day.

    One row serves up to 39 runs, so rows are first counted by value and day and only the counts
    are repeated; all runs are then tested at once.
    """
    first, last = (F.unix_date(date_lit(day)).cast("long") for day in (first_day, last_day))
    since = F.unix_micros("processing_timestamp") - run_hour * HOUR
    whole = F.call_function("div", since - F.pmod(since, F.lit(DAY)), F.lit(DAY))
    rows = claims.where(F.col("processing_timestamp").isNotNull()).select(
        whole.alias("_floor"), (whole + (F.pmod(since, F.lit(DAY)) != 0).cast("long")).alias("_ceil"),
        "claim_amount", "patient_age", "days_to_submission", *C.flag_columns(), "synthetic_label_is_fraud")

    def in_period(period: str, n: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("period") == period, F.col(n))), F.lit(0))

    values = (rows.select("_floor", "_ceil", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in C.FEATURES])))
        .where(F.col("value").isNotNull()).groupBy("_floor", "_ceil", "feature", "value").agg(F.count("*").alias("n")))
    per_value = _served_runs(values, first, last).groupBy("run", "feature", "value").agg(
        in_period("baseline", "n").alias("_b"), in_period("recent", "n").alias("_r"))
    drifted = ks_test(per_value, ["run", "feature"], alpha).groupBy("run").agg(F.count_if("drift").alias("_drifted"))

    daily = rows.groupBy("_floor", "_ceil").agg(F.count("*").alias("n"),
                                                F.count_if(F.col("synthetic_label_is_fraud") == 1).alias("frauds"))
    sizes = _served_runs(daily, first, last).groupBy("run").agg(
        in_period("baseline", "n").alias("b"), in_period("recent", "n").alias("r"), in_period("recent", "frauds").alias("f"))

    days = claims.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("run"))
    one = days.join(sizes, "run", "left").join(drifted, "run", "left").na.fill(0, ["b", "r", "f", "_drifted"])
    enough = (F.col("b") >= min_rows) & (F.col("r") >= min_rows)
    reason = (F.when(~enough, "insufficient_data").when(F.col("_drifted") > 0, "data_drift")
              .when(F.col("f") >= min_new_frauds, "new_fraud_cases"))
    return one.select(F.timestamp_micros(F.col("run") * DAY + run_hour * HOUR).alias("run_at"),
                      F.when(enough, F.col("_drifted")).alias("drifted_features"), F.col("f").alias("new_fraud_cases"),
                      (enough & reason.isNotNull()).alias("retrain"), reason.alias("reason"))


def score_drift(scored: DataFrame, min_rows: int = MIN_PERIOD_ROWS, alpha: float = ALPHA) -> DataFrame:
    """One row: the KS test of ``score`` between the periods, null and no drift if either has too few rows."""
    per_value = scored.groupBy(F.lit("score").alias("feature"), F.col("score").alias("value")).agg(
        F.count_if(F.col("period") == "baseline").alias("_b"), F.count_if(F.col("period") == "recent").alias("_r"))
    test = ks_test(per_value, ["feature"], alpha, min_rows).select("statistic", "p_value", "drift")
    in_period = lambda name: F.when(F.col("period") == name, F.col("score"))
    sizes = scored.agg(F.count(in_period("baseline")).alias("n_baseline"), F.count(in_period("recent")).alias("n_recent"),
                       F.avg(in_period("baseline")).alias("mean_baseline"), F.avg(in_period("recent")).alias("mean_recent"))
    return sizes.join(test, F.lit(True), "left").na.fill(False, ["drift"])  # one row on each side
