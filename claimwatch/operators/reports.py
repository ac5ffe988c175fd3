"""Investigator and monitoring reports over the warehouse fact and dead-letter tables.

Aggregations are hash aggregates with map-side partial aggregation, so a provider or day holding
a third of the rows costs no hot task; time predicates are written as ranges on the raw column so
they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwatch.functions import columns as C
from claimwatch.functions.ranking import ranked, top_k
from claimwatch.functions.time import (DEFAULT_AS_OF, DEFAULT_DAY, in_trailing_range, minus, on_day,
                                       ts_lit, week_start)
from claimwatch.schemas import CLAIM_FACTS, FACT_COLUMNS


def count_claims(claims: DataFrame, errors: DataFrame) -> DataFrame:
    """Row counts of the fact and dead-letter tables, repeats and nulls included.

    Both tables are tagged and unioned into one aggregate, so each is scanned once (only row
    counts are read) and no join is needed.
    """
    tagged = claims.select(F.lit(1).alias("c"), F.lit(0).alias("e")).unionByName(
        errors.select(F.lit(0).alias("c"), F.lit(1).alias("e")))
    return tagged.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("claims"),
                      F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("errors"))


def claims_in_window(claims: DataFrame, as_of=DEFAULT_AS_OF, since_days: float = 30,
                     until_days: float | None = None) -> DataFrame:
    """Claims processed in [as_of - since, as_of - until], both ends inclusive."""
    return claims.where(in_trailing_range("processing_timestamp", as_of, since_days, until_days))


def daily_volume(claims: DataFrame, min_count: int = 10) -> DataFrame:
    """Claims per UTC day from the first to the last day with rows; empty days FAIL, thin days WARN."""
    counts = (claims.where(F.col("processing_timestamp").isNotNull())
              .groupBy(F.to_date("processing_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("claims")))
    days = counts.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    out = days.join(counts, "day", "left").select("day", F.coalesce("claims", F.lit(0)).cast("long").alias("claims"))
    status = (F.when(F.col("claims") == 0, "FAIL").when(F.col("claims") < min_count, "WARN").otherwise("OK"))
    return out.withColumn("status", status)


def _daily_counts(claims: DataFrame, errors: DataFrame) -> DataFrame:
    """Claims and errors per UTC day in one aggregate over both tables (no join)."""
    c = (claims.where(F.col("processing_timestamp").isNotNull())
         .select(F.to_date("processing_timestamp").alias("day"), F.lit(1).alias("c"), F.lit(0).alias("e")))
    e = (errors.where(F.col("error_timestamp").isNotNull())
         .select(F.to_date("error_timestamp").alias("day"), F.lit(0).alias("c"), F.lit(1).alias("e")))
    return (c.unionByName(e).groupBy("day")
            .agg(F.sum("c").cast("long").alias("claims"), F.sum("e").cast("long").alias("errors")))


def error_pct(errors, claims) -> F.Column:
    """100 * errors / (errors + claims); 100 with errors and no claims, 0 when both are 0."""
    e, c = C.col_of(errors), C.col_of(claims)
    return F.coalesce(F.try_divide(e * 100.0, e + c), F.lit(0.0))


def error_rate(claims: DataFrame, errors: DataFrame, max_pct: float = 5.0) -> DataFrame:
    """Daily dead-letter share of incoming claims; warns strictly above ``max_pct``."""
    d = _daily_counts(claims, errors)
    pct = error_pct("errors", "claims")
    return d.select("day", "claims", "errors", pct.alias("error_pct"), (pct > max_pct).alias("warning"))


def risk_label(flag) -> F.Column:
    return F.when(C.col_of(flag), "High Risk").otherwise("Normal")


def risk_distribution(claims: DataFrame) -> DataFrame:
    """Claims per UTC day and high-risk flag value (null is its own group)."""
    return (claims.where(F.col("processing_timestamp").isNotNull())
            .groupBy(F.to_date("processing_timestamp").alias("day"), "high_risk_flag")
            .agg(F.count(F.lit(1)).alias("claims"))
            .select("day", "high_risk_flag", risk_label("high_risk_flag").alias("label"), "claims"))


def error_breakdown(errors: DataFrame) -> DataFrame:
    """Dead-letter error texts by frequency, with the last time each was seen."""
    counts = errors.groupBy("error").agg(F.count(F.lit(1)).alias("errors"),
                                         F.max("error_timestamp").alias("last_seen"))
    out = ranked(counts, [F.col("errors").desc(), F.col("error").asc()], name="rank")
    return out.select(F.col("rank").cast("int").alias("rank"), "error", "errors", "last_seen")


def quality_report(claims: DataFrame, errors: DataFrame, day=DEFAULT_DAY, min_count: int = 10,
                   max_pct: float = 5.0) -> DataFrame:
    """The daily data-quality checks for one day as (check, value, status) rows.

    daily_volume FAILs at 0 and WARNs below ``min_count``; error_rate WARNs above ``max_pct``;
    high_risk_claims and normal_claims are informational. One scan of each table.
    """
    c = claims.where(on_day("processing_timestamp", day)).select(
        F.lit(1).alias("c"), F.when(F.col("high_risk_flag"), 1).otherwise(0).alias("h"), F.lit(0).alias("e"))
    e = errors.where(on_day("error_timestamp", day)).select(F.lit(0).alias("c"), F.lit(0).alias("h"), F.lit(1).alias("e"))
    both = c.unionByName(e).agg(F.coalesce(F.sum("c"), F.lit(0)).alias("claims"),
                                F.coalesce(F.sum("h"), F.lit(0)).alias("high"),
                                F.coalesce(F.sum("e"), F.lit(0)).alias("errors"))
    pct = error_pct("errors", "claims")
    vol_status = F.when(F.col("claims") == 0, "FAIL").when(F.col("claims") < min_count, "WARN").otherwise("OK")
    rows = F.array(
        F.struct(F.lit("daily_volume").alias("check"), F.col("claims").cast("double").alias("value"), vol_status.alias("status")),
        F.struct(F.lit("error_rate").alias("check"), pct.alias("value"),
                 F.when(pct > max_pct, "WARN").otherwise("OK").alias("status")),
        F.struct(F.lit("high_risk_claims").alias("check"), F.col("high").cast("double").alias("value"), F.lit("INFO").alias("status")),
        F.struct(F.lit("normal_claims").alias("check"), (F.col("claims") - F.col("high")).cast("double").alias("value"),
                 F.lit("INFO").alias("status")),
    )
    return both.select(F.inline(rows))


def latest_claims(claims: DataFrame, day=DEFAULT_DAY, limit: int = 100) -> DataFrame:
    """A day's claims, most recently processed first."""
    rows = claims.where(on_day("processing_timestamp", day)).select(
        "claim_id", "processing_timestamp", "claim_amount", "fraud_risk_score", "high_risk_flag")
    return top_k(rows, [F.col("processing_timestamp").desc(), F.col("claim_id").asc()], limit)


def high_risk_report(claims: DataFrame) -> DataFrame:
    """Every flagged claim by fraud score (highest first), numbered over the whole table."""
    rows = claims.where(F.col("high_risk_flag")).select(
        "claim_id", "fraud_risk_score", "claim_amount", "provider_region", "processing_timestamp")
    out = ranked(rows, [F.col("fraud_risk_score").desc_nulls_last(), F.col("claim_id").asc(),
                        F.col("processing_timestamp").asc()], name="rank")
    return out.select("rank", "claim_id", "fraud_risk_score", "claim_amount", "provider_region")


def recent_claims(claims: DataFrame, as_of=DEFAULT_AS_OF, lookback_minutes: float = 60, limit: int = 10) -> DataFrame:
    """Newest claims processed within the lookback, with whole minutes since processing."""
    now = ts_lit(as_of)
    ts = F.col("processing_timestamp")
    rows = claims.where((ts >= minus(now, minutes=lookback_minutes)) & (ts <= now)).select(
        "claim_id", "processing_timestamp",
        F.floor((F.unix_micros(now) - F.unix_micros(ts)) / F.lit(60_000_000)).cast("long").alias("age_minutes"),
        "claim_amount", "fraud_risk_score")
    return top_k(rows, [ts.desc(), F.col("claim_id").asc()], limit)


def latest_ingested(claims: DataFrame, limit: int = 20) -> DataFrame:
    """Most recently ingested claims with amount, age and training label."""
    rows = claims.where(F.col("ingest_ts").isNotNull()).select(
        "claim_id", "ingest_ts", "claim_amount", "patient_age", "synthetic_label_is_fraud", "processing_timestamp")
    out = top_k(rows, [F.col("ingest_ts").desc(), F.col("claim_id").asc(),
                       F.col("processing_timestamp").asc_nulls_last()], limit)
    return out.drop("processing_timestamp")


def latest_submitted(claims: DataFrame, limit: int = 5) -> DataFrame:
    """Claims with the newest submission dates."""
    rows = claims.select("claim_id", "submission_date", "claim_amount", "claim_status", "processing_timestamp")
    out = top_k(rows, [F.col("submission_date").desc_nulls_last(), F.col("claim_id").asc(),
                       F.col("processing_timestamp").asc_nulls_last()], limit)
    return out.drop("processing_timestamp")


def label_distribution(claims: DataFrame) -> DataFrame:
    """Claims per label value (null included) and their share, rounded half up to 2 decimals."""
    counts = claims.groupBy("synthetic_label_is_fraud").agg(F.count(F.lit(1)).alias("claims"))
    # The grouped result has one row per label value, so a window over all of it is tiny.
    total = F.sum("claims").over(Window.partitionBy())
    return counts.select("synthetic_label_is_fraud", "claims",
                         F.round(F.col("claims") * 100.0 / total, 2).alias("pct"))


def missing_profile(claims: DataFrame) -> DataFrame:
    """Per column: rows, nulls, blanks (empty/white-space text or the text None; empty arrays)
    and the null percentage. One pass over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in CLAIM_FACTS.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
        type_name = f.dataType.typeName()
        if type_name == "string":
            blank = c.rlike(r"(?U)^\s*$") | (c == "None")  # white space of any alphabet
        elif type_name == "array":
            blank = F.size(c) == 0
        else:
            blank = F.lit(False)
        aggs.append(F.count_if(blank).alias(f"b_{f.name}"))
    wide = claims.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"n_{name}").alias("nulls"),
                              F.col(f"b_{name}").alias("blanks")) for name in FACT_COLUMNS])
    return wide.select(F.col("_rows").alias("rows"), F.inline(rows)).select(
        "column_name", "rows", "nulls", "blanks",
        F.coalesce(F.try_divide(F.col("nulls") * 100.0, F.col("rows")), F.lit(0.0)).alias("null_pct"))


def _fraud_rate_aggs():
    label = F.col("synthetic_label_is_fraud")
    return [F.count_if(label.isNotNull()).alias("claims"), F.count_if(label == 1).alias("frauds")]


def fraud_trends_by_region(claims: DataFrame) -> DataFrame:
    """Labelled fraud rate per provider region (exact text; null is its own group)."""
    return (claims.groupBy("provider_region").agg(*_fraud_rate_aggs())
            .withColumn("fraud_rate", F.try_divide(F.col("frauds").cast("double"), F.col("claims"))))


def fraud_trends_by_procedure(claims: DataFrame) -> DataFrame:
    """Labelled fraud rate per procedure code; a code repeated within a claim counts once."""
    codes = claims.select(F.explode(F.array_distinct("procedure_codes")).alias("procedure_code"),
                          "synthetic_label_is_fraud").where(F.col("procedure_code").isNotNull())
    return (codes.groupBy("procedure_code").agg(*_fraud_rate_aggs())
            .withColumn("fraud_rate", F.try_divide(F.col("frauds").cast("double"), F.col("claims"))))


def approx_amount_percentiles(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Weekly approximate median, p90 and p99 of claim amounts (rank error about 1/accuracy)."""
    q = F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy)
    return (claims.where(F.col("ingest_ts").isNotNull())
            .groupBy(week_start("ingest_ts").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("claims"), q.alias("q"))
            .select("week_start", "claims", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_patients(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Claims and approximate distinct patients per provider (HyperLogLog++ sketches merge map-side)."""
    return claims.groupBy("provider_id").agg(F.count(F.lit(1)).alias("claims"),
                                             F.approx_count_distinct("patient_id", rsd).alias("patients"))


def new_fraud_count(claims: DataFrame, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Claims labelled fraud processed since as_of - days (no upper bound)."""
    return (claims.where(in_trailing_range("processing_timestamp", as_of, days))
            .agg(F.count_if(F.col("synthetic_label_is_fraud") == 1).alias("new_fraud_cases")))


def training_readiness(claims: DataFrame, as_of=DEFAULT_AS_OF, days: float = 30,
                       min_claims: int = 1000, min_frauds: int = 50) -> DataFrame:
    """Whether the trailing ``days`` hold enough claims, then enough frauds, to retrain."""
    agg = (claims.where(in_trailing_range("processing_timestamp", as_of, days))
           .agg(F.count(F.lit(1)).alias("total_claims"),
                F.count_if(F.col("synthetic_label_is_fraud") == 1).alias("fraud_claims")))
    reason = (F.when(F.col("total_claims") < min_claims, "not_enough_claims")
              .when(F.col("fraud_claims") < min_frauds, "not_enough_fraud"))
    return agg.select("total_claims", "fraud_claims", reason.isNull().alias("ready"), reason.alias("reason"))


def capped_sample(claims: DataFrame, n: int = 10_000, seed: int = 42) -> DataFrame:
    """At most ``n`` whole rows, chosen by a content hash so the choice ignores partitioning and order.

    Counts per hash bucket (at most 65,536) show which buckets hold the first ``n`` rows; only
    those are sorted, instead of ``n`` rows of every task.
    """
    checked = claims.withColumn("_hash", C.row_hash(*FACT_COLUMNS, seed=seed)).withColumn("_bucket", F.shiftright("_hash", 48))
    sizes = checked.groupBy("_bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("_bucket")) - F.col("n")
    last = sizes.select("_bucket", before.alias("before")).where(F.col("before") < n).agg(F.max("_bucket")).scalar()
    return checked.where(F.col("_bucket") <= last).orderBy("_hash", *FACT_COLUMNS).limit(n).select(claims.columns)


def dedup_claims(claims: DataFrame) -> DataFrame:
    """One row per claim_id, the earliest write (processing time, then ingest time; nulls last), plus
    the number of copies. A single hash aggregate: repeats collapse map-side before the shuffle."""
    key = F.struct(F.col("processing_timestamp").isNull(), F.col("processing_timestamp"),
                   F.col("ingest_ts").isNull(), F.col("ingest_ts"))
    kept = F.min_by(F.struct(*[F.col(c) for c in FACT_COLUMNS]), key)
    return (claims.groupBy("claim_id").agg(kept.alias("kept"), F.count(F.lit(1)).alias("copies"))
            .select(*[F.col(f"kept.{c}").alias(c) for c in FACT_COLUMNS], "copies"))
