"""Watch how claims, providers and alerts behave over time, each job with its reference SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwatch.functions import columns as C
from claimwatch.functions.ranking import ranked
from claimwatch.operators import operational as O
from claimwatch.session import checkpoint_root
from claimwatch.sources.tables import read_table


def week_of(time: Column | str) -> Column:
    """The Monday that begins the week of an instant."""
    return F.to_date(F.date_trunc("week", time))


def ingest_latency_daily(spark: SparkSession, root: str, target_seconds: int = 30) -> DataFrame:
    """Per day how long claims took from entering the system to being stored, with exact percentiles.

    A claim counts by its first write. Bulk-loaded history, stored at its own ingest time, is left out.
    """
    stored, entered = F.col("processing_timestamp"), F.col("ingest_ts")
    order = F.struct(stored.alias("stored"), entered.isNull().alias("absent"), entered.alias("entered"))
    first = (read_table(spark, root, "claim_facts").where(stored.isNotNull()).groupBy("claim_id").agg(F.min(order).alias("w"))
             .where("w.entered is not null and w.entered != w.stored"))
    rows = first.select("claim_id", F.to_date("w.stored").alias("day"),
                        (F.unix_micros("w.stored") - F.unix_micros("w.entered")).alias("latency"))
    days = rows.groupBy("day").agg(F.count("*").alias("claims"), F.max("latency").alias("longest"),
                                   F.count_if(F.col("latency") >= target_seconds * 1_000_000).alias("late_claims"))
    placed = ranked(rows, [F.col("latency").asc(), F.col("claim_id").asc()], by=["day"], name="place")
    smallest = lambda percent: F.min(F.when(100 * F.col("place") >= percent * F.col("claims"), F.col("latency"))) / 1e6
    return (placed.join(days, "day").groupBy("day", "claims", "longest", "late_claims")
            .agg(smallest(50).alias("p50_seconds"), smallest(95).alias("p95_seconds"))
            .select("day", "claims", "p50_seconds", "p95_seconds", (F.col("longest") / 1e6).alias("max_seconds"), "late_claims"))


def provider_anomaly_weekly(spark: SparkSession, root: str, weeks: int = 8, limit: float = 3.0) -> DataFrame:
    """Weekly claims and amount of each provider against its own weeks before, to flag billing spikes.

    Each claim counts in the week of its first write; weeks without claims count as zero.
    """
    checkpoint_root(spark)
    stored, amount = F.col("processing_timestamp"), F.col("claim_amount")
    first = (read_table(spark, root, "claim_facts").where(stored.isNotNull()).groupBy("claim_id")
             .agg(F.min(F.struct(stored.alias("stored"), (-amount).alias("minus"), "provider_id")).alias("w")))
    weekly = (first.groupBy("w.provider_id", week_of("w.stored").alias("week_start"))
              .agg(F.count("*").alias("n"), F.sum(C.cents(-F.col("w.minus"))).alias("c")).checkpoint())
    last = weekly.agg(F.max("week_start").alias("last")).scalar()
    spans = weekly.groupBy("provider_id").agg(F.min("week_start").alias("first"))
    every = spans.select("provider_id", F.explode(F.sequence("first", last, F.expr("interval 7 days"))).alias("week_start"))
    full = every.join(weekly, ["provider_id", "week_start"], "left").na.fill(0, ["n", "c"])
    before = Window.partitionBy("provider_id").orderBy("week_start").rowsBetween(-weeks, -1)

    def z(name: str) -> Column:
        usable = (F.count(name).over(before) == weeks) & (F.min(name).over(before) < F.max(name).over(before))
        return F.when(usable, (F.col(name) - F.avg(name).over(before)) / F.stddev_samp(name).over(before))

    return full.select("provider_id", "week_start", F.col("n").alias("claims"), C.dollars("c").alias("amount"),
                       z("n").alias("claims_z"), z("c").alias("amount_z")).withColumn(
        "spike", F.coalesce(F.greatest("claims_z", "amount_z") > limit, F.lit(False)))


def false_positive_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per alert type and week of resolution the share of judged alerts that proved false, and its change."""
    alerts, _ = O.resolve_alerts(read_table(spark, root, "fraud_alerts"), read_table(spark, root, "alert_updates"))
    verdict = F.upper(F.trim("resolution"))
    weekly = (alerts.where(F.col("investigated") & F.col("resolution_timestamp").isNotNull())
              .groupBy("alert_type", week_of("resolution_timestamp").alias("week_start"))
              .agg(F.count("*").alias("resolved"), F.count_if(verdict == "CONFIRMED_FRAUD").alias("confirmed"),
                   F.count_if(verdict == "FALSE_POSITIVE").alias("false_positives")))
    rated = weekly.withColumn("false_positive_rate", F.try_divide(
        F.col("false_positives").cast("double"), F.col("confirmed") + F.col("false_positives")))
    earlier = rated.select("alert_type", F.date_add("week_start", 7).alias("week_start"), F.col("false_positive_rate").alias("_earlier"))
    return (rated.join(earlier, ["alert_type", "week_start"], "left")
            .withColumn("change", F.col("false_positive_rate") - F.col("_earlier")).drop("_earlier"))


def duplicate_billing_pairs(spark: SparkSession, root: str, days: int = 3) -> DataFrame:
    """Pairs of claims that bill one patient, provider and procedure within a few days of each other.

    Stored and paper claims are taken together. Services meet only in the same or the next span of
    ``days`` + 1 days, so a long history of one patient is never compared with itself as a whole.
    """
    columns = ["claim_id", "patient_id", "provider_id", "service_date", "procedure_codes"]
    claims = read_table(spark, root, "claim_facts").select(*columns).union(read_table(spark, root, "paper_claims").select(*columns))
    keys = ["patient_id", "provider_id", "procedure_code"]
    services = (claims.where(F.col("service_date").isNotNull())
                .select(*columns[:4], F.explode("procedure_codes").alias("procedure_code"))
                .where(F.col("procedure_code").isNotNull()).distinct()
                .withColumn("span", F.floor(F.unix_date("service_date") / (days + 1))))
    later = services.select(*keys, "span", F.col("claim_id").alias("other"), F.col("service_date").alias("other_date"))
    earlier = services.withColumn("span", F.explode(F.array("span", F.col("span") + 1)))
    apart = F.datediff("other_date", "service_date")
    pairs = (earlier.join(later, [*keys, "span"]).where(apart.between(0, days) & (F.col("claim_id") != F.col("other")))
             .groupBy(*keys, F.least("claim_id", "other").alias("claim_id"), F.greatest("claim_id", "other").alias("other_claim_id"))
             .agg(F.min(apart).alias("days_apart")))
    known = read_table(spark, root, "fraud_alerts").where("alert_type = 'DUPLICATE_BILLING'").select("claim_id").distinct()
    return (pairs.join(known.withColumn("_one", F.lit(True)), "claim_id", "left")
            .join(known.select(F.col("claim_id").alias("other_claim_id"), F.lit(True).alias("_two")), "other_claim_id", "left")
            .select("patient_id", "provider_id", "procedure_code", "claim_id", "other_claim_id", "days_apart",
                    F.coalesce("_one", "_two", F.lit(False)).alias("alerted")))


def patient_overuse(spark: SparkSession, root: str, days: int = 30, limit: float = 3.0) -> DataFrame:
    """Each patient's busiest thirty days of claims, flagging those far above other patients.

    Claims are counted by day first, so a patient's window holds days, however many claims there are.
    """
    checkpoint_root(spark)
    rows = read_table(spark, root, "claim_facts").where("patient_id is not null and claim_id is not null")
    claims = (rows.groupBy("patient_id", "claim_id").agg(F.min(F.unix_date(F.to_date("service_date"))).alias("day"))
              .where("day is not null"))
    daily = claims.groupBy("patient_id", "day").agg(F.count("*").alias("n"))
    period = Window.partitionBy("patient_id").orderBy("day").rangeBetween(0, days - 1)
    peaks = (daily.select("patient_id", "day", F.sum("n").over(period).alias("n")).groupBy("patient_id")
             .agg(F.min(F.struct((-F.col("n")).alias("minus"), "day")).alias("p"))
             .select("patient_id", (-F.col("p.minus")).alias("peak_claims"), F.col("p.day").alias("start")).checkpoint())
    inside = (claims.join(peaks, "patient_id").where(F.col("day").between(F.col("start"), F.col("start") + days - 1))
              .select("patient_id", "claim_id"))
    providers = (rows.select("patient_id", "claim_id", "provider_id").distinct().join(inside, ["patient_id", "claim_id"])
                 .groupBy("patient_id").agg(F.count_distinct("provider_id").alias("providers")))
    usual = peaks.agg((F.avg("peak_claims") + limit * F.stddev_samp("peak_claims")).alias("most")).scalar()
    return peaks.join(providers, "patient_id").select(
        "patient_id", "peak_claims", F.date_from_unix_date("start").alias("peak_start"), "providers",
        F.coalesce(F.col("peak_claims") > usual, F.lit(False)).alias("overuse"))


INGEST_LATENCY_DAILY_SQL = """
WITH stored AS (SELECT claim_id, min(processing_timestamp) AS p FROM claim_facts GROUP BY 1),
entered AS (SELECT s.claim_id, s.p, min(f.ingest_ts) AS i FROM stored s
            JOIN claim_facts f ON f.claim_id = s.claim_id AND f.processing_timestamp = s.p GROUP BY 1, 2),
waits AS (SELECT CAST(p AS DATE) AS day, epoch_us(p) - epoch_us(i) AS us FROM entered WHERE i <> p)
SELECT day, count(*), quantile_disc(us, 0.5) / 1e6, quantile_disc(us, 0.95) / 1e6, max(us) / 1e6, count(*) FILTER (WHERE us >= 30000000)
FROM waits GROUP BY 1
"""

PROVIDER_ANOMALY_WEEKLY_SQL = """
WITH first AS (
  SELECT provider_id, claim_amount, CAST(date_trunc('week', processing_timestamp) AS DATE) AS week FROM claim_facts
  WHERE processing_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY processing_timestamp, claim_amount DESC, provider_id) = 1),
weeks AS (SELECT provider_id, CAST(unnest(generate_series(min(week), (SELECT max(week) FROM first), INTERVAL 7 DAY)) AS DATE) AS week
          FROM first GROUP BY 1),
sums AS (SELECT w.provider_id, w.week, count(f.provider_id) AS n, coalesce(sum(CAST(round(f.claim_amount * 100) AS BIGINT)), 0) AS c
         FROM weeks w LEFT JOIN first f ON f.provider_id = w.provider_id AND f.week = w.week GROUP BY 1, 2),
scores AS (SELECT provider_id, week, n, c / 100 AS amount,
  CASE WHEN count(*) OVER b = 8 AND min(n) OVER b < max(n) OVER b THEN (n - avg(n) OVER b) / stddev_samp(n) OVER b END AS nz,
  CASE WHEN count(*) OVER b = 8 AND min(c) OVER b < max(c) OVER b THEN (c - avg(c) OVER b) / stddev_samp(c) OVER b END AS cz
  FROM sums WINDOW b AS (PARTITION BY provider_id ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(nz > 3, false) OR coalesce(cz > 3, false) FROM scores
"""

FALSE_POSITIVE_TRENDS_SQL = """
WITH newest AS (
  SELECT * FROM alert_updates QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY recorded_at DESC, update_id DESC) = 1),
judged AS (
  SELECT a.alert_type, upper(trim(coalesce(u.resolution, a.resolution))) AS verdict,
         CAST(date_trunc('week', coalesce(u.resolution_timestamp, a.resolution_timestamp)) AS DATE) AS week
  FROM fraud_alerts a LEFT JOIN newest u USING (alert_id) WHERE u.alert_id IS NOT NULL OR a.investigated),
weekly AS (
  SELECT alert_type, week, count(*) AS resolved, count(*) FILTER (WHERE verdict = 'CONFIRMED_FRAUD') AS confirmed,
         count(*) FILTER (WHERE verdict = 'FALSE_POSITIVE') AS wrong FROM judged WHERE week IS NOT NULL GROUP BY 1, 2),
rated AS (SELECT *, wrong / nullif(confirmed + wrong, 0) AS rate FROM weekly)
SELECT r.*, r.rate - e.rate FROM rated r LEFT JOIN rated e ON e.alert_type = r.alert_type AND e.week = r.week - 7
"""

DUPLICATE_BILLING_PAIRS_SQL = """
WITH services AS (
  SELECT DISTINCT claim_id, patient_id, provider_id, service_date, unnest(procedure_codes) AS code FROM (
    SELECT claim_id, patient_id, provider_id, service_date, procedure_codes FROM claim_facts UNION ALL
    SELECT claim_id, patient_id, provider_id, service_date, procedure_codes FROM paper_claims) WHERE service_date IS NOT NULL),
known AS (SELECT claim_id FROM fraud_alerts WHERE alert_type = 'DUPLICATE_BILLING')
SELECT a.patient_id, a.provider_id, a.code, a.claim_id, b.claim_id, min(abs(a.service_date - b.service_date)) AS apart,
       a.claim_id IN (FROM known) OR b.claim_id IN (FROM known)
FROM services a JOIN services b ON a.patient_id = b.patient_id AND a.provider_id = b.provider_id AND a.code = b.code
  AND a.claim_id < b.claim_id AND abs(a.service_date - b.service_date) <= 3
GROUP BY ALL
"""

PATIENT_OVERUSE_SQL = """
WITH claims AS (
  SELECT patient_id, claim_id, min(CAST(service_date AS DATE)) AS day, list(DISTINCT provider_id) AS providers
  FROM claim_facts WHERE patient_id IS NOT NULL AND claim_id IS NOT NULL GROUP BY ALL HAVING day IS NOT NULL),
periods AS (
  SELECT a.patient_id, a.day, count(DISTINCT b.claim_id) AS n, flatten(list(b.providers)) AS providers
  FROM (SELECT DISTINCT patient_id, day FROM claims) a
  JOIN claims b ON b.patient_id = a.patient_id AND b.day BETWEEN a.day AND a.day + 29 GROUP BY ALL),
peaks AS (SELECT * FROM periods QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY n DESC, day) = 1)
SELECT patient_id, n AS peak_claims, day AS peak_start, len(list_distinct(providers)) AS providers,
       coalesce(n > avg(n) OVER () + 3 * stddev_samp(n) OVER (), false) AS overuse
FROM peaks
"""
