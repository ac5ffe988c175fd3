"""What was known about a patient and a provider at a given time, from running sums over their claims.

Every question about a range of time is the difference of two running sums, so that a provider with a
tenth of all claims costs no more for each question than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwatch.functions import columns as C
from claimwatch.functions.ranking import sums_before

QUESTION = "struct<at:timestamp,sign:int>"


def parties(*more: Column) -> Column:
    """One row for the patient and one for the provider of a claim, as (role, id), with further fields."""
    return F.explode(F.array(*[F.struct(F.lit(role).alias("role"), F.col(f"{role}_id").alias("id"), *more) for role in ("patient", "provider")]))


def questions(at: Column, days: int) -> Column:
    """A time and, to be taken off, the time ``days`` before it."""
    both = F.array(F.struct(at, F.lit(1)).cast(QUESTION), F.struct(at - F.make_interval(days=F.lit(days)), F.lit(-1)).cast(QUESTION))
    return F.explode(both)


def total(value: str, role: str, ever: bool = False) -> Column:
    """The sum of a value over the range, or over all time before it ends."""
    counted = (F.col("role") == role) & (F.col("sign") == 1) if ever else F.col("role") == role
    return F.coalesce(F.sum(F.when(counted, F.col("sign") * F.col(f"{value}_before"))), F.lit(0))


def alert_case_files(alerts: DataFrame, claims: DataFrame, days: int = 90) -> DataFrame:
    """For every open alert what its patient and provider had claimed in the ``days`` before it, and their frauds so far.

    ``claims`` has one row per claim. The alert's own claim is no part of the counts and amounts, but
    it is of the frauds: distinct claims that an alert had confirmed as fraud before this one was
    raised. Alerts whose claim is unknown are left out.
    """
    claims = claims.select("claim_id", "patient_id", "provider_id", "ingest_ts", C.cents("claim_amount").alias("cents"))
    confirmed = F.upper(F.trim("resolution")) == "CONFIRMED_FRAUD"
    frauds = alerts.where(confirmed).groupBy("claim_id").agg(F.min("resolution_timestamp").alias("at"))
    events = claims.select(parties().alias("p"), F.col("ingest_ts").alias("at"), F.lit(1).alias("n"), "cents", F.lit(0).alias("frauds")).union(
        claims.join(frauds, "claim_id").select(parties(), "at", F.lit(0), F.lit(0), F.lit(1)))

    raised = F.col("alert_timestamp")
    recent = F.coalesce((F.col("ingest_ts") >= raised - F.make_interval(days=F.lit(days))) & (F.col("ingest_ts") < raised), F.lit(False))
    opened = alerts.where(~F.coalesce("investigated", F.lit(False))).select("alert_id", "claim_id", "alert_timestamp").join(claims, "claim_id")
    asked = opened.select("alert_id", "patient_id", "provider_id", recent.cast("long").alias("own_n"), F.when(recent, F.col("cents")).otherwise(0).alias("own_cents"),
                          parties().alias("p"), "alert_timestamp").select("*", "p.*", questions(raised, days).alias("q"))
    found = sums_before(events.select("p.*", "at", "n", "cents", "frauds"), asked.select("*", "q.*").drop("p", "q", "alert_timestamp"),
                        ["role", "id"], "at", ["n", "cents", "frauds"])
    own = ["alert_id", "patient_id", "provider_id"]
    both = [column for role in ("patient", "provider") for column in (
        (total("n", role) - F.first("own_n")).alias(f"{role}_claims"), C.dollars(total("cents", role) - F.first("own_cents")).alias(f"{role}_amount"))]
    return found.groupBy(*own).agg(*both, *[total("frauds", role, ever=True).alias(f"{role}_frauds") for role in ("patient", "provider")])


def first_writes(facts: DataFrame) -> DataFrame:
    """Each stored claim once, as first written, with whether it has a label (labelled) and is a fraud, 0 or 1 each."""
    write = F.struct(F.col("processing_timestamp").alias("at"), (-F.col("claim_amount")).alias("minus"), "patient_id", "provider_id")
    label = F.max("synthetic_label_is_fraud")
    return (facts.groupBy("claim_id").agg(F.min(F.when(F.col("processing_timestamp").isNotNull(), write)).alias("w"),
                                          label.isNotNull().cast("int").alias("labelled"), F.coalesce((label == 1).cast("int"), F.lit(0)).alias("frauds"))
            .where("w is not null")
            .select("claim_id", "w.at", "w.patient_id", "w.provider_id", C.cents(-F.col("w.minus")).alias("cents"), "labelled", "frauds"))


def provider_changes(claims: DataFrame, days: int) -> DataFrame:
    """How the number of different providers in a patient's last ``days`` changes: (patient_id, at, providers).

    A claim adds its provider until the patient's next claim there, which then stands for it, or
    until it is too old. Only claims within one span of ``days`` are ordered together, each span with
    the first claims of the next one, so that no patient's whole history meets in one task.
    """
    span = F.floor(F.unix_micros("at") / (days * 86_400_000_000))
    visits = claims.select("patient_id", "provider_id", "at", span.alias("span")).distinct()
    first = visits.groupBy("patient_id", "provider_id", (F.col("span") - 1).alias("span")).agg(F.min("at").alias("at"))
    both = visits.withColumn("own", F.lit(True)).unionByName(first.withColumn("own", F.lit(False)))
    following = F.lead("at").over(Window.partitionBy("patient_id", "provider_id", "span").orderBy("at"))
    ends = both.withColumn("end", F.least(following, F.col("at") + F.make_interval(days=F.lit(days)))).where("own")
    change = "struct<at:timestamp,providers:int>"
    both = F.array(F.struct("at", F.lit(1)).cast(change), F.struct("end", F.lit(-1)).cast(change))
    return ends.select("patient_id", F.explode(both).alias("c")).select("patient_id", "c.*")


def claim_history_features(facts: DataFrame, days: int = 30) -> DataFrame:
    """Features of each stored claim from claims that were first stored before it, and from nothing later.

    provider_claims and provider_fraud_rate look at all earlier claims of the provider, the rate at
    labelled ones; the others at the patient's earlier claims that are at most ``days`` old. A claim
    that was written several times counts as first written.
    """
    claims = first_writes(facts)
    none = F.lit(0)
    events = claims.select(parties().alias("p"), "at", F.lit(1).alias("n"), "cents", "labelled", "frauds", none.alias("providers")).union(
        provider_changes(claims, days).select(F.struct(F.lit("patient").alias("role"), F.col("patient_id").alias("id")), "at", none, none, none, none, "providers"))
    asked = claims.select("claim_id", parties().alias("p"), questions(F.col("at"), days).alias("q")).select("claim_id", "p.*", "q.*")
    asked = asked.where("role = 'patient' or sign = 1")
    found = sums_before(events.select("p.*", "at", "n", "cents", "labelled", "frauds", "providers"), asked, ["role", "id"], "at",
                        ["n", "cents", "labelled", "frauds", "providers"])
    return found.groupBy("claim_id").agg(
        total("n", "provider").alias("provider_claims"),
        F.try_divide(total("frauds", "provider"), total("labelled", "provider")).alias("provider_fraud_rate"),
        total("n", "patient").alias(f"patient_claims_{days}d"), C.dollars(total("cents", "patient")).alias(f"patient_amount_{days}d"),
        total("providers", "patient", ever=True).alias(f"patient_providers_{days}d"))
