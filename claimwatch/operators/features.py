"""Model features, training rows, exact medians and the exact stratified split."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwatch.functions import columns as C


def feature_rows(claims: DataFrame) -> DataFrame:
    """Every fact row as the seven model features plus its label; numeric nulls kept."""
    return claims.select("claim_id", "processing_timestamp", "claim_amount", "patient_age", "days_to_submission",
                         *C.flag_columns(), F.col("synthetic_label_is_fraud").alias("label"))


def usable(claims: DataFrame) -> DataFrame:
    """Rows a model can learn from: label, amount and age all present."""
    return claims.where(F.col("synthetic_label_is_fraud").isNotNull() & F.col("claim_amount").isNotNull()
                        & F.col("patient_age").isNotNull())


def training_set(claims: DataFrame) -> DataFrame:
    """Usable rows as features and a 0/1 ``is_fraud`` (label 1 is fraud, any other label is not)."""
    return usable(claims).select(
        "claim_id", "claim_amount", "patient_age", "days_to_submission", *C.flag_columns(),
        (F.col("synthetic_label_is_fraud") == 1).cast("int").alias("is_fraud"))


def serving_features(requests: DataFrame) -> DataFrame:
    """Scoring requests as model features the way the scoring service builds them: one row per
    request, absent numbers 0 (a negative lag is kept), exact-text flags, id ``unknown`` when null."""
    distinct = requests.dropDuplicates(["request_id"])
    return distinct.select(
        "request_id", F.coalesce("claim_id", F.lit("unknown")).alias("claim_id"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in C.NUMERIC_FEATURES],
        *C.flag_columns())


def zero_filled_features(df: DataFrame) -> DataFrame:
    """Fact rows as serving-time features: numeric nulls become 0, flags by exact text."""
    return df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f_{c}") for c in C.NUMERIC_FEATURES],
                     *[f.alias(f"_f_{n}") for f, n in zip(C.flag_columns(), C.FLAG_FEATURES)])


def medians(rows: DataFrame, cols=("days_to_submission", "patient_age")) -> DataFrame:
    """Exact medians (mean of the two middle values for an even count); 0 when a column is all null.

    ``percentile`` keeps a count per distinct value, so memory follows the number of distinct days
    or ages, not rows, and partial aggregates merge map-side.
    """
    return rows.agg(*[F.coalesce(F.percentile(F.col(c).cast("double"), 0.5), F.lit(0.0)).alias(f"median_{c}")
                      for c in cols])


def impute_statement(median_lag: float, median_age: float) -> str:
    """SQL for a pipeline stage that fills features with fitted medians and zero flags; saved with
    the model so serving uses the training medians."""
    return ("SELECT *, "
            f"CAST(coalesce(patient_age, {median_age!r}) AS DOUBLE) AS f_patient_age, "
            f"CAST(coalesce(days_to_submission, {median_lag!r}) AS DOUBLE) AS f_days_to_submission, "
            "CAST(claim_amount AS DOUBLE) AS f_claim_amount, "
            + ", ".join(f"CAST(coalesce({n}, 0) AS DOUBLE) AS f_{n}" for n in C.FLAG_FEATURES)
            + " FROM __THIS__")


def impute_features(rows: DataFrame) -> DataFrame:
    """Training rows with age and lag filled by their exact medians and flags by 0.

    The medians come from one aggregate used as scalar subqueries: Spark runs it once and
    inlines the two values, so no join is needed.
    """
    med = medians(rows)
    lag = med.select("median_days_to_submission").scalar()
    age = med.select("median_patient_age").scalar()
    return rows.select(
        "claim_id", F.col("claim_amount").cast("double").alias("claim_amount"),
        F.coalesce(F.col("patient_age").cast("double"), age).alias("patient_age"),
        F.coalesce(F.col("days_to_submission").cast("double"), lag).alias("days_to_submission"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n in C.FLAG_FEATURES],
        lag.alias("median_lag"), age.alias("median_age"))


def _fraction(test_size: float) -> tuple[int, int]:
    f = Fraction(test_size).limit_denominator(1_000_000)
    return f.numerator, f.denominator


def exact(n) -> Column:
    """A long as a decimal, so that products of row counts neither overflow nor lose digits."""
    return n.cast("decimal(19,0)")


def test_count(n, test_size: float = 0.2):
    """ceil(test_size * n) in exact integer arithmetic (an int or a long column)."""
    num, den = _fraction(test_size)
    if isinstance(n, int):
        return -(-n * num // den)
    return F.call_function("div", exact(n) * F.lit(num) + F.lit(den - 1), F.lit(den))


def split_quotas(n0, n1, test_size: float = 0.2):
    """Exact per-class training counts (t0, t1) for class sizes n0, n1 (ints or long columns).

    The test side holds ceil(test_size * n) rows; class c gets floor(T * n_c / n) of the T
    training rows and a leftover row goes to the larger remainder, class 1 on a tie.
    """
    n = n0 + n1
    t = n - test_count(n, test_size)
    if isinstance(n, int):
        if n == 0:
            return 0, 0
        t0, t1 = t * n0 // n, t * n1 // n
        if t0 + t1 < t:
            if t * n1 % n >= t * n0 % n:
                t1 += 1
            else:
                t0 += 1
        return t0, t1
    n = F.nullif(n, F.lit(0))
    p0, p1 = exact(t) * exact(n0), exact(t) * exact(n1)
    t0, t1 = (F.coalesce(F.call_function("div", p, exact(n)), F.lit(0)) for p in (p0, p1))
    r0, r1 = p0 % exact(n), p1 % exact(n)
    left = t - t0 - t1
    return (t0 + F.when((left > 0) & (r1 < r0), 1).otherwise(0),
            t1 + F.when((left > 0) & (r1 >= r0), 1).otherwise(0))


def stratified_split(rows: DataFrame, label: str = "is_fraud", test_size: float = 0.2, seed: int = 42,
                     key_cols: list[str] | None = None) -> DataFrame:
    """Tag each row ``split`` = train/test with exact per-class counts.

    Within a class, rows are taken in the order of a hash of their contents and the seed; the
    first quota rows train. Identical rows are interchangeable, so they are first collapsed into
    one row with a copy count (a partial aggregate: a group of copies holding a third of the
    table costs no hot task). The sizes of 65,536 hash buckets per class show which buckets train
    whole and which test whole; only the one that holds the quota's end is sorted.
    Every step is deterministic, so the split depends only on the rows and the seed.
    """
    key_cols = key_cols or [c for c in rows.columns if c != label]
    cls = (F.col(label) == 1).cast("int")
    distinct = (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
                .withColumn("_cls", cls).withColumn("_h", C.row_hash(*rows.columns, seed=seed))
                .withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 48)))
    counts = rows.agg(F.count_if(cls == 1).alias("n1"), F.count_if(cls != 1).alias("n0"))
    t0, t1 = split_quotas(F.col("n0"), F.col("n1"), test_size)
    q0 = counts.select(t0.alias("t0")).scalar()
    q1 = counts.select(t1.alias("t1")).scalar()
    sizes = distinct.groupBy("_cls", "_bucket").agg(F.sum("_copies").alias("_size"))
    before = Window.partitionBy("_cls").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # What is left of the class's quota when each bucket begins.
    quota = F.when(F.col("_cls") == 1, q1).otherwise(q0)
    left = sizes.select("_cls", "_bucket", "_size", (quota - F.coalesce(F.sum("_size").over(before), F.lit(0))).alias("_left"))
    # At most 2 x 65,536 small rows: bounded by the bucket count, not the data.
    placed = distinct.join(F.broadcast(left), ["_cls", "_bucket"])
    ends = (F.col("_left") > 0) & (F.col("_left") < F.col("_size"))
    inside = Window.partitionBy("_cls", "_bucket").orderBy("_h", *key_cols).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("_left") - F.coalesce(F.sum("_copies").over(inside), F.lit(0))
    n_train = F.least(F.greatest(rest, F.lit(0)), F.col("_copies"))
    whole = F.when(F.col("_left") > 0, F.col("_copies")).otherwise(F.lit(0))
    tagged = (placed.where(ends).select(*rows.columns, "_copies", n_train.alias("_train"))
              .unionByName(placed.where(~ends).select(*rows.columns, "_copies", whole.alias("_train"))))
    copies = tagged.select(*rows.columns, "_train", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_i"))
    return copies.select(*rows.columns, F.when(F.col("_i") <= F.col("_train"), "train").otherwise("test").alias("split"))


def class_counts(rows: DataFrame, label: str = "is_fraud") -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("frauds"))
