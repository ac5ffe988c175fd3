"""Column expressions shared by batch and streaming jobs.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model features in the order the forest is trained on.
FEATURES = ["claim_amount", "patient_age", "days_to_submission",
            "status_denied", "status_paid", "is_er", "is_inpatient"]
NUMERIC_FEATURES = FEATURES[:3]
FLAG_FEATURES = FEATURES[3:]

# Exact-text values behind the four flags: (flag, source column, value). Matching is
# case- and space-sensitive, so "Paid" or " ER" give 0.
FLAG_RULES = [
    ("status_denied", "claim_status", "DENIED"),
    ("status_paid", "claim_status", "PAID"),
    ("is_er", "place_of_service", "ER"),
    ("is_inpatient", "place_of_service", "Inpatient"),
]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(source, value: str) -> Column:
    """1 when ``source`` equals ``value`` exactly, else 0 (null included)."""
    return F.when(col_of(source) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def flag_columns(status="claim_status", place="place_of_service") -> list[Column]:
    sources = {"claim_status": col_of(status), "place_of_service": col_of(place)}
    return [flag(sources[src], value).alias(name) for name, src, value in FLAG_RULES]


# Heuristic rule weights and thresholds of the stream job's risk score.
HIGH_AMOUNT = 5000.0
HIGH_AMOUNT_WEIGHT = 0.3
INFANT_AGE = 2
INFANT_AMOUNT = 10000.0
INFANT_WEIGHT = 0.4
LATE_DAYS = 60
LATE_WEIGHT = 0.2


def _term(cond: Column, weight: float) -> Column:
    return F.when(cond, F.lit(weight)).otherwise(F.lit(0.0))


def rule_terms(amount, age, lag) -> tuple[Column, Column, Column]:
    """The three additive rule terms; a null input meets no condition."""
    amount, age, lag = col_of(amount), col_of(age), col_of(lag)
    return (
        _term(amount > HIGH_AMOUNT, HIGH_AMOUNT_WEIGHT),
        _term((age < INFANT_AGE) & (amount > INFANT_AMOUNT), INFANT_WEIGHT),
        _term(lag > LATE_DAYS, LATE_WEIGHT),
    )


def rule_score(amount="claim_amount", age="patient_age", lag="days_to_submission") -> Column:
    """Heuristic rule score for evaluation: the terms summed, capped at 1, one decimal."""
    a, b, c = rule_terms(amount, age, lag)
    return F.round(F.least(a + b + c, F.lit(1.0)), 1)


def risk_level(score) -> Column:
    """Scoring-service tiers: CRITICAL >= 0.8, HIGH >= 0.5, MEDIUM >= 0.3, else LOW; null stays null."""
    s = col_of(score)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s >= 0.8, "CRITICAL").when(s >= 0.5, "HIGH").when(s >= 0.3, "MEDIUM")
            .otherwise("LOW"))


def is_fraud(score, threshold: float = 0.5) -> Column:
    """Fraud decision: strictly above the threshold (0.5 itself is not fraud)."""
    return col_of(score) > F.lit(threshold)


def review_route(score) -> Column:
    """Investigation routing: above 0.7 now, 0.3-0.7 within a day, below 0.3 auto-approve."""
    s = col_of(score)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s > 0.7, "REVIEW_NOW").when(s >= 0.3, "REVIEW_24H").otherwise("AUTO_APPROVE"))


def cents(amount) -> Column:
    """Dollar amount as whole cents, so sums are exact integers."""
    return F.round(col_of(amount) * 100).cast("long")


def dollars(cents_col) -> Column:
    return (col_of(cents_col) / F.lit(100.0)).cast("double")


def row_hash(*cols, seed: int = 42) -> Column:
    """64-bit hash of row contents plus a seed; used wherever a repeatable pseudo-random order is needed."""
    return F.xxhash64(F.lit(seed), *[col_of(c) for c in cols])


def uniform(*cols, seed: int = 42) -> Column:
    """Repeatable uniform draw in [0, 1) from row contents and a seed."""
    return (row_hash(*cols, seed=seed).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))


def safe_ratio(num, den) -> Column:
    """num / den, 0.0 when the ratio is undefined."""
    return F.coalesce(F.try_divide(col_of(num).cast("double"), col_of(den).cast("double")), F.lit(0.0))


def ks_p_value(statistic, n, m, terms: int = 100) -> Column:
    """Asymptotic two-sided Kolmogorov-Smirnov p-value.

    p = 2 * sum_{j>=1} (-1)^(j-1) exp(-2 j^2 lambda^2), lambda = D sqrt(nm / (n + m)),
    clamped to [0, 1], and 1 when lambda < 0.2 where the series converges too slowly.
    """
    d, n, m = col_of(statistic), col_of(n).cast("double"), col_of(m).cast("double")
    lam = d * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, j: acc + F.pow(F.lit(-1.0), j - 1) * F.exp(F.lit(-2.0) * j * j * lam * lam))
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(p)
