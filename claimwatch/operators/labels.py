"""Seeded, noisy rule-based fraud labels for claims that have no real label.

Each rule adds a uniform draw from its own range when it fires: amount > 5,000 adds U(0.3, 0.5);
age < 5 with amount > 8,000 adds U(0.25, 0.4); ER with amount > 7,000 adds U(0.15, 0.3); a lag
above 60 days either way adds U(0.1, 0.25); every claim adds U(0, 1.5 x fraud_rate) and
U(-0.1, 0.1) noise. The score is clamped to [0, 1]; the label is 1 above U(0.48, 0.52) and is
then flipped for 2% of claims. Draws are hashes of the claim's identity, the seed and the rule,
so labels are repeatable and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.functions import columns as C

FLIP_RATE = 0.02


def _u(lo: float, hi: float, rule: int, seed: int, keys) -> F.Column:
    return F.lit(lo) + F.lit(hi - lo) * C.uniform(*keys, F.lit(rule), seed=seed)


def weak_label(claims: DataFrame, seed: int = 42, fraud_rate: float = 0.05) -> DataFrame:
    keys = [F.col("claim_id"), F.col("processing_timestamp")]
    amount, age, lag = F.col("claim_amount"), F.col("patient_age"), F.col("days_to_submission")
    er = F.col("place_of_service") == "ER"
    score = (F.when(amount > 5000, _u(0.3, 0.5, 1, seed, keys)).otherwise(0.0)
             + F.when((age < 5) & (amount > 8000), _u(0.25, 0.4, 2, seed, keys)).otherwise(0.0)
             + F.when(er & (amount > 7000), _u(0.15, 0.3, 3, seed, keys)).otherwise(0.0)
             + F.when(F.abs(lag) > 60, _u(0.1, 0.25, 4, seed, keys)).otherwise(0.0)
             + _u(0.0, 1.5 * fraud_rate, 5, seed, keys) + _u(-0.1, 0.1, 6, seed, keys))
    score = F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))
    label = (score > _u(0.48, 0.52, 7, seed, keys)).cast("int")
    flip = C.uniform(*keys, F.lit(8), seed=seed) < FLIP_RATE
    label = F.when(flip, 1 - label).otherwise(label)
    return claims.select("*", score.alias("weak_score"), label.alias("weak_label"))
