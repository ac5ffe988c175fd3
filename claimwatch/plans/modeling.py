"""Training, validation, promotion and scoring jobs for the fraud forest.

Models live in a versioned store in the shared checkpoint folder. Scoring jobs use the live
version, training a first one when the store is empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.functions import columns as C
from claimwatch.functions.time import DEFAULT_AS_OF, ts_lit
from claimwatch.operators import drift as DR
from claimwatch.operators import features as FE
from claimwatch.operators import metrics as MT
from claimwatch.operators import training as TR
from claimwatch.session import run_dir, shared_dir
from claimwatch.sources.models import ModelStore
from claimwatch.sources.sinks import write_partitions
from claimwatch.sources.tables import read_table


def model_store(spark: SparkSession, root: str) -> ModelStore:
    return ModelStore(spark, shared_dir(spark, root, "models"))


@dataclass
class TrainingRun:
    version: int
    model: PipelineModel
    split: DataFrame           # training rows with a ``split`` column, materialized
    test_scored: DataFrame     # test rows with ``fraud_score``
    metrics: DataFrame         # one row


def split_rows(claims: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    rows = FE.training_set(claims)
    return FE.stratified_split(rows, "is_fraud", test_size, seed)


def train_run(spark: SparkSession, claims: DataFrame, store: ModelStore, params: TR.ForestParams | None = None,
              seed: int = 42) -> TrainingRun:
    """Select, split, impute, oversample, fit, evaluate and save a new (not yet live) version."""
    split = split_rows(claims, seed=seed).checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = TR.fit_forest(train, params, "smote", seed)
    scored = TR.score(model, test).checkpoint(eager=True)
    ev = scored.select(F.col("fraud_score").alias("score"), F.col("is_fraud").alias("actual"))
    auc = MT.roc_auc(ev).select("roc_auc")
    cm = MT.fraud_class_scores(MT.confusion(ev, thresholds=[(0.3, True)]))
    counts = split.agg(F.count_if(F.col("split") == "test").alias("test_size"),
                       F.count_if((F.col("split") == "train") & (F.col("is_fraud") == 1)).alias("t1"),
                       F.count_if((F.col("split") == "train") & (F.col("is_fraud") != 1)).alias("t0"))
    metrics = counts.select(
        F.col("test_size").cast("long").alias("test_size"),
        (2 * F.greatest("t0", "t1")).cast("long").alias("resampled_rows"),
        auc.scalar().alias("roc_auc"), F.lit(0.3).alias("optimal_threshold"),
        cm.select("precision").scalar().alias("precision_03"), cm.select("recall").scalar().alias("recall_03"))
    row = metrics.first()
    version = store.save(model, row.asDict())
    metrics = spark.createDataFrame([row], metrics.schema).withColumn("version", F.lit(version))
    return TrainingRun(version, model, split, scored, metrics)


def validate(spark: SparkSession, store: ModelStore, run: TrainingRun) -> DataFrame:
    """Reload the stored version, score the holdout once and decide whether it may go live."""
    reloaded = store.load(run.version)
    again = TR.score(reloaded, run.test_scored, "reloaded_score").checkpoint(eager=True)
    cmp = again.agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.coalesce(F.bool_and(F.col("reloaded_score").between(0.0, 1.0)), F.lit(False)).alias("scores_in_range"),
        F.coalesce(F.bool_and(F.abs(F.col("reloaded_score") - F.col("fraud_score")) <= 1e-12), F.lit(False))
        .alias("same_as_trained"))
    ev = again.select(F.col("reloaded_score").alias("score"), F.col("is_fraud").alias("actual"))
    auc = MT.roc_auc(ev).select("roc_auc").scalar()
    passed = F.col("scores_in_range") & F.col("same_as_trained") & (F.col("rows_scored") > 0)
    return cmp.select("rows_scored", "scores_in_range", "same_as_trained", auc.alias("roc_auc"), passed.alias("passed"))


def train_and_promote(spark: SparkSession, root: str, params: TR.ForestParams | None = None) -> tuple[TrainingRun, DataFrame]:
    store = model_store(spark, root)
    run = train_run(spark, read_table(spark, root, "claim_facts"), store, params)
    verdict = validate(spark, store, run)
    row = verdict.first()
    if row["passed"]:
        store.promote(run.version, "validated")
    return run, spark.createDataFrame([row], verdict.schema)


def live_model(spark: SparkSession, root: str) -> tuple[int, PipelineModel]:
    """The live model version, training and promoting a first one if the store has none."""
    store = model_store(spark, root)
    live = store.load_live()
    if live is None:
        train_and_promote(spark, root)
        live = store.load_live()
    if live is None:
        raise RuntimeError("no validated model could be trained")
    return live


def train_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    """The training job: one metrics row of a new stored version (promoted once it validates)."""
    run, _ = train_and_promote(spark, root)
    return run.metrics.select("test_size", "resampled_rows", "roc_auc", "optimal_threshold", "precision_03", "recall_03")


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fit the forest on the oversampled training split and describe the fitted trees."""
    run, _ = train_and_promote(spark, root)
    rf = run.model.stages[-1]
    trees = [(i, t.depth, t.numNodes) for i, t in enumerate(rf.trees)]
    return spark.createDataFrame(trees, "tree int, depth int, nodes int").withColumn("version", F.lit(run.version))


def validate_model(spark: SparkSession, root: str) -> DataFrame:
    """Train a new version, reload it, score the holdout and report the promotion decision."""
    _, verdict = train_and_promote(spark, root)
    return verdict


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importances of the live forest, largest first."""
    version, model = live_model(spark, root)
    imp = TR.feature_importance(model)
    df = spark.createDataFrame(imp, "feature string, importance double")
    from pyspark.sql import Window
    # Seven rows, one per feature: a window over all of them is tiny.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of a freshly trained forest on its test split."""
    store = model_store(spark, root)
    run = train_run(spark, read_table(spark, root, "claim_facts"), store)
    ev = run.test_scored.select(F.col("fraud_score").alias("score"), F.col("is_fraud").alias("actual"))
    cm = MT.fraud_class_scores(MT.confusion(ev))
    return cm.select("threshold", (F.col("fn") + F.col("tp")).alias("actual_pos"), (F.col("tn") + F.col("fp")).alias("actual_neg"),
                     "tn", "fp", "fn", "tp", "precision", "recall", "f1")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Plain, class-weighted and oversampled forests and the rule score on one test split."""
    claims = read_table(spark, root, "claim_facts")
    split = split_rows(claims).checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    variants = {
        "plain": (TR.ForestParams(num_trees=100, max_depth=10), "none"),
        "weighted": (TR.ForestParams(), "weights"),
        "smote": (TR.ForestParams(), "smote"),
    }
    parts = []
    for name, (params, balance) in variants.items():
        model = TR.fit_forest(train, params, balance)
        # Stored, as each measure reads the scores anew.
        scored = TR.score(model, test).select(F.col("fraud_score").alias("score"), F.col("is_fraud").alias("actual")).checkpoint()
        parts.append((name, scored))
    rule = test.select(C.rule_score().alias("score"), F.col("is_fraud").alias("actual"))
    parts.append(("rule", rule))
    out = None
    for name, scored in parts:
        auc = MT.roc_auc(scored).select("roc_auc").scalar()
        cm = MT.fraud_class_scores(MT.confusion(scored))
        rows = cm.select(F.lit(name).alias("variant"), "threshold", auc.alias("roc_auc"), "precision", "recall", "f1")
        out = rows if out is None else out.unionByName(rows)
    return out


def score_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Batch-score every scoring request with the live model and write the predictions table."""
    version, model = live_model(spark, root)
    feats = FE.serving_features(read_table(spark, root, "scoring_requests"))
    scored = TR.score(model, feats)
    preds = scored.select("request_id", "claim_id", "fraud_score", C.is_fraud("fraud_score").alias("is_fraud"),
                          C.risk_level("fraud_score").alias("risk_level"), F.lit(version).alias("model_version"))
    path = out or f"{run_dir(spark, root, 'score_requests')}/predictions"
    preds.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("request_id", "claim_id", "fraud_score", "is_fraud", "risk_level")


def rescore_claims(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every stored claim with the live model into a scored-claims table partitioned by
    processing day, recording the model version used."""
    version, model = live_model(spark, root)
    claims = read_table(spark, root, "claim_facts").select("claim_id", "processing_timestamp", *C.NUMERIC_FEATURES,
                                                            "claim_status", "place_of_service")
    scored = TR.score_serving(model, claims, "model_score")
    out_df = scored.select("claim_id", "processing_timestamp", "model_score",
                           C.risk_level("model_score").alias("risk_level"), F.lit(version).alias("model_version"),
                           F.to_date("processing_timestamp").alias("processing_date"))
    path = out or f"{run_dir(spark, root, 'rescore')}/scored_claims"
    write_partitions(out_df, path, ["processing_date"])
    return spark.read.parquet(path).select("claim_id", "processing_timestamp", "model_score", "risk_level")


def model_score_drift(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether the live model scores recent claims unlike those of the baseline period.

    The result is also appended to the ``score_drift_log`` table with the model's version.
    """
    version, model = live_model(spark, root)
    tagged = DR.tag_periods(read_table(spark, root, "claim_facts"), as_of).drop(*C.FLAG_FEATURES)
    # Stored, as the test and the means read the scores anew.
    found = DR.score_drift(TR.score_serving(model, tagged, "score").select("period", "score").checkpoint())
    row = spark.createDataFrame(found.collect(), found.schema)  # one row
    (row.select(ts_lit(as_of).alias("as_of"), F.lit(version).alias("model_version"), "*").coalesce(1)
     .write.mode("append").parquet(shared_dir(spark, root, "score_drift_log")))
    return row


def serving_features(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests as the model's seven features, absent numbers zero."""
    return FE.serving_features(read_table(spark, root, "scoring_requests"))


def smote_oversample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Usable training rows plus SMOTE rows growing the fraud class to the non-fraud size."""
    from claimwatch.operators.smote import smote
    rows = FE.training_set(read_table(spark, root, "claim_facts"))
    lag = FE.medians(rows).select("median_days_to_submission").scalar()
    feats = rows.select("claim_amount", "patient_age", F.coalesce(F.col("days_to_submission").cast("double"), lag).alias("days_to_submission"),
                        *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in C.FLAG_FEATURES], "is_fraud")
    return smote(feats, C.FEATURES, "is_fraud", 5, seed)


def retrain_if_needed(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, params: TR.ForestParams | None = None) -> DataFrame:
    """The daily retraining job: decide, gate on readiness, train a new version, validate it
    and promote it only if it passes. One row records the decision; it is also appended, with its
    time and the new version, to the ``retrain_log`` table beside the models."""
    from claimwatch.operators import reports as R
    claims = read_table(spark, root, "claim_facts")
    decision = DR.retrain_decision(claims, as_of).first()
    retrain, reason = bool(decision["retrain"]), decision["reason"]
    ready = trained = promoted = version = None
    if retrain:
        ready = bool(R.training_readiness(claims, as_of).first()["ready"])
        trained = False
        promoted = False
        if ready:
            run, verdict = train_and_promote(spark, root, params)
            trained = True
            promoted, version = bool(verdict.first()["passed"]), run.version
    else:
        trained, promoted = False, False
    row = spark.createDataFrame([(retrain, reason, ready, trained, promoted)],
                                "retrain boolean, reason string, ready boolean, trained boolean, promoted boolean")
    (row.select(ts_lit(as_of).alias("run_at"), "*", F.lit(version).cast("int").alias("version"))
     .coalesce(1).write.mode("append").parquet(shared_dir(spark, root, "retrain_log")))
    return row


# Reference SQL (DuckDB) for the serving features.
SERVING_FEATURES_SQL = """
SELECT request_id, coalesce(claim_id, 'unknown') AS claim_id,
       coalesce(CAST(claim_amount AS DOUBLE), 0.0) AS claim_amount, coalesce(CAST(patient_age AS DOUBLE), 0.0) AS patient_age,
       coalesce(CAST(days_to_submission AS DOUBLE), 0.0) AS days_to_submission,
       CASE WHEN claim_status = 'DENIED' THEN 1 ELSE 0 END AS status_denied,
       CASE WHEN claim_status = 'PAID' THEN 1 ELSE 0 END AS status_paid,
       CASE WHEN place_of_service = 'ER' THEN 1 ELSE 0 END AS is_er,
       CASE WHEN place_of_service = 'Inpatient' THEN 1 ELSE 0 END AS is_inpatient
FROM (SELECT DISTINCT * FROM scoring_requests)
"""
