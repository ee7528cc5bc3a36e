"""Training and scoring jobs of the uplift model.

`train` is the whole training job: features of train members with risk
titles learned on them, per-arm tuning over the grid, out-of-fold uplift, the
net-saved curve and chosen outreach fraction, and the final model pair.  Its
results are persisted (see `retainwise.models.store`), so the jobs that need
the trained pair load it rather than training again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.functions import scores
from retainwise.functions.time import DEFAULT_AS_OF
from retainwise.models import tlearner as tl
from retainwise.models import uplift
from retainwise.models.store import TrainingRun, run_folder
from retainwise.operators import evaluation, metrics, quality, ranking, stability
from retainwise.plans import feature_jobs
from retainwise.plans.targeting_jobs import (
    PERSUADABLE_COLUMNS, export_location, lift_table_of, persuadables_of, sleeping_dogs_of)
from retainwise.session import prepare
from retainwise.sources import tables
from retainwise.sources.export import write_ranked_csv


def labelled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.split_members(spark, data_dir, "train").where(F.col("churn").isNotNull())


def train(spark: SparkSession, data_dir: str, grid: dict | None = None,
          seed: int = tl.SEED) -> TrainingRun:
    """Run (or reuse) the whole training job for the tables in `data_dir`."""
    prepare(spark)
    candidates = tl.grid_candidates(grid)
    settings = {"grid": [c.as_dict() for c in candidates], "seed": seed,
                "as_of": DEFAULT_AS_OF.isoformat()}
    run = TrainingRun(spark, run_folder(spark, data_dir, settings))
    if run.finished():
        return run
    return uplift.fit(feature_jobs.member_features_train(spark, data_dir), run, uplift.Columns(), grid, seed)


def _test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_jobs.member_features_test(spark, data_dir)


def learned_scores(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Test members scored by both final models, with outreach and label."""
    run = train(spark, data_dir, grid)
    # stored once: most reports read the scores several times
    return scores.with_uplift(run.model().transform(_test_features(spark, data_dir))).checkpoint()


# --- registered jobs -----------------------------------------------------------------

def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled train rows: key, feature array in fixed order, treatment, retention label."""
    prepare(spark)
    return tl.training_matrix(feature_jobs.member_features_train(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm of labelled train members: churners, stayers and their weights."""
    prepare(spark)
    members = labelled_train(spark, data_dir).select(
        "outreach", (F.lit(1) - F.col("churn")).alias("retained"))
    return tl.class_weights(members)


def oof_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five treatment-balanced scoring folds of labelled train members."""
    prepare(spark)
    members = labelled_train(spark, data_dir).select("member_id", "outreach")
    return tl.stratified_folds(members, ["outreach"], tl.OOF_FOLDS) \
        .select("member_id", "outreach", "fold")


def tuning_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three label-balanced tuning folds per arm of labelled train members."""
    prepare(spark)
    members = labelled_train(spark, data_dir).select(
        "member_id", "outreach", "churn", (F.lit(1) - F.col("churn")).alias("retained"))
    return tl.stratified_folds(members, ["outreach", "retained"], tl.TUNING_FOLDS) \
        .select("member_id", "outreach", "churn", "fold")


def weighted_retention_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one class-weighted retention model on the control arm; its training rows scored."""
    prepare(spark)
    matrix = tl.training_matrix(feature_jobs.member_features_train(spark, data_dir))
    # the class weights, the fit and the scores all read these rows
    arm = matrix.where(F.col("outreach") == 0).checkpoint()
    rows = tl.model_input(tl.with_weights(arm))
    model = tl.fit_arm(rows, tl.Candidate(**tl.DEFAULT_PARAMS), "the control arm")
    return tl.stay_probability(model, rows, "p_stay").select(
        "member_id", "outreach", "retained", "weight", "p_stay")


def tuned_params(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Per arm, the best grid settings by mean 3-fold cross-validated AUC."""
    return train(spark, data_dir, grid).table("tuned_params")


def oof_uplift(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Out-of-fold stay probabilities and uplift for every labelled train member."""
    return train(spark, data_dir, grid).table("oof_uplift") \
        .select("member_id", "fold", "p_stay_control", "p_stay_treated", "uplift_score")


def learned_outreach_fraction(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """The outreach fraction chosen on the out-of-fold net-saved curve."""
    return train(spark, data_dir, grid).table("cutoff")


def cutoff_stability(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """How far the chosen fraction would move with another draw of members, over 200 resamples."""
    run = train(spark, data_dir, grid)
    scored = run.table("oof_uplift").join(labelled_train(spark, data_dir).select("member_id", "outreach", "churn"),
                                          "member_id")
    return stability.cutoff_stability(scored, run.table("cutoff").first()["fraction"])


def final_model_pair(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """The refitted control and treated models with the chosen fraction."""
    run = train(spark, data_dir, grid)
    params = run.table("tuned_params")
    cutoff = run.table("cutoff")
    rows = [(tl.ARMS[arm], model.getNumTrees, model.totalNumNodes, f"{run.model_path()}/{tl.ARMS[arm]}")
            for arm, model in run.model().arms.items()]
    models = spark.createDataFrame(rows, "arm string, trees int, nodes int, model_path string")
    return (params.join(models, "arm")
            .select("arm", "max_depth", "step_size", "n_trees", "regularization", "trees",
                    "nodes", "model_path",
                    cutoff.select("fraction").scalar().alias("outreach_fraction")))


def t_learner_scores(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Both models' stay probabilities and uplift for every test member."""
    return learned_scores(spark, data_dir, grid).select(
        "member_id", "outreach", "p_stay_control", "p_stay_treated", "uplift_score",
        "prob_churn_if_ignored", "prob_churn_if_treated")


def _learned_scored(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    return learned_scores(spark, data_dir, grid).withColumnRenamed("churn", "actual_churn")


def learned_persuadables(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """The 15 test members with the highest learned uplift."""
    return persuadables_of(_learned_scored(spark, data_dir, grid)).select(*PERSUADABLE_COLUMNS)


def learned_sleeping_dogs(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """The 15 test members with the lowest learned uplift, with their global rank."""
    return sleeping_dogs_of(_learned_scored(spark, data_dir, grid)).select(*PERSUADABLE_COLUMNS)


def learned_lift_by_fraction(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Observed lift among top fractions of labelled test members by learned uplift."""
    return lift_table_of(_learned_scored(spark, data_dir, grid))


def qini_curve(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Qini curve of learned uplift on labelled test members, beside random targeting."""
    scored = _learned_scored(spark, data_dir, grid)
    labelled = (scored.where(F.col("actual_churn").isNotNull())
                .select("member_id", "uplift_score", "outreach",
                        F.col("actual_churn").alias("churn")))
    return ranking.qini_curve(ranking.global_rank(labelled, ranking.uplift_order()))


def calibration_by_decile(spark: SparkSession, data_dir: str,
                          grid: dict | None = None) -> DataFrame:
    """Observed churn against mean factual churn probability per decile of labelled test members.

    The arm models are trained with class weights, so their probabilities
    rank members but are not calibrated; this shows by how much.
    """
    scored = _learned_scored(spark, data_dir, grid)
    pred = metrics.factual_prediction(scored.withColumnRenamed("actual_churn", "churn"))
    return metrics.calibration_bands(pred)


def uplift_by_priority_cohort(spark: SparkSession, data_dir: str,
                              grid: dict | None = None) -> DataFrame:
    """Learned uplift and observed lift of test members per priority diagnosis cohort."""
    scored = learned_scores(spark, data_dir, grid).select("member_id", "outreach", "churn",
                                                          "uplift_score")
    return quality.uplift_by_cohort(scored, tables.claims(spark, data_dir))


def auc_gain_significance(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Whether the trained pair ranks labelled test members better than the baseline by more than chance."""
    pred = metrics.factual_prediction(learned_scores(spark, data_dir, grid)).checkpoint()
    return evaluation.auc_gain(pred, evaluation.baseline_prediction(pred))


def outreach_list_job(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Train, score test members, cut at the learned fraction, write the list as CSV."""
    run = train(spark, data_dir, grid)
    scored = _learned_scored(spark, data_dir, grid)
    fraction = run.table("cutoff").select("fraction").scalar()
    ranked = ranking.global_rank(scored.select("member_id", "uplift_score"),
                                 ranking.uplift_order())
    listed = ranking.cut_at_fraction(ranked, fraction).select(
        "member_id", F.col("uplift_score").alias("prioritization_score"), "rank")
    return write_ranked_csv(listed, export_location(spark, data_dir, "learned_outreach_list"))


def uplift_training_run(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """The whole training job; one summary row per arm."""
    run = train(spark, data_dir, grid)
    titles = feature_jobs.train_risk_titles(spark, data_dir)
    oof = run.table("oof_uplift")
    cutoff = run.table("cutoff")
    return run.table("tuned_params").select(
        "arm", "max_depth", "step_size", "n_trees", "regularization", "cv_auc",
        titles.select(F.count(F.lit(1))).scalar().alias("risk_titles"),
        oof.select(F.count(F.lit(1))).scalar().alias("oof_members"),
        cutoff.select("fraction").scalar().alias("outreach_fraction"),
        cutoff.select("members_saved").scalar().alias("oof_members_saved"),
        F.lit(run.folder).alias("run_folder"))


def holdout_evaluation_job(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Evaluate the pair on test members: metrics beside the baseline, classes, lift and extremes."""
    return evaluation.evaluation_report(learned_scores(spark, data_dir, grid))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), for the jobs that need no model.

CLASS_WEIGHTS_SQL = """
SELECT outreach, count(*) FILTER (WHERE churn = 1) AS churners,
       count(*) FILTER (WHERE churn = 0) AS stayers,
       CASE WHEN count(*) FILTER (WHERE churn = 0) > 0
            THEN count(*) FILTER (WHERE churn = 1) / CAST(count(*) FILTER (WHERE churn = 0) AS DOUBLE)
       END AS stayer_weight, 1.0::DOUBLE AS churner_weight
FROM members WHERE split = 'train' AND churn IS NOT NULL GROUP BY outreach
"""

TRAINING_MATRIX_SQL = f"""
SELECT member_id,
       [CAST(total_sessions AS DOUBLE), CAST(days_since_last_session AS DOUBLE),
        CAST(total_claims AS DOUBLE), CAST(unique_diagnoses AS DOUBLE), claims_per_day,
        sessions_per_day, risk_ratio] AS features,
       outreach, CAST(1 - churn AS INTEGER) AS retained
FROM ({feature_jobs.MEMBER_FEATURES_TRAIN_SQL}) WHERE churn IS NOT NULL
"""
