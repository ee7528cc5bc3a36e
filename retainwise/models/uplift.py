"""Train, apply and evaluate an uplift model on any member table.

The table has one row per member with a key, a treatment flag (1 if contacted),
a label (1 if the member left; null if unknown) and feature columns of any number
and name.  `fit` tunes both arms, scores every labelled member out of fold, picks
the outreach fraction and stores everything as a `TrainingRun`; `score`, `evaluate`
and `report` apply a stored run to another table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainwise.models import tlearner as tl
from retainwise.models.pair import UpliftModel
from retainwise.models.store import TrainingRun
from retainwise.operators import evaluation, metrics, ranking

DATE_TYPES = ("date", "timestamp", "timestamp_ntz")


@dataclass(frozen=True)
class Columns:
    """Names of a member table's columns; without `features`, `of` finds them."""

    key: str = "member_id"
    treatment: str = "outreach"
    label: str = "churn"
    features: tuple[str, ...] = ()

    def of(self, table: DataFrame) -> Columns:
        """These names, with every column but key, treatment, label and dates as features by default."""
        if self.features:
            return self
        named = {self.key, self.treatment, self.label}
        found = tuple(c for c, kind in table.dtypes if c not in named and kind not in DATE_TYPES)
        return Columns(self.key, self.treatment, self.label, found)


def standard(table: DataFrame, columns: Columns, features: Column | None = None) -> DataFrame:
    """The table as (member_id, outreach, churn, features); a table without label gets null ones."""
    churn = F.col(columns.label) if columns.label in table.columns else F.lit(None)
    if features is None:
        features = F.array(*[F.col(c).cast("double") for c in columns.features])
    return table.select(F.col(columns.key).alias("member_id"), F.col(columns.treatment).alias("outreach"),
                        churn.cast("int").alias("churn"), features.alias("features"))


def fit(table: DataFrame, run: TrainingRun, columns: Columns = Columns(), grid: dict | None = None,
        seed: int = tl.SEED) -> TrainingRun:
    """Train on the labelled rows of `table` and store all results in `run`; a finished run is kept."""
    if run.finished():
        return run
    spark, columns = run.spark, columns.of(table)
    labelled = standard(table, columns).where(F.col("churn").isNotNull())
    matrix = labelled.select("member_id", "features", "outreach", (1 - F.col("churn")).alias("retained"))
    matrix = tl.with_weights(matrix.checkpoint()).checkpoint()
    tuned = tl.tune_both_arms(matrix, tl.grid_candidates(grid), seed)
    rows = [(t.arm, t.best.max_depth, t.best.step_size, t.best.n_trees, t.best.regularization, t.cv_auc)
            for _, t in sorted(tuned.items())]
    run.write("tuned_params", spark.createDataFrame(
        rows, "arm string, max_depth int, step_size double, n_trees int, regularization double, cv_auc double"))

    folds = tl.stratified_folds(matrix.select("member_id", "outreach"), ["outreach"], tl.OOF_FOLDS, seed)
    models = tl.fit_models(matrix, folds, {arm: t.best for arm, t in tuned.items()})
    run.write_model(UpliftModel(columns.features, {arm: models[arm, -1] for arm in tl.ARMS}))
    tl.oof_uplift(matrix, folds, models).write.mode("overwrite").parquet(run.path("oof_uplift"))

    outcome = matrix.select("member_id", "outreach", (1 - F.col("retained")).alias("churn"))
    scored = run.table("oof_uplift").select("member_id", "uplift_score").join(outcome, "member_id")
    run.write("net_saved_curve", ranking.net_saved_curve(ranking.global_rank(scored, ranking.uplift_order())))
    run.write("cutoff", ranking.optimal_cutoff(run.table("net_saved_curve")))
    run.mark_finished()
    return run


def score(run: TrainingRun, table: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """Both stay probabilities and the uplift of every row: member_id, outreach, churn and the scores.

    The run's own features are taken from the table by name: `columns.features` is ignored,
    further columns are too, and a feature that the table lacks counts as 0.
    """
    model = run.model()
    named = standard(table, Columns(columns.key, columns.treatment, columns.label), model.feature_array(table))
    return tl.with_uplift_scores(model.arms, named)


def evaluate(run: TrainingRun, table: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """One row on the labelled members of `table`: ROC-AUC, and the lift within the run's outreach fraction."""
    scored = score(run, table, columns).where(F.col("churn").isNotNull()).checkpoint()
    fraction = float(run.table("cutoff").first()["fraction"])
    ranked = ranking.global_rank(scored.select("member_id", "outreach", "churn", "uplift_score"),
                                 ranking.uplift_order())
    auc = metrics.roc_auc(metrics.factual_prediction(scored))
    return scored.agg(F.count(F.lit(1)).alias("test_members"), F.count_if(F.col("churn") == 1).alias("churners")).select(
        "test_members", "churners", auc.select("auc").scalar().alias("roc_auc"),
        F.lit(fraction).alias("outreach_fraction"),
        ranking.lift_table(ranked, [fraction]).select("lift").scalar().alias("lift"))


def report(run: TrainingRun, table: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """The full evaluation of a run on `table`; see `evaluation.evaluation_report`."""
    return evaluation.evaluation_report(score(run, table, columns).checkpoint())
