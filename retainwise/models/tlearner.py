"""T-learner for outreach uplift: one retention model per treatment arm.

The models predict *staying* (retained = 1 - churn).  Each arm's model is a
class-weighted boosted-tree classifier: stayers weigh churners/stayers of the
whole arm and churners weigh 1, which balances the classes within each arm.
Uplift is the stay probability if contacted minus the stay probability if not.

The training job has three steps:

* tuning: per arm, every grid candidate is cross-validated on three
  label-balanced folds and scored by ROC-AUC of predicted retention.  These
  many small fits are one Spark task each, on a bounded number of members;
* out-of-fold uplift: five treatment-balanced folds; for each, both arms are
  refitted with the tuned settings on the other folds and score the held-out
  members;
* final pair: the best candidate of each arm refitted on the whole arm.

The last two steps fit Spark ML's boosted trees on all labelled members.

Folds depend only on the member key and a seed: members are ordered within
each stratum by a seeded hash, exact positions come from the distributed
global rank, and fold = position mod k, so fold sizes within a stratum differ
by at most one and never depend on partitioning.

The scores rank members; they are not calibrated probabilities, and the sign
of a member's uplift is no proof that contact helps or harms that member.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.models.boosting import BoostedTrees, fit_trees, ranking_auc
from retainwise.operators.features import FEATURE_COLUMNS
from retainwise.operators.ranking import global_rank

SEED = 42
TUNING_FOLDS = 3
OOF_FOLDS = 5

# The search space: tree depth, learning rate, number of trees and the leaf
# regulariser (the L2 penalty on leaf values in tuning, and the least number of
# members in a leaf of the Spark ML models, which know no such penalty).
PARAM_GRID = {
    "max_depth": [2, 3, 4],
    "step_size": [0.01, 0.05, 0.1],
    "n_trees": [50, 100, 150],
    "regularization": [1.0, 5.0, 10.0],
}

# Settings of a single fit when no tuning is asked for.
DEFAULT_PARAMS = {"max_depth": 3, "step_size": 0.1, "n_trees": 50, "regularization": 1.0}

# Value that stands for a missing feature in ML vectors; no count or rate gets this low.
MISSING_FEATURE = -1e12

# Labelled members that settings are tuned on at most.  With more, a share of them is
# chosen by key hash.  The rows travel to every tuning fit, about 100 bytes each.
MAX_TUNING_ROWS = 200_000

# Model fits that share the cluster at most, and the training rows that they are made
# on together.  A single fit waits between its many short steps and can't fill a cluster.
CONCURRENT_FITS = 12
CONCURRENT_ROWS = 25_000_000

SCORE_COLUMNS = ["p_stay_control", "p_stay_treated", "uplift_score"]

ARMS = {0: "control", 1: "treated"}

# Training rows per partition.  Fits of small arms then run as single tasks
# per tree level instead of paying scheduling costs for near-empty tasks.
ROWS_PER_PARTITION = 500_000

# Trees between two checkpoints of a fit.  Every tree builds on the errors of the one
# before; without checkpoints each task would carry the plan of all earlier trees.
CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True)
class Candidate:
    max_depth: int
    step_size: float
    n_trees: int
    regularization: float

    def as_dict(self) -> dict:
        return {"max_depth": self.max_depth, "step_size": self.step_size,
                "n_trees": self.n_trees, "regularization": self.regularization}


def grid_candidates(grid: dict | None = None) -> list[Candidate]:
    """All grid points in ascending nested order (depth, rate, trees, regulariser)."""
    g = grid or PARAM_GRID
    return [Candidate(int(d), float(s), int(n), float(r)) for d, s, n, r in itertools.product(
        sorted(g["max_depth"]), sorted(g["step_size"]), sorted(g["n_trees"]),
        sorted(g["regularization"]))]


# --- training rows --------------------------------------------------------------

def training_matrix(features: DataFrame) -> DataFrame:
    """Labelled rows: key, feature array in fixed order, treatment, retention label."""
    arr = F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])
    return (features.where(F.col("churn").isNotNull())
            .select("member_id", arr.alias("features"), "outreach",
                    (F.lit(1) - F.col("churn")).cast("int").alias("retained")))


def model_input(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Replace the feature array by an ML vector, missing values marked."""
    filled = F.transform(F.col(features_col),
                         lambda x: F.coalesce(x, F.lit(MISSING_FEATURE)))
    return df.withColumn(features_col, array_to_vector(filled))


def class_weights(matrix: DataFrame) -> DataFrame:
    """Per arm: churners, stayers, the stayer weight churners/stayers, churner weight 1."""
    counts = matrix.groupBy("outreach").agg(
        F.count_if(F.col("retained") == 0).alias("churners"),
        F.count_if(F.col("retained") == 1).alias("stayers"))
    return counts.select(
        "outreach", "churners", "stayers",
        F.when(F.col("stayers") > 0, F.col("churners") / F.col("stayers")).cast("double")
        .alias("stayer_weight"),
        F.lit(1.0).alias("churner_weight"))


def with_weights(matrix: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Attach each row's training weight; the arm's ratio is fixed once per whole arm."""
    weights = weights if weights is not None else class_weights(matrix)
    w = weights.select("outreach", "stayer_weight", "churner_weight")
    weight = F.when(F.col("retained") == 1, F.col("stayer_weight")).otherwise(F.col("churner_weight"))
    return (matrix.join(F.broadcast(w), "outreach")
            .withColumn("weight", weight).drop("stayer_weight", "churner_weight"))


def stratified_folds(df: DataFrame, strata: list[str], k: int, seed: int = SEED,
                     fold_col: str = "fold", key: str = "member_id") -> DataFrame:
    """Assign fold = (position within stratum in seeded-hash order) mod k."""
    shuffle_key = F.xxhash64(F.col(key), F.lit(seed), F.lit(k))
    keyed = df.withColumn("_h", shuffle_key)
    ranked = global_rank(keyed, [*[F.asc(s) for s in strata], F.asc("_h"), F.asc(key)],
                         rank_col="_r")
    # one row per stratum (a handful), so the start table is tiny
    starts = ranked.groupBy(*strata).agg(F.min("_r").alias("_start"))
    return (ranked.join(F.broadcast(starts), strata)
            .withColumn(fold_col, F.pmod(F.col("_r") - F.col("_start"), F.lit(k)).cast("int"))
            .drop("_h", "_r", "_start"))


# --- fitting --------------------------------------------------------------------

def classifier(candidate: Candidate | dict, seed: int = SEED) -> GBTClassifier:
    c = candidate if isinstance(candidate, Candidate) else Candidate(**candidate)
    return GBTClassifier(featuresCol="features", labelCol="retained", weightCol="weight",
                         maxDepth=c.max_depth, stepSize=c.step_size, maxIter=c.n_trees,
                         minInstancesPerNode=int(c.regularization), seed=seed,
                         checkpointInterval=CHECKPOINT_INTERVAL)


def sized(rows: DataFrame) -> tuple[DataFrame, int]:
    """Store training rows in partitions sized to their row count.

    They lie in the shared folder, not in executors' caches: concurrent fits would all
    run on the few executors that cache a partition, while the others stay idle.
    """
    n = rows.count()
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    return rows.repartition(parts).checkpoint(), n


def _require_both_classes(rows: DataFrame, what: str) -> None:
    classes = {r.retained for r in rows.select("retained").distinct().collect()}
    if classes != {0, 1}:
        raise ValueError(f"{what} needs members who stayed and members who churned; "
                         f"found labels {sorted(classes)}")


def stay_probability(model: GBTClassificationModel, rows: DataFrame, out_col: str) -> DataFrame:
    """Score rows (vector `features`) and keep the probability of staying."""
    scored = model.transform(rows)
    return scored.withColumn(out_col, vector_to_array("probability")[1]) \
        .drop("rawPrediction", "probability", "prediction")


@dataclass
class ArmTuning:
    arm: str
    best: Candidate
    cv_auc: float


@dataclass
class ArmRows:
    """Training rows of one arm as arrays, with the fold of each row."""

    features: np.ndarray
    retained: np.ndarray
    weight: np.ndarray
    fold: np.ndarray

    def fit(self, candidate: Candidate, without_fold: int | None = None) -> BoostedTrees:
        used = np.ones(len(self.fold), bool) if without_fold is None else self.fold != without_fold
        return fit_trees(self.features[used], self.retained[used], self.weight[used], candidate.max_depth,
                         candidate.step_size, candidate.n_trees, candidate.regularization)


def arm_rows(weighted: DataFrame, folds: DataFrame, max_rows: int = MAX_TUNING_ROWS) -> dict[int, ArmRows]:
    """The rows to fit on, by arm: all of them, or a share chosen by key hash above `max_rows`."""
    total = weighted.count()
    share = F.pmod(F.xxhash64("member_id", F.lit("fit")), F.lit(1_000_000)) < int(1e6 * max_rows / max(total, 1))
    chosen = weighted if total <= max_rows else weighted.where(share)
    table = (chosen.join(folds.select("member_id", "fold"), "member_id").orderBy("member_id")
             .select("features", "outreach", "retained", "weight", "fold").toArrow())
    matrix = feature_matrix(table["features"].combine_chunks())
    arm, retained, weight, fold = (np.asarray(table[c]) for c in ("outreach", "retained", "weight", "fold"))
    found = {a: ArmRows(*(x[arm == a] for x in (matrix, retained, weight, fold))) for a in ARMS}
    for a, rows in found.items():
        for left_out in [None, *np.unique(rows.fold)]:
            kept = rows.retained[rows.fold != left_out] if left_out is not None else rows.retained
            if set(kept.tolist()) != {0, 1}:
                raise ValueError(f"the {ARMS[a]} arm, without fold {left_out}, needs members who stayed and members "
                                 f"who churned; found labels {sorted(set(kept.tolist()))}")
    return found


def feature_matrix(features: pa.Array) -> np.ndarray:
    """Rows of an array column as floats; missing features become NaN."""
    flat = features.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(features), -1)


def _run_fits(spark: SparkSession, count: int, fit, schema: str) -> list:
    """Run fit(0) ... fit(count - 1) as separate Spark tasks; each gives a list of dictionaries."""
    def run(batches):
        for batch in batches:
            rows = [row for number in batch["id"] for row in fit(int(number))]
            yield pd.DataFrame(rows)
    return spark.range(0, count, 1, count).mapInPandas(run, schema).collect()


def tune_both_arms(weighted: DataFrame, candidates: list[Candidate], seed: int = SEED) -> dict[int, ArmTuning]:
    """Cross-validate every candidate on both arms; keep each arm's best mean AUC.

    The first trees of a long fit are the trees of a shorter one, so candidates
    that differ only in their number of trees share a fit.  Each fit is one task.
    Ties go to the earliest candidate in grid order.
    """
    folds = stratified_folds(weighted.select("member_id", "outreach", "retained"),
                             ["outreach", "retained"], TUNING_FOLDS, seed)
    rows = arm_rows(weighted, folds)
    groups: dict[tuple, list[int]] = {}
    for i, c in enumerate(candidates):
        groups.setdefault((c.max_depth, c.step_size, c.regularization), []).append(i)
    fits = list(itertools.product(ARMS, range(TUNING_FOLDS), groups.values()))

    def fit(number: int) -> list[dict]:
        arm, fold, members = fits[number]
        stages = [candidates[i].n_trees for i in members]
        data, longest = rows[arm], max(members, key=lambda i: candidates[i].n_trees)
        held = data.fold == fold
        margins = data.fit(candidates[longest], fold).margins(data.features[held], stages)
        return [{"arm": arm, "candidate": i, "auc": ranking_auc(m, data.retained[held])}
                for i, m in zip(members, margins.T, strict=True)]

    found = _run_fits(weighted.sparkSession, len(fits), fit, "arm int, candidate int, auc double")
    sums = {(arm, i): 0.0 for arm in ARMS for i in range(len(candidates))}
    for row in sorted(found):
        sums[row.arm, row.candidate] += row.auc / TUNING_FOLDS
    return {arm: ArmTuning(name, candidates[best], sums[arm, best]) for arm, name in ARMS.items()
            for best in [best_candidate([sums[arm, i] for i in range(len(candidates))])]}


def best_candidate(means: list[float]) -> int:
    """The highest mean, within rounding; ties go to the first."""
    return next(i for i, mean in enumerate(means) if mean >= max(means) - 1e-12)


def fit_arm(rows: DataFrame, candidate: Candidate, what: str,
            seed: int = SEED) -> GBTClassificationModel:
    _require_both_classes(rows, what)
    stored, _ = sized(rows)
    return classifier(candidate, seed).fit(stored)


def concurrent_fits(rows: int) -> int:
    """How many fits on a table of this many rows run at once."""
    return max(2, min(CONCURRENT_FITS, CONCURRENT_ROWS // max(rows, 1)))


def fit_models(weighted: DataFrame, folds: DataFrame, best: dict[int, Candidate],
               seed: int = SEED) -> dict[tuple[int, int], GBTClassificationModel]:
    """For each arm, one model without each fold and one (fold -1) on all its rows."""
    rows, n = sized(model_input(weighted.join(folds.select("member_id", "fold"), "member_id")))
    fits = [(arm, fold) for arm in ARMS for fold in (-1, *range(OOF_FOLDS))]
    found = rows.select("outreach", "fold", "retained").distinct().collect()
    for arm, fold in fits:
        labels = {r.retained for r in found if r.outreach == arm and r.fold != fold}
        if labels != {0, 1}:
            raise ValueError(f"the {ARMS[arm]} arm, without fold {fold}, needs members who stayed and members "
                             f"who churned; found labels {sorted(labels)}")

    def fit(arm: int, fold: int) -> GBTClassificationModel:
        chosen = rows.where((F.col("outreach") == arm) & (F.col("fold") != fold))
        return classifier(best[arm], seed).fit(chosen)

    with ThreadPoolExecutor(concurrent_fits(n)) as pool:
        return dict(zip(fits, pool.map(lambda one: fit(*one), fits), strict=True))


def with_uplift_scores(arms: dict[int, GBTClassificationModel], rows: DataFrame) -> DataFrame:
    """Replace the array `features` by both arms' stay probabilities and the uplift."""
    scored = model_input(rows)
    for arm, column in enumerate(SCORE_COLUMNS[:2]):
        scored = stay_probability(arms[arm], scored, column)
    return scored.withColumn("uplift_score", F.col("p_stay_treated") - F.col("p_stay_control")).drop("features")


def oof_uplift(weighted: DataFrame, folds: DataFrame,
               models: dict[tuple[int, int], GBTClassificationModel]) -> DataFrame:
    """Out-of-fold stay probabilities and uplift for every labelled member."""
    rows = weighted.select("member_id", "features").join(folds.select("member_id", "fold"), "member_id").checkpoint()
    parts = [with_uplift_scores({arm: models[arm, fold] for arm in ARMS}, rows.where(F.col("fold") == fold))
             for fold in range(OOF_FOLDS)]
    return reduce(DataFrame.unionByName, parts).select("member_id", "fold", *SCORE_COLUMNS)
