"""Learner plumbing: folds, weights, out-of-fold scores, and a planted uplift effect."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainwise.models import tlearner as tl
from retainwise.models.boosting import fit_trees
from retainwise.plans import training_jobs as trj

from compare import assert_same

SMALL_GRID = {"max_depth": [2], "step_size": [0.1], "n_trees": [5], "regularization": [1.0, 5.0]}




def test_class_weights(spark, data_dir, duck):
    assert assert_same(trj.class_weights(spark, data_dir), duck, trj.CLASS_WEIGHTS_SQL) == 2


@pytest.mark.parametrize("folder,con", [("data_dir", "duck"), ("odd_dir", "duck_odd")])
def test_training_matrix_matches_sql(spark, folder, con, request):
    d, duck = request.getfixturevalue(folder), request.getfixturevalue(con)
    assert assert_same(trj.training_matrix(spark, d), duck, trj.TRAINING_MATRIX_SQL) > 0


@pytest.mark.parametrize("job,strata,k", [(trj.oof_folds, ["outreach"], 5),
                                          (trj.tuning_folds, ["outreach", "churn"], 3)])
def test_folds_balanced_and_repeatable(spark, data_dir, duck, job, strata, k):
    folds = job(spark, data_dir)
    pdf = folds.toPandas()
    labelled = duck.execute("SELECT count(*) FROM members WHERE split='train' AND churn IS NOT NULL").fetchone()[0]
    assert len(pdf) == labelled and pdf.member_id.is_unique
    assert set(pdf.fold) == set(range(k))
    sizes = pdf.groupby(strata + ["fold"]).size().groupby(strata).agg(["min", "max"])
    assert ((sizes["max"] - sizes["min"]) <= 1).all()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = job(spark, data_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    merged = pdf.merge(again, on="member_id")
    assert (merged.fold_x == merged.fold_y).all()


def test_training_matrix_columns(spark, data_dir):
    m = trj.training_matrix(spark, data_dir)
    assert m.columns == ["member_id", "features", "outreach", "retained"]
    assert all(len(r.features) == 7 for r in m.limit(20).collect())
    assert m.where(~F.col("retained").isin(0, 1)).count() == 0


def test_small_training_run_plumbing(spark, data_dir):
    run = trj.train(spark, data_dir, grid=SMALL_GRID)
    params = run.table("tuned_params").toPandas()
    assert sorted(params.arm) == ["control", "treated"]
    assert set(params.n_trees) == {5} and params.cv_auc.between(0, 1).all()
    oof = run.table("oof_uplift")
    folds = trj.oof_folds(spark, data_dir)
    joined = oof.join(folds, "member_id")
    assert oof.count() == folds.count() == joined.count()
    assert joined.where(oof["fold"] != folds["fold"]).count() == 0
    diff = oof.select(F.max(F.abs(F.col("uplift_score") - (F.col("p_stay_treated") - F.col("p_stay_control"))))).first()[0]
    assert diff < 1e-12
    cutoff = run.table("cutoff").first()
    assert 0.05 <= cutoff.fraction <= 1.0
    # a finished run is reused, not retrained
    assert trj.train(spark, data_dir, grid=SMALL_GRID).folder == run.folder


def test_planted_effect_is_learned(spark):
    # Synthetic members made up for the test: churn depends on x and on the arm,
    # with true uplift 0.45x - 0.15.
    n = 20000
    h = lambda salt: (F.abs(F.xxhash64(F.col("id"), F.lit(salt))) % 1000000) / 1000000.0
    base = spark.range(1, 2 * n + 1).select(
        F.col("id").alias("member_id"), h(1).alias("x"), h(2).alias("noise"),
        (h(3) < 0.4).cast("int").alias("outreach"), h(4).alias("u"))
    p = F.when(F.col("outreach") == 1, 0.25 - 0.15 * F.col("x")).otherwise(0.10 + 0.30 * F.col("x"))
    data = base.withColumn("churn", (F.col("u") < p).cast("int"))
    feats = F.array(F.col("x"), F.col("noise"), *[F.lit(0.0)] * 5)
    train = data.where(F.col("member_id") <= n).select(
        "member_id", feats.alias("features"), "outreach",
        (1 - F.col("churn")).alias("retained"))
    weighted = tl.with_weights(train).checkpoint()
    folds = tl.stratified_folds(weighted.select("member_id", "outreach"), ["outreach"], tl.OOF_FOLDS)
    cand = tl.Candidate(2, 0.1, 30, 1.0)
    models = tl.fit_models(weighted, folds, {0: cand, 1: cand})
    test = data.where(F.col("member_id") > n).select("x", feats.alias("features"))
    scored = tl.with_uplift_scores({arm: models[arm, -1] for arm in (0, 1)}, test)
    corr = scored.select(F.corr("uplift_score", "x")).first()[0]
    assert corr > 0.8


def test_ties_go_to_the_earliest_candidate():
    assert tl.best_candidate([0.6, 0.7, 0.7]) == 1
    assert tl.best_candidate([0.5, 0.5 + 1e-15]) == 0


def test_no_member_is_scored_by_a_model_trained_on_it():
    # Made-up rows: each fold has a feature value of its own, and its label is the opposite of all others'.
    fold = np.repeat(np.arange(5), 40)
    rows = tl.ArmRows(np.column_stack([fold, np.tile([0.0, 1.0], 100)]), np.tile([0, 1], 100), np.ones(200), fold)
    flipped = tl.ArmRows(rows.features, np.where(fold == 2, 1 - rows.retained, rows.retained), rows.weight, fold)
    candidate = tl.Candidate(3, 0.1, 20, 1.0)
    one, other = rows.fit(candidate, without_fold=2), flipped.fit(candidate, without_fold=2)
    assert (one.margins(rows.features) == other.margins(rows.features)).all()
    assert (rows.fit(candidate).margins(rows.features) != flipped.fit(candidate).margins(rows.features)).any()


def test_long_fit_starts_with_the_trees_of_a_short_one():
    random = np.random.default_rng(3)
    rows, labels = random.random((300, 3)), random.integers(0, 2, 300)
    rows[::7, 1] = np.nan
    long, short = (fit_trees(rows, labels, np.ones(300), 3, 0.1, n, 1.0) for n in (30, 10))
    assert np.allclose(long.margins(rows, [10, 30])[:, 0], short.margins(rows))


def test_fits_of_few_rows_cut_their_lineage_too(spark):
    rows = spark.range(40).select(F.array(F.col("id").cast("double")).alias("features"), F.lit(1.0).alias("weight"),
                                  (F.col("id") % 2).cast("int").alias("retained"))
    model = tl.fit_arm(tl.model_input(rows), tl.Candidate(2, 0.1, 3, 1.0), "the test arm")
    assert model.getOrDefault("checkpointInterval") == 10


def test_training_rows_are_not_tied_to_the_executors_that_cache_them(spark):
    stored, count = tl.sized(spark.range(40))
    assert count == 40 and stored.count() == 40 and not stored.is_cached


def test_large_fits_share_the_cluster_within_bounds():
    assert [tl.concurrent_fits(n) for n in (0, 1_000_000, 5_000_000, 1_000_000_000)] == [12, 12, 5, 2]
