"""Every job that needs the trained pair, run end to end on a small stored training run."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from retainwise.plans import targeting_jobs as tj
from retainwise.plans import training_jobs as trj

SMALL_GRID = {"max_depth": [2], "step_size": [0.1], "n_trees": [5], "regularization": [1.0, 5.0]}


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return trj.train(spark, data_dir, grid=SMALL_GRID)


def test_tuned_params_and_fraction(spark, data_dir, run):
    params = trj.tuned_params(spark, data_dir, SMALL_GRID).collect()
    assert sorted(p.arm for p in params) == ["control", "treated"]
    assert all(p.regularization in (1.0, 5.0) and 0 <= p.cv_auc <= 1 for p in params)
    cut = trj.learned_outreach_fraction(spark, data_dir, SMALL_GRID).first()
    assert 0.05 <= cut.fraction <= 1.0 and abs(cut.fraction * 20 - round(cut.fraction * 20)) < 1e-9
    pair = trj.final_model_pair(spark, data_dir, SMALL_GRID).collect()
    assert all(p.trees == p.n_trees == 5 for p in pair)


def test_scores_cover_every_test_member(spark, data_dir, run):
    scores = trj.t_learner_scores(spark, data_dir, SMALL_GRID)
    tests = tj.scored_members(spark, data_dir).count()
    assert scores.count() == tests == scores.select("member_id").distinct().count()
    bad = scores.where((F.abs(F.col("uplift_score") - (F.col("p_stay_treated") - F.col("p_stay_control"))) > 1e-12)
                       | (F.abs(F.col("prob_churn_if_ignored") - (1 - F.col("p_stay_control"))) > 1e-12)
                       | ~F.col("p_stay_control").between(0, 1) | ~F.col("p_stay_treated").between(0, 1))
    assert bad.count() == 0


def test_extremes_are_the_ends_of_the_order(spark, data_dir, run):
    scores = trj.t_learner_scores(spark, data_dir, SMALL_GRID).toPandas()
    order = scores.sort_values(["uplift_score", "member_id"], ascending=[False, True])
    top = trj.learned_persuadables(spark, data_dir, SMALL_GRID).orderBy("rank").toPandas()
    assert list(top["rank"]) == list(range(1, 16))
    assert list(top.member_id) == list(order.member_id[:15])
    tail = trj.learned_sleeping_dogs(spark, data_dir, SMALL_GRID).orderBy("rank").toPandas()
    n = len(order)
    assert list(tail["rank"]) == list(range(n - 14, n + 1))
    assert list(tail.member_id) == list(order.member_id[-15:])


def test_lift_at_full_population_equals_arm_lift(spark, data_dir, run):
    lift = {r.fraction: r for r in trj.learned_lift_by_fraction(spark, data_dir, SMALL_GRID).collect()}
    arms = tj.arm_lift(spark, data_dir).first()
    assert lift[1.0].lift == pytest.approx(arms.lift)
    assert lift[1.0].treated_n == arms.treated_n


def test_outreach_list_job(spark, data_dir, run):
    listed = trj.outreach_list_job(spark, data_dir, SMALL_GRID).orderBy("rank").toPandas()
    n_test = tj.scored_members(spark, data_dir).count()
    fraction = trj.learned_outreach_fraction(spark, data_dir, SMALL_GRID).first().fraction
    assert len(listed) == math.floor(n_test * fraction)
    assert list(listed["rank"]) == list(range(1, len(listed) + 1))
    assert listed.prioritization_score.is_monotonic_decreasing


def test_holdout_report_and_training_summary(spark, data_dir, run):
    report = trj.holdout_evaluation_job(spark, data_dir, SMALL_GRID).toPandas()
    assert set(report.section) == {"metrics", "classes", "lift_by_fraction", "persuadables", "sleeping_dogs"}
    assert "roc_auc" in set(report.name)
    summary = trj.uplift_training_run(spark, data_dir, SMALL_GRID).collect()
    assert len(summary) == 2 and summary[0].oof_members > 0


def test_qini_curve_matches_brute_force(spark, data_dir, run):
    scores = trj.t_learner_scores(spark, data_dir, SMALL_GRID).toPandas()
    labels = tj.scored_members(spark, data_dir).select("member_id", "actual_churn").toPandas()
    df = scores.merge(labels, on="member_id")
    df = df[df.actual_churn.notna()].sort_values(["uplift_score", "member_id"], ascending=[False, True])
    n_all = len(df)

    def incremental(top):
        t, c = top[top.outreach == 1], top[top.outreach == 0]
        if len(t) == 0 or len(c) == 0:
            return None
        return len(t) * (c.actual_churn.mean() - t.actual_churn.mean())

    whole = incremental(df)
    rows = {round(r.fraction, 2): r for r in trj.qini_curve(spark, data_dir, SMALL_GRID).collect()}
    assert len(rows) == 20
    for k in range(5, 101, 5):
        r = rows[round(k / 100, 2)]
        top = df.iloc[: math.floor(n_all * (k / 100))]
        assert r.n == len(top)
        want = incremental(top)
        assert (r.incremental_retained is None) == (want is None)
        if want is not None:
            assert r.incremental_retained == pytest.approx(want)
        assert r.random_incremental == pytest.approx(whole * k / 100)


def test_calibration_deciles_match_brute_force(spark, data_dir, run):
    scores = trj.t_learner_scores(spark, data_dir, SMALL_GRID).toPandas()
    labels = tj.scored_members(spark, data_dir).select("member_id", "actual_churn").toPandas()
    df = scores.merge(labels, on="member_id")
    df = df[df.actual_churn.notna()].copy()
    df["p"] = 1 - df.p_stay_control.where(df.outreach == 0, df.p_stay_treated)
    df = df.sort_values(["p", "member_id"]).reset_index(drop=True)
    n = len(df)
    df["band"] = [(i * 10) // n + 1 for i in range(n)]
    want = df.groupby("band").agg(members=("p", "size"), mean_predicted=("p", "mean"),
                                  observed_rate=("actual_churn", "mean"))
    got = {r.band: r for r in trj.calibration_by_decile(spark, data_dir, SMALL_GRID).collect()}
    assert sorted(got) == list(range(1, 11))
    for band, row in want.iterrows():
        assert got[band].members == row.members
        assert got[band].mean_predicted == pytest.approx(row.mean_predicted)
        assert got[band].observed_rate == pytest.approx(row.observed_rate)


def test_uplift_by_cohort_matches_brute_force(spark, data_dir, run):
    import pandas as pd
    scores = trj.t_learner_scores(spark, data_dir, SMALL_GRID).toPandas()
    churn = tj.scored_members(spark, data_dir).select("member_id", "actual_churn").toPandas()
    df = scores.merge(churn, on="member_id")
    claims = pd.read_parquet(f"{data_dir}/claims.parquet", columns=["member_id", "icd_code"])
    codes = claims[claims.icd_code.isin(["E11.9", "I10", "Z71.3"])].groupby("member_id").icd_code.agg(set)
    rows = []
    for r in df.itertuples():
        found = codes.get(r.member_id, set())
        for cohort in (found or {"none"}) | {"all"}:
            rows.append((cohort, r.outreach, r.actual_churn, r.uplift_score))
    long = pd.DataFrame(rows, columns=["cohort", "outreach", "churn", "uplift"])
    got = {r.cohort: r for r in trj.uplift_by_priority_cohort(spark, data_dir, SMALL_GRID).collect()}
    assert set(got) == set(long.cohort)
    for cohort, part in long.groupby("cohort"):
        g = got[cohort]
        assert g.members == len(part)
        assert g.mean_uplift == pytest.approx(part.uplift.mean())
        lab = part[part.churn.notna()]
        t, c = lab[lab.outreach == 1], lab[lab.outreach == 0]
        assert (g.treated_n, g.control_n) == (len(t), len(c))
        if len(t) and len(c):
            assert g.observed_lift == pytest.approx(c.churn.mean() - t.churn.mean())


def test_auc_gain_matches_all_pairs(spark, data_dir, run):
    scored = trj.learned_scores(spark, data_dir, SMALL_GRID).where("churn is not null").toPandas()
    model = 1 - scored.p_stay_control.where(scored.outreach == 0, scored.p_stay_treated).to_numpy()
    baseline = (scored.member_id * 29 % 61).to_numpy() / 61
    churned = scored.churn.to_numpy() == 1

    def pairs(score):
        right = np.sign(score[churned][:, None] - score[~churned][None, :]) / 2 + 0.5
        return right.mean(axis=1), right.mean(axis=0)
    (up, across), (other_up, other_across) = pairs(model), pairs(baseline)
    error = math.sqrt((up - other_up).var(ddof=1) / churned.sum() + (across - other_across).var(ddof=1) / (~churned).sum())
    got = trj.auc_gain_significance(spark, data_dir, SMALL_GRID).first()
    assert (got.positives, got.negatives) == (churned.sum(), (~churned).sum())
    assert (got.model_auc, got.baseline_auc) == pytest.approx((up.mean(), other_up.mean()))
    assert got.std_error == pytest.approx(error) and got.gain == pytest.approx(up.mean() - other_up.mean())
    assert got.high - got.low == pytest.approx(3.92 * error) and 0 <= got.p_value <= 1
