"""Ranking, targeting and metric jobs on stand-in scores against their SQL."""

import pytest

from retainwise.plans import targeting_jobs as tj

from compare import assert_same

CASES = [
    (tj.scored_members, tj.SCORED_MEMBERS_SQL),
    (tj.uplift_rank, tj.UPLIFT_RANK_SQL),
    (tj.persuadables, tj.PERSUADABLES_SQL),
    (tj.sleeping_dogs, tj.SLEEPING_DOGS_SQL),
    (tj.arm_lift, tj.ARM_LIFT_SQL),
    (tj.lift_by_fraction, tj.LIFT_BY_FRACTION_SQL),
    (tj.net_saved_curve, tj.NET_SAVED_CURVE_SQL),
    (tj.optimal_cutoff, tj.OPTIMAL_CUTOFF_SQL),
    (tj.outreach_list, tj.OUTREACH_LIST_SQL),
    (tj.outreach_list_export, tj.OUTREACH_LIST_SQL),
    (tj.factual_prediction, tj.FACTUAL_PREDICTION_SQL),
    (tj.roc_auc, tj.ROC_AUC_SQL),
    (tj.confusion_counts, tj.CONFUSION_COUNTS_SQL),
    (tj.classification_report, tj.CLASSIFICATION_REPORT_SQL),
    (tj.baseline_comparison, tj.BASELINE_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert assert_same(job(spark, data_dir), duck, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
