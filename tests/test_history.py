"""Activity over time, compared with SQL on ordinary tables and on tables with nulls and repeats."""

import pytest

from retainwise.plans import history_jobs as hj

from compare import assert_same

CASES = [(hj.member_timeline, hj.MEMBER_TIMELINE_SQL), (hj.pre_churn_activity, hj.PRE_CHURN_ACTIVITY_SQL),
         (hj.segment_outreach_effect, hj.SEGMENT_OUTREACH_EFFECT_SQL),
         (hj.monthly_feature_snapshots, hj.MONTHLY_FEATURE_SNAPSHOTS_SQL)]


@pytest.mark.parametrize("folder,con", [("data_dir", "duck"), ("odd_dir", "duck_odd")])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder, con, request):
    assert assert_same(job(spark, request.getfixturevalue(folder)), request.getfixturevalue(con), sql) > 0
