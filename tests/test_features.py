"""Feature jobs against their SQL statements, on the regular and the odd tables."""

import pytest

from retainwise.plans import feature_jobs as fj

from compare import assert_same

CASES = [
    (fj.member_tenure, fj.MEMBER_TENURE_SQL),
    (fj.app_usage_profile, fj.APP_USAGE_PROFILE_SQL),
    (fj.claims_profile, fj.CLAIMS_PROFILE_SQL),
    (fj.title_crosstab, fj.TITLE_CROSSTAB_SQL),
    (fj.title_correlation, fj.TITLE_CORRELATION_SQL),
    (fj.risk_titles, fj.RISK_TITLES_SQL),
    (fj.visit_risk_flags, fj.VISIT_RISK_FLAGS_SQL),
    (fj.web_profile, fj.WEB_PROFILE_SQL),
    (fj.member_features_full, fj.MEMBER_FEATURES_FULL_SQL),
    (fj.member_features_train, fj.MEMBER_FEATURES_TRAIN_SQL),
    (fj.member_features_test, fj.MEMBER_FEATURES_TEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert assert_same(job(spark, data_dir), duck, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
