"""Quality and cohort reports against SQL, and title folding against plain Python."""

import os
import unicodedata

import pandas as pd
import pytest

from retainwise.plans import quality_jobs as qj

from compare import assert_same, normalise

CASES = [
    (qj.activity_quality_report, qj.ACTIVITY_QUALITY_REPORT_SQL),
    (qj.orphan_activity, qj.ORPHAN_ACTIVITY_SQL),
    (qj.icd_code_anomalies, qj.ICD_CODE_ANOMALIES_SQL),
    (qj.priority_diagnosis_members, qj.PRIORITY_DIAGNOSIS_MEMBERS_SQL),
    (qj.label_balance, qj.LABEL_BALANCE_SQL),
    (qj.late_arrival_report, qj.LATE_ARRIVAL_REPORT_SQL),
    (qj.risk_title_stability, qj.RISK_TITLE_STABILITY_SQL),
    (qj.covariate_balance, qj.COVARIATE_BALANCE_SQL),
    (qj.feature_drift_report, qj.FEATURE_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert assert_same(job(spark, data_dir), duck, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def _brute_force_variants(path):
    web = pd.read_parquet(path, columns=["title"])
    views = web["title"].dropna().value_counts()
    folded = {t: " ".join(unicodedata.normalize("NFC", t).casefold().split()) for t in views.index}
    groups = {}
    for t, f in folded.items():
        groups.setdefault(f, set()).add(t)
    rows = [(f, t, int(views[t])) for t, f in folded.items() if len(groups[f]) >= 2]
    return pd.DataFrame(rows, columns=["folded_title", "title", "views"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spelling_variants_match_brute_force(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = qj.title_spelling_variants(spark, d).toPandas()
    want = _brute_force_variants(os.path.join(d, "web_visits.parquet"))
    assert len(want) > 0
    assert normalise(got) == normalise(want)
