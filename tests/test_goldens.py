"""Small hand-built inputs with known answers for the rules that are easy to get subtly wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retainwise.operators import features as feat
from retainwise.operators import ranking

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def golden(spark):
    # Rows made up for the test.
    members = spark.createDataFrame(
        [(1, ts("2025-07-05"), 1, 0), (2, ts("2025-06-15"), 0, 1), (3, ts("2025-07-15"), 0, 0),
         (4, ts("2025-04-06"), 1, 1)],
        "member_id bigint, signup_date timestamp, churn int, outreach int")
    app = spark.createDataFrame(
        [(1, "session", ts("2025-07-14 23:00:00")), (1, "session", ts("2025-07-10 08:00:00")),
         (2, "session", ts("2025-07-13 12:00:00")), (2, None, ts("2025-07-01 00:00:00")),
         (4, "session", ts("2025-07-15 01:00:00")), (99, "session", ts("2025-07-02 00:00:00"))],
        "member_id bigint, event_type string, timestamp timestamp")
    claims = spark.createDataFrame(
        [(1, "I10", ts("2025-07-01")), (1, "I10", ts("2025-07-03")), (1, "E11.9", ts("2025-07-04")),
         (2, None, ts("2025-07-02"))],
        "member_id bigint, icd_code string, diagnosis_date timestamp")
    titles = [(1, "games"), (1, "games"), (4, "games"), (1, "diet"), (2, "diet"), (2, "diet"),
              (1, "news"), (2, "news"), (2, None), (99, "ghost")]
    web = spark.createDataFrame([(m, t, ts("2025-07-10")) for m, t in titles],
                                "member_id bigint, title string, timestamp timestamp")
    return members, app, claims, web


def test_correlations_include_members_without_views(spark, golden):
    members, _, _, web = golden
    corr = {r.title: r.corr for r in
            feat.title_correlation(feat.label_population(members), feat.title_crosstab(web)).collect()}
    assert corr["games"] == pytest.approx(0.904534, abs=1e-6)
    assert corr["diet"] == pytest.approx(-0.301511, abs=1e-6)
    assert corr["news"] == 0.0
    assert "ghost" not in corr
    risk = [r.title for r in feat.learn_risk_titles(members, web).collect()]
    assert risk == ["games"]


def test_feature_values(spark, golden):
    members, app, claims, web = golden
    risk = feat.learn_risk_titles(members, web)
    rows = {r.member_id: r for r in feat.feature_table(members, app, claims, web, risk).collect()}
    expected = {
        1: (2, 0, 3, 2, 0.272727, 0.181818, 0.4),
        2: (1, 1, 0, 0, 0.0, 0.032258, 0.0),
        3: (0, 999, 0, 0, 0.0, 0.0, 0.0),
        4: (1, -1, 0, 0, 0.0, 0.009901, 0.5),
    }
    assert set(rows) == {1, 2, 3, 4}
    for key, values in expected.items():
        got = tuple(getattr(rows[key], c) for c in feat.FEATURE_COLUMNS)
        assert got[:4] == values[:4]
        assert got[4:] == pytest.approx(values[4:], abs=1e-6)


def test_null_titles_are_health_views(spark, golden):
    members, _, _, web = golden
    profile = {r.member_id: r for r in
               feat.web_profile(web, feat.learn_risk_titles(members, web)).collect()}
    assert (profile[2].total_web_visits, profile[2].total_risk_visits,
            profile[2].total_health_visits) == (3, 0, 4)


def test_divisor_zero_gives_null_rate(spark):
    # A member made up for the test who joined the day after the cut-off.
    members = spark.createDataFrame([(7, ts("2025-07-15 12:00:00"), 0, 0)],
                                    "member_id bigint, signup_date timestamp, churn int, outreach int")
    empty_app = spark.createDataFrame([], "member_id bigint, event_type string, timestamp timestamp")
    empty_claims = spark.createDataFrame([], "member_id bigint, icd_code string, diagnosis_date timestamp")
    empty_web = spark.createDataFrame([], "member_id bigint, title string, timestamp timestamp")
    row = feat.full_feature_table(members, empty_app, empty_claims, empty_web,
                                  spark.createDataFrame([], "title string")).first()
    assert row.tenure_days == -1 and row.claims_per_day is None and row.sessions_per_day is None


@pytest.fixture(scope="module")
def scored(spark):
    # Scores made up for the test; exact binary fractions with ties.
    rows = [(1, 0, 1, 0.25, 0.75), (2, 1, 0, 0.375, 0.75), (3, 0, 1, 0.5, 0.75), (4, 1, 0, 0.625, 0.875),
            (5, 1, 1, 0.375, 0.5), (6, 0, 0, 0.5, 0.5), (7, 0, 0, 0.375, 0.25), (8, 1, 1, 0.625, 0.25)]
    df = spark.createDataFrame(rows, "member_id bigint, outreach int, churn int, "
                                     "p_stay_control double, p_stay_treated double")
    return df.withColumn("uplift_score", F.col("p_stay_treated") - F.col("p_stay_control"))


def test_rank_breaks_ties_by_key(scored):
    ranked = ranking.global_rank(scored, ranking.uplift_order())
    assert [(r.member_id, r.rank) for r in ranked.orderBy("rank").collect()] == \
        [(i, i) for i in range(1, 9)]


def test_lift_prefixes_and_empty_curve(scored):
    ranked = ranking.global_rank(scored, ranking.uplift_order())
    lift = {r.n: r.lift for r in ranking.lift_table(ranked, [1 / 8, 2 / 8, 4 / 8, 6 / 8, 1.0]).collect()}
    assert lift[1] is None
    assert lift[2] == pytest.approx(1.0) and lift[4] == pytest.approx(1.0)
    assert lift[6] == pytest.approx(1 / 3) and lift[8] == pytest.approx(0.0)
    curve = ranking.net_saved_curve(ranked)
    assert curve.count() == 0
    cut = ranking.optimal_cutoff(curve).first()
    assert (cut.fraction, cut.members_saved) == (0.40, 0.0)


def test_cutoff_peak_and_guard(spark):
    # 400 members made up for the test, in rank order, alternating arms.
    rows = []
    for i in range(400):
        churn = int((i < 200 and i % 4 == 0) or (i >= 200 and i % 4 == 1))
        rows.append((i, i % 2, churn, float(400 - i)))
    df = spark.createDataFrame(rows, "member_id bigint, outreach int, churn int, uplift_score double")
    ranked = ranking.global_rank(df, ranking.uplift_order())
    curve = {round(r.fraction, 2): r.members_saved for r in ranking.net_saved_curve(ranked).collect()}
    assert 0.05 not in curve and 0.1 not in curve
    assert curve[0.15] == pytest.approx(30) and curve[0.5] == pytest.approx(100)
    assert curve[1.0] == pytest.approx(0)
    best = ranking.optimal_cutoff(ranking.net_saved_curve(ranked)).first()
    assert (best.fraction, best.members_saved) == (0.5, pytest.approx(100))


def test_prefix_size_truncates_float_product(spark):
    assert spark.range(1).select(ranking.prefix_size(F.lit(90), 0.7)).first()[0] == 62
