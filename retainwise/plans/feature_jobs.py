"""Feature jobs: member base, per-log profiles, title statistics and feature tables.

Each job takes a Spark session and the folder holding the tables, and returns
a lazy DataFrame.  The SQL constants beside the jobs state the same results
in plain SQL over tables of the same names; the test suite runs them in DuckDB
and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainwise.operators import features as feat
from retainwise.session import prepare
from retainwise.sources import tables


def train_risk_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk titles learned on the train population."""
    return feat.learn_risk_titles(tables.split_members(spark, data_dir, "train"),
                                  tables.web_visits(spark, data_dir))


def member_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, treatment, label and whole days since signup for every member."""
    prepare(spark)
    return feat.member_base(tables.members(spark, data_dir)) \
        .select("member_id", "outreach", "churn", "tenure_days")


def app_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member id in the app log: typed events and days since the latest event."""
    prepare(spark)
    return feat.app_profile(tables.app_usage(spark, data_dir))


def claims_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member id in the claims log: coded lines, exact distinct codes, recency."""
    prepare(spark)
    return feat.claims_profile(tables.claims(spark, data_dir))


def title_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per (member, title) pair, in long form."""
    prepare(spark)
    return feat.title_crosstab(tables.web_visits(spark, data_dir))


def title_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each title's view count with churn over all train members."""
    prepare(spark)
    return feat.title_correlation(
        feat.label_population(tables.split_members(spark, data_dir, "train")),
        feat.title_crosstab(tables.web_visits(spark, data_dir)))


def risk_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose views correlate strictly positively with churn on train members."""
    prepare(spark)
    return train_risk_titles(spark, data_dir)


def visit_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page view flagged as a risk or a health view."""
    prepare(spark)
    web = tables.web_visits(spark, data_dir).select("member_id", "title", "timestamp")
    return feat.flag_visits(web, train_risk_titles(spark, data_dir))


def web_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member id in the web log: titled, risk and health views, and recency."""
    prepare(spark)
    return feat.web_profile(tables.web_visits(spark, data_dir), train_risk_titles(spark, data_dir))


def _features(spark: SparkSession, data_dir: str, split: str, full: bool = False) -> DataFrame:
    builder = feat.full_feature_table if full else feat.feature_table
    return builder(tables.split_members(spark, data_dir, split),
                   tables.app_usage(spark, data_dir), tables.claims(spark, data_dir),
                   tables.web_visits(spark, data_dir), train_risk_titles(spark, data_dir))


def member_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpruned feature table of train members."""
    prepare(spark)
    return _features(spark, data_dir, "train", full=True)


def member_features_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of train members: key, treatment, label, seven features."""
    prepare(spark)
    return _features(spark, data_dir, "train")


def member_features_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of test members, aligned to the train feature columns."""
    prepare(spark)
    return feat.align_to(_features(spark, data_dir, "test"), feat.FEATURE_COLUMNS)


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), over tables of the same names.

_CUTOFF_US = "1752537600000000"  # 2025-07-15 00:00 UTC in microseconds


def _days(expr: str) -> str:
    return f"CAST(floor(({_CUTOFF_US} - epoch_us({expr})) / 86400000000.0) AS BIGINT)"


MEMBER_TENURE_SQL = f"""
SELECT member_id, outreach, churn, {_days('signup_date')} AS tenure_days FROM members
"""

APP_USAGE_PROFILE_SQL = f"""
SELECT member_id, count(event_type) AS total_sessions,
       {_days('max("timestamp")')} AS days_since_last_session
FROM app_usage WHERE member_id IS NOT NULL GROUP BY member_id
"""

CLAIMS_PROFILE_SQL = f"""
SELECT member_id, count(icd_code) AS total_claims, count(DISTINCT icd_code) AS unique_diagnoses,
       {_days('max(diagnosis_date)')} AS days_since_last_claim
FROM claims WHERE member_id IS NOT NULL GROUP BY member_id
"""

TITLE_CROSSTAB_SQL = """
SELECT member_id, title, count(*) AS visits FROM web_visits
WHERE member_id IS NOT NULL AND title IS NOT NULL GROUP BY member_id, title
"""

# Dense formulation: every (title, train member) pair, zeros included.
_DENSE_TRAIN_COUNTS = """
pop AS (SELECT member_id, CAST(coalesce(churn, 0) AS HUGEINT) AS y FROM members WHERE split = 'train'),
xt AS (SELECT member_id, title, count(*) AS c FROM web_visits
       WHERE member_id IS NOT NULL AND title IS NOT NULL GROUP BY member_id, title),
seen AS (SELECT DISTINCT xt.title FROM xt JOIN pop USING (member_id)),
dense AS (SELECT seen.title, pop.y, CAST(coalesce(xt.c, 0) AS HUGEINT) AS c
          FROM seen CROSS JOIN pop LEFT JOIN xt ON xt.member_id = pop.member_id AND xt.title = seen.title),
terms AS (SELECT title, count(*) * sum(c * y) - sum(c) * sum(y) AS num,
                 count(*) * sum(c * c) - sum(c) * sum(c) AS vx,
                 count(*) * sum(y * y) - sum(y) * sum(y) AS vy
          FROM dense GROUP BY title)
"""

TITLE_CORRELATION_SQL = f"""
WITH {_DENSE_TRAIN_COUNTS}
SELECT title, CASE WHEN vx = 0 OR vy = 0 THEN NULL
                   ELSE CAST(num AS DOUBLE) / sqrt(CAST(vx AS DOUBLE) * CAST(vy AS DOUBLE)) END AS corr
FROM terms
"""

RISK_TITLES_SQL = f"""
WITH {_DENSE_TRAIN_COUNTS}
SELECT title FROM terms WHERE num > 0 AND vx <> 0 AND vy <> 0
"""

_RISK_CTE = f"""risk AS (WITH {_DENSE_TRAIN_COUNTS} SELECT title FROM terms WHERE num > 0 AND vx <> 0 AND vy <> 0)"""

VISIT_RISK_FLAGS_SQL = f"""
WITH {_RISK_CTE}
SELECT w.member_id, w.title, w."timestamp",
       CASE WHEN r.title IS NULL THEN 0 ELSE 1 END AS is_risk,
       CASE WHEN r.title IS NULL THEN 1 ELSE 0 END AS is_health
FROM web_visits w LEFT JOIN risk r ON w.title = r.title
"""

_WEB_PROFILE_BODY = f"""
SELECT w.member_id, count(w.title) AS total_web_visits,
       CAST(sum(CASE WHEN r.title IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS total_risk_visits,
       CAST(sum(CASE WHEN r.title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS total_health_visits,
       {_days('max(w."timestamp")')} AS days_since_last_web
FROM web_visits w LEFT JOIN risk r ON w.title = r.title
WHERE w.member_id IS NOT NULL GROUP BY w.member_id
"""

WEB_PROFILE_SQL = f"WITH {_RISK_CTE} {_WEB_PROFILE_BODY}"


def _full_features_sql(split: str) -> str:
    return f"""
WITH {_RISK_CTE},
app AS ({APP_USAGE_PROFILE_SQL}),
clm AS ({CLAIMS_PROFILE_SQL}),
web AS ({_WEB_PROFILE_BODY}),
base AS (SELECT member_id, outreach, churn, {_days('signup_date')} AS tenure_days
         FROM members WHERE split = '{split}'),
j AS (
  SELECT b.member_id, b.outreach, b.churn, b.tenure_days,
         coalesce(a.total_sessions, 0) AS total_sessions,
         coalesce(a.days_since_last_session, 999) AS days_since_last_session,
         coalesce(c.total_claims, 0) AS total_claims,
         coalesce(c.unique_diagnoses, 0) AS unique_diagnoses,
         coalesce(c.days_since_last_claim, 999) AS days_since_last_claim,
         coalesce(w.total_web_visits, 0) AS total_web_visits,
         coalesce(w.total_risk_visits, 0) AS total_risk_visits,
         coalesce(w.total_health_visits, 0) AS total_health_visits,
         coalesce(w.days_since_last_web, 999) AS days_since_last_web
  FROM base b LEFT JOIN app a USING (member_id) LEFT JOIN clm c USING (member_id)
  LEFT JOIN web w USING (member_id))
SELECT *,
  CASE WHEN tenure_days IS NULL OR tenure_days + 1 = 0 THEN NULL
       ELSE total_claims / CAST(tenure_days + 1 AS DOUBLE) END AS claims_per_day,
  CASE WHEN tenure_days IS NULL OR tenure_days + 1 = 0 THEN NULL
       ELSE total_sessions / CAST(tenure_days + 1 AS DOUBLE) END AS sessions_per_day,
  total_risk_visits / CAST(total_web_visits + 1 AS DOUBLE) AS risk_ratio
FROM j
"""


MEMBER_FEATURES_FULL_SQL = _full_features_sql("train")

MEMBER_FEATURES_TRAIN_SQL = f"""
SELECT member_id, outreach, churn, total_sessions, days_since_last_session, total_claims,
       unique_diagnoses, claims_per_day, sessions_per_day, risk_ratio
FROM ({_full_features_sql('train')})
"""

MEMBER_FEATURES_TEST_SQL = f"""
SELECT member_id, total_sessions, days_since_last_session, total_claims, unique_diagnoses,
       claims_per_day, sessions_per_day, risk_ratio, churn, outreach
FROM ({_full_features_sql('test')})
"""
