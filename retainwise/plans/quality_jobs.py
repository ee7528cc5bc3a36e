"""Data-quality, cohort and stability reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.operators import features as feat
from retainwise.operators import quality
from retainwise.plans.feature_jobs import (MEMBER_FEATURES_TEST_SQL, MEMBER_FEATURES_TRAIN_SQL,
                                           member_features_test, member_features_train)
from retainwise.session import prepare
from retainwise.sources import tables

LOGS = ["app_usage", "web_visits", "claims"]


def _logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, data_dir, name) for name in LOGS}


def activity_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, null keys, unknown members, exact repeats and late-dated rows per log."""
    prepare(spark)
    members = tables.members(spark, data_dir)
    parts = [quality.activity_quality(name, log, members, tables.EVENT_TIME[name])
             for name, log in _logs(spark, data_dir).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per log of member ids missing from the member table."""
    prepare(spark)
    logs = _logs(spark, data_dir)
    renamed = {"app_rows": logs["app_usage"], "web_rows": logs["web_visits"],
               "claim_rows": logs["claims"]}
    return quality.orphan_activity(tables.members(spark, data_dir), renamed) \
        .select("member_id", "app_rows", "web_rows", "claim_rows")


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles that differ only in case, spacing or Unicode composition."""
    prepare(spark)
    return quality.title_spelling_variants(tables.web_visits(spark, data_dir))


def icd_code_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis codes written outside the standard code shape."""
    prepare(spark)
    return quality.icd_code_anomalies(tables.claims(spark, data_dir))


def priority_diagnosis_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members in the E11.9, I10 and Z71.3 cohorts, with their flags."""
    prepare(spark)
    return quality.priority_diagnosis_members(tables.members(spark, data_dir),
                                              tables.claims(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, labelled members, churners and churn rate by split and arm."""
    prepare(spark)
    return quality.label_balance(tables.members(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts by log and whole days between event and arrival."""
    prepare(spark)
    parts = [quality.lateness(name, log, tables.EVENT_TIME[name])
             for name, log in _logs(spark, data_dir).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def risk_title_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-churn correlations learned separately on train and on test members."""
    prepare(spark)
    crosstab = feat.title_crosstab(tables.web_visits(spark, data_dir))

    def terms(split: str, suffix: str) -> DataFrame:
        population = feat.label_population(tables.split_members(spark, data_dir, split))
        sums = feat.title_correlation_sums(population, crosstab)
        corr = feat.correlation_value(F.col("numerator"), F.col("var_x"), F.col("var_y"))
        return sums.select("title", corr.alias(f"corr_{suffix}"))

    joined = terms("train", "train").join(terms("test", "test"), "title", "full")
    return joined.select(
        "title", "corr_train", "corr_test",
        F.coalesce(F.col("corr_train") > 0, F.lit(False)).alias("risk_train"),
        F.coalesce(F.col("corr_test") > 0, F.lit(False)).alias("risk_test"))


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of the seven features between contacted and uncontacted train members.

    Outreach should not depend on behaviour; a large standardized difference
    flags a feature whose arms differ before any effect of contact.
    """
    prepare(spark)
    return quality.covariate_balance(member_features_train(spark, data_dir), feat.FEATURE_COLUMNS)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the seven features of test members differ from those of train members.

    Models trained on train members score test members; a feature whose
    distribution moved (large standardized difference, different missing
    share) deserves a look before the scores are trusted.
    """
    prepare(spark)
    return quality.feature_drift(member_features_train(spark, data_dir),
                                 member_features_test(spark, data_dir), feat.FEATURE_COLUMNS)


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

_CUTOFF = "TIMESTAMPTZ '2025-07-15 00:00:00+00'"


def _quality_sql(source: str, time_col: str) -> str:
    return f"""
SELECT '{source}' AS source, count(*) AS rows,
  count(*) FILTER (WHERE member_id IS NULL) AS null_member_rows,
  count(*) FILTER (WHERE member_id IS NOT NULL
                   AND member_id NOT IN (SELECT member_id FROM members)) AS orphan_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) AS repeated_rows,
  count(*) FILTER (WHERE {time_col} > {_CUTOFF}) AS after_cutoff_rows
FROM {source}
"""


ACTIVITY_QUALITY_REPORT_SQL = " UNION ALL ".join([
    _quality_sql("app_usage", '"timestamp"'),
    _quality_sql("web_visits", '"timestamp"'),
    _quality_sql("claims", "diagnosis_date"),
])

ORPHAN_ACTIVITY_SQL = """
WITH ids AS (SELECT member_id FROM app_usage UNION SELECT member_id FROM web_visits
             UNION SELECT member_id FROM claims)
SELECT ids.member_id,
  (SELECT count(*) FROM app_usage a WHERE a.member_id = ids.member_id) AS app_rows,
  (SELECT count(*) FROM web_visits w WHERE w.member_id = ids.member_id) AS web_rows,
  (SELECT count(*) FROM claims c WHERE c.member_id = ids.member_id) AS claim_rows
FROM ids WHERE ids.member_id IS NOT NULL
  AND ids.member_id NOT IN (SELECT member_id FROM members)
"""

ICD_CODE_ANOMALIES_SQL = r"""
SELECT icd_code, count(*) AS lines, count(DISTINCT member_id) AS members FROM claims
WHERE icd_code IS NOT NULL AND NOT regexp_full_match(icd_code, '[A-Z][0-9]{2}(\.[0-9A-Z]{1,4})?')
GROUP BY icd_code
"""

PRIORITY_DIAGNOSIS_MEMBERS_SQL = """
SELECT m.member_id, m.split, m.outreach, m.churn,
  max(CASE WHEN c.icd_code = 'E11.9' THEN 1 ELSE 0 END) AS has_e11_9,
  max(CASE WHEN c.icd_code = 'I10' THEN 1 ELSE 0 END) AS has_i10,
  max(CASE WHEN c.icd_code = 'Z71.3' THEN 1 ELSE 0 END) AS has_z71_3,
  count(*) AS priority_lines
FROM members m JOIN claims c ON c.member_id = m.member_id
WHERE c.icd_code IN ('E11.9', 'I10', 'Z71.3')
GROUP BY m.member_id, m.split, m.outreach, m.churn
"""

LABEL_BALANCE_SQL = """
SELECT split, outreach, count(*) AS members, count(churn) AS labelled,
  count(*) FILTER (WHERE churn = 1) AS churners,
  CASE WHEN count(churn) > 0 THEN count(*) FILTER (WHERE churn = 1) / CAST(count(churn) AS DOUBLE) END
    AS churn_rate
FROM members GROUP BY split, outreach
"""


def _late_sql(source: str, time_col: str) -> str:
    return f"""
SELECT '{source}' AS source,
  CAST(floor((epoch_us(received_at) - epoch_us({time_col})) / 86400000000.0) AS BIGINT) AS lateness_days,
  count(*) AS rows
FROM {source} GROUP BY 2
"""


LATE_ARRIVAL_REPORT_SQL = " UNION ALL ".join([
    _late_sql("app_usage", '"timestamp"'),
    _late_sql("web_visits", '"timestamp"'),
    _late_sql("claims", "diagnosis_date"),
])


def _split_corr_sql(split: str) -> str:
    return f"""
(WITH pop AS (SELECT member_id, CAST(coalesce(churn, 0) AS HUGEINT) AS y FROM members
              WHERE split = '{split}'),
xt AS (SELECT member_id, title, count(*) AS c FROM web_visits
       WHERE member_id IS NOT NULL AND title IS NOT NULL GROUP BY member_id, title),
seen AS (SELECT DISTINCT xt.title FROM xt JOIN pop USING (member_id)),
dense AS (SELECT seen.title, pop.y, CAST(coalesce(xt.c, 0) AS HUGEINT) AS c
          FROM seen CROSS JOIN pop LEFT JOIN xt ON xt.member_id = pop.member_id AND xt.title = seen.title),
terms AS (SELECT title, count(*) * sum(c * y) - sum(c) * sum(y) AS num,
                 count(*) * sum(c * c) - sum(c) * sum(c) AS vx,
                 count(*) * sum(y * y) - sum(y) * sum(y) AS vy FROM dense GROUP BY title)
SELECT title, CASE WHEN vx = 0 OR vy = 0 THEN NULL
  ELSE CAST(num AS DOUBLE) / sqrt(CAST(vx AS DOUBLE) * CAST(vy AS DOUBLE)) END AS corr FROM terms)
"""


RISK_TITLE_STABILITY_SQL = f"""
SELECT coalesce(a.title, b.title) AS title, a.corr AS corr_train, b.corr AS corr_test,
  coalesce(a.corr > 0, false) AS risk_train, coalesce(b.corr > 0, false) AS risk_test
FROM {_split_corr_sql('train')} a FULL OUTER JOIN {_split_corr_sql('test')} b ON a.title = b.title
"""


def _balance_sql() -> str:
    parts = []
    for c in feat.FEATURE_COLUMNS:
        parts.append(f"""
SELECT '{c}' AS feature,
  avg(CASE WHEN outreach = 1 THEN CAST({c} AS DOUBLE) END) AS treated_mean,
  avg(CASE WHEN outreach = 0 THEN CAST({c} AS DOUBLE) END) AS control_mean,
  stddev_samp(CASE WHEN outreach = 1 THEN CAST({c} AS DOUBLE) END) AS treated_sd,
  stddev_samp(CASE WHEN outreach = 0 THEN CAST({c} AS DOUBLE) END) AS control_sd
FROM f""")
    return f"""
WITH f AS ({MEMBER_FEATURES_TRAIN_SQL}),
s AS ({" UNION ALL ".join(parts)})
SELECT *, CASE WHEN sqrt((treated_sd * treated_sd + control_sd * control_sd) / 2) > 0
               THEN (treated_mean - control_mean) / sqrt((treated_sd * treated_sd + control_sd * control_sd) / 2)
          END AS std_mean_diff
FROM s
"""


COVARIATE_BALANCE_SQL = _balance_sql()


def _drift_sql() -> str:
    parts = []
    for c in feat.FEATURE_COLUMNS:
        stats = []
        for name, src in (("train", "a"), ("test", "b")):
            stats.append(f"""(SELECT avg(CAST({c} AS DOUBLE)) FROM {src}) AS {name}_mean,
  (SELECT stddev_samp(CAST({c} AS DOUBLE)) FROM {src}) AS {name}_sd,
  (SELECT count(*) FILTER (WHERE {c} IS NULL) / CAST(count(*) AS DOUBLE) FROM {src}) AS {name}_missing_share""")
        parts.append(f"SELECT '{c}' AS feature, {', '.join(stats)}")
    return f"""
WITH a AS ({MEMBER_FEATURES_TRAIN_SQL}), b AS ({MEMBER_FEATURES_TEST_SQL}),
s AS ({" UNION ALL ".join(parts)})
SELECT feature, train_mean, test_mean, train_sd, test_sd,
  CASE WHEN sqrt((train_sd * train_sd + test_sd * test_sd) / 2) > 0
       THEN (train_mean - test_mean) / sqrt((train_sd * train_sd + test_sd * test_sd) / 2) END
    AS std_mean_diff,
  train_missing_share, test_missing_share
FROM s
"""


FEATURE_DRIFT_REPORT_SQL = _drift_sql()
