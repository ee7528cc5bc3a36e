"""Jobs on member activity over time, with SQL statements of the same results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retainwise.operators import history
from retainwise.plans import feature_jobs
from retainwise.session import prepare
from retainwise.sources import tables

SNAPSHOT_DATES = [*(dt.date(2025, month, 1) for month in range(2, 8)), dt.date(2025, 7, 15)]


def member_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's app events, page views and diagnoses in one numbered order."""
    prepare(spark)
    return history.timeline(tables.members(spark, data_dir), tables.app_usage(spark, data_dir),
                            tables.web_visits(spark, data_dir), tables.claims(spark, data_dir))


def pre_churn_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly activity before the cut-off of members who left and of those who stayed."""
    prepare(spark)
    return history.activity_before_cutoff(tables.members(spark, data_dir), {
        "app_events": (tables.app_usage(spark, data_dir), "timestamp"),
        "page_views": (tables.web_visits(spark, data_dir), "timestamp"),
        "claim_lines": (tables.claims(spark, data_dir), "diagnosis_date")})


def segment_outreach_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn of contacted and uncontacted train members by quarter of each feature."""
    prepare(spark)
    return history.outreach_effect_by_quarter(feature_jobs.member_features_train(spark, data_dir))


def monthly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member features as they stood on the first of each month and at the cut-off."""
    prepare(spark)
    return history.feature_snapshots(
        tables.members(spark, data_dir), tables.app_usage(spark, data_dir), tables.claims(spark, data_dir),
        tables.web_visits(spark, data_dir), feature_jobs.train_risk_titles(spark, data_dir), SNAPSHOT_DATES)


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

# Events that tie in every shown column may be numbered either way, so the statement needs no further order.
MEMBER_TIMELINE_SQL = """
WITH events AS (
  SELECT member_id, "timestamp" AS event_time, 'app_usage' AS source, event_type AS detail,
         min(received_at) AS first_received_at, count(*) AS deliveries
  FROM app_usage GROUP BY member_id, "timestamp", event_type
  UNION ALL
  SELECT member_id, "timestamp", 'web_visits', title, min(received_at), count(*)
  FROM web_visits GROUP BY member_id, "timestamp", title, url, description
  UNION ALL
  SELECT member_id, diagnosis_date, 'claims', icd_code, min(received_at), count(*)
  FROM claims GROUP BY member_id, diagnosis_date, icd_code)
SELECT member_id, row_number() OVER (PARTITION BY member_id ORDER BY event_time, source, detail NULLS FIRST,
                                     first_received_at, deliveries) AS event_no,
       event_time, source, detail, first_received_at, deliveries
FROM events WHERE member_id IN (SELECT member_id FROM members)
"""

PRE_CHURN_ACTIVITY_SQL = """
WITH people AS (SELECT member_id, churn FROM members WHERE churn IN (0, 1)),
acts AS (SELECT member_id, "timestamp" AS t, 'app' AS log FROM app_usage
         UNION ALL SELECT member_id, "timestamp", 'web' FROM web_visits
         UNION ALL SELECT member_id, diagnosis_date, 'claims' FROM claims),
placed AS (SELECT churn, member_id, log, CAST(ceil((1752537600000000 - epoch_us(t)) / 604800000000.0) AS INT) AS w
           FROM acts JOIN people USING (member_id))
SELECT CAST(weeks.w AS INT) AS weeks_before, c.churn AS churn, c.members AS members,
       count(*) FILTER (WHERE log = 'app') AS app_events, count(*) FILTER (WHERE log = 'web') AS page_views,
       count(*) FILTER (WHERE log = 'claims') AS claim_lines, count(DISTINCT member_id) AS active_members,
       count(DISTINCT member_id) / nullif(c.members, 0) AS active_share
FROM range(1, 26) weeks(w)
CROSS JOIN (SELECT v AS churn, count(people.churn) AS members
            FROM (VALUES (0), (1)) labels(v) LEFT JOIN people ON people.churn = v GROUP BY v) c
LEFT JOIN placed ON placed.w = weeks.w AND placed.churn = c.churn GROUP BY weeks.w, c.churn, c.members
"""

SEGMENT_OUTREACH_EFFECT_SQL = f"""
WITH f AS (SELECT * FROM ({feature_jobs.MEMBER_FEATURES_TRAIN_SQL}) WHERE churn IS NOT NULL),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value, outreach, churn FROM f"
                             for c in history.FEATURE_COLUMNS)}),
placed AS (SELECT *, CASE WHEN value IS NOT NULL THEN 1 + CAST(
             4 * (rank() OVER (PARTITION BY feature, value IS NULL ORDER BY value) - 1)
             // count(*) OVER (PARTITION BY feature, value IS NULL) AS INT) END AS quarter FROM long),
rates AS (SELECT feature, quarter, min(value) AS min_value, max(value) AS max_value,
                 count(*) FILTER (WHERE outreach = 1) AS treated_n, count(*) FILTER (WHERE outreach = 0) AS control_n,
                 avg(churn) FILTER (WHERE outreach = 0) AS c, avg(churn) FILTER (WHERE outreach = 1) AS t
          FROM placed GROUP BY feature, quarter)
SELECT feature, quarter, min_value, max_value, treated_n, control_n, c AS control_churn_rate, t AS treated_churn_rate,
       c - t AS lift, sqrt(c * (1 - c) / control_n + t * (1 - t) / treated_n) AS std_error FROM rates
"""

_MIDNIGHTS = ", ".join(f"(TIMESTAMPTZ '{d} 00:00:00+00')" for d in SNAPSHOT_DATES)

MONTHLY_FEATURE_SNAPSHOTS_SQL = f"""
WITH risk AS ({feature_jobs.RISK_TITLES_SQL}), dates(d) AS (VALUES {_MIDNIGHTS}),
app AS (SELECT d, member_id, count(event_type) AS n, max("timestamp") AS last
        FROM dates JOIN app_usage ON epoch_us(received_at) < epoch_us(d) GROUP BY d, member_id),
clm AS (SELECT d, member_id, count(icd_code) AS n, count(DISTINCT icd_code) AS codes
        FROM dates JOIN claims ON epoch_us(received_at) < epoch_us(d) GROUP BY d, member_id),
web AS (SELECT d, member_id, count(title) AS n, count(*) FILTER (WHERE title IN (SELECT title FROM risk)) AS risky
        FROM dates JOIN web_visits ON epoch_us(received_at) < epoch_us(d) GROUP BY d, member_id),
base AS (SELECT d, member_id, CAST(floor((epoch_us(d) - epoch_us(signup_date)) / 86400000000.0) AS BIGINT) + 1 AS days
         FROM dates CROSS JOIN members WHERE signup_date IS NULL OR epoch_us(signup_date) <= epoch_us(d))
SELECT CAST(d AS DATE) AS as_of, member_id, coalesce(app.n, 0) AS total_sessions,
       coalesce(CAST(floor((epoch_us(d) - epoch_us(app.last)) / 86400000000.0) AS BIGINT), 999) AS days_since_last_session,
       coalesce(clm.n, 0) AS total_claims, coalesce(clm.codes, 0) AS unique_diagnoses,
       coalesce(clm.n, 0) / CAST(days AS DOUBLE) AS claims_per_day,
       coalesce(app.n, 0) / CAST(days AS DOUBLE) AS sessions_per_day,
       coalesce(web.risky, 0) / CAST(coalesce(web.n, 0) + 1 AS DOUBLE) AS risk_ratio
FROM base LEFT JOIN app USING (d, member_id) LEFT JOIN clm USING (d, member_id) LEFT JOIN web USING (d, member_id)
"""
