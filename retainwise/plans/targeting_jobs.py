"""Targeting and metric jobs on stand-in scores.

Stand-in stay probabilities are a fixed function of the member key (see
`retainwise.functions.scores`).  With them, the ranking, lift, cut-off and
metric operators run on the real member tables and can be checked exactly;
the same operators serve the learned scores in `training_jobs`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.functions import scores
from retainwise.operators import metrics, ranking
from retainwise.session import prepare, shared_dir
from retainwise.sources import tables
from retainwise.sources.export import write_ranked_csv

PERSUADABLE_COLUMNS = ["rank", "member_id", "outreach", "prob_churn_if_ignored",
                       "prob_churn_if_treated", "uplift_score", "actual_churn"]

# Number of members shown at each end of the ranking.
TOP_K = 15


def _scored(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    return scores.stand_in_scored(tables.split_members(spark, data_dir, split))


def scored_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test member with stand-in stay probabilities, uplift and churn probabilities."""
    prepare(spark)
    return _scored(spark, data_dir)


def uplift_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact global rank of all test members by uplift, ties broken by key."""
    prepare(spark)
    ranked = ranking.global_rank(_scored(spark, data_dir).select("member_id", "uplift_score"),
                                 ranking.uplift_order())
    return ranked.select("member_id", "uplift_score", "rank")


def persuadables_of(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    return ranking.top_k(scored, ranking.uplift_order(), k).select(*PERSUADABLE_COLUMNS)


def sleeping_dogs_of(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    reverse = [F.asc_nulls_first("uplift_score"), F.desc("member_id")]
    return ranking.bottom_k(scored, ranking.uplift_order(), reverse, k).select(*PERSUADABLE_COLUMNS)


def persuadables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 test members with the highest uplift."""
    prepare(spark)
    return persuadables_of(_scored(spark, data_dir))


def sleeping_dogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 test members with the lowest uplift, with their global rank."""
    prepare(spark)
    return sleeping_dogs_of(_scored(spark, data_dir))


def _labelled(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("actual_churn").isNotNull())
            .withColumnRenamed("actual_churn", "churn"))


def arm_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of contacted and uncontacted labelled test members, and the difference."""
    prepare(spark)
    return ranking.arm_lift(tables.split_members(spark, data_dir, "test")
                            .where(F.col("churn").isNotNull()))


def lift_table_of(scored: DataFrame) -> DataFrame:
    ranked = ranking.global_rank(_labelled(scored).select("member_id", "uplift_score", "outreach",
                                                          "churn"),
                                 ranking.uplift_order())
    return ranking.lift_table(ranked)


def lift_by_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed lift among the top fractions of labelled test members."""
    prepare(spark)
    return lift_table_of(_scored(spark, data_dir))


def curve_of(scored: DataFrame) -> DataFrame:
    ranked = ranking.global_rank(_labelled(scored).select("member_id", "uplift_score", "outreach",
                                                          "churn"),
                                 ranking.uplift_order())
    return ranking.net_saved_curve(ranked)


def net_saved_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members saved by contacting each top 5%..100% of labelled train members."""
    prepare(spark)
    return curve_of(_scored(spark, data_dir, "train"))


def optimal_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outreach fraction that saves the most train members."""
    prepare(spark)
    return ranking.optimal_cutoff(curve_of(_scored(spark, data_dir, "train")))


def outreach_list_of(scored: DataFrame, fraction) -> DataFrame:
    """Rank all members by uplift and keep the first floor(N * fraction)."""
    ranked = ranking.global_rank(scored.select("member_id", "uplift_score"),
                                 ranking.uplift_order())
    listed = ranking.cut_at_fraction(ranked, fraction)
    return listed.select("member_id", F.col("uplift_score").alias("prioritization_score"), "rank")


def outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked test members cut at the fraction chosen on train members."""
    prepare(spark)
    cutoff = ranking.optimal_cutoff(curve_of(_scored(spark, data_dir, "train")))
    return outreach_list_of(_scored(spark, data_dir), cutoff.select("fraction").scalar())


# Bump when the layout of export folders changes.
EXPORT_LAYOUT = "v3"


def export_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable output folder per input folder, so a new export replaces the last."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/retainwise/exports/{EXPORT_LAYOUT}/{name}-{digest}"


def outreach_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outreach list as headed CSV in rank order and read it back."""
    prepare(spark)
    listed = outreach_list(spark, data_dir)
    return write_ranked_csv(listed, export_location(spark, data_dir, "outreach_list"))


# --- metrics on stand-in scores ----------------------------------------------

def _prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = tables.split_members(spark, data_dir, "test").select(
        "member_id", "outreach", "churn",
        scores.stand_in_stay_control().alias("p_stay_control"),
        scores.stand_in_stay_treated().alias("p_stay_treated"))
    return metrics.factual_prediction(scored)


def factual_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of each labelled test member under its actual arm."""
    prepare(spark)
    return _prediction(spark, data_dir)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of factual churn probability on labelled test members."""
    prepare(spark)
    return metrics.roc_auc(_prediction(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled test members by observed and predicted churn."""
    prepare(spark)
    return metrics.confusion_counts(_prediction(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    prepare(spark)
    return metrics.classification_report(_prediction(spark, data_dir))


def comparison_of(pred: DataFrame) -> DataFrame:
    """Model metrics beside those of the key-derived baseline score."""
    base = pred.select("member_id", "churn",
                       scores.baseline_churn_score().alias("prob_churn"))
    base = base.withColumn("predicted", metrics.predicted_class(F.col("prob_churn")))
    return metrics.baseline_comparison(
        metrics.metric_table(pred, "prob_churn", "predicted"),
        metrics.metric_table(base, "prob_churn", "predicted"))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model metrics beside those of a random-like baseline, with differences."""
    prepare(spark)
    return comparison_of(_prediction(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

_STAND_IN = """
SELECT member_id, outreach, churn AS actual_churn,
       CAST(40 + (member_id * 37) % 47 AS DOUBLE) / 128 AS p_stay_control,
       CAST(40 + (member_id * 53) % 59 AS DOUBLE) / 128 AS p_stay_treated
FROM members WHERE split = '{split}'
"""


def _scored_sql(split: str) -> str:
    return f"""
SELECT member_id, outreach, actual_churn, p_stay_control, p_stay_treated,
       p_stay_treated - p_stay_control AS uplift_score,
       1 - p_stay_control AS prob_churn_if_ignored, 1 - p_stay_treated AS prob_churn_if_treated
FROM ({_STAND_IN.format(split=split)})
"""


SCORED_MEMBERS_SQL = _scored_sql("test")

UPLIFT_RANK_SQL = f"""
SELECT member_id, uplift_score,
       row_number() OVER (ORDER BY uplift_score DESC, member_id) AS rank
FROM ({SCORED_MEMBERS_SQL})
"""

_RANKED_ALL = f"""
SELECT *, row_number() OVER (ORDER BY uplift_score DESC, member_id) AS rank,
       count(*) OVER () AS total FROM ({SCORED_MEMBERS_SQL})
"""

PERSUADABLES_SQL = f"""
SELECT rank, member_id, outreach, prob_churn_if_ignored, prob_churn_if_treated, uplift_score,
       actual_churn FROM ({_RANKED_ALL}) WHERE rank <= 15
"""

SLEEPING_DOGS_SQL = f"""
SELECT rank, member_id, outreach, prob_churn_if_ignored, prob_churn_if_treated, uplift_score,
       actual_churn FROM ({_RANKED_ALL}) WHERE rank > total - 15
"""

ARM_LIFT_SQL = """
WITH s AS (SELECT
  count(*) FILTER (WHERE outreach = 1) AS treated_n,
  count(*) FILTER (WHERE outreach = 0) AS control_n,
  count(*) FILTER (WHERE outreach = 1 AND churn = 1) AS tc,
  count(*) FILTER (WHERE outreach = 0 AND churn = 1) AS cc
  FROM members WHERE split = 'test' AND churn IS NOT NULL)
SELECT treated_n, control_n,
  CASE WHEN treated_n > 0 THEN tc / CAST(treated_n AS DOUBLE) END AS treated_churn_rate,
  CASE WHEN control_n > 0 THEN cc / CAST(control_n AS DOUBLE) END AS control_churn_rate,
  CASE WHEN treated_n > 0 AND control_n > 0
       THEN cc / CAST(control_n AS DOUBLE) - tc / CAST(treated_n AS DOUBLE) END AS lift
FROM s
"""


def _prefix_sql(split: str, fractions: list[float]) -> str:
    values = ", ".join(f"({fr!r}::DOUBLE)" for fr in fractions)
    return f"""
WITH r AS (SELECT member_id, outreach, actual_churn AS churn,
                  row_number() OVER (ORDER BY uplift_score DESC, member_id) AS rank,
                  count(*) OVER () AS total
           FROM ({_scored_sql(split)}) WHERE actual_churn IS NOT NULL),
tot AS (SELECT count(*) AS total FROM r),
f AS (SELECT k AS fraction, CAST(floor(tot.total * k) AS BIGINT) AS n
      FROM (VALUES {values}) v(k), tot),
p AS (SELECT f.fraction, f.n,
        count(r.member_id) FILTER (WHERE r.outreach = 1) AS treated_n,
        count(r.member_id) FILTER (WHERE r.outreach = 0) AS control_n,
        count(r.member_id) FILTER (WHERE r.outreach = 1 AND r.churn = 1) AS tc,
        count(r.member_id) FILTER (WHERE r.outreach = 0 AND r.churn = 1) AS cc
      FROM f LEFT JOIN r ON r.rank <= f.n GROUP BY f.fraction, f.n)
"""


LIFT_BY_FRACTION_SQL = f"""
{_prefix_sql('test', [0.1, 0.2, 0.3, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.9, 1.0])}
SELECT fraction, n, treated_n, control_n,
  CASE WHEN treated_n > 0 AND control_n > 0 THEN cc / CAST(control_n AS DOUBLE) END AS control_churn_rate,
  CASE WHEN treated_n > 0 AND control_n > 0 THEN tc / CAST(treated_n AS DOUBLE) END AS treated_churn_rate,
  CASE WHEN treated_n > 0 AND control_n > 0
       THEN cc / CAST(control_n AS DOUBLE) - tc / CAST(treated_n AS DOUBLE) END AS lift
FROM p
"""

_CURVE_BODY = f"""
{_prefix_sql('train', [k / 100 for k in range(5, 101, 5)])},
c AS (SELECT fraction, n, treated_n, control_n,
        (cc / CAST(control_n AS DOUBLE) - tc / CAST(treated_n AS DOUBLE)) * n AS members_saved
      FROM p WHERE treated_n > 20 AND control_n > 20)
"""

NET_SAVED_CURVE_SQL = f"{_CURVE_BODY} SELECT * FROM c"

OPTIMAL_CUTOFF_SQL = f"""
{_CURVE_BODY},
best AS (SELECT fraction, members_saved FROM c ORDER BY members_saved DESC, fraction LIMIT 1)
SELECT coalesce((SELECT fraction FROM best), 0.4::DOUBLE) AS fraction,
       coalesce((SELECT members_saved FROM best), 0.0::DOUBLE) AS members_saved
"""

OUTREACH_LIST_SQL = f"""
{_CURVE_BODY},
best AS (SELECT fraction FROM c ORDER BY members_saved DESC, fraction LIMIT 1),
cut AS (SELECT coalesce((SELECT fraction FROM best), 0.4::DOUBLE) AS fraction),
listed AS (SELECT member_id, uplift_score,
             row_number() OVER (ORDER BY uplift_score DESC, member_id) AS rank,
             count(*) OVER () AS total FROM ({SCORED_MEMBERS_SQL}))
SELECT member_id, uplift_score AS prioritization_score, rank
FROM listed, cut WHERE rank <= floor(total * cut.fraction)
"""

FACTUAL_PREDICTION_SQL = f"""
SELECT member_id, outreach, actual_churn AS churn,
       CASE WHEN outreach = 1 THEN 1 - p_stay_treated ELSE 1 - p_stay_control END AS prob_churn,
       CASE WHEN (CASE WHEN outreach = 1 THEN 1 - p_stay_treated ELSE 1 - p_stay_control END) > 0.5
            THEN 1 ELSE 0 END AS predicted
FROM ({_STAND_IN.format(split='test')}) WHERE actual_churn IS NOT NULL
"""

# AUC by direct pair counting over distinct scores.
ROC_AUC_SQL = f"""
WITH p AS ({FACTUAL_PREDICTION_SQL}),
s AS (SELECT prob_churn AS s, count(*) FILTER (WHERE churn = 1) AS pos,
             count(*) FILTER (WHERE churn = 0) AS neg FROM p GROUP BY prob_churn),
pairs AS (SELECT sum(a.pos * b.neg * CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS w
          FROM s a, s b),
t AS (SELECT count(*) FILTER (WHERE churn = 1) AS positives,
             count(*) FILTER (WHERE churn = 0) AS negatives FROM p)
SELECT positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN CAST((SELECT w FROM pairs) AS DOUBLE) / (positives * negatives) END AS auc
FROM t
"""

CONFUSION_COUNTS_SQL = f"""
WITH p AS ({FACTUAL_PREDICTION_SQL}),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted))
SELECT cells.actual, cells.predicted, count(p.member_id) AS members
FROM cells LEFT JOIN p ON p.churn = cells.actual AND p.predicted = cells.predicted
GROUP BY cells.actual, cells.predicted
"""


def _report_sql(pred_sql: str) -> str:
    return f"WITH {_report_ctes(pred_sql)}"


def _report_ctes(pred_sql: str) -> str:
    return f"""
p AS ({pred_sql}),
c AS (SELECT count(*) FILTER (WHERE churn = 1 AND predicted = 1) AS tp,
             count(*) FILTER (WHERE churn = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE churn = 1 AND predicted = 0) AS fn,
             count(*) FILTER (WHERE churn = 0 AND predicted = 0) AS tn FROM p),
m AS (SELECT *,
  CASE WHEN tp + fp > 0 THEN tp / CAST(tp + fp AS DOUBLE) ELSE 0 END AS cp,
  CASE WHEN tp + fn > 0 THEN tp / CAST(tp + fn AS DOUBLE) ELSE 0 END AS cr,
  CASE WHEN tn + fn > 0 THEN tn / CAST(tn + fn AS DOUBLE) ELSE 0 END AS np,
  CASE WHEN tn + fp > 0 THEN tn / CAST(tn + fp AS DOUBLE) ELSE 0 END AS nr,
  tp + fp + fn + tn AS total FROM c),
f AS (SELECT *, CASE WHEN cp + cr > 0 THEN 2 * cp * cr / (cp + cr) ELSE 0 END AS cf,
                CASE WHEN np + nr > 0 THEN 2 * np * nr / (np + nr) ELSE 0 END AS nf FROM m)
"""


CLASSIFICATION_REPORT_SQL = f"""
{_report_sql(FACTUAL_PREDICTION_SQL)}
SELECT 'no_churn' AS label, np AS precision, nr AS recall, nf AS f1, tn + fp AS support FROM f
UNION ALL SELECT 'churn', cp, cr, cf, tp + fn FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total > 0 THEN (tp + tn) / CAST(total AS DOUBLE) ELSE 0 END, total FROM f
UNION ALL SELECT 'macro avg', (cp + np) / 2, (cr + nr) / 2, (cf + nf) / 2, total FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN total > 0 THEN (cp * (tp + fn) + np * (tn + fp)) / total ELSE 0 END,
  CASE WHEN total > 0 THEN (cr * (tp + fn) + nr * (tn + fp)) / total ELSE 0 END,
  CASE WHEN total > 0 THEN (cf * (tp + fn) + nf * (tn + fp)) / total ELSE 0 END, total FROM f
"""


def _metric_rows_sql(pred_sql: str) -> str:
    return f"""
(WITH {_report_ctes(pred_sql)},
p2 AS ({pred_sql}),
s AS (SELECT prob_churn AS s, count(*) FILTER (WHERE churn = 1) AS pos,
             count(*) FILTER (WHERE churn = 0) AS neg FROM p2 GROUP BY prob_churn),
pairs AS (SELECT sum(a.pos * b.neg * CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS w
          FROM s a, s b),
auc AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN CAST((SELECT w FROM pairs) AS DOUBLE) / (sum(pos) * sum(neg)) END AS v FROM s)
SELECT 'roc_auc' AS metric, (SELECT v FROM auc) AS value
UNION ALL SELECT 'accuracy', CASE WHEN total > 0 THEN (tp + tn) / CAST(total AS DOUBLE) ELSE 0 END FROM f
UNION ALL SELECT 'churn_precision', cp FROM f UNION ALL SELECT 'churn_recall', cr FROM f
UNION ALL SELECT 'churn_f1', cf FROM f UNION ALL SELECT 'no_churn_precision', np FROM f
UNION ALL SELECT 'no_churn_recall', nr FROM f UNION ALL SELECT 'no_churn_f1', nf FROM f
UNION ALL SELECT 'macro_precision', (cp + np) / 2 FROM f UNION ALL SELECT 'macro_recall', (cr + nr) / 2 FROM f
UNION ALL SELECT 'macro_f1', (cf + nf) / 2 FROM f
UNION ALL SELECT 'weighted_precision', CASE WHEN total > 0 THEN (cp * (tp + fn) + np * (tn + fp)) / total ELSE 0 END FROM f
UNION ALL SELECT 'weighted_recall', CASE WHEN total > 0 THEN (cr * (tp + fn) + nr * (tn + fp)) / total ELSE 0 END FROM f
UNION ALL SELECT 'weighted_f1', CASE WHEN total > 0 THEN (cf * (tp + fn) + nf * (tn + fp)) / total ELSE 0 END FROM f)
"""


_BASELINE_PREDICTION_SQL = """
SELECT member_id, churn, CAST((member_id * 29) % 61 AS DOUBLE) / 61 AS prob_churn,
       CASE WHEN CAST((member_id * 29) % 61 AS DOUBLE) / 61 > 0.5 THEN 1 ELSE 0 END AS predicted
FROM members WHERE split = 'test' AND churn IS NOT NULL
"""

BASELINE_COMPARISON_SQL = f"""
SELECT m.metric, m.value AS model, b.value AS baseline, m.value - b.value AS difference
FROM {_metric_rows_sql(FACTUAL_PREDICTION_SQL)} m
LEFT JOIN {_metric_rows_sql(_BASELINE_PREDICTION_SQL)} b ON m.metric = b.metric
"""
