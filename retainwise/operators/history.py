"""Member activity over time: timelines, activity before the cut-off, features as of earlier dates.

One account may hold a large share of a log, so nothing here collects a member's rows
in one task: events are numbered through the global rank, and all other results come
from counts per member and period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainwise.functions.time import (DEFAULT_AS_OF, MICROS_PER_DAY, NO_ACTIVITY_DAYS, as_of_micros, days_between,
                                       floor_div, micros)
from retainwise.operators.features import FEATURE_COLUMNS, flag_visits, per_day
from retainwise.operators.ranking import churn_rate, global_rank, running_totals

WEEKS = 25


# --- timeline ---------------------------------------------------------------------

def deliveries(source: str, log: DataFrame, time_col: str, detail: str) -> DataFrame:
    """One row per event of a log; rows that differ only in `received_at` are one event."""
    told = {"member_id", time_col, detail, "received_at"}
    others = [F.sha2(c, 256).alias(c) for c in log.columns if c not in told]   # long texts travel as digests
    rows = log.select("member_id", F.col(time_col).alias("event_time"), F.col(detail).alias("detail"), "received_at", *others)
    keys = [c for c in rows.columns if c != "received_at"]
    return rows.groupBy(*keys).agg(F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("deliveries")) \
        .select("member_id", "event_time", F.lit(source).alias("source"), "detail", "first_received_at", "deliveries")


def timeline(members: DataFrame, app: DataFrame, web: DataFrame, claims: DataFrame) -> DataFrame:
    """Every member's events in order, numbered from 1."""
    events = (deliveries("app_usage", app, "timestamp", "event_type")
              .unionByName(deliveries("web_visits", web, "timestamp", "title"))
              .unionByName(deliveries("claims", claims, "diagnosis_date", "icd_code"))
              .join(members.select("member_id"), "member_id", "left_semi"))
    order = ["member_id", "event_time", "source", "detail", "first_received_at", "deliveries"]
    ranked = global_rank(events, [F.asc(c) for c in order], rank_col="place")
    starts = ranked.groupBy("member_id").agg(F.min("place").alias("start"))
    return ranked.join(starts, "member_id").select(
        "member_id", (F.col("place") - F.col("start") + 1).alias("event_no"), *order[1:])


# --- activity before the cut-off ----------------------------------------------------

def activity_before_cutoff(members: DataFrame, logs: dict[str, tuple[DataFrame, str]],
                           as_of: dt.datetime = DEFAULT_AS_OF, weeks: int = WEEKS) -> DataFrame:
    """Per week before `as_of` and churn value: rows of each log and active members.

    `logs` maps an output column to a log and its time column.  Week 1 is the last one.
    """
    week = 7 * MICROS_PER_DAY
    parts = []
    for name, (log, time_col) in logs.items():
        before = floor_div(F.lit(as_of_micros(as_of) + week - 1) - micros(time_col), week)
        counts = log.select("member_id", before.cast("int").alias("weeks_before")) \
            .where(F.col("weeks_before").between(1, weeks)).groupBy("member_id", "weeks_before")
        parts.append(counts.agg(*[(F.count(F.lit(1)) if other == name else F.lit(0).cast("bigint")).alias(other)
                                  for other in logs]))
    per_member = reduce(DataFrame.unionByName, parts).groupBy("member_id", "weeks_before") \
        .agg(*[F.sum(name).alias(name) for name in logs])
    labelled = members.where(F.col("churn").isin(0, 1)).select("member_id", "churn")
    found = per_member.join(labelled, "member_id").groupBy("weeks_before", "churn").agg(
        *[F.sum(name).alias(name) for name in logs], F.count(F.lit(1)).alias("active_members"))
    spark = members.sparkSession
    cells = spark.range(1, weeks + 1).select(F.col("id").cast("int").alias("weeks_before"),
                                             F.explode(F.array(F.lit(0), F.lit(1))).alias("churn"))
    sizes = labelled.groupBy("churn").agg(F.count(F.lit(1)).alias("members"))
    table = cells.join(sizes, "churn", "left").join(found, ["weeks_before", "churn"], "left").fillna(0)
    return table.select("weeks_before", "churn", "members", *logs, "active_members",
                        F.try_divide("active_members", "members").alias("active_share"))


# --- outreach effect by segment -----------------------------------------------------

def outreach_effect_by_quarter(features: DataFrame, columns: Sequence[str] = tuple(FEATURE_COLUMNS)) -> DataFrame:
    """Churn of contacted and uncontacted members by quarter of each feature.

    A member's quarter follows from how many members have a smaller value, so equal values
    share one; members without a value form a group of their own.
    """
    treated, churned = F.col("outreach") == 1, F.col("churn") == 1
    values = (features.where(F.col("churn").isNotNull())
              .select("outreach", "churn", *[F.col(c).cast("double").alias(c) for c in columns])
              .unpivot(["outreach", "churn"], list(columns), "feature", "value")
              .groupBy("feature", "value").agg(
                  F.count(F.lit(1)).alias("n"), F.count_if(treated).alias("treated_n"),
                  F.count_if(F.col("outreach") == 0).alias("control_n"), F.count_if(treated & churned).alias("tc"),
                  F.count_if((F.col("outreach") == 0) & churned).alias("cc")).checkpoint())
    placed = global_rank(values.where("value is not null"), [F.asc("feature"), F.asc("value")], rank_col="position")
    summed = running_totals(placed, "n", "position").withColumn("smaller", F.col("total") - F.col("n")).checkpoint()
    sizes = summed.groupBy("feature").agg(F.min("smaller").alias("start"), F.sum("n").alias("size"))
    quarter = F.call_function("div", 4 * (F.col("smaller") - F.col("start")), F.col("size")) + 1
    kept = ["feature", "value", "treated_n", "control_n", "tc", "cc"]
    rows = summed.join(F.broadcast(sizes), "feature").select(*kept, quarter.cast("int").alias("quarter")).unionByName(
        values.where("value is null").select(*kept, F.lit(None).cast("int").alias("quarter")))
    groups = rows.groupBy("feature", "quarter").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        *[F.sum(c).alias(c) for c in ("treated_n", "control_n", "tc", "cc")])
    groups = (groups.withColumn("control_churn_rate", churn_rate(F.col("cc"), F.col("control_n")))
              .withColumn("treated_churn_rate", churn_rate(F.col("tc"), F.col("treated_n"))))
    c, t = F.col("control_churn_rate"), F.col("treated_churn_rate")
    error = F.sqrt(F.try_divide(c * (1 - c), F.col("control_n")) + F.try_divide(t * (1 - t), F.col("treated_n")))
    return groups.select("feature", "quarter", "min_value", "max_value", "treated_n", "control_n",
                         "control_churn_rate", "treated_churn_rate", (c - t).alias("lift"), error.alias("std_error"))


# --- features as of earlier dates ---------------------------------------------------

def feature_snapshots(members: DataFrame, app: DataFrame, claims: DataFrame, web: DataFrame, risk_titles: DataFrame,
                      dates: Sequence[dt.date]) -> DataFrame:
    """The model features as they stood at midnight UTC of each date, from the rows that had arrived by then.

    Each log row counts towards the first date after its arrival; running totals over a
    member's dates then give every snapshot from one pass over the logs.
    """
    days = F.array(*[F.lit(d) for d in sorted(dates)])

    def arrived(log: DataFrame) -> DataFrame:
        later = F.filter(days, lambda d: d.cast("timestamp") > F.col("received_at"))
        return log.withColumn("as_of", F.get(later, 0)).where(F.col("as_of").isNotNull())

    keys = ["as_of", "member_id"]
    sessions = arrived(app).groupBy(*keys).agg(F.count("event_type").alias("sessions"), F.max("timestamp").alias("last_session"))
    lines = arrived(claims)
    coded = lines.groupBy(*keys).agg(F.count("icd_code").alias("claims"))
    new_codes = (lines.where(F.col("icd_code").isNotNull()).groupBy("member_id", "icd_code").agg(F.min("as_of").alias("as_of"))
                 .groupBy(*keys).agg(F.count(F.lit(1)).alias("codes")))
    views = flag_visits(arrived(web.select("member_id", "title", "received_at")), risk_titles) \
        .groupBy(*keys).agg(F.count("title").alias("views"), F.sum("is_risk").alias("risky"))
    table = (members.select("member_id", "signup_date", F.explode(days).alias("as_of"))
             .join(sessions, keys, "left").join(coded, keys, "left").join(new_codes, keys, "left").join(views, keys, "left"))
    upto = Window.partitionBy("member_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)

    def so_far(name: str):
        return F.coalesce(F.sum(name).over(upto), F.lit(0)).cast("bigint")

    midnight = F.col("as_of").cast("timestamp")
    table = table.select(
        "as_of", "member_id", "signup_date", so_far("sessions").alias("total_sessions"),
        F.coalesce(days_between(F.max("last_session").over(upto), midnight), F.lit(NO_ACTIVITY_DAYS)).cast("bigint")
        .alias("days_since_last_session"),
        so_far("claims").alias("total_claims"), so_far("codes").alias("unique_diagnoses"),
        so_far("views").alias("views"), so_far("risky").alias("risky"))
    tenure = days_between("signup_date", midnight)
    return (table.where(F.col("signup_date").isNull() | (F.col("signup_date") <= midnight))
            .withColumn("claims_per_day", per_day(F.col("total_claims"), tenure))
            .withColumn("sessions_per_day", per_day(F.col("total_sessions"), tenure))
            .withColumn("risk_ratio", F.col("risky").cast("double") / (F.col("views") + 1))
            .select("as_of", "member_id", *FEATURE_COLUMNS))
