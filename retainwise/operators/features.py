"""Per-member features from the member table and the three activity logs.

Every log is reduced by member in one aggregation (partial aggregation runs
before the shuffle, so a member with a huge share of rows costs one partial
row per map task), and the reduced tables are joined to the members on
`member_id`.  All aggregates are hash-partitioned on the same key, so the
joins reuse that partitioning instead of shuffling again.

Semantics kept on purpose:
* no row is filtered by time or event type, and repeated rows count each time;
* counts skip null values, yet a row with a null value still sets recency;
* titles and diagnosis codes are compared exactly (case, spaces and Unicode
  form all distinguish values);
* a member with no row in a log gets 0 counts and a recency of 999 days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainwise.functions.time import DEFAULT_AS_OF, NO_ACTIVITY_DAYS, elapsed_days

# The model features, in the order the models see them.
FEATURE_COLUMNS = [
    "total_sessions",
    "days_since_last_session",
    "total_claims",
    "unique_diagnoses",
    "claims_per_day",
    "sessions_per_day",
    "risk_ratio",
]

COUNT_COLUMNS = [
    "total_sessions",
    "total_claims",
    "unique_diagnoses",
    "total_web_visits",
    "total_risk_visits",
    "total_health_visits",
]

RECENCY_COLUMNS = ["days_since_last_session", "days_since_last_claim", "days_since_last_web"]

FULL_COLUMNS = [
    "member_id", "outreach", "churn", "tenure_days",
    "total_sessions", "days_since_last_session",
    "total_claims", "unique_diagnoses", "days_since_last_claim",
    "total_web_visits", "total_risk_visits", "total_health_visits", "days_since_last_web",
    "claims_per_day", "sessions_per_day", "risk_ratio",
]


def member_base(members: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Key, treatment, label (when present) and whole days since signup."""
    cols = [F.col("member_id"), F.col("outreach")]
    if "churn" in members.columns:
        cols.append(F.col("churn"))
    cols.append(elapsed_days("signup_date", as_of).alias("tenure_days"))
    return members.select(*cols)


def app_profile(app_usage: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per member: events with a type, and days since the latest event of any kind."""
    return (app_usage.where(F.col("member_id").isNotNull())
            .groupBy("member_id")
            .agg(F.count("event_type").alias("total_sessions"),
                 F.max("timestamp").alias("_last"))
            .select("member_id", "total_sessions",
                    elapsed_days("_last", as_of).alias("days_since_last_session")))


def claims_profile(claims: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per member: coded claim lines, exact distinct codes, days since the latest diagnosis."""
    return (claims.where(F.col("member_id").isNotNull())
            .groupBy("member_id")
            .agg(F.count("icd_code").alias("total_claims"),
                 F.count_distinct("icd_code").alias("unique_diagnoses"),
                 F.max("diagnosis_date").alias("_last"))
            .select("member_id", "total_claims", "unique_diagnoses",
                    elapsed_days("_last", as_of).alias("days_since_last_claim")))


def title_crosstab(web_visits: DataFrame) -> DataFrame:
    """Long-form member by title view counts; null keys and titles left out."""
    return (web_visits.where(F.col("member_id").isNotNull() & F.col("title").isNotNull())
            .groupBy("member_id", "title")
            .agg(F.count(F.lit(1)).alias("visits")))


def label_population(members: DataFrame) -> DataFrame:
    """Members of a population with their label; an unrecorded label reads as 0."""
    return members.select("member_id", F.coalesce(F.col("churn"), F.lit(0)).cast("bigint").alias("y"))


def title_correlation_sums(population: DataFrame, crosstab: DataFrame) -> DataFrame:
    """Per title: the exact Pearson terms of view count against churn.

    Members without a view of a title count as zeros, so only the sums over
    viewing members are needed; `n` and `Sy` come from the whole population.
    The numerator and both variance factors are exact integers.
    """
    totals = population.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy")).first()
    n = F.lit(int(totals["n"] or 0)).cast("decimal(38,0)")
    sy = F.lit(int(totals["sy"] or 0)).cast("decimal(38,0)")
    visits = F.col("visits").cast("decimal(19,0)")   # a square may not fit 64 bits
    per_title = (crosstab.join(population, "member_id")
                 .groupBy("title")
                 .agg(F.sum("visits").cast("decimal(38,0)").alias("sx"),
                      F.sum(visits * visits).cast("decimal(38,0)").alias("sxx"),
                      F.sum(visits * F.col("y")).cast("decimal(38,0)").alias("sxy")))
    return per_title.select(
        "title",
        (n * F.col("sxy") - F.col("sx") * sy).alias("numerator"),
        (n * F.col("sxx") - F.col("sx") * F.col("sx")).alias("var_x"),
        (n * sy - sy * sy).alias("var_y"),
    )


def correlation_value(numerator: Column, var_x: Column, var_y: Column) -> Column:
    """Pearson correlation from exact terms; null when either variance is zero."""
    defined = (var_x != 0) & (var_y != 0)
    return F.when(defined, numerator.cast("double")
                  / F.sqrt(var_x.cast("double") * var_y.cast("double")))


def title_correlation(population: DataFrame, crosstab: DataFrame) -> DataFrame:
    sums = title_correlation_sums(population, crosstab)
    return sums.select("title", correlation_value(F.col("numerator"), F.col("var_x"),
                                                  F.col("var_y")).alias("corr"))


def risk_titles_from_sums(sums: DataFrame) -> DataFrame:
    """Titles whose correlation with churn is defined and strictly positive."""
    return (sums.where((F.col("numerator") > 0) & (F.col("var_x") != 0) & (F.col("var_y") != 0))
            .select("title"))


def learn_risk_titles(members: DataFrame, web_visits: DataFrame) -> DataFrame:
    """Risk titles learned on the given (training) members."""
    return risk_titles_from_sums(
        title_correlation_sums(label_population(members), title_crosstab(web_visits)))


# Size of the largest learned title list that is sent to every executor; a larger
# one is joined by shuffling on the title.
MAX_BROADCAST_BYTES = 64_000_000


def materialised_titles(risk_titles: DataFrame) -> tuple[DataFrame, int]:
    """Write the learned titles once (they are reused by every join) and add up their bytes."""
    stored = risk_titles.select("title").distinct().checkpoint(eager=True)
    size = stored.agg(F.sum(F.octet_length("title") + 32)).first()[0]
    return stored, int(size or 0)


def flag_visits(web_visits: DataFrame, risk_titles: DataFrame) -> DataFrame:
    """Add `is_risk` (exact title membership) and its complement `is_health`.

    A null title, or any title not in the list, is a health view.  The title
    list is materialised and measured; up to MAX_BROADCAST_BYTES it is
    broadcast, so the page views are never shuffled by title (a single title
    may carry a third of all views).
    """
    titles, size = materialised_titles(risk_titles)
    flags = titles.select(F.col("title").alias("_risk_title")).withColumn("_flag", F.lit(1))
    if size <= MAX_BROADCAST_BYTES:
        flags = F.broadcast(flags)
    flagged = web_visits.join(flags, web_visits["title"] == flags["_risk_title"], "left")
    is_risk = F.coalesce(F.col("_flag"), F.lit(0))
    return (flagged.withColumn("is_risk", is_risk)
            .withColumn("is_health", F.lit(1) - is_risk)
            .drop("_risk_title", "_flag"))


def web_profile(web_visits: DataFrame, risk_titles: DataFrame,
                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per member: titled views, risk views, health views, days since the latest view."""
    flagged = flag_visits(web_visits.where(F.col("member_id").isNotNull())
                          .select("member_id", "title", "timestamp"), risk_titles)
    return (flagged.groupBy("member_id")
            .agg(F.count("title").alias("total_web_visits"),
                 F.sum("is_risk").cast("bigint").alias("total_risk_visits"),
                 F.sum("is_health").cast("bigint").alias("total_health_visits"),
                 F.max("timestamp").alias("_last"))
            .select("member_id", "total_web_visits", "total_risk_visits", "total_health_visits",
                    elapsed_days("_last", as_of).alias("days_since_last_web")))


def per_day(count: Column, tenure_days: Column) -> Column:
    """count / (tenure + 1); null when tenure is unknown or the divisor is 0."""
    return F.try_divide(count.cast("double"), (tenure_days + 1).cast("double"))


def assemble(base: DataFrame, app: DataFrame, claims: DataFrame, web: DataFrame) -> DataFrame:
    """Join the profiles to the member base, fill gaps and derive the three rates."""
    table = (base.join(app, "member_id", "left")
             .join(claims, "member_id", "left")
             .join(web, "member_id", "left"))
    table = table.fillna(0, subset=COUNT_COLUMNS).fillna(NO_ACTIVITY_DAYS, subset=RECENCY_COLUMNS)
    return (table
            .withColumn("claims_per_day", per_day(F.col("total_claims"), F.col("tenure_days")))
            .withColumn("sessions_per_day", per_day(F.col("total_sessions"), F.col("tenure_days")))
            .withColumn("risk_ratio", F.col("total_risk_visits").cast("double")
                        / (F.col("total_web_visits") + 1).cast("double")))


def full_feature_table(members: DataFrame, app_usage: DataFrame, claims: DataFrame,
                       web_visits: DataFrame, risk_titles: DataFrame,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unpruned features: tenure, every count and recency, and the rates."""
    table = assemble(member_base(members, as_of), app_profile(app_usage, as_of),
                     claims_profile(claims, as_of), web_profile(web_visits, risk_titles, as_of))
    cols = [c for c in FULL_COLUMNS if c in table.columns]
    return table.select(*cols)


def feature_table(members: DataFrame, app_usage: DataFrame, claims: DataFrame,
                  web_visits: DataFrame, risk_titles: DataFrame,
                  as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Key, treatment, label (when present) and the seven model features."""
    full = full_feature_table(members, app_usage, claims, web_visits, risk_titles, as_of)
    keep = ["member_id", "outreach"] + (["churn"] if "churn" in full.columns else [])
    return full.select(*keep, *FEATURE_COLUMNS)


def align_to(table: DataFrame, feature_columns: list[str]) -> DataFrame:
    """Order a scoring table like the training features.

    Key first, then the training features (a feature the table lacks is 0,
    columns the training set lacks are dropped), then `churn` and `outreach`
    when present.
    """
    cols = [F.col("member_id")]
    for name in feature_columns:
        cols.append(F.col(name) if name in table.columns else F.lit(0).alias(name))
    for name in ("churn", "outreach"):
        if name in table.columns:
            cols.append(F.col(name))
    return table.select(*cols)


def build_features(members: DataFrame, app_usage: DataFrame, web_visits: DataFrame,
                   claims: DataFrame, risk_titles: DataFrame | list[str] | None = None,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Feature table and the risk titles it used.

    With no titles given, they are learned from these members (which then
    need the `churn` label); a given list, even an empty one, is applied as is.
    """
    spark = members.sparkSession
    if risk_titles is None:
        titles = learn_risk_titles(members, web_visits)
    elif isinstance(risk_titles, DataFrame):
        titles = risk_titles.select("title")
    else:
        titles = spark.createDataFrame([(t,) for t in risk_titles], "title string")
    return feature_table(members, app_usage, claims, web_visits, titles, as_of), titles
