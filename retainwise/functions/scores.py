"""Score columns: stand-in stay probabilities, uplift and churn probabilities.

The stand-in scores are a fixed function of the member key.  They let the
ranking, targeting and metric jobs run, and be checked exactly, without a
trained model; every value is an exact binary fraction, and many tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stand_in_stay_control(member_id: Column | str = "member_id") -> Column:
    """Stand-in stay probability without contact: (40 + (id*37) mod 47) / 128."""
    key = F.col(member_id) if isinstance(member_id, str) else member_id
    return (F.lit(40) + (key.cast("bigint") * 37) % 47).cast("double") / 128.0


def stand_in_stay_treated(member_id: Column | str = "member_id") -> Column:
    """Stand-in stay probability with contact: (40 + (id*53) mod 59) / 128."""
    key = F.col(member_id) if isinstance(member_id, str) else member_id
    return (F.lit(40) + (key.cast("bigint") * 53) % 59).cast("double") / 128.0


def baseline_churn_score(member_id: Column | str = "member_id") -> Column:
    """A random-like comparison score from the key: ((id*29) mod 61) / 61."""
    key = F.col(member_id) if isinstance(member_id, str) else member_id
    return ((key.cast("bigint") * 29) % 61).cast("double") / 61.0


def with_uplift(df: DataFrame, control: str = "p_stay_control",
                treated: str = "p_stay_treated") -> DataFrame:
    """Add uplift (treated minus control stay probability) and both churn probabilities."""
    return (df.withColumn("uplift_score", F.col(treated) - F.col(control))
            .withColumn("prob_churn_if_ignored", 1.0 - F.col(control))
            .withColumn("prob_churn_if_treated", 1.0 - F.col(treated)))


def stand_in_scored(members: DataFrame) -> DataFrame:
    """Members with stand-in stay probabilities, uplift and churn probabilities."""
    scored = members.select(
        "member_id", "outreach", F.col("churn").alias("actual_churn"),
        stand_in_stay_control().alias("p_stay_control"),
        stand_in_stay_treated().alias("p_stay_treated"))
    return with_uplift(scored)
