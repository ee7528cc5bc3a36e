"""Typed readers for the member table and the three activity logs.

Each reader selects the documented columns by name and casts them to the
library's types, so that Parquet, CSV-derived tables and tables written by
other tools all enter the plans alike.  Column pruning and filters still reach
the Parquet scan, because the casts are no-ops for files already typed so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBERS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("signup_date", T.TimestampType()),
    T.StructField("churn", T.IntegerType()),
    T.StructField("outreach", T.IntegerType()),
    T.StructField("split", T.StringType()),
])

APP_USAGE = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

WEB_VISITS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CLAIMS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("icd_code", T.StringType()),
    T.StructField("diagnosis_date", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

LANDING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

CONTACT_COSTS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("cost_cents", T.IntegerType()),
])

SCHEMAS = {
    "members": MEMBERS,
    "app_usage": APP_USAGE,
    "web_visits": WEB_VISITS,
    "claims": CLAIMS,
    "landing_lines": LANDING_LINES,
    "contact_costs": CONTACT_COSTS,
}

# Name of the event-time column of each activity log.
EVENT_TIME = {"app_usage": "timestamp", "web_visits": "timestamp", "claims": "diagnosis_date"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_usage")


def web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_visits")


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claims")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def contact_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_costs")


def split_members(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Members of one population (`train` or `test`), without the split column."""
    return members(spark, data_dir).where(F.col("split") == split).drop("split")
