"""Reader for a dataset delivered as headed CSV files.

A dataset folder holds `churn_labels.csv`, `app_usage.csv`, `web_visits.csv`
and `claims.csv`; a test population uses the same names with a `test_`
prefix.  Files are read as text with their header (so columns map by name,
whatever their order), the missing-value tokens become null, and values are
cast with the same rules as the landing ingest: integer keys, 0/1 flags and
times in the accepted forms converted to UTC.  A value that does not parse
fails the read instead of turning silently into null.  Quoted values may hold line
breaks, so one file is read by one task; deliver large tables as folders of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.sources.landing import (
    NULL_TOKENS, TABLE_COLUMNS, TIME_COLUMN, parse_member_id, parse_time)

FLAGS = {"churn", "outreach"}


def _typed(raw: DataFrame, table: str) -> DataFrame:
    time_col, date_only = TIME_COLUMN[table]
    cols = []
    for name in TABLE_COLUMNS[table]:
        text = F.when(~F.col(name).isin(NULL_TOKENS), F.col(name))
        if name == "member_id":
            value = parse_member_id(text)
        elif name == time_col:
            value = parse_time(text, date_only)
        elif name in FLAGS:
            value = F.when(text.isin("0", "1"), text.cast("int"))
        else:
            value = text
        # the check is part of the value, so it runs whenever the value is used
        unreadable = F.raise_error(F.concat(F.lit(f"{table}.{name}: cannot read "), text))
        cols.append(F.when(text.isNull() | value.isNotNull(), value).otherwise(unreadable).alias(name))
    return raw.select(*cols)


def read_table_csv(spark: SparkSession, folder: str, table: str, test: bool = False) -> DataFrame:
    """One delivered table, typed."""
    name = f"test_{table}.csv" if test else f"{table}.csv"
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("inferSchema", False).option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).option("nullValue", "\u0000")
           .option("emptyValue", "").csv(f"{folder.rstrip('/')}/{name}"))
    if "churn" in TABLE_COLUMNS[table] and "churn" not in raw.columns:
        raw = raw.withColumn("churn", F.lit(None).cast("string"))   # a population still to be scored
    missing = [c for c in TABLE_COLUMNS[table] if c not in raw.columns]
    if missing:
        raise ValueError(f"{name} lacks columns {missing}")
    return _typed(raw, table)


def read_dataset(spark: SparkSession, folder: str, test: bool = False) -> dict[str, DataFrame]:
    """The four tables of a dataset folder, keyed by table name."""
    return {table: read_table_csv(spark, folder, table, test) for table in TABLE_COLUMNS}
