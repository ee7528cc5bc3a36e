"""Exact round trip: tables written as headed CSV files read back equal to the originals."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retainwise.operators import features as feat
from retainwise.sources import tables
from retainwise.sources.csv_files import read_dataset

from compare import normalise


@pytest.fixture(scope="module")
def csv_folder(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="csv-dataset-")
    members = tables.members(spark, small_dir).where(F.col("split") == "test").drop("split")
    sources = {
        "churn_labels": members.select("member_id", F.date_format("signup_date", "yyyy-MM-dd").alias("signup_date"),
                                       "outreach", "churn"),
        "app_usage": tables.app_usage(spark, small_dir).select(
            "timestamp", "member_id", "event_type"),
        "web_visits": tables.web_visits(spark, small_dir).select(
            "member_id", "url", "title", "description", "timestamp"),
        "claims": tables.claims(spark, small_dir).select(
            "member_id", "icd_code", F.date_format("diagnosis_date", "yyyy-MM-dd").alias("diagnosis_date")),
    }
    for name, df in sources.items():
        out = os.path.join(folder, f"test_{name}.csv")
        df.coalesce(1).write.option("header", True).option("quote", '"').option("escape", '"') \
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX").csv(out)
    return folder


def test_round_trip(spark, small_dir, csv_folder):
    data = read_dataset(spark, csv_folder, test=True)
    members = tables.members(spark, small_dir).where(F.col("split") == "test")
    assert normalise(data["churn_labels"].toPandas()) == normalise(
        members.select("member_id", "signup_date", "churn", "outreach").toPandas())
    for name, cols in [("app_usage", ["member_id", "event_type", "timestamp"]),
                       ("web_visits", ["member_id", "url", "title", "description", "timestamp"]),
                       ("claims", ["member_id", "icd_code", "diagnosis_date"])]:
        want = tables.read_table(spark, small_dir, name).select(*cols)
        assert normalise(data[name].toPandas()) == normalise(want.toPandas())


def test_build_features_with_given_and_learned_titles(spark, small_dir):
    members = tables.split_members(spark, small_dir, "train")
    app, web, claims = (tables.app_usage(spark, small_dir), tables.web_visits(spark, small_dir),
                        tables.claims(spark, small_dir))
    table, titles = feat.build_features(members, app, web, claims)
    assert table.count() == members.count() and titles.count() > 0
    empty, none = feat.build_features(members, app, web, claims, risk_titles=[])
    assert none.count() == 0
    assert empty.where(F.col("risk_ratio") != 0).count() == 0
