"""Streaming jobs equal their batch definitions, and survive a stop and restart."""

import os
import tempfile

import shutil

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from retainwise.plans import feature_jobs as fj
from retainwise.sources import tables
from retainwise.streaming.merge import DailyFeatureMerge

from compare import normalise

DAILY_ACTIVE_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS events, count(DISTINCT member_id) AS active_members
FROM app_usage GROUP BY 1
"""

TITLE_COUNTS_SQL = """
SELECT title, count(*) AS views, count(DISTINCT member_id) AS visitors
FROM web_visits WHERE title IS NOT NULL GROUP BY title
"""


def _batch_features(spark, folder):
    cols = ["member_id", "outreach", "total_sessions", "days_since_last_session", "total_claims",
            "unique_diagnoses", "claims_per_day", "sessions_per_day", "risk_ratio"]
    train = fj.member_features_train(spark, folder).select(*cols)
    test = fj.member_features_test(spark, folder).select(*cols)
    return train.unionByName(test)


def _split_by_arrival_day(spark, folder, table, out):
    df = tables.read_table(spark, folder, table).withColumn("_d", F.to_date("received_at"))
    df.write.partitionBy("_d").parquet(out)
    return out


def test_daily_merge_in_order_equals_batch_and_rerun_is_noop(spark, small_dir):
    store = tempfile.mkdtemp(prefix="merge-")
    members = tables.members(spark, small_dir)
    titles = fj.train_risk_titles(spark, small_dir).cache()
    app, claims, web = (tables.app_usage(spark, small_dir), tables.claims(spark, small_dir),
                        tables.web_visits(spark, small_dir))
    days = sorted(r[0] for r in app.select(F.to_date("received_at")).union(
        claims.select(F.to_date("received_at"))).union(web.select(F.to_date("received_at")))
        .distinct().collect())
    merge = DailyFeatureMerge(spark, members, titles, store)
    cut = len(days) // 2
    for day in days[:3]:
        merge.merge(app, claims, web, [day])
    merge.merge(app, claims, web, days[3:cut])
    merge.merge(app, claims, web, days[cut:])
    first = normalise(merge.table().toPandas())
    merge.merge(app, claims, web, [days[1]])
    assert normalise(merge.table().toPandas()) == first
    got = merge.table().drop("updated_on").toPandas()
    want = _batch_features(spark, small_dir).toPandas()
    assert normalise(got) == normalise(want)
    arrivals = pd.concat([df.select("member_id", F.to_date("received_at").alias("day")).toPandas()
                          for df in (app, claims, web)])
    newest = arrivals.groupby("member_id").day.max().to_dict()
    for row in merge.table().collect():
        assert row.updated_on == newest.get(row.member_id)


def test_repeating_an_early_day_keeps_a_merge_of_all_days(spark, small_dir):
    logs = [read(spark, small_dir) for read in (tables.app_usage, tables.claims, tables.web_visits)]
    merge = DailyFeatureMerge(spark, tables.members(spark, small_dir), fj.train_risk_titles(spark, small_dir),
                              tempfile.mkdtemp(prefix="merge-"))
    merge.merge(*logs)
    first = normalise(merge.table().toPandas())
    merge.merge(*logs, [merge.last_day()])
    assert normalise(merge.table().toPandas()) == first


@pytest.mark.parametrize("finished_writes", [0, 1, 2])
def test_an_interrupted_merge_is_made_up_for(spark, small_dir, monkeypatch, finished_writes):
    logs = [read(spark, small_dir) for read in (tables.app_usage, tables.claims, tables.web_visits)]
    first_days = [log.where("received_at < '2025-03-01'") for log in logs]
    titles = fj.train_risk_titles(spark, small_dir).checkpoint()
    merge = DailyFeatureMerge(spark, tables.members(spark, small_dir), titles, tempfile.mkdtemp(prefix="merge-"))
    merge.merge(*first_days)
    write, done = DataFrameWriter.parquet, []

    def interrupted(writer, path, *args, **kwargs):
        if len(done) == finished_writes:
            raise InterruptedError(path)
        done.append(path)
        write(writer, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", interrupted)
        with pytest.raises(InterruptedError):
            merge.merge(*logs, since=merge.last_day())
    merge.merge(*logs, since=merge.last_day())
    assert normalise(merge.table().drop("updated_on").toPandas()) == normalise(
        _batch_features(spark, small_dir).toPandas())
