"""Uplift models on tables with other column names, and outreach lists within a budget."""

import math

import pytest
from pyspark.sql import functions as F

from retainwise.models import tlearner as tl
from retainwise.models import uplift
from retainwise.models.pair import UpliftModel
from retainwise.models.store import TrainingRun
from retainwise.session import scratch_path
from retainwise.sources import tables

SMALL_GRID = {"max_depth": [2], "step_size": [0.1], "n_trees": [5], "regularization": [1.0, 5.0]}


def test_trains_on_an_extra_feature_under_other_names(spark):
    # Members made up for the test: contact keeps those with a high `mood`, and drives the others away.
    def part(salt):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1000)) / 1000
    people = spark.range(6000).select(
        F.col("id").alias("person"), F.lit("2025-01-01").cast("date").alias("since"), part(1).alias("noise"),
        part(2).alias("mood"), (part(3) < 0.5).cast("int").alias("called"), part(4).alias("luck"))
    risk = F.when(F.col("called") == 1, 0.7 - 0.5 * F.col("mood")).otherwise(0.2 + 0.5 * F.col("mood"))
    people = people.withColumn("gone", (F.col("luck") < risk).cast("int")).drop("luck")
    columns = uplift.Columns("person", "called", "gone")
    assert columns.of(people).features == ("noise", "mood")
    run = uplift.fit(people.where("person < 4000"), TrainingRun(spark, scratch_path(spark, "training")), columns, SMALL_GRID)
    scored = uplift.score(run, people.where("person >= 4000").drop("gone"), columns)
    assert scored.where("churn is not null").count() == 0
    moods = scored.join(people.select(F.col("person").alias("member_id"), "mood"), "member_id")
    assert moods.select(F.corr("uplift_score", "mood")).first()[0] > 0.7

    # features are found by name: order and further columns don't matter, and a missing one counts as 0
    new = people.where("person >= 4000")
    want = {r.member_id: r.uplift_score for r in scored.collect()}
    mixed = new.select("mood", F.lit(9).alias("extra"), "noise", "gone", "called", "person")
    assert {r.member_id: r.uplift_score for r in uplift.score(run, mixed, columns).collect()} == want
    without, zero = (uplift.score(run, t, columns).orderBy("member_id").collect()
                     for t in (new.drop("noise"), new.withColumn("noise", F.lit(0))))
    assert without == zero
    saved = UpliftModel.load(run.model_path())
    again = saved.transform(new.withColumn("prediction", F.lit("own")))
    assert saved.features == ["noise", "mood"] and again.columns == [*new.columns, "prediction", *tl.SCORE_COLUMNS]
    assert {r.person: r.uplift_score for r in again.collect()} == want
    whole = uplift.report(run, new, columns).groupBy("section").count().collect()
    assert {r.section: r["count"] for r in whole}["classes"] == 5 and len(whole) == 5

    report = uplift.evaluate(run, people.where("person >= 4000"), columns).first()
    assert report.test_members == 2000 and report.roc_auc > 0.55 and report.lift > 0
