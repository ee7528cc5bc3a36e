"""Properties: partition-independent ranks, the CSV export format, and plan shapes."""

import glob
import os
import tempfile

from retainwise.operators import ranking
from retainwise.plans import feature_jobs as fj
from retainwise.plans import targeting_jobs as tj
from retainwise.session import local_path


def test_rank_does_not_depend_on_partitioning(spark, data_dir):
    scored = tj.scored_members(spark, data_dir).select("member_id", "uplift_score")
    a = ranking.global_rank(scored.repartition(1), ranking.uplift_order(), num_partitions=3)
    b = ranking.global_rank(scored.repartition(7, "member_id"), ranking.uplift_order(),
                            num_partitions=11)
    ra = {r.member_id: r.rank for r in a.collect()}
    rb = {r.member_id: r.rank for r in b.collect()}
    assert ra == rb
    assert sorted(ra.values()) == list(range(1, len(ra) + 1))


def test_export_is_headed_csv_in_rank_order_and_replaced(spark, data_dir):
    first = tj.outreach_list_export(spark, data_dir)
    path = local_path(tj.export_location(spark, data_dir, "outreach_list"))
    files = sorted(glob.glob(os.path.join(path, "*.csv")))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "member_id,prioritization_score,rank"
    ranks = [int(line.rsplit(",", 1)[1]) for line in lines[1:]]
    assert ranks == list(range(1, len(ranks) + 1)) == sorted(r.rank for r in first.collect())
    again = tj.outreach_list_export(spark, data_dir)
    assert len(glob.glob(os.path.join(path, "*.csv"))) == 1
    assert again.count() == len(ranks)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_stays_in_the_jvm_and_prunes_columns(spark, data_dir):
    plan = _plan(fj.member_features_train(spark, data_dir))
    assert "EvalPython" not in plan
    web_scans = [line for line in plan.splitlines() if "web_visits.parquet" in line]
    assert web_scans and all("description" not in line and "url" not in line for line in web_scans)


def test_rank_plan_has_no_row_number_window(spark, data_dir):
    plan = _plan(tj.uplift_rank(spark, data_dir))
    assert "row_number" not in plan
    assert "EvalPython" not in plan
