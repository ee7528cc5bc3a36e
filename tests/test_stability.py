"""The bootstrap of the outreach fraction against a plain loop over the same draws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainwise.operators import ranking, stability
from retainwise.plans import training_jobs as trj

SMALL_GRID = {"max_depth": [2], "step_size": [0.1], "n_trees": [5], "regularization": [1.0, 5.0]}


def plain_curves(scored, resamples):
    """{(resample, fraction): members saved}, with every member repeated as often as it is drawn."""
    rows = scored.withColumn("hash", F.xxhash64("member_id", F.lit(stability.SEED))).toPandas()
    rows = rows.sort_values(["uplift_score", "member_id"], ascending=[False, True])
    curves = {}
    for resample in range(resamples):
        drawn = rows.loc[rows.index.repeat(stability.copies(rows.hash.to_numpy(), resample))]
        for fraction in ranking.CURVE_FRACTIONS:
            top = drawn.head(math.floor(len(drawn) * fraction))
            control, treated = (top[top.outreach == arm].churn for arm in (0, 1))
            if min(len(control), len(treated)) > ranking.MIN_ARM_SIZE:
                curves[resample, fraction] = (control.mean() - treated.mean()) * len(top)
    return curves


@pytest.mark.parametrize("members,block", [(900, 70), (900, 5000), (60, 7), (0, 10)])
def test_curves_equal_a_plain_loop(spark, members, block):
    part = lambda salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(100))
    scored = spark.range(members).select(
        F.col("id").alias("member_id"), (part(1) < 40).cast("int").alias("outreach"),
        (part(2) < 30).cast("int").alias("churn"), (part(3) / 10).cast("int").cast("double").alias("uplift_score"))
    got = {(r.resample, r.fraction): r.members_saved
           for r in stability.resampled_curves(scored, 12, block_ranks=block).collect()}
    assert got == pytest.approx(plain_curves(scored, 12))
    table = stability.cutoff_stability(scored, 0.4, 12).toPandas()
    assert len(table) == 20 and table.times_chosen.sum() == 12 and list(table[table.is_chosen].fraction) == [0.4]


def test_copies_are_poisson_draws():
    keys = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 200_000)
    drawn = stability.copies(keys, 3)
    assert abs(drawn.mean() - 1) < 0.01 and abs(drawn.var() - 1) < 0.02
    assert abs(np.corrcoef(drawn, stability.copies(keys, 4))[0, 1]) < 0.01


def test_stability_of_the_learned_fraction(spark, data_dir):
    rows = trj.cutoff_stability(spark, data_dir, SMALL_GRID).toPandas()
    chosen = trj.learned_outreach_fraction(spark, data_dir, SMALL_GRID).first().fraction
    assert rows.times_chosen.sum() == 200 and list(rows[rows.is_chosen].fraction) == [chosen]
    kept = rows[rows.times_kept > 0]
    assert len(kept) and (kept.low_saved <= kept.mean_saved).all() and (kept.mean_saved <= kept.high_saved).all()
