"""How steady the chosen outreach fraction is: a bootstrap of the net-saved curve without copying members.

A seeded hash of (member, resample) says how often each resample holds the member:
0, 1, 2, ... times, Poisson distributed with mean 1, as draws with replacement from
many members give.  The counts are summed by block of consecutive ranks.  These sums
tell which block each prefix of each resample ends in, and only those blocks are
looked into again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainwise.operators import ranking

# workers get these functions with the job and need not have the package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESAMPLES = 200
SEED = 42

# Ranks that are summed as one; one task looks into a block.
BLOCK_RANKS = 50_000

# Chances of at most 0, 1, 2, ... copies of a member; more than 17 copies are rarer than a double can tell.
AT_MOST = np.cumsum([exp(-1) / factorial(n) for n in range(18)])

# Kinds of members: uncontacted stayers and churners, contacted stayers and churners.
KINDS = 4
_SUMS = "control_stayed bigint, control_churned bigint, treated_stayed bigint, treated_churned bigint"
_NAMES = [part.split()[0] for part in _SUMS.split(", ")]


def copies(keys: np.ndarray, resample: int) -> np.ndarray:
    """How often a resample holds each member; `keys` are 64-bit hashes of the members."""
    with np.errstate(over="ignore"):
        mixed = keys.view(np.uint64) + np.uint64(resample + 1) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(31)
    return np.searchsorted(AT_MOST, (mixed >> np.uint64(11)) / 2.0 ** 53, side="right")


def _block_sums(resamples: int):
    """Copies of each kind of member, by block and resample, within one task's rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, kinds = np.asarray(batch["hash"]), np.asarray(batch["kind"])
            blocks, place = np.unique(np.asarray(batch["block"]), return_inverse=True)
            cells = place * KINDS + kinds
            sums = np.array([np.bincount(cells, copies(keys, r), len(blocks) * KINDS) for r in range(resamples)])
            sums = sums.astype(np.int64).reshape(-1, KINDS)
            yield pa.record_batch([np.tile(blocks, resamples), np.repeat(np.arange(resamples), len(blocks)), *sums.T],
                                  names=["block", "resample", *_NAMES])
    return run


def _inside(members: pa.Table, cuts: pa.Table) -> pa.Table:
    """Copies of each kind of member among the first `left` copies of a block, for each of its cuts."""
    members = members.sort_by("rank")
    keys, kinds = np.asarray(members["hash"]), np.asarray(members["kind"])
    resamples, sums = np.asarray(cuts["resample"]), np.zeros((len(cuts), KINDS), np.int64)
    for resample in np.unique(resamples):
        own = copies(keys, resample)
        before = np.cumsum(own) - own
        for at in np.flatnonzero(resamples == resample):
            # the copies of the member at the cut may fall on both sides of it
            taken = np.clip(cuts["left"][int(at)].as_py() - before, 0, own)
            sums[at] = np.bincount(kinds, taken, KINDS)
    return pa.table([resamples, np.asarray(cuts["fraction"]), *sums.T], names=["resample", "fraction", *_NAMES])


def resampled_curves(scored: DataFrame, resamples: int = RESAMPLES, seed: int = SEED,
                     fractions: list[float] = ranking.CURVE_FRACTIONS,
                     block_ranks: int = BLOCK_RANKS, min_arm: int = ranking.MIN_ARM_SIZE) -> DataFrame:
    """The net-saved curve of every resample: resample, fraction, members_saved.

    `scored` holds labelled members (member_id, outreach, churn, uplift_score).  Points with an
    arm of `min_arm` copies or fewer are left out, as in the curve of the members themselves.
    """
    ranked = ranking.global_rank(scored.select("member_id", "outreach", "churn", "uplift_score"),
                                 ranking.uplift_order())
    members = ranked.select(
        "rank", F.floor((F.col("rank") - 1) / block_ranks).alias("block"),
        F.xxhash64("member_id", F.lit(seed)).alias("hash"), (2 * F.col("outreach") + F.col("churn")).alias("kind"))
    sums = (members.select("block", "hash", "kind")
            .mapInArrow(_block_sums(resamples), f"block bigint, resample bigint, {_SUMS}")
            .groupBy("block", "resample").agg(*[F.sum(c).alias(c) for c in _NAMES]).checkpoint())

    size = sum((F.col(c) for c in _NAMES[1:]), F.col(_NAMES[0]))
    earlier = Window.partitionBy("resample").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sums.select("resample", "block", size.alias("size"), F.sum(size).over(Window.partitionBy("resample")).alias("n"),
                         F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias("start"),
                         *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in _NAMES])
    points = F.explode(F.array(*[F.lit(float(f)) for f in fractions]))
    cuts = (blocks.withColumn("fraction", points)
            .withColumn("prefix", F.floor(F.col("n").cast("double") * F.col("fraction")))
            .withColumn("left", F.col("prefix") - F.col("start"))
            .where((F.col("left") > 0) & (F.col("left") <= F.col("size"))).checkpoint())
    asked = cuts.select("block", "resample", "fraction", "left")
    within = (members.join(F.broadcast(asked.select("block").distinct()), "block", "left_semi").groupBy("block")
              .cogroup(asked.groupBy("block"))
              .applyInArrow(_inside, f"resample bigint, fraction double, {_SUMS}"))
    both = cuts.select("resample", "fraction", "prefix", *_NAMES).join(
        within.withColumnsRenamed({c: f"in_{c}" for c in _NAMES}), ["resample", "fraction"])
    stayed, churned, treated_stayed, treated_churned = (F.col(c) + F.col(f"in_{c}") for c in _NAMES)
    control, treated = stayed + churned, treated_stayed + treated_churned
    lift = ranking.churn_rate(churned, control) - ranking.churn_rate(treated_churned, treated)
    return both.where((control > min_arm) & (treated > min_arm)).select(
        "resample", "fraction", (lift * F.col("prefix").cast("double")).alias("members_saved"))


def cutoff_stability(scored: DataFrame, chosen: float, resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """Per fraction of the curve: how many resamples choose it and keep it, and the spread of members saved.

    `chosen` is the fraction in use.  A resample without any point counts for the fallback fraction.
    """
    curves = resampled_curves(scored, resamples, seed).checkpoint()
    best = curves.groupBy("resample").agg(
        F.max_by("fraction", F.struct("members_saved", -F.col("fraction"))).alias("fraction"))
    votes = (scored.sparkSession.range(resamples).withColumnRenamed("id", "resample").join(best, "resample", "left")
             .groupBy(F.coalesce("fraction", F.lit(ranking.FALLBACK_FRACTION)).alias("fraction"))
             .agg(F.count(F.lit(1)).alias("times_chosen")))
    saved = curves.groupBy("fraction").agg(
        F.count(F.lit(1)).alias("times_kept"), F.avg("members_saved").alias("mean_saved"),
        F.percentile("members_saved", F.lit(0.025)).alias("low_saved"),
        F.percentile("members_saved", F.lit(0.975)).alias("high_saved"))
    points = scored.sparkSession.createDataFrame([(f,) for f in ranking.CURVE_FRACTIONS], "fraction double")
    return (points.join(votes, "fraction", "left").join(saved, "fraction", "left")
            .fillna(0, subset=["times_chosen", "times_kept"])
            .select("fraction", "times_chosen", "times_kept", "mean_saved", "low_saved", "high_saved",
                    (F.col("fraction") == F.lit(float(chosen))).alias("is_chosen")))
