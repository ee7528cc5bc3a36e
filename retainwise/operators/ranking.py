"""Ranking and targeting: exact global rank, top and bottom k, lift tables,
the net-saved curve and the outreach cut-off.

Exact global rank without a single-partition window
---------------------------------------------------
`row_number()` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort key (ties split freely,
because the key ends with the unique member id), sorted within partitions and
tagged with their partition and in-partition position.  That result is
checkpointed to the shared folder, since range bounds come from a sample and
must not be drawn twice.  Partition sizes give per-partition offsets (one row
per partition, so the offset table has a known small size and is broadcast),
and rank = offset + position + 1.

Prefix statistics (lift tables, net-saved curve)
------------------------------------------------
Each fraction k has a prefix size n_k = floor(N * k) in double arithmetic.
Every ranked row is assigned to the first band whose prefix contains it,
bands are aggregated once (a handful of rows), and prefix sums over the bands
give each fraction's counts.  No prefix is rescanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainwise.session import shared_dir

# Fractions of the ranked population reported by the lift table.
LIFT_FRACTIONS = [0.1, 0.2, 0.3, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.9, 1.0]

# Points of the net-saved curve: 5%, 10%, ..., 100% (k / 100 in double arithmetic).
CURVE_FRACTIONS = [k / 100 for k in range(5, 101, 5)]

# A curve point is kept only when both arms have more than this many members.
MIN_ARM_SIZE = 20

# Fraction used when no curve point survives the guard.
FALLBACK_FRACTION = 0.40

# Positions that one task sums up in a running total.
BLOCK_ROWS = 100_000

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def uplift_order(score: str = "uplift_score", key: str = "member_id") -> list[Column]:
    """Score descending (nulls last), then key ascending: the library's one ranking order."""
    return [F.desc_nulls_last(score), F.asc(key)]


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add an exact 1-based position in `order`; `order` must be a total order."""
    spark = df.sparkSession
    shared_dir(spark)  # make sure the checkpoint folder is known
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), _PART_BITS)
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + local + 1)
            .drop("_part", "_pos", "_offset"))


def running_totals(df: DataFrame, value: str, position: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add `rank`, counting rows from 1 by the whole number `position`, and `total`, the running sum of `value`.

    Sums run within blocks of consecutive positions and start from the totals of the blocks
    before, one row for every `block_rows` positions.
    """
    rows = df.withColumn("_block", F.floor(F.col(position) / block_rows))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
              .select("_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n"),
                      F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s")))
    inside = Window.partitionBy("_block").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(starts, "_block")
            .withColumn("rank", F.col("_n") + F.count(F.lit(1)).over(inside))
            .withColumn("total", (F.col("_s") + F.sum(value).over(inside)).cast("bigint"))
            .drop("_block", "_n", "_s"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of `order` with their rank (planned as a take-ordered)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def bottom_k(df: DataFrame, order: Sequence[Column], reverse: Sequence[Column], k: int,
             rank_col: str = "rank") -> DataFrame:
    """The last k rows of `order`, each with its global rank N-k+1..N.

    `reverse` is the exact reverse of `order`.  Only k rows are sorted; N is a
    scalar count.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    tail = df.orderBy(*reverse).limit(k)
    from_end = F.row_number().over(Window.orderBy(*reverse))
    return tail.withColumn(rank_col, (total - from_end + 1).cast("bigint"))


def prefix_size(total: Column, fraction: float) -> Column:
    """floor(N * fraction) computed in double arithmetic."""
    return F.floor(total.cast("double") * F.lit(float(fraction))).cast("bigint")


def prefix_arm_counts(ranked: DataFrame, fractions: Sequence[float], rank_col: str = "rank",
                      arm_col: str = "outreach", label_col: str = "churn") -> DataFrame:
    """Per fraction: n and, over the first n ranks, members and churners per arm.

    `ranked` must carry consecutive ranks 1..N.  Returns one row per fraction.
    """
    spark = ranked.sparkSession
    fractions = sorted(set(float(f) for f in fractions))
    total = F.lit(ranked.count())  # one scalar, reused by every band
    band = None
    for i, fr in enumerate(fractions):
        cond = F.col(rank_col) <= prefix_size(total, fr)
        band = F.when(cond, F.lit(i)) if band is None else band.when(cond, F.lit(i))
    treated = F.col(arm_col) == 1
    control = F.col(arm_col) == 0
    churned = F.col(label_col) == 1
    per_band = (ranked.withColumn("_band", band)
                .where(F.col("_band").isNotNull())
                .groupBy("_band")
                .agg(F.count_if(treated).alias("_t"), F.count_if(control).alias("_c"),
                     F.count_if(treated & churned).alias("_tc"),
                     F.count_if(control & churned).alias("_cc")))
    bands = spark.createDataFrame([(i, fr) for i, fr in enumerate(fractions)],
                                  "_band int, fraction double")
    upto = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, 0)
    joined = bands.join(per_band, "_band", "left").fillna(0, subset=["_t", "_c", "_tc", "_cc"])
    return joined.select(
        "fraction",
        F.floor(total.cast("double") * F.col("fraction")).cast("bigint").alias("n"),
        F.sum("_t").over(upto).cast("bigint").alias("treated_n"),
        F.sum("_c").over(upto).cast("bigint").alias("control_n"),
        F.sum("_tc").over(upto).cast("bigint").alias("treated_churners"),
        F.sum("_cc").over(upto).cast("bigint").alias("control_churners"),
    )


def churn_rate(churners: Column, members: Column) -> Column:
    return F.when(members > 0, churners.cast("double") / members.cast("double"))


def lift_table(ranked: DataFrame, fractions: Sequence[float] = LIFT_FRACTIONS,
               rank_col: str = "rank") -> DataFrame:
    """Observed lift among the top fractions; rates and lift null when an arm is empty."""
    counts = prefix_arm_counts(ranked, fractions, rank_col)
    both = (F.col("treated_n") > 0) & (F.col("control_n") > 0)
    control_rate = F.when(both, churn_rate(F.col("control_churners"), F.col("control_n")))
    treated_rate = F.when(both, churn_rate(F.col("treated_churners"), F.col("treated_n")))
    return counts.select(
        "fraction", "n", "treated_n", "control_n",
        control_rate.alias("control_churn_rate"), treated_rate.alias("treated_churn_rate"),
        (control_rate - treated_rate).alias("lift"))


def net_saved_curve(ranked: DataFrame, fractions: Sequence[float] = CURVE_FRACTIONS,
                    min_arm: int = MIN_ARM_SIZE, rank_col: str = "rank") -> DataFrame:
    """Members saved by contacting each top fraction: lift times the prefix size.

    A point is kept only when both arms of the prefix exceed `min_arm` members.
    """
    counts = prefix_arm_counts(ranked, fractions, rank_col)
    lift = (churn_rate(F.col("control_churners"), F.col("control_n"))
            - churn_rate(F.col("treated_churners"), F.col("treated_n")))
    return (counts.where((F.col("treated_n") > min_arm) & (F.col("control_n") > min_arm))
            .select("fraction", "n", "treated_n", "control_n",
                    (lift * F.col("n").cast("double")).alias("members_saved")))


def qini_curve(ranked: DataFrame, fractions: Sequence[float] = CURVE_FRACTIONS,
               rank_col: str = "rank") -> DataFrame:
    """Qini curve: extra members retained among the contacted part of each top fraction.

    incremental_retained = treated_n * (control churn rate - treated churn rate),
    the contacted members' retention beyond what the uncontacted rate implies;
    null while an arm is empty.  random_incremental is the same quantity for
    the whole population scaled by the fraction: what targeting at random
    would give.
    """
    frs = sorted(set(float(f) for f in fractions) | {1.0})
    counts = prefix_arm_counts(ranked, frs, rank_col)
    both = (F.col("treated_n") > 0) & (F.col("control_n") > 0)
    lift = (churn_rate(F.col("control_churners"), F.col("control_n"))
            - churn_rate(F.col("treated_churners"), F.col("treated_n")))
    incremental = F.when(both, lift * F.col("treated_n").cast("double"))
    curve = counts.select("fraction", "n", "treated_n", "control_n",
                          incremental.alias("incremental_retained"))
    whole = curve.where(F.col("fraction") == 1.0).select("incremental_retained").scalar()
    keep = [float(f) for f in fractions]
    return (curve.where(F.col("fraction").isin(keep))
            .withColumn("random_incremental", whole * F.col("fraction")))


def optimal_cutoff(curve: DataFrame, fallback: float = FALLBACK_FRACTION) -> DataFrame:
    """The curve point saving the most members (smallest fraction on ties).

    An all-negative curve still yields its best point; an empty curve yields
    the fallback fraction with 0 saved.
    """
    best = curve.agg(F.max_by(F.struct("fraction", "members_saved"),
                              F.struct(F.col("members_saved"), -F.col("fraction"))).alias("b"))
    return best.select(F.coalesce(F.col("b.fraction"), F.lit(float(fallback))).alias("fraction"),
                       F.coalesce(F.col("b.members_saved"), F.lit(0.0)).alias("members_saved"))


def arm_lift(population: DataFrame, arm_col: str = "outreach",
             label_col: str = "churn") -> DataFrame:
    """Churn rate of each arm and their difference (control minus treated)."""
    treated = F.col(arm_col) == 1
    control = F.col(arm_col) == 0
    churned = F.col(label_col) == 1
    counts = population.agg(F.count_if(treated).alias("treated_n"),
                            F.count_if(control).alias("control_n"),
                            F.count_if(treated & churned).alias("_tc"),
                            F.count_if(control & churned).alias("_cc"))
    t_rate = churn_rate(F.col("_tc"), F.col("treated_n"))
    c_rate = churn_rate(F.col("_cc"), F.col("control_n"))
    return counts.select("treated_n", "control_n", t_rate.alias("treated_churn_rate"),
                         c_rate.alias("control_churn_rate"), (c_rate - t_rate).alias("lift"))


def cut_at_fraction(ranked: DataFrame, fraction: Column, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank is within the first floor(N * fraction); `fraction` is a scalar."""
    total = ranked.select(F.count(F.lit(1))).scalar()
    limit = F.floor(total.cast("double") * fraction.cast("double"))
    return ranked.where(F.col(rank_col) <= limit)
