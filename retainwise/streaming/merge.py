"""Daily merge of arriving activity into a stored member feature table.

Rows are assigned to the UTC day they arrived (`received_at`).  Merging a day
writes that day's per-(member, log, code) contributions into its own
partition of a contribution table (replacing the partition, so merging the
same day again changes nothing), then recomputes the features of the members
that day touched, from all contributions so far, and stores them as a new
version keyed by member id.  Members without new rows are left untouched.
Contributions combine by sums and maxima, so merging several days in one
call gives the same table as merging them one by one in order.

A merge is logged once its features are written.  A merge that was interrupted
earlier is not in the log, so the next one starts from the day before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from retainwise.functions.time import DEFAULT_AS_OF
from retainwise.streaming.activity import (
    STATE_KEYS, STREAM_FEATURE_COLUMNS, activity_rows, features_from_state, latest,
    state_aggregation)

MERGED_COLUMNS = [*STREAM_FEATURE_COLUMNS, "updated_on"]


class DailyFeatureMerge:
    def __init__(self, spark: SparkSession, members: DataFrame, risk_titles: DataFrame,
                 store_dir: str, as_of: dt.datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.members = members.select("member_id", "outreach", "signup_date")
        self.risk_titles = risk_titles
        self.store_dir = store_dir
        self.as_of = as_of

    @property
    def contributions_dir(self) -> str:
        return f"{self.store_dir}/contributions"

    @property
    def features_dir(self) -> str:
        return f"{self.store_dir}/features"

    @property
    def finished_dir(self) -> str:
        return f"{self.store_dir}/finished"

    def _newest(self, folder: str, partition: str):
        try:
            return self.spark.read.parquet(folder).agg(F.max(partition)).first()[0]
        except AnalysisException:
            return None

    def last_day(self) -> dt.date | None:
        """The last day of all finished merges."""
        return self._newest(self.finished_dir, "last_day")

    def merge(self, app: DataFrame, claims: DataFrame, web: DataFrame,
              days: Sequence[dt.date] | None = None, since: dt.date | None = None) -> None:
        """Merge the rows that arrived on `days` (all days when None), from `since` on."""
        rows = (activity_rows(app, claims, web, self.risk_titles)
                .withColumn("day", F.to_date("received_at")).drop("received_at"))
        if days is not None:
            rows = rows.where(F.col("day").isin(list(days)))
        if since is not None:
            rows = rows.where(F.col("day") >= F.lit(since))
        contributions = state_aggregation(rows, extra_keys=["day"]).checkpoint(eager=True)
        if contributions.isEmpty():
            return
        # rebalance: about one file per day, with an oversized day split by
        # adaptive execution instead of landing in one task
        (contributions.hint("rebalance", "day").write.mode("overwrite").partitionBy("day")
         .option("partitionOverwriteMode", "dynamic").parquet(self.contributions_dir))
        # every merge has a version of its own, so that merging an early day again replaces no later one
        version = (self._newest(self.features_dir, "version") or 0) + 1
        changed = contributions.select("member_id").distinct()
        stored = self.spark.read.parquet(self.contributions_dir).join(changed, "member_id",
                                                                      "left_semi")
        state = stored.groupBy(*STATE_KEYS).agg(
            F.sum("valued").alias("valued"), F.sum("risk").alias("risk"),
            F.sum("health").alias("health"), F.max("last_ts").alias("last_ts"))
        updated = stored.groupBy("member_id").agg(F.max("day").alias("updated_on"))
        touched = self.members.join(changed, "member_id", "left_semi")
        rows_out = features_from_state(touched, state, self.as_of).join(updated, "member_id", "left")
        (rows_out.select(*MERGED_COLUMNS).write.mode("overwrite")
         .parquet(f"{self.features_dir}/version={version}"))
        (contributions.agg(F.max("day").alias("last_day")).write.mode("overwrite")
         .parquet(f"{self.finished_dir}/version={version}"))

    def table(self) -> DataFrame:
        """Every member with its newest stored features; defaults and null date otherwise."""
        stored = latest(self.spark, self.features_dir, ["member_id"], MERGED_COLUMNS[1:],
                        version="version")
        if stored is None:
            return features_from_state(self.members, None, self.as_of) \
                .withColumn("updated_on", F.lit(None).cast("date"))
        untouched = self.members.join(stored.select("member_id"), "member_id", "left_anti")
        defaults = features_from_state(untouched, None, self.as_of) \
            .withColumn("updated_on", F.lit(None).cast("date"))
        return stored.select(*MERGED_COLUMNS).unionByName(defaults)
