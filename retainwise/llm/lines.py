"""Removal of boilerplate lines that stand on many sites.

The number of different sites of each line is estimated with a HyperLogLog sketch
per line hash.  Sketches are merged by aggregation, so even a line on every page
of the corpus is one small row per task.  Lines whose estimate lies near the limit
are decided by their exact number of sites.  A boilerplate line stays in one
document, the one with the smallest key, so that its text is not lost.

Everything here is a DataFrame expression; no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm import frames

# A line on at least so many different sites is boilerplate.
MIN_SITES = 3
# log2 of a sketch's buckets; its relative standard error is about 1.04 / sqrt(2 ** LOG_BUCKETS).
LOG_BUCKETS = 8
# Estimates within this share of the limit, or within one site, are counted exactly.
NEAR = 0.25


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, keeper) of every line hash on `min_sites` sites or more, from (line, site, place)."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", LOG_BUCKETS)).alias("sites"), F.min("place").alias("keeper"))
    margin = max(1.0, NEAR * min_sites)
    spread = spread.where(F.col("sites") >= min_sites - margin).checkpoint()
    near = spread.where(F.col("sites") <= min_sites + margin).select("line", "keeper")
    # one row per line and site first, so that a line on very many pages weighs no more than others
    exact = (lines.groupBy("line", "site").agg(F.lit(1)).join(near, "line")
             .groupBy("line", "keeper").count().where(F.col("count") >= min_sites).select("line", "keeper"))
    return spread.where(F.col("sites") > min_sites + margin).select("line", "keeper").unionByName(exact)


def remove_boilerplate(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """`documents` (doc_id, text, site and any other columns) without repeated boilerplate lines.

    Adds `n_lines` and `n_removed`, in place of columns of these names.  Blank lines always stay.  Documents without a
    site count as one further site.  Rows that share a key count as one document;
    rows without key or text, and texts without boilerplate, stay as they are.
    """
    exploded = (documents.where("doc_id is not null")
                .select("doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                        F.posexplode(_lines(F.col("text"))).alias("at", "content"))
                .where(F.trim("content") != ""))
    lines = exploded.select(F.xxhash64("content").alias("line"), F.xxhash64("site").alias("site"),
                            F.struct("doc_id", "at").alias("place")).checkpoint()
    found = boilerplate(lines, min_sites)
    removed = (lines.join(found, "line").where(F.col("place") != F.col("keeper"))
               .groupBy(F.col("place.doc_id").alias("removed_doc"))
               .agg(F.collect_set(F.xxhash64("place.at", "line")).alias("removed_lines")))
    joined = documents.join(removed, documents["doc_id"] == removed["removed_doc"], "left")
    gone = removed["removed_lines"]
    # by place and content, because rows that share a key hold different lines at the same place
    rest = F.filter(_lines(documents["text"]), lambda line, i: ~F.array_contains(gone, F.xxhash64(i, F.xxhash64(line))))
    text = F.when(gone.isNull(), documents["text"]).otherwise(F.array_join(rest, "\n"))
    columns = [text.alias(c) if c == "text" else documents[c]
               for c in documents.columns if c not in ("n_lines", "n_removed")]
    return joined.select(*columns, F.coalesce(F.size(_lines(documents["text"])), F.lit(0)).alias("n_lines"),
                         F.when(gone.isNull() | documents["text"].isNull(), 0)
                         .otherwise(F.size(_lines(documents["text"])) - F.size(rest)).alias("n_removed"))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without cross-site boilerplate, and how many lines it lost."""
    frames.ready(spark)
    documents = frames.read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(documents).select("doc_id", "n_lines", "n_removed", "text")
