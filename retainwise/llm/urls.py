"""URL filtering by host and path rules, extended to other pages through path templates.

Rules decide the pages they fit.  Those pages then serve as labelled examples for
the rest: each host's paths form a tree in which numbers and rare segments become
wildcards, so that `/en/12774.html` and `/en/7857.html` share the template
`/en/#.html`.  A template's share of blocked examples is smoothed towards the
share that the same template has on all hosts, and that one towards the overall
share.  Sibling templates stand under one parent and differ in their last literal
segment.  In order of their shares, siblings that do not differ significantly from
the one before are merged.  Pages of templates that are mostly blocked are rejected.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainwise.llm import frames

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Path segments that every branch is split by.  Branches with enough pages are split by
# all further segments too; elsewhere the rest of the path is one wildcard.
DEPTH = 4
BRANCH_PAGES = 20
# A segment stays literal from this share of its branch's pages on.
LITERAL_SHARE = 0.05
# Examples that a template's prior counts for.
PRIOR_EXAMPLES = 4.0
# Siblings within so many standard errors of each other are merged.
MERGE_ERRORS = 2.0
REJECT_SHARE = 0.5

# Verdicts of the standing rule list, by `host/path` prefix.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def host_of(url: Column) -> Column:
    """Text between the first `://` and the next `/`, `?` or `#`, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host, or a parent domain, and starts the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _templates(shapes: DataFrame) -> DataFrame:
    """Adds `template` to (host, shape, pages, ...): segments that are rare in their branch become `*`.

    Takes one step per level of the deepest branch that still has `BRANCH_PAGES` pages.
    """
    segments, branch = F.split("shape", "/"), ["host", "template"]
    tree, finished = shapes.withColumn("template", F.lit("")), []
    for level in count(1):
        tree = tree.withColumn("segment", F.get(segments, F.lit(level)))
        children = tree.where("segment is not null").groupBy(*branch, "segment").agg(F.sum("pages").alias("pages"))
        sizes = children.groupBy(*branch).agg(F.sum("pages").alias("branch_pages"))
        literal = (children.join(sizes, branch).where(F.col("pages") >= LITERAL_SHARE * F.col("branch_pages"))
                   .select(*branch, "segment", F.lit(True).alias("literal")))
        name = F.when(F.col("segment").isNull(), "").when(F.col("literal"), F.concat(F.lit("/"), "segment")) \
            .otherwise("/*")
        tree = (tree.join(literal, [*branch, "segment"], "left")
                .withColumn("template", F.concat("template", name)).drop("segment", "literal").checkpoint())
        goes_on = F.size(segments) > level + 1
        finished.append(tree.where(~goes_on))
        tree = tree.where(goes_on)
        if level >= DEPTH:
            sizes = tree.groupBy(*branch).agg((F.sum("pages") >= BRANCH_PAGES).alias("large"))
            tree = tree.join(sizes, branch).checkpoint()
            finished.append(tree.where(~F.col("large")).drop("large")
                            .withColumn("template", F.concat("template", F.lit("/**"))))
            tree = tree.where("large").drop("large")
        if tree.isEmpty():
            return reduce(DataFrame.unionByName, finished)


def _smoothed(blocked: Column, examples: Column, prior: Column) -> Column:
    return (blocked + PRIOR_EXAMPLES * prior) / (examples + PRIOR_EXAMPLES)


def template_purity(pages: DataFrame) -> DataFrame:
    """(host, shape, template, blocked_share) for pages with (host, path, verdict or null)."""
    shapes = (pages.groupBy("host", _shape(F.col("path")).alias("shape"))
              .agg(F.count("*").alias("pages"), F.count("verdict").alias("examples"),
                   F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked")))
    shapes = _templates(shapes)
    sums = [F.sum("examples").alias("examples"), F.sum("blocked").alias("blocked")]
    own = shapes.groupBy("host", "template").agg(*sums)
    everywhere = own.groupBy("template").agg(*[F.sum(c).alias("all_" + c) for c in ("examples", "blocked")])
    total = own.agg(((F.sum("blocked") + 0.5) / (F.sum("examples") + 1)).alias("share")).first()
    overall = F.lit(float(total["share"] if total["share"] is not None else 0.0))
    # the last segment that is no wildcard, with the wildcards behind it
    branch = F.regexp_replace("template", r"/(?![#*]+(?:/|$))[^/]+((?:/[#*]+)*)$", "/*$1")
    prior = _smoothed(F.col("all_blocked"), F.col("all_examples"), overall)
    joined = (own.join(everywhere, "template").withColumn("branch", branch).withColumn("prior", prior)
              .withColumn("seen", F.col("examples") > 0)
              .withColumn("single", _smoothed(F.col("blocked"), F.col("examples"), prior)))
    # few siblings: each holds at least LITERAL_SHARE of its branch
    side_by_side = Window.partitionBy("host", "branch", "seen").orderBy("single", "template")
    weight, before = F.col("examples") + PRIOR_EXAMPLES, F.lag(F.struct("single", "examples")).over(side_by_side)
    weight_before = before["examples"] + PRIOR_EXAMPLES
    pooled = (F.col("single") * weight + before["single"] * weight_before) / (weight + weight_before)
    error = F.sqrt(pooled * (1 - pooled) * (1 / weight + 1 / weight_before))
    differs = F.coalesce(F.col("single") - before["single"] > MERGE_ERRORS * error, F.lit(False)).cast("int")
    joined = joined.withColumn("differs", differs).withColumn("group", F.sum("differs").over(side_by_side))
    merged = Window.partitionBy("host", "branch", "seen", "group")
    share = F.when(F.col("seen"), _smoothed(F.sum("blocked").over(merged), F.sum("examples").over(merged), F.col("prior"))) \
        .otherwise(F.col("single"))
    return shapes.select("host", "shape", "template").join(
        joined.select("host", "template", share.alias("blocked_share")), ["host", "template"])


def _shape(path: Column) -> Column:
    return F.regexp_replace(path, "[0-9]+", "#")


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every row of (page_id, url).

    Returns page_id, host, path, the fitting rule or null, the verdict (`allow` or
    `block`), the path template and its smoothed share of blocked examples.
    Urls that are null or hold no `://` have an empty host and path and form a
    template of their own.  Without any example all other pages are allowed.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parsed = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    parsed = parsed.withColumn("verdict", ruled)
    judged = parsed.withColumn("shape", _shape(F.col("path"))).join(template_purity(parsed), ["host", "shape"])
    learned = F.when(F.col("blocked_share") > REJECT_SHARE, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"),
                         "template", "blocked_share")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the standing rules and of the templates learned from them, for every page."""
    frames.ready(spark)
    return filter_urls(frames.read(spark, data_dir, "pages"), RULES)
