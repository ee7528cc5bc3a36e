"""A Merkle manifest of a dataset: one root digest that commits to every row, and a proof for each row.

Rows are leaves.  Every group of rows (a language, say) has a tree of its own, and
the groups' roots are the leaves of a last tree.  A tree climbs by pivoting: one
aggregation spreads the eight children of a parent into eight slot columns.  Hashing
the slots side by side gives the parent; leaving out a child's own slot gives its
siblings, which are its part of the proof.  No aggregation ever holds more than eight
rows, whatever the size of a group.

Digests are lowercase hex SHA-256, and are hashed again as text.  A run of one child
is hashed too, but a tree of one leaf is that leaf.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm import frames
from retainwise.operators.ranking import global_rank

FANOUT = 8
_SLOTS = [f"slot{i}" for i in range(FANOUT)]


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 byte count, a colon and itself, or `-` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def siblings_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf's level to the root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's if neither was changed."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def _climb(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """The slot tables of all levels, lowest first, and the root node of each tree.

    `nodes` holds tree, at (from 0), total (the tree's nodes on this level), digest and, for leaves, row;
    `most` is the largest total.  A tree that is down to one node keeps it as it is on further levels.
    """
    levels = []
    while most > 1 or not levels:
        node = F.struct(*[c for c in nodes.columns if c in ("digest", "row")])
        slots = [F.first(F.when(F.col("at") % FANOUT == i, node), ignorenulls=True).alias(slot)
                 for i, slot in enumerate(_SLOTS)]
        levels.append(nodes.groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at"))
                      .agg(F.first("total").alias("total"), *slots).checkpoint())
        hashed = F.sha2(F.concat_ws("", *[f"{slot}.digest" for slot in _SLOTS]), 256)
        nodes = levels[-1].select("tree", "at", F.ceil(F.col("total") / FANOUT).alias("total"),
                                  F.when(F.col("total") > 1, hashed).otherwise(F.col("slot0.digest")).alias("digest"))
        most = -(-most // FANOUT)
    return levels, nodes


def _descend(levels: list[DataFrame], nodes: DataFrame) -> DataFrame:
    """The leaves under `nodes` (tree, at, subroot, root, proof), each with its own proof."""
    for level in reversed(levels):
        children = []
        for i, slot in enumerate(_SLOTS):
            left, right = (F.concat_ws("", *[f"{s}.digest" for s in part]) for part in (_SLOTS[:i], _SLOTS[i + 1:]))
            siblings = F.struct(left.alias("left"), right.alias("right"))
            children.append(F.when(F.col(slot).isNotNull(), F.struct(
                F.lit(i).alias("slot"), F.col(slot).alias("node"), siblings.alias("siblings"))))
        proof = F.when(F.col("total") > 1, F.concat(F.array("child.siblings"), "proof")).otherwise(F.col("proof"))
        nodes = (level.join(nodes, ["tree", "at"])
                 .withColumn("child", F.explode(F.array_compact(F.array(*children))))
                 .select("tree", (F.col("at") * FANOUT + F.col("child.slot")).alias("at"), "subroot", "root",
                         proof.alias("proof"), "child.node.*"))
        if level is not levels[0]:
            nodes = nodes.drop("digest")
    return nodes


def prove(leaves: DataFrame) -> DataFrame:
    """(row, digest, subroot, root, proof) of every leaf in `leaves` (group, key, digest, row).

    `row` is any struct that identifies the leaf to the caller.  Groups, and keys within them, ascend with
    nulls first; rows that share a key are ordered by digest.  `proof` lists, from the leaf up to the root, the
    joined sibling digests `left` and `right` of the path.  An empty table gives no rows.
    """
    ranked = global_rank(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.asc("digest")])
    sizes = ranked.groupBy(F.col("group").alias("name")).agg(
        F.min("rank").alias("tree"), F.count("*").alias("total")).checkpoint()
    nodes = (ranked.join(frames.broadcast_keys(sizes), F.col("group").eqNullSafe(F.col("name")))
             .select("tree", (F.col("rank") - F.col("tree")).alias("at"), "total", "digest", "row"))
    levels, subroots = _climb(nodes, sizes.agg(F.max("total")).first()[0] or 0)

    # the groups' roots, in the order of their first ranks, are the leaves of the last tree
    count = sizes.count()
    groups = global_rank(subroots.select(F.struct("tree").alias("row"), "digest"), [F.asc("row.tree")])
    upper, root = _climb(groups.select(F.lit(0).alias("tree"), (F.col("rank") - 1).alias("at"),
                                       F.lit(count).alias("total"), "digest", "row"), count)
    top = root.select("tree", "at", F.lit("").alias("subroot"), F.col("digest").alias("root"),
                      F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    tops = _descend(upper, top).select("row.tree", F.lit(0).alias("at"), F.col("digest").alias("subroot"),
                                       "root", "proof")
    return _descend(levels, tops).select("row", "digest", "subroot", "root", "proof")


def documents_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, roots and proof digest of every document, and whether tampered texts are found out.

    For a third of the documents, chosen by the hash of their keys, the leaf is made anew from the text in lower
    case (A-Z) and folded with the original siblings; `verified` says whether that still gives the root.
    """
    frames.ready(spark)
    documents = frames.read(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, leaf_digest(*fields, lowered))
    leaves = documents.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"),
                              leaf_digest(*fields, F.col("text")).alias("digest"),
                              F.struct("doc_id", tampered.alias("tampered")).alias("row"))
    folded = fold(F.coalesce("row.tampered", "digest"), F.col("proof"))
    return (prove(leaves)
            .select("row.doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                    siblings_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
