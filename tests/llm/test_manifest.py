"""Merkle manifests against a plain loop over the same rows."""

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from retainwise.llm import frames, manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(digests):
    """The root, and each leaf's list of (left, right) siblings."""
    proofs, level, places = [[] for _ in digests], list(digests), list(range(len(digests)))
    while len(level) > 1:
        for leaf, place in enumerate(places):
            run = level[place // 8 * 8:place // 8 * 8 + 8]
            proofs[leaf].append(("".join(run[:place % 8]), "".join(run[place % 8 + 1:])))
        level = [h(*level[i:i + 8]) for i in range(0, len(level), 8)]
        places = [place // 8 for place in places]
    return level[0], proofs


def expected(rows):
    """doc_id -> (leaf, subroot, root, proof digest, folded root) for rows of (doc_id, source, lang, n_chars, text)."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs]
    trees = [tree([leaf_of(r) for r in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    out = {}
    for group, (subroot, proofs), upper in zip(groups, trees, above, strict=True):
        for row, proof in zip(group, proofs, strict=True):
            path, node = proof + upper, leaf_of(row)
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None:
                lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])
                node = leaf_of((*row[:4], lower))
            for left, right in path:
                node = h(left, node, right)
            out[row[0]] = (leaf_of(row), subroot, root, h(*[a + b for a, b in path]), node)
    return out


@pytest.mark.parametrize("table", ["odd", "made"])
def test_every_column_equals_a_plain_loop(spark, odd_dir, tmp_path, table):
    frames.ready(spark)
    folder = odd_dir
    if table == "made":   # one leaf alone, runs of one and of eight, an empty name
        rows = [(i, None, lang, i, ("Text", None, "", "low", "É")[i % 5])
                for i, lang in enumerate(["x"] + ["y"] * 65 + [None] * 8 + [""] * 9 + ["é", "z"] * 2 + list("abcdef"))]
        folder = str(tmp_path)
        spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars int, text string").write.parquet(
            os.path.join(folder, "documents.parquet"))
    rows = [tuple(r) for r in frames.read(spark, folder, "documents").select(
        "doc_id", "source", "lang", "n_chars", "text").collect()]
    found = manifest.documents_manifest(spark, folder).collect()
    right = expected(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) == right[r.doc_id]
        assert r.verified == (r.folded_root == r.root)
    assert {r.verified for r in found} == {True, False}


def test_odd_leaves(spark):
    frames.ready(spark)
    leaves = spark.createDataFrame([(None, None, "b", 1), (None, None, "a", 2), (None, 1, "a", 3), (None, 1, "a", 3)],
                                   "group string, key bigint, digest string, n int")
    leaves = leaves.select("group", "key", "digest", F.struct("n").alias("row"))
    rows = manifest.prove(leaves).collect()
    assert sorted(r.row.n for r in rows) == [1, 2, 3, 3]   # repeated rows keep a leaf each
    assert {r.root for r in rows} == {h("a", "b", "a", "a")} == {r.subroot for r in rows}
    assert manifest.prove(leaves.limit(0)).count() == 0
    one = manifest.prove(leaves.limit(1)).first()
    assert one.root == one.subroot == one.digest and one.proof == []
