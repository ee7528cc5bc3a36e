"""Invertible sketches against plain sets."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from retainwise.llm import frames, sketches


def parts(text):
    return {p for p in re.split(r"\n|(?<=[.!?])[ \t\n\x0b\f\r]+", text) if p}


def alike(a, b):
    return len(parts(a) & parts(b)) / len(parts(a) | parts(b)) if parts(a) | parts(b) else 1.0


def expected(rows):
    """Sorted (doc_id, n_chars, digest of the edited text, likeness to it, likeness to the next document)."""
    rows = sorted((doc_id, text or "") for doc_id, text in rows)
    out = []
    for i, (doc_id, text) in enumerate(rows):
        following, quarter = rows[(i + 1) % len(rows)][1], len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        out.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                    pytest.approx(alike(text, edited)), pytest.approx(alike(text, following))))
    return out


def found(spark, folder):
    rows = sketches.fingerprint_documents(spark, folder).collect()
    return sorted((tuple(r[c] for c in ("doc_id", "n_chars", "edited_sha256", "near_edited", "near_next"))
                   for r in rows), key=lambda r: r[0]), rows


def test_small_documents_equal_plain_sets(spark, small_dir):
    frames.ready(spark)
    given = [tuple(r) for r in frames.read(spark, small_dir, "documents").select("doc_id", "text").collect()]
    assert found(spark, small_dir)[0] == expected(given)


def test_odd_texts(spark, tmp_path):
    frames.ready(spark)
    long = " ".join(f"Sentence {i}." for i in range(3000))
    texts = [None, "", "One. Two.", "One. Two.", "日本。😀! Next one?\nlast", long, long.replace("7.", "8."), "a\n\na\na"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    result, rows = found(spark, str(tmp_path))
    assert result == expected(enumerate(texts))
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[0] == prints[1] and prints[2] == prints[3] and len(set(prints.values())) == 6


def test_repeated_rows_and_empty_tables(spark):
    frames.ready(spark)
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in sketches.with_next(documents).collect()} == {
        (None, "c", "a", 1), (1, "a", "b", 2), (2, "b", "c", 1)}
    assert sketches.with_next(documents.limit(0)).count() == 0


def test_peeling_gives_the_differing_hashes_or_leaves_cells(spark):
    lines = [f"line {i}" for i in range(40)]
    table = spark.createDataFrame([("\n".join(lines[:36]), "\n".join(lines[3:38])), ("\n".join(lines), "")],
                                  "a string, b string")
    left, right = (sketches.part_hashes(F.col(c)) for c in "ab")
    peeled = sketches.peel(sketches.subtract(sketches.sketch(left), sketches.sketch(right)))
    near, far = table.select(left.alias("a"), right.alias("b"), peeled.alias("peeled")).collect()
    assert {(1, k) for k in set(near.a) - set(near.b)} | {(-1, k) for k in set(near.b) - set(near.a)} == {
        tuple(p) for p in near.peeled.found}
    assert len(near.peeled.found) == 5 and all(tuple(c) == (0, 0) for c in near.peeled.cells)
    assert any(c.n for c in far.peeled.cells)   # 40 hashes don't fit; larger sketches are needed
