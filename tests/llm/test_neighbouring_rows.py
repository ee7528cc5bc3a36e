"""Rows that share a key, or stand beside empty texts, keep results of their own."""

import pyarrow as pa

from retainwise.llm import licenses, lines


def test_rows_with_one_key_lose_only_boilerplate(spark, corpus):
    documents = corpus(["boiler\nfirst", "boiler\nown one", "own two\nboiler", "boiler"], ["a", "b", "c", "d"])
    documents = documents.withColumn("doc_id", documents.doc_id.cast("string").substr(1, 1).cast("long"))
    shared = documents.replace({2: 1}, subset=["doc_id"])
    rows = lines.remove_boilerplate(shared).select("doc_id", "text", "n_lines", "n_removed").collect()
    assert sorted(tuple(r) for r in rows) == [
        (0, "boiler\nfirst", 2, 0), (1, "own one", 2, 1), (1, "own two", 2, 1), (3, "", 1, 1)]


def test_a_cut_notice_is_found_beside_empty_texts():
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.NOTICES)
    cut = "censed under the gnu affero general public license"
    for before in (["ordinary text"], ["ordinary text", ""], ["", None, " "], []):
        *others, own = scanner.hits(pa.array([*before, cut, ""], pa.string())).to_pylist()[:len(before) + 1]
        assert "agpl" in {n["label"] for n in own["notices"]}
        assert not any(o["notices"] for o in others)
