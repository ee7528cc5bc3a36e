"""Operators on texts against brute force, exact round trips and held-out labels."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from retainwise.llm import decontaminate, duplicates, frames, licenses, lines, pieces, quality, toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(pieces.default_model_file())


def test_pieces_equal_the_library_without_dropout(vocabulary, odd_texts):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_file())
    texts = [t for t in odd_texts.to_pylist() if t is not None and "▁" not in t] + ["  two  spaces", "aaaa" * 99]
    assert vocabulary.encode(pa.array(texts), 1, 0.0).to_pylist() == model.encode(texts)


def test_long_words_are_merged_whole(vocabulary, monkeypatch):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_file())
    texts = ["=" * n for n in (4000, 4096, 5000, 9001)] + ["ab" * 3000 + "-" * 4999 + "x" * 5001]
    assert vocabulary.encode(pa.array(texts), 1, 0.0).to_pylist() == model.encode(texts)
    varied = vocabulary.encode(pa.array(texts), 1, 0.1)
    assert vocabulary.decode(varied).to_pylist() == texts
    # both ways of merging skip the same merges
    short = pa.array(["=" * 300 + " internationalisation " * 5, "-" * 77])
    side_by_side = vocabulary.encode(short, 5, 0.3)
    monkeypatch.setattr(pieces, "LONG_WORD", 1)
    assert vocabulary.encode(short, 5, 0.3).equals(side_by_side)


def test_dropout_is_seeded_varied_and_lossless(vocabulary, odd_texts):
    first, again, other = (vocabulary.encode(odd_texts, seed, 0.2) for seed in (1, 1, 2))
    assert first.equals(again) and not first.equals(other)
    for found in (first, other):
        assert vocabulary.decode(found).to_pylist() == odd_texts.to_pylist()
    assert vocabulary.encode(pa.array([], pa.string()), 1, 0.2).to_pylist() == []


def test_every_occurrence_of_a_word_varies_by_itself(vocabulary):
    text = " ".join(["international"] * 3000)
    first, second = vocabulary.encode(pa.array([text, text]), 1, 0.3, np.array([1, 2])).to_pylist()
    assert first != second
    found = "".join(f"|{i}" if vocabulary.texts[i][:1] != b" " else f" {i}" for i in first).split()
    assert len(found) == 3000 and len(set(found)) > 20
    # a word of one merge is split in one place of ten
    whole = vocabulary.encode(pa.array(["a"]), 1, 0.0).to_pylist()[0]
    pieces_of_a = vocabulary.encode(pa.array([" ".join("a" * 5000)]), 1, 0.1).to_pylist()[0]
    assert len(whole) == 1 and 0.08 < 1 - pieces_of_a.count(whole[0]) / 5000 < 0.12


def brute_hits(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        wanted = words(passage)
        size = min(10, len(wanted))
        for k in range(len(wanted) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == wanted[k:k + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(own), hit, sorted(found)


@pytest.mark.parametrize("part_chars", [16_000_000, 60])
def test_benchmark_passages(spark, corpus, part_chars):
    long = " ".join(f"w{i}" for i in range(24))
    items = [(1, long), (2, "short item"), (3, "..."), (4, None), (5, "lone"), (2, "other text"), (None, "w1 w2")]
    texts = [None, "", long.upper(), "x " + " ".join(long.split()[3:14]) + " y short, ITEM", "lone", "w1 w2 w3",
             ("z " * 600) + long, "short item short item", "other text lone"]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    hits = decontaminate.benchmark_hits(benchmark, F.col("text"), part_chars)
    for row in corpus(texts).select("text", hits.alias("h")).collect():
        n, hit, found = brute_hits(row.text, [i for i in items if i[0] is not None])
        covered = {w for s in row.h.spans for w in range(s.first, s.last + 1)}
        assert (row.h.n_words, covered, sorted(row.h["items"])) == (n, hit, found)


def test_license_phrases_and_edited_notices(corpus):
    texts = [None, "", "The MIT, License. mit license", "xmit license",
             "Permision is hereby granted, free of charge to any persom obtaining a copy of", "CC-BY 4.0"]
    rows = corpus(texts).select(licenses.license_hits(F.col("text")).alias("h")).collect()
    assert [[(p.label, p.first) for p in r.h.phrases] for r in rows] == [
        [], [], [("mit", 1), ("mit", 3)], [], [], [("cc-by", 0)]]
    notice, = rows[4].h.notices
    assert (notice.label, notice["first"], notice["last"], notice.edits) == ("mit", 0, 12, 2)


def test_boilerplate_lines(corpus):
    texts = ["top\nown 0\n\n", "top\nown 1", "own 2\ntop\ntop", "two", "two", None, "", "top"]
    found = lines.remove_boilerplate(corpus(texts, ["a", "b", "c", "a", "b", "a", "b", None]))
    got = {r.doc_id: (r.text, r.n_removed) for r in found.collect()}
    assert got == {0: ("top\nown 0\n\n", 0), 1: ("own 1", 1), 2: ("own 2", 2), 3: ("two", 0), 4: ("two", 0),
                   5: (None, 0), 6: ("", 0), 7: ("", 1)}


def test_near_duplicates_against_brute_force(spark, corpus):
    base = [f"t{i}" for i in range(120)]
    texts = [" ".join(base)]
    for k in range(12):   # copies that differ from each other more than from the first text
        changed = list(base)
        changed[9 * k + 2] = f"new{k}"
        changed[(9 * k + 60) % 120] = f"other{k}"
        texts.append(" ".join(changed))
    texts += [" ".join(base), None, "", "a b", "A  b", "a b c", "x " * 400]

    def shingles(text):
        own = words(text, r"[^\x20\x09-\x0D]+")
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, first in enumerate(sets):
            for b, second in enumerate(sets):
                if first and second and 100 * len(first & second) >= 75 * len(first | second):
                    group[a] = group[b] = min(group[a], group[b])
    rows = duplicates.near_duplicates(corpus(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


@pytest.mark.parametrize("side_documents", [duplicates.SIDE_DOCUMENTS, 64])
def test_near_duplicates_within_a_template(corpus, monkeypatch, side_documents):
    monkeypatch.setattr(duplicates, "SIDE_DOCUMENTS", side_documents)
    template = [f"t{i}" for i in range(724)]
    texts = []
    # made-up pages: 720 template shingles of 1000 in all pairs, 760 or 740 with the partner
    for pair in range(150):
        shared = 40 if pair % 3 else 20
        own = (1000 - 720 - shared) // 2
        texts += [" ".join(template + [f"s{pair}.{i}" for i in range(shared)]
                           + [f"o{pair}.{page}.{i}" for i in range(own)]) for page in range(2)]
    found = {r.doc_id: r.component_id for r in duplicates.near_duplicates(corpus(texts)).collect()}
    assert found == {i: i - i % 2 if i // 2 % 3 else i for i in range(len(texts))}


@pytest.mark.parametrize("job,label,least", [(toxicity.score_documents, "toxic", 0.9),
                                             (quality.score_documents, "quality", 0.9)])
def test_held_out_accuracy(spark, job, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    right = scored.where(F.col(label).isNotNull()).agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right > least


@pytest.mark.parametrize("fit,label", [(toxicity.fit, "toxic"), (quality.fit, "quality")])
def test_classifiers_without_labels(spark, corpus, odd_texts, fit, label):
    none = spark.createDataFrame([], f"doc_id bigint, {label} int")
    for texts in (odd_texts.to_pylist(), []):
        assert set(fit(corpus(texts), none).scores(odd_texts).tolist()) == {0.5}


def test_pipeline_stages_on_odd_and_empty_tables(spark, odd_dir, corpus):
    frames.ready(spark)
    given = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("label", F.lit("clash"))
    for docs in (given, given.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, odd_dir)
            if name != "token ids":
                assert kept.columns == docs.columns
                docs = kept.checkpoint()
        assert kept.where(~F.col("decodes")).count() == 0
