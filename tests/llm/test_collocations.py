"""Collocations against a plain count of every phrase."""

import os
import re
from collections import Counter

import pytest

from retainwise.llm import collocations, frames


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows, min_count, best):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for length in range(1, 6):
                for i in range(len(words) - length + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + length])] += 1
    out = []
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        longest = Counter()
        for p in candidates:
            for length in range(2, len(p)):
                for i in range(len(p) - length + 1):
                    longest[p[i:i + length]] = max(longest[p[i:i + length]], f[p])
        found = []
        for p in candidates:
            if longest[p] < f[p]:
                score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:best])]
    return sorted(out)


def found(documents, min_count, best):
    return sorted(tuple(r) for r in collocations.collocations(documents, min_count, best).collect())


def test_given_documents_equal_a_plain_count(spark, odd_dir):
    frames.ready(spark)
    documents = frames.read(spark, odd_dir, "documents").select("lang", "text")
    rows = [tuple(r) for r in documents.collect()]
    right = expected(rows, 20, 300)
    assert len(right) > 100
    assert found(documents, 20, 300) == right


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_odd_texts_equal_a_plain_count(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(collocations, "BROADCAST_BYTES", broadcast_bytes)
    frames.ready(spark)
    rows = [("en", "New  York\tcity. new york, NEW YORK"), ("en", None), ("en", ""), (None, "a a a a a a\x00 a"),
            ("und", "a a a"), ("EN", "new york"), ("en", "x " * 20_000), ("é", "É日本 é日本! É日本 é日本"), ("é", " \t.,"),
            ("en", "new"), ("en", "york city new york"), ("en", "york city new york")]
    documents = spark.createDataFrame(rows, "lang string, text string")
    for min_count in (1, 2, 3):
        assert found(documents, min_count, 50) == expected(rows, min_count, 50)
    assert found(documents.limit(0), 1, 50) == []


def test_counts_beyond_64_bits_stay_exact(spark, monkeypatch):
    frames.ready(spark)
    n, a = 9 * 10**14, 3 * 10**12 + 7
    rows = [("en", "", n), ("en", "of the", a), ("en", "of", a + 5), ("en", "the", a + 11)]
    monkeypatch.setattr(collocations, "phrase_counts",
                        lambda *_: spark.createDataFrame(rows, "lang string, phrase string, f bigint"))
    assert found(None, 1, 5) == [("en", 1, "of the", a, a + 5, a + 11, n, 1000 * a * n // ((a + 5) * (a + 11)))]
