"""License mentions in texts: exact phrases, and short notices with a bounded number of edits.

A notice that may differ in k characters is cut into k + 1 pieces.  Whatever the
edits, one piece must occur unchanged, so only places around an unchanged piece
are candidates.  The regex library's bounded-error matching then decides them and
tells where the notice stands.  Texts are compared in lower case, with one space
between words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm import frames
from retainwise.llm.words import ALPHANUMERIC, Words, hash_word, tokenize

# Phrases that mark a license wherever their words stand side by side.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of the usual short notices of public licenses.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "subject to the terms of the mozilla public license": "mpl",
    "free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
}
# Characters of a notice for each edit allowed.
CHARACTERS_PER_EDIT = 15

HITS = ("struct<n_words: bigint, phrases: array<struct<label: string, first: bigint, last: bigint>>, "
        "notices: array<struct<label: string, first: bigint, last: bigint, edits: int, text: string>>>")
_SPAN = [("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]
_HITS = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(pa.struct(_SPAN))),
                   ("notices", pa.list_(pa.struct([*_SPAN, ("edits", pa.int32()), ("text", pa.string())])))])


@dataclass
class Notice:
    text: str
    label: str

    @property
    def edits(self) -> int:
        return len(self.text) // CHARACTERS_PER_EDIT

    def pieces(self) -> list[tuple[int, bytes]]:
        """(offset, piece) of edits + 1 parts of nearly equal length."""
        cuts = [round(i * len(self.text) / (self.edits + 1)) for i in range(self.edits + 2)]
        return [(a, self.text[a:b].encode()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def pattern(self) -> "regex.Pattern":
        return regex.compile(f"(?b)(?:{regex.escape(self.text, special_only=True)}){{e<={self.edits}}}")


class LicenseScanner:
    """Finds phrases and notices in text columns."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.phrases = [([np.uint64(hash_word(w)) for w in phrase.split()], label) for phrase, label in phrases.items()]
        self.notices = [Notice(text, label) for text, label in notices.items()]

    def hits(self, texts: pa.Array) -> pa.Array:
        patterns = [notice.pattern() for notice in self.notices]
        rows = []
        for block in tokenize(texts, ALPHANUMERIC):
            found = [{"n_words": int(n), "phrases": [], "notices": []} for n in np.diff(block.first)]
            self._phrase_places(block, found)
            self._notice_places(block, patterns, found)
            rows += found
        return pa.array(rows, _HITS)

    def _phrase_places(self, block: Words, found: list[dict]) -> None:
        for words, label in self.phrases:
            count = len(block.hashes) - len(words) + 1
            here = np.ones(max(count, 0), bool)
            for k, word in enumerate(words):
                here &= block.hashes[k:k + len(here)] == word
            for at in np.flatnonzero(here).tolist():
                text = int(np.searchsorted(block.first, at, side="right")) - 1
                if at + len(words) <= block.first[text + 1]:
                    start = at - int(block.first[text])
                    found[text]["phrases"].append({"label": label, "first": start, "last": start + len(words) - 1})

    def _notice_places(self, block: Words, patterns: list, found: list[dict]) -> None:
        joined, starts = _spaced(block)
        for notice, pattern in zip(self.notices, patterns, strict=True):
            # a notice stands in the text that holds its unchanged piece, even if its own start is missing there
            places = sorted({(int(np.searchsorted(starts, at, side="right")) - 1, at - offset)
                             for offset, piece in notice.pieces() for at in _find_all(joined, piece)})
            done = -1
            for text, place in places:
                low = max(place - notice.edits, int(starts[text]), done)
                high = min(place + len(notice.text) + notice.edits, int(starts[text + 1]))
                match = pattern.search(joined[low:high].decode("latin-1")) if high > low else None
                if match:
                    done = low + match.end()
                    found[text]["notices"].append(
                        self._notice_hit(notice, match, joined[starts[text]:low + match.start()],
                                         joined[low + match.start():done]))

    @staticmethod
    def _notice_hit(notice: Notice, match: "regex.Match", before: bytes, own: bytes) -> dict:
        first = before.count(b" ") + (own[:1] == b" ")
        return {"label": notice.label, "first": first, "last": first + own.strip(b" ").count(b" "),
                "edits": sum(match.fuzzy_counts), "text": own.strip(b" ").decode("utf-8", "replace")}


def _spaced(block: Words) -> tuple[bytes, np.ndarray]:
    """The block's words with one space after each, and where each text begins."""
    sizes = block.ends - block.starts + 1
    ends = np.cumsum(sizes)
    keep = np.repeat(block.starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    letters = np.concatenate([block.data, [32]]).astype(np.uint8)[keep]
    letters[ends - 1] = 32
    return letters.tobytes(), np.concatenate([[0], ends])[block.first]


def _find_all(text: bytes, piece: bytes) -> list[int]:
    found, at = [], text.find(piece)
    while at >= 0:
        found.append(at)
        at = text.find(piece, at + 1)
    return found


def license_hits(text: Column, phrases: dict[str, str] | None = None,
                 notices: dict[str, str] | None = None) -> Column:
    """A column with a text's number of words, its license phrases and its notices.

    Places are word numbers from 0.  A null text has no words and no hits; a
    notice repeated in a text is reported at each place.
    """
    scanner = LicenseScanner(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)

    @F.arrow_udf(HITS)
    def hits(texts: pa.Array) -> pa.Array:
        return scanner.hits(texts)
    return hits(text)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the places of exact phrases and a confidence.

    The score is 1 with an exact phrase, else the share of unchanged characters
    in the best notice, else 0.
    """
    frames.ready(spark)
    found = frames.read(spark, data_dir, "documents").select("doc_id", license_hits(F.col("text")).alias("hits"))
    phrases, notices = F.col("hits.phrases"), F.col("hits.notices")
    closeness = F.transform(notices, lambda n: 1 - n["edits"] / F.greatest(F.length(n["text"]), F.lit(1)))

    def labels(*found: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.concat(*[f["label"] for f in found]))))
    return found.select(
        "doc_id", F.col("hits.n_words").alias("n_words"), F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first"]).alias("first_word"), F.array_max(phrases["first"]).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(phrases, notices).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(
            F.greatest(F.lit(0.0), F.coalesce(F.array_max(closeness), F.lit(0.0)))).alias("score"))
