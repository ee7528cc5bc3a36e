"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

Every run of ten consecutive words of a benchmark item is a pattern; an item
with fewer words is one shorter pattern.  All patterns of a length share a shift
table keyed by word pairs: it tells how far the search can move on without
missing an occurrence.  Where the shift is zero, the patterns that end in this
pair form the bucket to compare with, word by word.  Texts are cut into stretches
that are searched side by side, each step being one array operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm import frames
from retainwise.llm.words import ALPHANUMERIC, mix, tokenize

WINDOW = 10
# Words whose search runs side by side within a text.
STRETCH = 256
# Benchmark text searched for at once.  A larger benchmark is searched in parts
# of about this size, so the tables sent to executors stay bounded.
PART_CHARS = 16_000_000

HITS = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>>"


def _pair_hashes(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + last)


@dataclass
class PatternSet:
    """Patterns of one length with their shift table and suffix buckets."""

    patterns: np.ndarray   # distinct patterns in suffix order, one row of word hashes each
    suffixes: np.ndarray   # sorted hash of each pattern's last word pair
    shifts: np.ndarray     # words to move on, by the low bits of a pair's hash
    first_item: np.ndarray
    items: np.ndarray      # pattern i occurs in items[first_item[i] : first_item[i + 1]]

    @classmethod
    def build(cls, patterns: np.ndarray, items: np.ndarray) -> PatternSet:
        distinct, inverse = np.unique(patterns, axis=0, return_inverse=True)
        size = distinct.shape[1]
        ends = [cls._ending_pair(distinct, at) for at in range(min(1, size - 1), size)]
        order = np.argsort(ends[-1], kind="stable")
        slots = 1 << max(10, int(8 * len(distinct) * len(ends)).bit_length())
        shifts = np.full(slots, len(ends), np.int16)
        for moves, hashes in zip(range(len(ends) - 1, -1, -1), ends, strict=True):
            shifts[hashes & np.uint64(slots - 1)] = moves
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        links = np.unique(np.column_stack([rank[inverse.ravel()], items]), axis=0)
        return cls(distinct[order], ends[-1][order], shifts,
                   np.searchsorted(links[:, 0], np.arange(len(order) + 1)), links[:, 1])

    @staticmethod
    def _ending_pair(words: np.ndarray, at: int) -> np.ndarray:
        return _pair_hashes(words[:, at - 1] if at else np.zeros(len(words), np.uint64), words[:, at])

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(last word, pattern) of every occurrence in texts holding the words first[i]:first[i+1]."""
        size = self.patterns.shape[1]
        position, limit = self._stretches(first, size)
        found = []
        mask = np.uint64(len(self.shifts) - 1)
        while len(position):
            before = hashes[position - 1] if size > 1 else np.zeros(len(position), np.uint64)
            pairs = _pair_hashes(before, hashes[position])
            shift = self.shifts[pairs & mask]
            stop = shift == 0
            if stop.any():
                found.append((position[stop], pairs[stop]))
            position = position + np.maximum(shift, 1)
            going = position < limit
            position, limit = position[going], limit[going]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self._compare(hashes, *map(np.concatenate, zip(*found, strict=True)))

    @staticmethod
    def _stretches(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = first[:-1] + size - 1, first[1:]
        counts = np.maximum(-(-(end - start) // STRETCH), 0)
        text = np.repeat(np.arange(len(start)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        position = start[text] + nth * STRETCH
        return position, np.minimum(position + STRETCH, end[text])

    def _compare(self, hashes: np.ndarray, last: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.searchsorted(self.suffixes, pairs), np.searchsorted(self.suffixes, pairs, side="right")
        counts = high - low
        last = np.repeat(last, counts)
        pattern = np.arange(len(last)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        size = self.patterns.shape[1]
        for k in range(size):
            same = hashes[last - size + 1 + k] == self.patterns[pattern, k]
            last, pattern = last[same], pattern[same]
        return last, pattern


@dataclass
class Matcher:
    """All patterns of a part of the benchmark, by length, and the items' ids."""

    sets: list[PatternSet]
    item_ids: np.ndarray

    @classmethod
    def build(cls, items: pa.Table) -> Matcher:
        by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        ids, item = np.unique(np.asarray(items["item_id"].to_pylist(), dtype=str), return_inverse=True)
        for block in tokenize(items["text"], ALPHANUMERIC):
            for row, (start, end) in enumerate(zip(block.first[:-1], block.first[1:], strict=True)):
                size = min(WINDOW, end - start)
                if size:
                    windows = np.lib.stride_tricks.sliding_window_view(block.hashes[start:end], size)
                    owner = np.full(len(windows), item[block.rows.start + row])
                    by_length.setdefault(int(size), []).append((windows, owner))
        return cls([PatternSet.build(*map(np.concatenate, zip(*found, strict=True)))
                    for _, found in sorted(by_length.items())], ids)

    def hits(self, texts: pa.Array) -> list[dict]:
        """Per text: its number of words, the covered word spans and the items found."""
        rows = []
        for block in tokenize(texts, ALPHANUMERIC):
            edges = np.zeros(len(block.hashes) + 1, np.int64)
            pairs = []
            for patterns in self.sets:
                last, pattern = patterns.search(block.hashes, block.first)
                np.add.at(edges, last - patterns.patterns.shape[1] + 1, 1)
                np.add.at(edges, last + 1, -1)
                counts = patterns.first_item[pattern + 1] - patterns.first_item[pattern]
                at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                items = patterns.items[at + np.repeat(patterns.first_item[pattern], counts)]
                text = np.searchsorted(block.first, np.repeat(last, counts), side="right") - 1
                pairs.append(np.column_stack([text, items]))
            found = [{"n_words": int(n), "spans": [], "items": []} for n in np.diff(block.first)]
            for text, item in np.unique(np.concatenate(pairs), axis=0) if pairs else []:
                found[text]["items"].append(str(self.item_ids[item]))
            self._add_spans(found, np.cumsum(edges[:-1]) > 0, block.first)
            rows += found
        return rows

    @staticmethod
    def _add_spans(found: list[dict], covered: np.ndarray, first: np.ndarray) -> None:
        inner = first[1:-1][first[1:-1] < len(covered)]
        starts, ends = covered.copy(), covered.copy()
        starts[1:] &= ~covered[:-1]
        starts[inner] |= covered[inner]
        ends[:-1] &= ~covered[1:]
        before = inner[inner > 0] - 1
        ends[before] |= covered[before]
        for start, end in zip(np.flatnonzero(starts), np.flatnonzero(ends), strict=True):
            text = int(np.searchsorted(first, start, side="right")) - 1
            found[text]["spans"].append({"first": int(start - first[text]), "last": int(end - first[text])})


def _merged(spans: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["first"], s["last"])):
        if merged and span["first"] <= merged[-1]["last"] + 1:
            merged[-1]["last"] = max(merged[-1]["last"], span["last"])
        else:
            merged.append(dict(span))
    return merged


def _search_column(text: Column, matcher: Matcher, earlier: Column | None) -> Column:
    """The hits of one part of the benchmark, joined with those of the parts before it."""
    kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())),
                      ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])

    def as_column(rows: list[dict]) -> pa.Array:
        found = pa.array(rows, kind)
        return pa.StructArray.from_arrays([found.field(n) for n in ("n_words", "spans", "items")],
                                          ["n_words", "spans", "items"])

    if earlier is None:
        return F.arrow_udf(lambda texts: as_column(matcher.hits(texts)), HITS)(text)

    def search_further(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = matcher.hits(texts)
        for row, old in zip(rows, before.to_pylist(), strict=True):
            row["spans"] = _merged(row["spans"] + old["spans"])
            row["items"] = sorted({*row["items"], *old["items"]})
        return as_column(rows)
    search_further.__annotations__ = {"texts": pa.Array, "before": pa.Array, "return": pa.Array}
    return F.arrow_udf(search_further, HITS)(text, earlier)


def benchmark_hits(benchmark: DataFrame, text: Column, part_chars: int = PART_CHARS) -> Column:
    """A column with a text's number of words, the word spans that repeat the benchmark,
    and the ids (as strings) of the items found.

    `benchmark` holds (item_id, text).  Items without id or without words are
    never found; items that share an id count as one.  A null text has no words.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    parts = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars) + 1
    hits = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        hits = _search_column(text, Matcher.build(chosen.toArrow()), hits)
    return hits


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, and how many items it holds."""
    frames.ready(spark)
    documents = frames.read(spark, data_dir, "documents")
    found = documents.select("doc_id", benchmark_hits(frames.read(spark, data_dir, "benchmark"),
                                                      F.col("text")).alias("hits"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", F.col("hits.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("hits.items")).cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
