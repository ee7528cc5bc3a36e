"""Collocations: phrases whose words stand together far more often than chance puts them.

Texts are read three times, and only fingerprints travel until the end:

1. Prefix polynomials over the bytes of a text give every word's hash, and those of its words every phrase's, as
   differences of two prefixes.  Words and word pairs are counted by fingerprint.
2. A longer phrase can only be frequent if all its word pairs are.  Phrases that pass this test, made with a bitmap
   of the frequent pairs, are counted by fingerprint.  The bitmap has a fixed largest size; where it is crowded,
   more phrases are counted than need be, but none is lost.
3. Fingerprints can collide.  Therefore the occurrences whose fingerprint is frequent are read again, in place, and
   counted by their text.  Only these phrases are ever written out as strings.

Everything is counted within one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainwise.llm import frames
from retainwise.llm.words import Words, mix, sequence_hashes, tokenize

LONGEST = 5
MIN_COUNT = 100
BEST = 2000
# A phrase is dropped when a longer one covers at least this percentage of its occurrences.
COVERED = 100

# Pieces end at these characters, words also at blanks and tabs.
_codes = np.arange(256)
_BREAKS = np.isin(_codes, [*b".,;:!?", *range(0x0A, 0x0E)])
_WORD = ~(_BREAKS | np.isin(_codes, [0x20, 0x09]))

# Counts up to this size are sent to every executor; larger ones are joined by shuffling.
BROADCAST_BYTES = 64 << 20
# Fingerprints a task gathers before it sums them up and hands them on.
_GATHERED = 1 << 22
# log2 of the bits in a bitmap of fingerprints: for each fingerprint 64 bits, within these bounds (32 MB at most).
_BITMAP_BITS = (16, 28)


class Bitmap:
    """A set of fingerprints by one bit each; it may hold others too, but misses none."""

    def __init__(self, bits: int, words: np.ndarray, values: np.ndarray):
        self.bits = bits
        self.table = np.zeros(1 << (bits - 6), np.uint64)
        self.table[words] = values

    @classmethod
    def of(cls, prints: DataFrame) -> Bitmap:
        """The bitmap of a stored table of fingerprints (`print`)."""
        least, most = _BITMAP_BITS
        bits = min(max(int(prints.count()).bit_length() + 6, least), most)
        place = F.shiftrightunsigned("print", 64 - bits)
        found = (prints.groupBy(F.shiftright(place, 6).alias("word"))
                 .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - bits}) & 63 as int))"))
                      .alias("value")).toArrow())
        return cls(bits, np.asarray(found["word"]), np.asarray(found["value"]).view(np.uint64))

    def holds(self, prints: np.ndarray) -> np.ndarray:
        place = prints >> np.uint64(64 - self.bits)
        return (self.table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _joined(words: Words) -> np.ndarray:
    """For each word but the last: whether the next one follows it in the same piece of the same text."""
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[words.data])])
    joined = breaks[words.starts[1:]] == breaks[words.ends[:-1]]
    firsts = words.first[1:-1]
    joined[firsts[(firsts > 0) & (firsts < len(words.starts))] - 1] = False
    return joined


def _phrases(words: Words, langs: np.ndarray, lengths: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length: the length, the first word of every phrase within a piece, and the phrases' fingerprints."""
    salt = np.repeat(langs[words.rows], np.diff(words.first))
    joined = _joined(words) if len(words.starts) else np.zeros(0, bool)
    for length in lengths:
        count = len(words.starts) - length + 1
        if count <= 0:
            return
        whole = reduce(np.logical_and, [joined[k:k + count] for k in range(length - 1)], np.ones(count, bool))
        at = np.flatnonzero(whole)
        yield length, at, mix(sequence_hashes(words.hashes, length)[at] ^ salt[at])


def _lang_hashes(column: pa.ChunkedArray) -> np.ndarray:
    """One 64-bit value per row that depends on its language only."""
    found = column.combine_chunks().dictionary_encode()
    names = pa.array([f"{name}\n" for name in found.dictionary.to_pylist()], pa.string())
    hashes = [block.hashes for block in tokenize(names, np.ones(256, bool))]
    return np.concatenate([np.zeros(0, np.uint64), *hashes])[np.asarray(found.indices)]


def _supported(length: int, at: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Whether every word pair of the phrases that start at `at` is marked in `pairs` (by first word)."""
    return reduce(np.logical_and, [pairs[at + k] for k in range(length - 1)], np.ones(len(at), bool))


def _marked_pairs(words: Words, langs: np.ndarray, frequent: Bitmap) -> np.ndarray:
    marked = np.zeros(len(words.starts) + LONGEST, bool)
    for _, at, prints in _phrases(words, langs, range(2, 3)):
        marked[at[frequent.holds(prints)]] = True
    return marked


def _frequent_prints(texts: DataFrame, lengths: range, min_count: int, pairs: Bitmap | None = None) -> DataFrame:
    """Fingerprints (`print`) of the phrases of these lengths that occur `min_count` times or more."""
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0

        def summed() -> pa.RecordBatch:
            prints, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *gathered]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(counts)], ["print", "n"])

        for table in tables:
            langs = _lang_hashes(pa.chunked_array([table["lang"]]))
            for words in tokenize(table["text"], _WORD):
                marked = None if shared.value is None else _marked_pairs(words, langs, shared.value)
                for length, at, prints in _phrases(words, langs, lengths):
                    gathered.append(prints if marked is None else prints[_supported(length, at, marked)])
                    size += len(gathered[-1])
                if size >= _GATHERED:
                    yield summed()
                    gathered, size = [], 0
        yield summed()

    return (texts.mapInArrow(count, "print bigint, n bigint").groupBy("print").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count).select("print").checkpoint())


def _slices(spaced: tuple[np.ndarray, np.ndarray], at: np.ndarray, length: int) -> pa.Array:
    """The phrases that start at the words `at`, with one space between words."""
    letters, bounds = spaced
    sizes = bounds[at + length] - bounds[at] - 1
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    taken = letters[np.repeat(bounds[at] - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(taken))


def _spaced(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes with one space after each, and where each word begins there."""
    sizes = words.ends - words.starts + 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    places = np.repeat(words.starts - bounds[:-1], sizes) + np.arange(bounds[-1])
    letters = np.append(words.data, 32).astype(np.uint8)[places]
    letters[bounds[1:] - 1] = 32
    return letters, bounds


def _count_texts(texts: DataFrame, pairs: Bitmap, frequent: Bitmap) -> DataFrame:
    """(lang, phrase, f): exact counts, by their text, of all phrases whose fingerprint is in `frequent`.

    The empty phrase counts the words of the language.
    """
    shared = texts.sparkSession.sparkContext.broadcast((pairs, frequent))

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, frequent = shared.value
        for table in tables:
            langs, names = _lang_hashes(pa.chunked_array([table["lang"]])), table["lang"].dictionary_encode()
            lang_of, names = np.asarray(names.indices).astype(np.int64), names.dictionary
            for words in tokenize(table["text"], _WORD):
                word_lang = np.repeat(lang_of[words.rows], np.diff(words.first))
                marked, spaced = _marked_pairs(words, langs, pairs), _spaced(words)
                n_words = np.bincount(word_lang, minlength=len(names))
                found = [(np.arange(len(names)), pa.array([""] * len(names), pa.large_string()), n_words)]
                for length, at, prints in _phrases(words, langs, range(1, LONGEST + 1)):
                    if length > 2:
                        kept = _supported(length, at, marked)
                        at, prints = at[kept], prints[kept]
                    at = at[frequent.holds(prints)]
                    # phrases are told apart by their text here, not by their hash
                    phrases = _slices(spaced, at, length).dictionary_encode()
                    keys = np.asarray(phrases.indices).astype(np.int64) * len(names) + word_lang[at]
                    keys, n = np.unique(keys, return_counts=True)
                    found.append((keys % len(names), phrases.dictionary.take(pa.array(keys // len(names))), n))
                rows, phrases, counts = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(np.concatenate(rows))), pa.concat_arrays(phrases).cast(pa.string()),
                     pa.array(np.concatenate(counts).astype(np.int64))], ["lang", "phrase", "f"])

    return texts.mapInArrow(count, "lang string, phrase string, f bigint").groupBy("lang", "phrase").agg(
        F.sum("f").alias("f"))


def phrase_counts(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, f) of all phrases of 1 to 5 words that occur `min_count` times or more in a language.

    The empty phrase holds the number of all words of the language.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    short = _frequent_prints(texts, range(1, 3), min_count)
    pairs = Bitmap.of(short)
    longer = _frequent_prints(texts, range(3, LONGEST + 1), min_count, pairs)
    counts = _count_texts(texts, pairs, Bitmap.of(short.union(longer)))
    return counts.where((F.col("f") >= min_count) | (F.col("phrase") == "")).checkpoint()


def _lookup(counts: DataFrame) -> DataFrame:
    """The counts, marked for broadcasting if they are small."""
    size = counts.agg(F.sum(F.octet_length("phrase") + F.octet_length("lang") + 32)).first()[0] or 0
    return F.broadcast(counts) if size <= BROADCAST_BYTES else counts


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, best: int = BEST) -> DataFrame:
    """The `best` phrases of 2 to 5 words of every language in `documents` (lang, text), best first.

    With n words in a language, a phrase seen a times and its two parts seen l and r times, the score is
    floor(1000 * a * n / (l * r)), at the cut that makes it lowest (the first of equal ones).  Phrases that a longer
    frequent phrase covers wholly are left out.  Null languages count as `und`, null texts as empty; repeated rows
    count each time.  Returns lang, rank, phrase, a, l, r, n and score; an empty table gives no rows.
    """
    counts = phrase_counts(documents, min_count)
    known, words = _lookup(counts), F.split("phrase", " ")
    candidates = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("f").alias("a"), words.alias("words"))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: part(start, length))))
    covered = (candidates.where(size > 2).select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = (candidates.join(covered, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("a"))))

    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, size - F.col("k")).alias("right"), F.lit("").alias("all"))
    for side, name in (("left", "l"), ("right", "r"), ("all", "n")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.call_function("div", wide["a"] * wide["n"] * 1000, wide["l"] * wide["r"])
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("cut")).select("lang", "phrase", "a", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    frames.ready(spark)
    return collocations(frames.read(spark, data_dir, "documents").select("lang", "text"))
