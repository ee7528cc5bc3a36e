"""Toxicity scores from a toxic and an ordinary Kneser-Ney word model.

Each class has its own word counts.  A word's probability in a class is its
discounted count plus a share of the class's back-off, which spreads over word
stems by the number of *different* words seen with that stem in the class; both
classes share one pooled stem distribution and one discount mass, so a word that
neither class knows says nothing.  Words seen in few labelled documents are
scored by their stem alone.  A text's evidence is the difference of the two
log-likelihoods per word, over all words and over the telling ones, turned into
a probability by a logistic fit on labelled documents left out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm import frames
from retainwise.llm.logistic import fit_logistic, sigmoid
from retainwise.llm.words import ALPHANUMERIC, Words, prefix_hashes, tokenize

STEM_BYTES = 5
DISCOUNT = 0.75
# Words in fewer labelled documents than this are scored by their stem.
MIN_DOCUMENTS = 4
# Words, and stems, that the broadcast model may hold (12 bytes each); the most
# telling ones stay.
MODEL_ENTRIES = 1_000_000
# A word counts as telling from this log-likelihood ratio on.
TELLING = 1.5
# One labelled document in this many is left out of the counts for calibration.
CALIBRATION_PART = 4

_COUNT_COLUMNS = "word bigint, stem bigint, toxic_docs bigint, toxic bigint, ordinary_docs bigint, ordinary bigint"


@dataclass
class ToxicityModel:
    """Sorted word and stem hashes with their log-likelihood ratios, and the calibration."""

    words: np.ndarray
    word_ratios: np.ndarray
    stems: np.ndarray
    stem_ratios: np.ndarray
    weights: np.ndarray

    def evidence(self, words: Words) -> np.ndarray:
        """Per text: mean ratio, telling ratio per word, and telling ratio in all (damped)."""
        ratios = _look_up(self.stems, self.stem_ratios, prefix_hashes(words, STEM_BYTES), 0.0)
        own = _look_up(self.words, self.word_ratios, words.hashes, np.nan)
        ratios = np.where(np.isnan(own), ratios, own)
        telling = np.where(ratios >= TELLING, ratios, 0.0)
        counts = np.diff(words.first)
        per_text = np.zeros((len(counts), 3))
        for column, values in enumerate((ratios, telling)):
            sums = np.concatenate([[0.0], np.cumsum(values)])
            per_text[:, column] = sums[words.first[1:]] - sums[words.first[:-1]]
        total = per_text[:, 1].copy()
        per_text[:, :2] /= np.maximum(counts, 1)[:, None]
        per_text[:, 1] = np.log1p(100 * per_text[:, 1])
        per_text[:, 2] = np.log1p(total)
        return per_text

    def scores(self, texts: pa.Array) -> np.ndarray:
        parts = [sigmoid(self.evidence(block), self.weights) for block in tokenize(texts, ALPHANUMERIC)]
        return np.concatenate(parts) if parts else np.zeros(0)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of texts: each word with its class counts."""
    for batch in batches:
        labels = np.asarray(batch.column("label"))
        for block in tokenize(batch.column("text"), ALPHANUMERIC):
            text = np.repeat(np.arange(len(block.first) - 1), np.diff(block.first))
            order = np.lexsort((text, block.hashes))
            hashes, text = block.hashes[order], text[order]
            if not len(hashes):
                continue
            new_word = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            new_document = new_word | np.concatenate([[True], text[1:] != text[:-1]])
            at, toxic = np.flatnonzero(new_word), labels[block.rows][text] == 1
            counts = [np.add.reduceat(v.astype(np.int64), at)
                      for v in (new_document & toxic, toxic, new_document & ~toxic, ~toxic)]
            stems = prefix_hashes(block, STEM_BYTES)[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), pa.array(stems[at].view(np.int64)), *map(pa.array, counts)],
                names=["word", "stem", "toxic_docs", "toxic", "ordinary_docs", "ordinary"])


def word_counts(labelled: DataFrame) -> DataFrame:
    """Word counts by class over all texts of (text, label)."""
    counted = labelled.select("text", "label").mapInArrow(_count_words, _COUNT_COLUMNS)
    return counted.groupBy("word", "stem").agg(
        *[F.sum(c).alias(c) for c in ("toxic_docs", "toxic", "ordinary_docs", "ordinary")])


def _smoothed(count: Column, total: float, backoff: Column, mass: float) -> Column:
    return F.greatest(count - DISCOUNT, F.lit(0.0)) / total + mass * backoff


def class_ratios(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log-likelihood ratios (toxic over ordinary) of frequent words and of stems."""
    stems = counts.groupBy("stem").agg(
        F.sum((F.col("toxic") > 0).cast("long")).alias("toxic_words"),
        F.sum((F.col("ordinary") > 0).cast("long")).alias("ordinary_words"),
        F.sum(F.col("toxic") + F.col("ordinary")).alias("occurrences"),
        F.sum(F.col("toxic_docs") + F.col("ordinary_docs")).alias("documents"))
    names = ["toxic_words", "ordinary_words"]
    found = stems.agg(*[F.sum(c) for c in names], *[F.sum((F.col(c) > 0).cast("long")) for c in names]).first()
    toxic, ordinary, toxic_stems, ordinary_stems = [float(v or 1) for v in found]
    mass = DISCOUNT * (toxic_stems + ordinary_stems) / (toxic + ordinary)
    pooled = (F.col("toxic_words") + F.col("ordinary_words")) / (toxic + ordinary)
    stems = (stems.withColumn("toxic_p", _smoothed(F.col("toxic_words"), toxic, pooled, mass))
             .withColumn("ordinary_p", _smoothed(F.col("ordinary_words"), ordinary, pooled, mass)))
    found = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    toxic_total, ordinary_total = [float(v or 1) for v in found]
    word_mass = DISCOUNT * (toxic + ordinary) / (toxic_total + ordinary_total)
    frequent = counts.where(F.col("toxic_docs") + F.col("ordinary_docs") >= MIN_DOCUMENTS)
    share = (F.col("toxic") + F.col("ordinary")) / F.col("occurrences")
    words = frequent.join(stems, "stem").select(
        F.col("word").alias("key"), (F.col("toxic_docs") + F.col("ordinary_docs")).alias("documents"),
        F.log(_smoothed(F.col("toxic"), toxic_total, F.col("toxic_p") * share, word_mass)
              / _smoothed(F.col("ordinary"), ordinary_total, F.col("ordinary_p") * share, word_mass)).alias("ratio"))
    stems = stems.where(F.col("documents") >= MIN_DOCUMENTS).select(
        F.col("stem").alias("key"), "documents", F.log(F.col("toxic_p") / F.col("ordinary_p")).alias("ratio"))
    return words, stems


def _table(ratios: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    telling = F.abs("ratio") * F.sqrt("documents")
    rows = ratios.orderBy(telling.desc(), "key").limit(MODEL_ENTRIES).select("key", "ratio").toArrow()
    keys, values = np.asarray(rows["key"]).view(np.uint64), np.asarray(rows["ratio"])
    order = np.argsort(keys)
    return keys[order], values[order].astype(np.float32)


def fit(documents: DataFrame, labels: DataFrame,
        max_labelled: int = frames.MAX_LABELLED_ROWS) -> ToxicityModel:
    """Fit on the documents that `labels` (doc_id, toxic) marks.

    Texts with few labels, or with labels of one class only, give a model that
    scores every text by the share of toxic labels (0.5 without any label).
    """
    sample = frames.labelled_sample(labels, "toxic", max_labelled)
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    left_out = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_PART)) == 0
    counts = word_counts(labelled.where(~left_out)).checkpoint()
    model = ToxicityModel(*_table(class_ratios(counts)[0]), *_table(class_ratios(counts)[1]), np.zeros(4))

    @F.arrow_udf("struct<a: double, b: double, c: double>")
    def evidence(texts: pa.Array) -> pa.Array:
        found = [model.evidence(block) for block in tokenize(texts, ALPHANUMERIC)]
        found = np.concatenate(found) if found else np.zeros((0, 3))
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], ["a", "b", "c"])

    rows = labelled.where(left_out).select(evidence("text").alias("e"), "label").select("e.*", "label").toPandas()
    model.weights = fit_logistic(rows[["a", "b", "c"]].to_numpy(), rows["label"].to_numpy())
    return model


def toxicity(model: ToxicityModel) -> "callable":
    """A column function: probability that a text is toxic; null texts count as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())
    return score


def training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~frames.held_out(F.col("doc_id")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    frames.ready(spark)
    documents = frames.read(spark, data_dir, "documents")
    model = fit(documents, training_labels(frames.read(spark, data_dir, "labels")))
    score = toxicity(model)
    return (documents.select("doc_id", frames.held_out(F.col("doc_id")).alias("held_out"),
                             score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
