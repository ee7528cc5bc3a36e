"""Text quality learned from trusted good texts and unlabelled web text.

No text is ever labelled bad.  The model minimises the non-negative unbiased
risk of positive-unlabelled learning: the loss of calling unlabelled texts bad,
less the part that hidden good texts contribute, never taken below zero.  The
share of good texts among the unlabelled ones (the class prior) is estimated
from the data as well.  Texts are described by a few measures of their letters,
symbols, words and repetition; each measure is cut into ranges of equal size
among unlabelled texts, and each range has its own weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm import frames
from retainwise.llm.words import NON_SPACE, Words, mix, text_buffers, tokenize

MEASURES = ["capital_share", "punctuation_share", "symbol_share", "digit_share", "words", "word_length",
            "line_length", "symbol_words", "distinct_words", "repeated_next", "repeated_pairs", "top_word"]
RANGES = 16
# Texts used to fit the model, of each kind (trusted and unlabelled).
MAX_FIT_TEXTS = 20_000

_codes = np.arange(256)
_KINDS = {
    "capital": (_codes >= 65) & (_codes <= 90),
    "letter": ((_codes >= 97) & (_codes <= 122)) | (_codes >= 0xC0),
    "digit": (_codes >= 48) & (_codes <= 57),
    "punctuation": np.isin(_codes, [ord(c) for c in ".,;:!?'\"()-"]),
    "symbol": np.isin(_codes, [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]),
    "line": _codes == 10,
}


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]).astype(float)


def _repeats(keys: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the number of distinct keys, and how often its most frequent one occurs."""
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    if not len(keys):
        return np.zeros(texts), np.zeros(texts)
    at = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])]))
    runs = np.diff(np.concatenate([at, [len(keys)]]))
    most = np.zeros(texts)
    np.maximum.at(most, text[at], runs)
    return np.bincount(text[at], minlength=texts).astype(float), most


def _block_measures(block: Words, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    texts, words = len(block.first) - 1, np.diff(block.first).astype(float)
    count = {kind: _per_text(table[raw], bounds) for kind, table in _KINDS.items()}
    text = np.repeat(np.arange(texts), np.diff(block.first))
    same_text = text[1:] == text[:-1]
    next_same = np.bincount(text[1:][same_text & (block.hashes[1:] == block.hashes[:-1])], minlength=texts)
    pairs = mix(block.hashes[:-1] * np.uint64(3) + block.hashes[1:])[same_text]
    distinct_pairs, _ = _repeats(pairs, text[1:][same_text], texts)
    distinct, most = _repeats(block.hashes, text, texts)
    last = block.data[block.ends - 1]
    odd_end = np.bincount(text[_KINDS["symbol"][last] | (last == ord("!"))], minlength=texts)
    letters = np.maximum(count["capital"] + count["letter"], 1)
    size, some = np.maximum(bounds[1:] - bounds[:-1], 1), np.maximum(words, 1)
    return np.column_stack([
        count["capital"] / letters, count["punctuation"] / size, count["symbol"] / size, count["digit"] / size,
        np.log1p(words), letters / some, np.log1p(words / (count["line"] + 1)), odd_end / some,
        distinct / some ** 0.9, next_same / some, 1 - distinct_pairs / np.maximum(words - 1, 1), most / some])


def measures(texts: pa.Array) -> np.ndarray:
    """One row of MEASURES per text; null and empty texts get zeros throughout."""
    data, offsets = text_buffers(texts)
    rows = [np.zeros((0, len(MEASURES)))]
    for block in tokenize(texts, NON_SPACE):
        bounds = offsets[block.rows.start:block.rows.stop + 1]
        found = _block_measures(block, data[bounds[0]:bounds[-1]], bounds - bounds[0])
        rows.append(np.where((np.diff(block.first) > 0)[:, None], found, 0.0))
    return np.concatenate(rows)


@dataclass
class QualityModel:
    """Range limits of each measure, one weight per range, and the estimated class prior."""

    limits: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return probabilities(in_ranges(measures(texts), self.limits), self.weights)


def in_ranges(rows: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Per row and measure, the number of the weight that its range has."""
    columns = [k * (len(cuts) + 1) + np.searchsorted(cuts, rows[:, k], side="right") for k, cuts in enumerate(limits)]
    return np.column_stack(columns)


def probabilities(ranges: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of being good; the last weight is the intercept."""
    return 1 / (1 + np.exp(-np.clip(weights[ranges].sum(axis=1) + weights[-1], -30, 30)))


def minimise_risk(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1200,
                  rate: float = 0.15, ridge: float = 1e-5) -> np.ndarray:
    """Weights with the least non-negative positive-unlabelled risk under the logistic loss.

    Where the estimated risk of bad texts falls below zero, the step follows
    its reverse gradient instead, which keeps the model from fitting noise.
    """
    size = int(max(good.max(), unlabelled.max())) + 1
    weights = np.zeros(size + 1)
    slope, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p_good, p_open = probabilities(good, weights), probabilities(unlabelled, weights)

        def gradient(rows: np.ndarray, errors: np.ndarray) -> np.ndarray:
            sums = np.bincount(rows.ravel(), np.repeat(errors, rows.shape[1]), minlength=size)
            return np.append(sums, errors.sum()) / len(rows)
        bad_risk = -np.log(1 - p_open + 1e-12).mean() + prior * np.log(1 - p_good + 1e-12).mean()
        as_bad = gradient(unlabelled, p_open) - prior * gradient(good, p_good)
        total = -as_bad if bad_risk < 0 else prior * gradient(good, p_good - 1) + as_bad
        total = total + ridge * np.append(weights[:-1], 0)
        slope, square = 0.9 * slope + 0.1 * total, 0.999 * square + 0.001 * total ** 2
        weights -= rate * (slope / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among unlabelled ones, from scores that rank good texts high.

    Above any score, unlabelled texts are at least as frequent as the good ones
    hidden among them.  The least ratio of the two frequencies, with allowance
    for small counts, is the estimate.
    """
    cuts = np.unique(np.quantile(good, np.linspace(0, 0.95, 96)))
    share_good = np.array([(good >= c).mean() for c in cuts])
    share_open = np.array([(unlabelled >= c).mean() for c in cuts])
    allowance = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(good)) + 1 / np.sqrt(len(unlabelled)))
    best = np.argmin((share_open + allowance) / share_good)
    return float(np.clip(share_open[best] / share_good[best], 0.01, 0.99))


def fit(documents: DataFrame, trusted: DataFrame, max_texts: int = MAX_FIT_TEXTS) -> QualityModel:
    """Fit on the documents named by `trusted` (doc_id) against unlabelled `documents`.

    Both kinds are sampled by key hash when there are more than about
    `max_texts`.  Without trusted or without unlabelled texts every score is 0.5.
    """
    measured = F.arrow_udf(lambda texts: pa.array(list(measures(texts)), pa.list_(pa.float64())), "array<double>")
    trusted = frames.labelled_sample(trusted.select("doc_id", F.lit(1).alias("label")), "label", max_texts)
    total = documents.count()
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(1e6 * min(1, max_texts / max(total, 1)))
    texts = (documents.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left")
             .withColumn("open", chosen).where(F.col("open") | F.col("label").isNotNull()))
    rows = texts.select(measured("text").alias("m"), F.col("label").isNotNull().alias("good"), "open").toArrow()
    if not len(rows):
        return QualityModel(np.zeros((len(MEASURES), 1)), np.zeros(2 * len(MEASURES) + 1), 0.5)
    values = np.array(rows["m"].to_pylist())
    good, unlabelled = (values[np.asarray(rows[c])] for c in ("good", "open"))
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros((len(MEASURES), 1)), np.zeros(2 * len(MEASURES) + 1), 0.5)
    limits = np.quantile(unlabelled, np.linspace(0, 1, RANGES + 1)[1:-1], axis=0).T
    limits = np.column_stack([limits, np.quantile(unlabelled, [0.01, 0.03, 0.97, 0.99], axis=0).T])
    limits.sort(axis=1)
    good, unlabelled = in_ranges(good, limits), in_ranges(unlabelled, limits)
    first = minimise_risk(good[::2], unlabelled[::2], 0.8, steps=200)
    prior = estimate_prior(probabilities(good[1::2], first), probabilities(unlabelled[1::2], first)) if len(good) > 1 else 0.5
    return QualityModel(limits, minimise_risk(good, unlabelled, prior), prior)


def quality(model: QualityModel) -> "callable":
    """A column function: probability that a text is good; null texts count as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())
    return score


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; trusted texts are those labelled good outside the held-out fifth."""
    frames.ready(spark)
    documents = frames.read(spark, data_dir, "documents")
    trusted = frames.read(spark, data_dir, "labels").where((F.col("quality") == 1) & ~frames.held_out(F.col("doc_id")))
    score = quality(fit(documents, trusted))
    return (documents.select("doc_id", frames.held_out(F.col("doc_id")).alias("held_out"),
                             score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
