"""Prepare a text corpus for training: five stages from raw documents to token ids.

    spark-submit corpus_pipeline.py <tables> <output>

reads `documents`, `labels` and `benchmark` from the folder <tables>.  Every stage
takes the documents that the stage before it kept and returns them with the same
columns; the last one returns token ids.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm import decontaminate, duplicates, frames, lines, pieces, toxicity
from retainwise.session import build_session, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic."""
    frames.ready(spark)
    model = toxicity.fit(docs, toxicity.training_labels(frames.read(spark, sf_dir, "labels")))
    return docs.where(toxicity.toxicity(model)("text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sites share; those that held nothing else are dropped."""
    frames.ready(spark)
    cleaned = lines.remove_boilerplate(docs)
    cleaned = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars"))
                                     .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal ones."""
    frames.ready(spark)
    dropped = duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct().checkpoint()
    return docs.join(frames.broadcast_keys(dropped), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    frames.ready(spark)
    hits = decontaminate.benchmark_hits(frames.read(spark, sf_dir, "benchmark"), F.col("text"))
    return docs.where(F.size(hits["spans"]) == 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    frames.ready(spark)
    return pieces.encoded(docs, pieces.Vocabulary.load(pieces.default_model_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each stage's result is stored before the next one reads it."""
    frames.ready(spark)
    docs = frames.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), sys.argv[1]).write.parquet(sys.argv[2])
