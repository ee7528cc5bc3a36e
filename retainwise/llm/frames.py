"""Small helpers shared by the corpus operators: session set-up, tables and label samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.session import prepare, shared_dir
from retainwise.sources.tables import table_path

# Rows per Arrow batch.  Batches are bounded by rows, not bytes, so the number
# is small enough for batches of very long texts.
BATCH_ROWS = 1000

# Labelled rows used to fit a text classifier; above that, a fixed share of the
# labelled rows is chosen by the hash of the document key.  Bounds the label
# table that is broadcast to about 10 MB.
MAX_LABELLED_ROWS = 400_000

# Document keys that are sent to every executor at most (about 16 bytes each).
BROADCAST_KEYS = 2_000_000


def ready(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, a checkpoint folder and the Arrow batch size."""
    prepare(spark)
    shared_dir(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) != BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))
    return spark


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id: Column) -> Column:
    """Marks the fifth of all documents whose labels are kept for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(labels: DataFrame, label: str, max_rows: int = MAX_LABELLED_ROWS) -> DataFrame:
    """(doc_id, label) of at most about `max_rows` labelled documents, one row each.

    Null keys and null labels are dropped; a document with several labels takes
    the largest.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    count = known.count()
    if count <= max_rows:
        return known
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * max_rows / count))


def broadcast_keys(keys: DataFrame) -> DataFrame:
    """Mark a stored table of keys for broadcasting if it is small; a larger one is joined by shuffling."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
