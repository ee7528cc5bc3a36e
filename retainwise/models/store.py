"""Persisted training results: tuned settings, out-of-fold scores, the chosen
fraction and the arm models.

One training run writes everything under one folder of the shared work area,
named after its settings and its input files' names, sizes and times.  Scoring
jobs load the models from there instead of training again.  A run counts as finished only once its
completion marker exists, which is written last.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from retainwise.models.pair import UpliftModel
from retainwise.session import shared_dir
from retainwise.sources.tables import table_path


# Bump when stored runs change, so that older ones are not reused.
RUN_LAYOUT = 2

TRAINING_TABLES = ["members", "app_usage", "web_visits", "claims"]


def _input_files(spark: SparkSession, data_dir: str) -> list[tuple[str, int, int]]:
    """Name, size and time of every file of the tables that training reads."""
    jvm, found = spark.sparkContext._jvm, []
    for name in TRAINING_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((f"{name}/{file.getPath().getName()}", file.getLen(), file.getModificationTime()))
    return sorted(found)


def run_folder(spark: SparkSession, data_dir: str, settings: dict) -> str:
    """Folder of the training run for these inputs and settings."""
    key = json.dumps({"layout": RUN_LAYOUT, "data": data_dir.rstrip("/"), "files": _input_files(spark, data_dir),
                      **settings}, sort_keys=True, default=str)
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/retainwise/training/{digest}"


def try_read(spark: SparkSession, path: str, fmt: str = "parquet",
             recursive: bool = False) -> DataFrame | None:
    reader = spark.read.format(fmt)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    try:
        return reader.load(path)
    except AnalysisException:
        return None


class TrainingRun:
    """Paths and loaders of one run's results."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def finished(self) -> bool:
        return try_read(self.spark, self.path("_complete"), "json") is not None

    def mark_finished(self) -> None:
        self.spark.createDataFrame([(1,)], "done int").coalesce(1).write.mode("overwrite") \
            .json(self.path("_complete"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, rows: DataFrame) -> None:
        """Store a table of a few rows."""
        rows.coalesce(1).write.mode("overwrite").parquet(self.path(name))

    def write_model(self, model: UpliftModel) -> None:
        """Store the final pair in a new folder, so that an interrupted run leaves nothing to replace."""
        name = f"model-{uuid.uuid4().hex}"
        model.save(self.path(name))
        self.write("model_folder", self.spark.createDataFrame([(name,)], "name string"))

    def model_path(self) -> str:
        return self.path(self.table("model_folder").first()["name"])

    def model(self) -> UpliftModel:
        return UpliftModel.load(self.model_path())
