"""The trained uplift model as a Spark ML stage: two retention models and the names of their features."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainwise.models import tlearner as tl


class UpliftModel(Model, MLWritable, MLReadable):
    """Adds p_stay_control, p_stay_treated and uplift_score to a table.

    Features are found by name, so their order doesn't matter and other columns are
    ignored.  A feature that the table lacks counts as 0; a null one counts as missing.
    """

    def __init__(self, features: list[str], arms: dict[int, GBTClassificationModel]):
        super().__init__()
        self.features, self.arms = list(features), arms

    def feature_array(self, table: DataFrame):
        """The model's features as one array column, in the order of training."""
        return F.array(*[(F.col(f"`{name}`") if name in table.columns else F.lit(0)).cast("double")
                         for name in self.features])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # the table rides along whole, so that none of its names can clash with those of the classifiers
        rows = dataset.select(F.struct("*").alias("_row"), self.feature_array(dataset).alias("features"))
        kept = [F.col(f"_row.`{c}`").alias(c) for c in dataset.columns if c not in tl.SCORE_COLUMNS]
        return tl.with_uplift_scores(self.arms, rows).select(*kept, *tl.SCORE_COLUMNS)

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: UpliftModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"features": self.model.features})
        for arm, model in self.model.arms.items():
            model.save(f"{path}/{tl.ARMS[arm]}")


class _Reader(MLReader):
    def load(self, path: str) -> UpliftModel:
        found = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = UpliftModel(found["features"], {arm: GBTClassificationModel.load(f"{path}/{name}")
                                                for arm, name in tl.ARMS.items()})
        model._resetUid(found["uid"])
        return model
