"""Nearest-neighbour regression as an MLlib estimator.

MLlib has none, so this one puts the neighbour index behind the ``Estimator``
interface: it can be the last stage of a pipeline, be tuned and compared like
any other regressor, and be saved and loaded with its preprocessing.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.neighbours import nearest_neighbours
from staylens.session import reliable_checkpoint


class _NeighbourParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    k = Param(Params._dummy(), "k", "neighbours that a prediction is the mean of", TypeConverters.toInt)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(k=5)


def _array(column: str) -> Column:
    """A vector column as arrays; null stays null."""
    return F.when(F.col(column).isNotNull(), vector_to_array(column))


def _slots(df: DataFrame, column: str) -> tuple[DataFrame, list[str]]:
    """One column per slot of the array ``column``."""
    row = df.select(F.size(column)).first()
    names = [f"_slot{i}" for i in range(row[0] if row else 0)]
    return df.withColumns({name: F.col(column)[i] for i, name in enumerate(names)}), names


class NearestNeighbourModel(Model, _NeighbourParams, MLWritable, MLReadable):
    """Predicts the mean label of the k nearest training points.

    ``points`` has one row per distinct feature vector of the training rows:
    id, features (array), label (their mean).
    """

    def __init__(self, points: DataFrame | None = None) -> None:
        super().__init__()
        self.points = points

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """``dataset`` with a prediction for every row; rows without features get null."""
        features = _array(self.getFeaturesCol())
        asked = dataset.select(features.alias("features")).where("features IS NOT NULL").distinct()
        asked = reliable_checkpoint(asked.withColumn("id", F.monotonically_increasing_id()))
        queries, names = _slots(asked, "features")
        if names:
            points = self.points.select("id", "label", *[F.col("features")[i].alias(name) for i, name in enumerate(names)])
            found = nearest_neighbours(queries, points, names, self.getOrDefault(self.k), payload=["label"])
            # Summed in the order of rank, so that a reloaded model gives the same last digit.
            labels = F.transform(F.sort_array(F.collect_list(F.struct("rank", "label"))), lambda x: x.label)
            mean = F.aggregate(labels, F.lit(0.0), lambda total, x: total + x) / F.size(labels)
            known = found.groupBy("qid").agg(mean.alias(self.getPredictionCol()))
            known = asked.join(known.hint("merge"), asked["id"] == known["qid"]).select(F.col("features").alias("_features"), self.getPredictionCol())
        else:
            known = asked.select(F.col("features").alias("_features"), F.lit(None).cast("double").alias(self.getPredictionCol()))
        # Answers grow with the dataset: both joins shuffle them, so that none passes through the driver.
        return dataset.join(known.hint("merge"), features == known["_features"], "left").drop("_features")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: NearestNeighbourModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.points.write.parquet(f"{path}/points")


class _ModelReader(MLReader):
    def __init__(self, kind: type[NearestNeighbourModel]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> NearestNeighbourModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.kind(SparkSession.active().read.parquet(f"{path}/points"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class NearestNeighbourRegressor(Estimator, _NeighbourParams, DefaultParamsReadable, DefaultParamsWritable):
    """Mean label of the k nearest training points by Euclidean distance.

    Training rows with equal features count as one point with their mean
    label, so that no price wins by the order of rows.
    """

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", predictionCol: str = "prediction", k: int = 5) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> NearestNeighbourModel:
        rows = dataset.select(_array(self.getFeaturesCol()).alias("features"), F.col(self.getLabelCol()).cast("double").alias("label"))
        points = rows.where("features IS NOT NULL AND label IS NOT NULL").groupBy("features").agg(F.avg("label").alias("label"))
        # The hash only orders points at equal distance, alike in every run.
        return self._copyValues(NearestNeighbourModel(reliable_checkpoint(points.select(F.xxhash64("features").alias("id"), "features", "label"))))
