"""Segmentation as a Spark ML estimator, for use with pipelines, evaluators, tuners and ML persistence."""

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tillwise.operators.model import Scaler, SegmentModel
from tillwise.operators.training import fit_segments
from tillwise.schemas import FEATURES
from tillwise.settings import DEFAULT_TRAINING_CONFIG, TrainingConfig


class _SegmenterColumns(
    HasInputCols,
    HasFeaturesCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Shared params: ``inputCols`` (features), ``featuresCol`` (scaled output vector), ``predictionCol`` (cluster ID)."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(inputCols=list(FEATURES), predictionCol="cluster_id")
        self._set(**params)


class SegmenterModel(_SegmenterColumns, Model):
    """A segment model stored entirely as ``Param`` values. Its cluster assignments match ``SegmentModel`` exactly."""

    means = Param(
        Params._dummy(),
        "means",
        "the mean of each input column",
        TypeConverters.toListFloat,
    )
    scales = Param(
        Params._dummy(),
        "scales",
        "the scale of each input column",
        TypeConverters.toListFloat,
    )
    clusterIds = Param(
        Params._dummy(),
        "clusterIds",
        "the id of each centroid",
        TypeConverters.toListInt,
    )
    centroids = Param(
        Params._dummy(),
        "centroids",
        "the scaled centroids",
        TypeConverters.toListListFloat,
    )

    @classmethod
    def of(cls, model: SegmentModel) -> "SegmenterModel":
        """Create a pipeline stage from a ``SegmentModel``."""
        return cls(
            inputCols=list(model.scaler.features),
            means=list(model.scaler.means),
            scales=list(model.scaler.scales),
            clusterIds=list(model.cluster_ids),
            centroids=model.centroids.tolist(),
        )

    def segment_model(self) -> SegmentModel:
        """Rebuild the ``SegmentModel`` from the params, raising ``ModelError`` if they are inconsistent."""
        scaler = Scaler(
            *(
                tuple(self.getOrDefault(param))
                for param in (self.inputCols, self.means, self.scales)
            )
        )
        return SegmentModel.of(
            scaler,
            dict(
                zip(
                    self.getOrDefault(self.clusterIds),
                    self.getOrDefault(self.centroids),
                )
            ),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = self.segment_model()
        scaled = dataset.withColumn(
            self.getFeaturesCol(), array_to_vector(model.scaler.point())
        )
        return model.assign(scaled, into=self.getPredictionCol())


class Segmenter(_SegmenterColumns, HasMaxIter, HasSeed, Estimator):
    """Fits a scaler and selects the best of ``numStarts`` k-means runs. Profiles must have a unique ``card_code``."""

    k = Param(Params._dummy(), "k", "the number of segments", TypeConverters.toInt)
    numStarts = Param(
        Params._dummy(),
        "numStarts",
        "the number of random starts",
        TypeConverters.toInt,
    )

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        defaults = DEFAULT_TRAINING_CONFIG
        self._setDefault(
            k=9,
            numStarts=defaults.n_starts,
            maxIter=defaults.max_iterations,
            seed=defaults.seed,
        )

    def _fit(self, dataset: DataFrame) -> SegmenterModel:
        n_starts = self.getOrDefault(self.numStarts)
        scaler = Scaler.fit(dataset, tuple(self.getInputCols()))
        config = TrainingConfig(
            n_starts=n_starts, max_iterations=self.getMaxIter(), seed=self.getSeed()
        )
        fit_result = fit_segments(dataset, scaler, self.getOrDefault(self.k), config)
        return self._copyValues(SegmenterModel.of(fit_result.as_model(scaler)))
