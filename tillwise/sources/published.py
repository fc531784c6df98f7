"""Export a segment model as a portable Spark ML ``PipelineModel`` that uses only built-in stages.

``PipelineModel.load`` reads it from Python, Scala, Java or R, without this library. The first stage embeds the model
parameters, the second scales a profile and computes its squared distance to each centroid, and the third assigns the
nearest cluster. The arithmetic mirrors ``SegmentModel.assign`` exactly, so ties and near ties resolve the same way.
"""

import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import ModelError
from tillwise.operators.model import Scaler, SegmentModel
from tillwise.schemas import require_columns
from tillwise.sources.storage import Location, join_path, exists

_CENTROID_DISTANCES_SQL = """
SELECT * EXCEPT (segment_point), transform(
    segment_model.centroids,
    centroid -> aggregate(zip_with(segment_point, centroid, (x, c) -> (x - c) * (x - c)), 0D, (s, square) -> s + square)
) AS segment_distances
FROM (
    SELECT *, transform(
        array({features}), (x, i) -> (coalesce(double(x), 0D) - segment_model.means[i]) / segment_model.scales[i]
    ) AS segment_point
    FROM __THIS__
)
"""
_ASSIGN_CLUSTER_SQL = """
SELECT * EXCEPT (segment_model, segment_distances),
    segment_model.cluster_ids[int(array_position(segment_distances, array_min(segment_distances))) - 1] AS cluster_id,
    sqrt(array_min(segment_distances)) AS distance
FROM __THIS__
"""


def publish_model(spark: SparkSession, model: SegmentModel, folder: Location) -> str:
    """Save a scoring pipeline to the next available ``<folder>/scoring_model_v<N>`` and return its path."""
    features = model.scaler.features
    fields = {
        "features": _build_array_sql(f"'{name}'" for name in features),
        "means": _build_double_array_sql(model.scaler.means),
        "scales": _build_double_array_sql(model.scaler.scales),
        "cluster_ids": _build_array_sql(
            f"{cluster_id}L" for cluster_id in model.cluster_ids
        ),
        "centroids": _build_array_sql(map(_build_double_array_sql, model.centroids)),
    }
    fields_sql = ", ".join(f"{value} AS {name}" for name, value in fields.items())
    params_sql = f"SELECT *, struct({fields_sql}) AS segment_model FROM __THIS__"
    statements = (
        params_sql,
        _CENTROID_DISTANCES_SQL.format(features=", ".join(features)),
        _ASSIGN_CLUSTER_SQL,
    )
    version_paths = (
        join_path(folder, f"scoring_model_v{version}") for version in count(1)
    )
    path = next(
        candidate for candidate in version_paths if not exists(spark, candidate)
    )
    PipelineModel(
        [SQLTransformer(statement=statement) for statement in statements]
    ).save(path)
    return path


@dataclass(frozen=True)
class PublishedModel:
    """A published ``pipeline`` and the model parameters (``numbers``) embedded in its first stage."""

    pipeline: PipelineModel
    numbers: SegmentModel

    @classmethod
    def load(cls, spark: SparkSession, path: Location) -> "PublishedModel":
        """Load a model with the standard Spark ML loader. Raise ``ModelError`` if it is incomplete."""
        try:
            pipeline = PipelineModel.load(os.fspath(path))
            params = (
                pipeline.stages[0]
                .transform(spark.sql("VALUES (0)"))
                .select("segment_model.*")
                .first()
            )
        except (PySparkException, Py4JJavaError) as error:
            raise ModelError(
                f"{path} holds no complete scoring model: {str(error).splitlines()[0]}"
            ) from error
        scaler = Scaler(
            tuple(params.features), tuple(params.means), tuple(params.scales)
        )
        return cls(
            pipeline,
            SegmentModel.of(
                scaler, dict(zip(params.cluster_ids, params.centroids, strict=True))
            ),
        )

    def score(self, profiles: DataFrame) -> DataFrame:
        """Add each profile's ``cluster_id`` and its ``distance`` to that centroid."""
        require_columns(profiles, self.numbers.scaler.features, "the table to score")
        return self.pipeline.transform(profiles.drop("cluster_id", "distance"))

    def score_profile(
        self, profile: Sequence[float | None] | Mapping[str, float | None]
    ) -> int:
        """Return the cluster ID for one profile, given in feature order or by feature name, without using Spark."""
        if isinstance(profile, Mapping):
            if missing := [
                name for name in self.numbers.scaler.features if name not in profile
            ]:
                raise ModelError(f"the profile lacks features: {', '.join(missing)}")
            profile = [profile[name] for name in self.numbers.scaler.features]
        return self.numbers.nearest(profile)


def _build_double_array_sql(values: Iterable[float]) -> str:
    return _build_array_sql(f"{float(value)!r}D" for value in values)


def _build_array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
