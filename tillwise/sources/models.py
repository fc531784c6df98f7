"""Save and load segment models as ``segment_scaler`` and ``segment_centroids`` tables in one folder."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import ModelError
from tillwise.operators.bounded import collect_at_most, create_small_dataframe
from tillwise.operators.model import MAX_CLUSTERS, Scaler, SegmentModel
from tillwise.schemas import FEATURES
from tillwise.session import run_concurrently
from tillwise.sources.storage import Location, join_path, exists
from tillwise.sources.tables import Source, has_table, get_table_path, write_table

MODEL_SCHEMAS = {
    "segment_scaler": "feature string, feature_pos int, feature_mean double, feature_scale double",
    "segment_centroids": "cluster_id bigint, centroid array<double>",
}


def load_model(spark: SparkSession, source: Source) -> SegmentModel:
    """Load a model. Raise ``ModelError`` if its tables are missing or inconsistent."""
    scaler, centroids = (
        _read_model_table(spark, source, name) for name in MODEL_SCHEMAS
    )
    combined = scaler.unionByName(centroids, allowMissingColumns=True).coalesce(1)
    rows = collect_at_most(combined, len(FEATURES) + MAX_CLUSTERS)
    features = sorted(
        (row for row in rows if row.feature is not None),
        key=lambda row: row.feature_pos,
    )
    return SegmentModel.of(
        Scaler(
            *(
                tuple(row[name] for row in features)
                for name in ("feature", "feature_mean", "feature_scale")
            )
        ),
        {
            row.cluster_id: row.centroid or []
            for row in rows
            if row.cluster_id is not None
        },
    )


def load_cluster_ids(spark: SparkSession, source: Source) -> list[int]:
    """Return a saved model's cluster IDs in ascending order."""
    cluster_ids = _read_model_table(spark, source, "segment_centroids").select(
        "cluster_id"
    )
    return sorted(row.cluster_id for row in collect_at_most(cluster_ids, MAX_CLUSTERS))


def save_scaler(spark: SparkSession, scaler: Scaler, folder: Location) -> None:
    """Write a scaler's means, scales and feature order."""
    rows = zip(scaler.features, count(1), scaler.means, scaler.scales)
    write_table(
        create_small_dataframe(spark, rows, MODEL_SCHEMAS["segment_scaler"]).coalesce(
            1
        ),
        folder,
        "segment_scaler",
    )


def save_model(spark: SparkSession, model: SegmentModel, folder: Location) -> None:
    """Write a model's centroids and the scaler used to fit them."""
    rows = zip(model.cluster_ids, model.centroids.tolist())
    centroids = create_small_dataframe(
        spark, rows, MODEL_SCHEMAS["segment_centroids"]
    ).coalesce(1)
    run_concurrently(
        spark,
        lambda: save_scaler(spark, model.scaler, folder),
        lambda: write_table(centroids, folder, "segment_centroids"),
    )


def save_model_version(
    spark: SparkSession, model: SegmentModel, folder: Location
) -> str:
    """Save a model to the next available ``<folder>/model_v<N>`` and return its path."""
    version_paths = (join_path(folder, f"model_v{version}") for version in count(1))
    path = next(
        candidate for candidate in version_paths if not exists(spark, candidate)
    )
    save_model(spark, model, path)
    return path


def get_model_paths(folder: Location) -> dict[str, str]:
    """Return the paths of a model's tables, for use in ``Inputs``."""
    return {name: get_table_path(folder, name) for name in MODEL_SCHEMAS}


def _read_model_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    if not has_table(spark, source, name):
        raise ModelError(
            f"the model lacks {name}: nothing at {get_table_path(source, name)}"
        )
    return spark.read.schema(MODEL_SCHEMAS[name]).parquet(get_table_path(source, name))
