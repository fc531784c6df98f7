"""Exact per-card silhouette scores under squared Euclidean distance, without pairwise comparisons.

The mean squared distance from a point to the cards of a cluster is its squared distance to their mean plus their
variance. One pass therefore computes the cluster moments, and a projection scores each card against every cluster.
"""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import lookup, ratio_or_zero, named_struct, steady_mean
from tillwise.operators.bounded import collect_at_most, create_small_dataframe
from tillwise.operators.model import MAX_CLUSTERS, SegmentModel

_FIT_SCHEMA = (
    "card_code string, cluster_id bigint, runner_up bigint, own_distance double, other_distance double,"
    " silhouette double"
)


def compute_card_silhouettes(profiles: DataFrame, model: SegmentModel) -> DataFrame:
    """Compute each card's silhouette from its mean intra-cluster and nearest-cluster distances.

    Ties for ``runner_up`` go to the lowest cluster id. A card in a singleton cluster has a null ``own_distance`` and a
    silhouette of 0. With only one non-empty cluster, both ``runner_up`` and ``silhouette`` are null.
    """
    assigned = model.assign(profiles.select("card_code", *model.scaler.features))
    sizes, means, variances = _cluster_moments(assigned, model)
    if not sizes:
        return create_small_dataframe(profiles.sparkSession, [], _FIT_SCHEMA)
    means_model = SegmentModel.of(model.scaler, means)
    assigned_id = F.col("cluster_id")
    clusters = F.array(
        *(
            named_struct(
                variance=variances[cluster_id], id=F.lit(cluster_id).cast("long")
            )
            for cluster_id in means_model.cluster_ids
        )
    )
    distances = F.zip_with(
        "frozen_scores",
        clusters,
        lambda sq_distance, cluster: named_struct(
            distance=sq_distance + cluster["variance"], id=cluster["id"]
        ),
    )

    # The mean over the assigned cluster includes the card itself, at distance 0.
    n_cards = lookup(sizes, assigned_id)
    assigned_distance = F.filter(
        "distances", lambda cluster: cluster["id"] == assigned_id
    )[0]["distance"]
    intra_distance = F.col("own_distance")
    inter_distance = F.col("other_distance")
    silhouette = F.when(
        inter_distance.isNotNull(),
        ratio_or_zero(
            inter_distance - intra_distance, F.greatest(intra_distance, inter_distance)
        ),
    )
    return (
        means_model.freeze(assigned, moving=())
        .withColumn("distances", distances)
        .withColumn(
            "nearest",
            F.array_min(
                F.filter("distances", lambda cluster: cluster["id"] != assigned_id)
            ),
        )
        .select(
            "card_code",
            "cluster_id",
            F.col("nearest.id").alias("runner_up"),
            F.try_divide(assigned_distance * n_cards, n_cards - 1).alias(
                "own_distance"
            ),
            F.col("nearest.distance").alias("other_distance"),
        )
        .withColumn("silhouette", silhouette)
    )


def with_mean_silhouettes(silhouettes: DataFrame) -> DataFrame:
    """Add the per-cluster and overall mean silhouette to the materialised output of ``compute_card_silhouettes``."""
    rows = collect_at_most(
        silhouettes.rollup("cluster_id").agg(F.avg("silhouette")), MAX_CLUSTERS + 1
    )
    means = {cluster_id: mean for cluster_id, mean in rows if mean is not None}
    overall_mean = F.lit(means.pop(None, None)).cast("double")
    cluster_mean = lookup(means, "cluster_id").cast("double")
    return silhouettes.withColumns(
        {"cluster_silhouette": cluster_mean, "overall_silhouette": overall_mean}
    )


def _cluster_moments(
    assigned: DataFrame, model: SegmentModel
) -> tuple[dict[int, int], dict[int, list], dict[int, float]]:
    """Return the size, mean vector and variance (summed over features) of each non-empty cluster."""
    variance = F.when(F.min("x") < F.max("x"), F.var_pop("x")).otherwise(0.0)
    coordinates = assigned.select(
        "cluster_id", F.posexplode(model.scaler.point()).alias("at", "x")
    )
    moments = coordinates.groupBy("cluster_id", "at").agg(
        F.count("*"), steady_mean("x"), variance
    )
    sizes = {}
    means = defaultdict(list)
    variances = defaultdict(float)
    for cluster_id, _, n_cards, mean, feature_variance in sorted(
        collect_at_most(moments, model.centroids.size)
    ):
        sizes[cluster_id] = n_cards
        means[cluster_id].append(mean)
        variances[cluster_id] += feature_variance
    return sizes, means, variances
