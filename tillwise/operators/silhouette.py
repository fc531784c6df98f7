"""Mean Euclidean silhouette score of a segmentation.

The metric needs all pairwise distances, so only a fixed-size sample is scored. Each sampled card is compared with
all cards of all clusters in one pass on the executors, so its score is exact. The mean is exact for small tables
and otherwise has a standard error below 0.005.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillwise.functions import matrices
from tillwise.operators.model import SegmentModel
from tillwise.operators.points import ScaledCards, PopulationAggregator, scaled_cards
from tillwise.operators.sampling import draw_cards

SAMPLED_CARDS = 10_000


def compute_silhouette_scores(
    profiles: DataFrame,
    cards: ScaledCards,
    centroid_sets: Sequence[np.ndarray],
    seed: int,
) -> list[float | None]:
    """Compute the silhouette score of ``cards`` (the scaled ``profiles``) for each set of centroids.

    A score is None if fewer than two clusters are non-empty. All sets share the same sample and pairwise distances.
    """
    sampled_cards = draw_cards(profiles, SAMPLED_CARDS, cards.n_cards, seed)
    sample_table = (
        sampled_cards.select("card_code", cards.scaler.point().alias("point"))
        .toArrow()
        .sort_by("card_code")
    )
    sample_points = matrices.to_matrix(
        sample_table["point"].combine_chunks(), len(cards.scaler.features)
    )
    end_offsets = np.cumsum([len(centroids) for centroids in centroid_sets])
    kernel = partial(
        matrices.distances_by_cluster,
        others=sample_points,
        centroid_sets=list(centroid_sets),
    )
    (totals,) = cards.add_up(
        [PopulationAggregator(0, kernel, end_offsets[-1])],
        n_columns=1 + len(sample_points),
    )
    return [
        _mean_silhouette(
            matrices.nearest(sample_points, centroids),
            cluster_totals[:, 0],
            cluster_totals[:, 1:].T,
        )
        for centroids, cluster_totals in zip(
            centroid_sets, np.split(totals, end_offsets[:-1])
        )
    ]


def model_silhouette(
    profiles: DataFrame, model: SegmentModel, seed: int
) -> tuple[int, float | None]:
    """Return the number of cards and the model's silhouette score."""
    with scaled_cards(profiles, model.scaler) as cards:
        return (
            cards.n_cards,
            compute_silhouette_scores(profiles, cards, [model.centroids], seed)[0],
        )


def _mean_silhouette(
    labels: np.ndarray, cluster_sizes: np.ndarray, distance_sums: np.ndarray
) -> float | None:
    """Compute the mean silhouette from each sampled card's label and its summed distances to each cluster's members."""
    if np.count_nonzero(cluster_sizes) < 2:
        return None
    rows = np.arange(len(labels))
    intra_distance = distance_sums[rows, labels] / np.maximum(
        cluster_sizes[labels] - 1, 1
    )
    mean_distances = np.where(
        cluster_sizes > 0, distance_sums / np.maximum(cluster_sizes, 1), np.inf
    )
    mean_distances[rows, labels] = np.inf
    inter_distance = mean_distances.min(axis=1)
    denominator = np.maximum(intra_distance, inter_distance)
    is_defined = (cluster_sizes[labels] > 1) & (denominator > 0)
    return float(
        np.divide(
            inter_distance - intra_distance,
            denominator,
            out=np.zeros(len(labels)),
            where=is_defined,
        ).mean()
    )
