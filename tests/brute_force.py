"""Brute-force reference implementations for validating Spark jobs whose logic cannot be expressed in SQL."""

from collections import Counter
from itertools import combinations
from math import comb
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillwise.schemas import FEATURES


class Model(NamedTuple):
    """A saved segmentation model, loaded independently of the library under test."""

    means: np.ndarray
    scales: np.ndarray
    ids: np.ndarray
    centroids: np.ndarray

    @classmethod
    def read(cls, folder: Path) -> "Model":
        scaler_df = pd.read_parquet(folder / "segment_scaler.parquet").sort_values(
            "feature_pos"
        )
        clusters_df = pd.read_parquet(folder / "segment_centroids.parquet").sort_values(
            "cluster_id"
        )
        assert tuple(scaler_df.feature) == FEATURES
        centroids = np.stack(clusters_df.centroid)
        return cls(
            scaler_df.feature_mean.values,
            scaler_df.feature_scale.values,
            clusters_df.cluster_id.values,
            centroids,
        )

    def scaled(self, features: pd.DataFrame) -> np.ndarray:
        return (features[list(FEATURES)].fillna(0).values - self.means) / self.scales

    def clusters(self, features: pd.DataFrame) -> np.ndarray:
        return self.ids[
            squared_distances(self.scaled(features), self.centroids).argmin(axis=1)
        ]


def read_features(folder: Path, table_name: str = "card_profiles") -> pd.DataFrame:
    """Read the feature columns of a profile table, indexed by card code, preserving nulls."""
    return pd.read_parquet(folder / f"{table_name}.parquet").set_index("card_code")[
        list(FEATURES)
    ]


def standardise(features: pd.DataFrame) -> np.ndarray:
    values = features.fillna(0).values
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.column_stack([((points - other) ** 2).sum(axis=1) for other in others])


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, max_iterations: int = 300
) -> np.ndarray:
    """Run Lloyd's algorithm until the labels converge or ``max_iterations`` is reached, and return the centroids."""
    centroids = centroids.copy()
    previous_labels = None
    for _ in range(max_iterations):
        labels = squared_distances(points, centroids).argmin(axis=1)
        if np.array_equal(labels, previous_labels):
            break
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
        previous_labels = labels
    return centroids


def fit_best_labels(points: np.ndarray, k: int, n_init: int = 10) -> np.ndarray:
    """Fit k-means from ``n_init`` random initializations and return the labels with the lowest inertia."""
    rng = np.random.default_rng(k)
    fitted_centroids = (
        run_lloyd_kmeans(
            points, rng.choice(np.unique(points, axis=0), k, replace=False)
        )
        for _ in range(n_init)
    )
    candidate_labels = (
        squared_distances(points, centroids).argmin(axis=1)
        for centroids in fitted_centroids
    )
    return min(candidate_labels, key=lambda labels: compute_inertia(points, labels))


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster mean."""
    return sum(
        points[labels == cluster].var(axis=0).sum() * (labels == cluster).sum()
        for cluster in set(labels)
    )


def silhouette(
    distances: np.ndarray, labels: np.ndarray, rows: range | None = None
) -> float:
    """Return the mean silhouette score of the points in ``rows``, given their distances to all points."""
    cluster_masks = {cluster: labels == cluster for cluster in set(labels)}
    scores = []
    for point_distances, label in zip(distances, labels[rows or slice(None)]):
        n_other_members = cluster_masks[label].sum() - 1
        intra_dist = point_distances[cluster_masks[label]].sum() / max(
            n_other_members, 1
        )
        inter_dist = min(
            point_distances[mask].mean()
            for cluster, mask in cluster_masks.items()
            if cluster != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_other_members
            else 0.0
        )
    return float(np.mean(scores))


def kruskal_wallis(values: pd.Series, labels: pd.Series) -> float:
    """Compute the H statistic from the between-cluster share of rank variance, which needs no separate tie correction."""
    ranks = values.dropna().rank()
    between_cluster_squares = (
        ranks.groupby(labels).transform("mean") - ranks.mean()
    ) ** 2
    return (
        (len(ranks) - 1)
        * between_cluster_squares.sum()
        / ((ranks - ranks.mean()) ** 2).sum()
    )


def adjusted_rand_index(labels_a: list, labels_b: list) -> float:
    def count_pairs(labels: list) -> int:
        return sum(comb(count, 2) for count in Counter(labels).values())

    expected = count_pairs(labels_a) * count_pairs(labels_b) / comb(len(labels_a), 2)
    return (count_pairs(list(zip(labels_a, labels_b))) - expected) / (
        (count_pairs(labels_a) + count_pairs(labels_b)) / 2 - expected
    )


def count_same_label_pairs(labels: list) -> int:
    return sum(left == right for left, right in combinations(labels, 2))


def apply_line(
    profile: dict[str, float],
    sales: float,
    discount: float,
    channel: str | None,
    recency_days: int,
) -> None:
    """Update a profile in place with one ticket line, following the rolling feature definitions exactly."""
    monetary = profile["monetary"] + sales
    frequency = profile["frequency"] + 1
    is_online = any(
        keyword in (channel or "").lower() for keyword in ("estore", "online")
    )
    profile |= {
        "discount_ratio": (
            (profile["monetary"] * profile["discount_ratio"] + discount) / monetary
            if monetary
            else 0.0
        ),
        "pct_estore": (profile["pct_estore"] * profile["frequency"] + is_online)
        / frequency,
        "monetary": monetary,
        "frequency": frequency,
        "avg_basket": monetary / frequency,
        "recency_days": float(recency_days),
    }
