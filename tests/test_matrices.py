"""Batched matrix kernels match naive reference implementations across chunk boundaries and with ties."""

import numpy as np

from tillwise.functions import matrices

# Use small integers so that many points are equidistant from two centroids.
POINTS = (
    np.random.default_rng(0)
    .integers(-3, 4, (2 * matrices.POINTS_PER_STEP + 7, 4))
    .astype(float)
)


def pairwise_distances(points, others):
    return np.sqrt(((points[:, None] - others) ** 2).sum(axis=2))


def reference_memberships(centroid_sets):
    return np.vstack(
        [
            np.eye(len(centroids))[
                pairwise_distances(POINTS, centroids).argmin(axis=1)
            ].T
            for centroids in centroid_sets
        ]
    )


def test_cluster_moments_match_reference_for_batched_initialisations():
    initial_centroids = POINTS[:30].reshape(6, 5, 4)
    expected = reference_memberships(initial_centroids) @ np.column_stack(
        [np.ones(len(POINTS)), (POINTS**2).sum(axis=1), POINTS]
    )
    np.testing.assert_array_equal(
        matrices.cluster_moments(POINTS, initial_centroids), expected
    )


def test_distances_by_cluster_match_reference():
    centroid_sets = [POINTS[:2], POINTS[2:7], POINTS[[8, 8, 9]]]
    others = POINTS[: 2 * matrices.OTHERS_PER_STEP + 5]
    expected = reference_memberships(centroid_sets) @ np.column_stack(
        [np.ones(len(POINTS)), pairwise_distances(POINTS, others)]
    )
    np.testing.assert_allclose(
        matrices.distances_by_cluster(POINTS, others, centroid_sets),
        expected,
        rtol=1e-12,
    )
