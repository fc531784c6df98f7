"""NumPy kernels that tasks apply to one block of points at a time. Rows are points, columns are features."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Chunk sizes are chosen so intermediate matrix products fit in the CPU cache.
POINTS_PER_STEP, OTHERS_PER_STEP = 1024, 96


def to_matrix(points: pa.ListArray, n_features: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix. Null elements become NaN."""
    return points.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch of array columns into one row of raw bytes to avoid conversion in later passes."""
    for batch in batches:
        packed = [
            [column.flatten().to_numpy(zero_copy_only=False).tobytes()]
            for column in batch.columns
        ]
        yield pa.record_batch(packed, names=batch.schema.names)


def unpack_populations(
    batch: pa.RecordBatch, n_features: int, n_populations: int
) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Deserialise each row of points, card hashes and membership flags into per-population ``(points, hashes)``."""
    for packed_points, packed_hashes, packed_flags in zip(*batch.columns):
        points = np.frombuffer(packed_points.as_buffer()).reshape(-1, n_features)
        hashes = np.frombuffer(packed_hashes.as_buffer(), np.uint64)
        flags = np.frombuffer(packed_flags.as_buffer(), bool).reshape(-1, n_populations)
        yield [
            (points, hashes) if mask.all() else (points[mask], hashes[mask])
            for mask in flags.T
        ]


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    scores = -2 * centroids @ points.T
    scores += squared_norms(centroids)[:, None]
    return _nearest_centroid_mask(scores[None], points, centroids[None])[0].argmax(
        axis=0
    )


def membership_matrix(labels: np.ndarray, n_clusters: int) -> np.ndarray:
    """One-hot encode cluster labels as a matrix of shape ``(n_clusters, n_points)``."""
    return (np.arange(n_clusters)[:, None] == labels).astype(float)


def cluster_moments(points: np.ndarray, centroid_sets: np.ndarray) -> np.ndarray:
    """Return the count, sum of squared norms and coordinate sums of the points assigned to each centroid.

    ``centroid_sets`` stacks equal-sized sets of centroids so both matrix products are batched across sets.
    """
    centroids = np.vstack(centroid_sets)
    weights = np.column_stack(
        [squared_norms(centroids), np.zeros(len(centroids)), -2 * centroids]
    )
    totals = np.zeros(weights.shape)
    for chunk in _chunk_slices(len(points), POINTS_PER_STEP):
        augmented = _augment_with_norms(points[chunk])
        scores = (weights @ augmented.T).reshape(*centroid_sets.shape[:2], -1)
        scores[:] = _nearest_centroid_mask(scores, points[chunk], centroid_sets)
        totals += scores.reshape(len(centroids), -1) @ augmented
    return totals


def distance_sums(
    points: np.ndarray, centroids: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Assign points to ``centroids``, then sum each cluster's distances and squared distances to its ``means`` row."""
    labels = nearest(points, centroids)
    sq_dists = squared_norms(points - means[labels])
    return membership_matrix(labels, len(centroids)) @ np.column_stack(
        [np.sqrt(sq_dists), sq_dists]
    )


def evaluate_seed_candidates(
    points: np.ndarray,
    hashes: np.ndarray,
    seeds: np.ndarray,
    candidates: np.ndarray,
    salts: np.ndarray,
) -> np.ndarray:
    """Compute the k-means++ cost after adding each candidate to the seeds, and sample the next candidates.

    Returns one row per candidate and salt: the sum of squared distances to the nearest seed, the maximum sampling
    key, and the point with that key. A key is the squared distance divided by an exponential variate derived from
    the card hash and salt, so taking the maximum samples a card with probability proportional to its squared
    distance. With no candidates, sampling is uniform.
    """
    sq_dists = _squared_distances(np.vstack([seeds, candidates]), points)
    min_sq_dists = sq_dists[: len(seeds)].min(
        axis=0, initial=np.inf if len(candidates) else 1.0
    )
    weights_by_candidate = [
        np.minimum(min_sq_dists, row) for row in sq_dists[len(seeds) :]
    ] or [min_sq_dists]

    salted_hashes = hashes * (salts[:, None] | np.uint64(1))
    salted_hashes = (salted_hashes ^ salted_hashes >> np.uint64(32)) * (
        salts[:, None] | np.uint64(1)
    )
    variates = -np.log(((salted_hashes >> np.uint64(12)) + 0.5) / 2**52)
    rows = []
    for weights in weights_by_candidate:
        keys = weights / variates
        rows.append(
            np.column_stack(
                [
                    np.full(len(salts), weights.sum()),
                    keys.max(axis=1),
                    points[keys.argmax(axis=1)],
                ]
            )
        )
    return np.vstack(rows)


def merge_trials(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two partial ``evaluate_seed_candidates`` results: sum the costs and keep the sample with the higher key."""
    merged = np.where(second[:, 1:2] > first[:, 1:2], second, first)
    merged[:, 0] = first[:, 0] + second[:, 0]
    return merged


def distances_by_cluster(
    points: np.ndarray, others: np.ndarray, centroid_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return one row per cluster of each set: its size and its points' summed distances to each point in ``others``.

    Points with identical labels in every set form a group, so distances are summed once per group, not once per set.
    """
    labels = np.column_stack(
        [nearest(points, centroids) for centroids in centroid_sets]
    )
    groups, group_ids, group_sizes = np.unique(
        labels, axis=0, return_inverse=True, return_counts=True
    )
    order = np.argsort(group_ids.ravel())
    # Augment both sides with two columns so a single matrix product gives the squared distances.
    left = _augment_with_norms(points[order])
    group_ids = group_ids.ravel()[order]
    right = np.column_stack([squared_norms(others), np.ones(len(others)), -2 * others])
    membership = np.vstack(
        [
            membership_matrix(group_labels, len(centroids))
            for group_labels, centroids in zip(groups.T, centroid_sets)
        ]
    ).T
    sums = np.zeros((len(others), membership.shape[1]))
    for chunk in _chunk_slices(len(points), POINTS_PER_STEP):
        chunk_groups, offsets = np.unique(group_ids[chunk], return_index=True)
        left_block = np.ascontiguousarray(left[chunk].T)
        chunk_membership = membership[chunk_groups]
        for other_chunk in _chunk_slices(len(others), OTHERS_PER_STEP):
            sq_dists = right[other_chunk] @ left_block
            if sq_dists.min() < 0:
                np.maximum(sq_dists, 0, out=sq_dists)
            sums[other_chunk] += (
                np.add.reduceat(np.sqrt(sq_dists, out=sq_dists), offsets, axis=1)
                @ chunk_membership
            )
    return np.column_stack([group_sizes @ membership, sums.T])


def _nearest_centroid_mask(
    scores: np.ndarray, points: np.ndarray, centroid_sets: np.ndarray
) -> np.ndarray:
    """Return a nearest-centroid boolean mask with the shape of ``scores``: ``(n_sets, n_centroids, n_points)``.

    Matrix products are fast but round differently for each centroid, so near-ties are recomputed directly.
    """
    min_scores = scores.min(axis=1, keepdims=True)
    max_sq_norms = (centroid_sets**2).sum(axis=2).max(axis=1)
    masks = scores <= min_scores + 1e-12 * (
        max_sq_norms[:, None, None] + np.abs(min_scores)
    )
    for mask, centroids in zip(masks, centroid_sets):
        if np.count_nonzero(mask) > len(points):
            tied_idx = np.flatnonzero(mask.sum(axis=0) > 1)
            labels = np.argmin(
                [sum(((points[tied_idx] - centroid) ** 2).T) for centroid in centroids],
                axis=0,
            )
            mask[:, tied_idx] = membership_matrix(labels, len(centroids))
    return masks


def _squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared distances, one row per centre. Values prone to rounding are recomputed so equal points give 0."""
    sq_norm_sums = squared_norms(centres)[:, None] + squared_norms(points)
    sq_dists = -2 * centres @ points.T
    sq_dists += sq_norm_sums
    centre_idx, point_idx = np.divmod(
        np.flatnonzero(sq_dists <= 1e-3 * sq_norm_sums), len(points)
    )
    sq_dists[centre_idx, point_idx] = squared_norms(
        points[point_idx] - centres[centre_idx]
    )
    return sq_dists


def _augment_with_norms(points: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(points)), squared_norms(points), points])


def _chunk_slices(n_rows: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))
