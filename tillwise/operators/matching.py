"""Matching a new fit's clusters to stored segment ids, so that persona names, rules and migration logs stay valid.

A fit labels its clusters arbitrarily. Each new cluster takes the id of a stored one so that as many cards as possible
keep their id. This is a linear assignment problem on the contingency table of cards by new and old cluster.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillwise.errors import ModelError
from tillwise.operators.bounded import collect_at_most, create_small_dataframe
from tillwise.operators.model import SegmentModel

_PAIRS_SCHEMA = "old_cluster bigint, fitted_cluster bigint, cluster_id bigint, n_cards bigint, is_matched boolean"
_RECOVERY_SCHEMA = (
    "cluster_id bigint, n_drawn bigint, n_kept bigint, mean_jaccard double, min_jaccard double, verdict string,"
    " rival_cluster bigint, n_lost_to_rival bigint"
)
# The mean Jaccard similarity a segment must exceed for each verdict, based on Hennig's cluster-wise stability.
RECOVERY_VERDICTS = ((0.75, "stable"), (0.5, "loose"), (-1.0, "dissolves"))


class SegmentMatching(NamedTuple):
    """The fitted ``model`` relabelled with the stored ids, and ``pairs`` with one row per (old, fitted) cluster pair."""

    model: SegmentModel
    pairs: DataFrame


def match_segments(
    profiles: DataFrame, stored: SegmentModel, fitted: SegmentModel
) -> SegmentMatching:
    """Relabel ``fitted`` with the ids of ``stored`` to maximise agreement on ``profiles``. Their scalers may differ."""
    k = len(stored.cluster_ids)
    if len(fitted.cluster_ids) != k:
        raise ModelError(f"cannot match {len(fitted.cluster_ids)} clusters to {k}")
    assigned = fitted.assign(
        stored.assign(profiles, into="old_cluster"), into="fitted_cluster"
    )
    counts = np.zeros((k, k), np.int64)
    for new_id, old_id, n_cards in collect_at_most(
        assigned.groupBy("fitted_cluster", "old_cluster").count(), k * k
    ):
        counts[fitted.cluster_ids.index(new_id), stored.cluster_ids.index(old_id)] = (
            n_cards
        )

    matched_ids = [
        stored.cluster_ids[column] for column in solve_linear_assignment(-counts)
    ]
    pairs = [
        (old_id, new_id, matched_id, n_cards, old_id == matched_id)
        for new_id, matched_id, row in zip(
            fitted.cluster_ids, matched_ids, counts.tolist(), strict=True
        )
        for old_id, n_cards in zip(stored.cluster_ids, row, strict=True)
    ]
    relabelled = SegmentModel.of(
        fitted.scaler, dict(zip(matched_ids, fitted.centroids, strict=True))
    )
    return SegmentMatching(
        relabelled, create_small_dataframe(profiles.sparkSession, pairs, _PAIRS_SCHEMA)
    )


def segment_recovery(
    refits: DataFrame, cluster_ids: Sequence[int], n_trials: int
) -> DataFrame:
    """Measure how well each stored segment is recovered by its matched clusters in the output of ``refit_on_samples``.

    ``n_drawn`` counts the segment's sampled cards across all trials and ``n_kept`` those that remain in it. Its Jaccard
    similarity is 0 in a trial where it has no cards. ``rival_cluster`` receives the most reassigned cards, with ties
    broken by lowest id, and is null if no card is reassigned.
    """
    k = len(cluster_ids)
    counts = np.zeros((n_trials, k, k), np.int64)
    pair_counts = refits.groupBy("trial", "base_cluster", "refit_cluster").count()
    for trial, old_id, new_id, n_cards in collect_at_most(pair_counts, counts.size):
        counts[trial - 1, cluster_ids.index(old_id), new_id] = n_cards

    matched = np.stack([table[:, solve_linear_assignment(-table)] for table in counts])
    n_retained = matched.diagonal(axis1=1, axis2=2)
    n_sampled = matched.sum(axis=2)
    similarities = n_retained / np.maximum(
        n_sampled + matched.sum(axis=1) - n_retained, 1
    )
    reassignments = matched.sum(axis=0) - np.diag(n_retained.sum(axis=0))
    rows = []
    for i, (cluster_id, jaccard, n_reassigned) in enumerate(
        zip(cluster_ids, similarities.T, reassignments, strict=True)
    ):
        verdict = next(
            verdict
            for threshold, verdict in RECOVERY_VERDICTS
            if jaccard.mean() > threshold
        )
        rival_id = cluster_ids[n_reassigned.argmax()] if n_reassigned.any() else None
        sizes = n_sampled[:, i].sum(), n_retained[:, i].sum()
        rows.append(
            (
                cluster_id,
                *sizes,
                jaccard.mean(),
                jaccard.min(),
                verdict,
                rival_id,
                n_reassigned.max(),
            )
        )
    return create_small_dataframe(refits.sparkSession, rows, _RECOVERY_SCHEMA)


def solve_linear_assignment(costs: np.ndarray) -> list[int]:
    """Assign a distinct column to each row of a square cost matrix at minimum total cost, in O(k^3) time.

    Uses the Hungarian algorithm, adding one row at a time along the shortest augmenting path. Column potentials keep
    every assigned row at its lowest-cost column, so Dijkstra's algorithm can find that path.
    """
    k = len(costs)
    potentials = np.zeros(k)
    row_by_column = np.full(k, -1)
    column_by_row = np.full(k, -1)
    for new_row in range(k):
        distances = costs[new_row] + potentials
        predecessors = np.full(k, new_row)
        is_visited = np.zeros(k, bool)
        while (
            row := row_by_column[
                column := np.where(is_visited, np.inf, distances).argmin()
            ]
        ) >= 0:
            is_visited[column] = True
            new_distances = (
                distances[column]
                + (costs[row] + potentials)
                - (costs[row, column] + potentials[column])
            )
            is_shorter = ~is_visited & (new_distances < distances)
            distances[is_shorter], predecessors[is_shorter] = (
                new_distances[is_shorter],
                row,
            )
        potentials[is_visited] += distances[column] - distances[is_visited]
        while column >= 0:
            row = predecessors[column]
            row_by_column[column], column_by_row[row], column = (
                row,
                column,
                column_by_row[row],
            )
    return column_by_row.tolist()
