"""Batched k-means: many fits that share each pass over the cards.

Choosing a cluster count takes 80 fits (8 counts, 10 initialisations each). Spark ML's ``KMeans`` runs one fit at a time
and does not accept initial centroids, so it would scan the cards thousands of times. Here the cards stay cached on the
executors as matrices, and each pass runs one Lloyd iteration for every unconverged fit. Tasks receive only centroids
and return only per-cluster sums, so uneven cluster sizes cannot cause skew.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from tillwise.functions import matrices
from tillwise.operators.model import Scaler, SegmentModel
from tillwise.operators.points import ScaledCards, PopulationAggregator
from tillwise.operators.seeding import CentroidInit, initialise_centroids
from tillwise.settings import TrainingConfig

# A fit has converged when updating its centroids would reduce its inertia by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-4
# Only floating-point summation error is smaller than this; reassigning a single card reduces inertia by more.
NO_CHANGE_TOLERANCE = 1e-24


@dataclass(frozen=True, eq=False)
class Fit:
    """Centroids and per-cluster moments of the assigned cards: count, sum of squared norms and coordinate sums."""

    population: int
    centroids: np.ndarray
    moments: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of cards in each cluster."""
        return self.moments[:, 0]

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster's cards; an empty cluster keeps its centroid."""
        sizes = self.sizes[:, None]
        return np.divide(
            self.moments[:, 2:], sizes, out=self.centroids.copy(), where=sizes > 0
        )

    @property
    def gains(self) -> np.ndarray:
        """The reduction in each cluster's inertia from moving its centroid to its mean."""
        return self.sizes * matrices.squared_norms(self.means - self.centroids)

    @property
    def inertias(self) -> np.ndarray:
        """Each cluster's sum of squared distances to its centroid."""
        return (
            np.maximum(
                self.moments[:, 1] - self.sizes * matrices.squared_norms(self.means), 0
            )
            + self.gains
        )

    def numbered_by(self, feature_idx: int) -> "Fit":
        """Return this fit with its clusters sorted by one centroid coordinate, descending."""
        order = np.lexsort([*self.centroids.T, -self.centroids[:, feature_idx]])
        return Fit(self.population, self.centroids[order], self.moments[order])

    def as_model(self, scaler: Scaler) -> SegmentModel:
        """Build a model whose clusters are numbered from 0 in this fit's order."""
        return SegmentModel.of(scaler, dict(enumerate(self.centroids)))


def find_best_fits(
    cards: ScaledCards, cluster_counts: Sequence[int], config: TrainingConfig
) -> dict[tuple[int, int], Fit]:
    """Return, per population and cluster count, the random restart with the lowest inertia over all its cards.

    Fits with an empty cluster rank last. Clusters are numbered by descending spend, so a lower id is a more valuable
    segment. Cluster counts above the number of distinct profiles are omitted.
    """
    fits = run_lloyd(
        cards,
        initialise_centroids(cards, cluster_counts, config),
        config.max_iterations,
        CONVERGENCE_TOLERANCE,
    )
    spend_idx = (
        cards.scaler.features.index("monetary")
        if "monetary" in cards.scaler.features
        else 0
    )
    best_fits: dict[tuple[int, int], Fit] = {}
    for fit in sorted(fits, key=lambda fit: (not fit.sizes.all(), fit.inertias.sum())):
        best_fits.setdefault(
            (fit.population, len(fit.centroids)), fit.numbered_by(spend_idx)
        )
    return dict(sorted(best_fits.items()))


def run_lloyd(
    cards: ScaledCards,
    inits: Sequence[CentroidInit],
    max_iterations: int,
    tolerance: float,
) -> list[Fit]:
    """Run Lloyd's algorithm from each initialisation until the relative drop in inertia is at most ``tolerance``."""
    fits = assign_to_centroids(cards, inits)
    for _ in range(max_iterations):
        unconverged = [
            i
            for i, fit in enumerate(fits)
            if fit.gains.sum() > tolerance * max(fit.inertias.sum(), 1)
        ]
        if not unconverged:
            break
        for i, fit in zip(
            unconverged,
            assign_to_centroids(
                cards,
                [CentroidInit(fits[i].population, fits[i].means) for i in unconverged],
            ),
        ):
            fits[i] = fit
    return fits


def assign_to_centroids(cards: ScaledCards, inits: Sequence[CentroidInit]) -> list[Fit]:
    """Assign every card to its nearest centroid for each initialisation, in a single pass.

    Initialisations with the same population and cluster count share an aggregator.
    """
    groups = defaultdict(list)
    for population, centroids in inits:
        groups[population, len(centroids)].append(centroids)
    aggregators = [
        PopulationAggregator(
            population,
            partial(matrices.cluster_moments, centroid_sets=np.stack(sets)),
            k * len(sets),
        )
        for (population, k), sets in groups.items()
    ]
    totals = cards.add_up(aggregators, n_columns=2 + len(cards.scaler.features))
    moments = {
        key: iter(np.split(total, len(sets)))
        for (key, sets), total in zip(groups.items(), totals)
    }
    return [
        Fit(population, centroids, next(moments[population, len(centroids)]))
        for population, centroids in inits
    ]
