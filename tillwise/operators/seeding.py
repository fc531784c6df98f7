"""Centroid initialisation with greedy k-means++ (Arthur and Vassilvitskii, 2007) over all cards.

Each new seed is the best of a few candidates, sampled in proportion to their squared distance from the existing
seeds. One pass evaluates the candidates of every initialisation and samples the next ones, so k seeds take k + 1
passes. The first seeds of an initialisation are reused for all smaller cluster counts.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwise.functions import matrices
from tillwise.operators.array_sums import sum_batches
from tillwise.operators.points import ScaledCards
from tillwise.settings import TrainingConfig


class CentroidInit(NamedTuple):
    """Initial centroids and the population of cards to fit them to."""

    population: int
    centroids: np.ndarray


class _Growth(NamedTuple):
    """State of an in-progress initialisation: the seeds selected so far and the candidates for the next one."""

    population: int
    rng: np.random.Generator
    seeds: np.ndarray
    candidates: np.ndarray

    def after(self, trials: np.ndarray) -> "_Growth":
        """Return the state with the best candidate added. Only cards that differ from all seeds have sampling keys > 0."""
        best_idx = trials[:, 0, 0].argmin()
        seeds = np.vstack([self.seeds, self.candidates[best_idx : best_idx + 1]])
        return self._replace(
            seeds=seeds, candidates=trials[best_idx, trials[best_idx, :, 1] > 0, 2:]
        )


def initialise_centroids(
    cards: ScaledCards, cluster_counts: Sequence[int], config: TrainingConfig
) -> list[CentroidInit]:
    """Generate ``config.n_starts`` initialisations for every population and cluster count.

    Population ``p`` uses random seed ``config.seed + p``. Counts above the number of distinct profiles are skipped.
    """
    n_candidates = 2 + int(math.log(max(cluster_counts)))
    empty_points = np.empty((0, len(cards.scaler.features)))
    active_states = [
        _Growth(
            population,
            np.random.default_rng([config.seed + population, start_idx]),
            empty_points,
            empty_points,
        )
        for population in range(cards.n_populations)
        for start_idx in range(config.n_starts)
    ]
    inits = []
    while active_states:
        updated_states = [
            state.after(trials)
            for state, trials in zip(
                active_states, _evaluate_candidates(cards, active_states, n_candidates)
            )
        ]
        inits += [
            CentroidInit(state.population, state.seeds)
            for state in updated_states
            if len(state.seeds) in cluster_counts
        ]
        active_states = [
            state
            for state in updated_states
            if len(state.candidates) and len(state.seeds) < max(cluster_counts)
        ]
    return inits


def _evaluate_candidates(
    cards: ScaledCards, states: Sequence[_Growth], n_draws: int
) -> list[np.ndarray]:
    """Run ``matrices.evaluate_seed_candidates`` in one pass. Return an array per state, indexed by candidate and draw."""
    n_features = len(cards.scaler.features)
    n_populations = cards.n_populations
    row_counts = [max(len(state.candidates), 1) * n_draws for state in states]
    trial_specs = [
        (
            population,
            n_rows,
            (seeds, candidates, rng.integers(2**64, size=n_draws, dtype=np.uint64)),
        )
        for (population, rng, seeds, candidates), n_rows in zip(states, row_counts)
    ]

    def evaluate_block(block: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return np.vstack(
            [
                (
                    matrices.evaluate_seed_candidates(*block[population], *trial_args)
                    if len(block[population][0])
                    else np.zeros((n_rows, 2 + n_features))
                )
                for population, n_rows, trial_args in trial_specs
            ]
        )

    def evaluate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return reduce(
            matrices.merge_trials,
            map(
                evaluate_block,
                matrices.unpack_populations(batch, n_features, n_populations),
            ),
        )

    trials = sum_batches(
        cards.packed,
        evaluate_batch,
        (sum(row_counts), 2 + n_features),
        cards.n_partitions,
        matrices.merge_trials,
    )
    return [
        state_trials.reshape(-1, n_draws, 2 + n_features)
        for state_trials in np.split(trials, np.cumsum(row_counts)[:-1])
    ]
