"""Training, model selection, refinement and stability testing for card profile segmentations."""

import statistics
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import ModelError
from tillwise.functions.columns import lookup
from tillwise.operators.bounded import collect_at_most, create_small_dataframe
from tillwise.operators.kmeans import (
    NO_CHANGE_TOLERANCE,
    Fit,
    find_best_fits,
    run_lloyd,
    assign_to_centroids,
)
from tillwise.operators.model import Scaler, SegmentModel
from tillwise.operators.points import scaled_cards
from tillwise.operators.sampling import build_sample_filters
from tillwise.operators.seeding import CentroidInit
from tillwise.operators.silhouette import compute_silhouette_scores
from tillwise.operators.validity import (
    ValidityIndices,
    rand_agreement,
    validity_indices,
)
from tillwise.settings import TrainingConfig

# (threshold, verdict) pairs. The first threshold that the mean adjusted Rand index exceeds applies.
STABILITY_VERDICTS = (
    (0.80, "very_stable"),
    (0.60, "acceptable"),
    (-np.inf, "unstable"),
)


class Candidate(NamedTuple):
    """The best fit found for one cluster count, with its scores."""

    k: int
    fit: Fit
    indices: ValidityIndices
    silhouette: float | None


def fit_segments(
    profiles: DataFrame, scaler: Scaler, k: int, training: TrainingConfig
) -> Fit:
    """Return the best of several k-means fits with ``k`` clusters."""
    with scaled_cards(profiles, scaler) as cards:
        fits = find_best_fits(cards, [k], training)
    if not fits:
        raise _too_few_profiles_error(k)
    return fits[0, k]


def compare_cluster_counts(
    profiles: DataFrame, scaler: Scaler, training: TrainingConfig
) -> list[Candidate]:
    """Fit and score each cluster count in ascending order, skipping those with too few distinct profiles."""
    with scaled_cards(profiles, scaler) as cards:
        fits = list(find_best_fits(cards, training.cluster_counts, training).values())
        if not fits:
            raise _too_few_profiles_error(training.min_clusters)
        indices = validity_indices(cards, fits)
        silhouettes = compute_silhouette_scores(
            profiles, cards, [fit.centroids for fit in fits], training.seed
        )
    return [
        Candidate(len(fit.centroids), fit, *scores)
        for fit, *scores in zip(fits, indices, silhouettes)
    ]


def select_best_candidate(candidates: list[Candidate]) -> Candidate:
    """Return the candidate with the highest silhouette score, breaking ties by the smaller cluster count."""
    if degenerate_ks := [
        candidate.k for candidate in candidates if candidate.silhouette is None
    ]:
        raise ModelError(
            f"the fit with {degenerate_ks[0]} clusters put all cards into one"
        )
    return max(candidates, key=lambda candidate: candidate.silhouette)


def score_table(spark: SparkSession, candidates: list[Candidate]) -> DataFrame:
    """Return one row of scores per candidate, flagging the best candidate for each metric."""
    best_ks = (
        select_best_candidate(candidates).k,
        max(candidates, key=lambda candidate: candidate.indices.calinski_harabasz).k,
        min(candidates, key=lambda candidate: candidate.indices.davies_bouldin).k,
    )
    rows = []
    for k, _, indices, silhouette in candidates:
        scores = (
            indices.inertia,
            silhouette,
            indices.calinski_harabasz,
            indices.davies_bouldin,
        )
        rows.append((k, indices.n_cards, *scores, *(k == best_k for best_k in best_ks)))
    return create_small_dataframe(
        spark,
        rows,
        "k int, n_cards bigint, inertia double, silhouette double, calinski_harabasz double, davies_bouldin double,"
        " is_chosen boolean, best_calinski boolean, best_davies boolean",
    )


def centroid_table(spark: SparkSession, model: SegmentModel, fit: Fit) -> DataFrame:
    """Return the centroid, card count and inertia of each cluster in a fitted model."""
    rows = zip(
        model.cluster_ids,
        fit.centroids.tolist(),
        map(int, fit.sizes),
        fit.inertias.tolist(),
    )
    return create_small_dataframe(
        spark,
        rows,
        "cluster_id bigint, centroid array<double>, n_cards bigint, inertia double",
    )


def model_indices(profiles: DataFrame, model: SegmentModel) -> ValidityIndices:
    """Compute a model's cluster validity indices over all profiles."""
    with scaled_cards(profiles, model.scaler) as cards:
        return validity_indices(
            cards, assign_to_centroids(cards, [CentroidInit(0, model.centroids)])
        )[0]


def refine(
    profiles: DataFrame, model: SegmentModel, max_iterations: int
) -> tuple[SegmentModel, Fit]:
    """Update a model's centroids with Lloyd's algorithm until assignments converge, keeping its cluster IDs and scaler."""
    with scaled_cards(profiles, model.scaler) as cards:
        (fit,) = run_lloyd(
            cards,
            [CentroidInit(0, model.centroids)],
            max_iterations,
            NO_CHANGE_TOLERANCE,
        )
    return SegmentModel(model.scaler, model.cluster_ids, fit.centroids), fit


def refit_on_samples(
    profiles: DataFrame,
    model: SegmentModel,
    training: TrainingConfig,
    n_trials: int,
    sample_percent: int,
) -> DataFrame:
    """Refit on one random sample per trial and return each sampled card's original and refitted cluster.

    Trial ``t`` (1-based) samples and fits with seed ``training.seed + t - 1``. All trials share passes over the data.
    """
    n_cards = profiles.count()
    k = len(model.cluster_ids)
    seeds = range(training.seed, training.seed + n_trials)
    sample_filters = build_sample_filters(
        profiles, n_cards * sample_percent // 100, n_cards, seeds
    )
    with scaled_cards(profiles, model.scaler, sample_filters) as cards:
        fits = find_best_fits(cards, [k], training)
    if len(fits) < n_trials:
        raise _too_few_profiles_error(k)

    labelled = model.assign(
        profiles.select("card_code", *model.scaler.features), into="base_cluster"
    )
    for trial in range(n_trials):
        labelled = (
            fits[trial, k]
            .as_model(model.scaler)
            .assign(labelled, into=f"refit_{trial}")
        )
    refit_labels = F.array(
        *(
            F.when(is_sampled, F.col(f"refit_{trial}"))
            for trial, is_sampled in enumerate(sample_filters)
        )
    )
    return (
        labelled.select(
            "card_code",
            "base_cluster",
            F.posexplode(refit_labels).alias("trial", "refit_cluster"),
        )
        .filter(F.col("refit_cluster").isNotNull())
        .select(
            (F.col("trial") + 1).alias("trial"),
            "card_code",
            "base_cluster",
            "refit_cluster",
        )
    )


def with_stability(refits: DataFrame, n_trials: int) -> DataFrame:
    """Add the adjusted Rand index per trial, its mean and population standard deviation, and a verdict on the mean."""
    agreement = rand_agreement(
        refits, "base_cluster", "refit_cluster", per=["trial"]
    ).select("trial", "ari")
    ari_by_trial = dict(sorted(collect_at_most(agreement, n_trials)))
    mean_ari = statistics.fmean(ari_by_trial.values())
    return refits.withColumns(
        {
            "ari": lookup(ari_by_trial, "trial"),
            "ari_mean": F.lit(mean_ari),
            "ari_std": F.lit(statistics.pstdev(ari_by_trial.values())),
            "verdict": F.lit(
                next(
                    verdict
                    for threshold, verdict in STABILITY_VERDICTS
                    if mean_ari > threshold
                )
            ),
        }
    )


def _too_few_profiles_error(k: int) -> ModelError:
    return ModelError(
        f"cannot fit {k} clusters: there are fewer different profiles than that"
    )
