"""Jobs that train, refresh, apply and evaluate segmentation models."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import lookup
from tillwise.operators import training as fitting
from tillwise.operators import validity
from tillwise.operators.bounded import create_small_dataframe
from tillwise.operators.features import fill_null_features
from tillwise.operators.model import Scaler
from tillwise.operators.personas import with_persona_names
from tillwise.operators.projection import with_principal_components
from tillwise.operators.sampling import draw_cards
from tillwise.operators.silhouette import model_silhouette
from tillwise.schemas import DIVERSITY_FEATURES, RFM_FEATURES
from tillwise.settings import DEFAULT_TRAINING_CONFIG, TrainingConfig
from tillwise.sources.models import (
    load_model,
    save_model,
    save_model_version,
    save_scaler,
)
from tillwise.sources.storage import (
    Location,
    join_path,
    resolve_output_folder,
    write_report,
)
from tillwise.sources.tables import Source, read_lookup, read_table, staged, write_table

__all__ = [
    "standardise_features",
    "fit_nine_segments",
    "select_cluster_count",
    "train_segment_model",
    "refine_centroids",
    "assign_segments",
    "sample_cards",
    "segment_validity_indices",
    "segment_silhouette",
    "segment_kruskal_wallis",
    "bootstrap_stability",
    "segment_legacy_agreement",
    "pca_projection",
]

MODEL_FOLDER = "model"
SILHOUETTE_TARGET = 0.40


def read_segmented_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``card_profiles``, fill null features with 0 and assign each card a ``cluster_id`` using the saved model."""
    return load_model(spark, source).assign(
        fill_null_features(read_table(spark, source, "card_profiles"))
    )


def standardise_features(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Scale every feature to zero mean and unit variance, and save the scaler under ``scaler`` for later scoring."""
    profiles_df = read_table(spark, source, "card_profiles")
    scaler = Scaler.fit(profiles_df)
    save_scaler(
        spark,
        scaler,
        join_path(resolve_output_folder(spark, output_dir, "standardise"), "scaler"),
    )
    return scaler.transform(profiles_df)


def fit_nine_segments(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    n_clusters: int = 9,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Fit a model with a fixed number of clusters, save it under ``model`` and return its centroids."""
    profiles_df = read_table(spark, source, "card_profiles")
    scaler = Scaler.fit(profiles_df)
    fit_result = fitting.fit_segments(profiles_df, scaler, n_clusters, training)
    model = fit_result.as_model(scaler)
    save_model(
        spark,
        model,
        join_path(resolve_output_folder(spark, output_dir, "fit"), MODEL_FOLDER),
    )
    return fitting.centroid_table(spark, model, fit_result)


def select_cluster_count(
    spark: SparkSession,
    source: Source,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Fit a model for each candidate k and score it by inertia, silhouette, Calinski-Harabasz and Davies-Bouldin."""
    profiles_df = read_table(spark, source, "card_profiles")
    return fitting.score_table(
        spark,
        fitting.compare_cluster_counts(profiles_df, Scaler.fit(profiles_df), training),
    )


def train_segment_model(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Train and save the model with the best silhouette score, then reload it and label every card.

    Writes ``model``, ``cluster_count_scores``, ``labelled_profiles`` and ``training_report``. Clusters are numbered
    from 0 by descending spend. Returns each card's cluster and its squared distance to the centroid.
    """
    folder = resolve_output_folder(spark, output_dir, "training")
    profiles_df = read_table(spark, source, "card_profiles")
    scaler = Scaler.fit(profiles_df)
    candidates = fitting.compare_cluster_counts(profiles_df, scaler, training)
    best_candidate = fitting.select_best_candidate(candidates)
    write_table(
        fitting.score_table(spark, candidates).coalesce(1),
        folder,
        "cluster_count_scores",
    )
    save_model(
        spark, best_candidate.fit.as_model(scaler), join_path(folder, MODEL_FOLDER)
    )
    cluster_sizes = dict(enumerate(map(int, best_candidate.fit.sizes)))
    metrics = best_candidate.indices._asdict() | {
        "silhouette": best_candidate.silhouette,
        "cluster_sizes": cluster_sizes,
    }
    write_report(spark, folder, "training_report", metrics)

    model = load_model(spark, join_path(folder, MODEL_FOLDER))
    labelled_df = model.with_squared_distance(model.assign(profiles_df), "sq_distance")
    labelled_df = write_table(labelled_df, folder, "labelled_profiles")
    return labelled_df.select(
        "card_code", F.lit(best_candidate.k).alias("k"), "cluster_id", "sq_distance"
    )


def refine_centroids(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Refit on the current profiles, warm-starting from the saved centroids, and save a new model version.

    Cluster IDs are preserved, so persona names and migration rules stay valid. ``shift`` is how far each centroid moved.
    """
    saved_model = load_model(spark, source)
    model, fit_result = fitting.refine(
        read_table(spark, source, "card_profiles"), saved_model, training.max_iterations
    )
    save_model_version(spark, model, resolve_output_folder(spark, output_dir, "refine"))
    shifts = dict(
        zip(
            model.cluster_ids,
            np.linalg.norm(model.centroids - saved_model.centroids, axis=1).tolist(),
        )
    )
    return fitting.centroid_table(spark, model, fit_result).withColumn(
        "shift", lookup(shifts, "cluster_id")
    )


def assign_segments(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Assign each profile to the saved model's nearest centroid and add its persona name.

    Writes the profiles with these columns as ``labelled_profiles``.
    """
    model = load_model(spark, source)
    assigned_df = model.with_squared_distance(
        model.assign(read_table(spark, source, "card_profiles")), "distance"
    )
    enriched_df = with_persona_names(
        assigned_df, read_lookup(spark, source, "persona_names")
    )
    folder = resolve_output_folder(spark, output_dir, "assign")
    labelled_df = write_table(
        enriched_df.withColumn("distance", F.sqrt("distance")),
        folder,
        "labelled_profiles",
    )
    return labelled_df.select("card_code", "cluster_id", "distance", "persona_name")


def sample_cards(
    spark: SparkSession, source: Source, size: int = 5000, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of cards with cluster, ``icb_score`` and spend, for plots and spot checks."""
    profiles_df = read_table(spark, source, "card_profiles")
    sample_df = draw_cards(profiles_df, size, profiles_df.count(), seed)
    return (
        load_model(spark, source)
        .assign(sample_df)
        .select("card_code", "cluster_id", "icb_score", "monetary")
    )


def segment_validity_indices(spark: SparkSession, source: Source) -> DataFrame:
    """Score the saved model on all cards by inertia, Calinski-Harabasz and Davies-Bouldin."""
    indices = fitting.model_indices(
        read_table(spark, source, "card_profiles"), load_model(spark, source)
    )
    schema = "n_cards bigint, n_clusters int, inertia double, calinski_harabasz double, davies_bouldin double"
    return create_small_dataframe(spark, [indices], schema)


def segment_silhouette(
    spark: SparkSession, source: Source, seed: int = 42
) -> DataFrame:
    """Estimate the saved model's mean silhouette score and check whether it exceeds the target of 0.40."""
    profiles_df = read_table(spark, source, "card_profiles")
    n_cards, silhouette = model_silhouette(profiles_df, load_model(spark, source), seed)
    row = (
        n_cards,
        silhouette,
        silhouette is not None and silhouette > SILHOUETTE_TARGET,
    )
    return create_small_dataframe(
        spark, [row], "n_cards bigint, silhouette double, meets_target boolean"
    )


def segment_kruskal_wallis(spark: SparkSession, source: Source) -> DataFrame:
    """Run a Kruskal-Wallis test on each RFM and diversity feature for differences between segments."""
    model = load_model(spark, source)
    assigned_df = model.assign(read_table(spark, source, "card_profiles"))
    return validity.kruskal_wallis(
        assigned_df, RFM_FEATURES + DIVERSITY_FEATURES, model.cluster_ids
    )


def bootstrap_stability(
    spark: SparkSession,
    source: Source,
    n_trials: int = 5,
    draw_percent: int = 80,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Refit on random subsamples of the cards and measure each refit's agreement with the saved model."""
    profiles_df = read_table(spark, source, "card_profiles")
    model = load_model(spark, source)
    refits_df = staged(
        fitting.refit_on_samples(profiles_df, model, training, n_trials, draw_percent),
        "refits",
    )
    return fitting.with_stability(refits_df, n_trials)


def segment_legacy_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the adjusted Rand index between the learned segments and the legacy rule-based segments."""

    def cast_to_long(col_name: str) -> Column:
        overflow_error = F.raise_error(
            "a group has too many cards to count its pairs in a bigint"
        )
        return F.coalesce(F.col(col_name).try_cast("long"), overflow_error)

    cards_df = read_segmented_cards(spark, source).filter(
        F.col("rfm_segment_id").isNotNull()
    )
    return validity.rand_agreement(cards_df, "cluster_id", "rfm_segment_id").select(
        "n_cards",
        cast_to_long("pairs_first").alias("pairs_cluster"),
        cast_to_long("pairs_second").alias("pairs_legacy"),
        cast_to_long("pairs_both").alias("pairs_both"),
        "ari",
    )


def pca_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project each card onto the first two principal components and add its segment."""
    projected_df = with_principal_components(read_table(spark, source, "card_profiles"))
    return (
        load_model(spark, source)
        .assign(projected_df)
        .select(
            "card_code",
            "cluster_id",
            "pc1",
            "pc2",
            "pc1_variance_ratio",
            "pc2_variance_ratio",
        )
    )
