"""Lifecycle jobs for a deployed model: fit and stability evaluation, retraining and publishing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import ModelError
from tillwise.functions.columns import zero_if_null
from tillwise.operators.bounded import collect_at_most, create_small_dataframe
from tillwise.operators.estimator import Segmenter
from tillwise.operators.features import build_card_features
from tillwise.operators.matching import match_segments, segment_recovery
from tillwise.operators.model import MAX_CLUSTERS
from tillwise.operators.segment_fit import (
    compute_card_silhouettes,
    with_mean_silhouettes,
)
from tillwise.operators.training import refit_on_samples
from tillwise.plans.ingest import read_clean_lines
from tillwise.schemas import FEATURES
from tillwise.settings import (
    DEFAULT_CALENDAR,
    DEFAULT_TRAINING_CONFIG,
    DEFAULT_VOCABULARY,
    TrainingConfig,
    RetailerVocabulary,
)
from tillwise.sources.models import load_model, save_model_version
from tillwise.sources.published import PublishedModel, publish_model
from tillwise.sources.storage import Location, resolve_output_folder, write_report
from tillwise.sources.tables import Source, read_table, staged, write_table

__all__ = [
    "card_segment_fit",
    "segment_stability",
    "retrain_and_match_segments",
    "publish_scoring_model",
]

_MODEL_SHEET_SCHEMA = (
    "cluster_id bigint, feature string, feature_pos int, feature_mean double, feature_scale double,"
    " scaled_centre double, centre double, n_cards bigint, card_mean double"
)


def card_segment_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each card's silhouette score and nearest neighbouring segment under the saved model."""
    silhouettes_df = compute_card_silhouettes(
        read_table(spark, source, "card_profiles"), load_model(spark, source)
    )
    return with_mean_silhouettes(staged(silhouettes_df, "card-fits"))


def segment_stability(
    spark: SparkSession,
    source: Source,
    n_trials: int = 5,
    draw_percent: int = 80,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Measure each segment's stability across subsample refits and find the segment it loses the most cards to.

    ``bootstrap_stability`` scores the same refits at the model level. This job matches their clusters to the saved
    ones, to identify personas that would not survive retraining before a campaign is built on them.
    """
    model = load_model(spark, source)
    refits_df = refit_on_samples(
        read_table(spark, source, "card_profiles"),
        model,
        training,
        n_trials,
        draw_percent,
    )
    return segment_recovery(refits_df, model.cluster_ids, n_trials)


def retrain_and_match_segments(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    first_day: date = date(2025, 1, 1),
    last_day: date = DEFAULT_CALENDAR.as_of,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Retrain on purchases in a date range, align cluster IDs with the saved model, and flag reassigned cards.

    Writes the model as the next ``model_v<N>``, card counts per old and new cluster pair as ``segment_matching``,
    and the period's profiles with both assignments as ``retrained_profiles``. The saved model is not modified.
    """
    folder = resolve_output_folder(spark, output_dir, "retraining")
    saved_model = load_model(spark, source)
    profiles_df = build_card_features(
        read_clean_lines(spark, source, first_day, last_day), last_day, vocabulary
    )
    profiles_df = staged(profiles_df.select("card_code", *FEATURES), "period-profiles")
    segmenter = Segmenter(
        k=len(saved_model.cluster_ids),
        numStarts=training.n_starts,
        maxIter=training.max_iterations,
        seed=training.seed,
    )
    matching = match_segments(
        profiles_df, saved_model, segmenter.fit(profiles_df).segment_model()
    )
    write_table(matching.pairs, folder, "segment_matching")
    path = save_model_version(spark, matching.model, folder)

    model = load_model(spark, path)
    labelled_df = model.with_squared_distance(
        model.assign(saved_model.assign(profiles_df, into="old_cluster")), "sq_distance"
    )
    labelled_df = labelled_df.withColumn(
        "is_moved", F.col("cluster_id") != F.col("old_cluster")
    )
    labelled_df = write_table(labelled_df, folder, "retrained_profiles")
    counts = labelled_df.agg(
        F.count("*").alias("n_cards"), F.count_if("is_moved").alias("n_moved")
    ).first()
    write_report(spark, folder, "retraining_report", {"model": path} | counts.asDict())
    return labelled_df.select(
        "card_code", "old_cluster", "cluster_id", "is_moved", "sq_distance"
    )


def publish_scoring_model(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Publish the saved model as a standard Spark ML pipeline and verify that their cluster assignments match.

    Writes the next ``scoring_model_v<N>``; ``publishing_report`` records its path only after validation passes. Returns
    the reloaded model's parameters, one row per cluster and feature, with the cluster's card count and feature mean.
    """
    folder = resolve_output_folder(spark, output_dir, "publishing")
    saved_model = load_model(spark, source)
    path = publish_model(spark, saved_model, folder)
    published_model = PublishedModel.load(spark, path)
    model = published_model.numbers
    scaler = published_model.numbers.scaler

    scored_df = saved_model.assign(
        published_model.score(read_table(spark, source, "card_profiles")),
        into="stored_cluster",
    )
    summary_df = scored_df.groupBy("cluster_id").agg(
        F.count("*").alias("n_cards"),
        F.count_if(~F.col("cluster_id").eqNullSafe(F.col("stored_cluster"))).alias(
            "n_differing"
        ),
        F.array(*(F.avg(zero_if_null(name)) for name in scaler.features)).alias(
            "means"
        ),
    )
    stats_by_cluster = {
        row.cluster_id: row for row in collect_at_most(summary_df, MAX_CLUSTERS + 1)
    }
    if n_mismatches := sum(row.n_differing for row in stats_by_cluster.values()):
        raise ModelError(
            f"the copy at {path} places {n_mismatches} cards in other clusters than the saved model"
        )
    n_cards = sum(row.n_cards for row in stats_by_cluster.values())
    write_report(
        spark, folder, "publishing_report", {"model": path, "n_cards_checked": n_cards}
    )

    rows = []
    for cluster_id, centroid in zip(
        model.cluster_ids, model.centroids.tolist(), strict=True
    ):
        stats = stats_by_cluster.get(cluster_id)
        for i, (name, mean, scale, centre) in enumerate(
            zip(scaler.features, scaler.means, scaler.scales, centroid)
        ):
            count_and_mean = (stats.n_cards, stats.means[i]) if stats else (0, None)
            rows.append(
                (
                    cluster_id,
                    name,
                    i + 1,
                    mean,
                    scale,
                    centre,
                    centre * scale + mean,
                    *count_and_mean,
                )
            )
    return create_small_dataframe(spark, rows, _MODEL_SHEET_SCHEMA)
