"""Tests for the model lifecycle: cluster matching after retraining, per-card silhouettes and Spark ML persistence."""

import shutil
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import SQLTransformer

from tests.support import collect_by_key, collect_rows
from tests.tables import make_profile, make_spend_model, write_tables
from tillwise.errors import DataError, ModelError
from tillwise.operators.estimator import Segmenter, SegmenterModel
from tillwise.operators.matching import (
    solve_linear_assignment,
    match_segments,
    segment_recovery,
)
from tillwise.operators.model import SegmentModel
from tillwise.plans import lifecycle
from tillwise.schemas import FEATURES
from tillwise.sources.models import load_model
from tillwise.sources.published import PublishedModel, publish_model
from tillwise.sources.storage import read_report
from tillwise.sources.tables import read_table

# Spends of 50 and 150 are each equidistant from two of these centroids.
SPARSE_ID_CENTROIDS = {-4: 100.0, 3: 200.0, 2**40: 0.0, 2**41: 9000.0}
EXPECTED_CLUSTER_BY_SPEND = {
    None: 2**40,
    49.999999999: 2**40,
    50.0: -4,
    150.0: -4,
    150.000000001: 3,
}


def write_spend_tables(folder, centroids, spends):
    profiles = [make_profile(f"c{i}", monetary=spend) for i, spend in enumerate(spends)]
    return write_tables(folder, card_profiles=profiles, **make_spend_model(centroids))


@pytest.mark.parametrize("k", range(1, 8))
def test_linear_assignment_matches_brute_force_minimum_cost(k):
    rng = np.random.default_rng(k)
    all_assignments = np.array(list(permutations(range(k))))
    for cost_bound in (1, 2, 5, 10**12) * 15:
        costs = rng.integers(-cost_bound, cost_bound, (k, k))
        assignment = solve_linear_assignment(costs)
        assert sorted(assignment) == list(range(k))
        assert (
            costs[range(k), assignment].sum()
            == costs[range(k), all_assignments].sum(axis=1).min()
        )


def test_matching_permuted_cluster_ids_reassigns_no_cards(spark, sample_dir):
    stored_model = load_model(spark, sample_dir)
    permuted_model = SegmentModel.of(
        stored_model.scaler,
        dict(enumerate(np.random.default_rng(0).permutation(stored_model.centroids))),
    )
    matching = match_segments(
        read_table(spark, sample_dir, "card_profiles"), stored_model, permuted_model
    )
    assert (
        matching.model.cluster_ids == stored_model.cluster_ids
        and (matching.model.centroids == stored_model.centroids).all()
    )
    assert matching.pairs.where("n_cards > 0 AND NOT is_matched").isEmpty()


def test_retraining_converges_and_matching_minimises_reassignments(
    spark, sample_dir, tmp_path
):
    lifecycle.retrain_and_match_segments(spark, sample_dir, tmp_path)
    model = load_model(spark, tmp_path / "model_v1")
    cards_pdf = read_table(spark, tmp_path, "retrained_profiles").toPandas()
    assert model.cluster_ids == load_model(spark, sample_dir).cluster_ids

    features_pdf = cards_pdf[list(FEATURES)]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    sq_distances = ((scaled_pdf.to_numpy()[:, None] - model.centroids) ** 2).sum(axis=2)
    assert cards_pdf.sq_distance.to_numpy() == pytest.approx(sq_distances.min(axis=1))
    cluster_means = scaled_pdf.groupby(cards_pdf.cluster_id).transform("mean")
    assert (
        cards_pdf.sq_distance.sum()
        <= 1.01 * ((scaled_pdf - cluster_means) ** 2).sum().sum()
    )

    ids = model.cluster_ids
    pair_counts = cards_pdf.value_counts(["cluster_id", "old_cluster"])
    contingency = np.array(
        [[pair_counts.get((new, old), 0) for old in ids] for new in ids]
    )
    assert (~cards_pdf.is_moved).sum() == contingency[
        range(len(ids)), list(permutations(range(len(ids))))
    ].sum(axis=1).max()
    pairs = collect_by_key(
        read_table(spark, tmp_path, "segment_matching"), "cluster_id", "old_cluster"
    )
    assert [
        [pairs[new, old]["n_cards"] for old in ids] for new in ids
    ] == contingency.tolist()
    assert all(pair["is_matched"] == (new == old) for (new, old), pair in pairs.items())


def test_segment_recovery_uses_optimal_matching_per_trial(spark):
    card_counts = {
        (1, 10, 2): 6,
        (1, 10, 0): 2,
        (1, 20, 0): 4,
        (1, 30, 1): 3,
        (2, 10, 0): 5,
        (2, 20, 0): 1,
        (2, 30, 2): 3,
    }
    rows = [row for row, n_cards in card_counts.items() for _ in range(n_cards)]
    refits_df = spark.createDataFrame(
        rows, "trial int, base_cluster long, refit_cluster long"
    )
    assert segment_recovery(refits_df, (10, 20, 30), 2).collect() == [
        (10, 13, 11, (6 / 8 + 5 / 6) / 2, 6 / 8, "stable", 20, 2),
        (20, 5, 4, 4 / 6 / 2, 0.0, "dissolves", 10, 1),
        (30, 6, 6, 1.0, 1.0, "stable", None, 0),
    ]


def test_segment_that_splits_a_natural_cluster_is_unstable(spark, tmp_path):
    spends = [
        centre + offset
        for centre in (0.0, 8000.0, 10_000.0)
        for offset in range(60 if centre < 9000 else 25)
    ]
    folder = write_spend_tables(tmp_path, {3: 30.0, 5: 60.0, 8: 9000.0}, spends)
    stability = collect_by_key(
        lifecycle.segment_stability(spark, folder, n_trials=2), "cluster_id"
    )
    assert (
        stability[5]["n_kept"],
        stability[5]["verdict"],
        stability[5]["rival_cluster"],
    ) == (0, "dissolves", 3)
    assert (
        stability[3]["n_kept"] == stability[3]["n_drawn"]
        and stability[8]["rival_cluster"] == 5
    )
    assert sum(row["n_drawn"] for row in stability.values()) == 2 * 116


def test_mean_silhouette_matches_spark_clustering_evaluator(spark, sample_dir):
    predictions_df = SegmenterModel.of(load_model(spark, sample_dir)).transform(
        read_table(spark, sample_dir, "card_profiles")
    )
    expected = ClusteringEvaluator(predictionCol="cluster_id").evaluate(predictions_df)
    assert lifecycle.card_segment_fit(
        spark, sample_dir
    ).first().overall_silhouette == pytest.approx(expected, abs=1e-9)


def test_silhouette_handles_singleton_clusters_identical_profiles_and_ties(
    spark, tmp_path
):
    silhouettes_df = lifecycle.card_segment_fit(
        spark,
        write_spend_tables(tmp_path, SPARSE_ID_CENTROIDS, [100.0, 100.0, None, 200.0]),
    )
    assert sorted(silhouettes_df.collect()) == [
        ("c0", -4, 3, 0.0, 10_000.0, 1.0, 1.0, 0.5),
        ("c1", -4, 3, 0.0, 10_000.0, 1.0, 1.0, 0.5),
        ("c2", 2**40, -4, None, 10_000.0, 0.0, 0.0, 0.5),
        ("c3", 3, -4, None, 10_000.0, 0.0, 0.0, 0.5),
    ]
    silhouettes_df = lifecycle.card_segment_fit(
        spark, write_spend_tables(tmp_path, SPARSE_ID_CENTROIDS, [99.0, 101.0])
    )
    assert sorted(silhouettes_df.collect()) == [
        (card, -4, None, 4.0, None, None, None, None) for card in ("c0", "c1")
    ]


def test_estimator_supports_pipeline_fit_save_and_load(spark, tmp_path):
    profiles_df = read_table(
        spark,
        write_spend_tables(
            tmp_path, SPARSE_ID_CENTROIDS, [1.0, 2.0, 900.0, 901.0, -1.0]
        ),
        "card_profiles",
    )
    positive_spend_filter = SQLTransformer(
        statement="SELECT * FROM __THIS__ WHERE monetary > 0"
    )
    segmenter = Segmenter(
        k=2, numStarts=2, inputCols=["monetary", "frequency"], predictionCol="tier"
    )
    Pipeline(stages=[positive_spend_filter, segmenter]).save(str(tmp_path / "recipe"))
    Pipeline.load(str(tmp_path / "recipe")).fit(profiles_df).save(
        str(tmp_path / "fitted")
    )
    tiers_df = (
        PipelineModel.load(str(tmp_path / "fitted"))
        .transform(profiles_df)
        .select("card_code", "tier")
    )
    assert dict(tiers_df.collect()) == {"c0": 1, "c1": 1, "c2": 0, "c3": 0}


def test_all_model_formats_break_ties_consistently(spark, tmp_path):
    summary_df = lifecycle.publish_scoring_model(
        spark,
        write_spend_tables(tmp_path, SPARSE_ID_CENTROIDS, EXPECTED_CLUSTER_BY_SPEND),
        tmp_path / "out",
    )
    assert (
        collect_by_key(summary_df, "cluster_id", "feature")[2**41, "monetary"][
            "card_mean"
        ]
        is None
    )
    stored_model = load_model(spark, tmp_path)
    profiles_df = read_table(spark, tmp_path, "card_profiles")
    model_path = read_report(spark, tmp_path / "out", "publishing_report")["model"]
    pipeline_model = PipelineModel.load(model_path)
    assert {type(stage) for stage in pipeline_model.stages} == {SQLTransformer}
    SegmenterModel.of(stored_model).save(str(tmp_path / "stage"))
    for predict in (
        stored_model.assign,
        pipeline_model.transform,
        SegmenterModel.load(str(tmp_path / "stage")).transform,
    ):
        assert (
            dict(predict(profiles_df).select("monetary", "cluster_id").collect())
            == EXPECTED_CLUSTER_BY_SPEND
        )

    published_model = PublishedModel.load(spark, model_path)
    rows = collect_rows(profiles_df)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setJobGroup("one profile", "must stay empty")
    assert {
        row["monetary"]: published_model.score_profile(row) for row in rows
    } == EXPECTED_CLUSTER_BY_SPEND
    assert published_model.score_profile([None] * 25) == 2**40 and not get_job_ids(
        "one profile"
    )
    for incomplete_profile in ([0.0] * 24, {"monetary": 1.0}):
        with pytest.raises(ModelError, match="features"):
            published_model.score_profile(incomplete_profile)
    with pytest.raises(DataError, match="icb_score"):
        published_model.score(profiles_df.drop("icb_score"))
    shutil.copytree(
        model_path, tmp_path / "partial", ignore=shutil.ignore_patterns("1_SQL*")
    )
    with pytest.raises(ModelError, match="no complete scoring model"):
        PublishedModel.load(spark, tmp_path / "partial")


def test_publishing_fails_when_exported_model_predictions_differ(
    spark, tmp_path, monkeypatch
):
    def publish_perturbed_model(spark, model, folder):
        return publish_model(
            spark,
            SegmentModel(model.scaler, model.cluster_ids, model.centroids * 1.01),
            folder,
        )

    monkeypatch.setattr(lifecycle, "publish_model", publish_perturbed_model)
    with pytest.raises(ModelError, match="places 2 cards in other clusters"):
        lifecycle.publish_scoring_model(
            spark,
            write_spend_tables(
                tmp_path, SPARSE_ID_CENTROIDS, EXPECTED_CLUSTER_BY_SPEND
            ),
            tmp_path / "out",
        )
    assert read_report(spark, tmp_path / "out", "publishing_report") is None
