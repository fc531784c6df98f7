"""Check segmentation training, sampling and statistical tests against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import (
    Model,
    read_features,
    compute_inertia,
    squared_distances,
    standardise,
)
from tests.support import assert_same_rows, collect_by_key, collect_rows
from tests.tables import make_profile, make_spend_model, write_tables
from tillwise.errors import ModelError
from tillwise.functions.distributions import chi_squared_tail
from tillwise.functions.matrices import nearest
from tillwise.operators.bounded import create_small_dataframe
from tillwise.operators.validity import rand_agreement
from tillwise.plans import modelling
from tillwise.schemas import FEATURES
from tillwise.settings import TrainingConfig
from tillwise.sources.models import load_model, get_model_paths
from tillwise.sources.storage import read_report
from tillwise.sources.tables import Inputs, read_table, write_table

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["awkward_dir", "sample_dir"], indirect=True
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def points(sample_dir):
    return standardise(read_features(sample_dir))


@pytest.fixture(scope="module")
def distances(points):
    return np.sqrt(squared_distances(points, points)).T


@pytest.fixture(scope="module")
def independent_fits(points):
    return {k: brute_force.fit_best_labels(points, k) for k in range(4, 12)}


def to_pandas_by_card(df, features):
    return df.toPandas().set_index("card_code").loc[features.index]


def test_centroid_ties_resolve_to_lowest_cluster_id(spark, tmp_path):
    profiles = [
        make_profile("between", monetary=20.0),
        make_profile("on", monetary=10.0),
        make_profile("unknown", monetary=None),
    ]
    write_tables(
        tmp_path,
        card_profiles=profiles,
        **make_spend_model({8: 10.0, 3: 30.0, 9: 10.0}),
    )
    assigned = (
        modelling.assign_segments(spark, tmp_path, tmp_path)
        .orderBy("card_code")
        .collect()
    )
    assert assigned == [
        ("between", 3, 10.0, "Cluster 3"),
        ("on", 8, 0.0, "Cluster 8"),
        ("unknown", 8, 10.0, "Cluster 8"),
    ]
    assert "cluster_id" not in read_table(spark, tmp_path, "card_profiles").columns


def test_floating_point_ties_resolve_to_lowest_id_in_all_scoring_paths(spark, tmp_path):
    write_tables(
        tmp_path,
        card_profiles=[make_profile("a", monetary=1.1)],
        **make_spend_model({0: 1.1 - 0.25, 1: 1.1 + 0.25}),
    )
    model = load_model(spark, tmp_path)
    profiles = read_table(spark, tmp_path, "card_profiles")
    assert model.assign(profiles).first().cluster_id == 0
    for overrides in ({"monetary": "monetary"}, {"frequency": "frequency"}):
        assert (
            model.reassign(
                model.freeze(profiles, overrides), overrides, into="cluster_id"
            )
            .first()
            .cluster_id
            == 0
        )
    assert nearest(read_features(tmp_path).values, model.centroids).tolist() == [0]


def test_load_model_rejects_incomplete_or_mismatched_models(spark, tmp_path):
    write_tables(tmp_path, segment_scaler=make_spend_model({})["segment_scaler"])
    with pytest.raises(ModelError, match="lacks segment_centroids"):
        load_model(spark, tmp_path)
    write_tables(
        tmp_path, segment_centroids=[{"cluster_id": 4, "centroid": [0.0] * 24}]
    )
    with pytest.raises(
        ModelError, match="centroid 4 has 24 values but the scaler has 25"
    ):
        load_model(spark, tmp_path)


def test_scoring_from_frozen_features_matches_full_rescoring(spark, sample_dir):
    model = load_model(spark, sample_dir)
    overrides = {"monetary": "doubled", "recency_days": "recency_days"}
    profiles = read_table(spark, sample_dir, "card_profiles").withColumn(
        "doubled", 2 * F.col("monetary")
    )
    expected = model.assign(profiles.withColumn("monetary", F.col("doubled")))
    actual = model.reassign(
        model.freeze(profiles, overrides), overrides, into="cluster_id"
    )
    assert_same_rows(
        *(
            collect_rows(df.select("card_code", "cluster_id"))
            for df in (actual, expected)
        )
    )


def test_saved_scaler_reproduces_the_standardised_features(
    spark, awkward_dir, tmp_path
):
    features = read_features(awkward_dir)
    scaled = to_pandas_by_card(
        modelling.standardise_features(spark, awkward_dir, tmp_path), features
    )
    scaler = (
        read_table(spark, tmp_path / "scaler", "segment_scaler")
        .orderBy("feature_pos")
        .toPandas()
    )
    assert tuple(scaler.feature) == FEATURES
    recomputed = (
        features.fillna(0).values - scaler.feature_mean.values
    ) / scaler.feature_scale.values
    assert (scaled.values == recomputed).all()
    assert not scaled.pct_house.any()


def test_nine_segment_fit_is_converged_deterministic_and_saved(
    spark, sample_dir, tmp_path, points, independent_fits
):
    clusters = modelling.fit_nine_segments(spark, sample_dir, tmp_path)
    summary = clusters.toPandas().sort_values("cluster_id")
    sq_distances = squared_distances(points, np.stack(summary.centroid))
    labels = sq_distances.argmin(axis=1)
    assert summary.n_cards.tolist() == np.bincount(labels).tolist()
    assert summary.inertia.tolist() == pytest.approx(
        np.bincount(labels, sq_distances.min(axis=1))
    )
    assert summary.inertia.sum() <= min(
        1.01 * compute_inertia(points, labels),
        1.08 * compute_inertia(points, independent_fits[9]),
    )
    assert (
        Model.read(tmp_path / "model").clusters(read_features(sample_dir)).tolist()
        == labels.tolist()
    )

    write_table(
        read_table(spark, sample_dir, "card_profiles").repartition(5),
        tmp_path,
        "card_profiles",
    )
    assert_same_rows(
        collect_rows(modelling.fit_nine_segments(spark, tmp_path)),
        collect_rows(clusters),
    )


def test_single_outlier_gets_its_own_cluster(spark, larger_dir, tmp_path):
    profiles = read_table(spark, larger_dir, "card_profiles")
    outlier = profiles.limit(1).withColumns(
        {"card_code": F.lit("walk-in"), "monetary": F.lit(1e7)}
    )
    write_table(
        profiles.union(outlier.withColumn("frequency", F.lit(1e5))),
        tmp_path,
        "card_profiles",
    )
    clusters = collect_by_key(
        modelling.fit_nine_segments(spark, tmp_path), "cluster_id"
    )
    assert clusters[0]["n_cards"] == 1
    assert sum(row["n_cards"] for row in clusters.values()) == profiles.count() + 1


def test_cluster_count_scores_match_independent_fits(
    spark, sample_dir, points, distances, independent_fits
):
    scores = modelling.select_cluster_count(spark, sample_dir).toPandas().set_index("k")
    assert scores.index.tolist() == list(independent_fits)
    for k, labels in independent_fits.items():
        row = scores.loc[k]
        assert row.inertia == pytest.approx(compute_inertia(points, labels), rel=0.08)
        assert row.silhouette == pytest.approx(
            brute_force.silhouette(distances, labels), abs=0.06
        )
        between_cluster_ss = (points**2).sum() - row.inertia
        assert row.calinski_harabasz == pytest.approx(
            between_cluster_ss * (len(points) - k) / (row.inertia * (k - 1)), rel=0.03
        )
    best_k_values = [
        scores.index[scores[flag]].item()
        for flag in ("is_chosen", "best_calinski", "best_davies")
    ]
    assert best_k_values == [
        scores.silhouette.idxmax(),
        scores.calinski_harabasz.idxmax(),
        scores.davies_bouldin.idxmin(),
    ]


def test_training_labels_match_saved_model(
    spark, sample_dir, tmp_path, distances, independent_fits
):
    features = read_features(sample_dir)
    cards = to_pandas_by_card(
        modelling.train_segment_model(spark, sample_dir, tmp_path), features
    )
    model = Model.read(tmp_path / "model")
    report = read_report(spark, tmp_path, "training_report")
    assert cards.cluster_id.tolist() == model.clusters(features).tolist()
    assert cards.sq_distance.values == pytest.approx(
        squared_distances(model.scaled(features), model.centroids).min(1)
    )
    assert (
        set(cards.k) == {cards.cluster_id.nunique()} == {len(report["cluster_sizes"])}
    )
    assert (
        features.monetary.fillna(0)
        .groupby(cards.cluster_id)
        .mean()
        .is_monotonic_decreasing
    )
    assert report["silhouette"] == pytest.approx(
        brute_force.silhouette(distances, cards.cluster_id.values), abs=1e-6
    )
    assert (
        report["silhouette"]
        >= max(
            brute_force.silhouette(distances, labels)
            for labels in independent_fits.values()
        )
        - 0.03
    )
    assert read_table(spark, tmp_path, "cluster_count_scores").count() == 8


def test_cluster_counts_above_distinct_profile_count_are_skipped(spark, tmp_path):
    write_tables(
        tmp_path,
        card_profiles=[
            make_profile(str(card), monetary=card % 5 / 10) for card in range(40)
        ],
    )
    scores = collect_by_key(modelling.select_cluster_count(spark, tmp_path), "k")
    assert list(scores) == [4, 5]
    assert (scores[5]["calinski_harabasz"], scores[5]["is_chosen"]) == (1.0, True)
    with pytest.raises(ModelError, match="cannot fit 9 clusters"):
        modelling.fit_nine_segments(spark, tmp_path)


def write_many_profiles(spark, folder, n_cards, **features):
    columns = (
        f"CAST({features.get(name, 0)} AS DOUBLE) AS {name}" for name in FEATURES
    )
    write_table(
        spark.range(n_cards).selectExpr("CAST(id AS STRING) AS card_code", *columns),
        folder,
        "card_profiles",
    )


def test_rare_profiles_in_large_dataset_allow_every_cluster_count(spark, tmp_path):
    write_many_profiles(
        spark, tmp_path, 200_000, monetary="if(id < 12, 10 + 20 * id, id % 4 * 100)"
    )
    assert list(
        collect_by_key(
            modelling.select_cluster_count(spark, tmp_path, TrainingConfig(n_starts=2)),
            "k",
        )
    ) == [*range(4, 12)]
    sizes = [
        row.n_cards for row in modelling.fit_nine_segments(spark, tmp_path).collect()
    ]
    assert len(sizes) == 9 and min(sizes) > 0 and sum(sizes) == 200_000


@pytest.mark.parametrize("n_cards", [5000, 200_000])
def test_outliers_form_separate_clusters_regardless_of_dataset_size(
    spark, tmp_path, n_cards
):
    feature_exprs = {
        name: f"if(id = {i}, 1e6, pmod(hash(id, {i}), 50))"
        for i, name in enumerate(FEATURES[:3])
    }
    write_many_profiles(spark, tmp_path, n_cards, **feature_exprs)
    assert (
        modelling.train_segment_model(
            spark, tmp_path, tmp_path, TrainingConfig(n_starts=2)
        )
        .first()
        .k
        == 4
    )
    silhouette = (
        modelling.segment_silhouette(
            spark, Inputs(tmp_path, get_model_paths(tmp_path / "model"))
        )
        .first()
        .silhouette
    )
    assert (
        0.99
        < silhouette
        == pytest.approx(read_report(spark, tmp_path, "training_report")["silhouette"])
    )


def test_nine_segment_inertia_on_larger_sample_is_close_to_independent_fit(
    spark, larger_dir
):
    points = standardise(read_features(larger_dir))
    inertia = modelling.fit_nine_segments(spark, larger_dir).toPandas().inertia.sum()
    assert inertia <= 1.08 * compute_inertia(
        points, brute_force.fit_best_labels(points, 9)
    )


@parametrize_datasets
def test_refine_centroids_matches_reference_lloyd_iterations(spark, folder, tmp_path):
    initial_model = Model.read(folder)
    features = read_features(folder)
    scaled = initial_model.scaled(features)
    for version, max_iterations in enumerate([2, 300], start=1):
        expected = brute_force.run_lloyd_kmeans(
            scaled, initial_model.centroids, max_iterations
        )
        summary = modelling.refine_centroids(
            spark, folder, tmp_path, TrainingConfig(max_iterations=max_iterations)
        ).toPandas()
        sq_distances = squared_distances(scaled, expected)
        labels = sq_distances.argmin(axis=1)
        k = len(expected)
        assert summary.cluster_id.tolist() == initial_model.ids.tolist()
        assert np.stack(summary.centroid) == pytest.approx(expected, abs=1e-9)
        assert summary.n_cards.tolist() == np.bincount(labels, minlength=k).tolist()
        assert summary.inertia.values == pytest.approx(
            np.bincount(labels, sq_distances.min(axis=1), k), abs=1e-6
        )
        assert summary["shift"].values == pytest.approx(
            np.linalg.norm(expected - initial_model.centroids, axis=1)
        )
        refined_model = Model.read(tmp_path / f"model_v{version}")
        assert refined_model.centroids == pytest.approx(expected, abs=1e-9)
        assert (refined_model.means == initial_model.means).all() and (
            refined_model.scales == initial_model.scales
        ).all()


@parametrize_datasets
def test_silhouette_is_exact_up_to_ten_thousand_cards(spark, folder):
    model = Model.read(folder)
    features = read_features(folder)
    scaled = model.scaled(features)
    expected = brute_force.silhouette(
        np.sqrt(squared_distances(scaled, scaled)).T, model.clusters(features)
    )
    result = modelling.segment_silhouette(spark, folder).first()
    assert result == (len(features), pytest.approx(expected, abs=1e-6), expected > 0.4)


def test_sampled_silhouette_is_accurate_and_deterministic(spark, larger_dir):
    model = Model.read(larger_dir)
    features = read_features(larger_dir)
    scaled = model.scaled(features)
    sample_indices = range(0, len(features), 15)
    distance_rows = (
        np.linalg.norm(scaled - point, axis=1) for point in scaled[sample_indices]
    )
    first, second = (
        modelling.segment_silhouette(spark, larger_dir).first().silhouette
        for _ in range(2)
    )
    assert (
        first
        == second
        == pytest.approx(
            brute_force.silhouette(
                distance_rows, model.clusters(features), sample_indices
            ),
            abs=0.02,
        )
    )


def test_silhouette_includes_cluster_missing_from_sample(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwise.operators.silhouette.SAMPLED_CARDS", 20)
    profiles = [
        make_profile(str(card), monetary=float(card % 2)) for card in range(2000)
    ] + [make_profile("big", monetary=900.0)]
    write_tables(
        tmp_path, card_profiles=profiles, **make_spend_model({0: 0.0, 1: 900.0})
    )
    assert modelling.segment_silhouette(spark, tmp_path).first() == (
        2001,
        pytest.approx(1, abs=0.002),
        True,
    )


def test_validity_scores_are_undefined_for_single_cluster(spark, tmp_path):
    profiles = [make_profile(str(card), monetary=float(card)) for card in range(8)]
    write_tables(
        tmp_path, card_profiles=profiles, **make_spend_model({0: 0.0, 1: 900.0})
    )
    assert modelling.segment_silhouette(spark, tmp_path).first() == (8, None, False)
    assert modelling.segment_validity_indices(spark, tmp_path).first() == (
        8,
        1,
        pytest.approx(140),
        None,
        None,
    )
    assert modelling.segment_kruskal_wallis(spark, tmp_path).isEmpty()


def test_kruskal_wallis_matches_globally_ranked_reference(spark, sample_dir):
    features = read_features(sample_dir)
    labels = pd.Series(Model.read(sample_dir).clusters(features), features.index)
    results = collect_by_key(
        modelling.segment_kruskal_wallis(spark, sample_dir), "feature"
    )
    assert list(results) == list(FEATURES[:15])
    for name, row in results.items():
        assert (row["n_values"], row["n_groups"]) == (
            features[name].count(),
            labels.nunique(),
        )
        assert row["h_statistic"] == pytest.approx(
            brute_force.kruskal_wallis(features[name], labels), rel=1e-9
        )


def test_kruskal_wallis_skips_sparse_features_and_returns_null_for_constants(
    spark, tmp_path
):
    profiles = [
        make_profile(
            str(card),
            monetary=100.0 * (card % 2),
            frequency=card // 3 - 2.0,
            max_basket=float(card) or None,
        )
        for card in range(12)
    ]
    profiles = [
        row | {"avg_basket": None if row["monetary"] else 1.0} for row in profiles
    ]
    write_tables(
        tmp_path,
        card_profiles=profiles,
        **make_spend_model({0: 0.0, 1: 100.0, 2: 900.0}),
    )
    features = read_features(tmp_path)
    results = collect_by_key(
        modelling.segment_kruskal_wallis(spark, tmp_path), "feature"
    )
    assert set(FEATURES[:15]) - set(results) == {"max_basket", "avg_basket"}
    assert [
        results["icb_score"][name]
        for name in ("h_statistic", "p_value", "is_significant")
    ] == [None, None, False]
    statistic = brute_force.kruskal_wallis(features.frequency, features.monetary)
    assert results["frequency"]["p_value"] == pytest.approx(
        chi_squared_tail(statistic, 1)
    )
    assert (
        results["monetary"]["is_significant"],
        results["frequency"]["is_significant"],
    ) == (True, False)


@pytest.mark.parametrize(
    ("first", "second"), [("aabbbcc", "xxxyyzz"), ("aabb", "yyxx"), ("abab", "xxyy")]
)
def test_rand_index_matches_brute_force_pair_counts(spark, first, second):
    result = rand_agreement(
        create_small_dataframe(spark, zip(first, second), "a string, b string"),
        "a",
        "b",
    ).first()
    pair_counts = [
        brute_force.count_same_label_pairs(list(labels))
        for labels in (first, second, zip(first, second))
    ]
    assert result == (
        len(first),
        *pair_counts,
        pytest.approx(brute_force.adjusted_rand_index(first, second)),
    )


@pytest.mark.parametrize("labels", ["", "a", "aaa", "abc"])
def test_rand_index_is_one_for_degenerate_clusterings(spark, labels):
    assert (
        rand_agreement(
            create_small_dataframe(spark, zip(labels, labels), "a string, b string"),
            "a",
            "b",
        )
        .first()
        .ari
        == 1
    )


def test_bootstrap_stability_subsamples_refits_and_reports_ari(spark, sample_dir):
    model = Model.read(sample_dir)
    features = read_features(sample_dir)
    result = modelling.bootstrap_stability(spark, sample_dir).toPandas()
    trials = dict(list(result.groupby("trial")))
    assert list(trials) == [1, 2, 3, 4, 5]
    assert len({frozenset(trial.card_code) for trial in trials.values()}) == 5
    for trial in trials.values():
        sample = features.loc[trial.card_code]
        scaled = model.scaled(sample)
        assert len(trial) == trial.card_code.nunique() == len(features) * 8 // 10
        assert trial.base_cluster.tolist() == model.clusters(sample).tolist()
        assert compute_inertia(
            scaled, trial.refit_cluster.values
        ) <= 1.08 * compute_inertia(scaled, brute_force.fit_best_labels(scaled, 9))
        assert trial.ari.values == pytest.approx(
            brute_force.adjusted_rand_index(trial.base_cluster, trial.refit_cluster)
        )
    ari_scores = result.groupby("trial").ari.first()
    verdict = (
        "very_stable"
        if ari_scores.mean() > 0.8
        else "acceptable" if ari_scores.mean() > 0.6 else "unstable"
    )
    (summary,) = (
        result[["ari_mean", "ari_std", "verdict"]]
        .drop_duplicates()
        .itertuples(index=False)
    )
    assert summary == (
        pytest.approx(ari_scores.mean()),
        pytest.approx(ari_scores.std(ddof=0)),
        verdict,
    )


@parametrize_datasets
def test_pca_projection_matches_eigendecomposition(spark, folder):
    features = read_features(folder)
    scaled = standardise(features)
    cards = to_pandas_by_card(modelling.pca_projection(spark, folder), features)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(scaled.T))
    for component in (1, 2):
        eigenvector = eigenvectors[:, -component]
        eigenvector = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        assert cards[f"pc{component}"].values == pytest.approx(
            scaled @ eigenvector, abs=1e-8
        )
        assert cards[f"pc{component}_variance_ratio"].values == pytest.approx(
            eigenvalues[-component] / eigenvalues.sum()
        )
    assert cards.cluster_id.tolist() == Model.read(folder).clusters(features).tolist()


def test_card_sample_is_representative_of_population(spark, larger_dir, awkward_dir):
    features = read_features(larger_dir)
    clusters = pd.Series(Model.read(larger_dir).clusters(features), features.index)
    sample = (
        modelling.sample_cards(spark, larger_dir)
        .toPandas()
        .set_index("card_code", verify_integrity=True)
    )
    assert len(sample) == 5000
    assert sample.cluster_id.tolist() == clusters[sample.index].tolist()
    assert sample.monetary.equals(features.monetary[sample.index])
    share_diffs = sample.cluster_id.value_counts(
        normalize=True
    ) - clusters.value_counts(normalize=True)
    assert share_diffs.abs().max() < 0.03
    assert sample.index.str.startswith("-").mean() == pytest.approx(
        features.index.str.startswith("-").mean(), abs=0.03
    )
    assert modelling.sample_cards(spark, awkward_dir).count() == len(
        read_features(awkward_dir)
    )
