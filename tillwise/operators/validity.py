"""Cluster validation metrics: compactness, separation, rank tests and agreement between labellings."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwise.functions import matrices
from tillwise.functions.columns import zero_if_null
from tillwise.functions.distributions import chi_squared_tail
from tillwise.operators.bounded import cached, collect_at_most, create_small_dataframe
from tillwise.operators.kmeans import Fit
from tillwise.operators.points import ScaledCards, PopulationAggregator
from tillwise.operators.skew import Blocks

SIGNIFICANCE_LEVEL = 0.05
RANK_TEST_SIZE_THRESHOLD = 5


class ValidityIndices(NamedTuple):
    """Compactness and separation metrics. The last two fields are None with fewer than two non-empty clusters."""

    n_cards: int
    n_clusters: int
    inertia: float
    calinski_harabasz: float | None
    davies_bouldin: float | None


def validity_indices(cards: ScaledCards, fits: Sequence[Fit]) -> list[ValidityIndices]:
    """Compute the validity indices of every fit over all its cards in one additional pass."""
    kernels = (
        partial(matrices.distance_sums, centroids=fit.centroids, means=fit.means)
        for fit in fits
    )
    aggregators = [
        PopulationAggregator(fit.population, kernel, len(fit.centroids))
        for fit, kernel in zip(fits, kernels)
    ]
    return [
        _compute_indices(fit, scatter)
        for fit, scatter in zip(fits, cards.add_up(aggregators, n_columns=2))
    ]


def _compute_indices(fit: Fit, scatter: np.ndarray) -> ValidityIndices:
    non_empty = fit.sizes > 0
    sizes = fit.sizes[non_empty]
    means = fit.means[non_empty]
    distance_sums, squared_distance_sums = scatter[non_empty].T
    n_cards = int(sizes.sum())
    n_clusters = len(sizes)
    within_ss = float(squared_distance_sums.sum())
    inertia = within_ss + float(fit.gains.sum())
    if n_clusters < 2:
        return ValidityIndices(n_cards, n_clusters, inertia, None, None)

    between_ss = float(sizes @ matrices.squared_norms(means - sizes @ means / n_cards))
    # Identical points can have a tiny non-zero scatter because of floating-point error in their mean.
    has_scatter = within_ss > 1e-24 * fit.moments[:, 1].sum()
    calinski_harabasz = (
        between_ss * (n_cards - n_clusters) / (within_ss * (n_clusters - 1))
        if has_scatter
        else 1.0
    )

    mean_distances = distance_sums / sizes
    separations = np.linalg.norm(means[:, None] - means, axis=2)
    similarities = (mean_distances[:, None] + mean_distances) / np.where(
        separations > 0, separations, np.inf
    )
    return ValidityIndices(
        n_cards,
        n_clusters,
        inertia,
        calinski_harabasz,
        float(similarities.max(axis=1).mean()),
    )


def kruskal_wallis(
    labelled: DataFrame, features: Sequence[str], cluster_ids: Sequence[int]
) -> DataFrame:
    """Run a tie-corrected Kruskal-Wallis test across clusters on each feature's non-null values.

    A feature is tested only if there are at least two non-empty clusters and each has more than five values.
    Cards are first counted per distinct value, then ranks are derived from a blockwise running total of those counts.
    """
    count_cols = [f"n_{index}" for index in range(len(cluster_ids))]
    value_counts = (
        labelled.unpivot(["cluster_id"], list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            *(
                F.count_if(F.col("cluster_id") == cluster_id).alias(name)
                for cluster_id, name in zip(cluster_ids, count_cols)
            )
        )
        .withColumn(
            "n_tied",
            F.when(F.col("value").isNotNull(), sum(map(F.col, count_cols))).otherwise(
                0
            ),
        )
    )
    with cached(value_counts):
        rows = collect_at_most(
            _rank_sums(value_counts, count_cols), len(features) * len(cluster_ids)
        )
    stats_by_feature = {
        feature: [row for row in rows if row.feature == feature] for feature in features
    }
    return create_small_dataframe(
        labelled.sparkSession,
        [
            (feature, *_rank_test(cluster_stats))
            for feature, cluster_stats in stats_by_feature.items()
            if len(cluster_stats) >= 2
            and min(row.n_values for row in cluster_stats) > RANK_TEST_SIZE_THRESHOLD
        ],
        "feature string, n_values bigint, n_groups int, h_statistic double, p_value double, is_significant boolean",
    )


def _rank_sums(value_counts: DataFrame, count_cols: list[str]) -> DataFrame:
    """Compute the value count, rank sum and tie statistics per feature and non-empty cluster."""
    n_tied = F.col("n_tied").cast("double")
    mid_rank = F.col("n_tied_before") + (n_tied + 1) / 2
    return (
        Blocks.measure(value_counts, "feature", "value")
        .with_preceding(value_counts, ["n_tied"])
        .select("*", F.posexplode(F.array(*count_cols)).alias("cluster", "n_cards"))
        .filter(F.col("n_cards") > 0)
        .withColumn(
            "n_values",
            F.when(F.col("value").isNotNull(), F.col("n_cards")).otherwise(0),
        )
        .groupBy("feature", "cluster")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum(F.col("n_values") * mid_rank).alias("rank_sum"),
            F.sum(F.col("n_values") * (n_tied * n_tied - 1)).alias("tie_sum"),
            F.max("n_tied").alias("largest_tie"),
        )
    )


def _rank_test(
    cluster_stats: list[Row],
) -> tuple[int, int, float | None, float | None, bool]:
    n_values = sum(row.n_values for row in cluster_stats)
    if max(row.largest_tie for row in cluster_stats) == n_values:
        return n_values, len(cluster_stats), None, None, False
    between_ss = sum(
        row.n_values * (row.rank_sum / row.n_values - (n_values + 1) / 2) ** 2
        for row in cluster_stats
    )
    tie_correction = 1 - sum(row.tie_sum for row in cluster_stats) / (
        n_values**3 - n_values
    )
    statistic = 12 * between_ss / (n_values * (n_values + 1)) / tie_correction
    p_value = chi_squared_tail(statistic, len(cluster_stats) - 1)
    return (
        n_values,
        len(cluster_stats),
        statistic,
        p_value,
        p_value < SIGNIFICANCE_LEVEL,
    )


def rand_agreement(
    cards: DataFrame, first: str, second: str, per: Sequence[str] = ()
) -> DataFrame:
    """Compute the adjusted Rand index ``ari`` between two label columns, overall or grouped by ``per``.

    Pairs of cards that share the ``first`` label, the ``second`` or both are counted from the contingency table
    and its marginals, so the pairs are never materialised.
    """
    contingency = cards.groupBy(*per, first, second).count()
    with_marginals = contingency.groupingSets(
        [(*per, first, second), (*per, first), (*per, second)], *per, first, second
    ).agg(
        F.sum("count").alias("size"),
        (F.grouping(first) == 0).alias("by_first"),
        (F.grouping(second) == 0).alias("by_second"),
    )
    grouping_filters = {
        "pairs_first": ~F.col("by_second"),
        "pairs_second": ~F.col("by_first"),
        "pairs_both": F.col("by_first") & F.col("by_second"),
    }
    pair_counts = with_marginals.groupBy(*per).agg(
        zero_if_null(
            F.sum(F.when(grouping_filters["pairs_both"], F.col("size")))
        ).alias("n_cards"),
        *(
            zero_if_null(F.sum(F.when(condition, _n_pairs(F.col("size"))))).alias(name)
            for name, condition in grouping_filters.items()
        ),
    )
    pairs_first, pairs_second, pairs_both = map(F.col, grouping_filters)
    total_pairs = _n_pairs(F.col("n_cards"))
    expected = F.try_divide(
        pairs_first.cast("double") * pairs_second.cast("double"),
        total_pairs.cast("double"),
    )
    is_trivial = (pairs_first == pairs_second) & (
        (pairs_first == 0) | (pairs_first == total_pairs)
    )
    ari = F.try_divide(
        pairs_both - expected,
        (pairs_first + pairs_second).cast("double") / 2 - expected,
    )
    return pair_counts.withColumn("ari", F.when(is_trivial, 1.0).otherwise(ari))


def _n_pairs(size: Column) -> Column:
    """Count the unordered pairs among ``size`` items, using a decimal to avoid overflow with billions of items."""
    size = size.cast("decimal(15, 0)")
    return (size * (size - 1) / 2).cast("decimal(28, 0)")
