"""Measure feature and segment drift between each snapshot and the model's training baseline.

Features are binned at the baseline's exact deciles, and each segment is its own bin. The population stability index
(PSI) compares the bin proportions. All measures and snapshots share one scan, and only per-bin counts are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.operators.features import fill_null_features
from tillwise.operators.quantiles import summarise_columns
from tillwise.schemas import FEATURES

SNAPSHOT, SEGMENT = "snapshot_date", "segment"
DECILES = tuple(range(10, 100, 10))
# Slightly above the rounding error of a profile stored with four decimal places.
EDGE_TOLERANCE = 6e-5
# Conventional PSI thresholds.
SHIFTING_FROM, DRIFTED_FROM = 0.10, 0.25


def bin_counts(baseline: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute ``n_cards`` and ``total`` per ``snapshot_date``, ``measure`` and ``bin``; the baseline has a null date.

    Both inputs require the feature columns (nulls count as 0) and ``cluster_id``. Values equal to a decile get their
    own bin, so drift in either direction is detected even when most cards share the same value.
    """
    baseline = fill_null_features(baseline).select(
        F.lit(None).cast("date").alias(SNAPSHOT), "cluster_id", *FEATURES
    )
    cards = baseline.unionByName(
        fill_null_features(snapshots).select(*baseline.columns)
    )
    unpivoted = cards.select(
        SNAPSHOT,
        "cluster_id",
        F.posexplode(F.array(*FEATURES, F.lit(None))).alias("at", "value"),
    )
    bin_index = F.expr(
        " + ".join(f"int(value > bounds[{i}])" for i in range(2 * len(DECILES)))
    )
    return (
        unpivoted.withColumn("bounds", F.get(_bounds(baseline), "at"))
        .groupBy(SNAPSHOT, "at", F.coalesce(bin_index, "cluster_id").alias("bin"))
        .agg(F.count("*").alias("n_cards"), F.sum("value").alias("total"))
        .select(
            SNAPSHOT,
            F.get(F.lit([*FEATURES, SEGMENT]), "at").alias("measure"),
            "bin",
            "n_cards",
            "total",
        )
    )


def compute_stability_index(counts: DataFrame) -> DataFrame:
    """Compute the PSI, ``verdict``, and baseline and snapshot means per snapshot and measure from stored ``bin_counts``.

    Bin proportions are floored at 0.5 divided by the smaller population size, so empty bins keep the PSI finite.
    Returns no rows if the baseline is empty.
    """
    snapshots = counts.filter(F.col(SNAPSHOT).isNotNull())
    dates = snapshots.agg(F.collect_set(SNAPSHOT)).scalar()
    baseline = (
        counts.filter(F.col(SNAPSHOT).isNull())
        .withColumnsRenamed({"n_cards": "n_baseline", "total": "baseline_total"})
        .withColumn("dates", dates)
        .withColumn(SNAPSHOT, F.explode("dates"))
    )
    measure_window = Window.partitionBy(SNAPSHOT, "measure")
    sizes = {
        "size": F.sum("n_cards").over(measure_window),
        "baseline_size": F.sum("n_baseline").over(measure_window),
    }
    bins = (
        snapshots.join(baseline, [SNAPSHOT, "measure", "bin"], "full")
        .withColumns(sizes)
        .filter("baseline_size > 0")
    )

    min_share = 0.5 / F.least("size", "baseline_size")
    actual_share = F.greatest(zero_if_null("n_cards") / F.col("size"), min_share)
    expected_share = F.greatest(
        zero_if_null("n_baseline") / F.col("baseline_size"), min_share
    )
    psi = F.col("stability_index")
    drift_status = (
        F.when(psi >= DRIFTED_FROM, "drifted")
        .when(psi >= SHIFTING_FROM, "shifting")
        .otherwise("stable")
    )
    return (
        bins.groupBy(SNAPSHOT, "measure")
        .agg(
            F.sum("n_cards").alias("n_cards"),
            (F.sum("baseline_total") / F.sum("n_baseline")).alias("baseline_mean"),
            (F.sum("total") / F.sum("n_cards")).alias("mean"),
            F.sum(
                (actual_share - expected_share) * F.ln(actual_share / expected_share)
            ).alias("stability_index"),
        )
        .withColumn("verdict", drift_status)
    )


def _bounds(baseline: DataFrame) -> Column:
    """Build each feature's bin edges, just below and just above each decile.

    Deciles are not interpolated; otherwise an edge could equal a stored value, whose bin would depend on rounding error.
    """
    array_exprs = []
    for summary in summarise_columns(baseline, FEATURES, DECILES).values():
        deciles = [summary.lower_percentile(level) or 0.0 for level in DECILES]
        bounds = (
            f"{decile + sign * EDGE_TOLERANCE!r}D"
            for decile in deciles
            for sign in (-1, 1)
        )
        array_exprs.append(f"array({', '.join(bounds)})")
    return F.expr(f"array({', '.join(array_exprs)})")
