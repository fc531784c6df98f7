"""Descriptive statistics, histograms and correlations of numeric columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, product
from math import inf, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null, ratio_or_zero
from tillwise.functions.matrices import to_matrix
from tillwise.operators.array_sums import sum_batches
from tillwise.operators.bounded import collect_at_most, create_small_dataframe
from tillwise.operators.quantiles import (
    ColumnSummary,
    unpivot_to_series,
    summarise_columns,
)
from tillwise.operators.ranking import report_row_number

QUARTILES = (25, 50, 75)
# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
STRONG_CORRELATION = 0.5
# A variance below this fraction of the mean square is treated as floating-point error in a constant column.
VARIANCE_NOISE = 1e-12


class HistogramAxis(NamedTuple):
    """The range of a histogram and its number of bins."""

    low: float
    cap: float
    n_bins: int


@dataclass(frozen=True)
class Binning:
    """Equal-width bins from a column's minimum to its maximum, after percentile capping or clipping."""

    n_bins: int
    cap_percentile: int = 100
    floor: float = -inf
    ceiling: float = inf

    def axis(self, summary: ColumnSummary) -> HistogramAxis:
        """Derive the histogram axis from a column summary."""
        low = min(max(summary.low, self.floor), self.ceiling)
        return HistogramAxis(
            low,
            summary.percentile(self.cap_percentile, self.floor, self.ceiling),
            self.n_bins,
        )


def describe_columns(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute each column's count, sum, mean, sample standard deviation, min, max and exact quartiles, ignoring nulls.

    ``weight`` optionally names a column of frequency weights.
    """
    summaries = summarise_columns(df, columns, QUARTILES, weight)
    sum_sq_exprs = (
        f"sum({weight or 1} * pow({name} - ({summaries[name].mean or 0.0!r}D), 2))"
        for name in columns
    )
    rows = []
    for (name, summary), sum_sq in zip(
        summaries.items(), df.selectExpr(*sum_sq_exprs).first()
    ):
        std = sqrt(sum_sq / (summary.n_values - 1)) if summary.n_values > 1 else None
        quartiles = [summary.percentile(level) for level in QUARTILES]
        rows.append(
            (
                name,
                summary.n_values,
                summary.total,
                summary.mean,
                std,
                summary.low,
                *quartiles,
                summary.high,
            )
        )
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "column_name string, n_values bigint, total double, mean double, std double, min_value double, p25 double,"
        " p50 double, p75 double, max_value double",
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Estimate each column's quantiles at ``levels`` (in percent) in a single pass, using mergeable sketches."""
    estimates = F.percentile_approx(
        "value", [level / 100 for level in levels], SKETCH_ACCURACY
    )
    sketches = (
        unpivot_to_series(df, columns)
        .groupBy("series")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
    )
    grid = [
        (*column, *level)
        for column, level in product(enumerate(columns), enumerate(levels))
    ]
    estimate = F.get("estimates", F.col("level_index")).alias("estimate")
    return (
        create_small_dataframe(
            df.sparkSession,
            grid,
            "series int, feature string, level_index int, level_pct int",
        )
        .join(F.broadcast(sketches), "series", "left")
        .select("feature", "level_pct", zero_if_null("n").alias("n_values"), estimate)
    )


def compute_histograms(df: DataFrame, binnings: Mapping[str, Binning]) -> DataFrame:
    """Return one row per column and bin, including empty bins, with the mean and median of the capped values.

    Bins are left-inclusive, and the last bin also includes the maximum.
    """
    levels = {50, *(binning.cap_percentile for binning in binnings.values())}
    summaries = summarise_columns(df, list(binnings), sorted(levels))
    axes = {
        name: binning.axis(summaries[name])
        for name, binning in binnings.items()
        if summaries[name].n_values
    }
    bin_stats = _aggregate_bins(df, axes) if axes else {}
    rows = []
    for name, (low, cap, n_bins) in axes.items():
        counts, totals = zip(
            *(bin_stats.get((name, bin_no), (0, 0.0)) for bin_no in range(n_bins))
        )
        mean = sum(totals) / sum(counts)
        median = summaries[name].percentile(50, low, cap)
        edges = [low + bin_no * (cap - low) / n_bins for bin_no in range(n_bins + 1)]
        rows += [
            (name, i, edges[i], edges[i + 1], counts[i], mean, median)
            for i in range(n_bins)
        ]
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "feature string, bin_no int, bin_start double, bin_end double, n_cards bigint, capped_mean double,"
        " capped_median double",
    )


def _aggregate_bins(
    df: DataFrame, axes: Mapping[str, HistogramAxis]
) -> dict[tuple[str, int], tuple[int, float]]:
    """Return the count and sum of the capped values, keyed by column name and bin number."""
    names = list(axes)
    indexed_axes = [(series, *axis) for series, axis in enumerate(axes.values())]
    bounds = create_small_dataframe(
        df.sparkSession, indexed_axes, "series int, low double, cap double, n_bins int"
    )
    capped = F.least(F.greatest("value", "low"), "cap")
    position = ratio_or_zero(
        F.col("n_bins") * (capped - F.col("low")), F.col("cap") - F.col("low")
    )
    bins = (
        unpivot_to_series(df, names)
        .join(F.broadcast(bounds), "series")
        .groupBy("series", F.least(F.floor(position), F.col("n_bins") - 1))
        .agg(F.count("*"), F.sum(capped))
    )
    rows = collect_at_most(bins, sum(axis.n_bins for axis in axes.values()))
    return {
        (names[series], bin_no): (count, total) for series, bin_no, count, total in rows
    }


def compute_correlations(
    df: DataFrame, columns: Sequence[str], n_ranked: int = 10
) -> DataFrame:
    """Compute Pearson's r for each column pair over pairwise-complete rows, and rank the strongest correlations.

    Uses four matrix products per batch instead of one aggregate per pair. Values are mean-centred first to avoid
    losing precision when offsets are large.
    """
    n_columns = len(columns)
    means = np.array(
        df.selectExpr(*(f"coalesce(avg({name}), 0D)" for name in columns)).first()
    )

    def compute_co_moments(batch: pa.RecordBatch) -> np.ndarray:
        values = to_matrix(batch["point"], n_columns) - means
        not_null = (~np.isnan(values)).astype(float)
        values = np.nan_to_num(values)
        return np.stack(
            [
                not_null.T @ not_null,
                values.T @ not_null,
                (values * values).T @ not_null,
                values.T @ values,
            ]
        )

    points = df.select(F.array(*columns).alias("point"))
    counts, sums, sum_sq, cross_products = sum_batches(
        points, compute_co_moments, (4, n_columns, n_columns)
    )
    # Entry [a, b] holds the statistic for column a over the rows where column b is also non-null.
    centred_sum_sq = sum_sq - sums * sums / np.maximum(counts, 1)
    centred_products = cross_products - sums * sums.T / np.maximum(counts, 1)
    has_variance = centred_sum_sq > VARIANCE_NOISE * sum_sq

    def pearson(a: int, b: int) -> float | None:
        if not (has_variance[a, b] and has_variance[b, a]):
            return None
        return min(
            max(
                centred_products[a, b]
                / sqrt(centred_sum_sq[a, b] * centred_sum_sq[b, a]),
                -1.0,
            ),
            1.0,
        )

    rows = [
        (columns[a], columns[b], int(counts[a, b]), pearson(a, b))
        for a, b in combinations(range(n_columns), 2)
    ]
    pairs = create_small_dataframe(
        df.sparkSession,
        rows,
        "feature_a string, feature_b string, n_cards bigint, r double",
    )
    rank = report_row_number(F.abs("r").desc_nulls_last(), "feature_a", "feature_b")
    return pairs.withColumns(
        {
            "is_strong": zero_if_null(F.abs("r")) > STRONG_CORRELATION,
            "top_rank": F.when(F.col("r").isNotNull() & (rank <= n_ranked), rank),
        }
    )
