"""Exact order statistics and percentiles without sorting a column or collecting it in one task.

Spark's ``percentile`` keeps every distinct value of a column in one aggregation buffer. This module instead finds each
target position by iterative histogram refinement: a pass counts the values per bucket of the range containing the
position, and the bucket it falls in becomes the next range. Only bucket counts are shuffled, whatever the distribution.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import inf, isfinite
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.errors import DataError
from tillwise.operators.bounded import collect_at_most, create_small_dataframe

HISTOGRAM_CELLS = 8192
# A range with at most this many values gets one bucket per distinct value, which resolves it in that pass.
MAX_VALUES_TO_SETTLE = 50_000


class ValueRange(NamedTuple):
    """A range of a series with ``n_values`` values from ``low`` to ``high``, preceded by ``n_below`` smaller values."""

    series: int
    low: float
    high: float
    n_values: int
    n_below: int = 0


@dataclass(frozen=True)
class ColumnSummary:
    """Summary statistics of a column's non-null values. If there are none, all fields but ``n_values`` are None."""

    n_values: int = 0
    total: float | None = None
    low: float | None = None
    high: float | None = None
    sorted_values: Mapping[int, float] | None = None

    @property
    def mean(self) -> float | None:
        """The arithmetic mean, free of summation error when all values are equal."""
        return self.low if self.low == self.high else self.total / self.n_values

    def lower_percentile(self, level: int) -> float | None:
        """Like ``percentile``, but return the lower of the two adjacent values instead of interpolating."""
        return (
            self.sorted_values[_bracketing_positions(level, self.n_values)[0]]
            if self.n_values
            else None
        )

    def percentile(
        self, level: int, floor: float = -inf, ceiling: float = inf
    ) -> float | None:
        """Return a percentile requested from ``summarise_columns``, interpolated linearly after clipping the values."""
        if not self.n_values:
            return None
        lower, upper = (
            min(max(self.sorted_values[i], floor), ceiling)
            for i in _bracketing_positions(level, self.n_values)
        )
        return lower + (upper - lower) * (level * (self.n_values - 1) % 100 / 100)


def unpivot_to_series(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Unpivot the non-null values of ``columns`` to long format: ``series`` (column index), ``value`` and ``weight``.

    The ``weight`` column, if given, holds the number of identical rows that each row represents.
    """
    values = F.posexplode(F.array(*columns)).alias("series", "value")
    weights = (F.col(weight) if weight else F.lit(1)).alias("weight")
    return df.select(values, weights).filter(F.col("value").isNotNull())


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[int],
    weight: str | None = None,
) -> dict[str, ColumnSummary]:
    """Compute totals, min, max and exact percentiles at ``levels`` (0 to 100) of double columns, in shared passes."""
    summaries = summarise_series(
        unpivot_to_series(df, columns, weight), levels, len(columns)
    )
    return {
        name: summaries.get(series, ColumnSummary())
        for series, name in enumerate(columns)
    }


def summarise_series(
    values: DataFrame, levels: Sequence[int], max_series: int
) -> dict[int, ColumnSummary]:
    """Compute the ``summarise_columns`` statistics for values in the long format of ``unpivot_to_series``."""
    totals = values.groupBy("series").agg(
        F.sum("weight").alias("n_values"),
        F.sum(F.col("value") * F.col("weight")).alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    rows = collect_at_most(totals, max_series)
    if not all(isfinite(row.high - row.low) for row in rows):
        raise DataError("percentiles need finite values")
    target_positions = {
        ValueRange(row.series, row.low, row.high, row.n_values): {
            position
            for level in levels
            for position in _bracketing_positions(level, row.n_values)
        }
        for row in rows
    }
    stats = order_statistics(values, target_positions)
    return {
        row.series: ColumnSummary(
            row.n_values, row.total, row.low, row.high, stats[row.series]
        )
        for row in rows
    }


def order_statistics(
    values: DataFrame, wanted: Mapping[ValueRange, Iterable[int]]
) -> dict[int, dict[int, float]]:
    """Return the values at the requested zero-based positions of each sorted series.

    ``values`` is in the long format of ``unpivot_to_series``; each key of ``wanted`` spans one whole series.
    """
    results: dict[int, dict[int, float]] = {bounds.series: {} for bounds in wanted}
    searches = [
        (bounds, position)
        for bounds, positions in wanted.items()
        for position in positions
    ]
    while searches:
        for bounds, position in searches:
            if bounds.low == bounds.high:
                results[bounds.series][position] = bounds.low
        unresolved = [
            (bounds, position)
            for bounds, position in searches
            if bounds.low != bounds.high
        ]
        searches = _narrow_ranges(values, unresolved) if unresolved else []
    return results


def _narrow_ranges(
    values: DataFrame, searches: list[tuple[ValueRange, int]]
) -> list[tuple[ValueRange, int]]:
    """Narrow each search's range to the histogram bucket containing its position, in a single pass."""
    positions_by_range: dict[ValueRange, list[int]] = {}
    for bounds, position in searches:
        positions_by_range.setdefault(bounds, []).append(position)
    ranges = create_small_dataframe(
        values.sparkSession,
        [(*bounds, positions) for bounds, positions in positions_by_range.items()],
        "series bigint, low double, high double, span_values bigint, span_below bigint, positions array<bigint>",
    )
    range_key = ["series", "span_below"]

    value = F.col("value")
    bucket = F.when(F.col("span_values") <= MAX_VALUES_TO_SETTLE, value).otherwise(
        F.width_bucket(value, "low", "high", HISTOGRAM_CELLS)
    )
    histogram = (
        values.join(F.broadcast(ranges), "series")
        .filter(value.between(F.col("low"), F.col("high")))
        .groupBy(*range_key, bucket.alias("cell"))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum("weight").alias("n_values"),
        )
    )
    cumulative_count = F.col("span_below") + F.sum("n_values").over(
        Window.partitionBy(*range_key).orderBy("cell")
    )
    matched_buckets = (
        histogram.withColumn("n_below", cumulative_count - F.col("n_values"))
        .join(
            F.broadcast(
                ranges.select(*range_key, F.explode("positions").alias("position"))
            ),
            range_key,
        )
        .filter(
            (F.col("position") - F.col("n_below")).between(0, F.col("n_values") - 1)
        )
        .select(*ValueRange._fields, "position")
    )
    return [
        (ValueRange(*row[:-1]), row.position)
        for row in collect_at_most(matched_buckets, len(searches))
    ]


def _bracketing_positions(level: int, n_values: int) -> tuple[int, int]:
    """Return the positions on either side of a percentile. Integer arithmetic avoids floating-point error."""
    lower, remainder = divmod(level * (n_values - 1), 100)
    return lower, lower + (remainder > 0)
