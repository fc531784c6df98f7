"""Running sums and lookup joins that stay parallel under heavy key skew.

A small sample is used to detect hot keys and range-partition their rows into equal-sized blocks; every other key is a
single block. Work is then partitioned by key and block. Other keys cost no more than in a plain window or join, and
tasks stay roughly balanced. The sample only affects partitioning, never the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null, ratio_or_zero
from tillwise.operators.bounded import hint_sort_merge_join

BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 8192
SAMPLED_ROWS_PER_BLOCK = 64


@dataclass(frozen=True, eq=False)
class Blocks:
    """Range partitioning of a table's groups into blocks along the ``order`` columns.

    ``position`` is finite and non-decreasing in that order. Rows of ``hot_keys`` start a new block at each boundary
    in ``cuts``; rows with equal positions stay in the same block.
    """

    key: str
    order: tuple[str, ...]
    position: Column
    hot_keys: list
    cuts: list[float]

    @classmethod
    def measure(cls, df: DataFrame, key: str, *order_cols: str) -> "Blocks":
        """Estimate blocks for groups sorted by a number, or by a date or timestamp and then a sequence number.

        A key is hot if it would fill more than one block. The sample size depends on the cluster, not the data volume.
        """
        n_rows, position = _count_and_position(df, order_cols)
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_blocks = min(BLOCKS_PER_PARTITION * n_partitions, MAX_BLOCKS)
        fraction = min(n_blocks * SAMPLED_ROWS_PER_BLOCK / max(n_rows, 1), 1.0)
        quantile_levels = F.expr(
            f"array({', '.join(f'{block / n_blocks}D' for block in range(1, n_blocks))})"
        )
        hot_keys, boundaries = (
            df.select(key, position.alias("position"))
            .sample(fraction, seed=0)
            .withColumn("n_sampled", F.count("*").over(Window.partitionBy(key)))
            .filter(F.col("n_sampled") > SAMPLED_ROWS_PER_BLOCK)
            .agg(
                F.collect_set(key),
                F.percentile_approx("position", quantile_levels, 8 * n_blocks),
            )
            .first()
        )
        # Bucketizer requires at least one inner split point.
        return cls(
            key, order_cols, position, hot_keys, sorted(set(boundaries or [0.0]))
        )

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot. Null keys always count as hot, since they never match in a join."""
        return F.col(self.key).isin(self.hot_keys) | F.col(self.key).isNull()

    def split(self, df: DataFrame) -> DataFrame:
        """Add each row's ``block``."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="block_position",
            outputCol="block",
        )
        bucketed = bucketizer.transform(
            df.withColumn("block_position", self.position)
        ).drop("block_position")
        return bucketed.withColumn(
            "block", F.when(self.is_hot, F.col("block").cast("int")).otherwise(0)
        )

    def look_up(self, df: DataFrame, *tables: DataFrame) -> DataFrame:
        """Add each row's ``block`` and left-join lookup tables with at most one row per key, shuffling ``df`` once.

        Only the lookup rows for hot keys are replicated to every block.
        """
        joined = self.split(df)
        block_ids = F.explode(
            F.sequence(F.lit(0), F.when(self.is_hot, len(self.cuts)).otherwise(0))
        )
        for table in tables:
            joined = joined.join(
                hint_sort_merge_join(table.withColumn("block", block_ids)),
                [self.key, "block"],
                "left",
            )
        return joined

    def with_preceding(
        self,
        df: DataFrame,
        sum_cols: Sequence[str],
        lasts: Sequence[str] = (),
        tables: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Add running sums and lagged values within each group as ``<column>_before``. Keys must not be null.

        ``sum_cols`` get the sum over all preceding rows (0 in the first row). ``lasts`` get the previous row's value
        (null in the first row). ``tables`` are joined in the same shuffle.
        """
        block_offsets = self._openings(
            self.split(df.filter(self.is_hot)), sum_cols, lasts
        )
        df = self.look_up(df, *tables).join(block_offsets, [self.key, "block"], "left")

        block_window = Window.partitionBy(self.key, "block").orderBy(*self.order)
        preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        is_first_in_block = F.row_number().over(block_window) == 1
        running_sums = {
            name: zero_if_null(f"{name}_before")
            + zero_if_null(F.sum(name).over(preceding_window))
            for name in sum_cols
        }
        lagged_values = {
            name: F.when(is_first_in_block, F.col(f"{name}_before")).otherwise(
                F.lag(name).over(block_window)
            )
            for name in lasts
        }
        return df.withColumns(
            {
                f"{name}_before": value
                for name, value in (running_sums | lagged_values).items()
            }
        ).drop("block")

    def _openings(
        self, bucketed: DataFrame, sum_cols: Sequence[str], lasts: Sequence[str]
    ) -> DataFrame:
        """Compute the sums and lagged values carried into each block, using a window over one summary row per block."""
        summaries = bucketed.groupBy(self.key, "block").agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            *(F.max_by(name, F.struct(*self.order)).alias(name) for name in lasts),
        )
        key_window = Window.partitionBy(self.key).orderBy("block")
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        return summaries.select(
            self.key,
            "block",
            *(
                F.sum(name).over(preceding_window).alias(f"{name}_before")
                for name in sum_cols
            ),
            *(F.lag(name).over(key_window).alias(f"{name}_before") for name in lasts),
        )


def _count_and_position(df: DataFrame, order_cols: Sequence[str]) -> tuple[int, Column]:
    """Return the row count and a numeric sort key: the first column's offset plus the second scaled to a fraction."""
    to_number = {"date": F.unix_date, "timestamp": F.unix_micros}.get(
        dict(df.dtypes)[order_cols[0]], F.col
    )
    primary = to_number(order_cols[0]).cast("double")
    secondary = (
        F.col(order_cols[1]).cast("double") if len(order_cols) > 1 else F.lit(0.0)
    )
    n_rows, primary_min, secondary_min, secondary_range = df.agg(
        F.count("*"),
        F.min(primary),
        F.min(secondary),
        F.max(secondary) - F.min(secondary),
    ).first()
    return (
        n_rows,
        zero_if_null(primary - F.lit(primary_min))
        + ratio_or_zero(secondary - F.lit(secondary_min), F.lit(secondary_range or 0.0))
        / 2,
    )
