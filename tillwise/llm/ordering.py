"""Globally ordered operations that avoid moving all rows to a single partition."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.sources.tables import staged


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over all preceding rows when sorted by ``order_by``.

    Rows are range-partitioned across the shuffle partitions. Only the partition totals are processed in a single task.
    """
    partitioned = staged(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id()),
        "ranges",
    )
    preceding_partitions = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("range_no")
        .agg(F.sum(value_col).alias("total"))
        .select(
            "range_no",
            zero_if_null(F.sum("total").over(preceding_partitions)).alias(output_col),
        )
    )
    preceding_rows = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = F.col(output_col) + zero_if_null(
        F.sum(value_col).over(preceding_rows)
    )
    return (
        partitioned.join(F.broadcast(offsets), "range_no")
        .withColumn(output_col, running_total)
        .drop("range_no")
    )


def sample_by_hash(
    df: DataFrame, key_col: str, sample_size: int, n_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` of the ``n_rows`` rows, by lowest seeded hash of the unique ``key_col``."""
    key_hash = F.xxhash64(F.lit(seed), key_col)
    # The prefilter only shrinks the sort input; a margin of ten standard deviations avoids dropping sampled rows.
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 100) / max(n_rows, 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key_col)
        .limit(sample_size)
    )
