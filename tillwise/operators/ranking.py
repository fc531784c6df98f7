"""Ranks and totals across the rows of an aggregated report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName
from tillwise.operators.bounded import is_small
from tillwise.sources.tables import staged

ROWS_PER_RANKING_TASK = 100_000


def aggregate_over_report(aggregate: Column) -> Column:
    """Apply an aggregate over an unpartitioned window. Only for reports with a row per segment, month or feature."""
    return aggregate.over(Window.partitionBy())


def report_row_number(*order_by: ColumnOrName) -> Column:
    """Number rows from 1. Only for reports with a row per segment, month or feature; else use ``with_global_rank``."""
    return F.row_number().over(Window.orderBy(*order_by))


def with_global_rank(
    df: DataFrame, *order_by: ColumnOrName, rows_per_task: int = ROWS_PER_RANKING_TASK
) -> DataFrame:
    """Add a global ``rank_no``, starting at 1, to a report of data-dependent size. The input should be persisted.

    Above ``rows_per_task`` rows it is range-partitioned and ranked per partition; only the row counts go to one task.
    """
    if is_small(df, rows_per_task):
        return df.withColumn("rank_no", report_row_number(*order_by))
    partitioned = staged(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id()),
        "ranges",
    )
    n_before = F.sum("count").over(Window.orderBy("range_no")) - F.col("count")
    offsets = (
        partitioned.groupBy("range_no")
        .count()
        .select("range_no", n_before.alias("n_before"))
    )
    rank = F.col("n_before") + F.row_number().over(
        Window.partitionBy("range_no").orderBy(*order_by)
    )
    return partitioned.join(F.broadcast(offsets), "range_no").select(
        *df.columns, rank.cast("int").alias("rank_no")
    )


def top_n(df: DataFrame, n_rows: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the top ``n_rows`` rows with their ``rank_no``. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(n_rows)
        .withColumn("rank_no", report_row_number(*order_by))
    )


def top_n_per_group(
    df: DataFrame, group_column: str, n_rows: int, *order_by: ColumnOrName
) -> DataFrame:
    """Return the top ``n_rows`` rows per group with their ``rank_no``. Spark applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group_column).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n_rows)
