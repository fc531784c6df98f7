"""Monthly seasonal indices and seasonally adjusted amounts.

An index always has twelve rows, ``month_no`` 1 to 12. Each calendar month is pooled across years, and a month
without lines gets the neutral index 1.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import lookup
from tillwise.operators.bounded import collect_at_most, create_small_dataframe
from tillwise.operators.cleaning import filter_lines_with_card
from tillwise.operators.ranking import aggregate_over_report

MONTHS = range(1, 13)
# The monthly total index is clamped to these bounds so that a nearly empty month cannot inflate adjusted amounts.
LOWEST_INDEX, HIGHEST_INDEX = 0.30, 3.00


def monthly_total_index(lines: DataFrame) -> DataFrame:
    """Compute each month's total sales relative to the average month, clamped to the index bounds."""
    index = _relative_to_mean(lines, F.sum("sales_eur"), "total_sales")
    clamped = F.least(
        F.greatest("season_index", F.lit(LOWEST_INDEX)), F.lit(HIGHEST_INDEX)
    )
    return index.withColumn("season_index", clamped)


def mean_line_index(lines: DataFrame) -> DataFrame:
    """Compute each month's mean sales per line relative to the average month, without clamping."""
    return _relative_to_mean(lines, F.avg("sales_eur"), "mean_line_sales")


def _relative_to_mean(
    lines: DataFrame, measure: Column, measure_name: str
) -> DataFrame:
    monthly_values = lines.groupBy(F.month("transaction_date").alias("month_no")).agg(
        measure.alias(measure_name)
    )
    months = create_small_dataframe(lines.sparkSession, zip(MONTHS), "month_no int")
    index = F.coalesce(
        F.try_divide(measure_name, aggregate_over_report(F.avg(measure_name))),
        F.lit(1.0),
    )
    return months.join(F.broadcast(monthly_values), "month_no", "left").withColumn(
        "season_index", index
    )


def collect_index_by_month(index: DataFrame) -> dict[int, float]:
    """Collect the twelve index values so that later plans can inline them as a literal and avoid a join."""
    return dict(collect_at_most(index.select("month_no", "season_index"), len(MONTHS)))


def deseasonalise_lines(
    lines: DataFrame, index_by_month: Mapping[int, float]
) -> DataFrame:
    """Add ``season_index`` to each line and divide sales, discount and net spend by it."""
    indexed = lines.withColumn(
        "season_index", lookup(index_by_month, F.month("transaction_date"))
    )
    amount_cols = ("sales_eur", "discount_eur", "net_spend")
    return indexed.withColumns(
        {name: F.col(name) / F.col("season_index") for name in amount_cols}
    )


def card_weights(adjusted_lines: DataFrame) -> DataFrame:
    """Average the seasonal index over each card's lines. It exceeds 1 for cards that buy mostly in peak months."""
    return (
        filter_lines_with_card(adjusted_lines)
        .groupBy("card_code")
        .agg(F.avg("season_index").alias("seasonality_weight"))
    )
