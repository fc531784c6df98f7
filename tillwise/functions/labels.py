"""Column expressions that format numbers as display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column, percent


def euro_label(amount: ColumnOrName) -> Column:
    """Format an amount in euros, such as ``1.25M €``, ``12.5K €`` or ``125 €``."""
    amount = as_column(amount)
    return (
        F.when(amount >= 1e6, F.format_string("%.2fM €", amount / 1e6))
        .when(amount >= 1e3, F.format_string("%.1fK €", amount / 1e3))
        .when(amount.isNotNull(), F.format_string("%.0f €", amount))
    )


def percent_gap_label(value: Column, baseline: Column) -> Column:
    """Format the relative difference from a baseline, such as ``+22.6%``, or ``N/A`` if the baseline is 0."""
    return _format_gap_label("%+.1f%%", percent(value - baseline, baseline), baseline)


def point_gap_label(share: Column, baseline: Column) -> Column:
    """Format the percentage-point difference from a baseline, such as ``-4.9 pp``, or ``N/A`` if the baseline is 0."""
    return _format_gap_label("%+.1f pp", (share - baseline) * 100, baseline)


def _format_gap_label(template: str, delta: Column, baseline: Column) -> Column:
    # Adding 0.0 normalises negative zero to positive zero.
    return F.when(baseline == 0, "N/A").otherwise(
        F.format_string(template, delta + 0.0)
    )
