"""Conversions between dates and month indices, counted from January of year 0."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column


def month_no(date_col: ColumnOrName) -> Column:
    """Convert a date to its month index."""
    return 12 * F.year(date_col) + F.month(date_col) - 1


def month_end(number: ColumnOrName) -> Column:
    """Convert a month index to the last day of that month."""
    return F.last_day(
        F.add_months(F.lit(date(2000, 1, 1)), as_column(number) - 12 * 2000)
    )


def last_day_of(number: int) -> date:
    """Return the month-end date for a month index. Scalar equivalent of ``month_end``."""
    year, month = number // 12, number % 12 + 1
    return date(year, month, monthrange(year, month)[1])
