"""General-purpose column expressions."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def evaluate_once(value: ColumnOrName) -> Column:
    """Wrap an expression so it is evaluated once per row, regardless of downstream filters.

    Catalyst's predicate pushdown inlines a projected expression into every predicate, which repeats expensive
    parsing. Generator output is not inlined. Use at most once per ``select``.
    """
    return F.explode(F.array(value))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return zero_if_null(F.try_divide(numerator, denominator))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def array_sum(values: Column) -> Column:
    """Sum a numeric array. Elements must be non-null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(value))))


def mean_where(condition: Column, value: ColumnOrName) -> Column:
    """Average ``value`` over rows matching ``condition``, returning null if none match."""
    return F.avg(F.when(condition, as_column(value)))


def steady_mean(value: ColumnOrName) -> Column:
    """Return the group mean clamped to [min, max], avoiding floating-point error when all values are equal."""
    return F.least(F.greatest(F.avg(value), F.min(value)), F.max(value))


def last_non_null(value: ColumnOrName, order_col: ColumnOrName) -> Column:
    """Return the group's last non-null ``value``, ordered by ``order_col``."""
    return F.max_by(value, F.when(as_column(value).isNotNull(), as_column(order_col)))


def content_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum string. Duplicate rows affect the result."""
    row_json = F.to_json(F.struct(*(F.col(f"`{name}`") for name in columns)))
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(row_json).cast("decimal(28, 0)"))
    )


def composite_sort_key(major: Column, minor: ColumnOrName) -> Column:
    """Encode two integers as one decimal that sorts by ``(major, minor)``. ``major`` is limited to 17 digits.

    Spark uses hash aggregation for the minimum of a number, but falls back to sort aggregation for a struct.
    """
    return major.cast("decimal(17, 0)") * F.lit(Decimal(2**64)) + as_column(
        minor
    ).cast("decimal(19, 0)")


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to cents for ranking, so floating-point summation order cannot break ties."""
    return F.round(amount, 2)


def lookup(values: Mapping, key: ColumnOrName) -> Column:
    """Look up ``key`` in a small dictionary, returning null if it is not found."""
    if not values:
        return F.lit(None)
    map_col = F.create_map(*(F.lit(item) for entry in values.items() for item in entry))
    return F.try_element_at(map_col, as_column(key))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))
