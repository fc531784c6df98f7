"""Monthly totals per card: partial aggregates that can be merged in any order and used instead of line-level data.

Each card has one overall total per month, plus one per ticket, brand, product family, market and channel.
Every measure is a sum, min or max, so merging the totals of several batches or months is equivalent to aggregating
their combined lines. The grouping key includes the ticket, which limits skew even if one card has a third of all lines.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import named_struct
from tillwise.functions.months import last_day_of, month_no
from tillwise.functions.parsing import contains_any
from tillwise.operators.bloom import bloom_might_contain
from tillwise.operators.bounded import collect_at_most
from tillwise.operators.cleaning import filter_lines_with_card
from tillwise.operators.features import aggregate_by_set
from tillwise.schemas import AMOUNT_COLUMNS
from tillwise.settings import DEFAULT_VOCABULARY, RetailerVocabulary

MONTH_COLUMN = "sales_month"
ALL_LINES, ANY_ITEM = "all", "*"
DIMENSIONS = ("ticket_id", "brand", "axe", "market", "channel")
ITEM_KEY = ("card_code", "dimension", "item")
TOTAL_KEY = ("card_code", MONTH_COLUMN, "dimension", "item")
MERGE_AGGREGATES = {
    **dict.fromkeys(("n_lines", "n_online", *AMOUNT_COLUMNS), F.sum),
    "first_date": F.min,
    "last_date": F.max,
}
# Number of months representable with a four-digit year.
MAX_MONTHS = 9999 * 12


def monthly_totals(
    lines: DataFrame,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Aggregate clean lines that have a card into monthly totals in one scan, skipping null dimension values."""
    return merge_totals(_line_totals(lines, vocabulary, dimensions))


def totals_through(
    lines: DataFrame, cutoff_dates: Mapping[str, date], vocabulary: RetailerVocabulary
) -> DataFrame:
    """Aggregate lines through each ``feature_set``'s cutoff date, at the same grain as ``merge_months``.

    Cutoff dates are inclusive and may fall mid-month. All sets share one scan and one shuffle.
    """
    set_filters = {
        name: F.col("first_date") <= cutoff_date
        for name, cutoff_date in cutoff_dates.items()
    }
    return aggregate_by_set(
        _line_totals(lines, vocabulary).withColumn(MONTH_COLUMN, _trend_month()),
        TOTAL_KEY,
        MERGE_AGGREGATES,
        set_filters,
    )


def merge_totals(totals: DataFrame, month_expr: Column | None = None) -> DataFrame:
    """Merge partial totals into one row per key. If given, ``month_expr`` replaces the month before grouping."""
    keyed = (
        totals if month_expr is None else totals.withColumn(MONTH_COLUMN, month_expr)
    )
    return keyed.groupBy(*TOTAL_KEY).agg(
        *(agg_func(name).alias(name) for name, agg_func in MERGE_AGGREGATES.items())
    )


def merge_months(totals: DataFrame) -> DataFrame:
    """Merge each item's totals into one row with a null month. Overall totals stay monthly for the spend trend."""
    return merge_totals(totals, _trend_month())


def merge_totals_since(totals: DataFrame, first_month: date) -> DataFrame:
    """Merge totals from ``first_month`` onward and add each item's cumulative sales as ``sales_to_date``.

    Earlier months are aggregated into one opening balance per item, which has a null month and is not returned.
    """
    merged = merge_totals(
        totals,
        (
            F.when(F.col(MONTH_COLUMN) >= first_month, F.col(MONTH_COLUMN))
            if first_month > date.min
            else None
        ),
    )
    cumulative_window = Window.partitionBy(*ITEM_KEY).orderBy(
        F.col(MONTH_COLUMN).asc_nulls_first()
    )
    return merged.withColumn(
        "sales_to_date", F.sum("sales_eur").over(cumulative_window)
    ).dropna(subset=MONTH_COLUMN)


def window_totals(
    totals: DataFrame, month_indices: range, window_months: int
) -> DataFrame:
    """Compute ``merge_months`` for each rolling window ending in ``month_indices``, without copying rows per window.

    An item's total changes only when one of its months enters or leaves the window, so each output row is valid for
    all windows from ``first_window`` to ``last_window``. Each input row yields at most two rows, and input already
    partitioned by card is not shuffled.
    """
    first_window = month_indices[0]
    last_window = month_indices[-1]
    partition_cols = [*ITEM_KEY, MONTH_COLUMN]
    totals_in_range = filter_month_range(
        totals, last_day_of(first_window - window_months + 1), last_day_of(last_window)
    )
    changes = (
        totals_in_range.withColumn("age", F.explode(F.lit([0, window_months])))
        .withColumns(
            {
                "changed": month_no(MONTH_COLUMN) + F.col("age"),
                MONTH_COLUMN: _trend_month(),
            }
        )
        .filter(F.col("changed") <= last_window)
    )
    ordered_window = Window.partitionBy(*partition_cols).orderBy("changed")
    rolling_window = ordered_window.rangeBetween(1 - window_months, Window.currentRow)
    intervals = changes.select(
        *partition_cols,
        F.greatest("changed", F.lit(first_window)).alias("first_window"),
        (F.lead("changed", default=last_window + 1).over(ordered_window) - 1).alias(
            "last_window"
        ),
        *(
            agg_func(F.when(F.col("age") == 0, F.col(name)))
            .over(rolling_window)
            .alias(name)
            for name, agg_func in MERGE_AGGREGATES.items()
        ),
    )
    return intervals.filter("n_lines > 0 AND first_window <= last_window")


def filter_items_bought_since(totals: DataFrame, first_month: date) -> DataFrame:
    """Prefilter stored totals for ``merge_totals_since``, keeping items with a total in or after ``first_month``.

    The Bloom filter has few false positives, so a long history of mostly one-off tickets is pruned before any shuffle.
    """
    hashed = totals.withColumn("item_code", F.xxhash64(*ITEM_KEY))
    return hashed.filter(
        bloom_might_contain(filter_month_range(hashed, first_month), "item_code")
    ).drop("item_code")


def filter_month_range(
    df: DataFrame, first_month: date = date.min, last_month: date = date.max
) -> DataFrame:
    """Filter to an inclusive month range, allowing partition pruning. Each bound may be any day of its month."""
    if first_month > date.min:
        df = df.filter(F.col(MONTH_COLUMN) >= first_month.replace(day=1))
    return df.filter(F.col(MONTH_COLUMN) <= last_month) if last_month < date.max else df


def collect_months(df: DataFrame) -> list[date]:
    """Return the distinct months in ascending order."""
    return sorted(
        month
        for (month,) in collect_at_most(df.select(MONTH_COLUMN).distinct(), MAX_MONTHS)
    )


def _line_totals(
    lines: DataFrame,
    vocabulary: RetailerVocabulary,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Explode each line into unaggregated totals: one overall row and one per non-null dimension."""
    items = [
        named_struct(dimension=ALL_LINES, item=ANY_ITEM),
        *(named_struct(dimension=dim, item=F.col(dim)) for dim in dimensions),
    ]
    with_measures = filter_lines_with_card(lines).withColumns(
        {
            MONTH_COLUMN: F.trunc("transaction_date", "month"),
            "n_lines": F.lit(1),
            "n_online": contains_any("channel", vocabulary.online_words).cast("int"),
            "first_date": F.col("transaction_date"),
            "last_date": F.col("transaction_date"),
        }
    )
    return with_measures.select(
        "card_code", MONTH_COLUMN, F.inline(F.array(*items)), *MERGE_AGGREGATES
    ).dropna(subset="item")


def _trend_month() -> Column:
    return F.when(F.col("dimension") == ALL_LINES, F.col(MONTH_COLUMN))
