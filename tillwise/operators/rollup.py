"""Compute the 25 features from monthly totals: for one period, or at each month end (cumulative or trailing window).

Totals are aggregated into a small state per card and month: sums, maxima and a bitmask of the days with a ticket. All
fields are fixed-width, so Spark aggregates them in generated code. Some metrics, such as the discounted ticket count
or entropy, depend on an item's cumulative amount. For those, each total contributes the delta it causes for its item,
which makes them additive too. A card's month-end state is then a running aggregate over its months, bounded by the
number of calendar months, and no total is replicated into later snapshots.

The curiosity score is left at 0 because it depends on other cards; ``features.with_curiosity_score`` adds it.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null, ratio_or_zero
from tillwise.functions.months import month_end
from tillwise.operators.bounded import hint_sort_merge_join
from tillwise.operators.features import (
    FACET_FEATURES,
    FEATURE_SET_COLUMN,
    feature_cast_exprs,
    purchase_gap_features,
    latest_attributes_by_set,
    market_names,
    with_trend,
)
from tillwise.operators.totals import (
    ALL_LINES,
    ITEM_KEY,
    MONTH_COLUMN,
    merge_months,
    totals_through,
    window_totals,
)
from tillwise.settings import DEFAULT_VOCABULARY, RetailerVocabulary

# Measures whose deltas require the item's cumulative sum over earlier months.
_CARRIED_COLUMNS = ("n_lines", "n_online", "sales_eur", "discount_eur")
_DIVERSITY_FACETS = ("brand", "axe")


class _StateAggregator(NamedTuple):
    """One state field: ``aggregate`` reduces totals, ``combine`` merges within a month, ``merge`` across months."""

    aggregate: Column
    combine: Callable[[str], Column]
    merge: Callable[[str], Column]


def period_features(
    totals: DataFrame, as_of: date, vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Compute each card's features over ``totals``, which may have duplicate keys. Recency is relative to ``as_of``."""
    return _aggregate_features(["card_code"], merge_months(totals), as_of, vocabulary)


def profiles_through(
    lines: DataFrame,
    cutoff_dates: Mapping[str, date],
    as_of: date,
    vocabulary: RetailerVocabulary,
) -> DataFrame:
    """Compute card features and attributes per ``feature_set`` from the clean lines through that set's cutoff date."""
    group_keys = [FEATURE_SET_COLUMN, "card_code"]
    set_filters = {
        name: F.col("transaction_date") <= cutoff
        for name, cutoff in cutoff_dates.items()
    }
    features = _aggregate_features(
        group_keys, totals_through(lines, cutoff_dates, vocabulary), as_of, vocabulary
    )
    return features.join(
        hint_sort_merge_join(latest_attributes_by_set(lines, set_filters)),
        group_keys,
        "left",
    )


def month_end_features(
    totals: DataFrame,
    months: Sequence[date],
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Snapshot each card's features at the end of each of ``months``, starting from its first purchase month.

    ``feature_set`` is the month-end date. ``totals`` must already be merged. Features are computed once per card and
    purchase month; a month without purchases differs from the previous one only in recency.
    """
    preceding_window = (
        Window.partitionBy(*ITEM_KEY)
        .orderBy(MONTH_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_with_prior = totals.withColumns(
        {
            f"{name}_before": zero_if_null(F.sum(name).over(preceding_window))
            for name in _CARRIED_COLUMNS
        }
    )
    states = _running_states(
        ["card_code"],
        totals_with_prior,
        _build_state_aggregators(
            {name: F.col(f"{name}_before") for name in _CARRIED_COLUMNS}, vocabulary
        ),
    )

    def is_current(month: Column) -> Column:
        return (F.col(MONTH_COLUMN) <= month) & F.coalesce(
            month < F.col("next_month"), F.lit(True)
        )

    month_ends = F.transform(
        F.filter(F.lit(list(months)).cast("array<date>"), is_current), F.last_day
    )
    snapshots = _with_features(states, vocabulary).withColumn(
        FEATURE_SET_COLUMN, F.explode(month_ends)
    )
    return _with_recency(snapshots, F.col(FEATURE_SET_COLUMN)).selectExpr(
        FEATURE_SET_COLUMN, "card_code", *feature_cast_exprs()
    )


def trailing_features(
    totals: DataFrame,
    month_indices: range,
    window_months: int,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute each card's features over the trailing ``window_months`` ending at each of ``month_indices``.

    ``feature_set`` is the window's last day. ``totals`` may have duplicate keys. A card with no lines in a window has
    no row for it. Items valid for the same range of windows are pre-aggregated into one state, so the number of rows
    replicated per card and window is bounded by the calendar.
    """
    aggregators = _build_state_aggregators(
        dict.fromkeys(_CARRIED_COLUMNS, F.lit(0)), vocabulary
    )
    states = (
        window_totals(totals, month_indices, window_months)
        .groupBy(
            "card_code",
            "first_window",
            "last_window",
            _state_month().alias(MONTH_COLUMN),
        )
        .agg(
            *(
                aggregator.aggregate.alias(name)
                for name, aggregator in aggregators.items()
            )
        )
        .withColumn("window_no", F.explode(F.sequence("first_window", "last_window")))
        .withColumn(FEATURE_SET_COLUMN, month_end("window_no"))
    )
    combiners = {
        name: aggregator._replace(aggregate=aggregator.combine(name))
        for name, aggregator in aggregators.items()
    }
    # Sorting by card first keeps its windows adjacent. They differ little, so files and shuffles compress well.
    running_states = _running_states(
        ["card_code", FEATURE_SET_COLUMN], states, combiners
    )
    return _final_features(
        [FEATURE_SET_COLUMN, "card_code"],
        running_states,
        F.col(FEATURE_SET_COLUMN),
        vocabulary,
    )


def _aggregate_features(
    group_keys: Sequence[str],
    item_totals: DataFrame,
    as_of: date,
    vocabulary: RetailerVocabulary,
) -> DataFrame:
    """Compute features from totals with one row per item."""
    aggregators = _build_state_aggregators(
        dict.fromkeys(_CARRIED_COLUMNS, F.lit(0)), vocabulary
    )
    states = _running_states(
        group_keys, item_totals.withColumn(MONTH_COLUMN, _state_month()), aggregators
    )
    return _final_features(group_keys, states, F.lit(as_of), vocabulary)


def _state_month() -> Column:
    """Return a total's state month. Tickets use their first month; facets get null, which sorts before all months."""
    return F.when(
        F.col("dimension").isin(ALL_LINES, "ticket_id"), F.trunc("first_date", "month")
    )


def _final_features(
    group_keys: Sequence[str],
    states: DataFrame,
    as_of: Column,
    vocabulary: RetailerVocabulary,
) -> DataFrame:
    last_states = states.filter(F.col("next_month").isNull())
    return _with_recency(_with_features(last_states, vocabulary), as_of).selectExpr(
        *group_keys, *feature_cast_exprs()
    )


def _running_states(
    group_keys: Sequence[str],
    totals: DataFrame,
    aggregators: Mapping[str, _StateAggregator],
) -> DataFrame:
    """Compute each group's cumulative state after each of its months, and add ``next_month``."""
    monthly = totals.groupBy(*group_keys, MONTH_COLUMN).agg(
        *(aggregator.aggregate.alias(name) for name, aggregator in aggregators.items())
    )
    month_window = Window.partitionBy(*group_keys).orderBy(
        F.asc_nulls_first(MONTH_COLUMN)
    )
    cumulative_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = {
        name: aggregator.merge(name).over(cumulative_window)
        for name, aggregator in aggregators.items()
    }
    return monthly.withColumns(
        merged | {"next_month": F.lead(MONTH_COLUMN).over(month_window)}
    )


def _build_state_aggregators(
    prior_sums: Mapping[str, Column], vocabulary: RetailerVocabulary
) -> dict[str, _StateAggregator]:
    """Build the aggregators for a card's state. ``prior_sums`` holds each item's sums over earlier months."""

    def when_dimension(dimension: str, value: Column | str) -> Column:
        return F.when(
            F.col("dimension") == dimension,
            F.col(value) if isinstance(value, str) else value,
        )

    def delta(measure: str, metric_fn: Callable[[Column], Column]) -> Column:
        return metric_fn(prior_sums[measure] + F.col(measure)) - metric_fn(
            prior_sums[measure]
        )

    def turns_positive(measure: str) -> Column:
        return delta(measure, lambda amount: (amount > 0).cast("int"))

    ticket_day_bit = F.when(
        prior_sums["n_lines"] == 0, F.expr("shiftleft(1, day(first_date) - 1)")
    )
    aggregators = {
        "monetary": _sum_aggregator(when_dimension(ALL_LINES, "sales_eur")),
        "discounts": _sum_aggregator(when_dimension(ALL_LINES, "discount_eur")),
        "last_date": _max_aggregator(when_dimension(ALL_LINES, "last_date")),
        "months": _list_aggregator(
            when_dimension(ALL_LINES, "sales_eur"), F.sum, "sales"
        ),
        "frequency": _sum_aggregator(
            when_dimension("ticket_id", turns_positive("n_lines"))
        ),
        "n_discounted": _sum_aggregator(
            when_dimension("ticket_id", turns_positive("discount_eur"))
        ),
        "n_online": _sum_aggregator(
            when_dimension("ticket_id", turns_positive("n_online"))
        ),
        "ticket_sales": _sum_aggregator(when_dimension("ticket_id", "sales_eur")),
        "ticket_items": _sum_aggregator(when_dimension("ticket_id", "quantity")),
        "max_basket": _max_aggregator(
            when_dimension("ticket_id", prior_sums["sales_eur"] + F.col("sales_eur"))
        ),
        "days": _list_aggregator(
            when_dimension("ticket_id", ticket_day_bit), F.bit_or, "day_bits"
        ),
    }
    for facet, (count_col, *_) in FACET_FEATURES.items():
        aggregators[count_col] = _sum_aggregator(
            when_dimension(facet, turns_positive("n_lines"))
        )
    for facet in _DIVERSITY_FACETS:
        aggregators[f"{facet}_n_paid"] = _sum_aggregator(
            when_dimension(facet, turns_positive("sales_eur"))
        )
        aggregators[f"{facet}_sales"] = _sum_aggregator(
            when_dimension(facet, "sales_eur")
        )
        aggregators[f"{facet}_s_log_s"] = _sum_aggregator(
            when_dimension(
                facet, delta("sales_eur", lambda s: zero_if_null(s * F.log2(s)))
            )
        )
        # Amounts are non-negative, so an item's cumulative sum never decreases and the running max is the current max.
        aggregators[f"{facet}_top"] = _max_aggregator(
            when_dimension(facet, prior_sums["sales_eur"] + F.col("sales_eur"))
        )
    for share_col, market in market_names(vocabulary).items():
        aggregators[share_col] = _sum_aggregator(
            when_dimension(
                "market", F.when(F.col("item") == market, F.col("sales_eur"))
            )
        )
    return aggregators


def _sum_aggregator(value: Column) -> _StateAggregator:
    return _StateAggregator(F.sum(value), F.sum, F.sum)


def _max_aggregator(value: Column) -> _StateAggregator:
    return _StateAggregator(F.max(value), F.max, F.max)


def _list_aggregator(
    value: Column, combine: Callable[[Column | str], Column], field: str
) -> _StateAggregator:
    def collect_with_month(name: str) -> Column:
        return F.collect_list(
            F.when(
                F.col(name).isNotNull(),
                F.struct(MONTH_COLUMN, F.col(name).alias(field)),
            )
        )

    return _StateAggregator(combine(value), combine, collect_with_month)


def _decode_day_bits(month: Column) -> Column:
    """Decode a month's ``day_bits`` into epoch days, scanning only from the lowest to the highest set bit."""
    bits = month["day_bits"]
    bit_positions = F.sequence(
        F.bit_count(bits.bitwiseXOR(bits - 1)) - 1, F.length(F.bin(bits)) - 1
    )
    return F.transform(
        F.filter(bit_positions, lambda offset: F.bit_get(bits, offset) == 1),
        lambda offset: F.unix_date(month[MONTH_COLUMN]) + offset,
    )


def _with_features(states: DataFrame, vocabulary: RetailerVocabulary) -> DataFrame:
    feature_exprs = {
        "avg_basket": F.try_divide("ticket_sales", "frequency"),
        "avg_items_per_basket": F.try_divide("ticket_items", "frequency"),
        "discount_ratio": F.try_divide("discounts", "monetary"),
        "pct_discounted_txn": F.try_divide("n_discounted", "frequency"),
        "pct_estore": F.try_divide("n_online", "frequency"),
        "is_omnichannel": (F.col("nb_channels") >= 2).cast("int"),
        "icb_score": F.lit(0.0),
    }
    feature_exprs |= {
        share_col: F.try_divide(share_col, "monetary")
        for share_col in market_names(vocabulary)
    }
    for facet in _DIVERSITY_FACETS:
        _, entropy_col, top_share_col = FACET_FEATURES[facet]
        sales = F.col(f"{facet}_sales")
        has_multiple_paid_items = F.col(f"{facet}_n_paid") > 1
        entropy = F.log2(sales) - F.try_divide(f"{facet}_s_log_s", sales)
        feature_exprs[entropy_col] = F.when(
            has_multiple_paid_items, F.greatest(entropy, F.lit(0.0))
        )
        feature_exprs[top_share_col] = ratio_or_zero(f"{facet}_top", sales)
    states = states.withColumn("days", F.flatten(F.transform("days", _decode_day_bits)))
    return with_trend(
        states.withColumns(
            feature_exprs | purchase_gap_features(F.col("days"), F.col("frequency"))
        )
    )


def _with_recency(states: DataFrame, as_of: Column) -> DataFrame:
    return states.withColumn("recency_days", F.date_diff(as_of, "last_date"))
