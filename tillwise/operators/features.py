"""Compute per-card features from cleaned product lines.

To handle data skew, no step collects a card's lines. Each starts with a partial aggregation on a finer key (card and
ticket, card and brand, card and month), so even a card with a third of all lines is spread across all tasks. The only
arrays collected per card are its purchase days and months, which are bounded by the date range. The feature groups are
combined in joins that reuse their partitioning by card.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    array_sum,
    last_non_null,
    mean_where,
    zero_if_null,
    ratio_or_zero,
    named_struct,
    sum_where,
)
from tillwise.functions.parsing import contains_any
from tillwise.operators.bounded import hint_sort_merge_join
from tillwise.operators.cleaning import filter_lines_with_card
from tillwise.schemas import (
    ATTRIBUTES,
    CHANNEL_FEATURES,
    DIVERSITY_FEATURES,
    FEATURES,
    MARKET_FEATURES,
    RFM_FEATURES,
    TEMPORAL_FEATURES,
)
from tillwise.settings import DEFAULT_VOCABULARY, RetailerVocabulary

# Maximum contribution of each diversity metric to the curiosity score.
CURIOSITY_WEIGHTS = {"brand_entropy": 40.0, "axe_entropy": 30.0, "unique_brands": 30.0}
# Output columns per facet (categorical column): distinct count and, optionally, entropy and the top value's share.
FACET_FEATURES = {
    "brand": ("unique_brands", "brand_entropy", "top_brand_share"),
    "axe": ("unique_axes", "axe_entropy", "top_axe_share"),
    "channel": ("nb_channels",),
}
FEATURE_SET_COLUMN = "feature_set"
MIN_TREND_MONTHS = 3
FLAT_TREND_TOLERANCE = 1e-9


def build_card_features(
    lines: DataFrame,
    as_of: date,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
    basket_lines: DataFrame | None = None,
) -> DataFrame:
    """Build one profile per card: all features as doubles with nulls filled with 0, then the cardholder attributes.

    ``basket_lines`` are the same lines with different amounts, such as seasonally adjusted ones. If given, spend, basket
    features and the discount ratio come from them, while shares, entropies and the trend still come from ``lines``.
    """
    feature_dfs = (
        _ticket_features(
            lines if basket_lines is None else basket_lines, as_of, vocabulary
        ),
        with_curiosity_score(_facet_features(lines, list(FACET_FEATURES))),
        _monthly_features(lines, vocabulary),
        latest_attributes(lines),
    )
    return _join_on_card_code(*feature_dfs).selectExpr(
        "card_code", *feature_cast_exprs(), *ATTRIBUTES
    )


def aggregate_by_set(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Callable[[Column], Column]],
    set_filters: Mapping[str, Column],
) -> DataFrame:
    """Aggregate columns per key and ``feature_set`` over the rows matching that set's filter, omitting empty groups.

    Expects a small number of sets, which may overlap. Conditional aggregation computes them all in one pass, so no row
    is duplicated and each key is shuffled only once.
    """
    set_structs = (
        named_struct(
            **{FEATURE_SET_COLUMN: name},
            **{
                column: agg(F.when(condition, F.col(column)))
                for column, agg in aggs.items()
            },
        )
        for name, condition in set_filters.items()
    )
    aggregated = df.groupBy(*keys).agg(F.array(*set_structs).alias("sets"))
    return aggregated.select(*keys, F.inline("sets")).dropna("all", subset=list(aggs))


def rfm(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute recency in days at ``as_of``, ticket count, spend, basket sizes and discount ratio per card."""
    return _ticket_features(lines, as_of).select("card_code", *RFM_FEATURES)


def diversity(lines: DataFrame) -> DataFrame:
    """Compute spend diversity by brand and product family, the share of discounted tickets and the curiosity score."""
    facet_features = with_curiosity_score(_facet_features(lines, ["brand", "axe"]))
    return _join_on_card_code(facet_features, _ticket_features(lines)).select(
        "card_code", *DIVERSITY_FEATURES
    )


def channel_mix(
    lines: DataFrame, vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Compute the share of tickets with an online line and the number of channels used."""
    joined = _join_on_card_code(
        _facet_features(lines, ["channel"]),
        _ticket_features(lines, vocabulary=vocabulary),
    )
    return joined.select("card_code", *CHANNEL_FEATURES)


def market_mix(
    lines: DataFrame, vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Compute the shares of spend on exclusive, selective and own-label ranges."""
    return _monthly_features(lines, vocabulary).select("card_code", *MARKET_FEATURES)


def cadence_features(lines: DataFrame) -> DataFrame:
    """Compute tenure, the mean and standard deviation of days between tickets, and the monthly spend trend."""
    return _join_on_card_code(_ticket_features(lines), _monthly_features(lines)).select(
        "card_code", *TEMPORAL_FEATURES
    )


def latest_attributes(lines: DataFrame) -> DataFrame:
    """Return the last non-null value in export order, independently for each cardholder attribute.

    Spark uses sort-based aggregation for strings, so lines are first deduplicated to each card's few attribute combinations.
    """
    deduplicated = (
        filter_lines_with_card(lines)
        .groupBy("card_code", *ATTRIBUTES)
        .agg(F.max("row_no").alias("row_no"))
    )
    return _last_known_attributes(deduplicated, "card_code")


def latest_attributes_by_set(
    lines: DataFrame, set_filters: Mapping[str, Column]
) -> DataFrame:
    """Compute ``latest_attributes`` for each ``feature_set`` from the lines matching its filter."""
    deduplicated = aggregate_by_set(
        filter_lines_with_card(lines),
        ("card_code", *ATTRIBUTES),
        {"row_no": F.max},
        set_filters,
    )
    return _last_known_attributes(deduplicated, FEATURE_SET_COLUMN, "card_code")


def with_curiosity_score(
    cards: DataFrame,
    weights: Mapping[str, float] = CURIOSITY_WEIGHTS,
    output_col: str = "icb_score",
) -> DataFrame:
    """Add the curiosity score, a weighted sum of metrics normalised by their maxima (per ``feature_set``, if present)."""
    # Take the maximum of every feature so both uses of ``cards`` have the same plan and Spark reuses their shuffles.
    maxima = F.struct(
        *(F.max(name).alias(name) for name in cards.columns if name in FEATURES)
    ).alias("maxima")
    if FEATURE_SET_COLUMN in cards.columns:
        cards = cards.join(
            F.broadcast(cards.groupBy(FEATURE_SET_COLUMN).agg(maxima)),
            FEATURE_SET_COLUMN,
        )
    else:
        cards = cards.withColumn("maxima", cards.agg(maxima).scalar())
    score = sum(
        weight * ratio_or_zero(metric, f"maxima.{metric}")
        for metric, weight in weights.items()
    )
    return cards.withColumn(output_col, score).drop("maxima")


def fill_null_features(profiles: DataFrame) -> DataFrame:
    """Fill null features with 0, leaving the cardholder attributes unchanged."""
    features = (name for name in profiles.columns if name in FEATURES)
    return profiles.withColumns(
        {name: F.expr(f"coalesce({name}, 0D)") for name in features}
    )


def feature_cast_exprs() -> list[str]:
    """Return SQL expressions that select the features in order, cast to double with nulls replaced by 0."""
    return [f"coalesce(CAST({name} AS DOUBLE), 0D) AS {name}" for name in FEATURES]


def market_names(vocabulary: RetailerVocabulary) -> dict[str, str]:
    """Map each market share feature to its market name."""
    markets = (
        vocabulary.exclusive_market,
        vocabulary.selective_market,
        vocabulary.house_market,
    )
    return dict(zip(MARKET_FEATURES, markets, strict=True))


def purchase_gap_features(days: Column, n_tickets: Column) -> dict[str, Column]:
    """Compute tenure and purchase gap statistics from a card's sorted distinct purchase days.

    Additional tickets on the same day add gaps of 0, which increase the gap count but not the sum or sum of squares.
    """
    n_gaps = F.greatest(n_tickets - 1, F.lit(0))
    tenure = zero_if_null(F.array_max(days) - F.array_min(days))
    sum_sq = array_sum(
        F.transform(
            days,
            lambda day, index: zero_if_null(F.pow(day - F.get(days, index - 1), 2)),
        )
    )
    return {
        "tenure_days": tenure,
        "avg_days_between_purchases": ratio_or_zero(tenure, n_gaps),
        "purchase_regularity": ratio_or_zero(
            F.sqrt(n_gaps * sum_sq - F.pow(tenure, 2)), n_gaps
        ),
    }


def with_trend(cards: DataFrame) -> DataFrame:
    """Add the least-squares slope of spend over ``months``, a sorted array of structs with a ``sales`` field."""
    n_months = F.size("months").cast("double")
    co_moment = array_sum(
        F.transform(
            "months", lambda month, index: (index - (n_months - 1) / 2) * month["sales"]
        )
    )
    slope = F.when(
        n_months >= MIN_TREND_MONTHS,
        F.try_divide(12 * co_moment, n_months * (n_months * n_months - 1)),
    )
    trend = F.when(F.abs("slope") > FLAT_TREND_TOLERANCE, F.col("slope")).otherwise(0.0)
    return (
        cards.withColumn("slope", slope)
        .withColumn("trend_spend_monthly", trend)
        .drop("slope")
    )


def _last_known_attributes(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(last_non_null(name, "row_no").alias(name) for name in ATTRIBUTES)
    )


def _join_on_card_code(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.join(hint_sort_merge_join(right), "card_code", "left"),
        dfs,
    )


def _ticket_features(
    lines: DataFrame,
    as_of: date | None = None,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute ticket-based features per card. Lines without a ticket only affect spend, discount ratio and recency."""
    tickets = (
        filter_lines_with_card(lines)
        .groupBy("card_code", "ticket_id")
        .agg(
            F.sum("sales_eur").alias("sales"),
            F.sum("discount_eur").alias("discount"),
            F.sum("quantity").alias("items"),
            F.bool_or(contains_any("channel", vocabulary.online_words)).alias(
                "is_online"
            ),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    has_ticket_id = F.col("ticket_id").isNotNull()
    n_tickets = F.count("ticket_id")
    cards = tickets.groupBy("card_code").agg(
        F.date_diff(F.lit(as_of), F.max("last_date")).alias("recency_days"),
        n_tickets.alias("frequency"),
        F.sum("sales").alias("monetary"),
        mean_where(has_ticket_id, "sales").alias("avg_basket"),
        F.max(F.when(has_ticket_id, F.col("sales"))).alias("max_basket"),
        mean_where(has_ticket_id, "items").alias("avg_items_per_basket"),
        ratio_or_zero(F.sum("discount"), F.sum("sales")).alias("discount_ratio"),
        ratio_or_zero(
            F.count_if(has_ticket_id & (F.col("discount") > 0)), n_tickets
        ).alias("pct_discounted_txn"),
        ratio_or_zero(F.count_if(has_ticket_id & F.col("is_online")), n_tickets).alias(
            "pct_estore"
        ),
        F.sort_array(
            F.collect_set(F.when(has_ticket_id, F.unix_date("first_date")))
        ).alias("days"),
    )
    return cards.withColumns(purchase_gap_features(F.col("days"), F.col("frequency")))


def _facet_features(lines: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Compute each card's spend diversity over the non-null values of each facet, aggregating all facets together."""
    spend = (
        filter_lines_with_card(lines)
        .select(
            "card_code",
            "sales_eur",
            F.posexplode(F.array(*facets)).alias("facet", "item"),
        )
        .groupBy("card_code", "facet", "item")
        .agg(F.sum("sales_eur").alias("sales"))
    )
    sales, agg_exprs = F.col("sales"), []
    for facet_index, facet in enumerate(facets):
        in_facet = (F.col("facet") == facet_index) & F.col("item").isNotNull()
        positive_sales = F.when(in_facet & (sales > 0), sales)
        total = F.sum(positive_sales)
        max_sales = F.max(positive_sales)
        # With shares p = s / T, the entropy -sum(p log p) equals log T - sum(s log s) / T, which needs only one pass.
        entropy = F.greatest(
            F.log2(total) - F.sum(positive_sales * F.log2(positive_sales)) / total,
            F.lit(0.0),
        )
        metrics = (
            F.count_if(in_facet),
            F.when(max_sales < total, entropy).otherwise(0.0),
            ratio_or_zero(max_sales, total),
        )
        agg_exprs += [
            metric.alias(name) for metric, name in zip(metrics, FACET_FEATURES[facet])
        ]
    cards = spend.groupBy("card_code").agg(*agg_exprs)
    if "channel" in facets:
        cards = cards.withColumn(
            "is_omnichannel", (F.col("nb_channels") >= 2).cast("int")
        )
    return cards


def _monthly_features(
    lines: DataFrame, vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Compute each card's market shares and the least-squares slope of spend over its months with purchases."""
    markets = market_names(vocabulary)
    market_sales = (
        sum_where(F.col("market") == market, "sales_eur").alias(name)
        for name, market in markets.items()
    )
    shares = (
        ratio_or_zero(F.sum(name), F.sum("sales")).alias(name) for name in markets
    )
    cards = (
        filter_lines_with_card(lines)
        .groupBy("card_code", F.trunc("transaction_date", "month").alias("month"))
        .agg(F.sum("sales_eur").alias("sales"), *market_sales)
        .groupBy("card_code")
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "sales"))).alias("months"),
            *shares,
        )
    )
    return with_trend(cards).select("card_code", *markets, "trend_spend_monthly")
