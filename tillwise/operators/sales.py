"""Aggregate sales from clean lines by channel, product family, brand and location.

Distinct counts are exact. Spark shuffles on both the group key and the counted value, so a skewed channel, brand or
country is spread across all tasks. Names are compared without normalisation, and amounts are ranked to the cent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    last_non_null,
    lookup,
    percent,
    sum_where,
    round_to_cents,
)
from tillwise.operators.cleaning import filter_lines_with_card
from tillwise.operators.ranking import with_global_rank, top_n, top_n_per_group
from tillwise.sources.tables import staged

# Location column -> (ranking metric, number of rows to keep).
LOCATION_RANKINGS = {
    "customer_city": ("n_cards", 15),
    "store_city": ("total_sales", 10),
    "country_code": ("n_cards", 10),
}
# Sketches with 2**14 registers have a standard error of 0.8%, so a 5% error is six standard deviations away.
SKETCH_LOG_SIZE = 14


def channel_summary(lines: DataFrame) -> DataFrame:
    """Compute ticket and card counts, total sales, average sales per ticket and discount rate per channel."""
    ticket_sales = sum_where(F.col("ticket_id").isNotNull(), "sales_eur").alias(
        "ticket_sales"
    )
    return _aggregate_reach(
        _drop_nulls(lines, "channel"), ["channel"], ticket_sales
    ).select(
        "channel",
        "n_tickets",
        "n_cards",
        "total_sales",
        F.try_divide("ticket_sales", "n_tickets").alias("avg_basket"),
        "discount_rate",
    )


def top_axes_per_channel(lines: DataFrame, n_axes: int = 3) -> DataFrame:
    """Return the best-selling product families in each channel."""
    totals = (
        _drop_nulls(lines, "channel", "axe")
        .groupBy("channel", "axe")
        .agg(F.sum("sales_eur").alias("total_sales"))
    )
    top_axes = top_n_per_group(totals, "channel", n_axes, *_sales_sort_order("axe"))
    return top_axes.select("channel", "rank_no", "axe", "total_sales")


def axe_summary(lines: DataFrame) -> DataFrame:
    """Rank product families by sales, with their reach and their share of sales with a non-null family."""
    families = staged(_aggregate_reach(_drop_nulls(lines, "axe"), ["axe"]), "families")
    return with_global_rank(families, *_sales_sort_order("axe")).select(
        "axe",
        "rank_no",
        "total_sales",
        "n_cards",
        "n_tickets",
        "discount_rate",
        "avg_basket",
        percent("total_sales", families.agg(F.sum("total_sales")).scalar()).alias(
            "pct_sales"
        ),
    )


def brand_totals(lines: DataFrame) -> DataFrame:
    """Aggregate sales and reach per brand, including a row for lines with a null brand."""
    return _aggregate_reach(lines, ["brand"]).select(
        "brand", "total_sales", "n_cards", "avg_basket"
    )


def top_brands(totals: DataFrame, n_brands: int = 20) -> DataFrame:
    """Return the best-selling brands with their share of all sales. Scans the ``brand_totals`` output twice."""
    all_sales = totals.agg(F.sum("total_sales")).scalar()
    return top_n(
        _drop_nulls(totals, "brand"), n_brands, *_sales_sort_order("brand")
    ).select(
        "brand",
        "rank_no",
        "total_sales",
        "n_cards",
        "avg_basket",
        percent("total_sales", all_sales).alias("pct_sales"),
    )


def premium_brands(
    lines: DataFrame, n_brands: int = 10, min_cards: int = 100
) -> DataFrame:
    """Return the brands with the highest sales per ticket among those with at least ``min_cards`` buyers."""
    overall_basket = lines.agg(
        F.try_divide(F.sum("sales_eur"), F.count_distinct("ticket_id"))
    ).scalar()
    brands = _aggregate_reach(_drop_nulls(lines, "brand"), ["brand"])
    eligible_brands = brands.filter(
        (F.col("n_cards") >= min_cards) & (F.col("n_tickets") > 0)
    )
    return top_n(eligible_brands, n_brands, F.desc("avg_basket"), "brand").select(
        "brand",
        "rank_no",
        "avg_basket",
        "n_cards",
        "total_sales",
        overall_basket.alias("overall_basket"),
    )


def axe_spend_of_gender(lines: DataFrame, gender: int) -> DataFrame:
    """Sum sales per product family over all lines of the cards whose last non-null gender is ``gender``.

    Lines are pre-aggregated by card and family, so resolving a card's gender scans a few rows instead of all its lines.
    """
    spend = (
        filter_lines_with_card(lines)
        .groupBy("card_code", "axe")
        .agg(
            F.sum("sales_eur").alias("sales"),
            last_non_null("gender", "row_no").alias("gender"),
            F.max(F.when(F.col("gender").isNotNull(), F.col("row_no"))).alias("row_no"),
        )
        .withColumn(
            "gender",
            last_non_null("gender", "row_no").over(Window.partitionBy("card_code")),
        )
    )
    totals = (
        _drop_nulls(spend, "axe")
        .filter(F.col("gender") == gender)
        .groupBy("axe")
        .agg(F.sum("sales").alias("total_sales"))
    )
    return with_global_rank(
        staged(totals, "families"), *_sales_sort_order("axe")
    ).select("axe", "rank_no", "total_sales")


def rank_locations(lines: DataFrame) -> DataFrame:
    """Rank the top customer cities, store cities and countries in a single scan."""
    unpivoted = lines.unpivot(
        ["card_code", "ticket_id", "sales_eur", "discount_eur"],
        list(LOCATION_RANKINGS),
        "ranking",
        "place",
    )
    scores = {
        ranking: round_to_cents(metric).cast("double")
        for ranking, (metric, _) in LOCATION_RANKINGS.items()
    }
    limits = {ranking: limit for ranking, (_, limit) in LOCATION_RANKINGS.items()}
    location_totals = _aggregate_reach(
        _drop_nulls(unpivoted, "place"), ["ranking", "place"]
    )
    return (
        top_n_per_group(
            location_totals,
            "ranking",
            max(limits.values()),
            lookup(scores, "ranking").desc(),
            "place",
        )
        .filter(F.col("rank_no") <= lookup(limits, "ranking"))
        .select("ranking", "rank_no", "place", "n_cards", "n_tickets", "total_sales")
    )


def approximate_brand_reach(lines: DataFrame) -> DataFrame:
    """Compute exact line counts and HyperLogLog card and ticket counts per brand, monthly and over ``all`` months.

    The overall rows merge the monthly sketches, so lines are read once and only sketches are shuffled.
    """
    monthly_sketches = (
        _drop_nulls(lines, "brand")
        .groupBy("brand", F.trunc("transaction_date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("card_code", SKETCH_LOG_SIZE).alias("cards"),
            F.hll_sketch_agg("ticket_id", SKETCH_LOG_SIZE).alias("tickets"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("brand", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("approx_cards"),
            F.hll_sketch_estimate(F.hll_union_agg("tickets")).alias("approx_tickets"),
        )
    )


def _drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    return df.dropna(subset=list(columns))


def _sales_sort_order(tiebreak_col: str) -> tuple[Column, str]:
    return round_to_cents("total_sales").desc(), tiebreak_col


def _aggregate_reach(
    lines: DataFrame, group_keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute sales, distinct card and ticket counts, sales per ticket and discount rate for each group."""
    totals = lines.groupBy(*group_keys).agg(
        F.sum("sales_eur").alias("total_sales"),
        F.count_distinct("card_code").alias("n_cards"),
        F.count_distinct("ticket_id").alias("n_tickets"),
        F.try_divide(F.sum("discount_eur"), F.sum("sales_eur")).alias("discount_rate"),
        *extra_aggs,
    )
    return totals.withColumn("avg_basket", F.try_divide("total_sales", "n_tickets"))
