"""Exploratory reports on transaction lines and card profiles, and the job that writes them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import percent
from tillwise.operators import card_groups, distributions, sales
from tillwise.operators.bounded import cached, create_small_dataframe
from tillwise.operators.distributions import Binning
from tillwise.operators.features import fill_null_features
from tillwise.operators.ranking import aggregate_over_report
from tillwise.plans.ingest import read_clean_lines
from tillwise.schemas import (
    AMOUNT_COLUMNS,
    FEATURES,
    MARKET_FEATURES,
    REQUIRED_LINE_COLUMNS,
)
from tillwise.session import run_concurrently
from tillwise.sources.storage import Location, resolve_output_folder
from tillwise.sources.tables import Source, read_table, staged, write_table

__all__ = [
    "exploration_report",
    "line_amount_statistics",
    "channel_summary",
    "top_axes_per_channel",
    "axe_summary",
    "top_brands",
    "premium_brands",
    "male_axe_spend",
    "geography_rankings",
    "approx_brand_reach",
    "feature_statistics",
    "approx_feature_quantiles",
    "kpi_histograms",
    "behaviour_histograms",
    "card_group_comparisons",
    "generation_profile",
    "feature_correlations",
    "legacy_segment_profile",
    "behaviour_shares",
    "curiosity_bands",
    "curiosity_spend_fit",
]

QUANTILE_LEVELS = (25, 50, 60, 75, 99)
KPI_BINNINGS = dict.fromkeys(
    ("monetary", "avg_basket", "frequency", "recency_days"),
    Binning(60, cap_percentile=99),
)
BEHAVIOUR_BINNINGS = {
    "icb_score": Binning(50),
    "tenure_days": Binning(50, cap_percentile=99),
    "avg_days_between_purchases": Binning(50, cap_percentile=99),
    "trend_spend_monthly": Binning(60, floor=-200.0, ceiling=200.0),
    **dict.fromkeys(MARKET_FEATURES, Binning(40)),
}
# Columns of the cleaned lines required by the report sections.
SECTION_INPUT_COLUMNS = (
    "row_no",
    *REQUIRED_LINE_COLUMNS,
    "brand",
    "axe",
    "channel",
    "gender",
    *sales.LOCATION_RANKINGS,
)


def exploration_report(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Write the 13 exploratory report tables in one run and return their row counts.

    Each section is written to a table named after its report. The raw lines are cleaned once and reused.
    """
    folder = resolve_output_folder(spark, output_dir, "exploration")
    lines = staged(
        read_clean_lines(spark, source).select(*SECTION_INPUT_COLUMNS), "clean-lines"
    )
    section_builders = {
        "feature_statistics": lambda: feature_statistics(spark, source),
        "kpi_histograms": lambda: kpi_histograms(spark, source),
        "feature_correlations": lambda: feature_correlations(spark, source),
        "card_group_comparisons": lambda: card_group_comparisons(spark, source),
        "generation_profile": lambda: generation_profile(spark, source),
        "legacy_segment_profile": lambda: legacy_segment_profile(spark, source),
        "geography_rankings": lambda: sales.rank_locations(lines),
        "channel_summary": lambda: sales.channel_summary(lines),
        "top_axes_per_channel": lambda: sales.top_axes_per_channel(lines),
        "axe_summary": lambda: sales.axe_summary(lines),
        "top_brands": lambda: _get_top_brands(lines),
        "premium_brands": lambda: sales.premium_brands(lines),
        "male_axe_spend": lambda: sales.axe_spend_of_gender(lines, card_groups.MEN),
    }

    def write_section(section: str) -> tuple[str, int]:
        return (
            section,
            write_table(section_builders[section](), folder, section).count(),
        )

    row_counts = run_concurrently(
        spark, *(partial(write_section, section) for section in section_builders)
    )
    return create_small_dataframe(spark, row_counts, "section string, n_rows bigint")


def line_amount_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics for cleaned line amounts, with each monetary total as a percentage of sales."""
    measures = (*AMOUNT_COLUMNS, "net_spend")
    # Prices repeat, so pre-aggregating identical amounts greatly reduces the data scanned by the quartile passes.
    with cached(
        read_clean_lines(spark, source).groupBy(*measures).count()
    ) as amount_counts:
        stats = distributions.describe_columns(amount_counts, measures, weight="count")
    measure = F.col("measure")
    total_sales = aggregate_over_report(
        F.max(F.when(measure == "sales_eur", F.col("total")))
    )
    return stats.withColumnsRenamed(
        {"column_name": "measure", "n_values": "n_lines"}
    ).withColumn(
        "pct_of_sales", F.when(measure != "quantity", percent("total", total_sales))
    )


def channel_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ticket count, card count, sales, average basket and discount rate by sales channel."""
    return sales.channel_summary(read_clean_lines(spark, source))


def top_axes_per_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top three product families by sales in each channel."""
    return sales.top_axes_per_channel(read_clean_lines(spark, source))


def axe_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Rank product families by sales, with card and ticket counts, average basket, discount rate and sales share."""
    return sales.axe_summary(read_clean_lines(spark, source))


def top_brands(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 20 brands by sales, with card count, average basket and share of total sales."""
    return _get_top_brands(read_clean_lines(spark, source))


def premium_brands(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 10 brands by sales per ticket among those with at least 100 distinct cards."""
    return sales.premium_brands(read_clean_lines(spark, source))


def male_axe_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Rank product families by sales to male cardholders."""
    return sales.axe_spend_of_gender(read_clean_lines(spark, source), card_groups.MEN)


def geography_rankings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top customer cities and countries by card count, and the top store cities by sales."""
    return sales.rank_locations(read_clean_lines(spark, source))


def approx_brand_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each brand's distinct card and ticket counts, by month and overall, to within 5%."""
    return sales.approximate_brand_reach(read_clean_lines(spark, source))


def feature_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise non-null feature values: mean, standard deviation, exact quartiles and coefficient of variation."""
    stats = distributions.describe_columns(
        read_table(spark, source, "card_profiles"), FEATURES
    )
    stats = stats.withColumnRenamed("column_name", "feature").drop("total")
    return stats.withColumn("cv", F.try_divide("std", "mean"))


def approx_feature_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate five quantiles per feature in a single pass, with a rank error of at most 0.1%."""
    return distributions.approximate_quantiles(
        read_table(spark, source, "card_profiles"), FEATURES, QUANTILE_LEVELS
    )


def kpi_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute histograms of spend, average basket, frequency and recency, each capped at its 99th percentile."""
    return distributions.compute_histograms(
        fill_null_features(read_table(spark, source, "card_profiles")), KPI_BINNINGS
    )


def behaviour_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute histograms of curiosity score, market shares, tenure, purchase interval and spend trend.

    Tenure and purchase interval are capped at the 99th percentile; the monthly trend is clipped to [-200, 200].
    """
    return distributions.compute_histograms(
        fill_null_features(read_table(spark, source, "card_profiles")),
        BEHAVIOUR_BINNINGS,
    )


def card_group_comparisons(spark: SparkSession, source: Source) -> DataFrame:
    """Compare card KPIs: omnichannel vs. single-channel, multiple product families vs. one, and men vs. women."""
    return card_groups.compare_groups(read_table(spark, source, "card_profiles"))


def generation_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate purchase KPIs by cardholder generation, ranked by mean spend."""
    return card_groups.generation_profile(read_table(spark, source, "card_profiles"))


def feature_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations and rank the 10 strongest to identify redundant features before clustering."""
    return distributions.compute_correlations(
        read_table(spark, source, "card_profiles"), FEATURES
    )


def legacy_segment_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the legacy rule-based segments, which serve as the baseline for learned segments."""
    return card_groups.legacy_segment_profile(
        read_table(spark, source, "card_profiles")
    )


def behaviour_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute card counts and shares by behavioural trait and by number of product families purchased."""
    return card_groups.trait_shares(read_table(spark, source, "card_profiles"))


def curiosity_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean spend for each of four curiosity score bands."""
    return card_groups.curiosity_bands(read_table(spark, source, "card_profiles"))


def curiosity_spend_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Regress spend on curiosity score to check whether cards with more diverse purchases also spend more."""
    return card_groups.curiosity_spend_fit(read_table(spark, source, "card_profiles"))


def _get_top_brands(lines: DataFrame) -> DataFrame:
    return sales.top_brands(staged(sales.brand_totals(lines), "brand-totals"))
