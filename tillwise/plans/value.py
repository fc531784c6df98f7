"""The business KPI job and reports on customer lifetime value, revenue at risk and growth."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.money import lifetime_value
from tillwise.operators import value
from tillwise.operators.bounded import cached
from tillwise.operators.features import fill_null_features
from tillwise.plans.ingest import read_clean_lines
from tillwise.plans.modelling import read_segmented_cards
from tillwise.settings import (
    DEFAULT_CALENDAR,
    DEFAULT_ECONOMICS,
    DEFAULT_SCOPES,
    SplitCalendar,
    EconomicAssumptions,
)
from tillwise.sources.storage import Location, resolve_output_folder, write_report
from tillwise.sources.tables import (
    Source,
    has_table,
    read_lookup,
    read_table,
    write_table,
)

__all__ = [
    "business_kpi_table",
    "command_center_kpis",
    "card_lifetime_value",
    "segment_lifetime_value",
    "segment_value_quadrants",
    "segment_revenue_at_risk",
    "revenue_at_risk_summary",
    "lapsed_cards",
    "growth_potential",
    "upsell_base_by_segment",
    "action_priorities",
]


def business_kpi_table(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Write ``business_kpis``: KPIs, lifetime value and dormant card counts, per segment and overall."""
    kpis = value.build_kpi_table(
        read_segmented_cards(spark, source),
        read_lookup(spark, source, "persona_names"),
        economics,
    )
    return write_table(
        kpis, resolve_output_folder(spark, output_dir, "business"), "business_kpis"
    )


def command_center_kpis(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    calendar: SplitCalendar = DEFAULT_CALENDAR,
    first_scope_end: date = DEFAULT_SCOPES["jul_sep"],
) -> DataFrame:
    """Compute headline dashboard KPIs for the migration log up to ``first_scope_end`` and for the full log.

    Uses ``corrected_profiles`` if available, otherwise ``card_profiles``; ``headline_report`` records which was used.
    """
    table_name = (
        "corrected_profiles"
        if has_table(spark, source, "corrected_profiles")
        else "card_profiles"
    )
    write_report(
        spark,
        resolve_output_folder(spark, output_dir, "headlines"),
        "headline_report",
        {"profiles": table_name},
    )
    profiles = value.with_lapse_flag(
        fill_null_features(read_table(spark, source, table_name)),
        read_clean_lines(spark, source),
        calendar.split_date,
    )
    scopes = {"jul_sep": first_scope_end, "jul_dec": date.max}
    return value.compute_headline_metrics(
        profiles, read_table(spark, source, "migration_log"), scopes
    )


def card_lifetime_value(
    spark: SparkSession,
    source: Source,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Project each card's margin over the forecast horizon, three years by default."""
    return _profiles(spark, source).select(
        "card_code", lifetime_value(economics).alias("clv")
    )


def segment_lifetime_value(
    spark: SparkSession,
    source: Source,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Rank segments by total lifetime value and compare it with their current spend."""
    cards = read_segmented_cards(spark, source).withColumn(
        "clv", lifetime_value(economics)
    )
    with cached(
        cards.select("cluster_id", "clv", "monetary", "frequency")
    ) as card_values:
        return value.segment_lifetime_value(card_values)


def segment_value_quadrants(
    spark: SparkSession,
    source: Source,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Assign each segment to a quadrant by comparing its spend and lifetime value with the means across segments."""
    return value.compute_value_quadrants(read_segmented_cards(spark, source), economics)


def segment_revenue_at_risk(
    spark: SparkSession,
    source: Source,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Count dormant and declining cards per segment and sum their spend at risk."""
    return value.segment_revenue_at_risk(read_segmented_cards(spark, source), economics)


def revenue_at_risk_summary(
    spark: SparkSession,
    source: Source,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Sum the spend at risk across all cards and estimate the ROI of a reactivation campaign."""
    return value.revenue_at_risk_summary(_profiles(spark, source), economics)


def lapsed_cards(
    spark: SparkSession, source: Source, calendar: SplitCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return profiled cards with no purchases since the split date, regardless of their stored recency."""
    flagged = value.with_lapse_flag(
        _profiles(spark, source), read_clean_lines(spark, source), calendar.split_date
    )
    return flagged.filter("is_lapsed").select("card_code", "monetary", "recency_days")


def growth_potential(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the revenue uplift if high-spend cards using one product family or one channel adopt a second."""
    return value.growth_potential(_profiles(spark, source))


def upsell_base_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Break down buyers of a single product family, and their potential cross-sell revenue, by segment."""
    potential = growth_potential(spark, source)
    return value.split_lever_by_segment(
        read_segmented_cards(spark, source), potential, value.CROSS_AXE
    )


def action_priorities(
    spark: SparkSession,
    source: Source,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Compare the reactivation, omnichannel, cross-sell and retention actions by revenue, cost and ROI."""
    return value.action_priorities(_profiles(spark, source), economics)


def _profiles(spark: SparkSession, source: Source) -> DataFrame:
    return fill_null_features(read_table(spark, source, "card_profiles"))
