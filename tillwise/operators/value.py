"""Customer lifetime value, revenue at risk and potential marketing uplift.

``profiles`` have null features filled with 0; ``cards`` are such profiles with a ``cluster_id``.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    mean_where,
    zero_if_null,
    percent,
    named_struct,
    steady_mean,
    sum_where,
)
from tillwise.functions.labels import euro_label
from tillwise.functions.money import is_declining, is_dormant, lifetime_value
from tillwise.operators.bounded import (
    collect_at_most,
    hint_sort_merge_join,
    create_small_dataframe,
)
from tillwise.operators.cleaning import filter_lines_with_card, held_back_lines
from tillwise.operators.model import MAX_CLUSTERS
from tillwise.operators.personas import with_persona_names
from tillwise.operators.quantiles import summarise_columns, summarise_series
from tillwise.operators.ranking import aggregate_over_report, report_row_number
from tillwise.schemas import DOWNGRADE, NEW_CLIENT_ASSIGNMENT, UPGRADE
from tillwise.settings import EconomicAssumptions

BUSINESS_KPIS = (
    "monetary",
    "avg_basket",
    "frequency",
    "recency_days",
    "discount_ratio",
    "pct_estore",
    "icb_score",
    "tenure_days",
)


class GrowthLever(NamedTuple):
    """An uplift opportunity targeting cards whose ``feature`` equals ``value`` and whose spend exceeds a percentile."""

    name: str
    feature: str
    value: int
    spend_percentile: int
    conversion: float


class Campaign(NamedTuple):
    """A marketing campaign. ``adds_potential`` is false if it protects existing revenue rather than adding to it."""

    name: str
    cost_per_target: float
    planned_roi: float
    adds_potential: bool = True


CROSS_AXE = GrowthLever(
    "cross_axe", "unique_axes", 1, spend_percentile=60, conversion=0.20
)
LEVERS = (
    CROSS_AXE,
    GrowthLever(
        "omnichannel", "is_omnichannel", 0, spend_percentile=50, conversion=0.10
    ),
)
REACTIVATION = Campaign("reactivation", cost_per_target=0.5, planned_roi=24.0)
# In order of priority. The two levers pay an incentive only to the cards that convert.
CAMPAIGNS = (
    REACTIVATION,
    Campaign("omnichannel", cost_per_target=0.10 * 5, planned_roi=8.0),
    Campaign("cross_axe", cost_per_target=0.20 * 10, planned_roi=6.0),
    Campaign("retention", cost_per_target=2.0, planned_roi=5.5, adds_potential=False),
)
REACTIVATION_RATE = 0.15
REACTIVATION_BASKET = 80.0
RETENTION_RATE = 0.30


def build_kpi_table(
    cards: DataFrame, persona_names: DataFrame, economics: EconomicAssumptions
) -> DataFrame:
    """Aggregate KPIs, lifetime value and dormant card counts per segment, plus a ``global`` row for all cards."""
    segments = cards.rollup("cluster_id").agg(
        F.count("*").alias("n_cards"),
        F.sum("monetary").alias("total_spend"),
        *(F.avg(kpi).alias(kpi) for kpi in BUSINESS_KPIS),
        F.avg(lifetime_value(economics)).alias("clv_mean"),
        F.count_if(is_dormant(economics)).alias("n_dormant"),
    )
    segment = F.coalesce(F.col("cluster_id").cast("string"), F.lit("global")).alias(
        "segment"
    )
    return with_persona_names(segments, persona_names).select(
        segment, "persona_name", *segments.drop("cluster_id").columns
    )


def segment_lifetime_value(values: DataFrame) -> DataFrame:
    """Rank segments by total customer lifetime value (CLV), with the exact median CLV and the CLV-to-spend ratio.

    ``values`` has each card's ``cluster_id``, ``clv``, ``monetary`` and ``frequency``. It is scanned several times, all
    before this function returns, so consider caching it.
    """
    series = values.selectExpr("cluster_id AS series", "clv AS value", "1 AS weight")
    summaries = summarise_series(series, [50], MAX_CLUSTERS)
    segment_means = values.groupBy("cluster_id").agg(
        F.avg("monetary"), F.avg("frequency")
    )
    rows = []
    for cluster_id, mean_spend, mean_frequency in collect_at_most(
        segment_means, MAX_CLUSTERS
    ):
        clv = summaries[cluster_id]
        rows.append(
            (
                cluster_id,
                clv.n_values,
                clv.mean,
                clv.percentile(50),
                clv.total,
                mean_spend,
                mean_frequency,
            )
        )
    segments = create_small_dataframe(
        values.sparkSession,
        rows,
        "cluster_id bigint, n_cards bigint, clv_mean double, clv_median double, clv_total double, mean_spend double,"
        " mean_frequency double",
    )
    total_spend = aggregate_over_report(F.sum(F.col("mean_spend") * F.col("n_cards")))
    return segments.select(
        "cluster_id",
        report_row_number(F.desc("clv_total"), "cluster_id").alias("rank_no"),
        "n_cards",
        (F.col("n_cards") / aggregate_over_report(F.max("n_cards"))).alias(
            "relative_size"
        ),
        *segments.drop("cluster_id", "n_cards").columns,
        F.try_divide("clv_mean", "mean_spend").alias("clv_to_spend"),
        F.try_divide(aggregate_over_report(F.sum("clv_total")), total_spend).alias(
            "overall_clv_to_spend"
        ),
        (report_row_number(F.desc("clv_mean"), "cluster_id") == 1).alias("is_best"),
    )


def compute_value_quadrants(
    cards: DataFrame, economics: EconomicAssumptions
) -> DataFrame:
    """Compute each segment's mean spend and lifetime value, flagging those above the average across segments."""
    segments = cards.groupBy("cluster_id").agg(
        steady_mean("monetary").alias("mean_spend"),
        steady_mean(lifetime_value(economics)).alias("clv_mean"),
    )

    def clamped_mean(name: str) -> Column:
        return F.least(
            F.greatest(
                aggregate_over_report(F.avg(name)), aggregate_over_report(F.min(name))
            ),
            aggregate_over_report(F.max(name)),
        )

    return segments.withColumns(
        {"spend_line": clamped_mean("mean_spend"), "clv_line": clamped_mean("clv_mean")}
    ).withColumns(
        {
            "above_spend_line": F.expr("mean_spend > spend_line"),
            "above_clv_line": F.expr("clv_mean > clv_line"),
        }
    )


def segment_revenue_at_risk(
    cards: DataFrame, economics: EconomicAssumptions
) -> DataFrame:
    """Return the count and spend of dormant and declining cards per segment."""
    return _aggregate_revenue_at_risk(cards, ["cluster_id"], economics).select(
        "cluster_id",
        "n_cards",
        "n_dormant",
        percent("n_dormant", "n_cards").alias("pct_dormant"),
        "dormant_spend",
        percent("dormant_spend", aggregate_over_report(F.sum("total_spend"))).alias(
            "pct_of_all_spend"
        ),
        (F.col("dormant_spend") * 12 / economics.profile_months).alias("annual_risk"),
        "n_declining",
        percent("n_declining", "n_cards").alias("pct_declining"),
        "declining_spend",
    )


def revenue_at_risk_summary(
    profiles: DataFrame, economics: EconomicAssumptions
) -> DataFrame:
    """Return one row with spend and spend at risk (total and monthly), and the ROI of targeting every dormant card."""
    revenue = F.col("n_dormant") * REACTIVATION_RATE * REACTIVATION_BASKET
    cost = F.col("n_dormant") * REACTIVATION.cost_per_target
    return _aggregate_revenue_at_risk(profiles, [], economics).withColumns(
        {
            "monthly_spend": F.col("total_spend") / economics.profile_months,
            "monthly_risk": F.col("dormant_spend") / economics.profile_months,
            "pct_spend_at_risk": percent("dormant_spend", "total_spend"),
            "reactivation_revenue": revenue,
            "reactivation_cost": cost,
            "reactivation_roi": F.try_divide(revenue, cost),
        }
    )


def _aggregate_revenue_at_risk(
    cards: DataFrame, group_cols: Sequence[str], economics: EconomicAssumptions
) -> DataFrame:
    return cards.groupBy(*group_cols).agg(
        F.count("*").alias("n_cards"),
        zero_if_null(F.sum("monetary")).alias("total_spend"),
        F.count_if(is_dormant(economics)).alias("n_dormant"),
        sum_where(is_dormant(economics), "monetary").alias("dormant_spend"),
        F.count_if(is_declining(economics)).alias("n_declining"),
        sum_where(is_declining(economics), "monetary").alias("declining_spend"),
    )


def with_lapse_flag(
    profiles: DataFrame, lines: DataFrame, split_date: date
) -> DataFrame:
    """Add ``is_lapsed``, true for cards with no lines on or after ``split_date``. Buyers are deduplicated before the join."""
    buyers = (
        filter_lines_with_card(held_back_lines(lines, split_date))
        .select("card_code")
        .distinct()
    )
    flagged = profiles.join(
        hint_sort_merge_join(buyers.withColumn("is_lapsed", F.lit(False))),
        "card_code",
        "left",
    )
    return flagged.fillna(True, subset=["is_lapsed"])


def growth_potential(profiles: DataFrame) -> DataFrame:
    """Estimate each lever's target count and revenue uplift, assuming converted cards spend like those outside its base."""
    levers = (
        named_struct(lever=name, **metrics)
        for name, metrics in _build_lever_aggregates(profiles).items()
    )
    return profiles.agg(F.array(*levers).alias("levers")).select(F.inline("levers"))


def split_lever_by_segment(
    cards: DataFrame, potential: DataFrame, lever: GrowthLever
) -> DataFrame:
    """Break down a lever's ``growth_potential`` row by segment, using the overall spend threshold and gain per card."""
    overall = potential.filter(F.col("lever") == lever.name).first()
    in_base = F.col(lever.feature) == lever.value
    is_target = in_base & (F.col("monetary") > F.lit(overall.spend_threshold))
    return cards.groupBy("cluster_id").agg(
        F.count("*").alias("n_cards"),
        F.count_if(in_base).alias("n_base"),
        percent(F.count_if(in_base), F.count("*")).alias("pct_base"),
        F.count_if(is_target).alias("n_targets"),
        sum_where(is_target, "monetary").alias("target_spend"),
        (F.count_if(is_target) * lever.conversion * F.lit(overall.gain_per_card)).alias(
            "extra_revenue"
        ),
    )


def _build_lever_aggregates(profiles: DataFrame) -> dict[str, dict[str, Column]]:
    spend_summary = summarise_columns(
        profiles, ["monetary"], [lever.spend_percentile for lever in LEVERS]
    )["monetary"]
    aggregates = {}
    for lever in LEVERS:
        threshold = F.lit(spend_summary.percentile(lever.spend_percentile)).cast(
            "double"
        )
        in_base = F.col(lever.feature) == lever.value
        n_targets = F.count_if(in_base & (F.col("monetary") > threshold))
        mean_base = mean_where(in_base, "monetary")
        mean_other = mean_where(~in_base, "monetary")
        aggregates[lever.name] = {
            "spend_threshold": threshold,
            "n_base": F.count_if(in_base),
            "n_targets": n_targets,
            "mean_base": mean_base,
            "mean_other": mean_other,
            "gain_per_card": mean_other - mean_base,
            "extra_revenue": n_targets * lever.conversion * (mean_other - mean_base),
        }
    return aggregates


def action_priorities(profiles: DataFrame, economics: EconomicAssumptions) -> DataFrame:
    """Return each campaign's target count, revenue, cost, and planned and computed ROI, plus the total potential uplift."""
    lever_aggregates = _build_lever_aggregates(profiles)
    n_dormant = F.count_if(is_dormant(economics))
    declining = is_declining(economics)
    outcomes = {
        name: (metrics["n_targets"], metrics["extra_revenue"])
        for name, metrics in lever_aggregates.items()
    }
    outcomes["reactivation"] = (
        n_dormant,
        n_dormant * REACTIVATION_RATE * REACTIVATION_BASKET,
    )
    outcomes["retention"] = (
        F.count_if(declining),
        RETENTION_RATE * sum_where(declining, "monetary"),
    )

    def build_campaign_struct(priority: int, campaign: Campaign) -> Column:
        n_targets, revenue = outcomes[campaign.name]
        return named_struct(
            action_name=campaign.name,
            priority=priority,
            n_targets=n_targets,
            revenue=revenue,
            cost=n_targets * campaign.cost_per_target,
            planned_roi=campaign.planned_roi,
            computed_roi=F.try_divide(revenue, n_targets * campaign.cost_per_target),
        )

    campaign_structs = F.array(
        *(
            build_campaign_struct(priority, campaign)
            for priority, campaign in enumerate(CAMPAIGNS, start=1)
        )
    )
    potential = sum(
        zero_if_null(outcomes[campaign.name][1])
        for campaign in CAMPAIGNS
        if campaign.adds_potential
    )
    totals = profiles.agg(
        campaign_structs.alias("plans"), potential.alias("total_potential")
    )
    return totals.select(F.inline("plans"), "total_potential")


def compute_headline_metrics(
    profiles: DataFrame, migration_log: DataFrame, cutoff_dates: dict[str, date]
) -> DataFrame:
    """Return migration counts through each scope's cutoff date, alongside spend metrics for all and lapsed cards.

    ``profiles`` must have an ``is_lapsed`` column.
    """
    base_metrics = profiles.agg(
        named_struct(
            n_cards=F.count("*"),
            total_spend=zero_if_null(F.sum("monetary")),
            total_spend_label=euro_label(zero_if_null(F.sum("monetary"))),
            mean_spend=F.avg("monetary"),
            mean_basket=F.avg("avg_basket"),
            n_lapsed=F.count_if("is_lapsed"),
            spend_at_risk=sum_where(F.col("is_lapsed"), "monetary"),
        )
    )
    is_new = F.col("event_type") == NEW_CLIENT_ASSIGNMENT
    event_filters = {
        "n_migrations": ~is_new,
        "n_upgrades": F.col("direction") == UPGRADE,
        "n_downgrades": F.col("direction") == DOWNGRADE,
        "n_new_cards": is_new,
    }

    def count_events(scope: str) -> Column:
        in_scope = F.col("event_date") <= cutoff_dates[scope]
        return named_struct(
            scope=scope,
            **{
                name: F.count_if(in_scope & condition)
                for name, condition in event_filters.items()
            },
            n_moved=F.count_distinct(F.when(in_scope, F.col("card_code"))),
        )

    return (
        migration_log.agg(F.array(*map(count_events, cutoff_dates)).alias("scopes"))
        .select(F.inline("scopes"))
        .withColumn("base", base_metrics.scalar())
        .select(
            "scope",
            "base.*",
            *event_filters,
            F.try_divide("n_moved", "base.n_cards").alias("migration_rate"),
        )
    )
