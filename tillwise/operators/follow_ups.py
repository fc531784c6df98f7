"""Assign CRM follow-ups to segment migrations and estimate their costs and savings."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import lookup, zero_if_null, percent, ratio_or_zero
from tillwise.operators.bounded import broadcast_if_small, collect_at_most
from tillwise.operators.model import MAX_CLUSTERS, SegmentModel
from tillwise.operators.personas import with_persona_names
from tillwise.operators.ranking import top_n
from tillwise.schemas import DOWNGRADE, EVENT_COLUMNS, LATERAL, UPGRADE
from tillwise.settings import EconomicAssumptions


class FollowUp(NamedTuple):
    """The 48-hour and 30-day retention rates of a follow-up contact, and its cost in euros."""

    retention_48h: float
    retention_30d: float
    cost: float


FOLLOW_UPS = {
    DOWNGRADE: FollowUp(0.18, 0.32, 3.5),
    UPGRADE: FollowUp(0.08, 0.22, 2.0),
    LATERAL: FollowUp(0.05, 0.14, 1.2),
}
# Fraction of the 30-day saving that a slow follow-up still achieves.
SLOW_FOLLOW_UP_YIELD = 0.6


class SegmentSpend(NamedTuple):
    """Mean spend per card, for each non-empty segment and overall."""

    by_cluster: Mapping[int, float]
    overall: float | None

    @classmethod
    def of(cls, cards: DataFrame) -> "SegmentSpend":
        """Compute mean spend from profiles that have a ``cluster_id`` and null features filled with 0."""
        totals = cards.groupBy("cluster_id").agg(
            F.sum("monetary").alias("spend"), F.count("*").alias("n_cards")
        )
        rows = sorted(collect_at_most(totals, MAX_CLUSTERS))
        overall = (
            sum(row.spend for row in rows) / sum(row.n_cards for row in rows)
            if rows
            else None
        )
        return cls({row.cluster_id: row.spend / row.n_cards for row in rows}, overall)

    def tiers(self, model: SegmentModel, tolerance: float) -> dict[int, int]:
        """Assign value tiers, 0 being the highest. Segments within relative ``tolerance`` of a tier's top spend share it.

        Empty segments fall back to their centroid's spend.
        """
        spend_by_cluster = (
            dict.fromkeys(model.cluster_ids, 0.0)
            | model.centres("monetary")
            | dict(self.by_cluster)
        )
        tiers, tier_maxima = {}, []
        for cluster_id, spend in sorted(
            spend_by_cluster.items(), key=lambda item: -item[1]
        ):
            if not tier_maxima or spend < tier_maxima[-1] * (1 - tolerance):
                tier_maxima.append(spend)
            tiers[cluster_id] = len(tier_maxima) - 1
        return tiers


def deduplicate_events(event_log: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``event_no``, keeping the lowest.

    ``event_key`` is a hash of the event's content. Unlike ``event_no``, it is stable across logs.
    """
    events = event_log.groupBy(*EVENT_COLUMNS).agg(F.min("event_no").alias("event_no"))
    return events.withColumn(
        "event_key", F.sha2(F.to_json(F.struct(*EVENT_COLUMNS)), 256)
    )


def assign_contacts(
    events: DataFrame, rules: DataFrame, actions: DataFrame
) -> DataFrame:
    """Assign each event a contact from the first rule matching its transition, falling back to its direction's default.

    Events with neither a matching rule nor a default are dropped.
    """
    first_rules = rules.groupBy(
        F.col("from_cluster").alias("origin"), F.col("to_cluster").alias("target")
    ).agg(
        F.min(
            F.struct("rule_no", "action_text", "contact_channel", "delay_days")
        ).alias("rule")
    )
    defaults = actions.select(
        "direction", F.struct("action_text", "contact_channel").alias("fallback")
    )
    join_condition = F.col("from_cluster").eqNullSafe(F.col("origin")) & (
        F.col("to_cluster") == F.col("target")
    )
    has_rule = F.col("rule").isNotNull()

    def resolve_field(name: str) -> Column:
        return (
            F.when(has_rule, F.col(f"rule.{name}"))
            .otherwise(F.col(f"fallback.{name}"))
            .alias(name)
        )

    return (
        events.join(broadcast_if_small(first_rules), join_condition, "left")
        .join(broadcast_if_small(defaults), "direction", "left")
        .filter(has_rule | F.col("fallback").isNotNull())
        .select(
            *events.columns,
            "rule.rule_no",
            resolve_field("action_text"),
            resolve_field("contact_channel"),
            F.date_add("event_date", zero_if_null("rule.delay_days")).alias("due_date"),
        )
    )


def event_savings(
    event_log: DataFrame, spend: SegmentSpend, economics: EconomicAssumptions
) -> DataFrame:
    """Add the potential margin saved, follow-up cost and ROI to each migration.

    A card's spend is estimated as the mean of its origin segment, or the overall mean if that segment is unknown or empty.
    """

    def lookup_param(name: str) -> Column:
        return lookup(
            {
                direction: getattr(follow_up, name)
                for direction, follow_up in FOLLOW_UPS.items()
            },
            "direction",
        )

    origin_spend = F.coalesce(
        lookup(spend.by_cluster, "from_cluster"), F.lit(spend.overall).cast("double")
    )
    saving_30d = origin_spend * lookup_param("retention_30d") * economics.margin
    return event_log.filter(F.col("direction").isin(list(FOLLOW_UPS))).withColumns(
        {
            "origin_spend": origin_spend,
            "saving_48h": origin_spend
            * lookup_param("retention_48h")
            * economics.margin,
            "saving_30d": saving_30d,
            "crm_cost": lookup_param("cost"),
            "roi": saving_30d / lookup_param("cost"),
        }
    )


def campaign_returns(event_log: DataFrame, savings: DataFrame) -> DataFrame:
    """Compute cumulative follow-up savings, costs and returns per direction for every day in the log's date range."""
    amount_cols = ("saving_48h", "saving_30d", "crm_cost", "roi")
    daily = savings.groupBy(F.col("event_date").alias("as_of_date"), "direction").agg(
        F.count("*").alias("n_events"),
        *(F.sum(name).alias(name) for name in amount_cols),
    )
    date_spine = (
        event_log.agg(
            F.sequence(F.min("event_date"), F.max("event_date")).alias("days")
        )
        .select(F.explode("days").alias("as_of_date"))
        .withColumn("direction", F.explode(F.lit(list(FOLLOW_UPS))))
    )
    cumulative_window = Window.partitionBy("direction").orderBy("as_of_date")
    totals = date_spine.join(daily, ["as_of_date", "direction"], "left").withColumns(
        {
            name: zero_if_null(F.sum(name).over(cumulative_window))
            for name in ("n_events", *amount_cols)
        }
    )
    net_gain = F.col("saving_30d") - F.col("crm_cost")
    return totals.withColumns(
        {
            "mean_roi": ratio_or_zero("roi", "n_events"),
            "net_gain": net_gain,
            "net_roi_pct": percent(net_gain, "crm_cost"),
            "quick_gain": F.col("saving_48h")
            - SLOW_FOLLOW_UP_YIELD * F.col("saving_30d"),
        }
    ).drop("roi")


def churn_alerts(
    event_log: DataFrame,
    spend: SegmentSpend,
    persona_names: DataFrame,
    economics: EconomicAssumptions,
    n_alerts: int = 3,
) -> DataFrame:
    """Return the top segments by margin recoverable from downgrades. Unknown or empty segments are valued at 0."""
    mean_spend = zero_if_null(lookup(spend.by_cluster, "from_cluster"))
    recoverable = (
        F.count("*")
        * mean_spend
        * FOLLOW_UPS[DOWNGRADE].retention_30d
        * economics.margin
    )
    segment_totals = (
        event_log.filter(
            (F.col("direction") == DOWNGRADE) & F.col("from_cluster").isNotNull()
        )
        .groupBy("from_cluster")
        .agg(
            F.count_distinct("card_code").alias("n_cards"),
            recoverable.alias("recoverable"),
        )
    )
    top_segments = top_n(
        segment_totals, n_alerts, F.desc("recoverable"), "from_cluster"
    )
    return with_persona_names(top_segments, persona_names, key="from_cluster").select(
        "from_cluster", "rank_no", "persona_name", "n_cards", "recoverable"
    )


def costliest_downgrades(savings: DataFrame, n_events: int = 10) -> DataFrame:
    """Return the top downgrades by origin segment spend, breaking ties by lowest ``event_no``."""
    downgrades = savings.filter(F.col("direction") == DOWNGRADE)
    return top_n(downgrades, n_events, F.desc("origin_spend"), "event_no").select(
        "event_no",
        "rank_no",
        "card_code",
        "from_cluster",
        "to_cluster",
        "origin_spend",
        "saving_30d",
        "roi",
    )
