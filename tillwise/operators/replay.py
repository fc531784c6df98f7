"""Replay later purchases onto stored profiles and detect the resulting segment migrations.

Updating a profile line by line looks sequential, but each of the six features that a purchase changes is a function
of the stored profile and of running totals: sales, discounts, lines and online lines. So the replay is a blockwise
running sum per card (see ``skew.Blocks``) and a projection. The segment before a ticket is scored from the
preceding totals, which avoids a second ordered pass. The streaming jobs keep the same totals in Spark's state store.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import lookup, zero_if_null, ratio_or_zero, named_struct
from tillwise.operators.bounded import create_small_dataframe
from tillwise.operators.features import fill_null_features
from tillwise.operators.model import SegmentModel
from tillwise.operators.purchases import TOTALS, Purchases
from tillwise.operators.skew import Blocks
from tillwise.schemas import (
    DOWNGRADE,
    LATERAL,
    MIGRATION,
    NEW_CLIENT,
    NEW_CLIENT_ASSIGNMENT,
    UPGRADE,
)
from tillwise.settings import SplitCalendar

# The features that a purchase changes; the others keep their stored values until profiles are rebuilt.
ROLLING_FEATURES = (
    "monetary",
    "frequency",
    "avg_basket",
    "discount_ratio",
    "pct_estore",
    "recency_days",
)


def rolling_feature_columns(totals: Mapping[str, Column]) -> dict[str, Column]:
    """Compute the rolling features from a row's stored profile and the given ``TOTALS`` and latest ``recency``."""
    stored_spend = F.col("monetary")
    stored_frequency = F.col("frequency")
    spend = stored_spend + totals["sales"]
    frequency = stored_frequency + totals["n_lines"]
    waived_discount = F.when(
        stored_spend == 0, zero_if_null("waived_discount")
    ).otherwise(0.0)
    discounts = stored_spend * F.col("discount_ratio") + F.greatest(
        totals["discount"] - waived_discount, F.lit(0.0)
    )
    return {
        "monetary": spend,
        "frequency": frequency,
        "avg_basket": ratio_or_zero(spend, frequency),
        "discount_ratio": ratio_or_zero(discounts, spend),
        "pct_estore": ratio_or_zero(
            stored_frequency * F.col("pct_estore") + totals["n_online"], frequency
        ),
        "recency_days": totals["recency"],
    }


def profile_states(purchases: Purchases, profiles: DataFrame) -> DataFrame:
    """Return one row per ticket with the card's updated features and the per-card sequence number ``step_no``.

    The rolling features before the ticket are in ``<feature>_before``. ``has_profile`` flags whether the card started
    from a stored profile or from zeros. Other columns of ``profiles`` are passed through.
    """
    return _to_profile_states(_with_running_totals(purchases, profiles))


def segment_steps(
    purchases: Purchases, profiles: DataFrame, model: SegmentModel
) -> DataFrame:
    """Return ``profile_states`` with ``from_cluster`` (null for a new card's first ticket) and ``to_cluster``."""
    return _with_clusters(
        profile_states(purchases, model.freeze(profiles, ROLLING_FEATURES)), model
    )


def steps_with_tenure(
    purchases: Purchases, profiles: DataFrame, model: SegmentModel, stored_on: date
) -> DataFrame:
    """Like ``segment_steps``, but add the days from a card's last known purchase to each ticket to ``tenure_days``.

    For a stored profile, that purchase date is ``stored_on`` minus its recency; earlier tickets do not increase the
    tenure. The tenure of a new card starts with its first ticket.
    """
    rolling_features = (*ROLLING_FEATURES, "tenure_days")
    first_days = purchases.tickets.groupBy("card_code").agg(
        F.min(F.unix_date("ticket_date")).alias("first_day")
    )
    totals = _with_running_totals(
        purchases,
        model.freeze(profiles, rolling_features),
        lasts=["ticket_date"],
        tables=[first_days],
    )
    last_stored_day = F.unix_date(F.lit(stored_on)) - F.col("recency_days")
    last_known_day = F.when(F.col("has_profile"), last_stored_day).otherwise(
        F.col("first_day")
    )

    def compute_tenure(date_column: str) -> Column:
        return F.col("tenure_days") + F.greatest(
            F.unix_date(date_column) - last_known_day, F.lit(0)
        )

    tenures = {
        "tenure_days_before": compute_tenure("ticket_date_before"),
        "tenure_days": compute_tenure("ticket_date"),
    }
    return _with_clusters(
        _to_profile_states(totals.withColumns(tenures)), model, rolling_features
    )


def steps_from_totals(
    tickets: DataFrame, profiles: DataFrame, model: SegmentModel
) -> DataFrame:
    """Like ``segment_steps``, for tickets that already have ``waived_discount`` and ``*_before`` totals and recency.

    These tickets are independent of each other, so a hot card's tickets are distributed across tasks by ``ticket_no``.
    """
    stored = model.freeze(profiles, ROLLING_FEATURES).withColumn(
        "has_profile", F.lit(True)
    )
    joined = fill_null_features(
        Blocks.measure(tickets, "card_code", "ticket_no")
        .look_up(tickets, stored)
        .drop("block")
    )
    return _with_clusters(
        _to_profile_states(joined.fillna(False, subset=["has_profile"])), model
    )


def migration_events(
    steps: DataFrame, calendar: SplitCalendar, tiers: Mapping[int, int] | None = None
) -> DataFrame:
    """Return the steps that change a card's segment, and the initial assignments of new cards in the second phase.

    A move to a lower tier is an upgrade and one within a tier is lateral. By default a cluster's tier is its id.
    The event number is the ticket number, so it is stable across reruns.
    """
    source = F.col("from_cluster")
    target = F.col("to_cluster")
    old_tier, new_tier = (
        (source, target)
        if tiers is None
        else (lookup(tiers, source), lookup(tiers, target))
    )
    direction = (
        F.when(source.isNull(), NEW_CLIENT)
        .when(new_tier < old_tier, UPGRADE)
        .when(new_tier > old_tier, DOWNGRADE)
        .otherwise(LATERAL)
    )
    is_new_assignment = source.isNull() & (F.col("phase") == calendar.second_phase_name)
    return steps.filter((source != target) | is_new_assignment).withColumns(
        {
            "event_no": F.col("ticket_no"),
            "event_date": F.col("ticket_date"),
            "direction": direction,
            "event_type": F.when(source.isNull(), NEW_CLIENT_ASSIGNMENT).otherwise(
                MIGRATION
            ),
        }
    )


def card_outcomes(steps: DataFrame) -> DataFrame:
    """Return each replayed card's ticket and migration counts, and its spend and segment after the last ticket."""
    return steps.groupBy("card_code").agg(
        F.count("*").alias("n_replayed"),
        F.max_by("monetary", "step_no").alias("final_monetary"),
        F.max_by("to_cluster", "step_no").alias("final_cluster"),
        F.count_if(F.col("from_cluster") != F.col("to_cluster")).alias("n_migrations"),
    )


def compare_corrections(
    purchases: Purchases,
    profiles: DataFrame,
    model: SegmentModel,
    indices: Mapping[str, Mapping[int, float]],
    calendar: SplitCalendar,
) -> DataFrame:
    """Count the events of each phase without seasonal correction (``none``) and under each of ``indices``.

    The corrections differ in one running total only, so they share a single ordered pass.
    """
    sales_columns = {"none": "sales"} | {name: f"sales_{name}" for name in indices}
    for name, index in indices.items():
        purchases = purchases.corrected(
            index, calendar.phases[1], into=sales_columns[name]
        )
    initial_profiles = model.freeze(profiles, ROLLING_FEATURES)
    variants = (
        named_struct(
            correction=name, sales=F.col(column), sales_before=F.col(f"{column}_before")
        )
        for name, column in sales_columns.items()
    )
    totals = (
        _with_running_totals(
            purchases, initial_profiles, [sales_columns[name] for name in indices]
        )
        .withColumn("variant", F.explode(F.array(*variants)))
        .withColumns(
            {
                name: F.col(f"variant.{name}")
                for name in ("correction", "sales", "sales_before")
            }
        )
    )
    is_migration = F.col("event_type") == MIGRATION
    counts = (
        migration_events(_with_clusters(_to_profile_states(totals), model), calendar)
        .groupBy("correction", "phase")
        .agg(
            F.count_if(is_migration).alias("n_migrations"),
            F.count_if(F.col("direction") == UPGRADE).alias("n_upgrades"),
            F.count_if(F.col("direction") == DOWNGRADE).alias("n_downgrades"),
            F.count_distinct(F.when(is_migration, F.col("card_code"))).alias(
                "n_migrated_cards"
            ),
            F.count_if(~is_migration).alias("n_new_cards"),
        )
    )
    combinations = [
        (correction, phase.name)
        for correction in sales_columns
        for phase in calendar.phases
    ]
    all_combinations = create_small_dataframe(
        profiles.sparkSession, combinations, "correction string, phase string"
    )
    return all_combinations.join(counts, ["correction", "phase"], "left").fillna(0)


def _with_running_totals(
    purchases: Purchases,
    profiles: DataFrame,
    sums: Sequence[str] = (),
    lasts: Sequence[str] = (),
    tables: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add the card's stored profile and preceding running totals to each ticket; see ``Blocks.with_preceding``."""
    tables = [
        profiles.withColumn("has_profile", F.lit(True)),
        purchases.waived_discounts(),
        *tables,
    ]
    tickets = purchases.blocks.with_preceding(
        purchases.tickets, (*TOTALS, *sums), ("recency", *lasts), tables
    )
    return fill_null_features(tickets).fillna(False, subset=["has_profile"])


def _to_profile_states(tickets: DataFrame) -> DataFrame:
    """Convert running totals to features. Before a card's first ticket, use its stored features without recomputing."""
    before = {name: F.col(f"{name}_before") for name in (*TOTALS, "recency")}
    after = {name: before[name] + F.col(name) for name in TOTALS} | {
        "recency": F.col("recency")
    }
    is_first_ticket = before["n_tickets"] == 0
    previous_state = {
        f"{name}_before": F.when(is_first_ticket, F.col(name)).otherwise(value)
        for name, value in rolling_feature_columns(before).items()
    }
    return tickets.withColumns(
        previous_state
        | rolling_feature_columns(after)
        | {"step_no": after["n_tickets"]}
    )


def _with_clusters(
    states: DataFrame, model: SegmentModel, moving: Sequence[str] = ROLLING_FEATURES
) -> DataFrame:
    steps = model.reassign(
        states, {name: f"{name}_before" for name in moving}, into="from_cluster"
    )
    steps = model.reassign(steps, {name: name for name in moving}, into="to_cluster")
    had_cluster = F.col("has_profile") | (F.col("step_no") > 1)
    return steps.withColumn("from_cluster", F.when(had_cluster, F.col("from_cluster")))
