"""Maintain the table of current profiles and segments by upserting purchases one replay phase at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.operators.features import fill_null_features
from tillwise.operators.model import SegmentModel
from tillwise.operators.purchases import TOTALS, Purchases
from tillwise.operators.replay import rolling_feature_columns
from tillwise.schemas import FEATURES
from tillwise.settings import ReplayPhase


def build_initial_profiles(profiles: DataFrame, model: SegmentModel) -> DataFrame:
    """Build the initial current-profile table, before any purchases are merged."""
    return model.assign(fill_null_features(profiles), into="initial_cluster").select(
        "card_code",
        *FEATURES,
        "initial_cluster",
        F.col("initial_cluster").alias("cluster_id"),
        F.lit(0).cast("long").alias("n_replayed"),
        F.lit("unchanged").alias("change_kind"),
        F.lit(None).cast("date").alias("merged_through"),
    )


def upsert_phase(
    profiles: DataFrame, purchases: Purchases, phase: ReplayPhase, model: SegmentModel
) -> DataFrame:
    """Upsert one phase into the current-profile table: update existing cards, insert new ones and rescore them all.

    A card's final state depends only on its totals, so an aggregation replaces an ordered pass. Each row stores a
    high-water mark in ``merged_through``, which makes the upsert idempotent.
    """
    purchases = purchases.in_phase(phase)
    totals = purchases.tickets.groupBy("card_code").agg(
        *(F.sum(name).alias(name) for name in TOTALS),
        F.max_by("recency", F.struct(*purchases.blocks.order)).alias("recency"),
    )
    totals = totals.join(purchases.waived_discounts(), "card_code", "left")
    merged = fill_null_features(profiles.join(totals, "card_code", "full"))
    needs_update = F.col("n_tickets").isNotNull() & F.coalesce(
        F.col("merged_through") < phase.end, F.lit(True)
    )
    updates = rolling_feature_columns(
        {name: F.col(name) for name in (*TOTALS, "recency")}
    ) | {
        "n_replayed": zero_if_null("n_replayed") + F.col("n_tickets"),
        "change_kind": F.when(F.col("initial_cluster").isNull(), "inserted").otherwise(
            "updated"
        ),
        "merged_through": F.lit(phase.end),
    }
    merged = merged.withColumns(
        {
            name: F.when(needs_update, expr).otherwise(F.col(name))
            for name, expr in updates.items()
        }
    )
    return model.assign(merged).select(*profiles.columns)
