"""The card directory: per-card data stored in co-bucketed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.functions.parsing import canonical_code
from tillwise.operators import features
from tillwise.operators.bounded import hint_sort_merge_join
from tillwise.plans.ingest import read_clean_lines
from tillwise.plans.modelling import read_segmented_cards
from tillwise.schemas import MIGRATION
from tillwise.session import run_concurrently
from tillwise.settings import DEFAULT_CALENDAR, SplitCalendar
from tillwise.sources.bucketed import (
    compute_bucket_count,
    read_bucketed,
    write_bucketed,
)
from tillwise.sources.storage import Location, resolve_output_folder
from tillwise.sources.tables import Source, get_source_folder, read_table

__all__ = ["publish_card_directory", "look_up_directory"]

PROFILES, PURCHASES, MOVERS, MOVES = (
    f"directory_{suffix}" for suffix in ("profiles", "purchases", "movers", "moves")
)


def publish_card_directory(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    calendar: SplitCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Publish profiles, purchases and migrations bucketed by card, and return one joined row per profiled card.

    The three tables with one row per card join without a shuffle, here and in downstream jobs. A fourth stores each
    migration bucketed by canonical code, so ``look_up_card_history`` reads only one bucket of the log.
    """
    folder = resolve_output_folder(spark, output_dir, "directory")
    n_buckets = compute_bucket_count(read_table(spark, source, "card_profiles").count())
    migrations = read_table(spark, source, "migration_log").filter(
        F.col("event_type") == MIGRATION
    )
    last_direction = F.max_by("direction", F.struct("event_date", "event_no")).alias(
        "last_direction"
    )
    tables = [
        (read_segmented_cards(spark, source), PROFILES, "card_code"),
        (
            features.rfm(read_clean_lines(spark, source), calendar.as_of),
            PURCHASES,
            "card_code",
        ),
        (
            migrations.groupBy("card_code").agg(
                F.count("*").alias("n_migrations"), last_direction
            ),
            MOVERS,
            "card_code",
        ),
        (
            migrations.withColumn("canonical_code", canonical_code("card_code")),
            MOVES,
            "canonical_code",
        ),
    ]
    run_concurrently(
        spark,
        *(
            partial(write_bucketed, df, folder, name, bucket_key, n_buckets)
            for df, name, bucket_key in tables
        ),
    )
    return look_up_directory(spark, folder)


def look_up_directory(
    spark: SparkSession, source: Source, card_code: str | None = None
) -> DataFrame:
    """Read a published directory: all cards without a shuffle, or one card from a single bucket of each table."""
    profiles, purchases, migration_stats = (
        read_bucketed(spark, get_source_folder(source), name)
        for name in (PROFILES, PURCHASES, MOVERS)
    )
    if card_code is not None:
        profiles = profiles.filter(F.col("card_code") == card_code.strip(" "))
    return (
        profiles.select(
            "card_code", "cluster_id", F.col("monetary").alias("stored_spend")
        )
        .join(hint_sort_merge_join(purchases), "card_code", "left")
        .join(hint_sort_merge_join(migration_stats), "card_code", "left")
        .select(
            "card_code",
            "cluster_id",
            "stored_spend",
            zero_if_null("monetary").alias("spend"),
            zero_if_null("frequency").alias("n_tickets"),
            "recency_days",
            zero_if_null("n_migrations").alias("n_migrations"),
            "last_direction",
        )
    )
