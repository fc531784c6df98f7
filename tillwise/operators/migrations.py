"""Summaries of migration events, whether they come from a replay, a stream or a stored log.

Logs are not deduplicated: every row is counted.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    evaluate_once,
    lookup,
    zero_if_null,
    percent,
    named_struct,
    sum_where,
)
from tillwise.functions.parsing import canonical_code
from tillwise.operators.bloom import bloom_might_contain
from tillwise.operators.bounded import (
    broadcast_if_small,
    hint_sort_merge_join,
    create_small_dataframe,
)
from tillwise.operators.cleaning import filter_lines_with_card
from tillwise.operators.ranking import aggregate_over_report, with_global_rank, top_n
from tillwise.operators.skew import Blocks
from tillwise.schemas import DOWNGRADE, LATERAL, MIGRATION, UPGRADE

MOVE = ["from_cluster", "to_cluster"]
N_TOP_FLOWS = 10
N_TOP_BRANDS = 15
# The features shown alongside a card's history.
DETAILS = (
    "discount_ratio",
    "pct_estore",
    "is_omnichannel",
    "tenure_days",
    "icb_score",
    "unique_brands",
    "unique_axes",
)


def transition_counts(events: DataFrame, cluster_ids: Sequence[int]) -> DataFrame:
    """Count events for every ordered pair of clusters, including zero counts. Unknown clusters are ignored."""
    is_known = F.col("from_cluster").isin(list(cluster_ids)) & F.col("to_cluster").isin(
        list(cluster_ids)
    )
    counts = events.filter(is_known).groupBy(*MOVE).agg(F.count("*").alias("n_events"))
    pairs = create_small_dataframe(
        events.sparkSession,
        product(cluster_ids, repeat=2),
        "from_cluster bigint, to_cluster bigint",
    )
    return pairs.join(counts, MOVE, "left").fillna(0)


def compute_transition_matrix(
    counts: DataFrame, cluster_ids: Sequence[int]
) -> DataFrame:
    """Pivot ``transition_counts`` to one row per origin and one ``to_<id>`` column per destination."""
    columns = (
        sum_where(F.col("to_cluster") == target, "n_events").alias(f"to_{target}")
        for target in cluster_ids
    )
    return counts.groupBy("from_cluster").agg(*columns)


def rate_by_origin(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each segment's size in ``cards`` and the number and percentage of distinct cards that migrated out."""
    sizes = cards.groupBy("cluster_id").agg(F.count("*").alias("n_cards"))
    migrated_counts = events.groupBy(F.col("from_cluster").alias("cluster_id")).agg(
        F.count_distinct("card_code").alias("n_migrated")
    )
    return (
        sizes.join(migrated_counts, "cluster_id", "left")
        .fillna(0)
        .select(
            "cluster_id",
            "n_cards",
            percent("n_cards", aggregate_over_report(F.sum("n_cards"))).alias(
                "pct_cards"
            ),
            "n_migrated",
            percent("n_migrated", "n_cards").alias("migration_pct"),
        )
    )


def breakdown(events: DataFrame) -> DataFrame:
    """Return event count, card count and date range overall and by direction, month, phase and type, and top flows."""
    dimensions = {
        "total": F.lit("all"),
        "direction": F.col("direction"),
        "month": F.date_format("event_date", "yyyy-MM"),
        "phase_type": F.concat_ws("/", "phase", "event_type"),
        "flow": F.concat(
            F.col("from_cluster").cast("string"),
            F.lit(">"),
            F.col("to_cluster").cast("string"),
        ),
    }
    is_flow = F.col("dimension") == "flow"
    groups = (
        events.select(
            "*",
            F.inline(
                F.array(
                    *(
                        named_struct(dimension=name, item=item)
                        for name, item in dimensions.items()
                    )
                )
            ),
        )
        .filter(F.col("item").isNotNull())
        .groupBy(
            "dimension",
            "item",
            *(F.when(is_flow, F.col(column)).alias(column) for column in MOVE),
        )
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("card_code").alias("n_cards"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("dimension").orderBy(F.desc("n_events"), *MOVE)
    )
    pct_events = percent("n_events", events.agg(F.count("*")).scalar()).alias(
        "pct_events"
    )
    return (
        groups.withColumn("rank_no", rank)
        .filter(~is_flow | (F.col("rank_no") <= N_TOP_FLOWS))
        .select(
            "dimension",
            "item",
            "n_events",
            pct_events,
            "n_cards",
            "first_date",
            "last_date",
        )
    )


def timeline(events: DataFrame) -> DataFrame:
    """Return daily and cumulative event counts per direction, filling date gaps between its first and last event."""
    daily_counts = (
        events.filter(F.col("direction").isin(UPGRADE, DOWNGRADE, LATERAL))
        .groupBy("direction", F.col("event_date").alias("busy_day"))
        .count()
    )
    date_window = Window.partitionBy("direction").orderBy("busy_day")
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("busy_day").over(date_window), 1), "busy_day"
    )
    return (
        daily_counts.withColumns(
            {
                "cumulative_events": F.sum("count").over(date_window),
                "last_quiet_day": gap_end_date,
            }
        )
        .withColumn("event_date", F.explode(F.sequence("busy_day", "last_quiet_day")))
        .withColumn(
            "n_events",
            F.when(F.col("event_date") == F.col("busy_day"), F.col("count")).otherwise(
                0
            ),
        )
        .select("direction", "event_date", "n_events", "cumulative_events")
    )


def card_histories(log: DataFrame, actions: DataFrame) -> DataFrame:
    """Return every migration with its per-card step number, the card's latest direction and the matching alert action."""
    migrations = log.filter(F.col("event_type") == MIGRATION)
    order_cols = ("event_date", "event_no")
    alerts = actions.filter(F.col("direction").isin(UPGRADE, DOWNGRADE)).select(
        F.col("direction").alias("last_direction"),
        F.col("action_text").alias("alert_action"),
    )
    card_stats = (
        migrations.groupBy("card_code")
        .agg(
            F.count("*").alias("n_migrations"),
            F.max_by("direction", F.struct(*order_cols)).alias("last_direction"),
        )
        .join(broadcast_if_small(alerts), "last_direction", "left")
    )
    blocks = Blocks.measure(migrations, "card_code", *order_cols)
    return blocks.with_preceding(
        migrations.withColumn("n_steps", F.lit(1)), ["n_steps"], tables=[card_stats]
    ).select(
        "event_no",
        "card_code",
        (F.col("n_steps_before") + 1).alias("step_no"),
        "event_date",
        *MOVE,
        "direction",
        "phase",
        "n_migrations",
        "last_direction",
        "alert_action",
    )


def count_migrated_card_purchases(
    migrated_cards: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count lines per product family, brand and market for ``migrated_cards``, a stored table of distinct card codes.

    A Bloom filter drops nearly all other cards' lines during the scan. The rest are pre-aggregated by card and product
    dimensions before the exact join, so a hot card contributes one row per combination. The join is an inner join
    because Catalyst would push a semi-join below that aggregation.
    """
    dimensions = ["axe", "brand", "market"]
    return (
        filter_lines_with_card(lines)
        .filter(bloom_might_contain(migrated_cards, "card_code"))
        .groupBy("card_code", *dimensions)
        .count()
        .join(hint_sort_merge_join(migrated_cards), "card_code")
        .unpivot(["count"], dimensions, "dimension", "item")
        .filter(F.col("item").isNotNull())
        .groupBy("dimension", "item")
        .agg(F.sum("count").alias("n_lines"))
    )


def precursor_signals(item_counts: DataFrame) -> DataFrame:
    """Add ranks and shares to ``count_migrated_card_purchases``, keeping all families and markets and the top brands."""
    order_cols = (F.desc("n_lines"), "item")
    brands, axes, markets = (
        item_counts.filter(F.col("dimension") == name)
        for name in ("brand", "axe", "market")
    )
    ranked = (
        top_n(brands, N_TOP_BRANDS, *order_cols)
        .union(with_global_rank(axes, *order_cols))
        .union(with_global_rank(markets, *order_cols))
    )
    totals = item_counts.groupBy("dimension").agg(F.sum("n_lines").alias("all_lines"))
    return ranked.join(F.broadcast(totals), "dimension").select(
        "dimension",
        "item",
        "rank_no",
        "n_lines",
        percent("n_lines", "all_lines").alias("pct_lines"),
    )


def look_up_histories(
    codes: DataFrame, cards: DataFrame, log: DataFrame, scopes: Mapping[str, date]
) -> DataFrame:
    """Return the card details and numbered migrations for each scope and each ``raw_code`` found in ``cards``.

    A code is matched on its trimmed value, falling back to its canonical form. Migrations are joined on the canonical
    form, up to and including the scope's end date. A card with no migrations gets one row with ``step_no`` 0.
    """
    details = hint_sort_merge_join(
        cards.select(
            "card_code", F.struct("card_code", "cluster_id", *DETAILS).alias("card")
        )
    )
    requested_cards = (
        codes.withColumns(
            {
                "trimmed": F.trim("raw_code"),
                "code": evaluate_once(canonical_code("raw_code")),
            }
        )
        .join(details.toDF("trimmed", "as_spelt"), "trimmed", "left")
        .join(details.toDF("code", "as_canonical"), "code", "left")
        .select(
            "code", "raw_code", F.coalesce("as_spelt", "as_canonical").alias("card")
        )
        .dropna(subset="card")
        .withColumn("scope", F.explode(F.lit(list(scopes))))
    )
    order_cols = ("event_date", "event_no")
    event_cols = (*MOVE, "direction", "phase")
    migrations = (
        log.filter(F.col("event_type") == MIGRATION)
        .select(
            evaluate_once(canonical_code("card_code")).alias("code"),
            *order_cols,
            *event_cols,
        )
        .dropna(subset="code")
        .withColumn("n_steps", F.lit(1))
    )
    in_scope = F.col("event_date") <= lookup(scopes, "scope")
    card_stats = (
        migrations.withColumn("scope", F.explode(F.lit(list(scopes))))
        .filter(in_scope)
        .groupBy("code", "scope")
        .agg(
            F.max_by("direction", F.struct(*order_cols)).alias("last_direction"),
            F.count("*").alias("n_moves"),
        )
    )
    requested_cards = requested_cards.join(
        hint_sort_merge_join(card_stats), ["code", "scope"], "left"
    )

    # Each scope is a prefix of the log, so a migration has the same step number in every scope that contains it.
    blocks = Blocks.measure(migrations, "code", *order_cols)
    histories = blocks.look_up(
        blocks.with_preceding(migrations, ["n_steps"]), requested_cards
    ).filter(in_scope)
    step_no = zero_if_null(F.col("n_steps_before") + 1).alias("step_no")
    return histories.unionByName(
        requested_cards.filter("n_moves IS NULL"), allowMissingColumns=True
    ).select(
        "scope",
        "raw_code",
        step_no,
        "card.*",
        "event_no",
        "event_date",
        *event_cols,
        "last_direction",
    )
