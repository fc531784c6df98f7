"""Reports on the migration log, and the job that turns it into marketing contacts."""

import re
from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import DataError, SettingsError
from tillwise.functions.parsing import canonical_code
from tillwise.operators import follow_ups, migrations
from tillwise.operators.bounded import create_small_dataframe
from tillwise.operators.follow_ups import SegmentSpend
from tillwise.plans.directory import MOVES, PROFILES
from tillwise.plans.ingest import read_raw_lines
from tillwise.plans.modelling import read_segmented_cards
from tillwise.schemas import CONTACT_TYPES
from tillwise.session import run_concurrently
from tillwise.settings import DEFAULT_ECONOMICS, DEFAULT_SCOPES, EconomicAssumptions
from tillwise.sources.bucketed import read_bucketed
from tillwise.sources.models import load_cluster_ids
from tillwise.sources.storage import Location, join_path, resolve_output_folder
from tillwise.sources.tables import (
    Source,
    append_new_rows,
    read_lookup,
    read_table,
    write_table,
)

__all__ = [
    "migration_matrix",
    "migration_rate_by_origin",
    "migration_breakdown",
    "migration_timeline",
    "card_migration_history",
    "migration_action_triggers",
    "crm_event_savings",
    "crm_campaign_returns",
    "top_churn_alerts",
    "top_downgraded_cards",
    "scoped_migration_report",
    "look_up_card_history",
]

REPORT_COLUMNS = "n_events cumulative_events pct_events n_cards rank_no persona_name recoverable saving_30d".split()


def migration_matrix(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Count the logged migrations between each pair of segments.

    Writes and returns ``migration_flows``, whose non-zero rows are the links of a flow diagram, and writes the same
    counts as ``migration_matrix`` for a heat map.
    """
    folder = resolve_output_folder(spark, output_dir, "matrix")
    cluster_ids = load_cluster_ids(spark, source)
    flows_df = write_table(
        migrations.transition_counts(_read_migration_log(spark, source), cluster_ids),
        folder,
        "migration_flows",
    )
    write_table(
        migrations.compute_transition_matrix(flows_df, cluster_ids),
        folder,
        "migration_matrix",
    )
    return flows_df


def migration_rate_by_origin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the number of cards that left each segment as a percentage of its size."""
    return migrations.rate_by_origin(
        _read_migration_log(spark, source), read_segmented_cards(spark, source)
    )


def migration_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the migration log by direction, month, phase and type, and list the ten most frequent flows."""
    return migrations.breakdown(_read_migration_log(spark, source))


def migration_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily and cumulative migration counts per direction, including days with no events."""
    return migrations.timeline(_read_migration_log(spark, source))


def card_migration_history(spark: SparkSession, source: Source) -> DataFrame:
    """Number each card's migrations by date and add its latest direction and the corresponding CRM action."""
    return migrations.card_histories(
        _read_migration_log(spark, source), read_lookup(spark, source, "crm_actions")
    )


def migration_action_triggers(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Queue one marketing contact per migration, with its channel and due date, in the ``contact_outbox`` table.

    The job is idempotent: it appends only events not yet in the outbox, so it can be rerun as the log grows.
    Events are deduplicated by content, so logs with different event numbering can share one outbox.
    """
    rules_df, actions_df = (
        read_lookup(spark, source, name) for name in ("migration_rules", "crm_actions")
    )
    contacts_df = follow_ups.assign_contacts(
        follow_ups.deduplicate_events(_read_migration_log(spark, source)),
        rules_df,
        actions_df,
    )
    outbox_df = contacts_df.select("event_no", "card_code", *CONTACT_TYPES, "event_key")
    folder = resolve_output_folder(spark, output_dir, "contacts")
    return append_new_rows(outbox_df, folder, "contact_outbox", key="event_key").drop(
        "event_key"
    )


def crm_event_savings(
    spark: SparkSession,
    source: Source,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Estimate the 48-hour and 30-day margin savings, cost and ROI of following up each migration."""
    return _compute_event_savings(spark, source, economics).select(
        "event_no",
        "card_code",
        "direction",
        "origin_spend",
        "saving_48h",
        "saving_30d",
        "crm_cost",
        "roi",
    )


def crm_campaign_returns(
    spark: SparkSession,
    source: Source,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Compute the cumulative cost and return of following up every migration, per day and direction."""
    return follow_ups.campaign_returns(
        _read_migration_log(spark, source),
        _compute_event_savings(spark, source, economics),
    )


def top_churn_alerts(
    spark: SparkSession,
    source: Source,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Return the top three segments by recoverable margin at risk from downgrades."""
    spend = SegmentSpend.of(read_segmented_cards(spark, source))
    return follow_ups.churn_alerts(
        _read_migration_log(spark, source),
        spend,
        read_lookup(spark, source, "persona_names"),
        economics,
    )


def top_downgraded_cards(
    spark: SparkSession,
    source: Source,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Return the ten highest-priority downgrades, ranked by the origin segment's mean spend."""
    return follow_ups.costliest_downgrades(
        _compute_event_savings(spark, source, economics)
    )


def scoped_migration_report(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    scopes: Mapping[str, date | str] | None = None,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Write the timeline, matrix, breakdown, churn alerts and top downgrades as of the given dates.

    ``scopes`` maps report names to inclusive end dates. Each report's five sections go to ``migration_report/<name>``,
    so a rerun overwrites only the given scopes. Returns the key metrics of every written row.
    """
    folder = join_path(
        resolve_output_folder(spark, output_dir, "migration-report"), "migration_report"
    )
    spend = SegmentSpend.of(read_segmented_cards(spark, source))
    persona_names_df = read_lookup(spark, source, "persona_names")
    cluster_ids = load_cluster_ids(spark, source)

    def write_section(
        scope: str, section: str, key_cols: list[str], df: DataFrame
    ) -> DataFrame:
        item_col = F.concat_ws("/", *(F.col(name).cast("string") for name in key_cols))
        metric_cols = (
            (F.col(name) if name in df.columns else F.lit(None)).alias(name)
            for name in REPORT_COLUMNS
        )
        written_df = write_table(df, join_path(folder, scope), section)
        return written_df.select(
            F.lit(scope).alias("scope"),
            F.lit(section).alias("section"),
            item_col.alias("item"),
            *metric_cols,
        )

    write_tasks = []
    for scope, last_day in _parse_scope_end_dates(scopes).items():
        log_df = _read_migration_log(spark, source).filter(
            F.col("event_date") <= last_day
        )
        savings_df = follow_ups.event_savings(log_df, spend, economics)
        sections = [
            (
                "migration_timeline",
                ["direction", "event_date"],
                migrations.timeline(log_df),
            ),
            (
                "migration_matrix",
                migrations.MOVE,
                migrations.transition_counts(log_df, cluster_ids),
            ),
            (
                "migration_breakdown",
                ["dimension", "item"],
                migrations.breakdown(log_df),
            ),
            (
                "top_churn_alerts",
                ["from_cluster"],
                follow_ups.churn_alerts(log_df, spend, persona_names_df, economics),
            ),
            (
                "top_downgraded_cards",
                ["event_no"],
                follow_ups.costliest_downgrades(savings_df),
            ),
        ]
        write_tasks += [partial(write_section, scope, *section) for section in sections]
    return reduce(DataFrame.union, run_concurrently(spark, *write_tasks))


def look_up_card_history(
    spark: SparkSession,
    source: Source,
    card_code: str | None = None,
    scopes: Mapping[str, date | str] | None = None,
    directory: Location | None = None,
) -> DataFrame:
    """Return a card's segment, profile metrics and migrations, regardless of how its code is formatted.

    Without ``card_code``, looks up every distinct raw code in ``ticket_lines`` and omits those without a profile;
    an explicit code without a profile raises ``DataError``. ``scopes`` maps reporting periods to inclusive end dates.
    Given the ``directory`` written by ``publish_card_directory``, a single-code lookup reads only that code's buckets.
    """
    if directory is None:
        cards_df = read_segmented_cards(spark, source)
        log_df = _read_migration_log(spark, source).withColumn(
            "canonical_code", canonical_code("card_code")
        )
    else:
        cards_df = read_bucketed(spark, directory, PROFILES)
        log_df = read_bucketed(spark, directory, MOVES)
    if card_code is None:
        codes_df = (
            read_raw_lines(spark, source)
            .filter(F.trim("card_code") != "")
            .select("card_code")
            .distinct()
        )
    else:
        codes_df = create_small_dataframe(spark, [(card_code,)], "card_code string")
        trimmed_code, normalised_code = codes_df.select(
            F.trim("card_code"), canonical_code("card_code")
        ).first()
        cards_df = cards_df.filter(
            F.col("card_code").isin(trimmed_code, normalised_code)
        )
        log_df = log_df.filter(F.col("canonical_code") == normalised_code)
        if cards_df.isEmpty():
            raise DataError(f"card code {card_code!r} matches no profile")
    return migrations.look_up_histories(
        codes_df.toDF("raw_code"), cards_df, log_df, _parse_scope_end_dates(scopes)
    )


def _parse_scope_end_dates(scopes: Mapping[str, date | str] | None) -> dict[str, date]:
    if not all(re.fullmatch(r"[\w-]+", name) for name in scopes or ()):
        raise SettingsError(
            "a scope's name may hold only letters, digits, hyphens and underscores"
        )
    return {
        name: date.fromisoformat(str(last_day))
        for name, last_day in (scopes or DEFAULT_SCOPES).items()
    }


def _read_migration_log(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "migration_log")


def _compute_event_savings(
    spark: SparkSession, source: Source, economics: EconomicAssumptions
) -> DataFrame:
    spend = SegmentSpend.of(read_segmented_cards(spark, source))
    return follow_ups.event_savings(
        _read_migration_log(spark, source), spend, economics
    )
