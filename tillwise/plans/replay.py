"""Jobs that replay holdout purchases against stored profiles."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import DataError
from tillwise.operators import migrations, replay, seasonality
from tillwise.operators.bounded import hint_sort_merge_join
from tillwise.operators.cleaning import clean_lines, held_back_lines
from tillwise.operators.current_profiles import upsert_phase, build_initial_profiles
from tillwise.operators.follow_ups import SegmentSpend
from tillwise.operators.model import SegmentModel
from tillwise.operators.purchases import (
    Purchases,
    purchases_from_lines,
    replayed_lines,
    ticket_totals,
)
from tillwise.operators.replay import ROLLING_FEATURES
from tillwise.plans.ingest import read_clean_lines
from tillwise.plans.modelling import read_segmented_cards
from tillwise.schemas import EVENT_COLUMNS, FEATURES
from tillwise.session import run_concurrently
from tillwise.settings import DEFAULT_CALENDAR, SplitCalendar, ReplayPhase
from tillwise.sources.models import MODEL_SCHEMAS, load_model
from tillwise.sources.stages import Stage, run_stages, compute_table_fingerprints
from tillwise.sources.storage import (
    Location,
    join_path,
    resolve_output_folder,
    write_report,
)
from tillwise.sources.tables import (
    Source,
    read_table,
    staged,
    get_table_path,
    write_partitions,
    write_table,
)

__all__ = [
    "replay_migrations",
    "replay_profile_states",
    "upsert_replayed_profiles",
    "seasonality_effect_on_migrations",
    "migration_precursor_signals",
    "value_tier_migrations",
    "growing_tenure_migrations",
]

# Columns of the cleaned lines that the replay requires.
REPLAY_INPUT_COLUMNS = (
    "row_no",
    "card_code",
    "ticket_id",
    "transaction_date",
    "channel",
    "sales_eur",
    "discount_eur",
)


class HeldBack(NamedTuple):
    """Holdout lines (from the split date on), their seasonal index, and their raw and seasonally adjusted tickets."""

    lines: DataFrame
    index: dict[int, float]
    as_sold: Purchases
    purchases: Purchases

    @classmethod
    def of(cls, lines: DataFrame, calendar: SplitCalendar) -> "HeldBack":
        """Build the holdout from materialized clean lines. Ticket totals are aggregated once and staged."""
        replayed = replayed_lines(lines, calendar)
        unadjusted, seasonal_index = run_concurrently(
            lines.sparkSession,
            lambda: purchases_from_lines(
                replayed, staged(ticket_totals(replayed, calendar), "tickets")
            ),
            lambda: seasonality.collect_index_by_month(
                seasonality.mean_line_index(lines)
            ),
        )
        return cls(
            lines,
            seasonal_index,
            unadjusted,
            unadjusted.corrected(seasonal_index, calendar.phases[1]),
        )


def read_holdout(
    spark: SparkSession,
    source: Source,
    calendar: SplitCalendar,
    more_columns: Sequence[str] = (),
) -> HeldBack:
    """Read and clean the source's raw lines and return the holdout split."""
    return _stage_holdout(
        read_clean_lines(spark, source, calendar.split_date), calendar, more_columns
    )


def replay_steps(
    spark: SparkSession, source: Source, purchases: Purchases, model: SegmentModel
) -> DataFrame:
    """Apply purchases to the stored profiles and return one row per ticket with the card's segment before and after."""
    return replay.segment_steps(purchases, _read_stored_profiles(spark, source), model)


def publish_events(
    steps: DataFrame, model: SegmentModel, folder: str, calendar: SplitCalendar
) -> DataFrame:
    """Write and return ``migration_events``, partitioned by phase. Write transition counts to ``replay_matrix``."""
    events = replay.migration_events(steps, calendar).select("event_no", *EVENT_COLUMNS)
    events = write_partitions(events, folder, "migration_events", by="phase")
    counts = migrations.transition_counts(events, model.cluster_ids)
    write_table(
        migrations.compute_transition_matrix(counts, model.cluster_ids),
        folder,
        "replay_matrix",
    )
    return events


def replay_migrations(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    calendar: SplitCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Replay holdout purchases and log every segment change, plus every new card in the second phase.

    Writes ``migration_events`` (usable as ``migration_log`` by the other jobs), ``replay_matrix``, and the counts of
    excluded lines in ``replay_report``. Fails if no replayed card has a profile, which means that the two tables format
    the ``card_code`` join key differently.
    """
    folder = resolve_output_folder(spark, output_dir, "replay")
    model = load_model(spark, source)
    holdout, excluded_counts = _read_holdout_with_counts(spark, source, calendar)
    buyers = holdout.as_sold.tickets.select("card_code").distinct()
    matched_profiles = _read_stored_profiles(spark, source).join(
        hint_sort_merge_join(buyers), "card_code", "left_semi"
    )
    has_no_matches, steps = run_concurrently(
        spark,
        matched_profiles.isEmpty,
        lambda: replay_steps(spark, source, holdout.purchases, model),
    )
    if has_no_matches:
        raise DataError(
            "no replayed card has a stored profile; check that both tables spell card codes alike"
        )
    events = publish_events(steps, model, folder, calendar)
    write_report(spark, folder, "replay_report", excluded_counts)
    return events.select(*EVENT_COLUMNS)


def replay_profile_states(
    spark: SparkSession, source: Source, calendar: SplitCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each card's spend, frequency, basket, discount ratio, online share and recency after every ticket."""
    states = replay.profile_states(
        read_holdout(spark, source, calendar).purchases,
        _read_stored_profiles(spark, source),
    )
    return states.select(
        "card_code", "ticket_id", "phase", "ticket_date", "step_no", *ROLLING_FEATURES
    )


def upsert_replayed_profiles(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    calendar: SplitCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Upsert holdout purchases into a table of current profiles and segments, one phase at a time.

    Writes one version under ``current_profiles`` for the stored profiles and one per phase. A restart resumes from the
    last completed version and never applies a ticket twice. Changing the lines or the calendar rebuilds the phase
    versions; changing the profiles or the model rebuilds every version.
    """
    versions_dir = join_path(
        resolve_output_folder(spark, output_dir, "upsert"), "current_profiles"
    )
    model = load_model(spark, source)
    get_holdout = cache(lambda: read_holdout(spark, source, calendar))

    def make_stage(
        name: str, build: Callable[[], DataFrame], fingerprint: str = ""
    ) -> Stage:
        return Stage(
            name,
            lambda: write_table(build(), versions_dir, name),
            [get_table_path(versions_dir, name)],
            fingerprint,
        )

    def apply_phase(previous_version: str, phase: ReplayPhase) -> DataFrame:
        return upsert_phase(
            read_table(spark, versions_dir, previous_version),
            get_holdout().purchases,
            phase,
            model,
        )

    stages = [
        make_stage(
            "stored",
            lambda: build_initial_profiles(_read_stored_profiles(spark, source), model),
        )
    ]
    purchases_fingerprint = repr(
        (compute_table_fingerprints(spark, source, "ticket_lines"), calendar)
    )
    for phase in calendar.phases:
        if (name := f"through_{phase.end}") != stages[-1].name:
            stages.append(
                make_stage(
                    name,
                    partial(apply_phase, stages[-1].name, phase),
                    purchases_fingerprint,
                )
            )
    input_fingerprints = compute_table_fingerprints(
        spark, source, "card_profiles", *MODEL_SCHEMAS
    )
    run_stages(
        spark, stages, join_path(versions_dir, "stages"), repr(input_fingerprints)
    )
    return read_table(spark, versions_dir, stages[-1].name).drop("merged_through")


def seasonality_effect_on_migrations(
    spark: SparkSession, source: Source, calendar: SplitCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count migrations per phase without seasonal adjustment and with each of the two seasonal indices."""
    holdout, monthly_total_index = run_concurrently(
        spark,
        lambda: read_holdout(spark, source, calendar),
        lambda: seasonality.collect_index_by_month(
            seasonality.monthly_total_index(read_clean_lines(spark, source))
        ),
    )
    seasonal_indices = {
        "mean_line": holdout.index,
        "monthly_total": monthly_total_index,
    }
    profiles = _read_stored_profiles(spark, source)
    model = load_model(spark, source)
    return replay.compare_corrections(
        holdout.as_sold, profiles, model, seasonal_indices, calendar
    )


def migration_precursor_signals(
    spark: SparkSession, source: Source, calendar: SplitCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Rank the product families, brands and markets bought in the holdout period by cards with a replay event."""
    holdout = read_holdout(
        spark, source, calendar, more_columns=("axe", "brand", "market")
    )
    steps = replay_steps(spark, source, holdout.purchases, load_model(spark, source))
    migrated_cards = staged(
        replay.migration_events(steps, calendar).select("card_code").distinct(),
        "movers",
    )
    item_counts = migrations.count_migrated_card_purchases(
        migrated_cards, holdout.lines
    )
    return migrations.precursor_signals(staged(item_counts, "movers-purchases"))


def value_tier_migrations(
    spark: SparkSession,
    source: Source,
    calendar: SplitCalendar = DEFAULT_CALENDAR,
    tier_tolerance: float = 0.15,
) -> DataFrame:
    """Replay migrations, counting frequency per ticket and deriving direction from segment spend tiers.

    ``replay_migrations`` increments frequency per line, which biases cards with large baskets upwards, and treats a
    lower cluster id as better. Here a migration between segments with similar spend is ``lateral``.
    """
    model = load_model(spark, source)
    tiers = SegmentSpend.of(read_segmented_cards(spark, source)).tiers(
        model, tier_tolerance
    )
    steps = replay_steps(
        spark,
        source,
        read_holdout(spark, source, calendar).purchases.counted_per_ticket(),
        model,
    )
    return replay.migration_events(steps, calendar, tiers).select(*EVENT_COLUMNS)


def growing_tenure_migrations(
    spark: SparkSession,
    source: Source,
    calendar: SplitCalendar = DEFAULT_CALENDAR,
    stored_on: date = date(2024, 9, 30),
) -> DataFrame:
    """Replay migrations, updating tenure with every ticket, and add the current tenure to each event.

    ``replay_migrations`` keeps the stored tenure fixed, so a new card never looks like a loyal one however long it
    stays active. ``stored_on`` is the reference date for recency in the stored profiles.
    """
    purchases = read_holdout(spark, source, calendar).purchases
    profiles = _read_stored_profiles(spark, source)
    steps = replay.steps_with_tenure(
        purchases, profiles, load_model(spark, source), stored_on
    )
    return replay.migration_events(steps, calendar).select(
        *EVENT_COLUMNS, "tenure_days"
    )


def _stage_holdout(
    lines: DataFrame, calendar: SplitCalendar, more_columns: Sequence[str] = ()
) -> HeldBack:
    holdout = held_back_lines(lines, calendar.split_date).select(
        *REPLAY_INPUT_COLUMNS, *more_columns
    )
    return HeldBack.of(staged(holdout, "held-back-lines"), calendar)


def _read_holdout_with_counts(
    spark: SparkSession, source: Source, calendar: SplitCalendar
) -> tuple[HeldBack, dict[str, int]]:
    """Like ``read_holdout``, but also count undated lines and lines after the last phase in the same scan."""
    raw_metrics = Observation()
    clean_metrics = Observation()
    n_lines = F.count("*").alias("n_lines")
    n_too_late = F.count_if(
        F.col("transaction_date") > calendar.second_phase_end
    ).alias("n_too_late")
    lines = clean_lines(
        read_table(spark, source, "ticket_lines").observe(raw_metrics, n_lines)
    )
    holdout = _stage_holdout(
        lines.observe(clean_metrics, n_lines, n_too_late), calendar
    )
    n_undated = raw_metrics.get["n_lines"] - clean_metrics.get["n_lines"]
    return holdout, {
        "n_undated": n_undated,
        "n_after_last_phase": clean_metrics.get["n_too_late"],
    }


def _read_stored_profiles(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "card_profiles").select("card_code", *FEATURES)
