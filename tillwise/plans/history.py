"""Purchase history jobs: incremental monthly totals, period profiles, retention and early warning signals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import card_sets, signals
from tillwise.operators.features import with_curiosity_score
from tillwise.operators.partitioning import ByCard
from tillwise.operators.rollup import period_features
from tillwise.operators.totals import MONTH_COLUMN, filter_month_range, collect_months
from tillwise.plans.ingest import read_clean_lines
from tillwise.settings import (
    DEFAULT_CALENDAR,
    DEFAULT_SIGNAL_THRESHOLDS,
    DEFAULT_VOCABULARY,
    SignalThresholds,
    RetailerVocabulary,
)
from tillwise.sources.storage import Location, resolve_output_folder
from tillwise.sources.tables import (
    Source,
    get_source_folder,
    has_table,
    read_table,
    staged,
    write_partitions,
    write_table,
)
from tillwise.sources.totals_store import TOTALS_TABLE, TotalsStore

__all__ = [
    "build_monthly_card_totals",
    "period_profiles",
    "look_up_monthly_totals",
    "look_up_deliveries",
    "withdraw_delivery",
    "monthly_card_retention",
    "look_up_retention",
    "early_warning_signals",
]

CARD_SETS_TABLE = "monthly_card_sets"


def build_monthly_card_totals(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Merge ``ticket_lines`` as one delivery into the monthly totals store in the output folder and return all totals.

    Deliveries may arrive out of order and contain lines from any month. The load is incremental and idempotent:
    earlier lines are not reread, and a previously loaded delivery is not counted twice.
    """
    store = TotalsStore(
        spark, resolve_output_folder(spark, output_dir, "monthly-totals")
    )
    store.add(read_table(spark, source, "ticket_lines"), vocabulary)
    return store.read()


def period_profiles(
    spark: SparkSession,
    source: Source,
    first_month: date = DEFAULT_CALENDAR.split_date,
    last_month: date = DEFAULT_CALENDAR.as_of,
    as_of: date = DEFAULT_CALENDAR.as_of,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute the 25 features for a range of whole months from stored monthly totals, matching a rebuild from lines.

    Any date in a month selects that whole month. If the source folder is not a monthly totals store, one is first
    built from its ``ticket_lines``.
    """
    folder = get_source_folder(source)
    if not has_table(spark, folder, TOTALS_TABLE):
        folder = resolve_output_folder(spark, None, "monthly-totals")
        build_monthly_card_totals(spark, source, folder, vocabulary)
    totals_by_card = ByCard.of(TotalsStore(spark, folder).read(first_month, last_month))
    return with_curiosity_score(
        staged(
            totals_by_card.apply(
                lambda totals: period_features(totals, as_of, vocabulary)
            ),
            "profiles",
        )
    )


def look_up_monthly_totals(
    spark: SparkSession,
    source: Source,
    card_code: str | None = None,
    first_month: date = date.min,
    last_month: date = date.max,
) -> DataFrame:
    """Read stored monthly totals filtered by card or month range, avoiding a full scan."""
    return TotalsStore(spark, get_source_folder(source)).read(
        first_month, last_month, card_code and card_code.strip(" ")
    )


def look_up_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """List the deliveries in a monthly totals store, with their delivery numbers, totals and dates."""
    return (
        TotalsStore(spark, get_source_folder(source))
        .deliveries()
        .orderBy("delivery_no")
    )


def withdraw_delivery(
    spark: SparkSession, source: Source, delivery_no: int
) -> DataFrame:
    """Roll back a faulty delivery in a monthly totals store and return the updated delivery list.

    The source lines are not required. The resulting totals match those of a store that never loaded the delivery.
    A corrected delivery can be loaded like any other.
    """
    TotalsStore(spark, get_source_folder(source)).withdraw(delivery_no)
    return look_up_deliveries(spark, source)


def monthly_card_retention(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Store monthly bitmaps of active cards and compute exact retention for each month's active and new cards.

    Writes the bitmaps to ``monthly_card_sets``, partitioned by month, and the card-to-bit mapping to ``card_numbers``.
    """
    folder = resolve_output_folder(spark, output_dir, "retention")
    cards = staged(
        card_sets.active_months(read_clean_lines(spark, source)), "active-months"
    )
    cards = write_table(
        card_sets.numbered(cards, cards.count()), folder, "card_numbers"
    )
    write_partitions(
        card_sets.build_monthly_bitmaps(cards).hint("rebalance", MONTH_COLUMN),
        folder,
        CARD_SETS_TABLE,
        MONTH_COLUMN,
    )
    return look_up_retention(spark, folder)


def look_up_retention(
    spark: SparkSession,
    source: Source,
    first_month: date = date.min,
    last_month: date = date.max,
) -> DataFrame:
    """Compute retention for each pair of months in an inclusive range using only the stored ``monthly_card_sets``."""
    bitmaps = filter_month_range(
        read_table(spark, source, CARD_SETS_TABLE), first_month, last_month
    )
    return card_sets.retention(bitmaps, collect_months(bitmaps))


def early_warning_signals(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    as_of: date = DEFAULT_CALENDAR.second_phase_end,
    limits: SignalThresholds = DEFAULT_SIGNAL_THRESHOLDS,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Detect declining or accelerating activity, first online or full-price purchases, and early second purchases.

    Writes and returns the ``warning_signals`` table: each card's signals that apply on ``as_of``, with a due date for
    follow-up. Reruns overwrite the table, so signals are never duplicated.
    """
    lines = read_clean_lines(spark, source, last_day=as_of)
    tickets = staged(signals.card_tickets(lines, vocabulary), "tickets")
    detected_signals = signals.detect_warning_signals(
        lines, tickets, read_table(spark, source, "card_profiles"), as_of, limits
    )
    return write_table(
        detected_signals,
        resolve_output_folder(spark, output_dir, "warnings"),
        "warning_signals",
    )
