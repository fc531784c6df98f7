"""Update profiles and segments from the till feed, and emit migrations as they happen.

Spark's state store holds each card's running totals and recent tickets. The stateful operator takes one aggregated row
per message and emits each new ticket with the totals before it. Features and segments are then computed in the JVM,
using the same expressions as the batch replay. A single task sorts a card's messages within a micro-batch, so
``TriggerConfig`` bounds the resources needed for a hot key such as a walk-in card. Scoring its tickets is distributed
across all tasks.

An out-of-order file is applied when it is delivered, since events are never retracted.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tillwise.functions.columns import utc_date
from tillwise.operators import replay
from tillwise.operators.bloom import bloom_might_contain
from tillwise.operators.bounded import cached
from tillwise.operators.purchases import purchases_from_feed
from tillwise.operators.replay import ROLLING_FEATURES
from tillwise.schemas import EVENT_COLUMNS, FEATURES, MIGRATION_LOG_TYPES, to_ddl
from tillwise.session import run_concurrently
from tillwise.settings import (
    DEFAULT_CALENDAR,
    DEFAULT_TRIGGER_CONFIG,
    SplitCalendar,
    TriggerConfig,
)
from tillwise.sources.bucketed import (
    compute_bucket_count,
    read_bucketed,
    write_bucketed,
)
from tillwise.sources.models import load_model
from tillwise.sources.stages import Stage, run_stages, compute_table_fingerprints
from tillwise.sources.storage import Location, join_path, read_report, write_report
from tillwise.sources.tables import Source, read_table, get_table_path
from tillwise.streaming.batches import AppendOnlyTable, StreamFolder
from tillwise.streaming.intake import build_basket_totals, read_feed
from tillwise.streaming.state import (
    GROUP_STATE_TYPES,
    PACKED_TYPES,
    advance_cards,
    pack_message,
    unpack_change,
)

__all__ = ["stream_profile_updates", "stream_migration_events"]

PROFILE_TYPES = {
    "card_code": "string",
    **dict.fromkeys(ROLLING_FEATURES, "double"),
    **dict.fromkeys(("step_no", "ticket_no", "to_cluster"), "bigint"),
}
STEP_TYPES = PROFILE_TYPES | {
    "ticket_id": "string",
    "phase": "string",
    "ticket_date": "date",
    "from_cluster": "bigint",
}
# Up to this many buyers are listed in an IN filter, which enables bucket pruning on the stored profiles.
MAX_NAMED_BUYERS = 1000
# Cards share state store rows: a batch calls Python once for each group with a buyer, and rewrites that group's state.
MIN_CARD_GROUPS, PROFILES_PER_GROUP = 4096, 2000

_STORED_PROFILES = "stored_profiles"
_STATE_LAYOUT = "state_layout"


def stream_profile_updates(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    calendar: SplitCalendar = DEFAULT_CALENDAR,
    pacing: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Apply the till feed to the stored profiles and return the current features and segment of each purchasing card.

    This runs the same stream as ``stream_migration_events``; given the same output folder, they share a checkpoint.
    """
    segment_stream = LiveSegmentStream(
        StreamFolder(spark, output_dir, "live_segments"), source, calendar
    )
    segment_stream.follow_feed(pacing)
    return segment_stream.current_profiles().select(
        "card_code",
        *ROLLING_FEATURES,
        F.col("step_no").alias("n_tickets"),
        F.col("ticket_no").alias("last_message_no"),
        F.col("to_cluster").alias("cluster_id"),
    )


def stream_migration_events(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    calendar: SplitCalendar = DEFAULT_CALENDAR,
    pacing: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Append to ``live_segments/migration_events`` whenever a ticket in the feed moves its card to another segment.

    The table can serve as ``migration_log`` for the other jobs. A run with the same output folder resumes from the
    checkpoint. Returns all events emitted so far, each with the number of the message that caused it.
    """
    segment_stream = LiveSegmentStream(
        StreamFolder(spark, output_dir, "live_segments"), source, calendar
    )
    segment_stream.follow_feed(pacing)
    return segment_stream.events.read().select(
        F.col("event_no").alias("message_no"), *EVENT_COLUMNS
    )


class LiveSegmentStream:
    """The streaming pipeline from the till feed to profiles and migrations.

    Its folder contains ``stored_profiles`` (a bucketed copy), ``profile_steps`` (the state after each ticket),
    ``migration_events``, and ``current_profiles``, to which each batch appends a new version of the cards it changed.
    """

    def __init__(
        self, folder: StreamFolder, source: Source, calendar: SplitCalendar
    ) -> None:
        self._source = source
        self._calendar = calendar
        self._folder = folder
        self._model = load_model(folder.spark, source)
        self._stored = self._bucketed_profiles()
        self.steps = AppendOnlyTable(folder, "profile_steps", STEP_TYPES)
        self.events = AppendOnlyTable(folder, "migration_events", MIGRATION_LOG_TYPES)
        self.profiles = AppendOnlyTable(folder, "current_profiles", PROFILE_TYPES)

    def follow_feed(self, pacing: TriggerConfig) -> None:
        """Run the stream."""
        self._folder.run(self.new_tickets(pacing), self.apply, pacing)

    def new_tickets(self, pacing: TriggerConfig) -> DataFrame:
        """Return a stream of deduplicated tickets, each with its card's prior running totals."""
        valid_messages = read_feed(self._folder.spark, self._source, pacing).where(
            F.col("reason").isNull()
        )
        output_schema = to_ddl(PACKED_TYPES)
        state_schema = to_ddl(GROUP_STATE_TYPES)
        card_group = F.pmod(F.xxhash64("card_code"), F.lit(self._n_card_groups()))
        return (
            purchases_from_feed(
                valid_messages.withColumns(build_basket_totals()), self._calendar
            )
            .withColumns(
                {
                    "sold": F.unix_micros("sold_at"),
                    "received": F.unix_micros("received_at"),
                }
            )
            .select(card_group.alias("card_group"), *pack_message())
            .groupBy("card_group")
            .applyInPandasWithState(
                advance_cards,
                output_schema,
                state_schema,
                "append",
                GroupStateTimeout.NoTimeout,
            )
            .select(*unpack_change())
            .withColumns(
                {
                    "ticket_no": F.col("message_no"),
                    "ticket_date": utc_date(F.timestamp_micros("sold")),
                }
            )
        )

    def apply(self, tickets: DataFrame, batch_id: int) -> dict[str, Any]:
        """Write a batch of ``new_tickets`` to every table, and count those applied and those too old to deduplicate."""
        is_applied = F.col("n_tickets_before").isNotNull()
        with cached(tickets):
            counts = tickets.agg(
                F.count_if(is_applied).alias("n_applied"),
                F.count_if(~is_applied).alias("n_left_out"),
            )
            metrics = counts.first().asDict()
            applied_tickets = tickets.where(is_applied)
            if metrics["n_applied"] <= MAX_NAMED_BUYERS:
                initial_profiles = self.stored_profiles(
                    [
                        row.card_code
                        for row in applied_tickets.select("card_code").collect()
                    ]
                )
            else:
                # The Bloom filter avoids scoring and sorting all profiles every batch. The join drops false positives.
                initial_profiles = self._stored.where(
                    bloom_might_contain(applied_tickets, "card_code")
                )
            steps = self.steps.write(
                batch_id,
                replay.steps_from_totals(
                    applied_tickets, initial_profiles, self._model
                ),
            )
        run_concurrently(
            self._folder.spark,
            lambda: self.events.write(
                batch_id, replay.migration_events(steps, self._calendar)
            ),
            lambda: self.profiles.write(batch_id, _get_latest_profiles(steps)),
        )
        return metrics

    def stored_profiles(self, cards: list[str]) -> DataFrame:
        """Return the initial profiles for a small list of cards."""
        return self._stored.where(F.col("card_code").isin(cards))

    def current_profiles(self) -> DataFrame:
        """Return the latest profile of each card with a purchase in a completed batch."""
        return _get_latest_profiles(self.profiles.read())

    def _n_card_groups(self) -> int:
        """Return the number of state store groups. It is fixed on the first run, as a card must stay in its group."""
        spark = self._folder.spark
        folder = self._folder.path
        if (layout := read_report(spark, folder, _STATE_LAYOUT)) is None:
            layout = {
                "n_card_groups": max(
                    self._stored.count() // PROFILES_PER_GROUP, MIN_CARD_GROUPS
                )
            }
            write_report(spark, folder, _STATE_LAYOUT, layout)
        return layout["n_card_groups"]

    def _bucketed_profiles(self) -> DataFrame:
        """Return the bucketed copy of ``card_profiles``, rebuilding it if the source files have changed."""
        spark = self._folder.spark
        folder = self._folder.path
        profiles = read_table(spark, self._source, "card_profiles").select(
            "card_code", *FEATURES
        )

        def write_bucketed_copy() -> None:
            write_bucketed(
                profiles,
                folder,
                _STORED_PROFILES,
                "card_code",
                compute_bucket_count(profiles.count()),
            )

        stage = Stage(
            _STORED_PROFILES,
            write_bucketed_copy,
            [get_table_path(folder, _STORED_PROFILES)],
        )
        fingerprint = repr(
            compute_table_fingerprints(spark, self._source, "card_profiles")
        )
        run_stages(spark, [stage], join_path(folder, "stages"), fingerprint)
        return read_bucketed(spark, folder, _STORED_PROFILES)


def _get_latest_profiles(steps: DataFrame) -> DataFrame:
    return (
        steps.groupBy("card_code")
        .agg(F.max_by(F.struct(*PROFILE_TYPES), "step_no").alias("last"))
        .select("last.*")
    )
