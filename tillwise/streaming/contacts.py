"""Stream the till feed directly into an outbox of marketing contacts."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import follow_ups
from tillwise.schemas import CONTACT_TYPES, MIGRATION_LOG_TYPES
from tillwise.settings import (
    DEFAULT_CALENDAR,
    DEFAULT_TRIGGER_CONFIG,
    SplitCalendar,
    TriggerConfig,
)
from tillwise.sources.storage import Location
from tillwise.sources.tables import Source, read_lookup
from tillwise.streaming.batches import AppendOnlyTable, StreamFolder
from tillwise.streaming.profiles import LiveSegmentStream

__all__ = ["stream_marketing_contacts"]

SOURCE_EVENT_COLUMNS = (
    "card_code",
    "ticket_id",
    "event_date",
    "from_cluster",
    "to_cluster",
    "direction",
)
OUTBOX_TYPES = {
    "message_no": "bigint",
    **{name: MIGRATION_LOG_TYPES[name] for name in SOURCE_EVENT_COLUMNS},
    **CONTACT_TYPES,
}


def stream_marketing_contacts(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    calendar: SplitCalendar = DEFAULT_CALENDAR,
    pacing: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Append to ``live_contacts/contact_outbox`` in the same batch in which a purchase changes a card's segment.

    Rules and default actions are reloaded for every batch, so marketing can change them while the stream runs. A run
    with the same output folder resumes from the checkpoint. Returns all contacts issued so far.
    """
    folder = StreamFolder(spark, output_dir, "live_contacts")
    segment_stream = LiveSegmentStream(folder, source, calendar)
    outbox = AppendOnlyTable(folder, "contact_outbox", OUTBOX_TYPES)

    def issue_contacts(tickets: DataFrame, batch_id: int) -> dict[str, Any]:
        metrics = segment_stream.apply(tickets, batch_id)
        events = segment_stream.events.batches(
            range(batch_id, batch_id + 1)
        ).withColumnRenamed("event_no", "message_no")
        rules, actions = (
            read_lookup(spark, source, name)
            for name in ("migration_rules", "crm_actions")
        )
        return metrics | {
            "n_contacts": outbox.write(
                batch_id, follow_ups.assign_contacts(events, rules, actions)
            ).count()
        }

    folder.run(segment_stream.new_tickets(pacing), issue_contacts, pacing)
    return outbox.read()
