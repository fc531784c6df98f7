"""Ingest the till feed, deduplicating tickets and quarantining late or invalid messages.

Arrival order is ``received_at``, then ``message_no``. Lateness is derived from each message's own two timestamps rather
than a watermark, so the result does not depend on batch boundaries. An out-of-order file is ingested like any other.
If it contains the first message of a ticket whose duplicate was already accepted, nothing is retracted: that message
is quarantined as ``overtaken``.
"""

from bisect import bisect_left
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import array_sum, named_struct
from tillwise.functions.parsing import is_missing
from tillwise.schemas import TICKET_FEED_TYPES
from tillwise.session import run_concurrently
from tillwise.settings import DEFAULT_TRIGGER_CONFIG, TriggerConfig
from tillwise.sources.storage import Location
from tillwise.sources.tables import Source
from tillwise.streaming.batches import AppendOnlyTable, StreamFolder, read_stream
from tillwise.streaming.state import MAX_DELAY

__all__ = ["stream_ticket_intake"]

QUARANTINE_REASONS = ("invalid", "late", "overtaken")
TICKET_KEY = ["card_code", "ticket_id", "sold_at"]
TICKET_TYPES = {
    "card_code": "string",
    "ticket_id": "string",
    "sold_at": "timestamp",
    "message_no": "bigint",
    "received_at": "timestamp",
    "channel": "string",
    "n_lines": "int",
    "sales_eur": "double",
    "discount_eur": "double",
}
MIN_TIMESTAMP = -(2**63)


def stream_ticket_intake(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    pacing: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Stream deduplicated tickets from the till feed into ``accepted_tickets``, quarantining late or invalid messages.

    Tables are written to the ``intake`` subfolder. A run with the same output folder resumes from the checkpoint.
    Returns all tickets accepted so far.
    """
    folder = StreamFolder(spark, output_dir, "intake")
    intake = IntakeTables(folder)
    folder.run(read_feed(spark, source, pacing), intake.take, pacing)
    return intake.accepted.read()


def read_feed(spark: SparkSession, source: Source, pacing: TriggerConfig) -> DataFrame:
    """Read the till feed as a stream, trimming card codes and adding a rejection ``reason`` (null if valid)."""
    feed = read_stream(spark, source, "ticket_feed", TICKET_FEED_TYPES, pacing)
    has_lines = F.col("basket").isNotNull() & (F.size("basket") > 0)
    is_invalid = (
        is_missing("card_code")
        | is_missing("ticket_id")
        | F.col("sold_at").isNull()
        | ~has_lines
    )
    is_late = F.unix_micros("received_at") - F.unix_micros("sold_at") > MAX_DELAY
    reason = F.when(is_invalid, "invalid").when(is_late, "late")
    return feed.withColumn("card_code", F.trim("card_code")).withColumn(
        "reason", reason
    )


def build_basket_totals() -> dict[str, Column]:
    """Build columns for a basket's line count, sales, discounts, and discounts before its first paid line.

    Null or negative amounts count as 0.
    """

    def clamp_amount(line: Column, name: str) -> Column:
        return F.greatest(F.lit(0.0), line[name])

    def sum_amounts(name: str) -> Column:
        return array_sum(F.transform("basket", lambda line: clamp_amount(line, name)))

    # Aggregate in reverse and reset the sum at every paid line, leaving only the discounts before the first one.
    gift_discount = F.aggregate(
        F.reverse("basket"),
        F.lit(0.0),
        lambda acc, line: F.when(line["sales_eur"] > 0, 0.0).otherwise(
            acc + clamp_amount(line, "discount_eur")
        ),
    )
    amounts = {name: sum_amounts(name) for name in ("sales_eur", "discount_eur")}
    return {"n_lines": F.size("basket"), **amounts, "gift_discount": gift_discount}


def deduplicate_tickets(messages: DataFrame) -> DataFrame:
    """Return the earliest message for each ticket, with its basket totals."""
    totals = {
        name: total
        for name, total in build_basket_totals().items()
        if name in TICKET_TYPES
    }
    message = named_struct(
        **{name: F.col(name) for name in ("received_at", "message_no", "channel")},
        **totals,
    )
    return (
        messages.groupBy(*TICKET_KEY)
        .agg(F.min(message).alias("first"))
        .select(*TICKET_KEY, "first.*")
    )


def _arrival_order_key() -> Column:
    """Return the sort key that orders messages by arrival."""
    return F.array(F.unix_micros("received_at"), "message_no")


def _find_overtaken_messages(messages: DataFrame, known: DataFrame) -> DataFrame:
    """Return the messages that arrived before the one already accepted for their ticket in ``known``."""
    return (
        messages.join(
            known.select(*TICKET_KEY, _arrival_order_key().alias("known_turn")),
            TICKET_KEY,
        )
        .filter(_arrival_order_key() < F.col("known_turn"))
        .drop("known_turn")
        .withColumn("reason", F.lit("overtaken"))
    )


class IntakeTables:
    """The ``accepted_tickets`` and ``quarantined_messages`` tables of a stream folder."""

    def __init__(self, folder: StreamFolder) -> None:
        self._folder = folder
        self.accepted = AppendOnlyTable(folder, "accepted_tickets", TICKET_TYPES)
        self.quarantined = AppendOnlyTable(
            folder, "quarantined_messages", TICKET_FEED_TYPES | {"reason": "string"}
        )

    def take(self, messages: DataFrame, batch_id: int) -> dict[str, Any]:
        """Route a batch from ``read_feed`` to the two tables, skipping rows already stored, and return its metrics."""
        is_valid = F.col("reason").isNull()
        timestamps = {
            "sale": F.when(is_valid, F.unix_micros("sold_at")),
            "arrival": F.unix_micros("received_at"),
        }
        bound_exprs = (
            F.array(F.min(ts), F.max(ts)).alias(name) for name, ts in timestamps.items()
        )
        arrival_key = F.when(is_valid, _arrival_order_key())
        bounds = messages.agg(
            *bound_exprs,
            F.min(arrival_key).alias("first_turn"),
            F.max(arrival_key).alias("last_turn"),
        ).first()
        known_tickets = self.accepted.batches(
            self._batches_reaching("sale", bounds["sale"][0], batch_id)
        )
        known_rejects = self.quarantined.batches(
            self._batches_reaching("arrival", bounds["arrival"][0], batch_id)
        )
        last_arrival_key = (
            self._folder.report(batch_id - 1)["last_turn"]
            if batch_id
            else [MIN_TIMESTAMP, 0]
        )
        rejects = messages.filter(~is_valid)
        if bounds.first_turn and bounds.first_turn < last_arrival_key:
            rejects = rejects.unionByName(
                _find_overtaken_messages(messages.filter(is_valid), known_tickets)
            )

        accepted_observation = Observation()
        quarantine_observation = Observation()
        tickets = (
            deduplicate_tickets(messages.filter(is_valid))
            .join(known_tickets, TICKET_KEY, "left_anti")
            .observe(accepted_observation, F.count("*").alias("n_accepted"))
        )
        rejects = (
            rejects.dropDuplicates(["message_no"])
            .join(known_rejects, "message_no", "left_anti")
            .observe(
                quarantine_observation,
                *(
                    F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
                    for reason in QUARANTINE_REASONS
                ),
            )
        )
        run_concurrently(
            messages.sparkSession,
            lambda: self.accepted.write(batch_id, tickets),
            lambda: self.quarantined.write(batch_id, rejects),
        )
        latest_timestamps = {
            f"latest_{name}": max(
                ts
                for ts in (self._latest(name, batch_id - 1), bounds[name][1])
                if ts is not None
            )
            for name in timestamps
        }
        return (
            accepted_observation.get
            | quarantine_observation.get
            | latest_timestamps
            | {"last_turn": max(last_arrival_key, bounds.last_turn or last_arrival_key)}
        )

    def _batches_reaching(
        self, timestamp_name: str, earliest: int | None, batch_id: int
    ) -> range:
        """Return the earlier batches that may contain a sale or arrival at or after ``earliest``.

        A duplicate has the same timestamp as its original, so only about the last two days of batches are compared.
        """
        if earliest is None:
            return range(0)
        return range(
            bisect_left(
                range(batch_id),
                earliest,
                key=lambda earlier_id: self._latest(timestamp_name, earlier_id),
            ),
            batch_id,
        )

    def _latest(self, timestamp_name: str, batch_id: int) -> int:
        """Return the latest sale or arrival timestamp up to and including this batch, in microseconds."""
        return (
            self._folder.report(batch_id)[f"latest_{timestamp_name}"]
            if batch_id >= 0
            else MIN_TIMESTAMP
        )
