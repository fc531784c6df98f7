"""Streaming hourly health metrics for the till feed, with state bounded by a watermark.

Files may arrive in any order. A message is dropped as out of order only if it is delivered after one received over 48
hours later. Spark's state store deduplicates messages. Each ticket's earliest message is found by aggregating the
micro-batch with the tickets that can still be resent, so no rows are processed in Python.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillwise.functions.columns import zero_if_null, named_struct, sum_where
from tillwise.operators.bounded import cached
from tillwise.settings import DEFAULT_TRIGGER_CONFIG, TriggerConfig
from tillwise.sources.storage import Location, read_report, write_report
from tillwise.sources.tables import Source
from tillwise.streaming.batches import DoubleBufferedTable, StreamFolder
from tillwise.streaming.intake import (
    TICKET_KEY,
    TICKET_TYPES,
    build_basket_totals,
    read_feed,
)
from tillwise.streaming.state import MICROS_PER_HOUR, MAX_DELAY, MAX_DISORDER

__all__ = ["stream_feed_health"]

KINDS = ("accepted", "resent", "late", "invalid")
PRICED_KINDS = ("accepted", "late")
HOURLY_TYPES = {
    "hour_start": "timestamp",
    **dict.fromkeys(("n_messages", *(f"n_{kind}" for kind in KINDS)), "bigint"),
    **dict.fromkeys((f"{kind}_sales" for kind in PRICED_KINDS), "double"),
}
FIRST_MESSAGE_TYPES = {"received": "bigint", "message_no": "bigint", "sales": "double"}
DEDUP_STATE_TYPES = {
    name: TICKET_TYPES[name] for name in TICKET_KEY
} | FIRST_MESSAGE_TYPES
MESSAGE_TYPES = DEDUP_STATE_TYPES | {"reason": "string", "clock": "timestamp"}
STATE_REPORT = "state_report"
# Spark's watermark starts at the Unix epoch, has millisecond precision and drops rows exactly on the boundary.
WATERMARK_LAG_MS = MAX_DISORDER // 1000 + 1


def stream_feed_health(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    pacing: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Maintain ``feed_health/hourly_figures``: counts of accepted, resent, late and invalid messages per UTC hour.

    ``state_report``, in the same folder, records how many rows the watermark dropped, how many messages and tickets
    remain in state, and how many were evicted. Rerunning with the same output folder resumes where the previous run
    stopped. Returns the metrics for all hours processed so far.
    """
    folder = StreamFolder(spark, output_dir, "feed_health")
    hourly_table = DoubleBufferedTable(folder, "hourly_figures", HOURLY_TYPES)
    state_table = DoubleBufferedTable(folder, "held_tickets", DEDUP_STATE_TYPES)
    staging_table = DoubleBufferedTable(folder, "new_messages", MESSAGE_TYPES)

    def process_batch(batch: DataFrame, batch_id: int) -> dict[str, Any]:
        # Materialize the batch: each re-evaluation would rerun the stateful operator and inflate its metrics.
        staging_table.write(batch_id, batch)
        messages = staging_table.after(batch_id)
        latest_ms = folder.report(batch_id - 1)["latest_ms"] if batch_id else 0
        is_open = _can_be_resent(max(latest_ms - WATERMARK_LAG_MS, 0))
        with cached(
            _get_first_messages(messages, state_table.after(batch_id - 1))
        ) as tickets:
            latest_ms = max(
                latest_ms, messages.agg(F.max(F.unix_millis("clock"))).first()[0] or 0
            )
            observation = Observation()
            counts = F.count_if(is_open).alias("n_tickets_held"), F.count_if(
                ~is_open
            ).alias("n_tickets_forgotten")
            state_table.write(
                batch_id,
                tickets.observe(observation, *counts)
                .filter(is_open)
                .select(*TICKET_KEY, "first.*"),
            )
            hourly_deltas = _aggregate_by_hour(_compute_deltas(messages, tickets))
            hourly_table.write(
                batch_id,
                _merge_hourly_totals(
                    hourly_deltas.unionByName(hourly_table.after(batch_id - 1))
                ),
            )
        return observation.get | {"latest_ms": latest_ms}

    folder.run(
        _deduplicate_messages(read_feed(spark, source, pacing)),
        process_batch,
        pacing,
        watch=lambda progress: _update_state_report(folder, progress),
    )
    return hourly_table.read()


def _deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Compute each message's basket total and deduplicate the stream on ``message_no`` within the watermark."""
    return (
        feed.select(
            *TICKET_KEY,
            "message_no",
            "reason",
            F.unix_micros("received_at").alias("received"),
            zero_if_null(build_basket_totals()["sales_eur"]).alias("sales"),
            F.greatest("received_at", F.timestamp_seconds(F.lit(1))).alias("clock"),
        )
        .withWatermark("clock", f"{WATERMARK_LAG_MS} milliseconds")
        .dropDuplicatesWithinWatermark(["message_no"])
    )


def _can_be_resent(watermark_ms: int) -> Column:
    """Return whether a message for the row's ticket could still pass the watermark without being late."""
    return (
        F.greatest(F.unix_micros("sold_at") + MAX_DELAY, F.lit(1_000_000))
        >= watermark_ms * 1000
    )


def _get_first_messages(messages: DataFrame, ticket_state: DataFrame) -> DataFrame:
    """Return each new or stored ticket's earliest message (``first``) and previous earliest (``former``), if any."""
    valid_messages = messages.filter(F.col("reason").isNull()).select(
        *DEDUP_STATE_TYPES, F.lit(False).alias("is_held")
    )
    message = F.struct(*FIRST_MESSAGE_TYPES)
    return (
        valid_messages.unionByName(ticket_state.withColumn("is_held", F.lit(True)))
        .groupBy(*TICKET_KEY)
        .agg(
            F.min(message).alias("first"),
            F.min(F.when(F.col("is_held"), message)).alias("former"),
        )
    )


def _compute_deltas(messages: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return delta rows that each adjust the message count of a ``kind`` by ``n`` (1 or -1) at time ``received``.

    Every valid message is initially counted as resent, then each ticket's earliest is reclassified as accepted. If an
    earlier message is delivered out of order, the previously accepted one reverts to resent.
    """
    adjustment_structs = (
        named_struct(
            received=F.col(f"{message_col}.received"),
            sales=F.col(f"{message_col}.sales"),
            kind=kind,
            n=sign * n,
        )
        for message_col, sign in (("first", 1), ("former", -1))
        for kind, n in (("accepted", 1), ("resent", -1))
    )
    adjustments = tickets.filter(~F.col("first").eqNullSafe(F.col("former"))).select(
        F.inline(F.array(*adjustment_structs))
    )
    initial_deltas = messages.withColumns(
        {"kind": F.coalesce("reason", F.lit("resent")), "n": F.lit(1)}
    )
    return initial_deltas.select(*adjustments.columns).unionByName(
        adjustments.dropna(subset="received")
    )


def _aggregate_by_hour(deltas: DataFrame) -> DataFrame:
    hour_start = F.timestamp_micros(
        F.col("received") - F.pmod("received", F.lit(MICROS_PER_HOUR))
    )
    kind = F.col("kind")
    return deltas.groupBy(hour_start.alias("hour_start")).agg(
        F.sum("n").alias("n_messages"),
        *(sum_where(kind == name, "n").alias(f"n_{name}") for name in KINDS),
        *(
            sum_where(kind == name, F.col("n") * F.col("sales")).alias(f"{name}_sales")
            for name in PRICED_KINDS
        ),
    )


def _merge_hourly_totals(hours: DataFrame) -> DataFrame:
    """Sum the metrics per hour. Fully retracted accepted sales are set to exactly 0 to remove floating-point error."""
    totals = hours.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in HOURLY_TYPES if name != "hour_start")
    )
    return totals.withColumn(
        "accepted_sales",
        F.when(F.col("n_accepted") > 0, F.col("accepted_sales")).otherwise(0.0),
    )


def _update_state_report(
    folder: StreamFolder, progress: StreamingQueryProgress
) -> None:
    """Update ``state_report`` with Spark's state operator metrics for a committed batch."""
    previous_report = read_report(folder.spark, folder.path, STATE_REPORT) or {
        "batch_id": -1,
        "n_left_out": 0,
        "n_forgotten": 0,
    }
    if progress.batchId > previous_report["batch_id"]:
        (dedup_metrics,), ticket_metrics = progress.stateOperators, folder.report(
            progress.batchId
        )
        report = {
            "batch_id": progress.batchId,
            "n_left_out": previous_report["n_left_out"]
            + dedup_metrics.numRowsDroppedByWatermark,
            "n_forgotten": previous_report["n_forgotten"]
            + dedup_metrics.numRowsRemoved
            + ticket_metrics["n_tickets_forgotten"],
            "n_messages_held": dedup_metrics.numRowsTotal,
            "n_tickets_held": ticket_metrics["n_tickets_held"],
        }
        write_report(folder.spark, folder.path, STATE_REPORT, report)
