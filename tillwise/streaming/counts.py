"""Live daily counts of the migration log."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.schemas import MIGRATION_LOG_TYPES
from tillwise.settings import DEFAULT_TRIGGER_CONFIG, TriggerConfig
from tillwise.sources.storage import Location
from tillwise.sources.tables import Source
from tillwise.streaming.batches import DoubleBufferedTable, StreamFolder, read_stream

__all__ = ["stream_daily_migration_counts"]

COUNT_KEYS = ("event_date", "direction")
COUNT_TYPES = {"event_date": "date", "direction": "string", "n_events": "bigint"}


def stream_daily_migration_counts(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    pacing: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Stream the migration log into ``live_counts/daily_migration_counts``, one row per day and direction.

    There is no watermark, because an event must update its day's count however late it is logged. The state is one
    counter per day and direction, so it stays small. A run with the same output folder resumes from the checkpoint.
    """
    folder = StreamFolder(spark, output_dir, "live_counts")
    table = DoubleBufferedTable(folder, "daily_migration_counts", COUNT_TYPES)

    def write_counts(counts: DataFrame, batch_id: int) -> dict[str, Any]:
        table.write(batch_id, counts)
        return {}

    log = read_stream(spark, source, "migration_log", MIGRATION_LOG_TYPES, pacing)
    folder.run(
        log.groupBy(*COUNT_KEYS).agg(F.count("*").alias("n_events")),
        write_counts,
        pacing,
        "complete",
    )
    return table.read()
