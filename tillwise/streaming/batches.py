"""Exactly-once processing of a file stream into Parquet tables.

Every micro-batch writes its own ``batch_id=<n>`` partition of each table and reads only earlier partitions. A batch that
Spark retries after a failure therefore starts from the same state and overwrites its previous output. The batch report
is written last as a commit marker: readers see only the batches that have one.
"""

from bisect import bisect_left
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillwise.operators.bounded import create_small_dataframe
from tillwise.schemas import to_ddl
from tillwise.settings import TriggerConfig
from tillwise.sources.storage import (
    Location,
    join_path,
    is_file,
    resolve_output_folder,
    read_report,
    write_report,
)
from tillwise.sources.tables import Source, require_table_path, get_table_path

MAX_NAMED_BATCHES = 4096
POLL_INTERVAL_SECONDS = 1


def read_stream(
    spark: SparkSession,
    source: Source,
    name: str,
    column_types: Mapping[str, str],
    pacing: TriggerConfig,
) -> DataFrame:
    """Read table ``name`` as a stream with an explicit schema. Files are processed in modification time order."""
    path = require_table_path(spark, source, name)
    reader = spark.readStream.schema(to_ddl(column_types))
    if pacing.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pacing.max_files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", pacing.max_bytes_per_batch)
    if is_file(spark, path):
        # A file source requires a directory or a glob, so use a glob that matches only this file.
        folder, slash, file_name = path.rpartition("/")
        path = f"{folder}{slash}{{{file_name}}}"
    return reader.parquet(path)


class StreamFolder:
    """A stream's output subfolder, holding its checkpoint, its tables and a report for every completed batch."""

    def __init__(
        self, spark: SparkSession, output_dir: Location | None, name: str
    ) -> None:
        self.spark = spark
        self.path = join_path(resolve_output_folder(spark, output_dir, name), name)

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], dict[str, Any]],
        pacing: TriggerConfig,
        output_mode: str = "append",
        watch: Callable[[StreamingQueryProgress], None] | None = None,
    ) -> None:
        """Pass each micro-batch to ``process_batch`` and write the metrics it returns as the batch report.

        ``watch`` is called with Spark's query progress for each batch, shortly after the batch is committed.
        """

        def process_and_report(batch: DataFrame, batch_id: int) -> None:
            write_report(
                self.spark,
                join_path(self.path, "batch_reports"),
                str(batch_id),
                process_batch(batch, batch_id),
            )

        interval = pacing.interval_seconds
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_and_report)
            .option("checkpointLocation", join_path(self.path, "checkpoint"))
            .trigger(
                **(
                    {"processingTime": f"{interval} seconds"}
                    if interval
                    else {"availableNow": True}
                )
            )
            .start()
        )
        last_notified_batch_id = -1

        def notify_progress() -> None:
            nonlocal last_notified_batch_id
            for progress in query.recentProgress if watch else ():
                # An idle stream also reports progress, using the ID of the batch it is waiting for.
                if (
                    progress.batchId > last_notified_batch_id
                    and "addBatch" in progress.durationMs
                ):
                    watch(progress)
                    last_notified_batch_id = progress.batchId

        try:
            while not query.awaitTermination(POLL_INTERVAL_SECONDS):
                notify_progress()
        finally:
            query.stop()
            notify_progress()

    def report(self, batch_id: int) -> dict[str, Any] | None:
        """Return a batch's metrics, or None if it has not completed."""
        return read_report(
            self.spark, join_path(self.path, "batch_reports"), str(batch_id)
        )

    def n_finished(self) -> int:
        """Count the completed batches. Batch IDs are contiguous from 0, so no directory listing is needed."""
        upper_bound = 1
        while self.report(upper_bound) is not None:
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda batch_id: self.report(batch_id) is None
        )


class AppendOnlyTable:
    """A table to which every batch appends rows."""

    def __init__(
        self, folder: StreamFolder, name: str, column_types: Mapping[str, str]
    ) -> None:
        self._folder = folder
        self._path = get_table_path(folder.path, name)
        self._types = column_types

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's rows to its partition and return them as read back from storage."""
        rows.select(*self._types).write.mode("overwrite").parquet(
            self._partition(batch_id)
        )
        return self.batches(range(batch_id, batch_id + 1)).drop("batch_id")

    def batches(self, batch_ids: range) -> DataFrame:
        """Read a range of consecutive batches, including the ``batch_id`` column.

        Small ranges are read by path to avoid listing the table; larger ones rely on partition pruning.
        """
        spark = self._folder.spark
        schema = to_ddl({**self._types, "batch_id": "bigint"})
        reader = spark.read.schema(schema).option("basePath", self._path)
        if len(batch_ids) > MAX_NAMED_BATCHES:
            return reader.parquet(self._path).filter(
                F.col("batch_id").between(batch_ids[0], batch_ids[-1])
            )
        return (
            reader.parquet(*map(self._partition, batch_ids))
            if batch_ids
            else create_small_dataframe(spark, [], schema)
        )

    def read(self) -> DataFrame:
        """Read the rows of all completed batches."""
        return self.batches(range(self._folder.n_finished())).drop("batch_id")

    def _partition(self, batch_id: int) -> str:
        return join_path(self._path, f"batch_id={batch_id}")


class DoubleBufferedTable:
    """A small table that every batch fully rewrites. Two copies alternate, so the last completed one stays intact."""

    def __init__(
        self, folder: StreamFolder, name: str, column_types: Mapping[str, str]
    ) -> None:
        self._folder = folder
        self._path = join_path(folder.path, name)
        self._types = column_types

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write the table snapshot for a batch."""
        rows.select(*self._types).write.mode("overwrite").parquet(self._copy(batch_id))

    def after(self, batch_id: int) -> DataFrame:
        """Read the snapshot of ``batch_id``, which must be one of the latest two batches. Empty before batch 0."""
        spark = self._folder.spark
        schema = to_ddl(self._types)
        if batch_id < 0:
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(self._copy(batch_id))

    def read(self) -> DataFrame:
        """Read the snapshot of the last completed batch."""
        return self.after(self._folder.n_finished() - 1)

    def _copy(self, batch_id: int) -> str:
        return get_table_path(
            self._path, "odd_batches" if batch_id % 2 else "even_batches"
        )
