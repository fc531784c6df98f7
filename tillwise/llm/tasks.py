"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.sources.storage import qualify_path, new_scratch_dir, write_bytes

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application.

    Does nothing if the library was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = qualify_path(spark, f"{new_scratch_dir(spark, package_dir.name)}.zip")
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches. It must yield batches that match ``schema``."""

    def process_partition(batches: Batches) -> Batches:
        yield from transform(batches)
        # Python workers are reused across stages, and Arrow's allocator would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def slice_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches into slices with about ``SLICE_BYTES`` of ``column`` data. A single value is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Rebatch rows so that no group is split across tables. The input must be sorted by the numeric ``keys``."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        last_group_start = np.flatnonzero(
            run_start_mask(*(table[key].to_numpy() for key in keys))
        ).max(initial=0)
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending_batches = table.slice(last_group_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def rows_to_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from tuples whose values follow the field order of ``schema``."""
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return the starts and ends of the sorted, disjoint result."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_span_start], running_max_end[np.roll(is_span_start, -1)]
