"""Distributed aggregation of NumPy arrays computed per Arrow batch."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Collect partial sums directly up to this many elements in total; above it, merge them on the executors first.
MAX_COLLECTED_NUMBERS = 8_000_000
ARRAYS_PER_MERGE = 32


def sum_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    n_partitions: int | None = None,
    merge_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Apply ``kernel`` to each Arrow batch of ``df`` and sum the resulting arrays of the given ``shape``.

    Each task emits one partial sum regardless of its row count, and large results are combined by tree aggregation.
    ``merge_fn`` can be any associative operation whose identity is an array of zeros.
    """

    def merge_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray:
        return reduce(merge_fn, arrays, np.zeros(shape))

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(value.as_buffer()).reshape(shape)
            for batch in batches
            for value in batch["total"]
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "total": [
                    merge_arrays(
                        kernel(batch).reshape(shape) for batch in batches
                    ).tobytes()
                ]
            }
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"total": [merge_arrays(deserialize(batches)).tobytes()]})

    partials = df.mapInArrow(sum_partition, "total binary")
    n_partials = n_partitions or df.rdd.getNumPartitions()
    while n_partials > 1 and n_partials * np.prod(shape) > MAX_COLLECTED_NUMBERS:
        n_partials = -(-n_partials // ARRAYS_PER_MERGE)
        with_partition_id = partials.withColumn("task", F.spark_partition_id())
        partials = with_partition_id.repartitionById(n_partials, "task").mapInArrow(
            merge_partials, "total binary"
        )
    return merge_arrays(deserialize(partials.toArrow().to_batches()))
