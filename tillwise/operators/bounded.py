"""Size-checked helpers for collecting data to the driver and broadcasting it to the executors."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.errors import DataError

MAX_BROADCAST_ROWS = 10_000


def collect_at_most(frame: DataFrame, max_rows: int) -> list[Row]:
    """Collect a small DataFrame, raising ``DataError`` instead of truncating if it exceeds ``max_rows``."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise DataError(
            f"expected at most {max_rows} rows of ({', '.join(frame.columns)})"
        )
    return rows


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether ``df`` is small enough to broadcast, scanning only as many rows as needed."""
    return df.select().offset(max_rows).isEmpty()


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a small lookup table; return a larger one unchanged for a shuffle join."""
    return F.broadcast(lookup_df) if is_small(lookup_df, max_rows) else lookup_df


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a join side that grows with the data.

    The planner estimates table size from compressed files, so it would otherwise broadcast millions of narrow rows.
    """
    return df.hint("merge")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Passing them as Arrow embeds them in the plan as a local relation."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
