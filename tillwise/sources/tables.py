"""Read and write Parquet tables stored at ``<folder>/<name>.parquet``, as a single file or a directory.

Inputs and outputs follow the same convention, so one job's output folder can be the next job's input folder.
"""

import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import DataError
from tillwise.operators.bounded import hint_sort_merge_join, create_small_dataframe
from tillwise.schemas import OPTIONAL_COLUMNS, TABLE_TYPES, to_ddl, require_columns
from tillwise.sources.storage import (
    Location,
    join_path,
    exists,
    is_file,
    qualify_path,
    new_staging_dir,
)

logger = logging.getLogger(__name__)

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Inputs:
    """An input folder with optional per-table path overrides."""

    folder: Location
    paths: Mapping[str, Location] = field(default_factory=dict)


Source = Location | Inputs


def get_source_folder(source: Source) -> Location:
    """Return the base folder of a source."""
    return source.folder if isinstance(source, Inputs) else source


def get_table_path(source: Source, name: str, storage_format: str = "parquet") -> str:
    """Return the path of table ``name``."""
    inputs = source if isinstance(source, Inputs) else Inputs(source)
    return os.fspath(
        inputs.paths.get(name) or join_path(inputs.folder, f"{name}.{storage_format}")
    )


def has_table(spark: SparkSession, source: Source, name: str) -> bool:
    """Return whether table ``name`` exists."""
    return exists(spark, get_table_path(source, name))


def require_table_path(spark: SparkSession, source: Source, name: str) -> str:
    """Return the path of table ``name``. Raise ``DataError`` if it does not exist."""
    path = get_table_path(source, name)
    if not exists(spark, path):
        raise DataError(f"table {name} not found at {path}")
    return path


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read table ``name`` and cast columns to their declared types. Missing optional columns are added as null.

    A path that ends in ``.csv`` is read as CSV with a header.
    """
    path = require_table_path(spark, source, name)
    expected_types = TABLE_TYPES.get(name, {})
    table = (
        spark.read.csv(path, **CSV_DIALECT)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    require_columns(
        table,
        (
            column
            for column in expected_types
            if column not in OPTIONAL_COLUMNS.get(name, ())
        ),
        name,
    )
    actual_types = dict(table.dtypes)
    casts = {
        column: (F.col(column) if column in actual_types else F.lit(None)).cast(dtype)
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    }
    return table.withColumns(casts) if casts else table


def read_lookup(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an optional marketing lookup table. Return an empty DataFrame if it is missing and has no path override."""
    if has_table(spark, source, name) or (
        isinstance(source, Inputs) and name in source.paths
    ):
        return read_table(spark, source, name)
    logger.info("no %s at %s; going on without", name, get_table_path(source, name))
    return create_small_dataframe(spark, [], to_ddl(TABLE_TYPES[name]))


def write_table(frame: DataFrame, folder: Location, name: str) -> DataFrame:
    """Write ``frame`` as table ``name`` in ``folder``, overwriting any existing version, and read it back."""
    path = get_table_path(folder, name)
    create_overwrite_writer(frame, path).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_partitions(
    frame: DataFrame, folder: Location, name: str, by: str, keep_others: bool = False
) -> DataFrame:
    """Write a table like ``write_table``, partitioned by column ``by`` to enable partition pruning.

    With ``keep_others``, only the partitions present in ``frame`` are replaced (dynamic partition overwrite).
    """
    path = get_table_path(folder, name)
    mode = "dynamic" if keep_others else "static"
    create_overwrite_writer(frame, path).option(
        "partitionOverwriteMode", mode
    ).partitionBy(by).parquet(path)
    stored = (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )
    # An empty partitioned write creates no data files, so write it unpartitioned to preserve the schema for readers.
    return (
        stored
        if keep_others or not stored.isEmpty()
        else write_table(frame.limit(0), folder, name)
    )


def export_csv(frame: DataFrame, folder: Location, name: str) -> None:
    """Write ``frame`` to ``<folder>/<name>.csv`` as CSV files with a header, serializing nested columns as JSON."""
    json_columns = {
        column: F.to_json(column)
        for column, dtype in frame.dtypes
        if dtype.startswith(("array", "struct"))
    }
    path = get_table_path(folder, name, "csv")
    create_overwrite_writer(frame.withColumns(json_columns), path).csv(
        path, **CSV_DIALECT
    )


def append_new_rows(
    frame: DataFrame, folder: Location, name: str, key: str
) -> DataFrame:
    """Append rows whose ``key`` is not already in table ``name``, and return the full table."""
    spark = frame.sparkSession
    path = get_table_path(folder, name)
    reader = spark.read.schema(frame.schema)
    new_rows = (
        frame.join(hint_sort_merge_join(reader.parquet(path)), key, "left_anti")
        if exists(spark, path)
        else frame
    )
    new_rows.select(*frame.columns).write.mode("append").parquet(path)
    return reader.parquet(path)


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result in shared scratch space to truncate its lineage.

    The result is computed once, survives executor loss, and gives the planner accurate size statistics for joins.
    """
    path = new_staging_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, rejecting a path that is an input or a single file (never a job's output)."""
    spark = frame.sparkSession
    if exists(spark, path):
        if is_file(spark, path):
            raise DataError(
                f"{path} was not written by a job; choose another output folder"
            )
        target = urlsplit(qualify_path(spark, path)).path
        if any(
            f"{unquote(urlsplit(file).path)}/".startswith(f"{target}/")
            for file in frame.inputFiles()
        ):
            raise DataError(
                f"{path} is an input of this job; choose another output folder"
            )
    return frame.write.mode("overwrite")
