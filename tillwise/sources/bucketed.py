"""Parquet tables that are bucketed and sorted by a key, and registered in the session catalog.

Tables with the same key and bucket count join without a shuffle, and filters on the key benefit from bucket pruning.
Spark cannot infer the bucket spec from the data files, so a sidecar file stores it for any session to register.
"""

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import DataError
from tillwise.sources.storage import Location, qualify_path, read_report, write_report
from tillwise.sources.tables import create_overwrite_writer, get_table_path

ROWS_PER_BUCKET = 500_000
# The upper bound is Spark's limit on the bucket count.
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000


def compute_bucket_count(n_rows: int) -> int:
    """Return the bucket count for a table of roughly ``n_rows`` rows."""
    return min(max(math.ceil(n_rows / ROWS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS)


def write_bucketed(
    frame: DataFrame, folder: Location, name: str, key: str, n_buckets: int
) -> DataFrame:
    """Write ``frame`` as bucketed table ``name`` in ``folder``, overwriting any existing version, and read it back.

    Each bucket normally produces one file. A bucket skewed by a hot key is split across several tasks.
    """
    spark = frame.sparkSession
    path = qualify_path(spark, get_table_path(folder, name))
    layout = {
        "schema": frame.schema.toNullable().toDDL(),
        "key": key,
        "n_buckets": n_buckets,
    }
    rebalanced = frame.withColumn(
        "_bucket", F.pmod(F.hash(key), F.lit(n_buckets))
    ).hint("rebalance", "_bucket")
    writer = (
        create_overwrite_writer(rebalanced.drop("_bucket"), path)
        .bucketBy(n_buckets, key)
        .sortBy(key)
    )
    # Clear the layout during the write: reading files with a stale bucket spec gives wrong results.
    write_report(spark, folder, f"{name}_layout", {})
    writer.saveAsTable(_build_catalog_name(name, path, layout), "parquet", path=path)
    write_report(spark, folder, f"{name}_layout", layout)
    return read_bucketed(spark, folder, name)


def read_bucketed(spark: SparkSession, folder: Location, name: str) -> DataFrame:
    """Register and read a table written by ``write_bucketed`` in this or any other session."""
    layout = read_report(spark, folder, f"{name}_layout")
    path = qualify_path(spark, get_table_path(folder, name))
    if not layout:
        raise DataError(f"no finished bucketed table at {path}")
    table_name = _build_catalog_name(name, path, layout)
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({layout['schema']}) USING parquet CLUSTERED BY ({layout['key']})"
        f" SORTED BY ({layout['key']}) INTO {layout['n_buckets']} BUCKETS LOCATION '{escaped_path}'"
    )
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def _build_catalog_name(name: str, path: str, layout: dict) -> str:
    return f"tillwise_{name}_{hashlib.sha256(repr((path, layout)).encode()).hexdigest()[:16]}"
