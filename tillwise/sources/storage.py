"""Path, file and scratch directory helpers for any file system that Spark supports."""

import json
import logging
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import SettingsError

logger = logging.getLogger(__name__)

Location = str | os.PathLike

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_STAGING_PROPERTY = "tillwise.staging"


def join_path(folder: Location, *parts: str) -> str:
    """Append path components to ``folder``, which may be a URI."""
    return "/".join([os.fspath(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, location: Location) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: Location) -> bool:
    """Return whether an existing path is a file rather than a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).isFile()


def is_committed(spark: SparkSession, table_path: Location) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join_path(table_path, "_SUCCESS"))


def size_bytes(spark: SparkSession, location: Location) -> int:
    """Return the size in bytes of a file, or the total size of a folder's contents."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def list_data_files(spark: SparkSession, location: Location) -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modificationTime`` of data files without opening them."""
    return spark.read.load(
        os.fspath(location), "binaryFile", recursiveFileLookup=True
    ).drop("content")


def compute_fingerprint(spark: SparkSession, location: Location) -> str:
    """Return a fingerprint that changes whenever a data file at or under a path is added, removed or rewritten."""
    n_files, digest = (
        list_data_files(spark, location)
        .selectExpr("count(*)", "bit_xor(xxhash64(*))")
        .first()
    )
    return f"{n_files} files, {digest}"


def qualify_path(spark: SparkSession, location: Location) -> str:
    """Return the fully qualified URI of a path, so that equivalent paths compare equal."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def write_bytes(spark: SparkSession, location: Location, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_report(
    spark: SparkSession, folder: Location, name: str, report: dict[str, Any]
) -> None:
    """Log a small report of run metrics or metadata and write it to ``<folder>/<name>.json``."""
    text = json.dumps(report, default=str, ensure_ascii=False)
    logger.info("%s: %s", name, text)
    write_bytes(spark, join_path(folder, f"{name}.json"), f"{text}\n".encode())


def read_report(
    spark: SparkSession, folder: Location, name: str
) -> dict[str, Any] | None:
    """Read a report written by ``write_report``. Return None if it is missing or truncated."""
    file_system, path = _resolve_hadoop_path(spark, join_path(folder, f"{name}.json"))
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """An unused path in the folder that all executors share, which the cluster names in ``spark.checkpoint.dir``.

    Without that setting, a subfolder of the warehouse serves. On a cluster, a warehouse on a local disk is refused,
    since each machine would see its own.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        root = join_path(spark.conf.get("spark.sql.warehouse.dir"), "tillwise-scratch")
        if root.startswith("file:") and not spark.sparkContext.master.startswith(
            "local"
        ):
            raise SettingsError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
    return join_path(root, f"{label}-{uuid.uuid4().hex}")


def new_staging_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path for an intermediate table, in the active ``own_staging`` folder or else in scratch space."""
    folder = spark.sparkContext.getLocalProperty(_STAGING_PROPERTY)
    return (
        join_path(folder, f"{label}-{uuid.uuid4().hex}")
        if folder
        else new_scratch_dir(spark, label)
    )


@contextmanager
def own_staging(spark: SparkSession) -> Iterator[None]:
    """Stage the block's intermediate tables in a temporary folder that is deleted on exit.

    Published tables are kept, but reports must be read or written inside the block. Other threads are not affected.
    """
    sc = spark.sparkContext
    folder = new_scratch_dir(spark, "staging")
    previous_folder = sc.getLocalProperty(_STAGING_PROPERTY)
    sc.setLocalProperty(_STAGING_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_STAGING_PROPERTY, previous_folder)
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def resolve_output_folder(
    spark: SparkSession, output_dir: Location | None, job_name: str
) -> str:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new scratch directory."""
    folder = (
        new_scratch_dir(spark, job_name)
        if output_dir is None
        else os.fspath(output_dir)
    )
    logger.info("%s writes to %s", job_name, folder)
    return folder


def _resolve_hadoop_path(
    spark: SparkSession, location: Location
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location. PySpark has no public wrapper for them."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
