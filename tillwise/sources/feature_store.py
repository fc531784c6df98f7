"""Versioned, append-only table store. A version is committed once its commit marker is written."""

from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import SettingsError
from tillwise.sources.storage import join_path, read_report, write_report
from tillwise.sources.tables import get_table_path


class FeatureStore:
    """Tables partitioned by version, so an interrupted run cannot corrupt earlier versions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def latest_version(self) -> int:
        """Return the latest committed version. Versions are numbered from 0."""
        return len(self.log()) - 1

    def log(self) -> list[str]:
        """Return the input fingerprint of each committed version, in version order."""
        return list(
            takewhile(
                lambda fingerprint: fingerprint is not None, map(self.basis_of, count())
            )
        )

    def basis_of(self, version: int) -> str | None:
        """Return a version's input fingerprint, or None if it is not committed."""
        return (
            read_report(self._spark, join_path(self._folder, "versions"), str(version))
            or {}
        ).get("built_on")

    def commit(self, version: int, fingerprint: str) -> None:
        """Commit a version by recording its input fingerprint."""
        write_report(
            self._spark,
            join_path(self._folder, "versions"),
            str(version),
            {"built_on": fingerprint},
        )

    def fix_setting(self, name: str, value: object) -> None:
        """Pin a setting for all versions. Raise ``SettingsError`` if it is already pinned to a different value."""
        pinned = read_report(self._spark, self._folder, name)
        if pinned is None:
            write_report(self._spark, self._folder, name, {name: value})
        elif pinned[name] != value:
            raise SettingsError(
                f"{self._folder} was built with {name} {pinned[name]}; another value needs a new store"
            )

    def write(self, name: str, version: int, rows: DataFrame) -> DataFrame:
        """Write a version's partition of table ``name``, overwriting any incomplete attempt, and read it back."""
        rows.write.mode("overwrite").parquet(self._partition(name, version))
        return self.read(name, version)

    def read(self, name: str, version: int) -> DataFrame:
        """Read a single version's partition of table ``name``."""
        return self._spark.read.parquet(self._partition(name, version))

    def through(self, name: str, version: int) -> DataFrame:
        """Read all versions up to and including the given one, with a ``version`` column."""
        return self._spark.read.parquet(get_table_path(self._folder, name)).filter(
            F.col("version") <= version
        )

    def _partition(self, name: str, version: int) -> str:
        return join_path(get_table_path(self._folder, name), f"version={version}")
