"""Pipeline stages that resume after an interruption and rerun when their inputs change."""

import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillwise.errors import DataError
from tillwise.sources.storage import (
    compute_fingerprint,
    is_committed,
    read_report,
    write_report,
)
from tillwise.sources.tables import Source, require_table_path

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline step, its required output paths, and a fingerprint of its inputs that no upstream stage reads."""

    name: str
    run: Callable[[], object]
    outputs: Sequence[str]
    own_basis: str = ""


def compute_table_fingerprints(
    spark: SparkSession, source: Source, *names: str
) -> dict[str, str]:
    """Return a fingerprint for each named input table, for change detection."""
    return {
        name: compute_fingerprint(spark, require_table_path(spark, source, name))
        for name in names
    }


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], marker_folder: str, fingerprint: str
) -> None:
    """Run incomplete or stale stages in order, then verify that every output is committed.

    Each completed stage writes a marker with its input fingerprint: ``fingerprint`` for the first stage or the previous
    stage's run ID for the others, plus its ``own_basis``. Rerunning a stage or changing its fingerprint therefore
    invalidates all downstream stages, but no upstream ones.
    """

    def find_missing_outputs(outputs: Sequence[str]) -> list[str]:
        return [path for path in outputs if not is_committed(spark, path)]

    for stage in stages:
        fingerprint += stage.own_basis
        marker = read_report(spark, marker_folder, stage.name) or {}
        if marker.get("built_on") == fingerprint and not find_missing_outputs(
            stage.outputs
        ):
            logger.info("stage %s is finished; skipping it", stage.name)
        else:
            write_report(spark, marker_folder, stage.name, {"status": "running"})
            stage.run()
            marker = {
                "status": "finished",
                "built_on": fingerprint,
                "run": uuid.uuid4().hex,
            }
            write_report(spark, marker_folder, stage.name, marker)
        fingerprint = marker["run"]
    if missing := find_missing_outputs(
        [path for stage in stages for path in stage.outputs]
    ):
        raise DataError(f"the run ended without these outputs: {', '.join(missing)}")
