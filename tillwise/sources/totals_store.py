"""An incrementally updated store of monthly card totals that supports retracting a faulty delivery.

``delivered_totals`` stores each delivery's totals as a separate version. An append-only log records each delivery by
its content digest, and each retraction as another entry. ``monthly_card_totals`` merges the active deliveries. It is
partitioned by month, and each month's files hold consecutive card ranges, so a filter on either skips most other data.
It can always be rebuilt from the deliveries, so an interrupted job loses no data.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import DataError
from tillwise.functions.columns import content_digest
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.partitioning import ByCard, repartition_by_row_count
from tillwise.operators.totals import (
    ALL_LINES,
    ITEM_KEY,
    MERGE_AGGREGATES,
    MONTH_COLUMN,
    filter_items_bought_since,
    filter_month_range,
    merge_totals_since,
    monthly_totals,
    collect_months,
)
from tillwise.schemas import MONTHLY_TOTAL_TYPES
from tillwise.settings import DEFAULT_VOCABULARY, RetailerVocabulary
from tillwise.sources.feature_store import FeatureStore
from tillwise.sources.storage import Location, join_path, read_report, write_report
from tillwise.sources.tables import read_table, write_partitions

logger = logging.getLogger(__name__)

TOTALS_TABLE = "monthly_card_totals"
_DELIVERED = "delivered_totals"
_REPORT = "totals_report"
_RETRACTION_PREFIX = "withdraws "


class TotalsStore:
    """The monthly totals store in ``folder``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: Location) -> None:
        self._spark, self._folder = spark, folder
        self._deliveries = FeatureStore(spark, join_path(folder, "deliveries"))

    def add(
        self, delivery: DataFrame, vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY
    ) -> None:
        """Ingest raw or cleaned lines for any dates, unless an identical delivery is already active."""
        self._deliveries.fix_setting("online_words", list(vocabulary.online_words))
        digest = delivery.agg(content_digest(*sorted(delivery.columns))).first()[0]
        log = self._deliveries.log()
        if any(
            log[delivery_no] == digest for delivery_no in _get_active_deliveries(log)
        ):
            logger.info("the store holds this delivery already")
        else:
            totals = ByCard.of_lines(clean_lines(delivery)).apply(
                lambda lines: monthly_totals(lines, vocabulary)
            )
            self._deliveries.write(
                _DELIVERED,
                len(log),
                totals.sortWithinPartitions(MONTH_COLUMN, *ITEM_KEY),
            )
            self._deliveries.commit(len(log), digest)
        self._merge()

    def withdraw(self, delivery_no: int) -> None:
        """Retract a delivery from the totals. This is idempotent, and the delivery can be added again later."""
        log = self._deliveries.log()
        if delivery_no in _get_active_deliveries(log):
            self._deliveries.commit(len(log), f"{_RETRACTION_PREFIX}{delivery_no}")
        elif f"{_RETRACTION_PREFIX}{delivery_no}" not in log:
            raise DataError(
                f"the store in {self._folder} has no delivery {delivery_no}"
            )
        self._merge()

    def deliveries(self) -> DataFrame:
        """Return the totals, dates and ``is_in_force`` flag of each ``delivery_no`` that had a line with a card."""
        self._require_finished()
        log = self._deliveries.log()
        delivered = self._delivered(
            log, [_get_delivery_no(log, entry_no) for entry_no in range(len(log))]
        )
        return (
            delivered.filter(F.col("dimension") == ALL_LINES)
            .groupBy(F.col("version").alias("delivery_no"))
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in MERGE_AGGREGATES.items()
                )
            )
            .withColumn(
                "is_in_force", F.col("delivery_no").isin(_get_active_deliveries(log))
            )
        )

    def read(
        self,
        first_month: date = date.min,
        last_month: date = date.max,
        card: str | None = None,
    ) -> DataFrame:
        """Read the merged totals for a range of months, optionally filtered to one card."""
        self._require_finished()
        totals = filter_month_range(
            read_table(self._spark, self._folder, TOTALS_TABLE), first_month, last_month
        )
        return (
            totals if card is None else totals.filter(F.col("card_code") == card)
        ).select(*MONTHLY_TOTAL_TYPES)

    def _merge(self) -> None:
        """Overwrite all months from the earliest one affected by an unmerged entry, as later running sums also change.

        From earlier months, only the totals that seed those running sums are shuffled. A month that loses its last
        line forces a full rewrite, since there would be no rows to overwrite its partition with.
        """
        log = self._deliveries.log()
        n_merged = self._n_merged()
        active_nos = _get_active_deliveries(log)
        affected_nos = [
            _get_delivery_no(log, entry_no) for entry_no in range(n_merged, len(log))
        ]
        totals = self._delivered(log, active_nos)
        changed_months = collect_months(self._delivered(log, affected_nos))
        has_emptied_month = not set(affected_nos) <= set(active_nos) and not set(
            changed_months
        ) <= set(collect_months(totals))
        if has_emptied_month or not n_merged or self.read().isEmpty():
            write_report(self._spark, self._folder, _REPORT, {"n_deliveries": 0})
            self._write(totals, date.min, keep_others=False)
        elif changed_months:
            self._write(
                filter_items_bought_since(totals, changed_months[0]),
                changed_months[0],
                keep_others=True,
            )
        write_report(self._spark, self._folder, _REPORT, {"n_deliveries": len(log)})

    def _write(self, totals: DataFrame, first_month: date, keep_others: bool) -> None:
        """Merge and write the totals. One range shuffle by item serves the merge, running sums and file layout."""
        merged = merge_totals_since(
            repartition_by_row_count(totals, totals.count(), *ITEM_KEY, in_ranges=True),
            first_month,
        )
        write_partitions(
            merged.sortWithinPartitions(MONTH_COLUMN, *ITEM_KEY),
            self._folder,
            TOTALS_TABLE,
            MONTH_COLUMN,
            keep_others,
        )

    def _delivered(self, log: Sequence[str], delivery_nos: list[int]) -> DataFrame:
        return self._deliveries.through(_DELIVERED, len(log) - 1).filter(
            F.col("version").isin(delivery_nos)
        )

    def _n_merged(self) -> int:
        """Return the number of log entries applied to the merged table, or 0 during a full rewrite."""
        return (read_report(self._spark, self._folder, _REPORT) or {}).get(
            "n_deliveries", 0
        )

    def _require_finished(self) -> None:
        if not self._n_merged():
            raise DataError(
                f"no store of monthly totals in {self._folder}, or its last job has to be run again"
            )


def _get_delivery_no(log: Sequence[str], entry_no: int) -> int:
    """Return the number of the delivery that a log entry adds or retracts."""
    return (
        int(log[entry_no].removeprefix(_RETRACTION_PREFIX))
        if log[entry_no].startswith(_RETRACTION_PREFIX)
        else entry_no
    )


def _get_active_deliveries(log: Sequence[str]) -> list[int]:
    retractions = {
        entry_no
        for entry_no, entry in enumerate(log)
        if entry.startswith(_RETRACTION_PREFIX)
    }
    return sorted(
        set(range(len(log)))
        - retractions
        - {_get_delivery_no(log, entry_no) for entry_no in retractions}
    )
