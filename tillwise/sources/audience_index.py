"""Incrementally updated index of audience bitmaps.

Each batch adds a version of two tables: ``card_numbers`` for its new cards, and ``audience_sets`` for all of its
cards. Card numbers are stable surrogate keys, so existing bitmaps stay valid and no file is ever rewritten.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import DataError
from tillwise.functions.columns import content_digest, zero_if_null
from tillwise.operators.audiences import build_audience_bitmaps, build_memberships
from tillwise.operators.bloom import bloom_might_contain
from tillwise.operators.bounded import hint_sort_merge_join
from tillwise.operators.card_sets import numbered
from tillwise.operators.totals import MONTH_COLUMN, filter_month_range
from tillwise.sources.feature_store import FeatureStore
from tillwise.sources.storage import Location, join_path
from tillwise.sources.tables import staged

logger = logging.getLogger(__name__)

_NUMBERS, _SETS = "card_numbers", "audience_sets"


class AudienceIndex:
    """Bitmap index stored in ``<folder>/audience_index``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: Location) -> None:
        self._folder = folder
        self._store = FeatureStore(spark, join_path(folder, "audience_index"))

    def exists(self) -> bool:
        """Return whether at least one batch has been committed."""
        return self._store.basis_of(0) is not None

    def add(self, lines: DataFrame) -> None:
        """Ingest a batch of cleaned lines from any date range. Re-ingesting lines does not change query results."""
        memberships = staged(build_memberships(lines), "memberships")
        commit_log = self._store.log()
        digest = memberships.agg(content_digest(*memberships.columns)).first()[0]
        if digest in commit_log:
            logger.info("the index holds this delivery already")
            return
        card_numbers = self._number(
            staged(memberships.select("card_code").distinct(), "buyers"),
            len(commit_log),
        )
        bitmaps = build_audience_bitmaps(
            memberships.join(hint_sort_merge_join(card_numbers), "card_code")
        )
        self._store.write(
            _SETS,
            len(commit_log),
            bitmaps.sortWithinPartitions(MONTH_COLUMN, "audience"),
        )
        self._store.commit(len(commit_log), digest)

    def sets(
        self, first_month: date = date.min, last_month: date = date.max
    ) -> DataFrame:
        """Return the bitmaps for a month range, without merging them across batches."""
        return filter_month_range(self._table(_SETS), first_month, last_month)

    def codes_of(self, cards: DataFrame) -> DataFrame:
        """Look up the ``card_code`` for each ``card_no``."""
        return (
            self._table(_NUMBERS)
            .join(hint_sort_merge_join(cards), "card_no", "left_semi")
            .select("card_code")
        )

    def _number(self, buyers: DataFrame, version: int) -> DataFrame:
        """Assign and store numbers for new cards, and return a mapping that covers all buyers.

        A Bloom filter drops most existing cards that are not in ``buyers`` before the shuffle.
        """
        if version == 0:
            return self._store.write(
                _NUMBERS, version, numbered(buyers, buyers.count())
            )
        existing = self._table(_NUMBERS)
        candidates = existing.filter(bloom_might_contain(buyers, "card_code"))
        max_card_no = existing.agg(zero_if_null(F.max("card_no")))
        new_cards = staged(
            buyers.join(hint_sort_merge_join(candidates), "card_code", "left_anti"),
            "new-cards",
        )
        new_numbers = numbered(new_cards, new_cards.count()).withColumn(
            "card_no", F.col("card_no") + max_card_no.scalar()
        )
        return candidates.unionByName(self._store.write(_NUMBERS, version, new_numbers))

    def _table(self, name: str) -> DataFrame:
        if not self.exists():
            raise DataError(f"no audience index in {self._folder}")
        return self._store.through(name, self._store.latest_version()).drop("version")
