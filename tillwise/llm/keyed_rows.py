"""Skew-tolerant joins of per-document results back to a corpus that may contain heavily duplicated rows.

Rows with the same id and text share their ``DOC_KEY_COLUMNS``, so hashing cannot spread them across partitions. A
document is skewed if it has more rows than fit in a block. Its rows are numbered in a staged table, which task retries
cannot reorder, and split into blocks by that number. Without skewed documents, the only overhead is one count by id.
"""

import math
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import lookup
from tillwise.llm.documents import DOC_KEY_COLUMNS, key_columns, row_no
from tillwise.llm.ordering import with_running_total
from tillwise.operators.bounded import hint_sort_merge_join
from tillwise.sources.tables import staged

MAX_BLOCKS = 8192
MIN_BLOCK_ROWS = 1000


@dataclass(frozen=True, eq=False)
class KeyedRows:
    """Corpus ``rows``, each wrapped in a ``document`` struct alongside its ``DOC_KEY_COLUMNS`` and a ``repeat_no``.

    ``repeat_no`` numbers the rows of a skewed document from 0, and is 0 for all others. ``crowded`` maps each skewed
    document's ``variant`` to its row count. Each count exceeds ``block_rows``, so there are fewer than ``MAX_BLOCKS``.
    """

    rows: DataFrame
    crowded: dict[int, int]
    block_rows: int

    @classmethod
    def of(cls, docs: DataFrame) -> "KeyedRows":
        """Detect skewed documents and number their rows. Detection reads text only for ids that exceed one block."""
        rows = docs.select(
            F.struct("*").alias("document"),
            *key_columns(),
            F.lit(0).cast("long").alias("repeat_no")
        )
        block_rows = max(math.ceil(docs.count() / MAX_BLOCKS), MIN_BLOCK_ROWS)
        frequent_ids = _find_frequent_values(rows, "place", block_rows)
        skewed_counts = (
            _find_frequent_values(
                rows.filter(F.col("place").isin(*frequent_ids)), "variant", block_rows
            )
            if frequent_ids
            else {}
        )
        if skewed_counts:
            is_skewed = F.col("variant").isin(*skewed_counts)
            rows = rows.filter(~is_skewed).unionByName(
                _number_skewed_duplicates(rows.filter(is_skewed), skewed_counts)
            )
        block_offset = F.col("repeat_no") - F.col("repeat_no") % block_rows
        return cls(
            rows.withColumn("rows_before", block_offset), skewed_counts, block_rows
        )

    def joined(self, doc_results: DataFrame, how: str = "inner") -> "KeyedRows":
        """Join a table with one row per document key, replicating only its skewed documents' rows, once per block."""
        join_keys = list(DOC_KEY_COLUMNS)
        if self.crowded:
            n_rows = F.when(
                F.col("variant").isin(*self.crowded), lookup(self.crowded, "variant")
            ).otherwise(1)
            block_offsets = F.sequence(
                F.lit(0), n_rows.cast("long") - 1, F.lit(self.block_rows)
            )
            doc_results = doc_results.withColumn(
                "rows_before", F.explode(block_offsets)
            )
            join_keys = [*DOC_KEY_COLUMNS, "rows_before"]
        return replace(
            self, rows=self.rows.join(hint_sort_merge_join(doc_results), join_keys, how)
        )

    def numbered(self) -> DataFrame:
        """Return the rows with ``repeat_no`` numbered within every document. This needs no shuffle after a join."""
        block_window = Window.partitionBy(*DOC_KEY_COLUMNS, "rows_before").orderBy(
            _tiebreaker_column()
        )
        return self.rows.withColumn(
            "repeat_no", F.col("rows_before") + F.row_number().over(block_window) - 1
        )


def _find_frequent_values(
    rows: DataFrame, column: str, threshold: int
) -> dict[int, int]:
    """Return the counts of values that occur more than ``threshold`` times, in ascending order of value."""
    return dict(
        sorted(
            rows.groupBy(column).count().filter(F.col("count") > threshold).collect()
        )
    )


def _number_skewed_duplicates(
    rows: DataFrame, skewed_counts: dict[int, int]
) -> DataFrame:
    staged_rows = staged(
        rows.select(
            "document",
            *DOC_KEY_COLUMNS,
            _tiebreaker_column(),
            row_no(),
            F.lit(1).alias("one")
        ),
        "crowded-rows",
    )
    numbered_rows = with_running_total(
        staged_rows, ("variant", "other_values", "row_no"), "one", "position"
    )
    first_positions = dict(
        zip(skewed_counts, accumulate(skewed_counts.values(), initial=0))
    )
    return numbered_rows.select(
        "document",
        *DOC_KEY_COLUMNS,
        (F.col("position") - lookup(first_positions, "variant")).alias("repeat_no")
    )


def _tiebreaker_column() -> Column:
    """Return a sort key that orders a document's rows independently of read order."""
    return F.to_json(F.col("document").dropFields("text")).alias("other_values")
