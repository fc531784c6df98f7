"""Repartitioning once up front, so that a chain of aggregations and windows needs no further shuffle.

Spark reshuffles for each step whose keys differ, even though every key includes the card. Each line feeds six totals
and most cards have few lines, so those shuffles barely shrink. One shuffle of the lines by card covers all the steps.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sized so that a task can aggregate and sort within a few hundred megabytes. Each line expands into several totals.
LINES_PER_TASK, ROWS_PER_TASK = 100_000, 300_000
SAMPLED_ROWS_PER_TASK = 100


def repartition_by_row_count(
    df: DataFrame,
    n_rows: int,
    *keys: str,
    rows_per_task: int = ROWS_PER_TASK,
    in_ranges: bool = False,
) -> DataFrame:
    """Hash- or range-partition ``df``, which has about ``n_rows`` rows, by ``keys`` into partitions of bounded size.

    Spark sizes partitions by compressed bytes, which can make tasks exceed their memory. Its sizing is kept only for
    small tables.
    """
    n_partitions = math.ceil(n_rows / rows_per_task)
    repartition = df.repartitionByRange if in_ranges else df.repartition
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition(max(n_partitions, n_cores), *keys)
        if n_partitions > 1
        else repartition(*keys)
    )


@dataclass(frozen=True, eq=False)
class ByCard:
    """Rows with a card, split for skew: ``ordinary`` rows are partitioned by card; ``hot`` cards' rows, if any, are not."""

    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> "ByCard":
        """Split off hot cards, which would each fill a task, and repartition the rest by card.

        Hot cards are detected from a sample, which affects only the partitioning, never the result.
        """
        card = F.col("card_code")
        n_sampled = F.col("count")
        fraction = min(SAMPLED_ROWS_PER_TASK / rows_per_task, 1.0)
        df = df.filter(card.isNotNull())
        sample_size, hot_cards = (
            df.select(card)
            .sample(fraction, seed=0)
            .groupBy(card)
            .count()
            .agg(
                F.sum(n_sampled),
                F.collect_list(F.when(n_sampled > fraction * rows_per_task, card)),
            )
            .first()
        )
        is_hot = card.isin(hot_cards)
        n_rows = round((sample_size or 0) / fraction)
        ordinary = repartition_by_row_count(
            df.filter(~is_hot), n_rows, "card_code", rows_per_task=rows_per_task
        )
        return cls(ordinary, df.filter(is_hot) if hot_cards else None)

    @classmethod
    def of_lines(cls, lines: DataFrame) -> "ByCard":
        """Like ``of``, with partitions sized for cleaned lines that will be aggregated into totals."""
        return cls.of(lines, LINES_PER_TASK)

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform``, which must process each card independently, to both splits and union the results.

        Hot cards use the shuffles that Spark plans for them, which distribute their rows by finer-grained keys.
        """
        result = transform(self.ordinary)
        return result if self.hot is None else result.unionByName(transform(self.hot))
