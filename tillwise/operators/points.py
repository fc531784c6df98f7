"""Scaled card features cached on the executors as matrices, for iterative algorithms."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import matrices
from tillwise.operators.array_sums import sum_batches
from tillwise.operators.bounded import cached
from tillwise.operators.model import Scaler

MIN_CARDS_PER_TASK = 4_000
MAX_CARDS_PER_TASK = 500_000


class PopulationAggregator(NamedTuple):
    """A sum aggregation over one population: ``kernel`` maps a matrix of its points to ``n_rows`` rows."""

    population: int
    kernel: Callable[[np.ndarray], np.ndarray]
    n_rows: int


@dataclass(frozen=True)
class ScaledCards:
    """Cards as scaled feature vectors, each of which belongs to any number of populations.

    ``packed`` holds each card's vector, card code hash and population membership flags, thousands of cards per row.
    """

    scaler: Scaler
    packed: DataFrame
    n_cards: int
    n_populations: int
    n_partitions: int

    def add_up(
        self, aggregators: Sequence[PopulationAggregator], n_columns: int
    ) -> list[np.ndarray]:
        """Compute the total of each aggregator in a single pass over the cards."""
        if not aggregators:
            return []
        populations, kernels, row_counts = zip(*aggregators)
        widths = (len(self.scaler.features), self.n_populations)

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                np.vstack(
                    [
                        kernel(cards[population][0])
                        for population, kernel in zip(populations, kernels)
                    ]
                )
                for cards in matrices.unpack_populations(batch, *widths)
            )

        totals = sum_batches(
            self.packed,
            aggregate_batch,
            (sum(row_counts), n_columns),
            self.n_partitions,
        )
        return np.split(totals, np.cumsum(row_counts)[:-1])


@contextmanager
def scaled_cards(
    profiles: DataFrame, scaler: Scaler, populations: Sequence[Column] = ()
) -> Iterator[ScaledCards]:
    """Cache scaled profiles. ``populations`` are filters on ``card_code``; by default population 0 holds all cards."""
    populations = populations or [F.lit(True)]
    rows = scaler.transform(profiles).select(
        "card_code",
        F.array(*scaler.features).alias("point"),
        F.array(F.xxhash64("card_code")).alias("hash"),
        F.array(*populations).alias("memberships"),
    )
    n_cards = profiles.count()
    n_used_cores = min(
        math.ceil(n_cards / MIN_CARDS_PER_TASK),
        profiles.sparkSession.sparkContext.defaultParallelism,
    )
    n_partitions = max(n_used_cores, math.ceil(n_cards / MAX_CARDS_PER_TASK), 1)
    repartitioned = rows.repartition(n_partitions, "card_code").drop("card_code")
    with cached(
        repartitioned.mapInArrow(
            matrices.pack, "point binary, hash binary, memberships binary"
        )
    ) as packed:
        yield ScaledCards(scaler, packed, n_cards, len(populations), n_partitions)
