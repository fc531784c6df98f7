"""Deterministic hash-based sampling of cards.

The sampling key is a hash of the card code and the seed, so samples do not depend on row order, file layout or task
retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.quantiles import ValueRange, unpivot_to_series, order_statistics


def lot(seed: int) -> Column:
    """Return each card's sampling key, uniformly distributed in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "card_code"), 11) / float(2**53)


def draw_cards(cards: DataFrame, size: int, n_cards: int, seed: int) -> DataFrame:
    """Return a small uniform sample of exactly ``size`` of the ``n_cards`` rows, or all rows if there are fewer."""
    if n_cards <= size:
        return cards
    # The pre-filter only shrinks the sort input. A margin of ten standard deviations leaves enough rows for the sample.
    candidates = cards.filter(lot(seed) < (size + 10 * math.sqrt(size) + 100) / n_cards)
    return candidates.orderBy(lot(seed), "card_code").limit(size)


def build_sample_filters(
    cards: DataFrame, size: int, n_cards: int, seeds: Sequence[int]
) -> list[Column]:
    """Build one filter per seed that selects exactly ``size`` of the ``n_cards`` rows. Scales to any sample size.

    The sampling key cutoff is computed as an order statistic, which avoids a global sort.
    """
    if size == 0:
        return [F.lit(False) for _ in seeds]
    sampling_keys = {f"lot_{index}": lot(seed) for index, seed in enumerate(seeds)}
    keyed_cards = cards.select("card_code").withColumns(sampling_keys)
    cutoff_ranks = {
        ValueRange(series, 0.0, 1.0, n_cards): [size - 1]
        for series in range(len(sampling_keys))
    }
    order_stats = order_statistics(
        unpivot_to_series(keyed_cards, list(sampling_keys)), cutoff_ranks
    )
    cutoffs = {
        name: order_stats[series][size - 1] for series, name in enumerate(sampling_keys)
    }

    match_counts = keyed_cards.agg(
        *(F.count_if(F.col(name) <= cutoff) for name, cutoff in cutoffs.items())
    ).first()
    conditions = []
    for (name, cutoff), n_excess in zip(
        cutoffs.items(), (count - size for count in match_counts)
    ):
        # Break ties at the cutoff by keeping the lowest card codes.
        tied = keyed_cards.filter(F.col(name) == cutoff).orderBy(F.desc("card_code"))
        excluded_codes = (
            [row.card_code for row in tied.take(n_excess)] if n_excess else []
        )
        conditions.append(
            (sampling_keys[name] <= cutoff) & ~F.col("card_code").isin(excluded_codes)
        )
    return conditions
