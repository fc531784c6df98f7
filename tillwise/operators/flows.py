"""Month-over-month transitions of cards and spend between segments, and forecasts based on them.

The input has one row per card and ``snapshot_date``, including the previous month's segment and spend. A single
aggregation reduces it to segment pairs. Churned cards have no row; they are derived as a segment's previous total minus
the cards still active, so snapshots are never joined by card.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.functions.months import last_day_of, month_end, month_no
from tillwise.operators.bounded import collect_at_most, create_small_dataframe
from tillwise.operators.drift import SNAPSHOT
from tillwise.operators.model import MAX_CLUSTERS

_FORECAST_SCHEMA = f"{SNAPSHOT} date, months_ahead int, cluster_id bigint, n_cards double, spend double, holdout_error_pct double"


def count_moves(snapshots: DataFrame) -> DataFrame:
    """Aggregate ``n_cards``, ``spend_before`` and ``spend_after`` by month end, ``from_cluster`` and ``to_cluster``."""
    transition_keys = F.col("previous_cluster").alias("from_cluster"), F.col(
        "cluster_id"
    ).alias("to_cluster")
    return snapshots.groupBy(SNAPSHOT, *transition_keys).agg(
        F.count("*").alias("n_cards"),
        zero_if_null(F.sum("previous_monetary")).alias("spend_before"),
        F.sum("monetary").alias("spend_after"),
    )


def monthly_flows(transitions: DataFrame, month_indices: range) -> DataFrame:
    """Add churned cards to the stored ``count_moves`` output for every month in ``month_indices`` except the first.

    Incoming cards have a null ``from_cluster`` and churned cards a null ``to_cluster``. A segment's outflows therefore
    sum to its previous month's card count and spend, and its inflows to the current month's.
    """
    previous = transitions.select(
        month_end(month_no(SNAPSHOT) + 1), "to_cluster", "n_cards", "spend_after"
    )
    negated_outflows = transitions.select(
        SNAPSHOT,
        "from_cluster",
        *((-F.col(c)).alias(c) for c in ("n_cards", "spend_before")),
    )
    churned = (
        negated_outflows.union(previous)
        .groupBy(SNAPSHOT, "from_cluster")
        .agg(
            F.sum("n_cards").alias("n_cards"),
            F.sum("spend_before").alias("spend_before"),
        )
        .filter("n_cards > 0")
        .withColumn("spend_after", F.lit(0.0))
    )
    flows = transitions.unionByName(churned, allowMissingColumns=True)
    return flows.filter(
        month_no(SNAPSHOT).between(month_indices[0] + 1, month_indices[-1])
    )


@dataclass(frozen=True, eq=False)
class OpenChain:
    """A Markov chain with arrivals and churn. ``rates[i, j]`` is the monthly transition rate from ``i`` to ``j``."""

    rates: np.ndarray
    arrivals: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, n_months: int) -> "OpenChain":
        """Fit the maximum-likelihood chain to transition counts. The last row holds arrivals and the last column churn.

        A segment with no observed outgoing transitions is treated as an absorbing state.
        """
        row_totals = counts[:-1].sum(axis=1, keepdims=True)
        rates = np.divide(
            counts[:-1, :-1],
            row_totals,
            out=np.eye(len(row_totals)),
            where=row_totals > 0,
        )
        return cls(rates, counts[-1, :-1] / n_months)

    def step(self, sizes: np.ndarray) -> np.ndarray:
        """Return the expected segment sizes one month ahead."""
        return sizes @ self.rates + self.arrivals


def forecast_segments(
    flows: DataFrame, month_indices: range, months_ahead: int
) -> DataFrame:
    """Return each segment's cards and spend at the last month end of ``monthly_flows``, and forecast ``months_ahead``.

    Spend per card is held at its last observed value. ``holdout_error_pct`` is the error in the segment's latest size
    for a chain fitted without the last month; it is null if there are no earlier flows or the segment ends up empty.
    """
    is_last = (month_no(SNAPSHOT) == month_indices[-1]).alias("is_last")
    totals = flows.groupBy(is_last, "from_cluster", "to_cluster").agg(
        F.sum("n_cards"), F.sum("spend_after")
    )
    transitions = collect_at_most(totals, 2 * (MAX_CLUSTERS + 1) ** 2)
    cluster_ids = sorted(
        {
            cluster
            for row in transitions
            for cluster in (row.from_cluster, row.to_cluster)
        }
        - {None}
    )
    state_index = {cluster: i for i, cluster in enumerate([*cluster_ids, None])}
    counts = np.zeros((2, len(state_index), len(state_index)))
    spend = np.zeros((2, len(state_index)))
    for in_last_month, origin, target, n_cards, spend_after in transitions:
        counts[int(in_last_month), state_index[origin], state_index[target]] = n_cards
        spend[int(in_last_month), state_index[target]] += spend_after

    (earlier_counts, latest_counts), n_months = counts, len(month_indices) - 1
    sizes = latest_counts.sum(axis=0)[:-1]
    spend_per_card = spend[1, :-1] / np.maximum(sizes, 1)
    errors = [None] * len(sizes)
    if n_months > 1:
        predictions = OpenChain.fit(earlier_counts, n_months - 1).step(
            latest_counts.sum(axis=1)[:-1]
        )
        errors = [
            100 * (predicted - size) / size if size else None
            for predicted, size in zip(predictions, sizes)
        ]

    chain = OpenChain.fit(earlier_counts + latest_counts, max(n_months, 1))
    rows = []
    for horizon in range(months_ahead + 1):
        forecasts = zip(cluster_ids, sizes, sizes * spend_per_card, errors)
        rows += [
            (last_day_of(month_indices[-1] + horizon), horizon, *forecast)
            for forecast in forecasts
        ]
        sizes = chain.step(sizes)
    return create_small_dataframe(flows.sparkSession, rows, _FORECAST_SCHEMA)
