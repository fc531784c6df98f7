"""The segment model (a scaler and a set of centroids) and the logic for scoring cards with it.

A model is a few hundred numbers. They are inlined in the query plan as literals, so scoring is a projection in the JVM
with no join, shuffle or Python worker, and it also works on streaming DataFrames.
"""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.errors import ModelError
from tillwise.functions.columns import evaluate_once
from tillwise.operators.bounded import collect_at_most
from tillwise.schemas import FEATURES

MAX_CLUSTERS = 256
_SCALED_COLUMNS = [f"_scaled_{i}" for i in range(len(FEATURES))]


@dataclass(frozen=True)
class Scaler:
    """Standardises features as ``(value - mean) / scale``, treating a null value as 0."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def __post_init__(self) -> None:
        if not self.features:
            raise ModelError("the scaler has no features")
        if len(set(self.features) & set(FEATURES)) != len(self.features):
            raise ModelError(
                f"the scaler repeats a feature or names an unknown one: {', '.join(self.features)}"
            )
        if not (_all_finite(self.means + self.scales) and min(self.scales) > 0):
            raise ModelError(
                "the scaler needs a finite mean and a positive scale for every feature"
            )

    @classmethod
    def fit(cls, profiles: DataFrame, features: tuple[str, ...] = FEATURES) -> "Scaler":
        """Fit means and population standard deviations. A constant feature gets scale 1, so it scales to 0."""
        values = profiles.selectExpr(
            f"posexplode({_array_sql(f'coalesce({name}, 0D)' for name in features)}) AS (at, x)"
        )
        stats = values.groupBy("at").agg(
            F.avg("x"), F.stddev_pop("x"), F.min("x"), F.max("x")
        )
        params = [(0.0, 1.0)] * len(features)
        for i, mean, stddev, min_value, max_value in collect_at_most(
            stats, len(features)
        ):
            params[i] = (mean, stddev) if min_value < max_value else (min_value, 1.0)
        return cls(features, *zip(*params))

    def scaled_sql(self, source_cols: Mapping[str, str] | None = None) -> list[str]:
        """Return the SQL for each scaled feature, in order. ``source_cols`` overrides a feature's input column."""
        return [
            f"coalesce(({(source_cols or {}).get(name, name)} - {_number(mean)}) / {_number(scale)}, "
            f"{_number((0 - mean) / scale)})"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def transform(self, profiles: DataFrame) -> DataFrame:
        """Select ``card_code`` and the scaled features."""
        scaled_exprs = (
            f"{expr} AS {name}" for name, expr in zip(self.features, self.scaled_sql())
        )
        return profiles.selectExpr("card_code", *scaled_exprs)

    def point(self) -> Column:
        """Return the scaled features as an array column."""
        return F.expr(_array_sql(self.scaled_sql()))

    def projection(self, direction: np.ndarray) -> Column:
        """Return the dot product of the scaled features with a direction vector."""
        return F.expr(_dot_product_sql(self.scaled_sql(), direction))


@dataclass(frozen=True, eq=False)
class SegmentModel:
    """A scaler and centroids in scaled space. Row ``i`` of ``centroids`` belongs to ``cluster_ids[i]``; ids are sorted."""

    scaler: Scaler
    cluster_ids: tuple[int, ...]
    centroids: np.ndarray

    @classmethod
    def of(
        cls, scaler: Scaler, centroids: Mapping[int, Iterable[float]]
    ) -> "SegmentModel":
        """Build a model from centroids keyed by cluster id, validating them against the scaler."""
        if not 1 <= len(centroids) <= MAX_CLUSTERS:
            raise ModelError(
                f"a model needs 1 to {MAX_CLUSTERS} centroids, not {len(centroids)}"
            )
        rows = {
            cluster_id: list(centroids[cluster_id]) for cluster_id in sorted(centroids)
        }
        n_features = len(scaler.features)
        for cluster_id, row in rows.items():
            if len(row) != n_features:
                raise ModelError(
                    f"centroid {cluster_id} has {len(row)} values but the scaler has {n_features} features"
                )
            if not _all_finite(row):
                raise ModelError(f"centroid {cluster_id} has a null or infinite value")
        return cls(scaler, tuple(rows), np.array(list(rows.values()), dtype=float))

    def centres(self, feature: str) -> dict[int, float]:
        """Return each centroid's unscaled value for a feature, or an empty dict if the model does not use it."""
        if feature not in self.scaler.features:
            return {}
        feature_idx = self.scaler.features.index(feature)
        values = (
            self.centroids[:, feature_idx] * self.scaler.scales[feature_idx]
            + self.scaler.means[feature_idx]
        )
        return dict(zip(self.cluster_ids, values.tolist()))

    def assign(self, cards: DataFrame, into: str = "cluster_id") -> DataFrame:
        """Add the id of each row's nearest centroid as column ``into``, breaking ties by lowest id."""
        return self._with_nearest(
            *self._scores(cards, {name: name for name in self.scaler.features}), into
        )

    def nearest(self, profile: Sequence[float | None]) -> int:
        """Return one profile's cluster id without Spark, using the same arithmetic in the same order as ``assign``."""
        if len(profile) != len(self.scaler.features):
            raise ModelError(
                f"a profile needs {len(self.scaler.features)} features, not {len(profile)}"
            )
        diffs = (
            np.array([value or 0.0 for value in profile]) - self.scaler.means
        ) / self.scaler.scales - self.centroids
        return self.cluster_ids[np.cumsum(diffs * diffs, axis=1)[:, -1].argmin()]

    def with_squared_distance(self, assigned: DataFrame, into: str) -> DataFrame:
        """Add each row's squared distance to the centroid of its ``cluster_id``."""
        entries = (
            f"{id_}L, {_array_sql(map(_number, row))}"
            for id_, row in zip(self.cluster_ids, self.centroids)
        )
        squared_diffs = (
            f"pow({expr} - _centroid[{i}], 2)"
            for i, expr in enumerate(self.scaler.scaled_sql())
        )
        with_centroid = assigned.selectExpr(
            "*", f"map({', '.join(entries)})[cluster_id] AS _centroid"
        )
        return with_centroid.withColumn(into, F.expr(" + ".join(squared_diffs))).drop(
            "_centroid"
        )

    def freeze(self, profiles: DataFrame, moving: Collection[str]) -> DataFrame:
        """Replace the features not in ``moving`` with their precomputed partial squared distances, for ``reassign``.

        This saves work when a card is scored many times while only a few of its features change.
        """
        frozen_features = [name for name in FEATURES if name not in moving]
        scaled, scores = self._scores(
            profiles, {name: name for name in frozen_features}
        )
        frozen_scores = F.expr(f"{self._beside_ids(scores)}['0']")
        return scaled.withColumn("frozen_scores", frozen_scores).drop(
            *frozen_features, *_SCALED_COLUMNS
        )

    def reassign(
        self, cards: DataFrame, moving: Mapping[str, str], into: str
    ) -> DataFrame:
        """Like ``assign``, but for the output of ``freeze``. ``moving`` maps each changing feature to its current column.

        Frozen features are treated as 0 where ``frozen_scores`` is null.
        """
        is_frozen = [name not in moving for name in self.scaler.features]
        default_scores = (
            self.centroids + np.divide(self.scaler.means, self.scaler.scales)
        ) ** 2 @ is_frozen
        scaled, scores = self._scores(cards, moving)
        scores = [
            f"{score} + coalesce(frozen_scores[{i}], {_number(default_scores[i])})"
            for i, score in enumerate(scores)
        ]
        return self._with_nearest(scaled, scores, into)

    def _scores(
        self, cards: DataFrame, source_cols: Mapping[str, str]
    ) -> tuple[DataFrame, list[str]]:
        """Return ``cards`` plus the scaled ``source_cols`` features, and each centroid's squared-distance SQL over them."""
        feature_indices = [
            i for i, name in enumerate(self.scaler.features) if name in source_cols
        ]
        scaled_exprs = self.scaler.scaled_sql(source_cols)
        scaled_cols = [_SCALED_COLUMNS[i] for i in feature_indices]
        scaled = cards.selectExpr(
            "*",
            *(
                f"{scaled_exprs[i]} AS {name}"
                for i, name in zip(feature_indices, scaled_cols)
            ),
        )
        return scaled, [
            _squared_distance_sql(scaled_cols, centroid[feature_indices])
            for centroid in self.centroids
        ]

    def _with_nearest(
        self, scaled: DataFrame, scores: list[str], into: str
    ) -> DataFrame:
        assigned = scaled.selectExpr(
            "*", f"array_min({self._beside_ids(scores)})['1'] AS _nearest"
        )
        return assigned.withColumn(into, evaluate_once("_nearest")).drop(
            "_nearest", *_SCALED_COLUMNS
        )

    def _beside_ids(self, scores: list[str]) -> str:
        # The lambda keeps this projection out of whole-stage code generation, which would put all the arithmetic in
        # one method too large for the JIT compiler. Generated on its own it is split up and runs five times as fast.
        ids = _array_sql(f"{cluster_id}L" for cluster_id in self.cluster_ids)
        return f"arrays_zip({_array_sql(scores)}, transform({ids}, id -> id))"


def _all_finite(values: Iterable[float | None]) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def _number(value: float) -> str:
    return f"({float(value)!r}D)"


def _squared_distance_sql(values: Iterable[str], centroid: Iterable[float]) -> str:
    diffs = (
        f"({value} - {_number(coordinate)})"
        for value, coordinate in zip(values, centroid)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs) or "0D"


def _dot_product_sql(values: Iterable[str], weights: Iterable[float]) -> str:
    return (
        " + ".join(
            f"{value} * {_number(weight)}" for value, weight in zip(values, weights)
        )
        or "0D"
    )


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
