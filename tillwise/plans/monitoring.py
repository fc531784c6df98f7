"""Monthly segment monitoring over fixed-length trailing windows: assignments, feature drift, flows and forecasts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.errors import DataError, SettingsError
from tillwise.functions.months import last_day_of, month_no
from tillwise.operators import drift, flows
from tillwise.operators.drift import SNAPSHOT
from tillwise.operators.features import FEATURE_SET_COLUMN, with_curiosity_score
from tillwise.operators.partitioning import ByCard, repartition_by_row_count
from tillwise.operators.rollup import trailing_features
from tillwise.operators.totals import monthly_totals
from tillwise.plans.ingest import read_clean_lines
from tillwise.plans.modelling import read_segmented_cards
from tillwise.settings import (
    DEFAULT_VOCABULARY,
    DEFAULT_WINDOWS,
    TrailingWindows,
    RetailerVocabulary,
)
from tillwise.sources.models import load_model
from tillwise.sources.storage import (
    Location,
    resolve_output_folder,
    read_report,
    write_report,
)
from tillwise.sources.tables import (
    Source,
    read_table,
    staged,
    write_partitions,
    write_table,
)
from tillwise.sources.totals_store import TotalsStore

__all__ = [
    "trailing_segments",
    "feature_drift",
    "segment_flows",
    "forecast_segment_sizes",
]

_TABLE = "trailing_segments"
_REPORT = "trailing_report"


def trailing_segments(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    windows: TrailingWindows = DEFAULT_WINDOWS,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
    totals_store: Location | None = None,
) -> DataFrame:
    """Compute each card's features and segment at each month end over a trailing window.

    In ``backfill_monthly_segments`` spend and frequency are cumulative, so every card appears to improve over time.
    Here old purchases expire, and a card with no purchases in a window is excluded from it. ``previous_cluster`` and
    ``previous_monetary`` come from the preceding window. Writes ``trailing_segments``, partitioned by
    ``snapshot_date``. Pass the ``totals_store`` maintained by ``build_monthly_card_totals`` to skip reading the lines.
    """
    folder = resolve_output_folder(spark, output_dir, "trailing")
    model = load_model(spark, source)
    target_months = windows.month_nos
    month_indices = range(target_months.start - 1, target_months.stop)
    first_day = last_day_of(target_months.start - windows.window_months).replace(day=1)

    def build_profiles(df: DataFrame) -> DataFrame:
        totals = monthly_totals(df, vocabulary) if totals_store is None else df
        return trailing_features(
            totals, month_indices, windows.window_months, vocabulary
        )

    if totals_store is None:
        cards = ByCard.of_lines(
            read_clean_lines(spark, source, first_day, last_day_of(target_months[-1]))
        )
    else:
        cards = ByCard.of(
            TotalsStore(spark, totals_store).read(
                first_day, last_day_of(target_months[-1])
            )
        )
    profiles = staged(cards.apply(build_profiles), "trailing-profiles")

    card_window = Window.partitionBy("card_code").orderBy(FEATURE_SET_COLUMN)
    is_consecutive = (
        F.lag(month_no(FEATURE_SET_COLUMN)).over(card_window)
        == month_no(FEATURE_SET_COLUMN) - 1
    )
    lag_columns = {
        "previous_cluster": F.when(
            is_consecutive, F.lag("cluster_id").over(card_window)
        ),
        "previous_monetary": F.when(
            is_consecutive, F.lag("monetary").over(card_window)
        ),
    }
    segmented = repartition_by_row_count(
        model.assign(with_curiosity_score(profiles)), profiles.count(), "card_code"
    )
    snapshots = segmented.withColumns(lag_columns).withColumnRenamed(
        FEATURE_SET_COLUMN, SNAPSHOT
    )
    write_report(spark, folder, _REPORT, {})
    stored = write_partitions(
        _filter_to_windows(snapshots, windows), folder, _TABLE, SNAPSHOT
    )
    write_report(
        spark,
        folder,
        _REPORT,
        {
            "window_months": windows.window_months,
            "month_ends": _get_month_ends(windows),
        },
    )
    return stored


def feature_drift(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    windows: TrailingWindows = DEFAULT_WINDOWS,
    snapshots: Location | None = None,
) -> DataFrame:
    """Measure drift in the features and segment shares at each month end, relative to the stored profiles.

    If a measure is ``drifted``, check its upstream data or run ``retrain_and_match_segments``. Writes the result to
    ``feature_drift`` and the underlying bin counts to ``drift_bins``. ``snapshots`` is an output folder of
    ``trailing_segments``; if omitted, that job runs first.
    """
    folder = resolve_output_folder(spark, output_dir, "drift")
    counts = drift.bin_counts(
        read_segmented_cards(spark, source),
        _load_snapshots(spark, source, windows, snapshots),
    )
    return write_table(
        drift.compute_stability_index(write_table(counts, folder, "drift_bins")),
        folder,
        "feature_drift",
    )


def segment_flows(
    spark: SparkSession,
    source: Source,
    windows: TrailingWindows = DEFAULT_WINDOWS,
    snapshots: Location | None = None,
) -> DataFrame:
    """Break down monthly changes in segment size and spend by retained, migrating, entering and exiting cards.

    ``snapshots`` is an output folder of ``trailing_segments``; if omitted, that job runs first.
    """
    transitions = staged(
        flows.count_moves(_load_snapshots(spark, source, windows, snapshots)),
        "segment-moves",
    )
    return flows.monthly_flows(transitions, windows.month_nos)


def forecast_segment_sizes(
    spark: SparkSession,
    source: Source,
    windows: TrailingWindows = DEFAULT_WINDOWS,
    snapshots: Location | None = None,
    months_ahead: int = 6,
) -> DataFrame:
    """Forecast each segment's card count and spend from the transition, entry and exit rates in ``segment_flows``.

    The rates ignore seasonality, so check ``holdout_error_pct`` when interpreting the forecast.
    """
    if len(windows.month_nos) < 2 or months_ahead < 0:
        raise SettingsError(
            "a forecast needs at least two month ends, and months_ahead must not be negative"
        )
    return flows.forecast_segments(
        segment_flows(spark, source, windows, snapshots),
        windows.month_nos,
        months_ahead,
    )


def _load_snapshots(
    spark: SparkSession,
    source: Source,
    windows: TrailingWindows,
    folder: Location | None,
) -> DataFrame:
    if folder is None:
        return trailing_segments(spark, source, windows=windows)
    report = read_report(spark, folder, _REPORT) or {}
    if report.get("window_months") != windows.window_months or set(
        _get_month_ends(windows)
    ) - set(report["month_ends"]):
        raise DataError(f"{folder} holds no finished {_TABLE} for these windows")
    return _filter_to_windows(read_table(spark, folder, _TABLE), windows)


def _filter_to_windows(snapshots: DataFrame, windows: TrailingWindows) -> DataFrame:
    return snapshots.filter(
        F.col(SNAPSHOT).between(
            *(last_day_of(windows.month_nos[index]) for index in (0, -1))
        )
    )


def _get_month_ends(windows: TrailingWindows) -> list[str]:
    return [last_day_of(month).isoformat() for month in windows.month_nos]
