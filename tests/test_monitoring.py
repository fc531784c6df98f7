"""Check trailing windows against a full rebuild, and drift, flows and forecasts against hand-computed values."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_duckdb_query,
)
from tests.tables import make_line, make_profile, make_spend_model, write_tables
from tillwise.errors import DataError, SettingsError
from tillwise.functions.months import last_day_of
from tillwise.operators import drift, flows
from tillwise.operators.bounded import create_small_dataframe
from tillwise.operators.features import FEATURE_SET_COLUMN, with_curiosity_score
from tillwise.operators.rollup import trailing_features
from tillwise.operators.totals import monthly_totals, window_totals
from tillwise.plans import history, monitoring
from tillwise.plans.features_sql import build_period_profiles_sql
from tillwise.plans.ingest import read_clean_lines
from tillwise.plans.ingest_sql import LINES_CTE
from tillwise.schemas import FEATURES
from tillwise.settings import TrailingWindows
from tillwise.sources.tables import read_table, staged

SPRING_WINDOWS = TrailingWindows(2, date(2025, 2, 10), date(2025, 5, 31))
FEBRUARY, MARCH, APRIL, MAY = map(last_day_of, SPRING_WINDOWS.month_nos)


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write lines with ticket IDs that recur across months, an empty month, and a hot card with about half the rows."""
    rng = random.Random(5)
    months = [(2024, 11), (2024, 12), (2025, 1), (2025, 3), (2025, 4)]
    lines = [
        make_line(
            rng.choice(["hot", f"c{rng.randrange(25)}"]),
            rng.choice([None, *"abcdef"]),
            "{1}/{2}/{0}".format(*rng.choice(months), rng.choice([1, 2, 15, 30])),
            rng.choice([0, 5, 20, 90]),
            rng.choice([0, 0, 2]),
            brand=rng.choice([None, *"XYZ"]),
            axe=rng.choice(["SKINCARE", "HAIR"]),
            market=rng.choice([None, "HOUSE", "EXCLUSIVE"]),
            channel=rng.choice([None, "STORE", "ESTORE"]),
        )
        for _ in range(400)
    ]
    return write_tables(tmp_path_factory.mktemp("tangled"), ticket_lines=lines)


@pytest.mark.parametrize("window_months", [1, 3])
def test_trailing_windows_match_full_rebuild(spark, tangled_dir, window_months):
    month_nos = TrailingWindows(
        window_months, date(2025, 1, 1), date(2025, 5, 1)
    ).month_nos
    lines = read_clean_lines(spark, tangled_dir)
    first_batch, second_batch = (
        monthly_totals(lines.filter(predicate))
        for predicate in ("row_no < 150", "row_no >= 150")
    )
    unmerged_totals = staged(first_batch.union(second_batch), "totals")
    actual = collect_rows(
        with_curiosity_score(
            staged(
                trailing_features(unmerged_totals, month_nos, window_months), "windows"
            )
        )
    )
    expected = []
    for month_no in month_nos:
        first_day = last_day_of(month_no - window_months + 1).replace(day=1)
        last_day = last_day_of(month_no)
        columns = f"DATE '{last_day}' AS {FEATURE_SET_COLUMN}, card_code, {', '.join(FEATURES)}"
        rebuild_sql = build_period_profiles_sql(str(first_day), str(last_day))
        expected += run_duckdb_query(
            tangled_dir, f"WITH {LINES_CTE} SELECT {columns} FROM ({rebuild_sql})"
        )
    assert len(expected) > 50
    assert_same_rows(actual, expected)


def test_totals_are_not_duplicated_per_window(spark, tangled_dir):
    totals = staged(monthly_totals(read_clean_lines(spark, tangled_dir)), "totals")
    month_nos = TrailingWindows(36, date(2024, 1, 1), date(2030, 1, 1)).month_nos
    assert (
        totals.count()
        <= window_totals(totals, month_nos, 36).count()
        < 2 * totals.count()
    )


def test_segment_flows_track_downgrades_churn_and_reactivation(spark, tmp_path):
    purchases = [
        ("fading", "01/05", 100),
        ("fading", "03/05", 10),
        ("back", "01/31", 20),
        ("back", "05/01", 90),
    ]
    lines = [
        make_line(card, day, f"{day}/2025", sales) for card, day, sales in purchases
    ]
    for name in ("lines", "model"):
        (tmp_path / name).mkdir()
    history.build_monthly_card_totals(
        spark, write_tables(tmp_path / "lines", ticket_lines=lines), tmp_path / "totals"
    )
    model_dir = write_tables(tmp_path / "model", **make_spend_model({0: 100.0, 1: 0.0}))
    output_dir = tmp_path / "out"

    snapshots = monitoring.trailing_segments(
        spark, model_dir, output_dir, SPRING_WINDOWS, totals_store=tmp_path / "totals"
    )
    segments = snapshots.select(
        "card_code", "snapshot_date", "previous_cluster", "cluster_id"
    )
    assert sorted(map(tuple, segments.collect())) == [
        ("back", FEBRUARY, 1, 1),
        ("back", MAY, None, 0),
        ("fading", FEBRUARY, 0, 0),
        ("fading", MARCH, 0, 1),
        ("fading", APRIL, 1, 1),
    ]
    assert set(
        map(
            tuple,
            monitoring.segment_flows(
                spark, model_dir, SPRING_WINDOWS, output_dir
            ).collect(),
        )
    ) == {
        (MARCH, 0, 1, 1, 100.0, 10.0),
        (MARCH, 1, None, 1, 20.0, 0.0),
        (APRIL, 1, 1, 1, 10.0, 10.0),
        (MAY, 1, None, 1, 10.0, 0.0),
        (MAY, None, 0, 1, 0.0, 90.0),
    }
    for mismatched_windows in (
        TrailingWindows(3, FEBRUARY, MAY),
        TrailingWindows(2, FEBRUARY, date(2025, 6, 1)),
    ):
        with pytest.raises(DataError, match="for these windows"):
            monitoring.segment_flows(spark, model_dir, mismatched_windows, output_dir)


def test_drift_detects_shift_from_common_value_and_ignores_rounding(spark, tmp_path):
    profiles = [
        make_profile(f"c{n}", monetary=float(n), top_brand_share=1.0, pct_house=0.3333)
        for n in range(100)
    ]
    cards = read_table(
        spark, write_tables(tmp_path, card_profiles=profiles), "card_profiles"
    )
    baseline = cards.withColumn("cluster_id", F.lit(2**40))
    changes = {
        "snapshot_date": F.lit(MAY),
        "pct_house": F.lit(1 / 3),
        "frequency": F.lit(None).cast("double"),
        "top_brand_share": F.when(F.col("monetary") < 50, 0.5).otherwise(1.0),
        "cluster_id": F.when(F.col("monetary") < 5, -3).otherwise(2**40),
    }
    counts = staged(drift.bin_counts(baseline, baseline.withColumns(changes)), "bins")
    results = collect_by_key(drift.compute_stability_index(counts), "measure")

    def expected_psi(shifted_share):
        return (shifted_share - 0.005) * math.log(
            shifted_share / 0.005
        ) - shifted_share * math.log(1 - shifted_share)

    shifts = {
        name: (row["stability_index"], row["verdict"])
        for name, row in results.items()
        if row["stability_index"]
    }
    assert len(results) == 26 and shifts == {
        "top_brand_share": (pytest.approx(expected_psi(0.5)), "drifted"),
        "segment": (pytest.approx(expected_psi(0.05)), "shifting"),
    }
    assert (
        results["top_brand_share"]["baseline_mean"],
        results["top_brand_share"]["mean"],
    ) == (1.0, 0.75)
    assert drift.compute_stability_index(
        counts.dropna(subset="snapshot_date")
    ).isEmpty()


def test_binning_ignores_rounding_error_when_decile_falls_between_values(
    spark, tmp_path
):
    # With interpolation, the third decile would be 0.10006 and its lower bound would equal the first card's value.
    profiles = [make_profile("a", pct_house=0.1), make_profile("b", pct_house=0.1002)]
    cards = read_table(
        spark, write_tables(tmp_path, card_profiles=profiles), "card_profiles"
    )
    baseline = cards.withColumn("cluster_id", F.lit(0))
    lower, higher = (
        baseline.withColumns(
            {"snapshot_date": F.lit(day), "pct_house": F.col("pct_house") + error}
        )
        for day, error in ((APRIL, -1e-12), (MAY, 1e-12))
    )
    results = drift.compute_stability_index(
        staged(drift.bin_counts(baseline, lower.union(higher)), "bins")
    )
    assert {row["stability_index"] for row in collect_rows(results)} == {0.0}


def run_forecast(spark, transitions, windows, months_ahead):
    schema = "snapshot_date date, from_cluster long, to_cluster long, n_cards long"
    observed_flows = create_small_dataframe(spark, transitions, schema).withColumn(
        "spend_after", F.col("n_cards") * 10.0
    )
    return collect_by_key(
        flows.forecast_segments(observed_flows, windows.month_nos, months_ahead),
        "months_ahead",
        "cluster_id",
    )


def test_forecast_is_exact_for_constant_transition_rates(spark):
    # Each month segment 4 retains 50%, loses 25% to segment 7 and 25% to churn, and gains 8 cards; 7 retains 100%.
    april = [(4, 4, 40), (4, 7, 20), (4, None, 20), (None, 4, 8)]
    may = [(4, 4, 24), (4, 7, 12), (4, None, 12), (None, 4, 8), (7, 7, 20)]
    transitions = [(APRIL, *transition) for transition in april] + [
        (MAY, *transition) for transition in may
    ]
    forecast = run_forecast(spark, transitions, TrailingWindows(2, MARCH, MAY), 2)
    sizes = {key: row["n_cards"] for key, row in forecast.items()}
    assert sizes == {
        (0, 4): 32,
        (0, 7): 32,
        (1, 4): 24,
        (1, 7): 40,
        (2, 4): 20,
        (2, 7): 46,
    }
    assert {row["holdout_error_pct"] for row in forecast.values()} == {0.0}
    assert (forecast[2, 7]["snapshot_date"], forecast[2, 7]["spend"]) == (
        date(2025, 7, 31),
        460.0,
    )


def test_holdout_month_does_not_leak_into_its_own_forecast(spark):
    transitions = [(APRIL, 1, 1, 10), (MAY, 1, 1, 5), (MAY, 1, None, 5)]
    assert (
        run_forecast(spark, transitions, TrailingWindows(2, MARCH, MAY), 0)[0, 1][
            "holdout_error_pct"
        ]
        == 100.0
    )
    assert (
        run_forecast(spark, transitions[1:], TrailingWindows(2, APRIL, MAY), 0)[0, 1][
            "holdout_error_pct"
        ]
        is None
    )


def test_invalid_window_and_forecast_settings_are_rejected(spark, tmp_path):
    for args in ((0, MARCH, MAY), (9, MAY, MARCH)):
        with pytest.raises(SettingsError):
            TrailingWindows(*args)
    with pytest.raises(SettingsError):
        monitoring.forecast_segment_sizes(spark, tmp_path, TrailingWindows(9, MAY, MAY))
