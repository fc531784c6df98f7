"""Tests for the accuracy of approximate aggregates and for edge cases in the descriptive reports."""

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import read_features
from tests.sql_cases import SQL_BY_QUERY
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_duckdb_query,
)
from tests.tables import make_line, make_profile, write_tables
from tillwise.plans import exploration
from tillwise.plans.ingest import read_clean_lines
from tillwise.sources.tables import read_table


@pytest.mark.parametrize("tables", ["awkward_dir", "larger_dir"])
def test_approx_brand_reach_is_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    columns = (
        "brand",
        "card_code",
        "ticket_id",
        "date_format(transaction_date, 'yyyy-MM') AS period",
    )
    lines = read_clean_lines(spark, folder).selectExpr(*columns).toArrow().to_pandas()
    groups = pd.concat([lines, lines.assign(period="all")]).groupby(["brand", "period"])
    reach = (
        exploration.approx_brand_reach(spark, folder)
        .toPandas()
        .set_index(["brand", "period"])
        .sort_index()
    )
    assert reach.n_lines.to_dict() == groups.size().to_dict()
    for estimate, exact in (
        (reach.approx_cards, groups.card_code),
        (reach.approx_tickets, groups.ticket_id),
    ):
        exact = exact.nunique()
        assert (
            (estimate - exact).abs() <= np.maximum(0.05 * exact, 2) * (exact > 0)
        ).all()


@pytest.mark.parametrize("tables", ["awkward_dir", "larger_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    folder = request.getfixturevalue(tables)
    features = read_features(folder)
    estimates = collect_rows(exploration.approx_feature_quantiles(spark, folder))
    assert len(estimates) == 125
    for row in estimates:
        values = features[row["feature"]].dropna()
        level = row["level_pct"] / 100
        assert row["n_values"] == len(values)
        if values.empty:
            assert row["estimate"] is None
            continue
        assert (values == row["estimate"]).any()
        assert (values < row["estimate"]).sum() <= (level + 0.001) * len(values) + 1
        assert (values <= row["estimate"]).sum() >= (level - 0.001) * len(values) - 1


def test_report_sections_match_individual_reports_and_are_overwritten_on_rerun(
    spark, sample_dir, awkward_dir, tmp_path
):
    exploration.exploration_report(spark, sample_dir, tmp_path)
    sections = collect_by_key(
        exploration.exploration_report(spark, awkward_dir, tmp_path), "section"
    )
    assert len(sections) == 13 and sections["premium_brands"]["n_rows"] == 0
    for section in sections:
        expected = run_duckdb_query(
            awkward_dir, SQL_BY_QUERY[getattr(exploration, section)]
        )
        assert_same_rows(collect_rows(read_table(spark, tmp_path, section)), expected)


def test_ranking_ignores_floating_point_error_and_breaks_ties_by_name(spark, tmp_path):
    lines = [
        make_line("a", "t", "1/1/2025", sales, axe=axe)
        for axe, sales in [("b", 0.1), ("b", 0.2), ("a", 0.3)]
    ]
    ranks = collect_by_key(
        exploration.axe_summary(spark, write_tables(tmp_path, ticket_lines=lines)),
        "rank_no",
    )
    assert (ranks[1]["axe"], ranks[2]["axe"]) == ("a", "b")


def test_premium_brands_require_at_least_100_buyers(spark, tmp_path):
    brand_specs = {"rare": (99, 500), "dear": (100, 50), "cheap": (120, 5)}
    lines = [
        make_line(str(card), f"{brand}{card}", "1/1/2025", price, brand=brand)
        for brand, (n_cards, price) in brand_specs.items()
        for card in range(n_cards)
    ]
    brands = collect_rows(
        exploration.premium_brands(spark, write_tables(tmp_path, ticket_lines=lines))
    )
    assert {row["brand"]: row["rank_no"] for row in brands} == {"dear": 1, "cheap": 2}
    assert brands[0]["overall_basket"] == pytest.approx(
        (99 * 500 + 100 * 50 + 120 * 5) / 319
    )


def test_histograms_handle_constant_feature_and_two_cards(spark, tmp_path):
    write_tables(
        tmp_path,
        card_profiles=[
            make_profile("a", frequency=3.0),
            make_profile("b", frequency=3.0, monetary=100.0),
        ],
    )
    bins = collect_by_key(
        exploration.kpi_histograms(spark, tmp_path), "feature", "bin_no"
    )
    assert len(bins) == 240
    assert bins["frequency", 0]["n_cards"] == 2
    assert [
        bins["monetary", 59][name] for name in ("n_cards", "bin_end", "capped_median")
    ] == [1, 99.0, 49.5]


def test_correlations_are_numerically_stable_with_large_offset(spark, tmp_path):
    profiles = [
        make_profile(str(x), monetary=1e9 + x, frequency=float(x * x), avg_basket=0.1)
        for x in range(30)
    ]
    correlations_df = exploration.feature_correlations(
        spark, write_tables(tmp_path, card_profiles=profiles)
    )
    (row,) = collect_rows(correlations_df.where("r IS NOT NULL"))
    assert (row["feature_a"], row["feature_b"], row["top_rank"]) == (
        "frequency",
        "monetary",
        1,
    )
    assert row["r"] == pytest.approx(
        np.corrcoef(np.arange(30), np.arange(30) ** 2)[0, 1], rel=1e-9
    )


def test_linear_fit_is_skipped_with_only_ten_cards(spark, tmp_path):
    profiles = [
        make_profile(str(x), icb_score=float(x), monetary=2.0 * x) for x in range(10)
    ]
    fit = exploration.curiosity_spend_fit(
        spark, write_tables(tmp_path, card_profiles=profiles)
    ).first()
    assert (fit.slope, fit.intercept, fit.r) == (None, None, pytest.approx(1))
