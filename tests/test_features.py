"""Tests for card features and seasonality indices, using small cases with hand-calculated results."""

from datetime import date

import pytest

from tests.support import assert_same_rows, collect_by_key, collect_rows
from tests.tables import make_line, write_tables
from tillwise.errors import DataError
from tillwise.plans import features
from tillwise.settings import SplitCalendar
from tillwise.sources.storage import read_report
from tillwise.sources.tables import read_table


def collect_features_by_card(df, *columns):
    return {
        card: tuple(row[name] for name in columns)
        for card, row in collect_by_key(df, "card_code").items()
    }


def test_lines_without_ticket_id_count_toward_monetary_but_not_baskets(spark, tmp_path):
    lines = [
        make_line("a", "t1", "9/1/2025", 10, 2),
        make_line("a", "t1", "9/2/2025", 30),
        make_line("a", None, "10/2/2025", 60, 3),
        make_line("b", "t1", "9/30/2025", 0, 5),
        make_line("c", "", "9/29/2025", 8),
    ]
    result = features.rfm_features(spark, write_tables(tmp_path, ticket_lines=lines))
    assert collect_features_by_card(
        result, "recency_days", "frequency", "monetary", "avg_basket", "discount_ratio"
    ) == {
        "a": (-2, 1, 100.0, 40.0, 0.05),
        "b": (0, 1, 0.0, 0.0, 0.0),
        "c": (1, 0, 8.0, None, 0.0),
    }


def test_zero_spend_brands_are_counted_but_do_not_affect_entropy(spark, tmp_path):
    spend = {"even": [50, 25, 25], "one_paid": [0.7, 0], "unpaid": [0, 0]}
    lines = [
        make_line(card, "t", "1/1/2025", sales, brand=str(i))
        for card in spend
        for i, sales in enumerate(spend[card])
    ]
    result = features.diversity_features(
        spark, write_tables(tmp_path, ticket_lines=lines)
    )
    assert collect_features_by_card(
        result, "unique_brands", "brand_entropy", "top_brand_share", "icb_score"
    ) == {
        "even": (3, pytest.approx(1.5), 0.5, 70.0),
        "one_paid": (2, 0.0, 1.0, 20.0),
        "unpaid": (2, 0.0, 0.0, 20.0),
    }


def test_temporal_features_count_same_day_tickets_and_skip_inactive_months(
    spark, tmp_path
):
    visits = {
        "gaps": [("1/1/2025", 5), ("1/1/2025", 5), ("1/31/2025", 5)],
        "rising": [("1/1/2025", 10), ("2/1/2025", 20), ("6/1/2025", 30)],
        "flat": [("1/1/2024", 0.1), ("1/1/2025", 0.1), ("1/2/2026", 0.1)],
        "once": [("1/1/2025", 5)],
    }
    lines = [
        make_line(card, f"t{i}", *visit)
        for card in visits
        for i, visit in enumerate(visits[card])
    ]
    result = features.temporal_features(
        spark, write_tables(tmp_path, ticket_lines=lines)
    )
    assert collect_features_by_card(result, *result.columns[1:]) == {
        "gaps": (30, 15.0, 15.0, 0.0),
        "rising": (151, 75.5, 44.5, 10.0),
        "flat": (732, 366.0, 0.0, 0.0),
        "once": (0, 0.0, 0.0, 0.0),
    }


def test_latest_attributes_are_resolved_per_column_in_export_order(spark, tmp_path):
    lines = [
        make_line(
            "a", "t1", "9/1/2025", gender=1, age_category="15-24", loyalty_status="OPAL"
        ),
        make_line(
            "a", "t2", "1/1/2025", gender=99999, age_category="", loyalty_status="PEARL"
        ),
    ]
    result = features.latest_card_attributes(
        spark, write_tables(tmp_path, ticket_lines=lines)
    )
    assert collect_features_by_card(
        result, "gender", "age_category", "loyalty_status"
    ) == {"a": (1, "Unknown", "PEARL")}


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        ([10, 100, 1000], [0.3, 0.3, 1000 / 370]),
        ([0, 0, 0], [1, 1, 1]),
        ([], [1, 1, 1]),
    ],
)
def test_seasonality_index_is_clipped_and_defaults_to_one(
    spark, tmp_path, totals, expected
):
    lines = [
        make_line(None, None, f"{month}/1/2025", total)
        for month, total in enumerate(totals, start=1)
    ]
    index = collect_by_key(
        features.seasonality_index(spark, write_tables(tmp_path, ticket_lines=lines)),
        "month_no",
    )
    assert [index[month]["season_index"] for month in range(1, 13)] == pytest.approx(
        expected + [1] * 9
    )


def test_feature_job_uses_split_calendar_and_excludes_holdout_from_training(
    spark, tmp_path
):
    calendar = SplitCalendar(split_date=date(2025, 3, 1), as_of=date(2025, 3, 1))
    output_dir = tmp_path / "out"
    train_lines = [
        make_line("a", "t", "2/28/2025", brand="X"),
        make_line("b", "u", "1/5/2025", brand="Y"),
    ]
    holdout_lines = [
        make_line("a", "t", "3/1/2025", 500, brand="Z", gender=1),
        make_line("c", "v", "4/1/2025"),
    ]
    train_rows_by_run = []
    for lines in (train_lines, train_lines + holdout_lines):
        store_df = features.build_feature_store(
            spark, write_tables(tmp_path, ticket_lines=lines), output_dir, calendar
        )
        train_rows_by_run.append(collect_rows(store_df.filter("feature_set = 'train'")))
    assert_same_rows(*train_rows_by_run)
    assert collect_features_by_card(
        read_table(spark, output_dir, "train_profiles"), "recency_days", "monetary"
    )["a"] == (1.0, 10.0)
    assert collect_features_by_card(
        read_table(spark, output_dir, "full_profiles"), "recency_days", "monetary"
    )["a"] == (0.0, 510.0)
    assert set(
        collect_by_key(read_table(spark, output_dir, "held_back_lines"), "row_no")
    ) == {3, 4}


def test_feature_job_rejects_empty_input(spark, tmp_path):
    with pytest.raises(DataError, match="min_rows"):
        features.build_feature_store(spark, write_tables(tmp_path, ticket_lines=[]))


def test_seasonal_jobs_report_adjustment_metrics(spark, tmp_path):
    write_tables(
        tmp_path,
        ticket_lines=[
            make_line("a", "t", "1/1/2025", 10, 3),
            make_line(None, "u", "12/1/2025", 190),
        ],
    )
    corrected_df = features.build_corrected_feature_store(spark, tmp_path, tmp_path)
    assert collect_features_by_card(corrected_df, "monetary", "discount_ratio") == {
        "a": pytest.approx((10 / 0.3, 0.3))
    }
    assert read_table(spark, tmp_path, "seasonality_index").count() == 12
    assert read_report(spark, tmp_path, "correction_report") == {
        "n_cards": 1,
        "mean_seasonality_weight": 0.3,
    }

    adjusted_df = features.seasonally_adjusted_lines(spark, tmp_path, tmp_path)
    assert collect_features_by_card(adjusted_df, "seasonality_weight") == {
        "a": (0.3,),
        None: (None,),
    }
    assert read_report(spark, tmp_path, "adjustment_report") == pytest.approx(
        {"sales_before": 200, "sales_after": 400 / 3, "change_pct": -100 / 3}
    )
