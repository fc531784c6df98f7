"""Jobs on monthly totals shuffle their rows once by card, and hot keys stay distributed to avoid skew."""

import re
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, get_physical_plan, collect_rows
from tests.tables import make_line, make_profile, make_spend_model, write_tables
from tillwise.operators.partitioning import ByCard
from tillwise.operators.rollup import month_end_features
from tillwise.operators.totals import ITEM_KEY, monthly_totals
from tillwise.plans import features, history, monitoring, refresh
from tillwise.plans.ingest import read_clean_lines


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a skewed dataset with a year of ticket lines, a third of which belong to one card."""
    lines = [
        make_line(
            f"c{i % 50}" if i % 3 else "walk-in",
            f"t{i % 70}",
            f"{i % 12 + 1}/5/2025",
            i,
            brand=f"b{i % 7}",
        )
        for i in range(300)
    ]
    tables = {
        "ticket_lines": lines,
        "card_profiles": [make_profile("c1")],
        **make_spend_model({0: 900.0, 1: 0.0}),
    }
    return write_tables(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture
def shuffles(monkeypatch):
    """For each Parquet write, record the keys of every planned shuffle whose input includes card_code."""
    shuffle_keys = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        exchanges = re.findall(
            r"\) Exchange\nInput (.*)\nArguments: \w+partitioning(.*)",
            get_physical_plan(writer._df),
        )
        shuffle_keys.extend(
            re.findall(r"(\w+)#", keys)
            for columns, keys in exchanges
            if "card_code" in columns
        )
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffle_keys


def test_hot_card_skips_repartition_without_changing_features(spark, shop):
    def build_snapshots(lines):
        return month_end_features(
            monthly_totals(lines), [date(2025, month, 1) for month in range(1, 13)]
        )

    lines = read_clean_lines(spark, shop)
    partitioned = ByCard.of(lines, rows_per_task=20)
    assert partitioned.hot.select("card_code").distinct().collect() == [("walk-in",)]
    assert (
        "Exchange" not in get_physical_plan(partitioned.hot)
        and partitioned.ordinary.rdd.getNumPartitions() >= 15
    )
    assert_same_rows(
        collect_rows(partitioned.apply(build_snapshots)),
        collect_rows(build_snapshots(lines)),
    )


def test_backfill_shuffles_lines_and_snapshots_once_each(spark, shop, shuffles):
    refresh.backfill_monthly_segments(spark, shop)
    assert shuffles == [["card_code"]] * 2


def test_monthly_totals_job_shuffles_lines_and_totals_once_each(spark, shop, shuffles):
    history.build_monthly_card_totals(spark, shop)
    assert shuffles == [["card_code"], list(ITEM_KEY)]


def test_trailing_segments_shuffle_lines_and_snapshots_once_each(spark, shop, shuffles):
    monitoring.trailing_segments(spark, shop)
    assert shuffles == [["card_code"]] * 2


def test_period_profiles_shuffle_stored_totals_once(spark, shop, tmp_path, shuffles):
    history.build_monthly_card_totals(spark, shop, tmp_path)
    shuffles.clear()
    history.period_profiles(spark, tmp_path).write.parquet(str(tmp_path / "profiles"))
    assert shuffles == [["card_code"]]


def test_forecast_does_not_shuffle_totals(spark, shop, shuffles):
    monitoring.forecast_segment_sizes(spark, shop)
    assert shuffles == [["card_code"]] * 2


def test_flows_do_not_shuffle_totals(spark, shop, shuffles):
    monitoring.segment_flows(spark, shop)
    assert shuffles == [["card_code"]] * 2


def test_drift_does_not_shuffle_totals(spark, shop, shuffles):
    monitoring.feature_drift(spark, shop)
    assert shuffles == [["card_code"]] * 2


def test_refresh_shuffles_only_by_card_regardless_of_broadcast_threshold(
    spark, shop, tmp_path, shuffles, monkeypatch
):
    records = [
        "card_code,ticket_id,transaction_date,sales_eur",
        "c1,t1,5/1/2025,700",
        "new,t2,5/2/2025,5",
    ]
    (tmp_path / "export.csv").write_text("\n".join(records))
    expected = collect_rows(
        refresh.refresh_features_from_exports(spark, shop, None, tmp_path)
    )
    monkeypatch.setattr(refresh, "MAX_BROADCAST_CARDS", 1)
    assert_same_rows(
        collect_rows(
            refresh.refresh_features_from_exports(spark, shop, None, tmp_path)
        ),
        expected,
    )
    assert {tuple(keys) for keys in shuffles if "card_code" in keys} == {("card_code",)}


def test_feature_job_does_not_shuffle_totals(spark, shop, shuffles):
    features.build_feature_store(spark, shop)
    assert shuffles and all(
        set(keys) <= {"feature_set", "card_code"} for keys in shuffles
    )


def assert_staged_windows_clustered_by_card(spark, data_dir, monkeypatch, query):
    """Assert that each card's staged windows are contiguous; they are similar but only compress well when adjacent."""
    tables, original_staged = {}, monitoring.staged
    monkeypatch.setattr(
        monitoring,
        "staged",
        lambda df, label: tables.setdefault(label, original_staged(df, label)),
    )
    query(spark, data_dir)
    card_codes = [row.card_code for row in tables["trailing-profiles"].collect()]
    assert len(list(groupby(card_codes))) == len(set(card_codes)) < len(card_codes)


def test_forecast_clusters_staged_windows_by_card(spark, shop, monkeypatch):
    assert_staged_windows_clustered_by_card(
        spark, shop, monkeypatch, monitoring.forecast_segment_sizes
    )


def test_flows_cluster_staged_windows_by_card(spark, shop, monkeypatch):
    assert_staged_windows_clustered_by_card(
        spark, shop, monkeypatch, monitoring.segment_flows
    )


def test_drift_clusters_staged_windows_by_card(spark, shop, monkeypatch):
    assert_staged_windows_clustered_by_card(
        spark, shop, monkeypatch, monitoring.feature_drift
    )
