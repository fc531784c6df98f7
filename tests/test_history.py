"""Tests that stored totals and card sets match a full recompute, and that warning signals respect exact thresholds."""

import random
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_rows,
    spark_settings,
    run_duckdb_query,
)
from tests.tables import make_line, make_profile, write_tables
from tillwise.errors import DataError, SettingsError
from tillwise.operators import card_sets
from tillwise.operators.features import FEATURE_SET_COLUMN, build_card_features
from tillwise.operators.rollup import month_end_features, profiles_through
from tillwise.operators.totals import (
    filter_items_bought_since,
    merge_totals_since,
    monthly_totals,
    collect_months,
)
from tillwise.plans import history
from tillwise.plans.features_sql import PERIOD_PROFILES_SQL
from tillwise.plans.history_sql import MONTHLY_TOTALS_SQL, RETENTION_SQL
from tillwise.plans.ingest import read_clean_lines
from tillwise.schemas import FEATURES
from tillwise.settings import DEFAULT_VOCABULARY, RetailerVocabulary
from tillwise.sources.storage import read_report
from tillwise.sources.tables import staged
from tillwise.sources.totals_store import TotalsStore


def rebuild_profiles_from_lines(lines_df, feature_sets, as_of):
    """Compute profiles directly from ticket lines by exploding feature sets and keying on (feature set, card)."""
    exploded_df = lines_df.withColumn(
        FEATURE_SET_COLUMN, F.explode(feature_sets)
    ).withColumn("card_code", F.concat(FEATURE_SET_COLUMN, F.lit("|"), "card_code"))
    key_parts = F.split("card_code", r"\|", 2)
    return build_card_features(exploded_df, as_of).withColumns(
        {
            FEATURE_SET_COLUMN: key_parts[0],
            "card_code": key_parts[1],
            "icb_score": F.lit(0.0),
        }
    )


def test_deliveries_merge_exactly_once_in_any_order_despite_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    lines = pq.read_table(awkward_dir / "ticket_lines.parquet").to_pylist()
    store_dir = tmp_path / "store"
    random.Random(0).shuffle(lines)

    def ingest_delivery(offset):
        # Each delivery overwrites the previous input, so earlier lines cannot be read again.
        return history.build_monthly_card_totals(
            spark, write_tables(tmp_path, ticket_lines=lines[offset::3]), store_dir
        )

    def simulate_failure(*_):
        raise RuntimeError("stopped halfway")

    ingest_delivery(0)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped halfway"
    ):
        patch.setattr(TotalsStore, "_merge", simulate_failure)
        ingest_delivery(1)
    ingest_delivery(2)
    assert_same_rows(
        collect_rows(ingest_delivery(1)),
        run_duckdb_query(awkward_dir, MONTHLY_TOTALS_SQL),
    )
    assert read_report(spark, store_dir, "totals_report") == {"n_deliveries": 3}
    assert_same_rows(
        collect_rows(history.period_profiles(spark, store_dir)),
        run_duckdb_query(awkward_dir, PERIOD_PROFILES_SQL),
    )
    with pytest.raises(SettingsError, match="online_words"):
        history.build_monthly_card_totals(
            spark, tmp_path, store_dir, RetailerVocabulary(online_words=("app",))
        )
    with pytest.raises(DataError, match="no store"):
        history.look_up_monthly_totals(spark, tmp_path)


def test_late_data_preserves_earlier_partitions_and_lookups_prune_files(
    spark, tmp_path
):
    store_dir = tmp_path / "store"
    table_dir = tmp_path / "store" / "monthly_card_totals.parquet"
    lines = [
        make_line(f"c{card}", "t", f"{month}/5/2025")
        for card in range(400)
        for month in (1, 3)
    ]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history.build_monthly_card_totals(
            spark, write_tables(tmp_path, ticket_lines=lines), store_dir
        )
    january_files = sorted(table_dir.glob("sales_month=2025-01-01/*.parquet"))
    card_code_stats = [
        pq.read_metadata(path).row_group(0).column(0).statistics
        for path in january_files
    ]
    assert (
        len(card_code_stats) >= 4
        and sum(stats.min <= "c7" <= stats.max for stats in card_code_stats) <= 2
    )

    late_input_dir = write_tables(
        tmp_path, ticket_lines=[make_line("c7", None, "2/1/2025", 5)]
    )
    history.build_monthly_card_totals(spark, late_input_dir, store_dir)
    assert sorted(table_dir.glob("sales_month=2025-01-01/*.parquet")) == january_files
    totals_df = history.look_up_monthly_totals(
        spark, store_dir, " c7", date(2025, 2, 20)
    )
    assert sorted(
        row.sales_to_date for row in totals_df.collect() if row.dimension == "all"
    ) == [15, 25]
    assert re.search(
        r"PartitionFilters: .*sales_month.* >= 2025-02-01", get_physical_plan(totals_df)
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(card_code,c7\)", get_physical_plan(totals_df)
    )


def test_withdrawn_delivery_is_fully_rolled_back_despite_failure(
    spark, tmp_path, monkeypatch
):
    store_dir = tmp_path / "store"
    table_dir = tmp_path / "store" / "monthly_card_totals.parquet"
    valid_lines = [
        make_line("a", "t", "1/5/2025", 10),
        make_line("a", "t", "2/9/2025", 20),
        make_line("a", "u", "4/1/2025", 40),
    ]
    overpriced_lines = [
        make_line("a", "t", "2/1/2025", 9000),
        make_line("b", "v", "2/2/2025", 9000),
    ]
    misdated_lines = [make_line("a", "w", "3/3/2025", 5)]

    def ingest_delivery(lines):
        history.build_monthly_card_totals(
            spark, write_tables(tmp_path, ticket_lines=lines), store_dir
        )

    def assert_totals_match(lines):
        expected = run_duckdb_query(
            write_tables(tmp_path, ticket_lines=lines), MONTHLY_TOTALS_SQL
        )
        assert_same_rows(
            collect_rows(history.look_up_monthly_totals(spark, store_dir)), expected
        )

    def simulate_failure(*_, **__):
        raise RuntimeError("stopped halfway")

    for lines in (valid_lines, overpriced_lines, misdated_lines):
        ingest_delivery(lines)
    january_files = sorted(table_dir.glob("sales_month=2025-01-01/*.parquet"))
    deliveries_df = history.withdraw_delivery(spark, store_dir, 1).select(
        "delivery_no", "sales_eur", "is_in_force"
    )
    assert deliveries_df.collect() == [(0, 70, True), (1, 18_000, False), (2, 5, True)]
    assert sorted(table_dir.glob("sales_month=2025-01-01/*.parquet")) == january_files
    assert_totals_match(valid_lines + misdated_lines)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped halfway"
    ):
        patch.setattr(TotalsStore, "_write", simulate_failure)
        history.withdraw_delivery(spark, store_dir, 2)
    with pytest.raises(DataError, match="run again"):
        history.look_up_monthly_totals(spark, store_dir)
    history.withdraw_delivery(spark, store_dir, 2)
    assert_totals_match(valid_lines)
    with pytest.raises(DataError, match="no delivery 3"):
        history.withdraw_delivery(spark, store_dir, 3)

    history.withdraw_delivery(spark, store_dir, 0)
    assert_totals_match([])
    ingest_delivery(overpriced_lines)
    assert_totals_match(overpriced_lines)


def test_month_end_snapshots_match_full_recompute(spark, awkward_dir):
    lines_df = read_clean_lines(spark, awkward_dir)
    epoch = date(1970, 1, 1)
    months = collect_months(monthly_totals(lines_df))
    snapshots_df = month_end_features(monthly_totals(lines_df), months)
    assert (
        len(months) > 6
        and len(
            re.findall(
                r"^\(\d+\) Scan parquet", get_physical_plan(snapshots_df), re.MULTILINE
            )
        )
        == 1
    )

    month_ends = F.filter(
        F.transform(F.lit(months), F.last_day),
        lambda end: end >= F.col("transaction_date"),
    )
    expected_df = rebuild_profiles_from_lines(lines_df, month_ends, epoch).withColumn(
        FEATURE_SET_COLUMN, F.to_date(FEATURE_SET_COLUMN)
    )
    expected_df = expected_df.withColumn(
        "recency_days", F.col("recency_days") + F.unix_date(FEATURE_SET_COLUMN)
    )
    assert_same_rows(
        collect_rows(snapshots_df),
        collect_rows(expected_df.select(FEATURE_SET_COLUMN, "card_code", *FEATURES)),
    )


def test_profiles_with_mid_month_cutoffs_match_full_recompute(spark, awkward_dir):
    lines_df = read_clean_lines(spark, awkward_dir)
    as_of = date(2025, 9, 30)
    cutoff_dates = {
        "none": date(1990, 1, 1),
        "spring": date(2025, 4, 17),
        "autumn": date(2025, 10, 1),
    }
    actual_df = profiles_through(lines_df, cutoff_dates, as_of, DEFAULT_VOCABULARY)
    feature_sets = F.array(
        *(
            F.when(F.col("transaction_date") <= cutoff, name)
            for name, cutoff in cutoff_dates.items()
        )
    )
    expected_df = rebuild_profiles_from_lines(
        lines_df, F.array_compact(feature_sets), as_of
    )
    assert_same_rows(
        collect_rows(actual_df), collect_rows(expected_df.select(*actual_df.columns))
    )


def test_incremental_merge_filters_out_most_history_before_shuffle(spark, sample_dir):
    totals_df = staged(monthly_totals(read_clean_lines(spark, sample_dir)), "totals")
    december = date(2025, 12, 1)
    filtered_df = filter_items_bought_since(totals_df, december)
    is_old_ticket = (F.col("sales_month") < december) & (
        F.col("dimension") == "ticket_id"
    )
    assert (
        filtered_df.filter(is_old_ticket).count()
        < 0.03 * totals_df.filter(is_old_ticket).count()
    )
    assert_same_rows(
        collect_rows(merge_totals_since(filtered_df, december)),
        collect_rows(merge_totals_since(totals_df, december)),
    )


def test_retention_matches_sql_with_sparse_shards_and_from_stored_bitmaps(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(card_sets, "CARDS_PER_SHARD", 2)
    expected = run_duckdb_query(awkward_dir, RETENTION_SQL)
    march = date(2025, 3, 1)
    august = date(2025, 8, 1)
    assert_same_rows(
        collect_rows(history.monthly_card_retention(spark, awkward_dir, tmp_path)),
        expected,
    )
    expected_in_range = [
        row
        for row in expected
        if march <= row["from_month"] and row["to_month"] <= august
    ]
    assert expected_in_range
    assert_same_rows(
        collect_rows(history.look_up_retention(spark, tmp_path, march, august)),
        expected_in_range,
    )


def test_oversized_shard_has_no_card_index_collisions(spark):
    months = [date(2025, 1, 1), date(2026, 1, 1)]
    first_df, second_df = (
        spark.range(0, 120_000, step).selectExpr("string(id) AS card_code")
        for step in (2, 3)
    )
    lines_df = first_df.withColumn("transaction_date", F.lit(months[0])).union(
        second_df.withColumn("day", F.lit(months[1]))
    )
    cards_df = card_sets.numbered(
        card_sets.active_months(lines_df), n_cards=2 * card_sets.CARDS_PER_SHARD
    )
    retention_row = collect_by_key(
        card_sets.retention(card_sets.build_monthly_bitmaps(cards_df), months),
        "from_month",
        "to_month",
    )[tuple(months)]
    assert (retention_row["shared_cards"], retention_row["period_cards"]) == (
        first_df.intersect(second_df).count(),
        80_000,
    )


def test_warning_signals_at_threshold_boundaries(spark, tmp_path):
    def make_declining_spend_lines(card, last_day):
        return [
            make_line(card, None, day, sales)
            for day, sales in (("1/1/2025", 90), ("5/1/2025", 50), (last_day, 10))
        ]

    lines = [
        *make_declining_spend_lines("fading", "10/31/2025"),
        *make_declining_spend_lines("recent", "11/1/2025"),
        make_line("fading", "t", "1/1/2026"),
    ]
    for card, second_day in (
        ("quick", "12/2/2025"),
        ("dull", "12/31/2025"),
        ("steady", "12/1/2025"),
    ):
        lines += [make_line(card, "1", "12/1/2025"), make_line(card, "2", second_day)]
    for card, discount in (("bargains", 2.01), ("fair", 2)):
        lines += [
            make_line(card, "1", "1/1/2025", 10, discount),
            make_line(card, "gift", "2/1/2025", 0),
        ]
        lines += [
            make_line(card, ticket, "3/1/2025", channel="E-Store")
            for ticket in ("z", "a")
        ]
    scores = {"quick": 60.5, "dull": 60.0, "steady": 99.0}
    write_tables(
        tmp_path,
        ticket_lines=lines,
        card_profiles=[make_profile(c, icb_score=s) for c, s in scores.items()],
    )
    for _ in range(2):
        signals_df = history.early_warning_signals(spark, tmp_path, tmp_path / "out")
    assert sorted(tuple(map(str, row)) for row in signals_df.collect()) == [
        ("bargains", "first_online", "2025-03-01", "z", "2025-03-01"),
        ("bargains", "full_price", "2025-03-01", "z", "2025-03-08"),
        ("dull", "second_purchase", "2025-12-31", "2", "2025-12-31"),
        ("fading", "fading", "2025-12-31", "None", "2026-01-01"),
        ("fair", "first_online", "2025-03-01", "z", "2025-03-01"),
        ("quick", "accelerating", "2025-12-31", "None", "2026-01-03"),
        ("quick", "second_purchase", "2025-12-02", "2", "2025-12-02"),
        ("steady", "second_purchase", "2025-12-01", "2", "2025-12-01"),
    ]
