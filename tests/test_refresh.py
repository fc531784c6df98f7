"""Monthly snapshots and the incrementally refreshed feature store match a full rebuild of the profiles."""

from datetime import date

import pytest

from tests.support import assert_same_rows, collect_by_key, collect_rows
from tests.tables import make_line, make_spend_model, write_tables
from tillwise.operators.features import build_card_features
from tillwise.plans.history import build_monthly_card_totals
from tillwise.plans.ingest import read_clean_lines
from tillwise.plans.refresh import (
    backfill_monthly_segments,
    refresh_features_from_exports,
)
from tillwise.schemas import FEATURES
from tillwise.settings import DEFAULT_CALENDAR
from tillwise.sources.feature_store import FeatureStore
from tillwise.sources.tables import read_table

THREE_TIER_MODEL = make_spend_model({0: 1000.0, 1: 100.0, 2: 0.0})
JANUARY = date(2025, 1, 31)
MARCH = date(2025, 3, 31)
NEXT_JANUARY = date(2026, 1, 31)
LINES = [
    make_line("a", "t1", "1/31/2025", 40, brand="A"),
    make_line("a", "t1", "3/1/2025", 40, brand="B"),
    make_line("b", "t2", "3/2/2025", 10, brand="A"),
    make_line("b", "t3", "1/5/2026", 900, brand="A"),
]


def assert_matches_full_rebuild(spark, profiles, folder, lines, as_of):
    expected = build_card_features(
        read_clean_lines(spark, write_tables(folder, ticket_lines=lines)), as_of
    )
    assert_same_rows(
        *(
            collect_rows(df.select("card_code", *FEATURES))
            for df in (profiles, expected)
        )
    )


def test_snapshots_are_point_in_time_and_overwritten_by_month(spark, tmp_path):
    def collect_snapshot_rows(snapshots):
        columns = (
            "snapshot_date",
            "card_code",
            "monetary",
            "recency_days",
            "icb_score",
        )
        return sorted(
            snapshots.select(*columns, "previous_cluster", "cluster_id").collect()
        )

    write_tables(tmp_path, ticket_lines=LINES, **THREE_TIER_MODEL)
    snapshots = backfill_monthly_segments(spark, tmp_path, tmp_path / "out")
    expected = [
        (JANUARY, "a", 40, 0, 30, None, 2),
        (MARCH, "a", 80, 30, pytest.approx(70), 2, 1),
        (MARCH, "b", 10, 29, 15, None, 2),
        (NEXT_JANUARY, "a", 80, 336, pytest.approx(70), 1, 1),
        (NEXT_JANUARY, "b", 910, 26, 15, 2, 0),
    ]
    assert collect_snapshot_rows(snapshots) == expected
    assert_matches_full_rebuild(
        spark,
        snapshots.filter(f"snapshot_date = '{MARCH}'"),
        tmp_path / "fresh",
        LINES[:3],
        MARCH,
    )

    write_tables(tmp_path, **make_spend_model({7: 40.0, 8: 80.0}))
    expected[1:3] = [
        (MARCH, "a", 80, 30, pytest.approx(70), 7, 8),
        (MARCH, "b", 10, 29, 15, None, 7),
    ]
    backfill_monthly_segments(
        spark, tmp_path, tmp_path / "out", date(2025, 3, 9), date(2025, 3, 1)
    )
    assert (
        collect_snapshot_rows(read_table(spark, tmp_path / "out", "monthly_segments"))
        == expected
    )


def test_files_are_ingested_exactly_once_across_runs_and_failures(
    spark, tmp_path, monkeypatch
):
    header = "card_code,ticket_id,transaction_date,sales_eur,brand,quantity,channel"
    exports_dir = tmp_path / "exports"
    write_tables(tmp_path, ticket_lines=LINES, **THREE_TIER_MODEL)
    exports_dir.mkdir()
    (exports_dir / "may.csv").write_text(
        f"{header}\n a,t1,5/1/2025,700,C,1,STORE\n,t9,5/1/2025,5\n"
    )
    (exports_dir / "broken.csv").write_text("card_code\nb\n")

    def run_refresh():
        return refresh_features_from_exports(
            spark, tmp_path, tmp_path / "out", exports_dir
        )

    def fail_commit(*_):
        raise RuntimeError("stopped halfway")

    run_refresh()
    (exports_dir / "april.csv").write_text(f"{header}\nnew,t4,4/1/2025,60,A,1,STORE\n")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped halfway"
    ):
        patch.setattr(FeatureStore, "commit", fail_commit)
        run_refresh()
    profiles = run_refresh()

    changes = profiles.select(
        "card_code", "n_added_lines", "change_kind", "previous_cluster", "cluster_id"
    ).collect()
    assert sorted(changes) == [
        ("a", 1, "updated", 1, 0),
        ("b", 0, "carried_over", 0, 0),
        ("new", 1, "inserted", None, 1),
    ]
    added_lines = [
        make_line("a", "t1", "5/1/2025", 700, brand="C"),
        make_line("new", "t4", "4/1/2025", 60, brand="A"),
    ]
    assert_matches_full_rebuild(
        spark, profiles, tmp_path / "fresh", LINES + added_lines, DEFAULT_CALENDAR.as_of
    )
    quarantine = FeatureStore(spark, f"{tmp_path}/out/feature_store").read(
        "quarantine", 2
    )
    assert list(
        collect_by_key(quarantine.select("file_name").distinct(), "file_name")
    ) == ["broken.csv"]


def test_reused_file_name_is_ingested_only_with_new_content(spark, tmp_path):
    write_tables(tmp_path, ticket_lines=LINES, **THREE_TIER_MODEL)
    spend_totals = []
    for batch, sales in (("january", 10), ("february", 20), ("again", 10)):
        (tmp_path / batch).mkdir()
        records = [
            "card_code,ticket_id,transaction_date,sales_eur",
            f"new,t,5/1/2025,{sales}",
        ]
        (tmp_path / batch / "export.csv").write_text("\n".join(records))
        profiles = refresh_features_from_exports(
            spark, tmp_path, tmp_path / "out", tmp_path / batch
        )
        spend_totals.append(collect_by_key(profiles, "card_code")["new"]["monetary"])
    assert spend_totals == [10, 30, 30]


def test_backfill_from_totals_store_does_not_require_ticket_lines(spark, tmp_path):
    build_monthly_card_totals(
        spark, write_tables(tmp_path / "lines", ticket_lines=LINES), tmp_path / "store"
    )
    model_dir = write_tables(tmp_path / "model", **THREE_TIER_MODEL)
    snapshot = backfill_monthly_segments(
        spark, model_dir, None, MARCH, MARCH, totals_store=tmp_path / "store"
    )
    assert_matches_full_rebuild(spark, snapshot, tmp_path / "fresh", LINES[:3], MARCH)
