"""Tests for the end-to-end pipeline and resuming interrupted runs."""

import shutil

import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_duckdb_query,
)
from tillwise.errors import DataError
from tillwise.plans import end_to_end
from tillwise.plans.end_to_end import segmentation_end_to_end
from tillwise.plans.features_sql import FEATURE_STORE_SQL
from tillwise.plans.replay_sql import (
    MERGED_PROFILES_SQL,
    MIGRATION_EVENTS_SQL,
    NUMBERED_EVENTS_SQL,
)
from tillwise.plans.value_sql import CARD_LIFETIME_VALUE_SQL
from tillwise.schemas import EVENT_COLUMNS
from tillwise.sources.stages import Stage, run_stages
from tillwise.sources.tables import read_table

SUMMARY_SQL = f"""
SELECT card_code, card_profiles.monetary AS train_monetary, clv, n_replayed, merged.monetary AS final_monetary,
    initial_cluster, cluster_id AS final_cluster, coalesce(n, 0) AS n_migrations
FROM ({MERGED_PROFILES_SQL}) merged LEFT JOIN card_profiles USING (card_code)
    LEFT JOIN ({CARD_LIFETIME_VALUE_SQL}) USING (card_code)
    LEFT JOIN (SELECT card_code, count(from_cluster) AS n FROM ({MIGRATION_EVENTS_SQL}) GROUP BY ALL) USING (card_code)
"""


def test_interrupted_run_resumes_and_matches_individual_jobs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    data_dir.mkdir()
    shutil.copy(awkward_dir / "ticket_lines.parquet", data_dir)

    def simulate_failure(*_):
        raise RuntimeError("stopped halfway")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped halfway"
    ):
        patch.setattr(end_to_end, "card_outcomes", simulate_failure)
        segmentation_end_to_end(spark, data_dir, output_dir)
    model_files = sorted((output_dir / "model").rglob("*"))
    summary = collect_rows(segmentation_end_to_end(spark, data_dir, output_dir))
    assert sorted((output_dir / "model").rglob("*")) == model_files

    all_files = sorted(output_dir.rglob("*"))
    assert_same_rows(
        collect_rows(segmentation_end_to_end(spark, data_dir, output_dir)), summary
    )
    assert sorted(output_dir.rglob("*")) == all_files

    train_sql = f"SELECT * EXCLUDE (feature_set) FROM ({FEATURE_STORE_SQL}) WHERE feature_set = 'train'"
    train_profiles = collect_rows(read_table(spark, output_dir, "train_profiles"))
    assert_same_rows(train_profiles, run_duckdb_query(data_dir, train_sql))
    assert collect_by_key(read_table(spark, output_dir, "business_kpis"), "segment")[
        "global"
    ]["n_cards"] == len(train_profiles)
    shutil.copytree(output_dir / "model", data_dir, dirs_exist_ok=True)
    shutil.copytree(
        output_dir / "train_profiles.parquet", data_dir / "card_profiles.parquet"
    )
    events_df = read_table(spark, output_dir, "migration_events").select(
        "event_no", *EVENT_COLUMNS
    )
    assert_same_rows(
        collect_rows(events_df), run_duckdb_query(data_dir, NUMBERED_EVENTS_SQL)
    )
    assert_same_rows(summary, run_duckdb_query(data_dir, SUMMARY_SQL))


def test_stages_rerun_only_on_changed_fingerprint_or_incomplete_output(spark, tmp_path):
    def run_pipeline(fingerprint):
        executed_stages = []

        def make_stage(name):
            def write_output():
                executed_stages.append(name)
                (tmp_path / name).mkdir(exist_ok=True)
                (tmp_path / name / "_SUCCESS").touch()

            return Stage(name, write_output, [str(tmp_path / name)])

        run_stages(
            spark,
            [make_stage(name) for name in "abc"],
            str(tmp_path / "stages"),
            fingerprint,
        )
        return "".join(executed_stages)

    assert (
        run_pipeline("monday"),
        run_pipeline("monday"),
        run_pipeline("tuesday"),
    ) == ("abc", "", "abc")
    (tmp_path / "b" / "_SUCCESS").unlink()
    assert run_pipeline("tuesday") == "bc"


def test_run_fails_when_stage_writes_no_output(spark, tmp_path):
    with pytest.raises(DataError, match="ended without these outputs"):
        run_stages(
            spark,
            [Stage("idle", lambda: None, [str(tmp_path / "table")])],
            str(tmp_path),
            "basis",
        )
