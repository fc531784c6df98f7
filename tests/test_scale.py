"""Test query plan and scratch directory properties that matter at cluster scale."""

import io
import pickle
import re
import sys
from datetime import date
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import get_physical_plan, spark_settings
from tests.tables import (
    make_line,
    make_profile,
    make_spend_model,
    write_file,
    write_tables,
)
from tillwise.errors import SettingsError
from tillwise.operators.bounded import MAX_BROADCAST_ROWS
from tillwise.operators.personas import build_card_records
from tillwise.operators.purchases import replayed_lines, ticket_totals
from tillwise.operators.rollup import profiles_through
from tillwise.plans import (
    exploration,
    features,
    migrations,
    modelling,
    personas,
    quality,
    replay,
    value,
)
from tillwise.plans.ingest import clean_ticket_lines, read_clean_lines
from tillwise.settings import DEFAULT_CALENDAR, DEFAULT_ECONOMICS, DEFAULT_VOCABULARY
from tillwise.sources.storage import read_report, new_scratch_dir, write_report
from tillwise.sources.tables import Inputs, read_lookup, read_table

PLANNED_REPORTS = [
    quality.canonical_card_codes,
    features.diversity_features,
    features.temporal_features,
    exploration.top_brands,
    exploration.geography_rankings,
    personas.segment_radar,
    personas.segment_legacy_crosstab,
    migrations.card_migration_history,
    migrations.crm_campaign_returns,
    replay.seasonality_effect_on_migrations,
    value.command_center_kpis,
]
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_task_share(df):
    partition_sizes = (
        df.selectExpr("spark_partition_id() AS task").toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("report", PLANNED_REPORTS, ids=lambda report: report.__name__)
def test_plans_have_no_cross_joins_or_python_udfs(spark, awkward_dir, report):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas",
        get_physical_plan(report(spark, awkward_dir)),
    )


def test_cleaning_prunes_columns_and_parses_dates_once(spark, sample_dir):
    plan = get_physical_plan(features.seasonality_index(spark, sample_dir))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<transaction_date:string,sales_eur:string>"
    ]
    assert plan.count("RLIKE(transaction_date") == 1


def test_clean_lines_support_partition_pruning_by_month(spark, tmp_path):
    days = ("1/31/2025", "2/1/2025", "2/28/2025", "2/1/2026", "never")
    write_tables(tmp_path, ticket_lines=[make_line("a", "1", day) for day in days])
    assert (
        "sales_month"
        not in clean_ticket_lines(spark, tmp_path, tmp_path / "out").columns
    )
    february = read_table(spark, tmp_path / "out", "clean_lines").where(
        F.col("sales_month") == date(2025, 2, 1)
    )
    assert sorted(row.transaction_date.day for row in february.collect()) == [1, 28]
    assert re.search(
        r"PartitionFilters: \[.*sales_month.* = 2025-02-01", get_physical_plan(february)
    )
    clean_paths = Inputs(
        tmp_path, {"ticket_lines": tmp_path / "out" / "clean_lines.parquet"}
    )
    period_lines = read_clean_lines(
        spark, clean_paths, date(2025, 2, 2), date(2025, 12, 31)
    )
    assert [row.transaction_date for row in period_lines.collect()] == [
        date(2025, 2, 28)
    ]
    assert re.search(
        r"PartitionFilters: \[.*sales_month.* >= 2025-02-01.*sales_month.* <= 2025-12",
        get_physical_plan(period_lines),
    )

    write_tables(tmp_path, ticket_lines=[make_line("a", "1", "3/1/2025")])
    assert clean_ticket_lines(spark, tmp_path, tmp_path / "out").count() == 1


def test_writes_one_file_per_small_month_partition(spark, tmp_path):
    lines = [make_line("a", "1", f"{month}/1/2025") for month in (1, 2, 3)] * 20
    for part in range(4):
        write_file(
            tmp_path / "ticket_lines.parquet" / f"{part}.parquet", "ticket_lines", lines
        )
    assert len(clean_ticket_lines(spark, tmp_path, tmp_path / "out").inputFiles()) == 3


def test_cards_are_scored_once_without_a_join(spark, sample_dir):
    plan = get_physical_plan(personas.segment_profiles(spark, sample_dir))
    assert "Join" not in plan
    assert plan.count("array_min") == 1


def test_line_aggregations_use_hash_aggregate(spark, sample_dir):
    lines = read_clean_lines(spark, sample_dir)
    profiles = profiles_through(
        lines,
        {"full": date.max, "train": date(2025, 6, 30)},
        date.max,
        DEFAULT_VOCABULARY,
    )
    tickets = ticket_totals(replayed_lines(lines, DEFAULT_CALENDAR), DEFAULT_CALENDAR)
    for df, n_scans in ((profiles, 2), (tickets, 1)):
        nodes = re.findall(r"(\w+Aggregate|Scan parquet) +\(", get_physical_plan(df))
        assert [node for node, child in pairwise(nodes) if child == "Scan parquet"] == [
            "HashAggregate"
        ] * n_scans


def test_oversized_playbook_for_one_segment_is_not_broadcast(spark, tmp_path):
    def count_sort_merge_joins(n_entries):
        playbook = [{"cluster_id": 0, "title": "Welcome"}] * n_entries
        write_tables(
            tmp_path,
            card_profiles=[make_profile("a")],
            playbook_entries=playbook,
            **make_spend_model({0: 1.0, 1: 9.0}),
        )
        lookups = (
            read_lookup(spark, tmp_path, name)
            for name in ("persona_names", "crm_actions", "playbook_entries")
        )
        records = build_card_records(
            modelling.read_segmented_cards(spark, tmp_path), *lookups, DEFAULT_ECONOMICS
        )
        return len(
            re.findall(
                r"^\(\d+\) SortMergeJoin", get_physical_plan(records), re.MULTILINE
            )
        )

    assert (
        count_sort_merge_joins(MAX_BROADCAST_ROWS),
        count_sort_merge_joins(MAX_BROADCAST_ROWS + 1),
    ) == (0, 1)


def test_pair_counts_raise_on_bigint_overflow(spark, awkward_dir, monkeypatch):
    pair_exprs = (f"{2**63} AS pairs_{name}" for name in ("first", "second", "both"))
    overflow_df = spark.range(1).selectExpr(
        f"{2**32 + 1} AS n_cards", "1D AS ari", *pair_exprs
    )
    monkeypatch.setattr(modelling.validity, "rand_agreement", lambda *args: overflow_df)
    with pytest.raises(SparkRuntimeException, match="too many cards"):
        modelling.segment_legacy_agreement(spark, awkward_dir).collect()


def test_executors_do_not_need_package_installed(spark, awkward_dir, monkeypatch):
    df_class, pickled_funcs = type(spark.range(0)), []
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        pickled_funcs.append(cloudpickle.dumps(func))
        return map_in_arrow(df, func, schema)

    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith(
                "tillwise"
            ), f"{module}.{name} would have to be imported"
            # Stub out broadcast variables, which can only be resolved inside a task.
            return (
                id if module.endswith("broadcast") else super().find_class(module, name)
            )

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    for report in (
        modelling.select_cluster_count,
        modelling.pca_projection,
        exploration.feature_correlations,
    ):
        report(spark, awkward_dir)
    for name in [name for name in sys.modules if name.startswith("tillwise")]:
        monkeypatch.setitem(sys.modules, name, None)
    assert pickled_funcs and all(
        callable(RestrictedUnpickler(io.BytesIO(payload)).load())
        for payload in pickled_funcs
    )


@pytest.fixture(scope="module")
def one_busy_card(tmp_path_factory):
    """Write a skewed dataset in which all tickets share one card and one date."""
    lines = [make_line("walk-in", str(ticket), "8/1/2025") for ticket in range(40_000)]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        ticket_lines=lines,
        card_profiles=[make_profile("walk-in")],
    )


@pytest.mark.parametrize(
    "report", [replay.replay_profile_states, features.seasonally_adjusted_lines]
)
def test_skewed_card_is_spread_across_partitions(spark, one_busy_card, report):
    with spark_settings(spark, LARGE_SCALE_CONF):
        assert largest_task_share(report(spark, one_busy_card)) < 1 / 3


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, one_busy_card):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = replay.read_holdout(
        spark, one_busy_card, DEFAULT_CALENDAR
    ).purchases.tickets.inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


def test_scratch_dir_falls_back_to_warehouse_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}, sparkContext=context
    )
    assert new_scratch_dir(session, "job").startswith(
        "hdfs:///warehouse/tillwise-scratch/job-"
    )


def test_local_scratch_dir_is_rejected_on_a_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        new_scratch_dir(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/warehouse"},
                sparkContext=context,
            ),
            "job",
        )


def test_truncated_report_is_treated_as_missing(spark, tmp_path):
    write_report(spark, tmp_path, "whole", {"name": "Flâneurs"})
    (tmp_path / "cut.json").write_text('{"name": ')
    reports = [read_report(spark, tmp_path, name) for name in ("whole", "cut", "none")]
    assert reports == [{"name": "Flâneurs"}, None, None]
