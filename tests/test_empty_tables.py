"""Tests that empty tables produce empty or neutral results, or a clear error if the job requires rows."""

from concurrent.futures import ThreadPoolExecutor

from tests.support import collect_rows
from tests.tables import SCHEMAS, make_spend_model, write_tables
from tillwise.cli import COMMANDS, LOOKUP_COMMANDS
from tillwise.errors import TillwiseError

QUERIES_REQUIRING_ROWS = {
    "build_feature_store",
    "fit_nine_segments",
    "select_cluster_count",
    "train_segment_model",
    "bootstrap_stability",
    "segment_stability",
    "retrain_and_match_segments",
    "replay_migrations",
    "segmentation_end_to_end",
}


def test_every_command_handles_empty_tables(spark, tmp_path):
    write_tables(
        tmp_path, **dict.fromkeys(SCHEMAS, []) | make_spend_model({0: 0.0, 1: 100.0})
    )

    def run_command(name):
        try:
            return len(collect_rows(COMMANDS[name](spark, tmp_path)))
        except TillwiseError:
            return "refused"
        except Exception as error:
            return f"{type(error).__name__}: {str(error)[:200]}"

    names = [name for name in COMMANDS if name not in LOOKUP_COMMANDS]
    with ThreadPoolExecutor(5) as pool:
        results = dict(zip(names, pool.map(run_command, names)))
    assert {
        name: result for name, result in results.items() if isinstance(result, str)
    } == dict.fromkeys(QUERIES_REQUIRING_ROWS, "refused")
    expected_row_counts = {
        "raw_column_profile": 24,
        "repair_audit": 12,
        "seasonality_index": 12,
        "feature_statistics": 25,
        "feature_correlations": 300,
        "card_group_comparisons": 15,
        "seasonality_effect_on_migrations": 6,
        "migration_matrix": 4,
        "command_center_kpis": 2,
        "action_priorities": 4,
    }
    assert {name: results[name] for name in expected_row_counts} == expected_row_counts
