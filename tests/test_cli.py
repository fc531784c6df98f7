"""Tests for the command-line interface."""

import pytest

from tests.support import collect_by_key, spark_settings
from tests.tables import make_line, make_profile, make_spend_model, write_tables
from tillwise.cli import COMMANDS, main
from tillwise.sources.tables import Inputs, read_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tillwise.cli.build_session", lambda master: spark)


def test_every_command_prints_help(capsys):
    for args in ([], *([name] for name in COMMANDS)):
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
        assert "usage: tillwise" in capsys.readouterr().out


def test_report_accepts_calendar_options_and_writes_table_named_after_command(
    spark, tmp_path
):
    write_tables(tmp_path, ticket_lines=[make_line("a", "t", "1/1/2025")])
    assert (
        main(
            [
                "rfm_features",
                "--data",
                str(tmp_path),
                "--output",
                str(tmp_path),
                "--as-of",
                "2025-01-11",
            ]
        )
        == 0
    )
    assert read_table(spark, tmp_path, "rfm_features").first().recency_days == 10


def test_market_and_online_channel_names_are_configurable(spark, tmp_path):
    lines = [
        make_line("a", "t", "1/1/2025", 30, market="OWN", channel="App"),
        make_line("a", "u", "1/2/2025", market="HOUSE"),
    ]
    path_args = [
        "--data",
        str(write_tables(tmp_path, ticket_lines=lines)),
        "--output",
        str(tmp_path),
    ]
    assert (
        main(
            [
                "build_feature_store",
                *path_args,
                "--house-market",
                "OWN",
                "--online-words",
                "web",
                "app",
            ]
        )
        == 0
    )
    assert read_table(spark, tmp_path, "train_profiles").select(
        "pct_house", "pct_estore"
    ).first() == (0.75, 0.5)


def test_job_reads_inputs_from_separate_paths(spark, tmp_path):
    model_dir = write_tables(tmp_path / "model", **make_spend_model({4: 0.0, 5: 100.0}))
    profiles_path = (
        write_tables(
            tmp_path / "cards", card_profiles=[make_profile("a", monetary=80.0)]
        )
        / "card_profiles.parquet"
    )
    path_args = [
        "--data",
        str(tmp_path),
        "--model",
        str(model_dir),
        "--table",
        f"card_profiles={profiles_path}",
    ]
    assert main(["assign_segments", *path_args, "--output", str(tmp_path / "out")]) == 0
    assert (
        collect_by_key(
            read_table(spark, tmp_path / "out", "labelled_profiles"), "card_code"
        )["a"]["cluster_id"]
        == 5
    )

    persona_args = [
        *path_args,
        "--table",
        f"persona_names={tmp_path / 'names.csv'}",
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["assign_segments", *persona_args]) == 1
    (tmp_path / "names.csv").write_text(
        'persona_name,cluster_id\n"The ""Big"" Baskets",5\n'
    )
    assert main(["assign_segments", *persona_args]) == 0
    assert (
        read_table(spark, tmp_path / "out", "labelled_profiles").first().persona_name
        == 'The "Big" Baskets'
    )


def test_invalid_input_returns_nonzero_exit_code(tmp_path, sample_dir, capsys):
    write_tables(tmp_path, ticket_lines=[make_line("a", None, "1/1/2025")])
    assert main(["audit_datasets", "--data", str(sample_dir)]) == 0
    assert main(["audit_datasets", "--data", str(tmp_path)]) == 1
    assert (
        main(
            [
                "validate_ticket_lines",
                "--data",
                str(tmp_path),
                "--strict",
                "--filled",
                "card_code",
            ]
        )
        == 0
    )
    assert main(["validate_ticket_lines", "--data", str(tmp_path), "--strict"]) == 1
    assert main(["card_lifetime_value", "--data", str(tmp_path)]) == 1
    stderr = capsys.readouterr().err
    assert "filled(ticket_id)" in stderr and "table card_profiles not found" in stderr


def test_loads_exports_with_custom_headers_and_round_trips_results_through_csv(
    spark, tmp_path
):
    (tmp_path / "till.csv").write_text(
        "card,ticket_id,transaction_date,amount\n9007199254740993,t,1/2/2025,12.5\n"
    )
    data_args = ["--data", str(tmp_path)]
    load_args = [
        "--csv-folder",
        str(tmp_path),
        "--headings",
        "card_code=card",
        "sales_eur=amount",
    ]
    assert (
        main(
            [
                "load_export_files",
                *data_args,
                *load_args,
                "--output",
                str(tmp_path / "loaded"),
            ]
        )
        == 0
    )
    table_override = f"ticket_lines={tmp_path / 'loaded' / 'export_lines.parquet'}"
    output_args = [
        "--output",
        str(tmp_path / "out"),
        "--export-csv",
        str(tmp_path / "out"),
    ]
    assert (
        main(
            [
                "build_corrected_feature_store",
                *data_args,
                "--table",
                table_override,
                *output_args,
            ]
        )
        == 0
    )

    stored_df = read_table(spark, tmp_path / "out", "corrected_profiles").drop(
        "seasonality_weight"
    )
    csv_paths = Inputs(
        tmp_path,
        {"card_profiles": tmp_path / "out" / "build_corrected_feature_store.csv"},
    )
    assert (
        read_table(spark, csv_paths, "card_profiles")
        .select(*stored_df.columns)
        .collect()
        == stored_df.collect()
    )
    assert stored_df.select("card_code", "monetary").collect() == [
        ("9007199254740993", 12.5)
    ]


def test_job_refuses_to_overwrite_its_input(spark, tmp_path, capsys):
    folder = write_tables(
        tmp_path / "my data",
        card_profiles=[make_profile("a")],
        **make_spend_model({0: 0.0}),
    )
    path_args = ["--data", str(folder), "--output", str(folder)]
    assert main(["assign_segments", *path_args]) == 0
    assert (
        main(
            [
                "assign_segments",
                *path_args,
                "--table",
                f"card_profiles={folder / 'labelled_profiles.parquet'}",
            ]
        )
        == 1
    )
    assert "is an input of this job" in capsys.readouterr().err
    assert read_table(spark, folder, "labelled_profiles").count() == 1


def test_command_cleans_up_only_its_intermediate_tables(spark, tmp_path):
    scratch_dir = write_tables(
        tmp_path / "scratch", ticket_lines=[make_line("a", "t", "1/1/2025")]
    )
    with spark_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with spark_settings(spark, {"spark.checkpoint.dir": str(scratch_dir)}):
            assert (
                main(
                    [
                        "build_feature_store",
                        "--data",
                        str(scratch_dir),
                        "--output",
                        str(scratch_dir / "out"),
                    ]
                )
                == 0
            )
    assert sorted(path.name for path in scratch_dir.iterdir()) == [
        "out",
        "ticket_lines.parquet",
    ]
    assert read_table(spark, scratch_dir / "out", "full_profiles").count() == 1
