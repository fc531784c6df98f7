"""Tests for ingestion, cleaning and validation, using synthetic and deliberately malformed records."""

import csv
import random
from datetime import date

import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    spark_settings,
    run_duckdb_query,
)
from tests.tables import (
    make_event,
    make_line,
    make_profile,
    make_spend_model,
    write_tables,
)
from tillwise.errors import DataError
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.quality import TableRules, check_rules
from tillwise.plans.features import latest_card_attributes, rfm_features
from tillwise.plans.ingest import (
    clean_ticket_lines,
    harmonise_replay_lines,
    load_export_files,
    read_clean_lines,
)
from tillwise.plans.ingest_sql import EXPORT_LINES_SQL
from tillwise.plans.quality import (
    audit_datasets,
    raw_lines_overview,
    repair_audit,
    validate_ticket_lines,
)
from tillwise.sources.exports import read_export_folder
from tillwise.sources.storage import read_report
from tillwise.sources.tables import Inputs, read_table

EXPORTS = {
    "january 50%+.csv": [
        "card_code,ticket_id,transaction_date,sales_eur,brand,channel,store_type_app",
        '9007199254740993,t1,1/5/2025, 12.5 ,"LUNE, ""N°4""",RETAIL,ESTORE',
        "9007199254740993,t2,2025-01-06,NaN",
        "007,t3,1/7/2025,-3,ALVA,RETAIL,,surplus",
    ],
    "february.csv": [
        "sales_eur,channel,transaction_date,ticket_id,card_code",
        "-3,APP,02/01/2025,t4, 007",
    ],
    "march.csv": ["card_code,ticket_id,transaction_date", "1,t5,3/1/2025"],
}


@pytest.fixture
def csv_folder(tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, records in EXPORTS.items():
        (folder / name).write_text(
            "\r\n".join(records) + "\r\n\r\n", encoding="utf-8-sig"
        )
    (folder / "notes.txt").write_text("not an export")
    return folder


def test_csv_files_are_parsed_with_per_file_headers(spark, tmp_path, csv_folder):
    lines = collect_by_key(
        load_export_files(spark, tmp_path, tmp_path / "out", csv_folder), "ticket_id"
    )
    columns = (
        "file_name",
        "card_code",
        "transaction_date",
        "sales_eur",
        "brand",
        "channel",
    )
    assert {
        ticket: tuple(row[name] for name in columns) for ticket, row in lines.items()
    } == {
        "t1": (
            "january 50%+.csv",
            "9007199254740993",
            date(2025, 1, 5),
            12.5,
            'LUNE, "N°4"',
            "ESTORE",
        ),
        "t2": ("january 50%+.csv", "9007199254740993", None, None, None, None),
        "t4": ("february.csv", " 007", date(2025, 2, 1), -3.0, None, "APP"),
    }
    quarantine = collect_rows(read_table(spark, tmp_path / "out", "export_quarantine"))
    assert sorted(row["reason"] for row in quarantine) == [
        "file lacks columns: sales_eur",
        "file lacks columns: sales_eur",
        "more fields than the header",
    ]
    report = read_report(spark, tmp_path / "out", "load_report")
    assert report == {
        "n_rows": 3,
        "n_cards": 2,
        "n_quarantined": 3,
        "n_skipped_files": 1,
    }

    input_paths = Inputs(
        tmp_path, {"ticket_lines": tmp_path / "out" / "export_lines.parquet"}
    )
    spend = {
        card: row["monetary"]
        for card, row in collect_by_key(
            rfm_features(spark, input_paths), "card_code"
        ).items()
    }
    assert spend == {"9007199254740993": 12.5, "007": 0.0}


def test_load_handles_multiline_fields_unbalanced_quotes_and_uppercase_file_names(
    spark, tmp_path
):
    cities = [
        '"Saint\nDenis"',
        '5" Ville',
        '"\n"',
        '"a\n\n""b"",\nc"',
        '"never closed',
        "Lyon",
    ]
    records = [f"{card},t,1/5/2025,{city},10" for card, city in enumerate(cities)]
    (tmp_path / "in" / "2025").mkdir(parents=True)
    header = "card_code,ticket_id,transaction_date,customer_city,sales_eur"
    (tmp_path / "in" / "2025" / "B.CSV").write_text("\n".join([header, *records]))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        lines = collect_by_key(
            load_export_files(spark, tmp_path, tmp_path / "out", tmp_path / "in"),
            "card_code",
        )
    city_by_card = {card: row["customer_city"] for card, row in lines.items()}
    assert city_by_card == {
        "0": "Saint\nDenis",
        "1": '5" Ville',
        "2": "\n",
        "3": 'a\n\n"b",\nc',
        "5": "Lyon",
    }
    assert {(row["file_name"], row["sales_eur"]) for row in lines.values()} == {
        ("2025/B.CSV", 10.0)
    }
    assert read_table(spark, tmp_path / "out", "export_quarantine").select(
        "reason"
    ).collect() == [("unclosed quote",)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_fields_of_any_length_round_trip_from_python_csv_writer(
    spark, tmp_path, line_end
):
    rng = random.Random(0)
    fragments = ["\n", "\r\n", '"', ",", " ", "é", "\\", "1,t,1/5/2025,10", "x" * 40]
    cities = [
        "\n".join(["9,t,1/5/2025,10,Lyon"] * n_lines) for n_lines in (120, 100_000)
    ]
    cities += [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(20_000)
    ]
    (tmp_path / "in").mkdir()
    with open(
        tmp_path / "in" / "[a] {b,c} 5%+.csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows(
            [
                [
                    "card_code",
                    "ticket_id",
                    "transaction_date",
                    "sales_eur",
                    "customer_city",
                ],
                [],
                ["a,\nb"],
            ]
        )
        writer.writerows(
            [card, "t", "1/5/2025", 10, city] for card, city in enumerate(cities)
        )
    (tmp_path / "in" / "plain.csv").write_text(
        'sales_eur,transaction_date,ticket_id,card_code\n1,1/5/2025,t,"p"\n'
    )
    lines = collect_rows(
        load_export_files(spark, tmp_path, tmp_path / "out", tmp_path / "in").orderBy(
            "record_no"
        )
    )
    expected = [
        ("a,\nb", None),
        *((str(card), city) for card, city in enumerate(cities)),
        ("p", None),
    ]
    assert [(row["card_code"], row["customer_city"]) for row in lines] == expected
    assert read_report(spark, tmp_path / "out", "load_report")["n_quarantined"] == 0


def test_quality_jobs_accept_loaded_exports(spark, sample_dir, tmp_path):
    lines_df = load_export_files(spark, sample_dir, tmp_path)
    input_paths = Inputs(tmp_path, {"ticket_lines": tmp_path / "export_lines.parquet"})
    overview = raw_lines_overview(spark, input_paths).first()
    assert (overview.n_rows, overview.n_repeated, overview.first_date.year) == (
        1290,
        15,
        2025,
    )
    assert (
        collect_by_key(repair_audit(spark, input_paths), "column_name", "issue")[
            "transaction_date", "unreadable"
        ]["n_rows"]
        == 24
    )
    assert collect_by_key(
        validate_ticket_lines(spark, input_paths), "rule", "column_name"
    )["filled", "row_no"]["passed"]
    assert (
        harmonise_replay_lines(spark, input_paths).count()
        == lines_df.where("transaction_date >= '2025-07-01'").count()
    )


def test_row_numbers_from_csv_are_compared_numerically(spark, tmp_path):
    header = "row_no,card_code,ticket_id,transaction_date,sales_eur,discount_eur,quantity,loyalty_status"
    (tmp_path / "x.csv").write_text(
        f"{header}\n9,a,t,1/5/2025,1,0,1,older\n10,a,t,1/5/2025,1,0,1,newer\n"
    )
    input_paths = Inputs(tmp_path, {"ticket_lines": tmp_path / "x.csv"})
    assert latest_card_attributes(spark, input_paths).first().loyalty_status == "newer"


def test_load_matches_sql_when_layouts_are_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("tillwise.sources.exports.is_small", lambda layouts: False)
    assert_same_rows(
        collect_rows(load_export_files(spark, awkward_dir)),
        run_duckdb_query(awkward_dir, EXPORT_LINES_SQL),
    )


def test_record_order_is_preserved_when_files_span_partitions(spark, tmp_path):
    texts = [f"{name},{number}" for name in "ab" for number in range(3000)]
    (tmp_path / "a.csv").write_text("\n".join(texts[:3000]))
    (tmp_path / "b.csv").write_text("\n".join(texts[3000:]))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        records = collect_by_key(read_export_folder(spark, tmp_path), "record_no")
    assert [records[number]["record_text"] for number in range(1, 6001)] == texts


def test_cleaning_reports_dropped_lines_and_overwrites_on_rerun(spark, tmp_path):
    write_tables(
        tmp_path,
        ticket_lines=[make_line("a", "t", "1/2/2025")] * 2
        + [make_line("a", "t", "2025-01-02")],
    )
    for _ in range(2):
        assert clean_ticket_lines(spark, tmp_path, tmp_path).count() == 2
    assert read_report(spark, tmp_path, "cleaning_report") == {
        "n_read": 3,
        "n_kept": 2,
        "n_undated": 1,
    }


def test_cleaning_needs_required_columns_only(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "ticket_lines")
    cleaned_df = clean_lines(
        raw_df.drop("gender", "age_category", "first_axe", "subscription_date")
    )
    assert cleaned_df.dtypes == clean_lines(raw_df).dtypes
    assert cleaned_df.select("gender", "age_category").distinct().collect() == [
        (None, "Unknown")
    ]
    with pytest.raises(DataError, match="ticket_id, sales_eur"):
        clean_lines(raw_df.drop("sales_eur", "ticket_id"))


def test_cleaning_is_idempotent(spark, awkward_dir):
    lines_df = read_clean_lines(spark, awkward_dir)
    assert_same_rows(collect_rows(clean_lines(lines_df)), collect_rows(lines_df))


def test_harmonising_reports_kept_and_dropped_row_counts(spark, tmp_path):
    raw_dates = ["6/30/2025", "2025-07-01", "12/31/2025", "soon"]
    write_tables(
        tmp_path,
        ticket_lines=[
            make_line("-4.25E+3", " 77.0", raw_date) for raw_date in raw_dates
        ],
    )
    lines_df = harmonise_replay_lines(spark, tmp_path, tmp_path)
    assert lines_df.select("card_code", "ticket_id").collect() == [("-4250", "77")] * 2
    assert read_report(spark, tmp_path, "harmonising_report") == {
        "n_kept": 2,
        "first_date": "2025-07-01",
        "last_date": "2025-12-31",
        "n_undated": 1,
        "n_before_split": 1,
    }


def test_duplicate_detection_distinguishes_null_from_empty_and_respects_column_boundaries(
    spark, tmp_path
):
    variants = [
        ("a", None),
        ("a", None),
        ("a", ""),
        (None, "a"),
        ("a:1", "b"),
        ("a", "1:b"),
    ]
    write_tables(
        tmp_path,
        ticket_lines=[
            make_line("c", "t", "1/2/2025", brand=brand, axe=axe)
            for brand, axe in variants
        ],
    )
    assert raw_lines_overview(spark, tmp_path).first().n_repeated == 1


def test_quality_rules_apply_to_any_schema(spark):
    rules = TableRules(min_rows=4, required=("id", "name"), filled=("id", "name"))
    results = collect_by_key(check_rules(spark.range(3), rules), "rule", "column_name")
    assert {
        key: row["n_violations"] for key, row in results.items() if not row["passed"]
    } == {
        ("min_rows", "*"): 1,
        ("required", "name"): 1,
        ("filled", "name"): 3,
    }


def test_strict_validation_error_names_the_failed_rule(spark, tmp_path):
    write_tables(
        tmp_path,
        ticket_lines=[make_line("", "t", "1/2/2025"), make_line(" ", "t", "never")],
    )
    with pytest.raises(DataError, match=r"rules: filled\(card_code\): 1$"):
        validate_ticket_lines(spark, tmp_path, strict=True)


def test_audit_passes_when_all_required_datasets_exist(spark, sample_dir):
    audit = collect_by_key(audit_datasets(spark, sample_dir), "dataset")
    assert {name for name, row in audit.items() if row["status"] != "ok"} == {
        "persona_cards"
    }
    assert all(row["all_ok"] for row in audit.values())
    for name in audit.keys() - {"persona_cards", "card_overlap"}:
        path = sample_dir / f"{name}.parquet"
        assert (audit[name]["n_rows"], audit[name]["size_bytes"]) == (
            len(pd.read_parquet(path)),
            path.stat().st_size,
        )
    lines_pdf = (
        read_clean_lines(spark, sample_dir)
        .select("card_code", "transaction_date")
        .toPandas()
    )
    holdout_cards = set(
        lines_pdf.card_code[lines_pdf.transaction_date >= date(2025, 7, 1)]
    )
    profiled_cards = set(
        pd.read_parquet(sample_dir / "card_profiles.parquet").card_code
    )
    assert audit["card_overlap"]["n_rows"] == len(holdout_cards & profiled_cards)


def test_audit_reports_missing_and_empty_datasets_without_raising(spark, tmp_path):
    write_tables(
        tmp_path,
        card_profiles=[make_profile("a")],
        migration_log=[],
        **make_spend_model({0: 1.0}),
    )
    (tmp_path / "crm_actions.parquet").mkdir()
    audit = collect_by_key(audit_datasets(spark, tmp_path), "dataset")
    names = (
        "ticket_lines",
        "migration_log",
        "crm_actions",
        "card_profiles",
        "card_overlap",
    )
    assert [audit[name]["status"] for name in names] == [
        "missing",
        "empty",
        "empty",
        "ok",
        "empty",
    ]
    assert not any(row["all_ok"] for row in audit.values())


def test_audit_fails_when_no_profiled_card_buys_after_the_split(spark, tmp_path):
    write_tables(
        tmp_path,
        ticket_lines=[
            make_line("1", "t", "6/30/2025"),
            make_line("1.0", "u", "7/1/2025"),
        ],
        card_profiles=[make_profile("1")],
        migration_log=[make_event("1", "2024-07-01", 0, 1, "downgrade")],
        **make_spend_model({0: 1.0}),
    )
    audit = collect_rows(
        audit_datasets(spark, tmp_path).where("is_required AND status <> 'ok'")
    )
    assert [(row["dataset"], row["all_ok"]) for row in audit] == [
        ("card_overlap", False)
    ]
