"""Tests for the outputs of the persona, customer value and segment migration jobs."""

import json
from datetime import date

import pytest

from tests.support import collect_by_key, collect_rows
from tests.tables import (
    make_event,
    make_line,
    make_profile,
    make_spend_model,
    write_file,
    write_tables,
)
from tillwise.plans import migrations, personas, value
from tillwise.plans.quality import audit_datasets
from tillwise.settings import EconomicAssumptions
from tillwise.sources.storage import read_report
from tillwise.sources.tables import read_table


@pytest.fixture
def base(tmp_path):
    loyal_features = dict(
        monetary=300.0,
        avg_basket=50.0,
        frequency=2.0,
        tenure_days=10.0,
        pct_estore=0.6,
        discount_ratio=0.25,
    )
    dormant_profile = make_profile("away", monetary=100.0, recency_days=110.0)
    return write_tables(
        tmp_path,
        card_profiles=[
            make_profile("loyal", recency_days=90.0, **loyal_features),
            dormant_profile,
        ],
        ticket_lines=[make_line("loyal", None, "1/3/2026", 0)],
        migration_log=[make_event("away", "2024-10-01", 0, 1, "downgrade")] * 2,
        persona_names=[{"cluster_id": 0, "persona_name": 'Les "Habitués"'}],
        crm_actions=[
            {
                "direction": "downgrade",
                "action_text": "Write a card",
                "contact_channel": "Post",
            }
        ],
        **make_spend_model({0: 300.0, 1: 100.0}),
    )


def test_persona_summaries_are_exported_as_nested_utf8_json(spark, base):
    summaries = collect_by_key(
        personas.build_persona_cards(spark, base, base), "cluster_id"
    )
    assert summaries[0]["kpis"]["clv_estimated"] == 1050.0
    assert list(summaries[0]["deltas"].values()) == [
        "+50.0%",
        "+100.0%",
        "+100.0%",
        "-10.0%",
        "+12.5 pp",
    ]
    assert summaries[0]["recommendations"] == [
        "digital",
        "flash_offers",
        "replenishment",
    ]
    assert (summaries[1]["persona_name"], summaries[1]["recommendations"][2]) == (
        "Persona 1",
        "reactivation",
    )

    (export_path,) = (base / "persona_cards.json").glob("*.json")
    text = export_path.read_text(encoding="utf-8")
    assert "Habitués" in text
    assert {
        summary["cluster_id"]: summary for summary in map(json.loads, text.splitlines())
    } == summaries
    assert (
        collect_by_key(audit_datasets(spark, base), "dataset")["persona_cards"][
            "n_rows"
        ]
        == 2
    )


def test_business_kpi_table_does_not_overwrite_persona_outputs(spark, base):
    personas.build_persona_cards(spark, base, base / "out")
    existing_paths = sorted((base / "out").rglob("*"))
    kpis = collect_by_key(
        value.business_kpi_table(spark, base, base / "out"), "segment"
    )
    assert [
        kpis["global"][name]
        for name in ("persona_name", "n_cards", "clv_mean", "n_dormant")
    ] == [None, 2, 525, 1]
    assert all(path.exists() for path in existing_paths)


def test_lifetime_value_uses_economic_assumptions(spark, base):
    rows_by_card = collect_by_key(
        value.card_lifetime_value(
            spark, base, EconomicAssumptions(margin=0.5, horizon_years=1)
        ),
        "card_code",
    )
    assert {card: row["clv"] for card, row in rows_by_card.items()} == {
        "loyal": 500.0,
        "away": 0.0,
    }


def test_cards_can_be_looked_up_once_published(spark, base):
    personas.card_view(spark, base, base)
    (dormant_row,) = collect_rows(personas.look_up_card(spark, base, "  away "))
    (loyal_row,) = collect_rows(personas.look_up_card(spark, base, "loyal"))
    assert (
        dormant_row["churn_risk"],
        dormant_row["churn_action"],
        dormant_row["playbook"],
    ) == (True, "Write a card", [])
    assert (loyal_row["churn_risk"], loyal_row["churn_action"]) == (False, None)
    assert personas.look_up_card(spark, base, "nobody").isEmpty()


def test_headline_kpis_prefer_corrected_profiles(spark, base):
    def compute_headline_kpis():
        kpis = collect_by_key(
            value.command_center_kpis(spark, base, base / "out"), "scope"
        )
        assert (kpis["jul_sep"]["n_downgrades"], kpis["jul_dec"]["n_downgrades"]) == (
            0,
            2,
        )
        source_table = read_report(spark, base / "out", "headline_report")["profiles"]
        return (
            source_table,
            kpis["jul_dec"]["total_spend_label"],
            kpis["jul_dec"]["spend_at_risk"],
        )

    assert compute_headline_kpis() == ("card_profiles", "400 €", 100.0)
    write_file(
        base / "corrected_profiles.parquet",
        "card_profiles",
        [make_profile("loyal", monetary=2500.0)],
    )
    assert compute_headline_kpis() == ("corrected_profiles", "2.5K €", 0.0)


def test_outbox_appends_only_new_events(spark, base):
    for _ in range(2):
        outbox_df = migrations.migration_action_triggers(spark, base, base / "out")
        assert outbox_df.collect() == [
            (1, "away", None, "Write a card", "Post", date(2024, 10, 1))
        ]
    existing_event = make_event("away", "2024-10-01", 0, 1, "downgrade")
    new_event = make_event("loyal", "2024-10-02", 0, 1, "downgrade")
    write_tables(
        base, migration_log=[existing_event, existing_event, existing_event, new_event]
    )
    assert set(
        collect_by_key(
            migrations.migration_action_triggers(spark, base, base / "out"), "event_no"
        )
    ) == {1, 4}


def test_outbox_merges_logs_with_overlapping_event_numbers(spark, base):
    migrations.migration_action_triggers(spark, base, base / "out")
    write_tables(
        base,
        migration_log=[
            make_event(card, "2024-10-01", 0, 1, "downgrade")
            for card in ("loyal", "away")
        ],
    )
    outbox_df = migrations.migration_action_triggers(spark, base, base / "out")
    assert sorted(outbox_df.select("event_no", "card_code").collect()) == [
        (1, "away"),
        (1, "loyal"),
    ]


def test_migration_matrix_has_one_column_per_destination_cluster(spark, base):
    migrations.migration_matrix(spark, base, base / "out")
    assert collect_by_key(
        read_table(spark, base / "out", "migration_matrix"), "from_cluster"
    ) == {
        0: {"from_cluster": 0, "to_0": 0, "to_1": 2},
        1: {"from_cluster": 1, "to_0": 0, "to_1": 0},
    }
