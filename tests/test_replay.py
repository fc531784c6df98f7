"""Test the replay against a sequential reference implementation and hand-computed cases."""

from collections import defaultdict
from datetime import date

import pandas as pd
import pytest

from tests.brute_force import Model, apply_line, read_features
from tests.support import assert_same_rows, collect_by_key, collect_rows
from tests.tables import make_line, make_profile, make_spend_model, write_tables
from tillwise.errors import DataError, SettingsError
from tillwise.operators.current_profiles import upsert_phase
from tillwise.operators.replay import ROLLING_FEATURES
from tillwise.plans import replay
from tillwise.plans.features import replay_seasonality_index
from tillwise.plans.ingest import read_clean_lines
from tillwise.schemas import FEATURES
from tillwise.settings import DEFAULT_CALENDAR, SplitCalendar
from tillwise.sources.models import load_model
from tillwise.sources.storage import read_report
from tillwise.sources.tables import read_table

FIRST, SECOND = DEFAULT_CALENDAR.phases
THREE_TIER_MODEL = make_spend_model({0: 1000.0, 1: 100.0, 2: 0.0})


def reference_replay(lines, seasonality, folder):
    """Apply the lines sequentially and return the expected profile states and migration events."""
    model = Model.read(folder)
    stored = read_features(folder).fillna(0)
    profiles = defaultdict(
        lambda: dict.fromkeys(FEATURES, 0.0), stored.to_dict("index")
    )
    clusters = dict(zip(stored.index, model.clusters(stored)))
    n_steps = defaultdict(int)
    tickets = defaultdict(list)
    for row in sorted(lines, key=lambda row: (row["transaction_date"], row["row_no"])):
        if (
            row["card_code"]
            and row["ticket_id"]
            and date(2025, 7, 1) <= row["transaction_date"] <= SECOND.end
        ):
            phase = FIRST if row["transaction_date"] <= FIRST.end else SECOND
            tickets[row["card_code"], row["ticket_id"], phase].append(row)

    states, migrations = [], set()
    for (card, ticket, phase), rows in tickets.items():
        ticket_date, state = rows[0]["transaction_date"], profiles[card]
        divisor = (
            (seasonality[ticket_date.month]["season_index"] or 1)
            if phase == SECOND
            else 1
        )
        for row in rows:
            recency = (phase.end - row["transaction_date"]).days
            apply_line(
                state,
                row["sales_eur"] / divisor,
                row["discount_eur"],
                row["channel"],
                recency,
            )
        n_steps[card] += 1
        key = {
            "card_code": card,
            "ticket_id": ticket,
            "phase": phase.name,
            "ticket_date": ticket_date,
        }
        states.append(
            key
            | {"step_no": n_steps[card]}
            | {name: state[name] for name in ROLLING_FEATURES}
        )
        prev_cluster, clusters[card] = (
            clusters.get(card),
            model.clusters(pd.DataFrame([state]))[0],
        )
        if prev_cluster != clusters[card] and (
            prev_cluster is not None or phase == SECOND
        ):
            migrations.add((*key.values(), prev_cluster, clusters[card]))
    return states, migrations


def test_running_totals_match_sequential_replay(spark, awkward_dir):
    seasonality = collect_by_key(
        replay_seasonality_index(spark, awkward_dir), "month_no"
    )
    states, migrations = reference_replay(
        collect_rows(read_clean_lines(spark, awkward_dir)), seasonality, awkward_dir
    )
    assert_same_rows(
        collect_rows(replay.replay_profile_states(spark, awkward_dir)), states
    )
    assert {
        tuple(event)[:6]
        for event in replay.replay_migrations(spark, awkward_dir).collect()
    } == migrations
    assert len(migrations) > 20


def test_rolling_features_match_hand_computed_values(spark, tmp_path):
    lines = [
        make_line("gifted", "g1", "7/1/2025", 0, 9),
        make_line("gifted", "g2", "7/3/2025", 0, 1),
        make_line("gifted", "g2", "7/2/2025", 0, 5),
        make_line("gifted", "g2", "7/2/2025", 10, 2),
        *(
            make_line("known", "k", "9/29/2025", 20, channel=channel)
            for channel in ("Online", "E-Store", None)
        ),
        make_line("peak", "p", "12/1/2025", 100, 10),
        make_line(None, None, "11/1/2025", 77.5),
    ]
    stored_profile = make_profile(
        "known", monetary=40.0, frequency=2.0, discount_ratio=0.5, pct_estore=0.5
    )
    write_tables(tmp_path, ticket_lines=lines, card_profiles=[stored_profile])
    states = collect_by_key(replay.replay_profile_states(spark, tmp_path), "ticket_id")
    assert {
        ticket: [row[name] for name in ROLLING_FEATURES]
        for ticket, row in states.items()
    } == {
        "g1": [0, 1, 0, 0, 0, 91],
        "g2": [10, 4, 2.5, 0.3, 0, 89],
        "k": [100, 5, 20, 0.2, 0.4, 1],
        "p": [50, 1, 50, 0.2, 0, 30],
    }


def test_discount_ratio_ignores_gifts_before_first_paid_line_of_large_ticket(
    spark, tmp_path
):
    gift = make_line("new", "t", "7/1/2025", 0, 1)
    paid = make_line("new", "t", "7/1/2025", 100)
    write_tables(
        tmp_path, ticket_lines=[gift] * 700 + [paid] + [gift] * 300, card_profiles=[]
    )
    (state,) = replay.replay_profile_states(spark, tmp_path).collect()
    assert (state.frequency, state.discount_ratio) == (1001, 3.0)


@pytest.fixture
def shop(tmp_path):
    lines = [
        make_line("known", "stays", "7/1/2025", 10),
        make_line("known", "climbs", "7/2/2025", 900),
        make_line("early", "silent", "7/1/2025", 10),
        make_line("early", "second", "9/30/2025", 80),
        make_line("late", "welcomed", "10/1/2025", 10),
        make_line("late", "too late", "1/1/2026", 10),
        make_line("late", "undated", "2025-11-01", 5000),
    ]
    profiles = [
        make_profile("known", monetary=90.0),
        make_profile("idle", monetary=2000.0),
    ]
    return write_tables(
        tmp_path, ticket_lines=lines, card_profiles=profiles, **THREE_TIER_MODEL
    )


def collect_migrations_by_ticket(events):
    return {
        row.ticket_id: (row.from_cluster, row.to_cluster, row.direction)
        for row in events.collect()
    }


def test_migration_job_publishes_events_matrix_and_report(spark, shop):
    for _ in range(2):
        events = replay.replay_migrations(spark, shop, shop / "out")
    assert events.count() == 3
    assert collect_migrations_by_ticket(events) == {
        "climbs": (1, 0, "upgrade"),
        "second": (2, 1, "upgrade"),
        "welcomed": (None, 1, "new_client"),
    }
    matrix = read_table(spark, shop / "out", "replay_matrix").orderBy("from_cluster")
    assert matrix.collect() == [(0, 0, 0, 0), (1, 1, 0, 0), (2, 0, 1, 0)]
    assert read_report(spark, shop / "out", "replay_report") == {
        "n_undated": 1,
        "n_after_last_phase": 1,
    }


def test_phases_use_configured_calendar(spark, shop):
    calendar = SplitCalendar(
        date(2025, 7, 2),
        first_phase_end=date(2025, 7, 31),
        second_phase_end=date(2025, 9, 30),
    )
    events = collect_migrations_by_ticket(
        replay.replay_migrations(spark, shop, calendar=calendar)
    )
    assert {ticket: event[2] for ticket, event in events.items()} == {
        "climbs": "upgrade",
        "second": "new_client",
    }
    with pytest.raises(SettingsError, match="calendar order"):
        replay.replay_migrations(
            spark, shop, calendar=SplitCalendar(first_phase_end=date(2026, 6, 1))
        )


def test_migration_job_fails_when_no_replayed_card_has_a_profile(spark, shop):
    write_tables(shop, card_profiles=[make_profile("known.0")])
    with pytest.raises(DataError, match="no replayed card has a stored profile"):
        replay.replay_migrations(spark, shop, shop / "out")
    assert not (shop / "out" / "migration_events.parquet").exists()


def test_value_tiers_determine_direction_regardless_of_cluster_ids(spark, tmp_path):
    spend = {0: 10.0, 1: 100.0, 2: 110.0}
    profiles = [
        make_profile(str(cluster_id), monetary=amount)
        for cluster_id, amount in spend.items()
    ]
    lines = [
        make_line("0", "up", "7/1/2025", 90),
        make_line("1", "across", "7/1/2025", 10),
    ]
    write_tables(
        tmp_path, ticket_lines=lines, card_profiles=profiles, **make_spend_model(spend)
    )
    events = replay.value_tier_migrations(spark, tmp_path)
    assert collect_migrations_by_ticket(events) == {
        "up": (0, 1, "upgrade"),
        "across": (1, 2, "lateral"),
    }


def test_migration_to_empty_higher_value_segment_is_an_upgrade(spark, tmp_path):
    lines = [make_line("a", "climbs", "7/1/2025", 900)]
    write_tables(
        tmp_path,
        ticket_lines=lines,
        card_profiles=[make_profile("a", monetary=100.0)],
        **THREE_TIER_MODEL,
    )
    assert collect_migrations_by_ticket(
        replay.value_tier_migrations(spark, tmp_path)
    ) == {"climbs": (1, 0, "upgrade")}


def test_upsert_rerun_picks_up_new_lines_and_new_model(spark, tmp_path):
    def run_upsert():
        merged = replay.upsert_replayed_profiles(spark, tmp_path, tmp_path / "out")
        return {
            row.card_code: (row.monetary, row.cluster_id) for row in merged.collect()
        }

    july_lines = [make_line("a", "1", "7/1/2025", 10)]
    write_tables(
        tmp_path,
        ticket_lines=july_lines,
        card_profiles=[make_profile("a", monetary=90.0)],
        **THREE_TIER_MODEL,
    )
    assert run_upsert() == {"a": (100, 1)}
    stored_dir = tmp_path / "out" / "current_profiles" / "stored.parquet"
    stored_files = set(stored_dir.iterdir())
    write_tables(
        tmp_path,
        ticket_lines=july_lines
        + [make_line(card, "2", "11/1/2025", 455) for card in "ab"],
    )
    season_index = 455 / ((10 + 455) / 2)
    assert run_upsert() == {
        "a": (pytest.approx(100 + 455 / season_index), 1),
        "b": (pytest.approx(455 / season_index), 1),
    }
    assert set(stored_dir.iterdir()) == stored_files
    write_tables(tmp_path, **make_spend_model({5: 330.0, 6: 230.0}))
    assert {card: cluster for card, (_, cluster) in run_upsert().items()} == {
        "a": 5,
        "b": 6,
    }


def test_upsert_is_idempotent(spark, shop):
    merged = replay.upsert_replayed_profiles(spark, shop, shop / "out")
    expected = collect_rows(merged)
    assert {
        row["card_code"]: (row["change_kind"], row["n_replayed"]) for row in expected
    } == {
        "known": ("updated", 2),
        "idle": ("unchanged", 0),
        "early": ("inserted", 2),
        "late": ("inserted", 1),
    }
    versions_dir = shop / "out" / "current_profiles"
    first_phase_files = sorted(
        (versions_dir / f"through_{FIRST.end}.parquet").iterdir()
    )
    (versions_dir / f"through_{SECOND.end}.parquet" / "_SUCCESS").unlink()
    assert_same_rows(
        collect_rows(replay.upsert_replayed_profiles(spark, shop, shop / "out")),
        expected,
    )
    assert (
        sorted((versions_dir / f"through_{FIRST.end}.parquet").iterdir())
        == first_phase_files
    )

    current = read_table(spark, versions_dir, f"through_{SECOND.end}")
    purchases = replay.read_holdout(spark, shop, DEFAULT_CALENDAR).purchases
    model = load_model(spark, shop)
    for phase in (FIRST, SECOND):
        assert_same_rows(
            collect_rows(upsert_phase(current, purchases, phase, model)),
            collect_rows(current),
        )


def test_growing_tenure_triggers_migrations_but_static_tenure_does_not(spark, tmp_path):
    lines = [make_line("new", str(month), f"{month}/1/2025") for month in (7, 8, 9)]
    lines += [
        make_line("known", "early", "7/5/2025"),
        make_line("known", "near", "7/20/2025"),
        make_line("known", "far", "7/21/2025"),
    ]
    centroids = [
        {
            "cluster_id": cluster_id,
            "centroid": [days * (name == "tenure_days") for name in FEATURES],
        }
        for cluster_id, days in ((0, 101.0), (1, 0.0))
    ]
    tables = {
        "card_profiles": [make_profile("known", tenure_days=40.0, recency_days=21.0)],
        "segment_centroids": centroids,
    }
    write_tables(tmp_path, ticket_lines=lines, **THREE_TIER_MODEL | tables)
    events = replay.growing_tenure_migrations(
        spark, tmp_path, stored_on=date(2025, 7, 31)
    )
    migrations = events.select("card_code", "ticket_id", "direction", "tenure_days")
    assert sorted(migrations.collect()) == [
        ("known", "far", "upgrade", 51.0),
        ("new", "9", "upgrade", 62.0),
    ]
    assert replay.replay_migrations(spark, tmp_path).isEmpty()
