"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.sql_cases import SQL_BY_QUERY
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_rows,
    spark_settings,
    run_duckdb_query,
)
from tests.tables import (
    make_event,
    make_line,
    make_message,
    make_profile,
    make_spend_model,
    write_file,
    write_tables,
)
from tillwise.operators import replay
from tillwise.plans.migrations import card_migration_history
from tillwise.plans.replay import replay_migrations
from tillwise.schemas import EVENT_COLUMNS
from tillwise.settings import DEFAULT_CALENDAR, TriggerConfig
from tillwise.sources.storage import read_report
from tillwise.sources.tables import Inputs
from tillwise.streaming.batches import (
    AppendOnlyTable,
    DoubleBufferedTable,
    StreamFolder,
)
from tillwise.streaming.contacts import stream_marketing_contacts
from tillwise.streaming.counts import stream_daily_migration_counts
from tillwise.streaming.health import STATE_REPORT, stream_feed_health
from tillwise.streaming.intake import IntakeTables, stream_ticket_intake
from tillwise.streaming.profiles import (
    LiveSegmentStream,
    stream_migration_events,
    stream_profile_updates,
)

ONE_FILE_PER_BATCH = TriggerConfig(max_files_per_batch=1)
SECOND = timedelta(seconds=1)
TWO_DAYS = timedelta(hours=48)


def append_input_files(folder, table, *parts):
    """Atomically add one file per part to a table, with increasing modification times."""
    directory = folder / f"{table}.parquet"
    for rows in parts:
        file_index = len(list(directory.glob("*")))
        staging_path = directory / ".arriving"
        write_file(staging_path, table, rows)
        os.utime(staging_path, (1_700_000_000 + file_index, 1_700_000_000 + file_index))
        staging_path.rename(directory / f"part-{file_index}.parquet")


def inject_failure_once(monkeypatch, target_class, method_name, should_fail):
    """Patch a method to raise after completing the first call whose arguments satisfy `should_fail`."""
    original_method = getattr(target_class, method_name)
    pending_errors = [RuntimeError("stopped halfway")]

    def call_then_fail(self, *args):
        result = original_method(self, *args)
        if pending_errors and should_fail(*args):
            raise pending_errors.pop()
        return result

    monkeypatch.setattr(target_class, method_name, call_then_fail)


def test_intake_deduplicates_tickets_and_quarantines_invalid_or_late_messages(
    spark, tmp_path
):
    sold_at = "2025-07-01T10:00:00"
    first = make_message(5, " a ", "t", sold_at, SECOND, (10.0, 1.0), (-4.0, None))
    resent = make_message(6, "a", "t", sold_at, SECOND, (99.0, 0.0))
    invalid = make_message(7, "  ", "u", sold_at, 2 * SECOND, (5.0, 0.0))
    other_day = make_message(8, "a", "t", "2025-07-02T10:00:00", SECOND, (7.0, 0.0))
    resent_later = make_message(0, "a", "t", sold_at, TWO_DAYS, (1.0, 0.0))
    at_cutoff = make_message(1, "a", "v", sold_at, TWO_DAYS, (1.0, 0.0))
    late = make_message(2, "a", "w", sold_at, TWO_DAYS + SECOND, (1.0, 0.0))
    output_dir = tmp_path / "out"

    append_input_files(
        tmp_path, "ticket_feed", [resent, invalid, first, first], [invalid, other_day]
    )
    stream_ticket_intake(spark, tmp_path, output_dir, ONE_FILE_PER_BATCH)
    append_input_files(
        tmp_path, "ticket_feed", [], [late, late, resent_later, at_cutoff]
    )
    for _ in range(2):
        accepted = collect_by_key(
            stream_ticket_intake(spark, tmp_path, output_dir, ONE_FILE_PER_BATCH),
            "message_no",
        )
        assert {
            message_no: row["sales_eur"] for message_no, row in accepted.items()
        } == {5: 10.0, 8: 7.0, 1: 1.0}

    folder = StreamFolder(spark, output_dir, "intake")
    quarantined = collect_by_key(IntakeTables(folder).quarantined.read(), "message_no")
    assert {message_no: row["reason"] for message_no, row in quarantined.items()} == {
        7: "invalid",
        2: "late",
    }
    reports = [folder.report(batch_id) for batch_id in range(folder.n_finished())]
    counts = [
        (report["n_accepted"], report["n_invalid"], report["n_late"])
        for report in reports
    ]
    assert counts == [(1, 1, 0), (1, 0, 0), (0, 0, 0), (1, 0, 1)]


def test_live_segments_match_sql_after_small_batches_and_crash_recovery(
    spark, awkward_dir, tmp_path, monkeypatch
):
    for table in ("card_profiles", "segment_scaler", "segment_centroids"):
        shutil.copy(awkward_dir / f"{table}.parquet", tmp_path)
    feed = pq.read_table(awkward_dir / "ticket_feed.parquet").to_pylist()
    feed.sort(key=lambda row: (row["received_at"], row["message_no"]))
    append_input_files(
        tmp_path,
        "ticket_feed",
        *(
            feed[start:end][::-1]
            for start, end in pairwise([0, 120, 210, 300, len(feed)])
        ),
    )
    monkeypatch.setattr("tillwise.streaming.batches.MAX_NAMED_BATCHES", 2)
    inject_failure_once(
        monkeypatch, LiveSegmentStream, "apply", lambda tickets, batch_id: batch_id == 2
    )
    with pytest.raises(StreamingQueryException, match="stopped halfway"):
        stream_migration_events(
            spark, tmp_path, tmp_path / "out", pacing=ONE_FILE_PER_BATCH
        )
    assert StreamFolder(spark, tmp_path / "out", "live_segments").n_finished() == 2

    for query in (stream_migration_events, stream_profile_updates):
        result = query(spark, tmp_path, tmp_path / "out", pacing=ONE_FILE_PER_BATCH)
        assert_same_rows(
            collect_rows(result), run_duckdb_query(awkward_dir, SQL_BY_QUERY[query])
        )
    assert StreamFolder(spark, tmp_path / "out", "live_segments").n_finished() == 4

    stream = LiveSegmentStream(
        StreamFolder(spark, tmp_path / "out", "live_segments"),
        tmp_path,
        DEFAULT_CALENDAR,
    )
    with spark_settings(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        assert "SelectedBucketsCount: 1 out of 8" in get_physical_plan(
            stream.stored_profiles([result.first().card_code])
        )
    state = spark.read.format("statestore").load(
        str(tmp_path / "out" / "live_segments" / "checkpoint")
    )
    assert state.count() == result.count()


def test_intake_continues_after_out_of_order_file(spark, tmp_path):
    *out_of_order, duplicate, later = (
        make_message(i, "a", ticket, "2025-07-01", SECOND, (9, 0))
        for i, ticket in enumerate("tutv", 1)
    )
    append_input_files(
        tmp_path, "ticket_feed", [duplicate], out_of_order, [later, *out_of_order]
    )
    assert sorted(
        collect_by_key(
            stream_ticket_intake(spark, tmp_path, tmp_path, ONE_FILE_PER_BATCH),
            "message_no",
        )
    ) == [2, 3, 4]
    quarantined = IntakeTables(
        StreamFolder(spark, tmp_path, "intake")
    ).quarantined.read()
    assert quarantined.select("message_no", "reason").collect() == [(1, "overtaken")]


def test_live_profiles_apply_out_of_order_ticket_without_reapplying_evicted_ticket(
    spark, tmp_path
):
    write_tables(
        tmp_path, card_profiles=[make_profile("a")], **make_spend_model({0: 0.0})
    )
    old, out_of_order, new = (
        make_message(day, "a", "t", f"2025-07-0{day}", SECOND, (10.0**day, 0.0))
        for day in (1, 7, 8)
    )
    append_input_files(tmp_path, "ticket_feed", [old, new], [old, out_of_order, new])
    profile = stream_profile_updates(
        spark, tmp_path, tmp_path, pacing=ONE_FILE_PER_BATCH
    ).first()
    assert (profile.monetary, profile.n_tickets, profile.last_message_no) == (
        110_000_010,
        3,
        7,
    )
    assert StreamFolder(spark, tmp_path, "live_segments").report(1) == {
        "n_applied": 1,
        "n_left_out": 1,
    }


def test_feed_health_handles_out_of_order_data_crash_recovery_and_state_eviction(
    spark, tmp_path, monkeypatch
):
    hour = timedelta(hours=1)
    sold_at = "2025-07-01T10:00:00"
    first = make_message(1, "a", "t", sold_at, 0 * hour, (0.1, 0.0))
    resent = make_message(2, " a", "t", sold_at, hour, (0.7, 0.0))
    invalid = make_message(3, "", "u", sold_at, hour)
    newest = make_message(4, "b", "t", sold_at, TWO_DAYS, (5.0, 0.0), (-1.0, 0.0))
    expired = make_message(5, "c", "t", sold_at, -SECOND, (3.0, 0.0))
    late = make_message(6, "a", "t", sold_at, 49 * hour, (8.0, 0.0))
    next_month = make_message(7, "a", "t", "2025-08-01", hour, (2.0, 0.0))
    batches = (
        [resent, invalid, newest],
        [invalid],
        [first, first, resent, expired],
        [late, next_month],
    )
    append_input_files(tmp_path, "ticket_feed", *batches)
    inject_failure_once(
        monkeypatch, DoubleBufferedTable, "write", lambda batch_id, df: batch_id == 2
    )
    with pytest.raises(StreamingQueryException, match="stopped halfway"):
        stream_feed_health(spark, tmp_path, tmp_path, ONE_FILE_PER_BATCH)

    hourly_metrics = collect_rows(
        stream_feed_health(spark, tmp_path, tmp_path, ONE_FILE_PER_BATCH)
    )
    ordered_dir = write_tables(
        tmp_path / "in_order",
        ticket_feed=[first, resent, invalid, newest, late, next_month],
    )
    assert_same_rows(
        hourly_metrics,
        run_duckdb_query(ordered_dir, SQL_BY_QUERY[stream_feed_health]),
        tolerance=0,
    )
    assert read_report(spark, tmp_path / "feed_health", STATE_REPORT) == {
        "batch_id": 4,
        "n_left_out": 1,
        "n_forgotten": 5 + 2,
        "n_messages_held": 1,
        "n_tickets_held": 1,
    }


def test_contacts_are_emitted_incrementally_and_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    rules = [
        {
            "rule_no": 7,
            "from_cluster": 2,
            "to_cluster": 1,
            "action_text": "Outranked",
            "delay_days": 9,
        },
        {
            "rule_no": 3,
            "from_cluster": 2,
            "to_cluster": 1,
            "action_text": "Thank",
            "delay_days": 2,
        },
    ]
    actions = [
        {"direction": "upgrade", "action_text": "Invite", "contact_channel": "Post"}
    ]
    model = make_spend_model({0: 1000.0, 1: 100.0, 2: 0.0})
    write_tables(
        tmp_path,
        card_profiles=[make_profile("a")],
        migration_rules=rules,
        crm_actions=actions,
        **model,
    )
    first = make_message(1, "a", "t1", "2025-08-01", SECOND, (90.0, 0.0))
    later = [
        make_message(message_no, card, "t2", "2025-10-05", SECOND, (900.0, 0.0))
        for message_no, card in ((2, "a"), (3, "new"))
    ]
    append_input_files(tmp_path, "ticket_feed", [first], [first, *later])
    inject_failure_once(
        monkeypatch,
        AppendOnlyTable,
        "write",
        lambda batch_id, df: batch_id == 1 and "due_date" in df.columns,
    )
    with pytest.raises(StreamingQueryException, match="stopped halfway"):
        stream_marketing_contacts(
            spark, tmp_path, tmp_path / "out", pacing=ONE_FILE_PER_BATCH
        )
    assert (
        StreamFolder(spark, tmp_path / "out", "live_contacts").report(0)["n_contacts"]
        == 1
    )
    assert sorted(
        stream_marketing_contacts(
            spark, tmp_path, tmp_path / "out", pacing=ONE_FILE_PER_BATCH
        ).collect()
    ) == [
        (
            1,
            "a",
            "t1",
            date(2025, 8, 1),
            2,
            1,
            "upgrade",
            3,
            "Thank",
            None,
            date(2025, 8, 3),
        ),
        (
            2,
            "a",
            "t2",
            date(2025, 10, 5),
            1,
            0,
            "upgrade",
            None,
            "Invite",
            "Post",
            date(2025, 10, 5),
        ),
    ]


def test_stream_and_batch_replay_emit_the_same_migration_log(spark, tmp_path):
    purchases = [
        ("a", 1, 40.0),
        ("b", 2, 30.0),
        ("a", 3, 900.0),
        ("b", 4, 30.0),
        ("b", 5, 700.0),
    ]
    write_tables(
        tmp_path,
        ticket_lines=[
            make_line(card, str(day), f"8/{day}/2025", sales)
            for card, day, sales in purchases
        ],
        ticket_feed=[
            make_message(day, card, str(day), f"2025-08-0{day}", SECOND, (sales, 0.0))
            for card, day, sales in purchases
        ],
        card_profiles=[make_profile("a", monetary=20.0)],
        **make_spend_model({0: 1000.0, 1: 100.0, 2: 0.0}),
    )
    stream_events = collect_rows(
        stream_migration_events(spark, tmp_path, tmp_path / "out").select(
            *EVENT_COLUMNS
        )
    )
    assert len(stream_events) == 4
    assert_same_rows(
        stream_events,
        collect_rows(replay_migrations(spark, tmp_path, tmp_path / "out")),
    )
    for folder in ("out/live_segments", "out"):
        input_paths = Inputs(
            tmp_path, {"migration_log": tmp_path / folder / "migration_events.parquet"}
        )
        history = (
            card_migration_history(spark, input_paths)
            .orderBy("event_no")
            .select("event_no", "card_code", "step_no")
        )
        assert history.collect() == [(1, "a", 1), (3, "a", 2), (4, "b", 1), (5, "b", 2)]


def test_daily_counts_include_late_events_across_restarts(spark, tmp_path):
    july = make_event("a", "2024-07-01", 1, 0, "upgrade")
    december = make_event("a", "2024-12-31", None, 0, "new_client")
    parts_per_run = [[[july, july], [december]], [], [[july]], [[december], [july]]]
    counts_per_run = []
    for parts in parts_per_run:
        append_input_files(tmp_path, "migration_log", *parts)
        counts = collect_by_key(
            stream_daily_migration_counts(
                spark, tmp_path, tmp_path / "out", ONE_FILE_PER_BATCH
            ),
            "direction",
        )
        counts_per_run.append(
            (counts["upgrade"]["n_events"], counts["new_client"]["n_events"])
        )
    assert counts_per_run == [(2, 1), (2, 1), (3, 1), (4, 2)]


def test_running_stream_picks_up_new_files_until_stopped(spark, tmp_path):
    upgrade = make_event("a", "2024-07-01", 1, 0, "upgrade")
    folder = StreamFolder(spark, tmp_path, "live_counts")

    def wait_for_batches(n_batches):
        deadline = time.monotonic() + 120
        while folder.n_finished() < n_batches:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    append_input_files(tmp_path, "migration_log", [upgrade])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_daily_migration_counts,
            spark,
            tmp_path,
            tmp_path,
            TriggerConfig(interval_seconds=1),
        )
        try:
            wait_for_batches(1)
            append_input_files(tmp_path, "migration_log", [upgrade, upgrade])
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().first().n_events == 3


def test_feed_health_uses_native_deduplication_and_retains_only_open_tickets(
    spark, tmp_path
):
    old = [
        make_message(i, "a", f"t{i // 2}", "2025-07-01", i * SECOND, (1.0, 0.0))
        for i in range(6)
    ]
    new = [
        make_message(i, "b", "t", "2025-08-01", SECOND, (2.0**i, 0.0)) for i in (7, 6)
    ]
    append_input_files(tmp_path, "ticket_feed", [*old, new[0]], [new[1]])
    hourly_metrics = stream_feed_health(spark, tmp_path, tmp_path, ONE_FILE_PER_BATCH)
    assert sorted(
        hourly_metrics.select("n_accepted", "n_resent", "accepted_sales").collect()
    ) == [(1, 1, 64.0), (3, 3, 3.0)]
    operators = spark.read.format("state-metadata").load(
        str(tmp_path / "feed_health" / "checkpoint")
    )
    assert [row.operatorName for row in operators.collect()] == [
        "dedupeWithinWatermark"
    ]
    assert (
        read_report(spark, tmp_path / "feed_health", STATE_REPORT)["n_tickets_held"]
        == 1
    )


def run_in_two_card_groups(spark, folder, monkeypatch, query):
    """Stream 30 cards in two state groups, restart with the minimum raised to five, and return the output rows."""
    actions = [
        {"direction": "upgrade", "action_text": "Invite", "contact_channel": "Post"}
    ]
    model = make_spend_model({0: 1000.0, 1: 100.0, 2: 0.0})
    profiles = [make_profile(f"c{i}") for i in range(30)]
    write_tables(folder, card_profiles=profiles, crm_actions=actions, **model)
    first = [
        make_message(i, f"c{i}", "t", "2025-08-01", SECOND, (90.1 + i, 0.0))
        for i in range(30)
    ]
    second = [
        make_message(30 + i, f"c{i}", "u", "2025-08-02", SECOND, (900.2, 1.0))
        for i in range(0, 30, 2)
    ]
    for n_groups, messages in ((2, first), (5, first + second)):
        monkeypatch.setattr("tillwise.streaming.profiles.MIN_CARD_GROUPS", n_groups)
        append_input_files(folder, "ticket_feed", messages)
        result = query(spark, folder, folder / "out")
    (checkpoint,) = folder.glob("out/*/checkpoint")
    assert spark.read.format("statestore").load(str(checkpoint)).count() == 2
    return collect_rows(result)


def test_cards_sharing_a_state_row_keep_separate_profiles(spark, tmp_path, monkeypatch):
    profiles = run_in_two_card_groups(
        spark, tmp_path, monkeypatch, stream_profile_updates
    )
    assert_same_rows(
        profiles, run_duckdb_query(tmp_path, SQL_BY_QUERY[stream_profile_updates])
    )


def test_cards_sharing_a_state_row_emit_separate_events(spark, tmp_path, monkeypatch):
    events = run_in_two_card_groups(
        spark, tmp_path, monkeypatch, stream_migration_events
    )
    assert len(events) == 45
    assert_same_rows(
        events, run_duckdb_query(tmp_path, SQL_BY_QUERY[stream_migration_events])
    )


def test_cards_sharing_a_state_row_are_contacted_once_per_migration(
    spark, tmp_path, monkeypatch
):
    contacts = run_in_two_card_groups(
        spark, tmp_path, monkeypatch, stream_marketing_contacts
    )
    assert sorted(contact["message_no"] for contact in contacts) == [
        *range(30),
        *range(30, 60, 2),
    ]


def run_with_many_idle_cards(spark, folder, monkeypatch, query):
    """Run a batch of purchases by 30 of 3,000 stored cards and one new card; return its rows and the stored cards scored."""
    actions = [
        {"direction": "upgrade", "action_text": "Invite", "contact_channel": "Post"}
    ]
    model = make_spend_model({0: 100.0, 1: 0.0})
    profiles = [make_profile(f"c{i}") for i in range(1, 3001)]
    write_tables(folder, card_profiles=profiles, crm_actions=actions, **model)
    append_input_files(
        folder,
        "ticket_feed",
        [
            make_message(i, f"c{i}", "t", "2025-11-01", SECOND, (90.0, 0.0))
            for i in range(31)
        ],
    )
    scored_cards = set()
    steps_from_totals = replay.steps_from_totals

    def spy_steps_from_totals(tickets, stored, model):
        scored_cards.update(
            row.card_code for row in stored.select("card_code").collect()
        )
        return steps_from_totals(tickets, stored, model)

    monkeypatch.setattr(replay, "steps_from_totals", spy_steps_from_totals)
    monkeypatch.setattr("tillwise.streaming.profiles.MAX_NAMED_BUYERS", 10)
    return collect_rows(query(spark, folder, folder / "out")), scored_cards


def test_event_stream_skips_most_idle_profiles_in_large_batch(
    spark, tmp_path, monkeypatch
):
    events, scored_cards = run_with_many_idle_cards(
        spark, tmp_path, monkeypatch, stream_migration_events
    )
    assert len(events) == 31
    assert_same_rows(
        events, run_duckdb_query(tmp_path, SQL_BY_QUERY[stream_migration_events])
    )
    assert 30 <= len(scored_cards) < 150


def test_contact_stream_skips_most_idle_profiles_in_large_batch(
    spark, tmp_path, monkeypatch
):
    contacts, scored_cards = run_with_many_idle_cards(
        spark, tmp_path, monkeypatch, stream_marketing_contacts
    )
    assert sorted(contact["message_no"] for contact in contacts) == [*range(1, 31)]
    assert 30 <= len(scored_cards) < 150


def test_skewed_card_tickets_are_scored_across_multiple_tasks(spark, tmp_path):
    actions = [
        {"direction": "upgrade", "action_text": "Invite", "contact_channel": "Post"}
    ]
    model = make_spend_model({0: 2000.0, 1: 500.0, 2: 0.0})
    profiles = [make_profile("walk-in", monetary=100.5)]
    write_tables(tmp_path, card_profiles=profiles, crm_actions=actions, **model)
    feed = [
        make_message(i, "walk-in", f"t{i}", "2025-08-01", i * SECOND, (1.0, 0.0))
        for i in range(1, 1501)
    ]
    append_input_files(tmp_path, "ticket_feed", feed)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        contacts = stream_marketing_contacts(spark, tmp_path, tmp_path / "out")
    assert sorted(
        contacts.select("message_no", "from_cluster", "to_cluster").collect()
    ) == [(150, 2, 1), (1150, 1, 0)]
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("out/*/profile_steps.parquet/*/*.parquet")
    ]
    assert sum(row_counts) == len(feed) and max(row_counts) < len(feed) / 2


def test_state_update_preserves_precision_of_bigint_message_numbers_and_amounts(
    spark, tmp_path
):
    write_tables(
        tmp_path, card_profiles=[make_profile("a")], **make_spend_model({0: 0.0})
    )
    old, new, last = (
        make_message(2**62 + day, "a", "t", f"2025-07-0{day}", SECOND, (day / 7, 0.0))
        for day in (1, 8, 9)
    )
    append_input_files(tmp_path, "ticket_feed", [new, old], [old, last])
    profile = stream_profile_updates(
        spark, tmp_path, tmp_path, pacing=ONE_FILE_PER_BATCH
    ).first()
    assert (profile.monetary, profile.n_tickets, profile.last_message_no) == (
        1 / 7 + 8 / 7 + 9 / 7,
        3,
        2**62 + 9,
    )
