"""Tests for failure recovery and idempotency of the jobs that write tables."""

import hashlib
from datetime import date, timedelta
from pathlib import Path

import pytest

from schemaledger import Fleet
from schemaledger.distributed.scratch import materialize_counted
from schemaledger.jobs.capture import get_checkpoint_table
from schemaledger.jobs.poll_cycle import poll_cycle, reset_sources
from schemaledger.jobs.run_log import RunLog, SourceSettings, record_runs
from schemaledger.jobs.script_store import ScriptExport, ScriptStore
from schemaledger.model import SENTINEL_TIMESTAMP
from schemaledger.plans import poll_health, polling
from schemaledger.plans.capture import (
    change_set,
    daily_change_backfill,
    rollover_capture,
)
from schemaledger.plans.polling import run_history
from schemaledger.plans.scripts import script_export
from schemaledger.sources.commits import publish
from schemaledger.sources.fleet import InputError
from tests.builders import (
    NOW,
    SINCE,
    at,
    database,
    event,
    logged,
    module,
    catalog_object,
    report,
    source,
    values,
    write_rows,
)
from tests.faults import fail_first_attempt, stopped_while_writing

SCRIPTED_OBJECTS_SCHEMA = """
    db_id bigint, name_key string, object_name string, object_type string, db_name string,
    object_id bigint, source_code string, last_change_time timestamp_ntz, last_event_seq bigint,
    last_operation string, operation_text string
"""


def scripted(spark, text: str, seq: int | None, db_id: int = 1):
    """Build a DataFrame of one captured procedure with `text` as its script and audit trail."""
    change_time = SENTINEL_TIMESTAMP if seq is None else at(seq)
    return spark.createDataFrame(
        [(db_id, "p", "p", "P", "shop", 1, text, change_time, seq, "ALTER", text)],
        SCRIPTED_OBJECTS_SCHEMA,
    )


def test_upserting_older_batch_updates_script_but_not_history(spark, out):
    store = ScriptStore(spark, out)
    for text, seq in (("new", 9), ("late", 5), ("tied", 9), ("reloaded", None)):
        store.upsert(scripted(spark, text, seq))
        stored = values(
            store.scripts(), "source_code", "operation_text", "last_change_time"
        )
        assert stored == [(text, "new", at(9))]


def test_interrupted_upsert_leaves_store_unchanged(spark, out):
    store = ScriptStore(spark, out)
    store.upsert(scripted(spark, "first", 1))
    with stopped_while_writing("scripts"):
        store.upsert(scripted(spark, "lost", 2))
    assert values(store.scripts(), "source_code") == ["first"]

    store.upsert(scripted(spark, "other", 1, db_id=-2))
    assert values(store.scripts(1), "source_code") == ["first"]
    assert values(store.scripts(-2), "source_code") == ["other"]


def test_auto_compaction_retains_superseded_commits(spark, out, monkeypatch):
    monkeypatch.setattr(ScriptStore, "MIN_COMMITS_TO_COMPACT", 3)
    store = ScriptStore(spark, out)
    for text, seq in (("a", 1), ("b", 3), ("c", 2), ("d", 2)):
        store.upsert(scripted(spark, text, seq))
    assert [commit.mode for commit in store.live_commits()] == ["replace", "append"]
    assert values(store.scripts(), "source_code", "operation_text") == [("d", "b")]
    assert [Path(folder).exists() for folder in store.superseded()] == [True] * 3


def test_export_keeps_scripts_with_colliding_names_and_overwrites_previous_export(
    spark, make_dir, out
):
    script_export(
        spark, make_dir(catalog_objects=[catalog_object(9, "gone", "P")]), out=out
    )
    data_dir = make_dir(
        catalog_objects=[catalog_object(1, "a b", "P"), catalog_object(2, "ab", "P")],
        catalog_modules=[module(1, "订单\n"), module(2, "second")],
    )
    manifest = script_export(spark, data_dir, out=out)

    expected_scripts = ["USE shop\r\nGO\r\nsecond", "USE shop\r\nGO\r\n订单\n"]
    assert (
        values(ScriptExport(spark, out).file(1, "[P]ab.sql"), "source_code")
        == expected_scripts
    )
    assert values(manifest, "size_bytes", "sha256", "name_clashes") == [
        (len(text.encode()), hashlib.sha256(text.encode()).hexdigest(), 1)
        for text in expected_scripts
    ]


def test_single_day_backfill_overwrites_only_that_day(spark, make_dir, out):
    def run_backfill(*events, **options) -> list:
        changes_df = daily_change_backfill(
            spark, make_dir(trace_events=events), out=out, **options
        )
        return [
            (time.day, name)
            for time, name in values(changes_df, "poll_time", "name_key")
        ]

    assert run_backfill(event(1, "a", minutes=0), event(2, "b")) == [
        (15, "a"),
        (16, "b"),
    ]
    corrected = [
        event(3, "x", minutes=0),
        event(4, "c", minutes=1440),
        event(5, minutes=1441),
    ]
    assert run_backfill(*corrected, poll_date=date(2024, 1, 16)) == [
        (15, "a"),
        (16, "c"),
    ]
    assert run_backfill(poll_date=date(2024, 1, 15)) == [(16, "c")]


def test_record_runs_recovers_from_failure_at_each_write(spark, make_dir, out):
    data_dir = make_dir(
        source_settings=[source(vcs_path="kept")],
        run_log=[logged(40)],
        run_results=[
            report(1, minutes=9),
            report(1, minutes=9),
            report(2),
            report(3, "who"),
        ],
    )
    fleet = Fleet.open(spark, data_dir)
    for table in ("run_log", "rejected_runs", "source_settings"):
        with stopped_while_writing(table):
            record_runs(fleet, out)
    settings = record_runs(fleet, out)

    assert values(settings, "vcs_path", "last_update") == [("kept", at(9))]
    history = values(
        run_history(spark, data_dir, out), "log_id", "source_name", "update_time"
    )
    assert history == [(40, "shop", at(0)), (41, "shop", at(0)), (42, "shop", at(9))]
    assert spark.sql("SELECT * FROM run_history").count() == 3
    quarantine_df = RunLog(fleet.run_log, out).quarantine.read()
    assert values(quarantine_df, "run_seq", "reason") == [(3, "unknown_source")]


def test_retried_tasks_write_and_count_each_row_once(spark, out):
    flaky_df = fail_first_attempt(spark.range(0, 50_000, 1, 2))
    materialized_df, row_count = materialize_counted(flaky_df)
    assert (materialized_df.count(), row_count, publish(flaky_df, out).count()) == (
        50_000,
    ) * 3


def test_persisted_state_is_merged_with_current_config(make_fleet, out):
    record_runs(
        make_fleet(source_settings=[source()], run_results=[report(1, minutes=5)]), out
    )
    updated_fleet = make_fleet(
        source_settings=[source(poll_interval=5), source("added")]
    )
    settings_df = SourceSettings(updated_fleet.settings, out).current()
    assert values(settings_df, "poll_interval", "last_update") == [
        (5, at(5)),
        (60, None),
    ]


@pytest.fixture(scope="module")
def polled_fleet(make_fleet):
    def build_fleet(*events):
        fresh_state = {"last_change_time": SINCE, "last_success_time": NOW}
        return make_fleet(
            source_settings=[
                source(**fresh_state),
                source("lost", 2, db_id=9),
                source("no id", None),
            ],
            catalog_objects=[catalog_object(1, "a", "P"), catalog_object(2, "b", "P")],
            trace_events=events,
        )

    return build_fleet


def test_poll_cycle_recovers_from_failure_at_each_write(spark, polled_fleet, out):
    fleet = polled_fleet(event(1, "a", kind="P"))
    settings = SourceSettings(fleet.settings, out)
    for table in (
        "scripts",
        "poll_outcomes",
        "run_log",
        "rejected_runs",
        "source_settings",
    ):
        with stopped_while_writing(table):
            poll_cycle(fleet, NOW, out)
        assert values(settings.current()) == values(fleet.settings)
    poll_cycle(fleet, NOW, out)
    poll_cycle(fleet, NOW, out)

    log = RunLog(fleet.run_log, out)
    assert values(log.read(), "log_id", "source_id", "update_count", "error_desc") == [
        (1, 2, 0, "the database is not monitored"),
        (2, 1, 1, ""),
    ]
    assert values(log.quarantine.read(), "source_name", "update_count") == [
        ("no id", 2)
    ]
    assert values(ScriptStore(spark, out).scripts(), "file_name") == [
        "[P]a.sql",
        "[P]b.sql",
    ]
    assert values(settings.current(), "last_change_time") == [at(1), at(1), None]


def test_next_poll_cycle_resumes_from_updated_checkpoints(spark, polled_fleet, out):
    alter_event = event(1, "a", kind="P")
    drop_event = event(2, "b", "DROP", 2, "P", object_id=2)
    poll_cycle(polled_fleet(alter_event), NOW, out)
    fleet = polled_fleet(alter_event, drop_event)
    outcomes = poll_cycle(fleet, NOW + timedelta(minutes=10), out).filter("is_success")

    assert values(outcomes, "is_first_run", "update_count") == [(0, 1), (0, 1)]
    assert values(ScriptStore(spark, out).scripts(), "last_operation") == [
        "ALTER",
        "DROP",
    ]
    assert values(RunLog(fleet.run_log, out).read(), "log_id") == [1, 2, 3, 4]


def test_reports_read_persisted_poll_state_and_reset_forces_reload(
    spark, make_dir, out
):
    data_dir = make_dir(
        source_settings=[source("a"), source("b", 2)],
        catalog_objects=[catalog_object(1, "t"), catalog_object(2, "u")],
        trace_events=[event(1)],
    )
    polling.poll_cycle(spark, data_dir, at(5), out)
    plan = polling.source_plan(spark, data_dir, at(6), out)
    assert values(plan, "last_change_time", "is_first_run") == [(at(1), 0)] * 2
    assert values(polling.pending_changes(spark, data_dir, out), "pending_events") == [
        0,
        0,
    ]
    assert (
        values(poll_health.source_state_rebuild(spark, data_dir, out), "in_sync")
        == [True] * 2
    )

    polling.reset_sources(spark, data_dir, out, ["b"])
    poll_df = polling.poll_round(spark, data_dir, at(7), out)
    columns = (
        "source_name",
        "checkpoint_time",
        "is_first_run",
        "update_count",
        "stored_scripts",
    )
    assert values(poll_df, *columns) == [
        ("a", at(1), 0, 0, 2),
        ("b", SENTINEL_TIMESTAMP, 1, 2, 2),
    ]
    with pytest.raises(InputError, match="no source named 'c'"):
        polling.reset_sources(spark, data_dir, out, ["c"])


def test_retrying_interrupted_poll_preserves_later_reset(polled_fleet, out):
    fleet = polled_fleet(event(1, "a", kind="P"))
    with stopped_while_writing("source_settings"):
        poll_cycle(fleet, NOW, out)
    reset_sources(fleet, fleet.settings.filter("source_name = 'shop'"), out)
    poll_cycle(fleet, NOW, out)
    settings_df = SourceSettings(fleet.settings, out).current()
    assert dict(values(settings_df, "source_name", "last_success_time")) == {
        "shop": None,
        "lost": None,
        "no id": NOW,
    }
    assert values(RunLog(fleet.run_log, out).read(), "log_id") == [1, 2]


def test_log_ids_stay_unique_when_input_log_grows(spark, make_dir, out):
    def append_and_get_log_ids(input_ids: list[int], seq: int) -> list[int]:
        tables = {"run_log": list(map(logged, input_ids)), "run_results": [report(seq)]}
        data_dir = make_dir(source_settings=[source()], **tables)
        return values(polling.run_log_append(spark, data_dir, out), "log_id")

    assert append_and_get_log_ids([1], seq=1) == [1, 2]
    assert append_and_get_log_ids([1, 3, 50], seq=2) == [1, 2, 3, 50, 51]
    with pytest.raises(InputError, match="log_id 51"):
        append_and_get_log_ids([1, 3, 50, 51], seq=3)


def test_duplicate_report_is_ignored_but_new_report_can_rewind_checkpoint(
    make_fleet, out
):
    def record_and_get_checkpoint(seq: int, minutes: int):
        reports = [report(seq, minutes=minutes, last_change_time=at(minutes))]
        fleet = make_fleet(source_settings=[source()], run_results=reports)
        return record_runs(fleet, out).first().last_change_time

    checkpoints = [
        record_and_get_checkpoint(*args) for args in [(1, 1), (2, 90), (1, 1), (3, 5)]
    ]
    assert checkpoints == [at(1), at(90), at(90), at(5)]


def test_rollover_capture_preserves_state_of_other_databases(
    spark, make_dir, tmp_path, out
):
    data_dir = make_dir(
        monitored_dbs=[database(1), database(2)],
        catalog_objects=[catalog_object(9, "old")],
    )
    Path(data_dir, "trace_events.parquet").unlink()

    def run_capture(*events, **options) -> list:
        trace_path = tmp_path / "in" / f"log_{events[0]['event_seq']}.parquet"
        write_rows(trace_path, "trace_events", events)
        changes_df = rollover_capture(
            spark, data_dir, str(tmp_path / "in"), out=out, **options
        )
        return values(changes_df, "name_key", "checkpoint_time")

    assert run_capture(event(1, "a"), event(2, "b", db_id=2)) == [
        (n, None) for n in ("a", "b", "old")
    ]
    next_batch = (
        event(3, "c", minutes=2),
        event(4, "d", minutes=3, db_id=2),
        event(5, "late", db_id=2),
    )
    assert run_capture(*next_batch, db_ids=[2]) == [("d", at(1))]
    assert values(get_checkpoint_table(spark, out).read()) == [(1, at(1)), (2, at(3))]
    assert values(
        change_set(spark, data_dir, at(1), db_ids=[1], out=out), "name_key"
    ) == ["c"]
    assert values(get_checkpoint_table(spark, out).read()) == [(1, at(2)), (2, at(3))]
    assert values(ScriptStore(spark, out).scripts(), "name_key") == [
        "a",
        "b",
        "c",
        "d",
        "old",
    ]
