"""Tests that streaming jobs handle out-of-order files, duplicates and restarts correctly."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from schemaledger.plans import activity, capture, polling
from schemaledger.streaming import reports, trace
from tests.awkward import generate_edge_case_tables
from tests.builders import at, event, module, report, values, write_fleet, write_rows
from tests.faults import stopped_while_writing

EDGE_CASE_TABLES = generate_edge_case_tables(seed=1)


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Write rows to a new input file, then start a new job to process all pending files."""

    def run(job_cls, data_dir, rows, **options):
        input_dir = tmp_path / "inbox"
        write_rows(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            job_cls.input_table,
            rows,
        )
        return job_cls(spark, data_dir, out, **options).drain(
            str(input_dir), files_per_batch=1
        )

    return run


@pytest.fixture
def replay(deliver, awkward_dir):
    """Stream the shuffled edge-case rows in three files, injecting a failure to reprocess one."""

    def run(job_cls, fail_after: str):
        rows = EDGE_CASE_TABLES[job_cls.input_table]
        deliver(job_cls, awkward_dir, rows[0::3])
        with stopped_while_writing(fail_after, committed=True):
            deliver(job_cls, awkward_dir, rows[1::3])
        return deliver(job_cls, awkward_dir, rows[2::3])

    return run


def test_change_set_stream_keeps_latest_event_per_object(spark, replay, awkward_dir):
    scripts_df = replay(trace.ChangeSetStream, fail_after="scripts")
    batch_df = capture.change_set_initial(spark, awkward_dir).filter(
        "last_operation != ''"
    )
    expected = {
        (row.db_id, row.name_key, row.object_type): row for row in batch_df.collect()
    }
    for row in scripts_df.collect():
        batch_row = expected.pop((row.db_id, row.name_key, row.object_type))
        assert row.file_name == f"[{batch_row.object_type}]{batch_row.object_name}.sql"
        assert row.last_change_time == batch_row.last_change_time
        assert row.last_operation == batch_row.last_operation
        assert row.source_code.split("\n")[0] == batch_row.source_code.split("\n")[0]
        if row.operation_text is not None:
            assert set(row.operation_text.split("\n")) <= set(
                batch_row.operation_text.split("\n")
            )
    assert not expected


def test_each_micro_batch_uses_current_catalog_snapshot(deliver, make_dir):
    data_dir = make_dir(catalog_modules=[module(1, "old"), module(2, "old")])
    deliver(trace.ChangeSetStream, data_dir, [event(1, "a", kind="P")])
    write_fleet(data_dir, catalog_modules=[module(1, "new"), module(2, "new")])
    scripts_df = deliver(
        trace.ChangeSetStream, data_dir, [event(2, "b", kind="P", object_id=2)]
    )
    assert values(scripts_df, "name_key", "source_code") == [
        ("a", "USE shop\nGO\nold"),
        ("b", "USE shop\nGO\nnew"),
    ]


def test_audit_feed_contains_each_event_exactly_once(spark, replay, awkward_dir):
    feed_df = replay(trace.AuditFeedStream, fail_after="audit_feed")
    columns = feed_df.drop("audit_line").columns
    assert values(feed_df, *columns) == values(
        capture.ddl_events(spark, awkward_dir), *columns
    )


def test_drop_alerts_count_each_drop_in_four_sliding_windows(
    spark, replay, awkward_dir
):
    window_counts = defaultdict(Counter)
    for drop in (
        capture.ddl_events(spark, awkward_dir).filter("operation = 'DROP'").collect()
    ):
        time = drop.change_time
        bucket_start = time.replace(
            minute=time.minute // 15 * 15, second=0, microsecond=0
        )
        for minutes in (0, 15, 30, 45):
            window_counts[drop.db_id, bucket_start - timedelta(minutes=minutes)][
                drop.object_type
            ] += 1
    expected = [
        (
            db_id,
            start,
            start + timedelta(hours=1),
            type_counts.total(),
            type_counts["U"],
        )
        for (db_id, start), type_counts in sorted(window_counts.items())
        if type_counts.total() >= 5
    ]
    assert expected
    assert values(replay(trace.DropAlertStream, fail_after="drop_counts")) == expected


def test_drop_arriving_weeks_late_is_counted_after_restart(deliver, make_dir):
    def ingest_drops(*minutes: int) -> list:
        drops = [event(minute, operation="DROP", minutes=minute) for minute in minutes]
        alerts_df = deliver(trace.DropAlertStream, data_dir, drops, min_drops=2)
        return values(alerts_df, "window_start", "drop_count")

    data_dir = make_dir()
    assert ingest_drops(600, 40 * 1440) == []
    assert ingest_drops(600, 659) == [(at(600), 2)]


@pytest.mark.parametrize("stop_after", ["session_events", "sessions"])
def test_streaming_sessions_match_batch_result(spark, replay, awkward_dir, stop_after):
    expected_df = activity.deployment_sessions(spark, awkward_dir).drop("object_count")
    assert values(replay(trace.SessionStream, stop_after)) == values(expected_df)


def test_late_event_merges_two_sessions(deliver, make_dir):
    def ingest_events(*minutes: int) -> list:
        events = [event(minute, minutes=minute) for minute in minutes]
        sessions_df = deliver(trace.SessionStream, data_dir, events)
        return values(sessions_df, "session_start", "session_end", "event_count")

    data_dir = make_dir()
    assert ingest_events(0, 60) == [(at(0), at(0), 1), (at(60), at(60), 1)]
    assert ingest_events(30, 60) == [(at(0), at(60), 3)]
    assert ingest_events(30) == [(at(0), at(60), 3)]


@pytest.mark.parametrize("stop_after", ["transaction_records", "transactions"])
def test_transaction_begin_and_end_records_are_matched_in_any_order(replay, stop_after):
    times_by_transaction = defaultdict(lambda: defaultdict(list))
    for row in {
        row["event_seq"]: row for row in EDGE_CASE_TABLES["trace_events"]
    }.values():
        key = row["db_id"], row["transaction_id"]
        if None not in key and row["event_class"] in (46, 47, 164):
            times_by_transaction[key][row["event_subclass"]].append(row["start_time"])
    expected = []
    for key, times_by_subclass in sorted(times_by_transaction.items()):
        begins, commits, rollbacks = (
            times_by_subclass[subclass] for subclass in (0, 1, 2)
        )
        outcome = "rolled_back" if rollbacks else "committed" if commits else "open"
        if begins:
            ended_at = max(commits + rollbacks, default=None)
            expected.append((*key, len(begins), min(begins), ended_at, outcome))
    assert values(replay(trace.TransactionStream, stop_after)) == expected


def test_streaming_source_state_matches_batch_result(spark, replay, awkward_dir):
    state_df = replay(reports.SourceStateStream, fail_after="source_settings")
    assert values(state_df) == values(
        polling.source_state_update(spark, awkward_dir), *state_df.columns
    )


def test_each_accepted_report_is_logged_exactly_once(spark, replay, awkward_dir, out):
    appended_df = replay(reports.RunLogStream, fail_after="run_log")
    resolved_df = polling.resolve_source_ids(spark, awkward_dir)
    accepted_df = resolved_df.filter("reason IS NULL").withColumnRenamed(
        "run_time", "update_time"
    )
    columns = appended_df.drop("log_id").columns
    assert values(appended_df, *columns) == values(accepted_df, *columns)

    log_ids = values(appended_df, "log_id")
    first_id = max(row["log_id"] for row in EDGE_CASE_TABLES["run_log"]) + 1
    assert log_ids == list(range(first_id, first_id + len(log_ids)))
    rejected = values(resolved_df.filter("reason IS NOT NULL"), "run_seq", "reason")
    assert (
        values(spark.read.parquet(f"{out}/rejected_runs"), "run_seq", "reason")
        == rejected
    )


def test_running_job_processes_files_as_they_arrive(spark, make_dir, tmp_path, out):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = trace.AuditFeedStream(spark, make_dir(), out)
    query = job.start(str(input_dir), interval="1 second")
    try:
        for seq in (1, 2):
            write_rows(tmp_path / "arriving", "trace_events", [event(1), event(seq)])
            (tmp_path / "arriving").rename(input_dir / f"{seq}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.read(), "event_seq") == [1, 2]


def test_failure_alerts_use_event_time_not_arrival_order(deliver, make_dir):
    def ingest_reports(*run_reports) -> list:
        return values(deliver(reports.FailureAlertStream, data_dir, run_reports))

    data_dir = make_dir()
    failures = [report(seq, "Shop ", ok=False, minutes=10 * seq) for seq in (1, 2, 3)]
    null_source_failures = [report(seq, None, ok=False) for seq in (7, 8, 9)]
    assert ingest_reports(*failures, *null_source_failures) == [
        ("shop", 3, at(10), at(30))
    ]
    with stopped_while_writing("failure_alerts"):
        ingest_reports(failures[2], report(4, ok=None, minutes=40))
    assert ingest_reports(report(5, minutes=15)) == [("shop", 3, at(20), at(40))]
    assert ingest_reports(failures[0], report(6, minutes=20)) == []
