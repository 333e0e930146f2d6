"""Change capture: changed objects, audit trails and checkpoints for the next poll."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from schemaledger.distributed.scratch import new_scratch_path
from schemaledger.functions.times import timestamp_literal
from schemaledger.jobs.backfill import DailyChanges
from schemaledger.jobs.capture import capture_from_checkpoints, publish_capture
from schemaledger.jobs.ingest import TraceTable
from schemaledger.jobs.written import load_fleet_with_trace
from schemaledger.model import OBJECT_KEY
from schemaledger.operators import catalog, changes, events
from schemaledger.operators.capture import capture
from schemaledger.plans import DEFAULT_NOW, DEFAULT_SINCE, resolve_now
from schemaledger.sources.fleet import Fleet

_LAST_CHANGE_COLUMNS = [
    "object_name",
    "object_id",
    "last_change_time",
    "last_operation",
]


def change_set(
    spark: SparkSession,
    data_dir: str,
    since: datetime = DEFAULT_SINCE,
    initial: bool = False,
    db_ids: list[int] | None = None,
    now: datetime | None = None,
    out: str | None = None,
) -> DataFrame:
    """Capture objects changed since the checkpoint, with last operation, audit trail and script.

    The change set is merged into the script store. It is also written out along with the events
    quarantined for having no object name, and each database's tracing flag and next checkpoint.
    """
    fleet = load_fleet_with_trace(spark, data_dir, out)
    capture_result = capture(fleet, since, initial=initial, db_ids=db_ids)
    return publish_capture(
        capture_result, resolve_now(now, out), out or new_scratch_path(spark)
    )


def change_set_initial(
    spark: SparkSession,
    data_dir: str,
    db_ids: list[int] | None = None,
    now: datetime | None = None,
    out: str | None = None,
) -> DataFrame:
    """Run an initial or recovery load, scripting every object in the trace or catalog."""
    return change_set(spark, data_dir, initial=True, db_ids=db_ids, now=now, out=out)


def rollover_capture(
    spark: SparkSession,
    data_dir: str,
    rollover_dir: str,
    name: str = "log*",
    db_ids: list[int] | None = None,
    now: datetime | None = None,
    out: str | None = None,
) -> DataFrame:
    """Ingest the available rollover files and capture each database from its checkpoint.

    A database without a checkpoint gets a full load. `data_dir` does not need to contain a trace.
    """
    output_dir = out or new_scratch_path(spark)
    trace = TraceTable(spark, output_dir)
    trace.ingest(rollover_dir, name)
    fleet = Fleet.open(spark, data_dir).with_tables(trace_events=trace.events.read())
    selected_fleet = fleet if db_ids is None else fleet.only(db_ids)
    return capture_from_checkpoints(selected_fleet, resolve_now(now, out), output_dir)


def ddl_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and decoded CREATE, ALTER and DROP events, with qualified names."""
    return events.ddl_events(Fleet.open(spark, data_dir)).select(*events.EVENT_COLUMNS)


def unnamed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked events that capture quarantines because they have no object name."""
    return events.unnamed_events(Fleet.open(spark, data_dir))


def changed_objects(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Return objects changed since the checkpoint and their last operation, without scripts."""
    recent_events = events.deduplicate_events(
        events.get_events_since(Fleet.open(spark, data_dir), since)
    )
    object_changes = changes.roll_up(recent_events, count("*").alias("event_count"))
    return object_changes.select(
        *OBJECT_KEY, *_LAST_CHANGE_COLUMNS, "last_event_seq", "event_count"
    )


def audit_trail(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Build each changed object's audit trail text: who did what, when and on which server."""
    trails = changes.roll_up_with_trail(
        events.get_events_since(Fleet.open(spark, data_dir), since)
    )
    return trails.select(*OBJECT_KEY, "operation_text", "line_count")


def hourly_audit_trail(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Split audit trails by hour, for objects whose full trail is too large for a single value."""
    hourly_trails = changes.build_hourly_trails(
        events.get_events_since(Fleet.open(spark, data_dir), since)
    )
    return hourly_trails.selectExpr(
        *OBJECT_KEY, "change_time AS last_change_time", "operation_text", "line_count"
    )


def paged_audit_trail(
    spark: SparkSession,
    data_dir: str,
    since: datetime = DEFAULT_SINCE,
    page_events: int = 1000,
) -> DataFrame:
    """Paginate audit trails, keeping page size bounded regardless of an object's event count."""
    recent_events = events.get_events_since(Fleet.open(spark, data_dir), since)
    return changes.build_paged_trails(recent_events, page_events).selectExpr(
        *OBJECT_KEY,
        "page_no",
        "change_time AS last_change_time",
        "operation_text",
        "line_count"
    )


def baseline_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trackable object in the traced databases, with its version control name."""
    return catalog.get_baseline_objects(Fleet.open(spark, data_dir))


def untouched_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return objects with no changes in the trace, which only an initial load captures."""
    fleet = Fleet.open(spark, data_dir)
    baseline = catalog.get_baseline_objects(fleet)
    unchanged_objects = changes.get_unchanged_objects(
        baseline, events.get_changed_object_keys(fleet)
    )
    return unchanged_objects.select(
        *OBJECT_KEY, *_LAST_CHANGE_COLUMNS, "operation_text"
    )


def next_checkpoint(
    spark: SparkSession,
    data_dir: str,
    since: datetime = DEFAULT_SINCE,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Compute each traced database's next checkpoint for both incremental and initial loads."""
    fleet = Fleet.open(spark, data_dir)
    object_changes = changes.roll_up(events.get_delivered_events(fleet))
    is_recent = isnotnull("last_event_seq") & (
        col("last_change_time") > timestamp_literal(since)
    )
    return changes.next_checkpoints(
        changes.build_initial_snapshot(
            object_changes, catalog.get_baseline_objects(fleet)
        ),
        fleet.databases,
        now,
        incremental_checkpoint=is_recent,
        initial_checkpoint=lit(True),
    )


def daily_change_backfill(
    spark: SparkSession,
    data_dir: str,
    poll_date: date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Backfill one change record per object and day, or rerun one `poll_date`; return the table."""
    delivered_events = events.get_delivered_events(Fleet.open(spark, data_dir))
    table = DailyChanges(spark, out or new_scratch_path(spark))
    if poll_date:
        table.rerun(delivered_events, poll_date)
    else:
        table.backfill(delivered_events)
    return table.read().drop("poll_date")
