"""Individual capture pipeline stages, for debugging where an event or object is filtered out."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schemaledger.model import EVENT_ORDER, OBJECT_ID, OBJECT_KEY
from schemaledger.operators import catalog, changes, events
from schemaledger.operators.capture import capture
from schemaledger.plans import DEFAULT_SINCE
from schemaledger.sources.fleet import Fleet


def ddl_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trace records that mark the start of a DDL statement on a tracked object type."""
    return events.filter_tracked_records(Fleet.open(spark, data_dir).trace)


def ddl_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked records with their numeric codes decoded to labels."""
    decoded_df = events.decode(ddl_event_filter(spark, data_dir))
    return decoded_df.drop(
        "object_type_code", "event_class", "event_subclass", "start_time"
    )


def capture_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter tracked records to databases with tracing enabled and add the database name."""
    fleet = Fleet.open(spark, data_dir)
    return events.filter_to_traced_databases(
        events.filter_tracked_records(fleet.trace), fleet.databases
    )


def exclude_system_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked records, excluding those for system tables."""
    fleet = Fleet.open(spark, data_dir)
    enriched_df = events.with_catalog_entry(
        events.filter_tracked_records(fleet.trace), fleet.objects
    )
    return events.exclude_system_objects(enriched_df).select(*fleet.trace.columns)


def qualified_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original, schema-qualified and normalized object name of each tracked record."""
    fleet = Fleet.open(spark, data_dir)
    enriched_df = events.with_catalog_entry(
        events.filter_tracked_records(fleet.trace), fleet.objects
    )
    name_columns = ["bare_name", "object_name", "name_key"]
    return events.qualify_names(enriched_df).select(
        "event_seq", *OBJECT_ID, *name_columns
    )


def changes_since(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Return the deduplicated DDL events since the checkpoint."""
    events_df = events.get_events_since(Fleet.open(spark, data_dir), since)
    return events.deduplicate_events(events_df).select(*events.EVENT_COLUMNS)


def audit_lines(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Return the unescaped audit trail line for each event."""
    audit_line = events.audit_line().alias("audit_line")
    return changes_since(spark, data_dir, since).select(
        *OBJECT_KEY, *EVENT_ORDER, audit_line
    )


def object_rollup(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Return the maximum object ID and latest change time for each changed object."""
    changed_df = changes.roll_up(
        events.get_events_since(Fleet.open(spark, data_dir), since)
    )
    return changed_df.select(*OBJECT_KEY, "object_id", "last_change_time")


def last_operation(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Return the latest operation for each changed object."""
    changed_df = changes.roll_up(
        events.get_events_since(Fleet.open(spark, data_dir), since)
    )
    return changed_df.select(*OBJECT_KEY, "last_event_seq", "last_operation")


def table_type_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the internal catalog name and user-facing name of each table type."""
    fleet = Fleet.open(spark, data_dir)
    table_types_df = catalog.with_bare_names(
        fleet.objects_of_type("TT"), fleet.table_types
    )
    return table_types_df.select(*OBJECT_ID, "object_name", "bare_name")


def initial_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects an initial load would script, with their catalog IDs where present."""
    objects_df = capture(Fleet.open(spark, data_dir), initial=True).objects
    detail_columns = [
        "object_name",
        "object_id",
        "live_object_id",
        "last_change_time",
        "last_operation",
    ]
    return objects_df.select(*OBJECT_KEY, *detail_columns)


def change_set_output(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Return the eight-column change set for version-control clients, without the fleet keys."""
    return (
        capture(Fleet.open(spark, data_dir), since)
        .change_set()
        .drop("db_id", "name_key")
    )
