"""Transform raw audit records into a clean log of DDL events."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from schemaledger.distributed.joins import lookup_join, salted_join
from schemaledger.distributed.ordered import deduplicate_by_key
from schemaledger.functions.formats import (
    AUDIT_LINE_TEMPLATE,
    map_code_to_label,
    render_template,
)
from schemaledger.functions.names import fold, qualify_name
from schemaledger.functions.times import format_timestamp, date_of, timestamp_literal
from schemaledger.model import (
    BEGIN,
    DEFAULT_SCHEMA,
    SENTINEL_TIMESTAMP,
    OBJECT_ID,
    OBJECT_KEY,
    OBJECT_TYPES,
    OPERATIONS,
)
from schemaledger.sources.fleet import Fleet

EVENT_COLUMNS = [
    "event_seq",
    "db_id",
    "db_name",
    "object_name",
    "name_key",
    "object_type",
    "object_id",
    "change_time",
    "operation",
    "server_name",
    "login_name",
    "application_name",
    "transaction_id",
]
# Maximum number of database ids in a scan's IN filter.
_MAX_LISTED_DATABASES = 2000


def filter_ddl_records(trace: DataFrame, *subclasses: int) -> DataFrame:
    """Keep the CREATE, ALTER and DROP records of the given subclasses, for any object type."""
    return trace.filter(
        col("event_class").isin(*OPERATIONS) & col("event_subclass").isin(*subclasses)
    )


def filter_tracked_records(trace: DataFrame) -> DataFrame:
    """Keep the records that begin a DDL statement on a version-controlled object type."""
    return filter_ddl_records(trace, BEGIN).filter(
        col("object_type_code").isin(*OBJECT_TYPES)
    )


def decode(records: DataFrame) -> DataFrame:
    """Add `object_type` and `operation` (null for unknown codes) and `change_time`."""
    return records.withColumns(
        {
            "object_type": map_code_to_label("object_type_code", OBJECT_TYPES),
            "operation": map_code_to_label("event_class", OPERATIONS),
            "change_time": col("start_time"),
        }
    )


def get_traced_databases(databases: DataFrame) -> DataFrame:
    """Return the id and name of each database whose server has tracing enabled."""
    return databases.filter("trace_enabled").select("db_id", "db_name")


def filter_to_traced_databases(df: DataFrame, databases: DataFrame) -> DataFrame:
    """Keep the rows of traced databases and add `db_name`."""
    return lookup_join(df, get_traced_databases(databases), ["db_id"], "inner")


def get_catalog_entries(objects: DataFrame) -> DataFrame:
    """Return the object attributes available only in the catalog: `schema_name` and `is_system`.

    After a left join to records, both are null for a dropped object. Non-system objects in the
    default schema are handled the same way, so they are omitted, which keeps most of the catalog
    out of the join.
    """
    is_system = col("object_type") == "S"
    lookup_objects = objects.filter(is_system | (fold("schema_name") != DEFAULT_SCHEMA))
    return lookup_objects.select(
        *OBJECT_ID, "schema_name", is_system.alias("is_system")
    )


def with_catalog_entry(records: DataFrame, objects: DataFrame) -> DataFrame:
    """Add the `get_catalog_entries` columns for each record's object."""
    return lookup_join(records, get_catalog_entries(objects), OBJECT_ID)


def exclude_system_objects(records: DataFrame) -> DataFrame:
    """Drop the records on system tables, which the trace reports like user tables."""
    return records.filter("is_system IS NOT TRUE")


def qualify_names(records: DataFrame) -> DataFrame:
    """Prefix `object_name` with its schema and add `name_key`; `bare_name` keeps the original."""
    qualified_name = qualify_name("schema_name", "object_name")
    qualified = records.withColumns(
        {"bare_name": col("object_name"), "object_name": qualified_name}
    )
    return qualified.withColumn("name_key", fold("object_name"))


def _decode_named_records(fleet: Fleet) -> DataFrame:
    return decode(filter_tracked_records(fleet.trace).filter(isnotnull("object_name")))


def get_delivered_events(fleet: Fleet) -> DataFrame:
    """Return the decoded, qualified DDL events of traced databases, including duplicate deliveries.

    Use this where duplicates cannot affect the result, to avoid the cost of deduplication.
    """
    records = _decode_named_records(fleet)
    traced = filter_to_traced_databases(records, fleet.databases)
    entries = get_catalog_entries(fleet.objects)
    enriched = salted_join(
        traced, entries, OBJECT_ID, spread="event_seq", probe=records
    )
    events = qualify_names(exclude_system_objects(enriched))
    return events.select(*EVENT_COLUMNS, "bare_name", "salt")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate the output of `get_delivered_events`.

    `event_seq` alone identifies an event; the other key columns let this reuse the catalog join's
    shuffle.
    """
    return deduplicate_by_key(events, "event_seq", *OBJECT_ID, "salt").drop("salt")


def ddl_events(fleet: Fleet) -> DataFrame:
    """Return the deduplicated log of tracked DDL events in traced databases."""
    return deduplicate_events(get_delivered_events(fleet))


def unnamed_events(fleet: Fleet) -> DataFrame:
    """Return tracked records of traced databases that lack an object name and can't be captured."""
    unnamed_records = filter_tracked_records(fleet.trace).filter(isnull("object_name"))
    return deduplicate_by_key(
        filter_to_traced_databases(unnamed_records, fleet.databases), "event_seq"
    )


def filter_changes_since(events: DataFrame, since: datetime | None) -> DataFrame:
    """Keep the events strictly after `since`; the result is empty if `since` is None."""
    return events.filter(col("change_time") > timestamp_literal(since))


def filter_trace_since(fleet: Fleet, since: datetime | None) -> Fleet:
    """Filter the fleet's trace to records strictly after `since`, pruning by date if possible."""
    predicate = col("start_time") > timestamp_literal(since)
    if "event_date" in fleet.trace.columns:
        predicate &= col("event_date") >= date_of(timestamp_literal(since))
    return fleet.with_tables(trace_events=fleet.trace.filter(predicate))


def get_events_since(fleet: Fleet, since: datetime | None) -> DataFrame:
    """Return the delivered events strictly after `since`, pushing the filter down to the scan."""
    return get_delivered_events(filter_trace_since(fleet, since))


def filter_trace_by_checkpoints(fleet: Fleet, checkpoints: DataFrame) -> Fleet:
    """Filter the fleet's trace to records strictly after their database's `since` (all if null).

    `checkpoints` has one row per database; unlisted databases are excluded. Databases with a
    checkpoint are scanned incrementally from the earliest checkpoint. Only those without one, if
    any, get a full scan; if there are too many for an IN filter, one full scan covers all databases.
    """
    has_checkpoint = coalesce(
        col("since") > timestamp_literal(SENTINEL_TIMESTAMP), lit(False)
    )
    incremental_dbs = checkpoints.filter(has_checkpoint)
    full_scan_dbs = checkpoints.filter(~has_checkpoint)
    (min_since,) = incremental_dbs.agg(F.min("since")).first()
    scans = [(filter_trace_since(fleet, min_since).trace, incremental_dbs)]
    db_ids = full_scan_dbs.select("db_id").dropna().take(_MAX_LISTED_DATABASES + 1)
    if len(db_ids) > _MAX_LISTED_DATABASES:
        scans = [(fleet.trace, checkpoints)]
    elif db_ids:
        in_list = ", ".join(str(db_id) for (db_id,) in db_ids)
        scans.append((fleet.trace.filter(f"db_id IN ({in_list})"), full_scan_dbs))
    joined_scans = (
        lookup_join(scan, dbs.select("db_id", "since"), ["db_id"], "inner")
        for scan, dbs in scans
    )
    records = reduce(DataFrame.union, joined_scans).filter(
        "since IS NULL OR start_time > since"
    )
    return fleet.with_tables(trace_events=records.drop("since"))


def get_changed_object_keys(fleet: Fleet, since: datetime | None = None) -> DataFrame:
    """Return the distinct keys of objects with an event, strictly after `since` if it is given."""
    records = _decode_named_records(
        filter_trace_since(fleet, since) if since else fleet
    )
    distinct_names = records.select(*OBJECT_ID, "object_name", "object_type").distinct()
    enriched = with_catalog_entry(
        filter_to_traced_databases(distinct_names, fleet.databases), fleet.objects
    )
    return (
        qualify_names(exclude_system_objects(enriched)).select(*OBJECT_KEY).distinct()
    )


def audit_line() -> Column:
    """Format an event as an audit trail line; null if the login or the server is unknown."""
    return render_template(AUDIT_LINE_TEMPLATE, time=format_timestamp("change_time"))
