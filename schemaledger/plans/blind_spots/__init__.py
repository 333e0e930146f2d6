"""Gaps in version control coverage and their causes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schemaledger.analytics import blind_spots
from schemaledger.jobs.written import load_persisted_fleet
from schemaledger.model import TABLE
from schemaledger.operators.catalog import get_baseline_objects, get_readable_modules
from schemaledger.operators.events import (
    ddl_events,
    get_delivered_events,
    get_events_since,
)
from schemaledger.plans import DEFAULT_SINCE, resolve_now
from schemaledger.sources.fleet import Fleet


def dropped_tables(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Find changed tables that no longer exist under their name, and who last dropped them."""
    fleet = Fleet.open(spark, data_dir)
    return blind_spots.find_dropped_tables(
        get_events_since(fleet, since), get_baseline_objects(fleet, TABLE)
    )


def script_gaps(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Find changed modules whose script would contain no code, with the cause."""
    fleet = Fleet.open(spark, data_dir)
    return blind_spots.find_script_gaps(
        get_events_since(fleet, since),
        get_baseline_objects(fleet),
        get_readable_modules(fleet),
    )


def trace_catalog_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose latest event is inconsistent with the current catalog."""
    fleet = Fleet.open(spark, data_dir)
    return blind_spots.find_trace_catalog_mismatches(
        get_delivered_events(fleet), get_baseline_objects(fleet)
    )


def uncommitted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find captured changes whose transaction was rolled back or never completed."""
    fleet = Fleet.open(spark, data_dir)
    return blind_spots.find_uncommitted_changes(
        get_delivered_events(fleet), fleet.trace
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that checkpointed polling can miss because one at least as new arrived first."""
    return blind_spots.late_events(ddl_events(Fleet.open(spark, data_dir)))


def capture_lag(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the lag between each change and the next successful poll of its database."""
    fleet = load_persisted_fleet(spark, data_dir, out)
    return blind_spots.capture_lag(ddl_events(fleet), fleet.settings, fleet.run_log)


def lost_versions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find object versions that were overwritten before they reached version control."""
    fleet = load_persisted_fleet(spark, data_dir, out)
    return blind_spots.lost_versions(ddl_events(fleet), fleet.settings, fleet.run_log)


def coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    out: str | None = None,
) -> DataFrame:
    """Find databases whose changes are not reaching version control, with the reason."""
    return blind_spots.find_coverage_gaps(
        load_persisted_fleet(spark, data_dir, out), resolve_now(now, out)
    )
