"""Version history and point-in-time queries for database objects."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schemaledger.analytics import history
from schemaledger.operators.catalog import get_baseline_objects
from schemaledger.operators.events import ddl_events
from schemaledger.plans import DEFAULT_SINCE
from schemaledger.sources.fleet import Fleet


def object_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each object with its validity interval."""
    return history.object_versions(ddl_events(Fleet.open(spark, data_dir)))


def objects_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Return the objects that existed at `moment`, based on the trace and the current catalog."""
    fleet = Fleet.open(spark, data_dir)
    return history.get_objects_as_of(
        ddl_events(fleet), get_baseline_objects(fleet), moment
    )


def conflicting_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible overwrites, where two logins changed the same object within an hour."""
    return history.conflicting_edits(ddl_events(Fleet.open(spark, data_dir)))


def object_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each object across the renames and rebuilds that split its history."""
    return history.object_lineage(ddl_events(Fleet.open(spark, data_dir)))
