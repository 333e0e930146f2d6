"""Input loading and validation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from schemaledger.distributed.scratch import materialize, new_scratch_path
from schemaledger.jobs.ingest import TraceTable
from schemaledger.operators import catalog
from schemaledger.operators.constraints import FLEET_CONSTRAINTS, find_violations
from schemaledger.sources.fleet import Fleet
from schemaledger.sources.rollover import list_rollover_files, scan_rollover_files


def trace_scan(spark: SparkSession, data_dir: str, name: str = "log*") -> DataFrame:
    """Read the parseable records in a rollover directory, including duplicates and noise."""
    records = materialize(
        scan_rollover_files(list_rollover_files(spark, data_dir, name))
    )
    return records.filter("unparsed IS NULL").drop("unparsed", "file_name")


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the objects in the catalog snapshot, trimming the padding from their type codes."""
    return Fleet.open(spark, data_dir).objects


def trace_ingest(
    spark: SparkSession, data_dir: str, name: str = "log*", out: str | None = None
) -> DataFrame:
    """Ingest a directory of CSV, JSON and Parquet rollover files as a deduplicated event table."""
    table = TraceTable(spark, out or new_scratch_path(spark))
    table.ingest(data_dir, name)
    return table.events.read()


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every catalog object with its details. Fails if a table or column is missing."""
    return catalog.build_object_inventory(Fleet.open(spark, data_dir))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate the declared not-null, length and primary key constraints."""
    fleet = Fleet.open(spark, data_dir)
    violations = (
        find_violations(fleet.table(rules.table_name), rules)
        for rules in FLEET_CONSTRAINTS
    )
    return reduce(DataFrame.unionByName, violations)
