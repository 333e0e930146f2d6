"""Search, dependency analysis and lineage for stored code."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schemaledger.analytics import code, lineage, restore
from schemaledger.operators.events import get_changed_object_keys
from schemaledger.plans import DEFAULT_SINCE
from schemaledger.sources.fleet import Fleet

# Dirty reads, dynamic SQL, wildcard selects and cursors.
RISKY_TERMS = ["nolock", "sp_executesql", "select *", "cursor for"]


def code_search(
    spark: SparkSession, data_dir: str, terms: list[str] | None = None
) -> DataFrame:
    """Find lines of stored code that contain the given terms, defaulting to `RISKY_TERMS`."""
    return code.search_code(Fleet.open(spark, data_dir), terms or RISKY_TERMS)


def module_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects referenced by each procedure, view and function."""
    return code.DependencyGraph(Fleet.open(spark, data_dir)).dependencies


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored code that references an object that no longer exists in its database."""
    return code.find_broken_references(Fleet.open(spark, data_dir))


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each view column back to its source table columns."""
    return lineage.build_column_lineage(Fleet.open(spark, data_dir))


def revised_column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `column_lineage` after applying view revisions made since the catalog snapshot."""
    return lineage.build_column_lineage(
        lineage.apply_view_revisions(Fleet.open(spark, data_dir))
    )


def restore_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each object is restorable from captured scripts, or which script blocks it."""
    return restore.assess_restore_readiness(Fleet.open(spark, data_dir))


def change_impact(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Find all code that depends on each changed table and should be retested."""
    fleet = Fleet.open(spark, data_dir)
    return code.DependencyGraph(fleet).change_impact(
        get_changed_object_keys(fleet, since)
    )


def script_deploy_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order in which a database's scripts must run to rebuild it."""
    return code.DependencyGraph(Fleet.open(spark, data_dir)).deploy_order()


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of modules with circular dependencies."""
    return code.DependencyGraph(Fleet.open(spark, data_dir)).cycles()
