"""Catalog checks: schema drift between databases, design issues and snapshot integrity."""

from pyspark.sql import DataFrame, SparkSession

from schemaledger.analytics import catalog_checks, drift, repair
from schemaledger.sources.fleet import Fleet


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns where a table differs from most same-named tables in the fleet."""
    return drift.column_drift(Fleet.open(spark, data_dir))


def module_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which variant of a procedure, view or function each database runs."""
    return drift.module_drift(Fleet.open(spark, data_dir))


def module_line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines added and removed in each drifted module relative to the most common variant."""
    return drift.diff_module_lines(Fleet.open(spark, data_dir))


def database_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that are added, missing or different between databases with the same name."""
    return drift.compare_databases(Fleet.open(spark, data_dir))


def drift_repair_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate statements that align each drifted table with the fleet's most common definition."""
    return repair.build_drift_repair_scripts(Fleet.open(spark, data_dir))


def redundant_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plain indexes that are already covered by another index on the same table."""
    return catalog_checks.find_redundant_indexes(Fleet.open(spark, data_dir))


def tables_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables without a primary key, with their latest creation time."""
    return catalog_checks.find_tables_without_primary_key(Fleet.open(spark, data_dir))


def catalog_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broken references in the catalog snapshot, which silently produce incomplete scripts."""
    return catalog_checks.find_catalog_orphans(Fleet.open(spark, data_dir))


def similar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables in a database with near-identical columns, such as leftover backups and forks."""
    return catalog_checks.similar_tables(Fleet.open(spark, data_dir))
