"""Plans that generate object DDL scripts, upsert them into the script store and export them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from schemaledger.distributed.scratch import new_scratch_path
from schemaledger.functions.formats import CRLF, TABLE_DDL_TEMPLATE, render_template
from schemaledger.functions.times import timestamp_literal
from schemaledger.jobs.script_store import ScriptExport, ScriptStore
from schemaledger.model import COLUMN_ID, OBJECT_ID, OBJECT_KEY, TABLE
from schemaledger.operators import catalog, changes, details, scripts
from schemaledger.operators.capture import capture, script_objects
from schemaledger.operators.events import get_events_since
from schemaledger.plans import DEFAULT_SINCE
from schemaledger.sources.fleet import Fleet


def table_scripts(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Return the full DDL script for each changed table, or a drop marker if it was dropped."""
    fleet = Fleet.open(spark, data_dir)
    changed_df = changes.roll_up(
        get_events_since(fleet, since).filter(col("object_type") == TABLE)
    )
    tables_df = changes.with_live_ids(
        changed_df, catalog.get_baseline_objects(fleet, TABLE)
    )
    scripts_df = script_objects(fleet, tables_df).scripted
    return scripts_df.select("db_id", "name_key", "object_name", "source_code")


def module_scripts(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Return the script for each changed procedure, view, function and table type."""
    fleet = Fleet.open(spark, data_dir)
    changed_df = changes.roll_up(
        get_events_since(fleet, since).filter(col("object_type") != TABLE)
    )
    scripts_df = scripts.with_module_scripts(changed_df, fleet.modules)
    return scripts_df.select(*OBJECT_KEY, "object_id", "source_code")


def column_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each catalog column as a CREATE TABLE column definition."""
    definitions_df = scripts.build_column_definitions(Fleet.open(spark, data_dir))
    return definitions_df.select(*COLUMN_ID, "column_name", "type_text", "column_text")


def create_table_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a CREATE TABLE statement for each table from its catalog columns."""
    fleet = Fleet.open(spark, data_dir)
    tables_df = scripts.build_column_lists(fleet).join(
        catalog.get_baseline_objects(fleet, TABLE), OBJECT_ID
    )
    table_ddl = render_template(TABLE_DDL_TEMPLATE, body="column_list").alias(
        "table_ddl"
    )
    return tables_df.select(*OBJECT_ID, "object_name", table_ddl)


def index_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index key column with its name, index type and clustering."""
    return details.build_index_key_catalog(Fleet.open(spark, data_dir))


def index_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the DDL for each table's primary key, unique constraints and indexes."""
    fleet = Fleet.open(spark, data_dir)
    table_ids_df = catalog.get_baseline_objects(fleet, TABLE).select(*OBJECT_ID)
    return scripts.build_index_sections(fleet).join(table_ids_df, OBJECT_ID)


def default_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each default constraint with its table, column and expression."""
    return details.build_default_catalog(Fleet.open(spark, data_dir))


def default_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the DDL for each table's default constraints."""
    fleet = Fleet.open(spark, data_dir)
    table_ids_df = catalog.get_baseline_objects(fleet, TABLE).select(*OBJECT_ID)
    return scripts.build_default_sections(fleet).join(table_ids_df, OBJECT_ID)


def script_store_upsert(
    spark: SparkSession,
    data_dir: str,
    since: datetime = DEFAULT_SINCE,
    out: str | None = None,
) -> DataFrame:
    """Load the script store up to the checkpoint, then upsert the incremental changes."""
    fleet = Fleet.open(spark, data_dir)
    initial_trace_df = fleet.trace.filter(col("start_time") <= timestamp_literal(since))
    store = ScriptStore(spark, out or new_scratch_path(spark))
    store.upsert(
        capture(fleet.with_tables(trace_events=initial_trace_df), initial=True).scripted
    )
    store.upsert(capture(fleet, since).scripted)
    return store.scripts()


def script_export(
    spark: SparkSession, data_dir: str, newline: str = CRLF, out: str | None = None
) -> DataFrame:
    """Export all scripts under their version-control file names and return the manifest."""
    export = ScriptExport(spark, out or new_scratch_path(spark))
    export.publish(
        capture(Fleet.open(spark, data_dir), initial=True, newline=newline).scripted
    )
    return export.manifest()
