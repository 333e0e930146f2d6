"""Explicit schemas for all input tables. Schemas are never inferred from files."""

TRACE_EVENTS = """
    event_seq bigint, db_id bigint, object_id bigint, object_name string, object_type_code int,
    event_class int, event_subclass int, start_time timestamp_ntz, server_name string,
    login_name string, application_name string, transaction_id bigint
"""
SOURCE_SETTINGS = """
    source_name string, source_id bigint, db_id bigint, source_type string,
    connection_string string, local_path string, vcs_type string, vcs_executable string,
    vcs_path string, poll_interval int, is_enabled boolean, last_update timestamp_ntz,
    last_change_time timestamp_ntz, last_success_time timestamp_ntz, is_last_success boolean
"""
RUN_LOG = """
    log_id bigint, source_id bigint, is_success boolean, time_use int, update_count int,
    error_count int, error_desc string, last_change_time timestamp_ntz, update_time timestamp_ntz
"""
RUN_RESULTS = """
    run_seq bigint, run_time timestamp_ntz, source_name string, is_success boolean, time_use int,
    update_count int, error_count int, error_desc string, last_change_time timestamp_ntz
"""

CATALOG_TABLES = {
    "catalog_objects": """
        db_id bigint, object_id bigint, schema_name string, object_name string,
        object_type string, parent_object_id bigint
    """,
    "catalog_table_types": "db_id bigint, object_id bigint, type_name string",
    "catalog_modules": "db_id bigint, object_id bigint, definition string",
    "catalog_types": "db_id bigint, type_code int, type_name string",
    "catalog_columns": """
        db_id bigint, object_id bigint, column_no int, column_name string, type_code int,
        max_length int, num_precision int, num_scale int, is_nullable boolean,
        is_identity boolean, default_id bigint
    """,
    "catalog_indexes": "db_id bigint, object_id bigint, index_no int, index_name string",
    "catalog_index_keys": "db_id bigint, object_id bigint, index_no int, key_no int, column_no int",
}

TABLES = {
    "trace_events": TRACE_EVENTS,
    "monitored_dbs": "db_id bigint, db_name string, server_name string, trace_enabled boolean",
    **CATALOG_TABLES,
    "source_settings": SOURCE_SETTINGS,
    "run_log": RUN_LOG,
    "run_results": RUN_RESULTS,
    "view_revisions": CATALOG_TABLES["catalog_modules"],
}


def get_column_names(schema: str) -> list[str]:
    """Return the column names from a flat DDL schema string like those above."""
    return [column.split()[0] for column in schema.split(",")]
