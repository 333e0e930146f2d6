"""Tests that queries return the same results as their plain SQL reference implementations."""

import pytest

from schemaledger.cli import get_named_queries
from schemaledger.plans.plain_sql import load_sql, list_sql_files
from tests.compare import assert_same_table, run_sql

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if name in list_sql_files()
}
# Queries that use a separate code path for large (skewed) groups.
SIZE_DEPENDENT_QUERIES = [
    "capture_lag",
    "change_impact",
    "change_set",
    "checkpoint_regressions",
    "conflicting_edits",
    "ddl_events",
    "dependency_cycles",
    "failure_streaks",
    "forced_reloads",
    "late_events",
    "lost_versions",
    "module_drift",
    "most_changed_objects",
    "object_lineage",
    "object_versions",
    "pending_changes",
    "poll_cycle",
    "run_log_append",
    "script_deploy_order",
]
# Queries that need a realistic data volume for meaningful coverage.
SAMPLE_DATA_QUERIES = [
    "change_impact",
    "change_set",
    "change_set_initial",
    "change_spikes",
    "co_change_rules",
    "column_drift",
    "object_lineage",
    "poll_cycle",
    "record_runs",
    "run_time_model",
    "similar_tables",
]


def assert_query_matches_sql(spark, name, data_dir):
    expected = run_sql(load_sql(name), data_dir)
    assert expected.num_rows
    assert_same_table(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_on_edge_cases_with_skewed_groups(
    spark, spread_out, awkward_dir, name
):
    assert_query_matches_sql(spark, name, awkward_dir)
