"""Boundary-case tests for the reports, checked against hand-computed expected values."""

from datetime import date, timedelta

import pytest

from schemaledger.model import SENTINEL_TIMESTAMP
from schemaledger.plans import activity, blind_spots, code, drift, history, poll_health
from tests.builders import (
    NOW,
    at,
    column,
    database,
    event,
    index,
    index_keys,
    logged,
    module,
    catalog_object,
    source,
    values,
)

MINUTES_PER_DAY = 1440
PROCEDURE_DEPENDENCIES = {"a": "t", "b": "a t", "c": "d b", "d": "c", "e": "e d"}
CALL_GRAPH_TABLES = {
    "catalog_objects": [
        catalog_object(1, "t"),
        *(
            catalog_object(n, name, "P")
            for n, name in enumerate(PROCEDURE_DEPENDENCIES, 2)
        ),
    ],
    "catalog_modules": [
        module(n, text) for n, text in enumerate(PROCEDURE_DEPENDENCIES.values(), 2)
    ],
}
THREE_DATABASES = [database(n) for n in (1, 2, 3)]


def make_report_case(query, columns: str, expected: list, **tables):
    return pytest.param(query, columns.split(), expected, tables, id=query.__name__)


BLIND_SPOT_CASES = [
    make_report_case(
        blind_spots.dropped_tables,
        "name_key dropped_by",
        [("now_a_view", "bob"), ("renamed", None)],
        trace_events=[
            event(1, "now_a_view", "DROP"),
            event(2, "now_a_view", "DROP", login_name="bob"),
            event(3, "renamed"),
            event(4, "rebuilt", "DROP"),
            event(5, "at_the_checkpoint", "DROP", minutes=0),
        ],
        catalog_objects=[
            catalog_object(7, "now_a_view", "V"),
            catalog_object(8, "Rebuilt"),
        ],
    ),
    make_report_case(
        blind_spots.script_gaps,
        "name_key cause",
        [
            ("a", "not_in_catalog"),
            ("b", "stale_id"),
            ("c", "no_text"),
            ("e", "table_type"),
        ],
        trace_events=[
            event(n, name, kind="TT" if name == "e" else "P", object_id=n)
            for n, name in enumerate("abcde")
        ],
        catalog_objects=[
            catalog_object(9, "b", "P"),
            catalog_object(2, "c", "P"),
            catalog_object(3, "d", "P"),
            catalog_object(4, "e", "TT"),
        ],
        catalog_modules=[module(9, "text"), module(2, None), module(3, "")],
    ),
    make_report_case(
        blind_spots.trace_catalog_mismatch,
        "name_key finding current_name",
        [
            ("a", "dropped_but_present", None),
            ("b", "renamed", "new"),
            ("c", "vanished", None),
        ],
        trace_events=[
            event(1, "a", "DROP"),
            event(2, "b", object_id=2),
            event(3, "c", object_id=3),
            event(4, "d", "DROP"),
        ],
        catalog_objects=[
            catalog_object(1, "a"),
            catalog_object(2, "new"),
            catalog_object(3, "of another type", "V"),
        ],
    ),
    make_report_case(
        blind_spots.uncommitted_changes,
        "event_seq outcome rollback_time",
        [(2, "rolled_back", at(4)), (3, "open", None)],
        trace_events=[
            *(event(n, transaction_id=n) for n in (1, 2, 3)),
            *(event(3 + n, transaction_id=n, event_subclass=1) for n in (1, 2)),
            *(
                event(3 + n, minutes=n, transaction_id=2, event_subclass=2)
                for n in (4, 5)
            ),
            event(9, transaction_id=3, event_subclass=1, db_id=2),
            event(10),
        ],
    ),
    make_report_case(
        blind_spots.late_events,
        "event_seq lateness_ms",
        [(2, 0), (3, 60_000)],
        trace_events=[
            event(n, minutes=m) for n, m in [(1, 5), (1, 5), (2, 5), (3, 4), (4, 6)]
        ],
    ),
    make_report_case(
        blind_spots.capture_lag,
        "db_id lag_ms",
        [(1, 60_000), *((n, (9 - n) * 60_000) for n in range(2, 10)), (10, None)],
        monitored_dbs=[database(n) for n in range(1, 11)],
        trace_events=[event(n, minutes=n, db_id=n) for n in range(1, 11)],
        source_settings=[
            source("own", 2),
            *(source(f"s{n}", 1, db_id=n) for n in range(1, 11)),
        ],
        run_log=[
            logged(1, minutes=9),
            logged(2, 2, minutes=2),
            logged(3, ok=False, minutes=10),
        ],
    ),
    make_report_case(
        blind_spots.lost_versions,
        "version_count lost_count last_lost_time",
        [(3, 2, at(3))],
        trace_events=[
            event(n, "t", "DROP" if n == 4 else "ALTER", n) for n in (1, 2, 3, 4)
        ],
        source_settings=[source()],
        run_log=[logged(1, minutes=2)],
    ),
    make_report_case(
        blind_spots.coverage_gaps,
        "db_id reason object_count",
        [
            (1, "tracing_off", 1),
            (2, "no_source", 0),
            (3, "all_disabled", 0),
            (4, "stale", 0),
        ],
        monitored_dbs=[database(n, traced=n > 1) for n in range(1, 6)],
        catalog_objects=[catalog_object(1, "t"), catalog_object(2, "trigger", "TR")],
        source_settings=[
            source("a", db_id=3, is_enabled=False, last_success_time=NOW),
            source("b", db_id=4, last_success_time=NOW - timedelta(seconds=3599.1)),
            source("c", db_id=5, last_success_time=NOW - timedelta(seconds=3599)),
        ],
    ),
]
HISTORY_CASES = [
    make_report_case(
        history.object_versions,
        "event_seq version_no valid_to is_current",
        [(1, 2, at(1), False), (2, 3, None, True), (3, 1, at(1), False)],
        trace_events=[
            event(1, "t", "DROP"),
            event(2, "T", "CREATE"),
            event(3, minutes=0),
        ],
    ),
    make_report_case(
        history.objects_as_of,
        "name_key evidence later_events",
        [("a", "earlier_event", 1), ("d", "later_event", 1), ("e", "catalog", 0)],
        trace_events=[
            event(1, "a", "CREATE", 0),
            event(2, "a", "DROP"),
            event(3, "b", "DROP", 0),
            event(4, "c", "CREATE"),
            event(5, "d", "DROP"),
        ],
        catalog_objects=[catalog_object(3, "c"), catalog_object(5, "e")],
    ),
    make_report_case(
        history.conflicting_edits,
        "event_seq previous_login_key",
        [(2, "ann")],
        trace_events=[
            event(n, minutes=minutes, login_name=login)
            for n, (minutes, login) in enumerate(
                [
                    (0, "ann"),
                    (0, "ANN "),
                    (60, "bob"),
                    (120.01, "ann"),
                    (121, None),
                    (122, "bob"),
                ]
            )
        ],
    ),
    make_report_case(
        history.object_lineage,
        "lineage_id event_count name_count id_count first_name last_name",
        [(0, 4, 3, 2, "a", "c"), (4, 1, 1, 0, "x", "x"), (5, 1, 1, 0, "y", "y")],
        trace_events=[
            event(n, name, object_id=object_id)
            for n, (name, object_id) in enumerate(
                zip("abBcxy", [1, 1, 2, 2, None, None])
            )
        ],
    ),
]
CODE_CASES = [
    make_report_case(
        code.code_search,
        "line_no term line_text",
        [
            (3, "nolock", "-- SELECT * NoLock nolock"),
            (3, "select *", "-- SELECT * NoLock nolock"),
        ],
        catalog_objects=[catalog_object(1, "p", "P")],
        catalog_modules=[module(1, "select  *\r\n\r\n-- SELECT * NoLock nolock\r\n")],
    ),
    make_report_case(
        code.module_dependencies,
        "target_id mentions",
        [(2, 2), (3, 1)],
        catalog_objects=[
            catalog_object(1, "p", "P"),
            catalog_object(2, "t"),
            catalog_object(3, "a b", schema="s"),
        ],
        catalog_modules=[module(1, "p T DBO.[t] s.[a b] x.dbo.t @t 't' /* t */ -- t")],
    ),
    make_report_case(
        code.broken_references,
        "missing_schema missing_name mentions",
        [("dbo", "gone", 2)],
        catalog_objects=[
            catalog_object(1, "p", "P"),
            catalog_object(2, "synonym", "SN"),
        ],
        catalog_modules=[
            module(1, "dbo.gone [DBO].[Gone ] alias.x dbo.synonym 'dbo.y' a.dbo.z")
        ],
    ),
    make_report_case(
        code.change_impact,
        "dependent_name distance",
        [("a", 1), ("b", 1), ("c", 2), ("d", 3), ("e", 4)],
        trace_events=[event(1)],
        **CALL_GRAPH_TABLES,
    ),
    make_report_case(
        code.script_deploy_order,
        "wave",
        [0, 1, 2, None, None, None],
        **CALL_GRAPH_TABLES,
    ),
    make_report_case(
        code.dependency_cycles,
        "object_id group_id group_size",
        [(4, 4, 2), (5, 4, 2)],
        **CALL_GRAPH_TABLES,
    ),
    make_report_case(
        code.restore_readiness,
        "object_id defect blocker_id blocker_distance",
        [
            (1, "incomplete_table", 1, 0),
            (2, "no_code", 2, 0),
            (3, "wrong_code", 3, 0),
            (4, "file_clash", 4, 0),
            (5, "broken_reference", 5, 0),
            (6, None, 2, 1),
            (7, None, 2, 2),
            (8, None, None, None),
            (9, None, None, None),
        ],
        trace_events=[
            event(1, "b", kind="P", object_id=99),
            event(2, " C", "DROP", kind="P"),
        ],
        catalog_objects=[
            catalog_object(1, "t"),
            *(catalog_object(n, p, "P") for n, p in enumerate("abcdefgh", 2)),
        ],
        catalog_modules=[
            module(n, text)
            for n, text in enumerate(["", "x", "x", "dbo.x", "d a", "e", *"hg"], 2)
        ],
    ),
]
CATALOG_CASES = [
    make_report_case(
        drift.redundant_indexes,
        "index_no covering_index_no same_keys",
        [(2, 1, False), (3, 4, True), (4, 3, True)],
        catalog_indexes=[index(1, n, f"ix{n}") for n in range(1, 7)],
        catalog_index_keys=[
            *index_keys(1, 1, [1, 2]),
            *index_keys(1, 2, [1], included=[9]),
            *index_keys(1, 3, [2]),
            *index_keys(1, 4, [2]),
            *index_keys(1, 5, [3], included=[9]),
            *index_keys(1, 6, [3, 4]),
        ],
    ),
    make_report_case(
        drift.tables_without_key,
        "object_name has_unique is_heap last_created",
        [("t", True, False, at(2)), ("u", False, True, None)],
        catalog_objects=[
            *(catalog_object(n, name) for n, name in enumerate("tuv", 1)),
            catalog_object(8, "unique", "UQ", parent=1),
            catalog_object(9, "key", "PK", parent=3),
        ],
        catalog_indexes=[index(1, 1, "unique"), index(2, 2, "ix")],
        trace_events=[
            event(1, "t", "CREATE"),
            event(2, "t", "CREATE", 2),
            event(3, minutes=3),
        ],
    ),
    make_report_case(
        drift.catalog_orphans,
        "object_id rule_name row_count",
        [
            (1, "key_without_column", 1),
            (1, "table_without_columns", 1),
            (2, "column_without_object", 2),
            (2, "column_without_type", 1),
            (2, "index_without_keys", 1),
            (2, "index_without_object", 2),
            (2, "module_without_object", 1),
        ],
        catalog_objects=[catalog_object(1, "t")],
        catalog_columns=[column(2, 1, "a"), column(2, 2, "b", "unknown")],
        catalog_indexes=[index(1, 1, "ix"), index(2, 0, None), index(2, 2, "ix")],
        catalog_index_keys=index_keys(1, 1, [1]),
        catalog_modules=[module(2, None)],
    ),
    make_report_case(
        drift.similar_tables,
        "object_id other_object_id shared_columns similarity",
        [(0, 1, 8, 0.8)],
        catalog_objects=[catalog_object(n, f"t{n}") for n in range(5)],
        catalog_columns=[
            column(table, n, name)
            for table, names in enumerate(
                ["abcdefghij", "ABCDEFGH", "defghij", "wxyz", "wxyz"]
            )
            for n, name in enumerate(names)
        ],
    ),
    make_report_case(
        drift.column_drift,
        "db_id column_key actual_form expected_form",
        [
            (1, "b", "[int] null", "[bit] null"),
            (3, "a", "absent", "[int] null"),
            (3, "b", "absent", "[bit] null"),
        ],
        monitored_dbs=THREE_DATABASES,
        catalog_objects=[catalog_object(1, "t", db_id=n) for n in (1, 2, 3)],
        catalog_columns=[
            column(1, 1, "a"),
            column(1, 2, "A ", db_id=2),
            column(1, 2, "b"),
            column(1, 1, "b", "bit", db_id=2),
        ],
    ),
    make_report_case(
        drift.module_drift,
        "db_id variant_no variant_copies",
        [(1, 2, 1), (2, 1, 2), (3, 1, 2)],
        monitored_dbs=THREE_DATABASES,
        catalog_objects=[catalog_object(1, "p", "P", db_id=n) for n in (1, 2, 3)],
        catalog_modules=[
            module(1, "A b"),
            module(1, "a b", 2),
            module(1, " a\r\n\tb", 3),
        ],
    ),
    make_report_case(
        drift.database_compare,
        "db_id name_key difference",
        [
            (2, "b", "changed"),
            (2, "c", "added"),
            (3, "a", "missing"),
            (3, "b", "missing"),
        ],
        monitored_dbs=THREE_DATABASES,
        catalog_objects=[
            catalog_object(n, name, "P", db_id=db_id)
            for db_id, names in ((1, "ab"), (2, "abc"))
            for n, name in enumerate(names)
        ],
        catalog_modules=[module(0, "x\n"), module(0, "x\r\n", 2), module(1, "x")],
    ),
]
ACTIVITY_CASES = [
    make_report_case(
        activity.change_activity_cube,
        "operation event_count object_count",
        [("ALL", 2, 1)] * 4 + [("ALTER", 1, 1)] * 4 + [("DROP", 1, 1)] * 4,
        trace_events=[event(1), event(1), event(2, "T", "DROP")],
    ),
    make_report_case(
        activity.most_changed_objects,
        "churn_rank name_key login_count rebuild_count db_share",
        [
            (1, "z", 1, 1, 0.375),
            *((n, name, 1, 0, 0.125) for n, name in enumerate("abcd", 2)),
        ],
        trace_events=[
            *(event(n, name) for n, name in enumerate("edcba")),
            event(7, "z", "CREATE", login_name=" "),
            event(8, "z", "DROP", login_name="ANN"),
            event(9, "z", "CREATE"),
        ],
    ),
    make_report_case(
        activity.login_activity,
        "login_key alter_count drop_count object_count main_application",
        [("", 1, 0, 1, None), ("ann", 1, 1, 1, "Zed")],
        trace_events=[
            event(1),
            event(2, "T", "DROP", login_name="Ann ", application_name="Zed"),
            event(3, login_name=None, application_name=None),
        ],
    ),
    make_report_case(
        activity.change_spikes,
        "change_date event_count previous_count",
        [(date(2024, 1, 23), 10, 12)],
        trace_events=[
            event(100 * day + n, minutes=day * MINUTES_PER_DAY)
            for day, event_count in {0: 28, 7: 12, 8: 10, 16: 9}.items()
            for n in range(event_count)
        ],
    ),
    make_report_case(
        activity.frequent_object_names,
        "name_key event_estimate total_events",
        [("a", 995, 1000), ("b", 4, 1000)],
        trace_events=[event(n, name) for n, name in enumerate("a" * 995 + "bbBBc")] * 2,
    ),
]
POLL_HEALTH_CASES = [
    make_report_case(
        poll_health.source_reliability,
        "run_count success_rate update_total mean_time_use",
        [(1, 0.0, 1, None), (2, 0.5, 2**31, 100.0)],
        run_log=[
            logged(1),
            logged(
                2,
                ok=False,
                minutes=MINUTES_PER_DAY - 1,
                time_use=900,
                update_count=2**31 - 1,
            ),
            logged(3, ok=False, minutes=MINUTES_PER_DAY),
        ],
    ),
    make_report_case(
        poll_health.failure_streaks,
        "first_log_id failure_count recovered_at",
        [(3, 1, None), (9, 2, at(0))],
        run_log=[
            *(logged(n, ok=n == 2) for n in (1, 2, 3)),
            logged(9, ok=False, minutes=-MINUTES_PER_DAY),
        ],
    ),
    make_report_case(
        poll_health.checkpoint_regressions,
        "log_id previous_log_id is_reset",
        [(3, 1, False), (4, 3, True)],
        run_log=[
            logged(n, ok=n != 2, last_change_time=time)
            for n, time in enumerate([at(5), at(5), at(0), at(4), SENTINEL_TIMESTAMP])
        ],
    ),
    make_report_case(
        poll_health.forced_reloads,
        "run_count reload_count reload_time_use longest_stale_seconds",
        [(4, 3, 300, 3660)],
        run_log=[
            logged(n, ok=n in (0, 3), minutes=m)
            for n, m in enumerate([0.01, 59.99, 60, 61])
        ],
    ),
    make_report_case(
        poll_health.error_signatures,
        "signature run_count source_count",
        [("", 1, 1), ("error # on ?", 2, 2)],
        run_log=[
            logged(1, ok=False, error_desc=" Error 53 on\t'db 1'\r\nat line 9"),
            logged(2, 2, error_count=1, error_desc="error 7 on ''"),
            logged(3, ok=False),
            logged(4, error_desc="only a remark"),
        ],
    ),
    make_report_case(
        poll_health.source_state_rebuild,
        "source_name is_last_success last_change_time in_sync",
        [("no id", None, None, True), ("shop", False, SENTINEL_TIMESTAMP, False)],
        source_settings=[source(), source("no id", None)],
        run_log=[
            logged(1),
            logged(2, last_change_time=SENTINEL_TIMESTAMP),
            logged(3, ok=False),
        ],
    ),
    make_report_case(
        poll_health.run_time_model,
        "source_id base_time time_per_update r_squared",
        [(1, 90.0, 10.0, 1.0), (2, 100.0, 0.0, None), (3, None, None, None)],
        run_log=[
            *(logged(n, n) for n in (1, 2, 3)),
            logged(4, 1, update_count=3, time_use=120),
            logged(5, 2, update_count=3),
            logged(6, 3, ok=False, update_count=3),
        ],
    ),
]


@pytest.mark.parametrize(
    "query, columns, expected, tables",
    BLIND_SPOT_CASES
    + HISTORY_CASES
    + CODE_CASES
    + CATALOG_CASES
    + ACTIVITY_CASES
    + POLL_HEALTH_CASES,
)
def test_report_returns_expected_rows(
    spark, make_dir, query, columns, expected, tables
):
    assert values(query(spark, make_dir(**tables)), *columns) == expected
