"""Tests for change capture edge cases, using small hand-written datasets."""

from datetime import datetime, timedelta

import pytest

from schemaledger import Fleet, capture
from schemaledger.functions.formats import CRLF
from schemaledger.plans.capture import change_set
from tests.builders import (
    NOW,
    SINCE,
    at,
    column,
    database,
    event,
    module,
    catalog_object,
    values,
)

HEADER = "USE shop\nGO\n"
LONG_NAME = "订单'" + "n" * 147


def line(minute: int, operation: str, login: str = "ann") -> str:
    timestamp = f"2024-01-15 00:{minute:02d}:00"
    return f"变更时间:{timestamp} 操作账号：{login} 变更操作：{operation} 服务器名称：srv\n"


@pytest.fixture(scope="module")
def data_dir(make_dir):
    return make_dir(
        monitored_dbs=[
            database(1),
            database(2, "untraced", traced=False),
            database(3, "idle"),
            database(4, "empty"),
        ],
        catalog_objects=[
            catalog_object(1, "merged"),
            catalog_object(3, "kept", schema="Sales"),
            catalog_object(5, "rebuilt", "P"),
            catalog_object(6, "Orders"),
            catalog_object(7, "reused", "V"),
            catalog_object(8, LONG_NAME),
            catalog_object(10, "sysrows", "S"),
            catalog_object(11, "TT_11", "TT"),
            catalog_object(12, "secret", "P"),
            catalog_object(1, "hidden", db_id=2),
            catalog_object(1, "still", db_id=3),
        ],
        catalog_table_types=[{"db_id": 1, "object_id": 11, "type_name": "id list"}],
        catalog_modules=[
            module(5, "new text"),
            module(7, "SELECT 1\n"),
            module(12, None),
        ],
        catalog_columns=[column(6, 1, "id")],
        trace_events=[
            event(1, "merged", "DROP", 1, object_id=2),
            event(2, "merged", "ALTER", 2, object_id=1),
            event(2, "merged", "ALTER", 2, object_id=1),
            event(3, "kept", object_id=3),
            event(4, "anonymous", "CREATE", 1),
            event(5, "anonymous", "DROP", 2, login_name=None),
            event(6, "silent", server_name=None),
            event(7, "escaped", login_name="a&b<c>\r"),
            event(8, "rebuilt", "DROP", kind="P", object_id=9),
            event(9, "rebuilt", "CREATE", kind="P", object_id=5),
            event(11, "orders", minutes=1, object_id=6),
            event(10, "ORDERS ", minutes=2, object_id=6),
            event(12, "reused", "DROP"),
            event(13, LONG_NAME, object_id=8),
            event(14, "a b"),
            event(15, "ab"),
            event(16, "sysrows", object_id=10),
            event(17, "on time", minutes=0),
            event(18, "committed", event_subclass=1),
            event(19, "statistics", kind="ST"),
            event(20, None),
            event(21, "hidden", db_id=2),
            event(22, "unlisted", db_id=9),
            event(23, "secret", kind="P", object_id=12),
        ],
    )


@pytest.fixture(scope="module")
def fleet(spark, data_dir):
    return Fleet.open(spark, data_dir)


def index_by_name(capture_result) -> dict:
    rows = capture_result.change_set().collect()
    rows_by_key = {(row.name_key, row.object_type): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@pytest.fixture(scope="module")
def changes(fleet):
    return index_by_name(capture(fleet, SINCE))


@pytest.fixture(scope="module")
def initial(fleet):
    return index_by_name(capture(fleet, initial=True, newline=CRLF))


def test_resolves_schema_from_current_catalog(changes):
    assert changes["sales.kept", "U"].object_name == "Sales.kept"
    assert changes["merged", "U"].operation_text == line(1, "DROP") + line(2, "ALTER")


def test_event_with_null_login_or_server_is_captured_without_audit_line(changes):
    row = changes["anonymous", "U"]
    assert (row.last_change_time, row.last_operation) == (at(2), "DROP")
    assert row.operation_text == line(1, "CREATE")
    assert changes["silent", "U"].operation_text is None


def test_audit_trail_is_xml_escaped(changes):
    assert changes["escaped", "U"].operation_text == line(
        1, "ALTER", "a&amp;b&lt;c&gt;&#x0D;"
    )


def test_events_with_same_timestamp_preserve_arrival_order(changes):
    row = changes["rebuilt", "P"]
    assert row.last_operation == "CREATE"
    assert row.operation_text == line(1, "DROP") + line(1, "CREATE")


def test_module_is_scripted_from_max_object_id_even_if_dropped(changes):
    assert (changes["rebuilt", "P"].object_id, changes["rebuilt", "P"].source_code) == (
        9,
        HEADER,
    )


def test_names_match_case_insensitively_and_use_latest_spelling(changes):
    row = changes["orders", "U"]
    assert row.object_name == "ORDERS"
    assert row.source_code.startswith(
        "USE shop\nGO\n\nCREATE TABLE ORDERS \n(\n       [id]"
    )


def test_dropped_table_does_not_match_view_with_same_name(changes):
    assert changes["reused", "U"].source_code == "TABLE IS DROPPED"


def test_long_names_are_not_truncated_in_scripts(changes):
    assert f"CREATE TABLE {LONG_NAME}\n" in changes[LONG_NAME, "U"].source_code


def test_spaces_are_removed_only_after_grouping(changes):
    assert changes["a b", "U"].object_name == changes["ab", "U"].object_name == "ab"


@pytest.mark.parametrize(
    "name", ["sysrows", "committed", "statistics", "hidden", "unlisted"]
)
def test_excludes_noise_events_and_untraced_databases(changes, initial, name):
    assert name not in {name_key for name_key, _ in changes | initial}


def test_only_initial_load_includes_event_at_checkpoint(changes, initial):
    assert ("on time", "U") in initial.keys() - changes.keys()


def test_initial_load_includes_unchanged_objects(changes, initial):
    assert changes.keys() < initial.keys()
    row = initial["id list", "TT"]
    assert (row.object_name, row.last_operation) == ("idlist", "")
    assert (row.last_change_time, row.operation_text) == (
        datetime(1900, 1, 1),
        "初始化源代码",
    )


def test_objects_without_definition_get_header_only(changes, initial):
    assert changes["secret", "P"].source_code == HEADER
    assert initial["id list", "TT"].source_code == "USE shop\r\nGO\r\n"


def test_newline_option_applies_only_to_generated_script_text(changes, initial):
    lf_script = changes["orders", "U"].source_code
    assert initial["orders", "U"].source_code == lf_script.replace("\n", CRLF)
    assert initial["reused", "V"].source_code == "USE shop\r\nGO\r\nSELECT 1\n"
    assert (
        initial["merged", "U"].operation_text == changes["merged", "U"].operation_text
    )


def test_captures_nothing_without_checkpoint(fleet):
    assert capture(fleet).change_set().isEmpty()


def test_initial_load_of_selected_databases_can_rewind_checkpoint(fleet):
    capture_result = capture(fleet, initial=True, db_ids=[2, 3, 4])
    assert values(capture_result.change_set(), "name_key") == ["still"]
    idle_checkpoint = NOW - timedelta(minutes=1)
    assert values(capture_result.next_checkpoints(NOW)) == [
        (3, datetime(1900, 1, 1)),
        (4, idle_checkpoint),
    ]


def test_job_writes_tracing_unnamed_events_and_checkpoints(
    spark, data_dir, changes, out
):
    def read_output(table: str, *columns: str) -> list:
        return values(spark.read.parquet(f"{out}/{table}"), *columns)

    assert change_set(spark, data_dir, SINCE, now=NOW, out=out).count() == len(changes)
    assert read_output("tracing", "trace_enabled", "db_id")[:2] == [
        (False, 2),
        (True, 1),
    ]
    assert read_output("unnamed_events", "event_seq") == [20]
    idle_checkpoint = NOW - timedelta(minutes=1)
    checkpoints = read_output("next_checkpoints", "db_id", "next_checkpoint")
    assert checkpoints == [(1, at(2)), (3, idle_checkpoint), (4, idle_checkpoint)]


def test_timestamp_in_dst_gap_is_not_shifted(make_fleet):
    fleet = make_fleet(
        trace_events=[event(1, start_time=datetime(2024, 3, 10, 2, 30, 0, 999_999))]
    )
    (audit_trail,) = values(capture(fleet, SINCE).objects, "operation_text")
    assert audit_trail.startswith("变更时间:2024-03-10 02:30:00 ")
