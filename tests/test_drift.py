"""Tests for line diffs between module variants and for schema drift repair scripts."""

import random
import re
import tracemalloc
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from schemaledger.analytics.drift import diff_module_lines
from schemaledger.analytics.repair import build_drift_repair_scripts
from schemaledger.distributed import in_task
from schemaledger.distributed.in_task import common_subsequence_length
from tests.builders import (
    column,
    database,
    index,
    index_keys,
    module,
    catalog_object,
    values,
)


def reference_lcs_length(first: list, second: list) -> int:
    row = [0] * (len(second) + 1)
    for item in first:
        prev_row, row = row, [0]
        for n, other in enumerate(second):
            row.append(
                prev_row[n] + 1 if item == other else max(prev_row[n + 1], row[n])
            )
    return row[-1]


@given(*[st.lists(st.sampled_from("abcde"), max_size=80)] * 2)
def test_lcs_length_matches_reference(first, second):
    assert common_subsequence_length(first, second) == reference_lcs_length(
        first, second
    )


@given(*[st.lists(st.sampled_from("abcde"), max_size=40)] * 2, st.integers(1, 9))
def test_lcs_length_is_independent_of_block_size(first, second, block_size):
    with patch.object(in_task, "BLOCK_ITEMS", block_size):
        assert common_subsequence_length(first, second) == reference_lcs_length(
            first, second
        )


def test_lcs_memory_is_bounded_for_long_definitions():
    lines = list(map(str, range(200_000)))
    tracemalloc.start()
    lcs_length = common_subsequence_length(
        lines, lines[150_000:] + lines[:150_000:1000]
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert lcs_length == 50_000 and peak_bytes < 60e6
    assert common_subsequence_length(lines, [*lines[1:], lines[0]]) == 199_999


def test_line_diff_ignores_whitespace_and_covers_full_definitions(make_fleet):
    rng = random.Random(9)
    baseline = [f"PRINT {rng.randrange(40)}" for _ in range(600)]
    drifted = {
        4: baseline[1:] + baseline[:1],
        5: [*baseline[:-1], "print 订单"],
        6: rng.sample(baseline, 300),
        7: [],
    }
    definitions = {1: "\n".join(baseline), 2: " \r\n\r\n\t".join(baseline), 3: None}
    for db_id, lines in drifted.items():
        definitions[db_id] = "\t\r\n \n".join(lines).replace("T ", "T \t")
    fleet = make_fleet(
        monitored_dbs=[database(db_id) for db_id in definitions],
        catalog_objects=[
            catalog_object(db_id, "p", "P", db_id=db_id) for db_id in definitions
        ],
        catalog_modules=[
            module(db_id, text, db_id) for db_id, text in definitions.items()
        ],
    )
    expected = []
    for db_id, lines in drifted.items():
        lcs_length = reference_lcs_length(baseline, lines)
        expected.append(
            (
                db_id,
                "p",
                "P",
                1,
                lcs_length,
                len(lines) - lcs_length,
                len(baseline) - lcs_length,
            )
        )
    assert values(diff_module_lines(fleet)) == expected


# Table spec: columns (type, size, nullable), regular indexes (key columns), defaults (expression).
BASELINE_TABLE = {
    "columns": {
        "id": ("int", 4, False),
        "name": ("nvarchar", 50, True),
        "paid": ("bit", 1, True),
    },
    "indexes": {"ix_name": ["name", "id"]},
    "defaults": {"paid": "((0))"},
}


def changed(**overrides: dict) -> dict:
    """Return the baseline table with overrides applied. A value of None removes the entry."""
    merged = {
        name: entries | overrides.get(name, {})
        for name, entries in BASELINE_TABLE.items()
    }
    return {
        name: {k: v for k, v in entries.items() if v}
        for name, entries in merged.items()
    }


TABLE_VARIANTS = {
    1: changed(columns={"name": ("nvarchar", -1, True)}),
    2: changed(columns={"paid": None}, defaults={"paid": None}),
    3: changed(
        columns={"old": ("int", 4, True)},
        indexes={"ix": ["old"]},
        defaults={"old": "(1)"},
    ),
    4: changed(indexes={"ix_name": ["id", "name"]}, defaults={"paid": "((1))"}),
    5: changed(indexes={"ix_name": None, "generated_7f": ["name", "id"]}),
    6: changed(columns={"id": ("unknown", 4, False)}),
    **dict.fromkeys(range(7, 10), BASELINE_TABLE),
}


def catalog_rows(db_id: int, table: dict):
    column_ids = {name: column_id for column_id, name in enumerate(table["columns"], 1)}
    yield "catalog_objects", catalog_object(1, "orders", db_id=db_id)
    for name, (data_type, size, nullable) in table["columns"].items():
        attrs = {
            "db_id": db_id,
            "is_nullable": nullable,
            "default_id": 10 + column_ids[name],
        }
        yield "catalog_columns", column(
            1, column_ids[name], name, data_type, size, **attrs
        )
    for name, expression in table["defaults"].items():
        yield "catalog_objects", catalog_object(
            10 + column_ids[name], f"df_{name}", "D", parent=1, db_id=db_id
        )
        yield "catalog_modules", module(10 + column_ids[name], expression, db_id)
    for index_id, (name, keys) in enumerate(table["indexes"].items(), 2):
        yield "catalog_indexes", index(1, index_id, name, db_id)
        for key in index_keys(
            1, index_id, [column_ids[key] for key in keys], db_id=db_id
        ):
            yield "catalog_index_keys", key


@pytest.fixture(scope="module")
def repairs(make_fleet):
    tables = {"monitored_dbs": [database(db_id, "sh]op") for db_id in TABLE_VARIANTS]}
    for db_id, table in TABLE_VARIANTS.items():
        for name, row in catalog_rows(db_id, table):
            tables.setdefault(name, []).append(row)
    return {
        row.db_id: row
        for row in build_drift_repair_scripts(make_fleet(**tables)).collect()
    }


def apply_script(script: str, table: dict) -> dict:
    """Simulate a repair script, rejecting changes to columns that an index or default depends on."""
    columns, indexes, defaults = (dict(entries) for entries in table.values())
    for statement in script.split("\nGO\n")[1:-1]:
        in_use = {*defaults, *(key for keys in indexes.values() for key in keys)}
        clause = re.sub(r"(ALTER TABLE|ON) \[dbo\]\.\[orders\]", "", statement)
        match re.findall(r"\(\(\d\)\)|\w+", clause):
            case ["DROP", "INDEX", name]:
                del indexes[name]
            case ["DROP", "CONSTRAINT", name]:
                del defaults[name.removeprefix("df_")]
            case ["DROP", "COLUMN", name] if name not in in_use:
                del columns[name]
            case ["ADD", "CONSTRAINT", _, "DEFAULT", value, "FOR", name] if (
                name not in defaults
            ):
                defaults[name] = value
            case ["ADD", name, "bit", "NULL"] if name not in columns:
                columns[name] = ("bit", 1, True)
            case ["ALTER", "COLUMN", name, data_type, size, "NULL"] if (
                name not in in_use
            ):
                columns[name] = (data_type, int(size), True)
            case ["CREATE", "NONCLUSTERED", "INDEX", name, *keys] if (
                name not in indexes
            ):
                indexes[name] = keys
            case _:
                pytest.fail(f"cannot run {statement}")
    return {"columns": columns, "indexes": indexes, "defaults": defaults}


@pytest.mark.parametrize("db_id", [1, 2, 3, 4])
def test_repair_script_restores_baseline_schema(repairs, db_id):
    assert (
        apply_script(repairs[db_id].repair_script, TABLE_VARIANTS[db_id])
        == BASELINE_TABLE
    )


def test_generated_names_and_unknown_types_are_not_drift(repairs):
    assert sorted(repairs) == [1, 2, 3, 4]


def test_destructive_scripts_are_flagged_for_review(repairs):
    assert {db_id for db_id, row in repairs.items() if row.needs_review} == {1, 3}


def test_index_is_dropped_and_recreated_when_its_column_is_altered(repairs):
    assert repairs[1].repair_script.split("\nGO\n") == [
        "USE [sh]]op]",
        "DROP INDEX [ix_name] ON [dbo].[orders]",
        "ALTER TABLE [dbo].[orders] ALTER COLUMN [name] [nvarchar](50) NULL",
        "CREATE NONCLUSTERED INDEX [ix_name] ON [dbo].[orders] ([name], [id])",
        "",
    ]


@pytest.fixture(scope="module")
def key_repairs(make_fleet):
    """Return repair statements by table and database, given primary keys as (index ID, column ID)."""
    primary_keys = {
        "two_against_two": [(1, 1), (1, 1), (2, 1), (2, 1)],
        "three_ways": [(1, 1), (1, 2), (2, 1), None, None],
        "lost_identity": [(1, 1)] * 3,
    }
    tables = {
        f"catalog_{name}": []
        for name in ("objects", "columns", "indexes", "index_keys")
    }
    objects, columns, indexes, key_columns = tables.values()
    for table_id, (name, db_keys) in enumerate(primary_keys.items()):
        for db_id, key in enumerate(db_keys):
            is_identity = name == "lost_identity" and db_id > 0
            objects.append(catalog_object(table_id, name, db_id=db_id))
            columns.append(
                column(table_id, 1, "a", db_id=db_id, is_identity=is_identity)
            )
            columns.append(column(table_id, 2, "b", db_id=db_id))
            if key:
                objects.append(
                    catalog_object(
                        10 + table_id, "pk", "PK", parent=table_id, db_id=db_id
                    )
                )
                indexes.append(index(table_id, key[0], "pk", db_id))
                key_columns += index_keys(table_id, key[0], [key[1]], db_id=db_id)
    fleet = make_fleet(monitored_dbs=list(map(database, range(5))), **tables)
    rows = build_drift_repair_scripts(fleet).collect()
    assert all(row.needs_review for row in rows)
    statements = {name: {} for name in primary_keys}
    for row in rows:
        script = row.repair_script.replace(
            f"ALTER TABLE [dbo].[{row.object_name}] ", ""
        )
        statements[row.object_name][row.db_id] = script.split("\nGO\n")[1:-1]
    return statements


def test_repairs_converge_on_one_primary_key_without_a_majority(key_repairs):
    drop = "DROP CONSTRAINT [pk]"
    add = "ADD CONSTRAINT [pk] PRIMARY KEY CLUSTERED ([a])"
    assert key_repairs["two_against_two"] == {2: [drop, add], 3: [drop, add]}
    assert key_repairs["three_ways"] == {
        1: [drop, add],
        2: [drop, add],
        3: [add],
        4: [add],
    }


def test_missing_identity_property_is_reported(key_repairs):
    note = "-- Rebuild the table by hand: column [a] should be an identity."
    assert key_repairs["lost_identity"] == {0: [note]}
