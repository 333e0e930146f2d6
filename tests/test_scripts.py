"""Tests for the exact text of generated table DDL, including spaces and line breaks."""

import pytest

from schemaledger import capture
from tests.builders import column, index, index_keys, module, catalog_object, values

ORDERS = [
    "USE shop",
    "GO",
    "",
    "CREATE TABLE sales.Order Lines",
    "(",
    "       [Id] [bigint] not null  identity,",
    "       [Code] [nchar] (10) null,",
    "       [Note] [ntext] null,",
    "       [Memo] [text] null,",
    "       [Price] [decimal] (12,2) null,",
    "       [Ratio] [real] (24) null,",
    "       [Photo] [varbinary] (-1) null,",
    "       [Label] [varchar] (0) null,",
    "       [Paid] [bit] not null ",
    ")",
    "GO",
    "",
    "ALTER TABLE Order Lines ADD CONSTRAINT PK_Lines PRIMARY KEY CLUSTERED",
    "(",
    "    Code",
    "    ,Id",
    ")",
    "GO",
    "ALTER TABLE Order Lines ADD CONSTRAINT UQ_Label UNIQUE NONCLUSTERED",
    "(",
    "    Label",
    ")",
    "GO",
    "CREATE NONCLUSTERED INDEX PK_Other ON Order Lines",
    "(",
    "    Price",
    "    ,Shape",
    ")",
    "GO",
    "",
    "ALTER TABLE Order Lines ADD CONSTRAINT DF_Price default ((0.0)) for Price",
    "GO",
    "ALTER TABLE Order Lines ADD CONSTRAINT DF_Paid default ((0)) for Paid",
    "GO",
    "",
    "",
]


@pytest.fixture(scope="module")
def scripts(make_fleet) -> dict[int, str]:
    fleet = make_fleet(
        catalog_objects=[
            catalog_object(1, "Order Lines", schema="sales"),
            catalog_object(11, "pk_lines ", "PK", parent=1),
            catalog_object(12, "UQ_Label", "UQ", parent=1),
            catalog_object(13, "DF_Paid", "D", parent=1),
            catalog_object(14, "DF_Price", "D", parent=1),
            catalog_object(2, "plain"),
            catalog_object(21, "PK_Other", "PK", parent=2),
            catalog_object(3, "damaged"),
            catalog_object(31, "DF_Unreadable", "D", parent=3),
            catalog_object(4, "bare"),
        ],
        catalog_columns=[
            column(1, 12, "Paid", "bit", is_nullable=False, default_id=13),
            column(1, 1, "Id", "bigint", is_nullable=False, is_identity=True),
            column(1, 2, "Code", "nchar"),
            column(1, 3, "Note", "nvarchar", -1),
            column(1, 4, "Memo", "varchar", -1),
            column(1, 5, "Price", "decimal", 12, num_scale=2, default_id=14),
            column(1, 6, "Ratio", "real", 24),
            column(1, 7, "Photo", "varbinary", -1),
            column(1, 8, "Label", "varchar", num_precision=None),
            column(1, 9, "Shape", "unknown"),
            column(2, 1, "a"),
            column(3, 1, "a", default_id=31),
        ],
        catalog_modules=[module(13, "((0))"), module(14, "((0.0))"), module(31, None)],
        catalog_indexes=[
            index(1, 10, "PK_Other"),
            index(1, 1, "PK_Lines"),
            index(1, 2, "UQ_Label"),
            index(1, 3, "IX_NoKeys"),
            index(2, 0, None),
            index(3, 1, "IX_Whole"),
            index(3, 2, "IX_ColumnGone"),
        ],
        catalog_index_keys=[
            *index_keys(1, 1, [2, 1]),
            *index_keys(1, 2, [8]),
            *index_keys(1, 10, [9], included=[5]),
            *index_keys(2, 0, [1]),
            *index_keys(3, 1, [1]),
            *index_keys(3, 2, [1, 2]),
        ],
    )
    return dict(
        values(capture(fleet, initial=True).scripted, "object_id", "source_code")
    )


def build_create_table_script(table_name: str, columns_ddl: str) -> str:
    return f"USE shop\nGO\n\nCREATE TABLE {table_name}\n(\n{columns_ddl}\n)\nGO\n\n"


def test_script_renders_all_column_index_and_default_variants(scripts):
    assert scripts[1].split("\n") == ORDERS


def test_script_without_indexes_or_defaults_ends_with_blank_line(scripts):
    assert (
        scripts[2] == build_create_table_script("plain", "       [a] [int] null") + "\n"
    )


def test_section_is_omitted_when_any_entry_has_missing_metadata(scripts):
    assert scripts[3] == build_create_table_script("damaged", "       [a] [int] null")


def test_table_without_columns_is_still_scripted(scripts):
    assert scripts[4] == build_create_table_script("bare", "") + "\n"


def test_script_format_with_and_without_primary_key_and_identity(make_fleet):
    not_null = {"is_nullable": False}
    fleet = make_fleet(
        catalog_objects=[
            *(
                catalog_object(n, name)
                for n, name in enumerate(["Bare", "Log", "Registry"], 1)
            ),
            catalog_object(12, "PK_Log", "PK", parent=2),
            catalog_object(13, "PK_Registry", "PK", parent=3),
        ],
        catalog_columns=[
            column(1, 1, "Code", "nchar"),
            column(2, 1, "Id", "bigint", is_identity=True, **not_null),
            column(2, 2, "Note", "nvarchar", -1, **not_null),
            column(2, 3, "Time", "datetime", **not_null),
            column(3, 1, "Id"),
            column(3, 2, "Name", "nvarchar", 50, **not_null),
            column(3, 3, "Active", "bit"),
        ],
        catalog_indexes=[index(2, 1, "PK_Log"), index(3, 1, "PK_Registry")],
        catalog_index_keys=[*index_keys(2, 1, [1]), *index_keys(3, 1, [2])],
    )
    assert values(capture(fleet, initial=True).change_set(), "source_code") == [
        "USE shop\nGO\n\nCREATE TABLE Bare\n(\n       [Code] [nchar] (10) null\n)\nGO\n\n\n",
        "USE shop\nGO\n\nCREATE TABLE Log\n(\n"
        "       [Id] [bigint] not null  identity,\n"
        "       [Note] [ntext] not null ,\n"
        "       [Time] [datetime] not null \n)\nGO\n\n"
        "ALTER TABLE Log ADD CONSTRAINT PK_Log PRIMARY KEY CLUSTERED\n(\n    Id\n)\nGO\n\n\n",
        "USE shop\nGO\n\nCREATE TABLE Registry\n(\n"
        "       [Id] [int] null,\n"
        "       [Name] [nvarchar] (50) not null ,\n"
        "       [Active] [bit] null\n)\nGO\n\n"
        "ALTER TABLE Registry ADD CONSTRAINT PK_Registry PRIMARY KEY CLUSTERED\n"
        "(\n    Name\n)\nGO\n\n\n",
    ]
