"""Generate each object's current script: the stored definition for modules, DDL for tables.

A table's script is an audit record, not a migration. It omits foreign keys, check constraints and
key sort order, and lists included columns as key columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    forall,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from schemaledger.distributed.joins import lookup_join
from schemaledger.functions import ColumnOrName, formats
from schemaledger.functions.formats import LF, map_code_to_label, render_template
from schemaledger.model import COLUMN_ID, OBJECT_ID, TABLE
from schemaledger.operators import details
from schemaledger.sources.fleet import Fleet


def _render_type() -> Column:
    type_code = col("type_code")
    size_fields = {
        "precision": zeroifnull("num_precision"),
        "scale": zeroifnull("num_scale"),
    }
    size = (
        when(
            type_code.isin(formats.SIZED_TYPE_IDS),
            render_template(" ({precision})", **size_fields),
        )
        .when(
            type_code.isin(formats.SCALED_TYPE_IDS),
            render_template(" ({precision},{scale})", **size_fields),
        )
        .otherwise("")
    )
    is_max_length = (col("max_length") == -1) & isnotnull("type_name")
    max_length_type = when(
        is_max_length, map_code_to_label("type_code", formats.MAX_LENGTH_TYPE_NAMES)
    )
    return coalesce(max_length_type, render_template("[{type_name}]{size}", size=size))


def _render_columns(fleet: Fleet) -> DataFrame:
    """Return every column with `type_text` and `column_text`, both null if its type is unknown."""
    column_text = render_template(
        formats.COLUMN,
        nullability=when(col("is_nullable"), formats.NULLABLE).otherwise(
            formats.NOT_NULLABLE
        ),
        identity=when(col("is_identity"), formats.IDENTITY).otherwise(""),
    )
    typed_columns = details.get_typed_columns(fleet)
    return typed_columns.withColumn("type_text", _render_type()).withColumn(
        "column_text", column_text
    )


def build_column_definitions(fleet: Fleet) -> DataFrame:
    """Return columns of known type with `type_text` and their CREATE TABLE line, `column_text`."""
    return _render_columns(fleet).filter(isnotnull("type_name"))


def _get_tables_with_details(fleet: Fleet, **detail_dfs: DataFrame) -> DataFrame:
    """Return every table with its `table_name` and collected details, even if it has none."""
    table_names = fleet.objects_of_type(TABLE).select(*OBJECT_ID, "object_name")
    table_details = details.collect_object_details(table=table_names, **detail_dfs)
    return table_details.withColumn("table_name", explode("table.object_name"))


def _render_column_list(newline: str) -> Column:
    lines = array_join(
        "columns.column_text", formats.COLUMN_SEPARATOR.replace(LF, newline)
    )
    return render_template(formats.COLUMN_LIST_TEMPLATE, newline, columns=lines).alias(
        "column_list"
    )


def _render_section(
    items: ColumnOrName,
    render_statement: Callable[[Column], Column],
    newline: str,
    if_empty: str,
) -> Column:
    """Render one section of a table's DDL. The whole section is empty if any statement is null."""

    def finalize_section(statements: Column) -> Column:
        section = render_template(
            formats.SECTION_TEMPLATE, newline, statements=statements
        )
        return when(statements == "", if_empty).otherwise(coalesce(section, lit("")))

    return aggregate(
        items,
        lit(""),
        lambda text, item: concat(text, render_statement(item)),
        finalize_section,
    )


def _render_index_section(newline: str) -> Column:
    def render_index(index: Column) -> Column:
        fields = {
            name: index[name] for name in ("index_name", "index_kind", "clustering")
        }
        header = when(
            index["index_kind"] == details.PLAIN_INDEX,
            render_template(formats.INDEX_HEADER_TEMPLATE, **fields),
        ).otherwise(render_template(formats.CONSTRAINT_HEADER_TEMPLATE, **fields))
        key_names = index["keys"]["column_name"]
        keys = array_join(key_names, formats.KEY_SEPARATOR.replace(LF, newline))
        all_keys_resolved = forall(key_names, isnotnull)
        return when(
            all_keys_resolved,
            render_template(formats.INDEX, newline, head=header, keys=keys),
        )

    return _render_section(
        details.assemble_indexes(), render_index, newline, if_empty=""
    ).alias("index_ddl")


def _render_default_section(newline: str) -> Column:
    def render_default(default: Column) -> Column:
        fields = {
            name: default[name]
            for name in ("constraint_name", "definition", "column_name")
        }
        return render_template(formats.DEFAULT, newline, **fields)

    return _render_section("defaults", render_default, newline, if_empty=newline).alias(
        "default_ddl"
    )


def build_column_lists(fleet: Fleet, newline: str = LF) -> DataFrame:
    """Build each table's `column_list`, the part of CREATE TABLE that follows the table name."""
    columns = build_column_definitions(fleet).select(*COLUMN_ID, "column_text")
    return _get_tables_with_details(fleet, columns=columns).select(
        *OBJECT_ID, _render_column_list(newline)
    )


def build_index_sections(fleet: Fleet, newline: str = LF) -> DataFrame:
    """Build each table's `index_ddl`, covering its primary key, unique constraints and indexes."""
    return _get_tables_with_details(fleet, **details.get_index_parts(fleet)).select(
        *OBJECT_ID, _render_index_section(newline)
    )


def build_default_sections(fleet: Fleet, newline: str = LF) -> DataFrame:
    """Build each table's `default_count` and `default_ddl`, the DDL for its default constraints."""
    return _get_tables_with_details(
        fleet, defaults=details.build_default_catalog(fleet)
    ).select(
        *OBJECT_ID,
        F.size("defaults").cast("long").alias("default_count"),
        _render_default_section(newline),
    )


def script_bodies(fleet: Fleet, newline: str = LF) -> DataFrame:
    """Build the catalog-derived body of each script, keyed by `object_id` and `is_table`."""
    detail_dfs = details.get_index_parts(fleet) | {
        "columns": _render_columns(fleet).select(
            *COLUMN_ID, "column_name", "column_text"
        ),
        "defaults": details.build_default_catalog(fleet),
    }
    body = concat(
        _render_column_list(newline),
        _render_index_section(newline),
        _render_default_section(newline),
    )
    tables = _get_tables_with_details(fleet, **detail_dfs).withColumns(
        {"is_table": lit(True), "body": body}
    )
    modules = fleet.modules.selectExpr(
        *OBJECT_ID, "false AS is_table", "definition AS body"
    )
    return modules.union(tables.select(*modules.columns))


def script_id() -> Column:
    """Return the id of the catalog object to script. Tables resolve by name, modules by id."""
    is_table = col("object_type") == TABLE
    return when(is_table, col("live_object_id")).otherwise(col("object_id"))


def _render_module_script(text: str, newline: str) -> Column:
    return render_template(
        formats.MODULE_SCRIPT_TEMPLATE, newline, body=coalesce(text, lit(""))
    )


def with_module_scripts(
    changes: DataFrame, modules: DataFrame, newline: str = LF
) -> DataFrame:
    """Add `source_code` to module-only changes, reading only the stored definitions."""
    joined = lookup_join(changes, modules.select(*OBJECT_ID, "definition"), OBJECT_ID)
    return joined.withColumn(
        "source_code", _render_module_script("definition", newline)
    ).drop("definition")


def with_scripts(changes: DataFrame, bodies: DataFrame, newline: str = LF) -> DataFrame:
    """Add a non-null `source_code` column to changes that have a `live_object_id` column.

    A dropped table gets a marker, and a module without a stored definition gets only the header.
    """
    keyed_changes = changes.withColumns(
        {"script_id": script_id(), "is_table": col("object_type") == TABLE}
    )
    join_keys = ["db_id", "script_id", "is_table"]
    table_script = coalesce(
        render_template(formats.TABLE_SCRIPT_TEMPLATE, newline),
        lit(formats.DROPPED_TABLE_MARKER),
    )
    module_script = _render_module_script("body", newline)
    return (
        lookup_join(
            keyed_changes, bodies.withColumnRenamed("object_id", "script_id"), join_keys
        )
        .withColumn(
            "source_code", when(col("is_table"), table_script).otherwise(module_script)
        )
        .drop("script_id", "is_table", "body")
    )
