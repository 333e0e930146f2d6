"""Generate scripts that repair schema drift by restoring a table to its consensus definition.

The consensus across a table's copies is computed separately for each column, index and default.
Indexes are compared by the columns they cover and defaults by their expression, so auto-generated
constraint names do not count as drift. A table has at most one primary key and one clustered
index, so those are resolved together. Unlike the audit scripts, these statements are meant to be
executed, so identifiers are quoted and types are exact.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    equal_null,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from schemaledger.analytics import drift
from schemaledger.distributed.joins import lookup_join
from schemaledger.distributed.scratch import materialize
from schemaledger.functions.aggregates import max_by_weight, concat_ordered
from schemaledger.functions.formats import SCALED_TYPE_IDS, render_template
from schemaledger.functions.names import bracketed, fold
from schemaledger.model import OBJECT_ID, TABLE
from schemaledger.operators import catalog, details
from schemaledger.sources.fleet import Fleet

# Type codes that take a length (varbinary, varchar, binary, char, nvarchar, nchar), and those that
# take a fractional seconds precision (time, datetime2, datetimeoffset).
_LENGTH_TYPE_IDS = [165, 167, 173, 175, 231, 239]
_FRACTIONAL_SECONDS_TYPE_IDS = [41, 42, 43]

# Sentinel form for a part whose snapshot metadata is incomplete. These parts are not repaired.
_UNREADABLE = "unreadable"
_PART_KEY_COLUMNS = ["name_key", "part_key"]
# The `part_key` values for the primary key and for a clustered index other than the primary key.
_KEY = "primary key"
_CLUSTERED = "clustered index"


def build_drift_repair_scripts(fleet: Fleet) -> DataFrame:
    """Build one repair script per drifted table.

    Indexes and defaults on a changed column are dropped first and recreated afterwards.
    `needs_review` flags scripts that can lose data or fail on a non-empty table: those that drop
    or alter a column, add a NOT NULL column, or add or drop a primary key or unique constraint.
    The IDENTITY property cannot be added to or removed from an existing column, so identity drift
    is reported in a SQL comment and also flagged.
    """
    qualified_names = fleet.objects.select(
        *OBJECT_ID,
        concat_ws(".", bracketed("schema_name"), bracketed("object_name")).alias(
            "table"
        ),
    )
    tables = materialize(
        catalog.get_baseline_objects(fleet, TABLE).join(qualified_names, OBJECT_ID)
    )
    all_parts = _build_column_parts(fleet).union(_build_identity_parts(fleet))
    all_parts = all_parts.union(_build_index_parts(fleet)).union(
        _build_default_parts(fleet)
    )
    parts = materialize(
        all_parts.join(drift.filter_comparable_tables(tables), OBJECT_ID)
        .groupBy(*OBJECT_ID, *_PART_KEY_COLUMNS, "total_copies")
        .agg(
            F.min(struct("form", "part")).alias("first"),
            collect_set("part").alias("twins"),
        )
        .select(*OBJECT_ID, *_PART_KEY_COLUMNS, "total_copies", "first.*", "twins")
    )
    target_forms = materialize(_compute_target_forms(parts))
    drifted_tables = materialize(
        tables.join(
            drift.find_deviations(tables, parts, target_forms),
            ["db_id", "name_key"],
            "left_semi",
        )
    )

    most_common_parts = (
        parts.groupBy(*_PART_KEY_COLUMNS, col("form").alias("expected_form"), "part")
        .count()
        .groupBy(*_PART_KEY_COLUMNS, "expected_form")
        .agg(max_by_weight("part", "count").alias("wanted"))
    )
    target_schema = target_forms.join(
        most_common_parts, [*_PART_KEY_COLUMNS, "expected_form"]
    )
    target_parts = lookup_join(
        drifted_tables.select(*OBJECT_ID, "name_key"),
        target_schema,
        ["name_key"],
        "inner",
    )
    current_parts = parts.drop("total_copies").join(
        drifted_tables, OBJECT_ID, "left_semi"
    )
    comparison = current_parts.join(
        target_parts, [*OBJECT_ID, *_PART_KEY_COLUMNS], "full"
    )
    steps = _build_repair_steps(
        comparison.join(drifted_tables.drop("name_key"), OBJECT_ID)
    )

    statements = concat_ordered(concat("statement", lit("\nGO\n")), ["step"])
    script = render_template(
        "USE {db}\nGO\n{statements}", db=bracketed("db_name"), statements=statements
    )
    return (
        steps.groupBy(*OBJECT_ID, "object_name", "db_name")
        .agg(
            count("*").alias("statement_count"),
            bool_or("is_risky").alias("needs_review"),
            script.alias("repair_script"),
        )
        .drop("db_name")
    )


def _compute_target_forms(parts: DataFrame) -> DataFrame:
    """Return the consensus forms, taking the primary key and clustered index from one existing layout.

    If at least half of the copies have a primary key, or are clustered, the chosen layout has that
    property too, even if the copies disagree on its form. The most common such layout is selected.
    """

    def get_form(part_key: str) -> Column:
        return F.max(when(col("part_key") == part_key, col("form")))

    is_layout_part = col("part_key").isin(_KEY, _CLUSTERED)
    layouts = (
        parts.filter(is_layout_part)
        .groupBy(*OBJECT_ID, "name_key", "total_copies")
        .agg(get_form(_KEY).alias("key"), get_form(_CLUSTERED).alias("index"))
        .groupBy("name_key", "total_copies", "key", "index")
        .count()
        .withColumn("has_key", isnotnull("key"))
        .withColumn(
            "is_clustered", expr(f"index IS NOT NULL OR key LIKE '{_KEY} clustered%'")
        )
    )
    majority_flags = layouts.groupBy("name_key").agg(
        expr("2 * sum(IF(has_key, count, 0)) >= max(total_copies) AS most_have_key"),
        expr(
            "2 * sum(IF(is_clustered, count, 0)) >= max(total_copies) AS most_are_clustered"
        ),
    )
    mismatch_exprs = "has_key != most_have_key, most_are_clustered AND NOT is_clustered"
    target_layouts = (
        lookup_join(layouts, majority_flags, ["name_key"])
        .filter("most_have_key OR most_are_clustered")
        .groupBy("name_key")
        .agg(expr(f"min(struct({mismatch_exprs}, -count, key, index)) AS layout"))
    )
    layout_form = expr(f"IF(part_key = '{_KEY}', layout.key, layout.index)")
    override_form = when(is_layout_part, coalesce(layout_form, lit(drift.ABSENT)))
    consensus_forms = lookup_join(
        drift.compute_consensus_forms(parts), target_layouts, ["name_key"]
    )
    return consensus_forms.withColumn(
        "expected_form", coalesce(override_form, "expected_form")
    ).drop("layout")


def _to_parts(
    df: DataFrame,
    key: Column,
    form: Column,
    kind: Column,
    name: str,
    text: Column,
    uses: Column,
) -> DataFrame:
    """Project rows to the common part schema used to compute the consensus. `text` is the DDL
    fragment that defines the part, and `uses` lists the columns it depends on."""
    part = struct(
        kind.alias("kind"),
        bracketed(name).alias("name"),
        text.alias("text"),
        uses.alias("uses"),
    )
    form = coalesce(form, lit(_UNREADABLE)).alias("form")
    return df.select(*OBJECT_ID, key.alias("part_key"), form, part.alias("part"))


def _build_column_parts(fleet: Fleet) -> DataFrame:
    type_code = col("type_code")
    size_suffix = (
        when(type_code.isin(_LENGTH_TYPE_IDS) & (col("max_length") == -1), "(max)")
        .when(type_code.isin(_LENGTH_TYPE_IDS), render_template("({num_precision})"))
        .when(
            type_code.isin(SCALED_TYPE_IDS),
            render_template("({num_precision},{num_scale})"),
        )
        .when(
            type_code.isin(_FRACTIONAL_SECONDS_TYPE_IDS) & isnotnull("num_scale"),
            render_template("({num_scale})"),
        )
        .otherwise("")
    )
    nullability = when(col("is_nullable"), " NULL").otherwise(" NOT NULL")
    form = concat(bracketed("type_name"), size_suffix, nullability)
    return _to_parts(
        details.get_typed_columns(fleet),
        key=render_template("column {name}", name=fold("column_name")),
        form=form,
        kind=lit("column"),
        name="column_name",
        text=concat(form, when(col("is_identity"), " IDENTITY").otherwise("")),
        uses=array(fold("column_name")),
    )


def _build_identity_parts(fleet: Fleet) -> DataFrame:
    return _to_parts(
        fleet.columns.filter("is_identity"),
        key=render_template("identity {name}", name=fold("column_name")),
        form=lit("IDENTITY"),
        kind=lit("identity"),
        name="column_name",
        text=lit(""),
        uses=array(fold("column_name")),
    )


def _build_index_parts(fleet: Fleet) -> DataFrame:
    def get_column_names(predicate: Callable[[Column], Column]) -> Column:
        return F.filter("all_keys", predicate)["column_name"]

    def with_sort_key(name: Column) -> Column:
        return struct(fold(name), bracketed(name).alias("quoted"))

    key_columns = transform(get_column_names(lambda key: key["key_no"] > 0), bracketed)
    included_columns = sort_array(
        transform(get_column_names(lambda key: key["key_no"] <= 0), with_sort_key)
    )["quoted"]
    indexes = (
        details.build_index_catalog(fleet)
        .withColumnRenamed("keys", "all_keys")
        .filter(forall("all_keys.column_name", isnotnull) & isnotnull("index_name"))
        .withColumns(
            {
                "keys": array_join(key_columns, ", "),
                "included": array_join(included_columns, ", "),
            }
        )
        .filter("keys != ''")
    )
    include_clause = when(
        col("included") != "", render_template(" INCLUDE ({included})")
    ).otherwise("")
    is_plain_index = col("index_kind") == details.PLAIN_INDEX
    columns_clause = render_template("({keys}){include}", include=include_clause)
    form = lower(
        render_template("{index_kind} {clustering} {coverage}", coverage=columns_clause)
    )
    is_primary_key = col("index_kind") == details.PRIMARY_KEY
    return _to_parts(
        indexes,
        key=when(is_primary_key, _KEY)
        .when(col("index_no") == 1, _CLUSTERED)
        .otherwise(form),
        form=form,
        kind=when(is_plain_index, render_template("{clustering} INDEX")).otherwise(
            "constraint"
        ),
        name="index_name",
        text=when(is_plain_index, columns_clause).otherwise(
            render_template("{index_kind} {clustering} ({keys})")
        ),
        uses=sort_array(transform("all_keys.column_name", fold)),
    )


def _build_default_parts(fleet: Fleet) -> DataFrame:
    return _to_parts(
        details.build_default_catalog(fleet),
        key=render_template("default {name}", name=fold("column_name")),
        form=render_template("DEFAULT {definition}"),
        kind=lit("constraint"),
        name="constraint_name",
        text=render_template(
            "DEFAULT {definition} FOR {column}", column=bracketed("column_name")
        ),
        uses=array(fold("column_name")),
    )


def _build_repair_steps(comparison: DataFrame) -> DataFrame:
    """Build the DDL statements, numbered by `step`, that migrate each `part` to its `wanted` definition."""
    in_current = isnotnull("part")
    in_target = isnotnull("wanted")
    coalesced_part = coalesce("part", "wanted")
    is_column = coalesced_part["kind"] == "column"
    is_readable = ~array_contains(
        array_compact(array("form", "expected_form")), _UNREADABLE
    )
    has_drift = is_readable & ~equal_null("form", "expected_form")

    def collect_columns(condition: Column) -> Column:
        column_name = when(is_column & condition, coalesced_part["uses"][0])
        return collect_list(column_name).over(Window.partitionBy(*OBJECT_ID))

    table_column_lists = {
        "changing": collect_columns(has_drift),
        "remaining": collect_columns(in_target),
        "staying": collect_columns(in_current & in_target),
    }
    is_identity = coalesced_part["kind"] == "identity"
    is_affected = has_drift | arrays_overlap(coalesced_part["uses"], "changing")
    needs_rebuild = ~is_column & ~is_identity & is_readable & is_affected
    has_required_columns = size(array_except("wanted.uses", "remaining")) == 0

    def build_drop_statement(part: Column) -> Column:
        drop_constraint = render_template(
            "ALTER TABLE {table} DROP CONSTRAINT {name}", name=part["name"]
        )
        drop_index = render_template("DROP INDEX {name} ON {table}", name=part["name"])
        return when(part["kind"] == "constraint", drop_constraint).otherwise(drop_index)

    create_statement = when(
        col("wanted.kind") == "constraint",
        render_template(
            "ALTER TABLE {table} ADD CONSTRAINT {wanted.name} {wanted.text}"
        ),
    ).otherwise(
        render_template("CREATE {wanted.kind} {wanted.name} ON {table} {wanted.text}")
    )
    add_column = render_template("ALTER TABLE {table} ADD {wanted.name} {wanted.text}")
    alter_column = render_template(
        "ALTER TABLE {table} ALTER COLUMN {part.name} {expected_form}"
    )
    drop_column = render_template("ALTER TABLE {table} DROP COLUMN {part.name}")
    identity_comment = render_template(
        "-- Rebuild the table by hand: column {name} should {be} an identity.",
        name=regexp_replace(coalesced_part["name"], r"\s", " "),
        be=when(in_target, "be").otherwise("not be"),
    )
    ordered_steps = [
        when(needs_rebuild & in_current, transform("twins", build_drop_statement)),
        when(is_column & has_drift & ~in_current, array(add_column)),
        when(is_column & has_drift & in_current & in_target, array(alter_column)),
        when(is_column & has_drift & ~in_target, array(drop_column)),
        when(needs_rebuild & in_target & has_required_columns, array(create_statement)),
        when(
            is_identity & has_drift & arrays_overlap(coalesced_part["uses"], "staying"),
            array(identity_comment),
        ),
    ]
    ddl_fragments = array_compact(array("part.text", "wanted.text"))
    is_key_constraint = exists(
        ddl_fragments,
        lambda text: text.rlike(f"^({details.PRIMARY_KEY}|{details.UNIQUE})"),
    )
    is_risky = (
        is_key_constraint
        | is_identity
        | (is_column & (in_current | expr("expected_form LIKE '%NOT NULL'")))
    )
    return (
        comparison.withColumns(table_column_lists)
        .withColumn("is_risky", is_risky)
        .select("*", posexplode(array(*ordered_steps)).alias("step", "all"))
        .withColumn("statement", explode("all"))
    )
