"""Column-level lineage from view columns to their source table columns.

Graph nodes are the columns of tables, views, and the derived tables and CTEs inside views. Each
column reference is resolved in its own scope against the existing columns, producing an edge from
the referenced column to the column that reads it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    inline_outer,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    split,
    struct,
    udf,
    when,
)

from schemaledger.analytics.select_lists import EVERY_COLUMN, READS, STAR, column_reads
from schemaledger.distributed import graphs
from schemaledger.distributed.joins import lookup_join, disable_broadcast
from schemaledger.distributed.scratch import materialize
from schemaledger.functions import sql_text
from schemaledger.functions.formats import digest
from schemaledger.functions.names import fold
from schemaledger.model import OBJECT_ID, TABLE
from schemaledger.operators import catalog
from schemaledger.sources.fleet import Fleet

_TOP_CLAUSE_PATTERN = (
    r"top\s*+(?:\([^()]*+\)|(?<=\s)\d++)(?:\s*+percent\b)?(?:\s*+with\s++ties\b)?"
)
_TOKEN_PATTERN = rf"{sql_text.COMMENT_PATTERN}|{_TOP_CLAUSE_PATTERN}|(n?(?:{sql_text.STRING_LITERAL_PATTERN})++|{sql_text.NAME_PATTERN}(?:\.\*)?|\S)"
# Sentinel origins for values that do not trace back to a table column.
_CONSTANT, _UNRESOLVED = "constant", "unresolved"
_RELATION_KEY = ["db_id", "relation"]


def build_column_lineage(fleet: Fleet) -> DataFrame:
    """Return one row per view column and source table column, `depth` select lists apart.

    Nested views and inline table functions are traced to any depth, and column names are
    case-folded. A view column with no source table column gets one row with nulls. Unresolved
    references are never guessed: `is_complete` is false if a column depends on a missing or
    ambiguous name, or on the column order of a wildcard expansion.
    """
    objects = materialize(
        catalog.get_baseline_objects(fleet, TABLE, "V", "IF").drop("db_name")
    )
    is_table = col("object_type") == TABLE
    references = materialize(
        _extract_column_references(fleet, objects.filter(~is_table), objects)
    )

    object_relation = _relation_id("object_id", lit(0)).alias("relation")
    table_columns = fleet.columns.join(objects.filter(is_table), OBJECT_ID).select(
        "db_id",
        object_relation,
        fold("column_name").alias("column"),
        lit(True).alias("is_stored"),
    )
    named_refs = references.filter(~col("column").isin(STAR, EVERY_COLUMN))
    columns = materialize(
        _expand_wildcards(
            table_columns.union(
                named_refs.selectExpr(*_RELATION_KEY, "column", "false")
            ),
            references,
        )
    )

    origin = struct(split("origin", " ", 3).alias("parts"), "distance")
    origins = (
        graphs.shortest_paths(_build_column_edges(references, columns))
        .groupBy("db_id", "node")
        .agg(
            bool_and(col("origin") != _UNRESOLVED).alias("is_complete"),
            collect_list(when(col("origin").contains(" "), origin)).alias("origins"),
        )
    )
    views = objects.filter("object_type = 'V'").select("*", object_relation)
    view_lineage = (
        columns.join(disable_broadcast(views), _RELATION_KEY)
        .withColumn("node", concat_ws(" ", "relation", "column"))
        .join(disable_broadcast(origins), ["db_id", "node"], "left")
        .select("*", inline_outer("origins"))
        .withColumn("table_id", col("parts")[0].cast("long"))
    )
    table_names = objects.selectExpr(
        "db_id", "object_id AS table_id", "object_name AS table_name"
    )
    return lookup_join(view_lineage, table_names, ["db_id", "table_id"]).selectExpr(
        "db_id",
        "object_id AS view_id",
        "object_name AS view_name",
        "column AS view_column",
        "table_id",
        "table_name",
        "parts[2] AS table_column",
        "distance AS depth",
        "is_complete IS TRUE AS is_complete",
    )


def apply_view_revisions(fleet: Fleet) -> Fleet:
    """Return the fleet with the definitions in `view_revisions` upserted into its modules."""
    revisions = fleet.table("view_revisions")
    unchanged_modules = fleet.modules.join(revisions, OBJECT_ID, "left_anti")
    return fleet.with_tables(catalog_modules=unchanged_modules.unionByName(revisions))


def _relation_id(object_id_column: str, relation_no: Column) -> Column:
    """Build the graph ID of an object (`relation_no` 0) or of a relation nested inside it."""
    return concat(col(object_id_column), lit(" "), relation_no)


def _extract_column_references(
    fleet: Fleet, views: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return the candidate `source` and `source_column` pairs for each `column` of a `relation`.

    Most views are duplicated across the fleet, so definitions are deduplicated before parsing.
    """
    modules = catalog.get_readable_modules(fleet).join(views, OBJECT_ID, "left_semi")
    definitions = materialize(modules.withColumn("text_id", digest("definition")))
    tokens = array_remove(
        regexp_extract_all(lower("definition"), lit(_TOKEN_PATTERN), 1), ""
    )
    column_reads_udf = udf(column_reads, READS, useArrow=True)
    refs_by_text = (
        definitions.drop(*OBJECT_ID)
        .distinct()
        .select("text_id", inline(column_reads_udf(tokens)))
    )
    refs_by_view = lookup_join(
        definitions.drop("definition"), refs_by_text, ["text_id"], "inner"
    )
    source_ids = objects.selectExpr("db_id", "name_key", "object_id AS source_id")
    nested_source = _relation_id("object_id", col("source_relation"))
    external_source = _relation_id("source_id", lit(0))
    return lookup_join(refs_by_view, source_ids, ["db_id", "name_key"]).select(
        "db_id",
        _relation_id("object_id", col("relation")).alias("relation"),
        "column",
        "read_no",
        "level",
        coalesce(nested_source, external_source).alias("source"),
        "source_column",
    )


def _get_wildcard_references(references: DataFrame) -> DataFrame:
    wildcard_refs = references.filter(
        (col("column") == STAR) & (col("source") != col("relation"))
    )
    return wildcard_refs.select(*_RELATION_KEY, "source")


def _expand_wildcards(columns: DataFrame, references: DataFrame) -> DataFrame:
    """Return `columns` plus the columns that relations inherit transitively through `SELECT *`."""
    edges = _get_wildcard_references(references).selectExpr(
        "db_id", "source", "relation AS target", "true AS is_origin"
    )
    descendants = graphs.shortest_paths(edges).selectExpr(
        "db_id", "origin AS relation", "node"
    )
    inherited_columns = lookup_join(descendants, columns, _RELATION_KEY, "inner")
    return columns.union(
        inherited_columns.selectExpr("db_id", "node", "column", "false")
    ).distinct()


def _build_column_edges(references: DataFrame, columns: DataFrame) -> DataFrame:
    """Build an edge to each column from each input: a column, a constant or an unresolved reference.

    A name binds to the innermost scope where a source either has that column or is missing. It is
    resolved only if exactly one source in that scope has the column.
    """
    source_columns = disable_broadcast(
        columns.toDF("db_id", "source", "source_column", "is_stored")
    )
    named_refs = references.filter(~col("column").isin(STAR, EVERY_COLUMN))
    ref_window = Window.partitionBy(*_RELATION_KEY, "read_no")
    named_edges = (
        lookup_join(named_refs, source_columns, ["db_id", "source", "source_column"])
        .withColumn(
            "level", expr("IF(is_stored IS NOT NULL OR source IS NULL, level, NULL)")
        )
        .withColumn(
            "is_nearest", col("level").eqNullSafe(F.min("level").over(ref_window))
        )
        .filter("is_nearest")
        .withColumn("matches", count("is_stored").over(ref_window))
        .filter("is_stored IS NOT NULL OR matches = 0")
    )
    wildcard_edges = lookup_join(
        _get_wildcard_references(references),
        source_columns,
        ["db_id", "source"],
        "inner",
    ).withColumns({"column": col("source_column"), "matches": lit(1)})
    unaligned_refs = references.filter(col("column") == EVERY_COLUMN).select(
        *_RELATION_KEY, "source_column"
    )
    ambiguous_edges = columns.drop("is_stored").join(unaligned_refs, _RELATION_KEY)
    source = (
        when(col("matches") == 1, concat_ws(" ", "source", "source_column"))
        .when(isnull("source_column"), _CONSTANT)
        .otherwise(_UNRESOLVED)
    )
    edges = named_edges.unionByName(wildcard_edges, True).unionByName(
        ambiguous_edges, True
    )
    return edges.select(
        "db_id",
        source.alias("source"),
        concat_ws(" ", "relation", "column").alias("target"),
        expr("IF(matches = 1, is_stored, true)").alias("is_origin"),
    ).filter("source != target")
