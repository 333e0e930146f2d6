"""Text search and dependency analysis for the fleet's stored SQL code."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    contains,
    count,
    explode,
    get,
    left,
    lit,
    lower,
    posexplode,
    regexp_replace,
    size,
    split,
    when,
)

from schemaledger.distributed import graphs
from schemaledger.distributed.joins import lookup_join, bloom_prefilter
from schemaledger.distributed.scratch import materialize
from schemaledger.functions.formats import LF
from schemaledger.functions.names import fold
from schemaledger.functions.sql_text import split_name, extract_names
from schemaledger.model import DEFAULT_SCHEMA, OBJECT_ID, OBJECT_KEY, TABLE
from schemaledger.operators import catalog
from schemaledger.sources.fleet import Fleet

_FILTER_PREFIX_LENGTH = 8


def search_code(fleet: Fleet, terms: Iterable[str]) -> DataFrame:
    """Find lines of stored code that contain any of the search terms, ignoring case."""
    search_terms = array(*map(lit, sorted({term.lower() for term in terms}))).cast(
        "array<string>"
    )

    def match_terms(text_col: str) -> Column:
        return F.filter(search_terms, lambda term: contains(lower(text_col), term))

    lines = fleet.modules.filter(size(match_terms("definition")) > 0).select(
        *OBJECT_ID, posexplode(split("definition", LF)).alias("position", "line")
    )
    matches = lines.withColumn("term", explode(match_terms("line")))
    return matches.join(catalog.get_baseline_objects(fleet), OBJECT_ID).select(
        *OBJECT_ID,
        (col("position") + 1).alias("line_no"),
        "term",
        "object_name",
        regexp_replace("line", r"\r\z", "").alias("line_text"),
    )


def _extract_name_references(modules: DataFrame) -> DataFrame:
    """Return one row per identifier in each module definition, with its raw `name` and its `parts`."""
    names = modules.select(
        *OBJECT_ID, explode(extract_names("definition")).alias("name")
    )
    return names.withColumn("parts", split_name("name"))


def find_module_dependencies(baseline: DataFrame, modules: DataFrame) -> DataFrame:
    """Count each module's references to other objects in the same database.

    Most tokens are keywords or column names. A Bloom filter on object name prefixes prunes them
    before the shuffle, and the rest are joined on the full name. Scans `baseline` three times.
    """
    first_part = get("parts", 0)
    second_part = get("parts", 1)
    leading_part = when(
        second_part.isNull() | (lower(first_part) != DEFAULT_SCHEMA), first_part
    )
    name_key = fold(concat_ws(".", leading_part, second_part)).alias("name_key")
    references = (
        _extract_name_references(modules)
        .filter(size("parts") <= 2)
        .select(*OBJECT_ID, name_key)
    )
    targets = baseline.selectExpr(
        "db_id", "name_key", "object_id AS target_id", "object_type AS target_type"
    )
    # Prefixes have much lower cardinality than full names, so the Bloom filter does not saturate.
    name_prefix = left("name_key", lit(_FILTER_PREFIX_LENGTH)).alias("beginning")
    candidates = bloom_prefilter(
        references, [name_prefix], baseline.select(name_prefix)
    )
    return (
        lookup_join(candidates, targets, ["db_id", "name_key"], "inner")
        .filter("object_id != target_id")
        .join(baseline.select(*OBJECT_ID), OBJECT_ID)
        .groupBy(*OBJECT_ID, "target_id", "target_type")
        .agg(count("*").alias("mentions"))
    )


def find_broken_references(fleet: Fleet) -> DataFrame:
    """Find `schema.name` references in stored code where the schema exists but the object does not.

    Requiring an existing schema avoids false positives from `alias.column` references.
    """
    schema_keys = ["db_id", "missing_schema"]
    name_keys = ["db_id", "missing_schema", "missing_name"]
    known_names = fleet.objects.join(fleet.table_types, OBJECT_ID, "left").select(
        "db_id",
        fold("schema_name").alias("missing_schema"),
        explode(array(fold("object_name"), fold("type_name"))).alias("missing_name"),
    )
    schemas = fleet.objects.select(
        "db_id", fold("schema_name").alias("missing_schema")
    ).distinct()
    schema, name = (fold(coalesce(get("parts", index), lit(""))) for index in (0, 1))
    references = (
        _extract_name_references(fleet.modules)
        .filter(col("name").contains(".") & (size("parts") == 2))
        .select(*OBJECT_ID, schema.alias("missing_schema"), name.alias("missing_name"))
    )
    candidates = bloom_prefilter(references, ["missing_schema"], schemas.drop("db_id"))
    return (
        lookup_join(
            lookup_join(candidates, known_names, name_keys, "left_anti"),
            schemas,
            schema_keys,
            "left_semi",
        )
        .join(catalog.get_baseline_objects(fleet).select(*OBJECT_ID), OBJECT_ID)
        .groupBy(*OBJECT_ID, "missing_schema", "missing_name")
        .agg(count("*").alias("mentions"))
    )


class DependencyGraph:
    """Graph of the objects in all traced databases, with edges from modules to objects they reference."""

    def __init__(self, fleet: Fleet):
        self.objects = materialize(catalog.get_baseline_objects(fleet).drop("db_name"))
        self.dependencies = find_module_dependencies(self.objects, fleet.modules)
        self.edges = self.dependencies.selectExpr(
            "db_id", "object_id AS source", "target_id AS target"
        )

    def change_impact(self, changed_keys: DataFrame) -> DataFrame:
        """Return the direct and transitive dependents of each existing table in `changed_keys`."""
        table_keys = changed_keys.filter(col("object_type") == TABLE)
        changed_tables = self.objects.join(table_keys, OBJECT_KEY).selectExpr(
            "db_id", "object_id AS target", "true AS changed"
        )
        reversed_edges = lookup_join(
            self.edges, changed_tables, ["db_id", "target"]
        ).selectExpr(
            "db_id",
            "target AS source",
            "source AS target",
            "changed IS TRUE AS is_origin",
        )
        reachable = graphs.shortest_paths(reversed_edges).withColumnRenamed(
            "node", "object_id"
        )
        return lookup_join(reachable, self.objects, OBJECT_ID, "inner").selectExpr(
            "db_id",
            "origin AS table_id",
            "object_id AS dependent_id",
            "object_name AS dependent_name",
            "object_type AS dependent_type",
            "distance",
        )

    def deploy_order(self) -> DataFrame:
        """Assign each object a deployment `wave` after its dependencies, or null if blocked by a cycle."""
        paths = graphs.longest_paths(self.edges).withColumn("object_id", col("node"))
        return self.objects.join(paths, OBJECT_ID, "left").selectExpr(
            *OBJECT_ID,
            "object_name",
            "object_type",
            "IF(node IS NULL, 0, length) AS wave",
        )

    def cycles(self) -> DataFrame:
        """Find groups of modules with circular dependencies, which must be deployed together."""
        members = materialize(
            graphs.cycle_groups(self.edges).toDF("db_id", "object_id", "group_id")
        )
        group_sizes = members.groupBy("db_id", "group_id").agg(
            count("*").alias("group_size")
        )
        return (
            lookup_join(members, group_sizes, ["db_id", "group_id"], "inner")
            .join(self.objects, OBJECT_ID)
            .select(*OBJECT_ID, "object_name", "group_id", "group_size")
        )
