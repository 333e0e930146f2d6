"""Queries over the objects in a catalog snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from schemaledger.distributed.joins import lookup_join, bloom_prefilter
from schemaledger.functions.names import fold, qualify_name
from schemaledger.model import OBJECT_ID, OBJECT_KEY, TRACKED_TYPES
from schemaledger.operators.details import get_typed_columns
from schemaledger.operators.events import filter_to_traced_databases
from schemaledger.sources.fleet import Fleet


def with_bare_names(objects: DataFrame, table_types: DataFrame) -> DataFrame:
    """Add `bare_name`, the user-facing name; a table type's catalog name is internal."""
    joined = objects.join(
        table_types.select(*OBJECT_ID, "type_name"), OBJECT_ID, "left"
    )
    return joined.withColumn("bare_name", coalesce("type_name", "object_name"))


def get_baseline_objects(fleet: Fleet, *object_types: str) -> DataFrame:
    """Return the objects of traced databases, keyed by qualified name.

    `object_types` defaults to all tracked types. When names collide, such as `x.y` in the default
    schema and `y` in schema `x`, the object with the highest id is kept.
    """
    objects = with_bare_names(
        fleet.objects_of_type(*(object_types or TRACKED_TYPES)), fleet.table_types
    )
    name_aggs = (
        max_by(name, "object_id").alias(name) for name in ("db_name", "object_name")
    )
    return (
        filter_to_traced_databases(objects, fleet.databases)
        .withColumn("object_name", qualify_name("schema_name", "bare_name"))
        .withColumn("name_key", fold("object_name"))
        .groupBy(*OBJECT_KEY)
        .agg(*name_aggs, F.max("object_id").alias("object_id"))
    )


def get_readable_modules(fleet: Fleet) -> DataFrame:
    """Return the module definitions, excluding encrypted or unreadable ones."""
    return fleet.modules.filter(isnotnull("definition")).select(
        *OBJECT_ID, "definition"
    )


def prune_catalog(fleet: Fleet, object_ids: DataFrame, object_count: int) -> Fleet:
    """Return the fleet with its catalog prefiltered to the given objects and their constraints.

    A poll usually finds only a small fraction of the objects changed, so the rest of the catalog is
    dropped at scan time, before any shuffle. Bloom filter false positives may remain.
    """
    ids = object_ids.select(*OBJECT_ID)
    is_constraint = col("object_type").isin("PK", "UQ", "D")
    owner_id = when(is_constraint, col("parent_object_id")).otherwise(col("object_id"))
    objects = bloom_prefilter(fleet.objects, ["db_id", owner_id], ids, object_count)
    default_ids = objects.filter("object_type = 'D'").select(*OBJECT_ID)
    return fleet.with_tables(
        catalog_objects=objects,
        catalog_modules=bloom_prefilter(
            fleet.modules, OBJECT_ID, ids.union(default_ids), object_count
        ),
        catalog_columns=bloom_prefilter(fleet.columns, OBJECT_ID, ids, object_count),
        catalog_indexes=bloom_prefilter(fleet.indexes, OBJECT_ID, ids, object_count),
        catalog_index_keys=bloom_prefilter(
            fleet.index_keys, OBJECT_ID, ids, object_count
        ),
    )


def build_object_inventory(fleet: Fleet) -> DataFrame:
    """List every catalog object with its column, index and key counts and `has_definition`."""
    column_counts = (
        get_typed_columns(fleet)
        .groupBy(*OBJECT_ID)
        .agg(
            count("*").alias("column_count"),
            count_if(isnull("type_name")).alias("untyped_columns"),
        )
    )

    def count_index_rows(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.filter("index_no > 0").groupBy(*OBJECT_ID).agg(count("*").alias(alias))
        )

    detail_dfs = [
        fleet.table_types,
        column_counts,
        count_index_rows(fleet.indexes, "index_count"),
        count_index_rows(fleet.index_keys, "key_count"),
        get_readable_modules(fleet).select(
            *OBJECT_ID, lit(True).alias("has_definition")
        ),
    ]
    inventory = lookup_join(fleet.objects, fleet.databases, ["db_id"])
    for detail_df in detail_dfs:
        inventory = inventory.join(detail_df, OBJECT_ID, "left")
    count_columns = ["column_count", "untyped_columns", "index_count", "key_count"]
    return inventory.select(
        *OBJECT_ID,
        "db_name",
        "schema_name",
        "object_name",
        "object_type",
        "type_name",
        *(zeroifnull(name).alias(name) for name in count_columns),
        isnotnull("has_definition").alias("has_definition"),
    )
