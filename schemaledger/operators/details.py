"""Column, index and default metadata for tables.

This metadata is spread over several catalog tables, each with a different join key. Unioning them
and grouping by object takes a single shuffle instead. The collected arrays are bounded, since a
database limits the number of columns and indexes per table.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    collect_list,
    get,
    inline,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from schemaledger.distributed.joins import (
    broadcast_if_small,
    is_broadcastable,
    lookup_join,
)
from schemaledger.distributed.scratch import materialize
from schemaledger.functions.formats import digest
from schemaledger.functions.names import fold
from schemaledger.model import COLUMN_ID, INDEX_ID, OBJECT_ID
from schemaledger.sources.fleet import Fleet

PLAIN_INDEX = "INDEX"
PRIMARY_KEY = "PRIMARY KEY"
UNIQUE = "UNIQUE"


def collect_object_details(**detail_dfs: DataFrame) -> DataFrame:
    """Return one row per object, with each input's rows as an array sorted by non-key columns."""
    struct_dfs = (
        df.select(*OBJECT_ID, struct(*df.drop(*OBJECT_ID).columns).alias(name))
        for name, df in detail_dfs.items()
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    )
    array_aggs = (sort_array(collect_list(name)).alias(name) for name in detail_dfs)
    return unioned.groupBy(*OBJECT_ID).agg(*array_aggs)


def get_typed_columns(fleet: Fleet) -> DataFrame:
    """Return every catalog column with its `type_name`, which is null if the type is unknown.

    Each database lists all its types, and most lists are identical. If the types table is too large
    to broadcast, the lists are deduplicated and joined through a per-database `list_id`, so the
    columns still need not be shuffled.
    """
    if is_broadcastable(fleet.types):
        return fleet.columns.join(
            broadcast(fleet.types), ["db_id", "type_code"], "left"
        )
    types_agg = sort_array(collect_list(struct("type_code", "type_name"))).alias(
        "types"
    )
    type_lists = materialize(
        fleet.types.groupBy("db_id")
        .agg(types_agg)
        .withColumn("list_id", digest(to_json("types")))
    )
    type_names = materialize(
        type_lists.drop("db_id").distinct().select("list_id", inline("types"))
    )
    with_list_id = lookup_join(
        fleet.columns, broadcast_if_small(type_lists.drop("types")), ["db_id"]
    )
    return lookup_join(
        with_list_id, broadcast_if_small(type_names), ["list_id", "type_code"]
    ).drop("list_id")


def constraints(fleet: Fleet, *constraint_types: str) -> DataFrame:
    """Return the constraints of the given types, keyed by the parent table's `object_id`."""
    child_objects = fleet.objects_of_type(*constraint_types).filter(
        "parent_object_id IS NOT NULL"
    )
    return child_objects.selectExpr(
        "db_id",
        "parent_object_id AS object_id",
        "object_id AS constraint_id",
        "object_name AS constraint_name",
        "object_type AS constraint_type",
    )


def get_index_parts(fleet: Fleet) -> dict[str, DataFrame]:
    """Return the `collect_object_details` inputs that `assemble_indexes` requires."""
    return {
        "indexes": fleet.indexes.filter("index_no > 0").select(*INDEX_ID, "index_name"),
        "keys": fleet.index_keys.filter("index_no > 0").select(
            *INDEX_ID, "key_no", "column_no"
        ),
        "columns": fleet.columns.select(*COLUMN_ID, "column_name"),
        "constraints": constraints(fleet, "PK", "UQ").select(
            *OBJECT_ID, "constraint_type", fold("constraint_name").alias("name_key")
        ),
    }


def assemble_indexes() -> Column:
    """Build an ordered array of an object's indexes, each with its kind, clustering and `keys`.

    Indexes without keys are omitted. An index enforces a constraint if its own table has a
    constraint of the same name. A key whose column no longer exists has a null `column_name`.
    """

    def with_column_name(key: Column) -> Column:
        matches = F.filter(
            "columns", lambda column: column["column_no"] == key["column_no"]
        )
        return key.withField("column_name", get(matches, 0)["column_name"]).dropFields(
            "index_no"
        )

    def enrich_index(index: Column) -> Column:
        matching_constraints = F.filter(
            "constraints", lambda c: c["name_key"] == fold(index["index_name"])
        )
        kind = (
            when(size(matching_constraints) == 0, PLAIN_INDEX)
            .when(array_contains(matching_constraints["constraint_type"], "UQ"), UNIQUE)
            .otherwise(PRIMARY_KEY)
        )
        clustering = when(index["index_no"] == 1, "CLUSTERED").otherwise("NONCLUSTERED")
        keys = F.filter("keys", lambda key: key["index_no"] == index["index_no"])
        return (
            index.withField("index_kind", kind)
            .withField("clustering", clustering)
            .withField("keys", transform(keys, with_column_name))
        )

    return F.filter(
        transform("indexes", enrich_index), lambda index: size(index["keys"]) > 0
    )


def build_index_catalog(fleet: Fleet) -> DataFrame:
    """Return one row per index, with the fields produced by `assemble_indexes`."""
    return collect_object_details(**get_index_parts(fleet)).select(
        *OBJECT_ID, inline(assemble_indexes())
    )


def build_index_key_catalog(fleet: Fleet) -> DataFrame:
    """Return one row per index column, with its name and the index's kind and clustering."""
    keys = build_index_catalog(fleet).select("*", inline("keys"))
    return keys.select(
        *INDEX_ID,
        "column_no",
        "key_no",
        "index_name",
        "column_name",
        "index_kind",
        "clustering"
    )


def build_default_catalog(fleet: Fleet) -> DataFrame:
    """Return one row per column default, with the constraint name and, if readable, expression."""
    expressions = fleet.modules.selectExpr(
        "db_id", "object_id AS constraint_id", "definition"
    )
    defaults = constraints(fleet, "D").join(expressions, ["db_id", "constraint_id"])
    return (
        fleet.columns.withColumnRenamed("default_id", "constraint_id")
        .join(defaults, [*OBJECT_ID, "constraint_id"])
        .select(*COLUMN_ID, "column_name", "constraint_name", "definition")
    )
