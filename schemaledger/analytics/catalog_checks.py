"""Schema design and consistency checks for the catalog snapshot."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    struct,
    transform,
)

from schemaledger.distributed.joins import disable_broadcast
from schemaledger.distributed.similarity import find_similar_sets
from schemaledger.functions.names import fold
from schemaledger.model import COLUMN_ID, INDEX_ID, OBJECT_ID, OBJECT_KEY, TABLE
from schemaledger.operators import catalog, details
from schemaledger.operators.events import get_delivered_events
from schemaledger.sources.fleet import Fleet


def find_redundant_indexes(fleet: Fleet) -> DataFrame:
    """Pair each redundant plain nonclustered index with the indexes on its table that cover it.

    Index A covers index B if B's key is a prefix of A's key and A contains all of B's columns. A
    clustered index always contains every column. The key prefix is used as part of the join key.
    """
    key_columns = F.filter("keys", lambda key: key["key_no"] > 0)
    indexes = details.build_index_catalog(fleet).withColumns(
        {"keys": key_columns["column_no"], "columns": col("keys.column_no")}
    )
    key_prefixes = transform(
        "keys", lambda _, position: F.slice("keys", 1, position + 1)
    )
    covering_candidates = indexes.select(
        *OBJECT_ID,
        struct("index_no", "index_name", "keys", "columns").alias("other"),
        explode(key_prefixes).alias("keys"),
    )
    return (
        indexes.filter(
            (col("index_kind") == details.PLAIN_INDEX) & (col("index_no") > 1)
        )
        .join(covering_candidates, [*OBJECT_ID, "keys"])
        .filter("index_no != other.index_no")
        .filter("other.index_no = 1 OR size(array_except(columns, other.columns)) = 0")
        .selectExpr(
            *INDEX_ID,
            "other.index_no AS covering_index_no",
            "index_name",
            "other.index_name AS covering_index_name",
            "keys = other.keys AS same_keys",
        )
    )


def find_tables_without_primary_key(fleet: Fleet) -> DataFrame:
    """Find tables without a primary key, with the time of their latest CREATE event in the trace."""
    constraint_flags = (
        details.constraints(fleet, "PK", "UQ")
        .groupBy(*OBJECT_ID)
        .agg(bool_or(col("constraint_type") == "PK").alias("has_key"))
    )
    clustered_indexes = fleet.indexes.filter("index_no = 1").select(*INDEX_ID)
    creation_times = (
        get_delivered_events(fleet)
        .filter((col("operation") == "CREATE") & (col("object_type") == TABLE))
        .groupBy(*OBJECT_KEY)
        .agg(F.max("change_time").alias("last_created"))
    )
    return (
        catalog.get_baseline_objects(fleet, TABLE)
        .join(creation_times, OBJECT_KEY, "left")
        .join(constraint_flags, OBJECT_ID, "left")
        .filter("has_key IS NOT TRUE")
        .join(clustered_indexes, OBJECT_ID, "left")
        .selectExpr(
            *OBJECT_ID,
            "object_name",
            "has_key IS NOT NULL AS has_unique",
            "index_no IS NULL AS is_heap",
            "last_created",
        )
    )


def find_catalog_orphans(fleet: Fleet) -> DataFrame:
    """Count orphaned catalog rows per object and rule. These rows are omitted from the object's script."""

    def anti_join(
        df: DataFrame, reference_df: DataFrame, join_keys: list[str] = OBJECT_ID
    ) -> DataFrame:
        return df.join(disable_broadcast(reference_df), join_keys, "left_anti")

    non_heap_indexes = fleet.indexes.filter("index_no > 0")
    objects_with_columns = fleet.columns.select(*OBJECT_ID).distinct()
    orphans_by_rule = {
        "column_without_object": anti_join(fleet.columns, fleet.objects),
        "index_without_object": anti_join(fleet.indexes, fleet.objects),
        "module_without_object": anti_join(fleet.modules, fleet.objects),
        "column_without_type": details.get_typed_columns(fleet).filter(
            isnull("type_name")
        ),
        "key_without_column": anti_join(fleet.index_keys, fleet.columns, COLUMN_ID),
        "index_without_keys": anti_join(non_heap_indexes, fleet.index_keys, INDEX_ID),
        "table_without_columns": anti_join(
            fleet.objects_of_type(TABLE), objects_with_columns
        ),
    }
    violations = (
        df.select(*OBJECT_ID, lit(name).alias("rule_name"))
        for name, df in orphans_by_rule.items()
    )
    return (
        reduce(DataFrame.union, violations)
        .groupBy(*OBJECT_ID, "rule_name")
        .agg(count("*").alias("row_count"))
    )


def similar_tables(
    fleet: Fleet, threshold: Fraction = Fraction(4, 5), min_columns: int = 5
) -> DataFrame:
    """Find table pairs within a database with similar column name sets, such as backups and forks."""
    column_sets = (
        fleet.columns.join(
            catalog.get_baseline_objects(fleet, TABLE), OBJECT_ID, "left_semi"
        )
        .groupBy(*OBJECT_ID)
        .agg(collect_set(fold("column_name")).alias("tokens"))
        .withColumnRenamed("object_id", "id")
    )
    return find_similar_sets(column_sets, threshold, min_columns).withColumnsRenamed(
        {"id": "object_id", "other_id": "other_object_id", "shared": "shared_columns"}
    )
