"""Check whether a lost database could be restored from its captured scripts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    exists,
    forall,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from schemaledger.analytics.code import DependencyGraph, find_broken_references
from schemaledger.distributed import graphs
from schemaledger.distributed.joins import lookup_join
from schemaledger.distributed.scratch import materialize
from schemaledger.functions.formats import digest
from schemaledger.functions.names import file_name
from schemaledger.model import COLUMN_ID, OBJECT_ID, OBJECT_KEY, TABLE
from schemaledger.operators import catalog, changes, details
from schemaledger.operators.events import get_delivered_events
from schemaledger.sources.fleet import Fleet


def assess_restore_readiness(fleet: Fleet) -> DataFrame:
    """Return each object with its own script `defect` and its blocker, the nearest defective dependency.

    A defective object is its own blocker at distance 0; otherwise ties are broken by lowest ID. An
    object is `restorable` if it has no blocker. A dependency cycle alone does not block a restore.
    """
    objects = materialize(find_script_defects(fleet))
    defective_objects = objects.dropna(subset="defect").selectExpr(
        "db_id", "object_id AS target", "defect"
    )
    reversed_edges = lookup_join(
        DependencyGraph(fleet).edges, defective_objects, ["db_id", "target"]
    ).selectExpr(
        "db_id",
        "target AS source",
        "source AS target",
        "defect IS NOT NULL AS is_origin",
    )
    nearest_blockers = graphs.nearest_origins(reversed_edges).withColumnRenamed(
        "node", "object_id"
    )
    return objects.join(nearest_blockers, OBJECT_ID, "left").selectExpr(
        *objects.columns,
        "IF(defect IS NULL, origin, object_id) AS blocker_id",
        "IF(defect IS NULL, distance, 0) AS blocker_distance",
        "defect IS NULL AND origin IS NULL AS restorable",
    )


def find_script_defects(fleet: Fleet) -> DataFrame:
    """Return each catalog object with the first `defect`, if any, found in its initial load script.

    Scripts are not rendered. A module's script is the definition of the highest object ID among
    its events, so comparing hashes is enough to detect a wrong definition.
    """
    snapshot = changes.build_initial_snapshot(
        changes.roll_up(get_delivered_events(fleet)),
        catalog.get_baseline_objects(fleet),
    )
    scripts = materialize(
        snapshot.select(
            *OBJECT_KEY,
            col("object_id").alias("script_id"),
            col("live_object_id").alias("object_id"),
            lower(file_name()).alias("file_key"),
        )
    )
    file_collisions = scripts.groupBy("db_id", "file_key").count().filter("count > 1")
    definition_hashes = fleet.modules.filter("definition != ''").select(
        *OBJECT_ID, digest("definition")
    )
    broken_ref_counts = (
        find_broken_references(fleet)
        .groupBy(*OBJECT_ID)
        .agg(count("*").alias("broken_names"))
    )
    live_scripts = lookup_join(
        scripts.dropna(subset="object_id"), file_collisions, ["db_id", "file_key"]
    )
    is_table = col("object_type") == TABLE
    defect = (
        when(~is_table & isnull("own_text"), "no_code")
        .when(~is_table & ~equal_null("own_text", "scripted_text"), "wrong_code")
        .when(is_table & isnull("is_whole"), "incomplete_table")
        .when(isnotnull("count"), "file_clash")
        .when(isnotnull("broken_names"), "broken_reference")
    )
    return (
        lookup_join(
            live_scripts,
            definition_hashes.toDF("db_id", "script_id", "scripted_text"),
            ["db_id", "script_id"],
        )
        .join(definition_hashes.toDF(*OBJECT_ID, "own_text"), OBJECT_ID, "left")
        .join(_find_scriptable_tables(fleet), OBJECT_ID, "left")
        .join(broken_ref_counts, OBJECT_ID, "left")
        .select(*OBJECT_ID, "name_key", "object_type", defect.alias("defect"))
    )


def _find_scriptable_tables(fleet: Fleet) -> DataFrame:
    """Return objects that have columns and whose columns, indexes and defaults can all be scripted."""
    parts = details.get_index_parts(fleet) | {
        "columns": details.get_typed_columns(fleet).select(
            *COLUMN_ID, "column_name", "type_name"
        ),
        "defaults": details.build_default_catalog(fleet).filter("definition IS NULL"),
    }
    has_incomplete_index = exists(
        details.assemble_indexes(),
        lambda index: index["index_name"].isNull()
        | exists(index["keys"]["column_name"], isnull),
    )
    return (
        details.collect_object_details(**parts)
        .filter("size(columns) > 0 AND size(defaults) = 0")
        .filter(forall("columns.type_name", isnotnull) & ~has_incomplete_index)
        .select(*OBJECT_ID, lit(True).alias("is_whole"))
    )
