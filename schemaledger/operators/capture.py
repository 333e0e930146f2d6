"""Change capture: which objects changed, who changed them, and their current scripts."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from schemaledger.distributed.joins import (
    is_broadcastable,
    lookup_join,
    bloom_prefilter,
)
from schemaledger.distributed.scratch import materialize, materialize_counted
from schemaledger.functions.formats import LF
from schemaledger.functions.names import remove_spaces
from schemaledger.model import OBJECT_ID, TABLE
from schemaledger.operators import catalog, changes, events, scripts
from schemaledger.session import SORT_AGGREGATE_CONF, defaulting_to
from schemaledger.sources.fleet import Fleet


@dataclass(frozen=True)
class Capture:
    """The result of one change capture over a fleet."""

    # The fleet, with its trace filtered to the captured period.
    fleet: Fleet
    # One row per captured object; `scripted` also includes `source_code`.
    objects: DataFrame
    scripted: DataFrame

    def change_set(self) -> DataFrame:
        """Return each captured object with its last operation, audit trail and script."""
        return self.scripted.select(
            "db_id",
            "name_key",
            "db_name",
            remove_spaces("object_name").alias("object_name"),
            "object_type",
            "object_id",
            "last_change_time",
            "last_operation",
            "operation_text",
            "source_code",
        )

    def tracing(self) -> DataFrame:
        """Return each database's tracing status. Untraced databases may have uncaptured changes."""
        return self.fleet.databases.select("db_id", "db_name", "trace_enabled")

    def next_checkpoints(self, now: datetime) -> DataFrame:
        """Return the `since` value for each traced database's next capture."""
        return changes.next_checkpoints(
            self.objects, self.fleet.databases, now, next_checkpoint=lit(True)
        )

    def unnamed_events(self) -> DataFrame:
        """Return the tracked events that were skipped because they have no object name."""
        return events.unnamed_events(self.fleet)


@dataclass(frozen=True)
class RenderedCatalog:
    """The names and script bodies of a catalog snapshot, precomputed for reuse across captures.

    Valid only while the catalog and the list of databases are unchanged.
    """

    baseline: DataFrame
    bodies: DataFrame

    @classmethod
    def of(cls, fleet: Fleet) -> "RenderedCatalog":
        """Render the fleet's catalog into scratch tables without copying module definitions."""
        bodies = scripts.script_bodies(fleet)
        is_table = col("is_table")
        table_bodies = materialize(bodies.filter(is_table))
        baseline = materialize(catalog.get_baseline_objects(fleet))
        return cls(baseline, bodies.filter(~is_table).union(table_bodies))


def capture(
    fleet: Fleet,
    since: datetime | None = None,
    *,
    initial: bool = False,
    db_ids: Iterable[int] | None = None,
    newline: str = LF,
) -> Capture:
    """Capture the objects changed strictly after `since` in all traced databases, or in `db_ids`.

    With `initial`, ignore `since` and capture every object in the trace or the catalog.
    `newline` is the line separator used in generated scripts.
    """
    if db_ids is not None:
        fleet = fleet.only(db_ids)
    if not initial:
        fleet = events.filter_trace_since(fleet, since)
        return capture_events(fleet, events.get_delivered_events(fleet), newline)
    changed_objects = changes.roll_up_with_trail(events.get_delivered_events(fleet))
    objects = changes.build_initial_snapshot(
        changed_objects, catalog.get_baseline_objects(fleet)
    )
    bodies = scripts.script_bodies(fleet, newline)
    return Capture(fleet, objects, scripts.with_scripts(objects, bodies, newline))


def capture_events(fleet: Fleet, ddl_events: DataFrame, newline: str = LF) -> Capture:
    """Capture the objects affected by the given events, ignoring duplicate events."""
    changed_objects = changes.roll_up_with_trail(ddl_events)
    objects = changes.with_live_ids(
        changed_objects, catalog.get_baseline_objects(fleet, TABLE)
    )
    return script_objects(fleet, objects, newline)


def capture_per_database(
    fleet: Fleet,
    checkpoints: DataFrame,
    ddl_events: DataFrame,
    rendered_catalog: RenderedCatalog | None = None,
) -> Capture:
    """Capture the objects affected by the events, fully reloading databases with a null `since`.

    If `rendered_catalog` is not given, render only the required part of the fleet's catalog.
    """
    since_by_db = checkpoints.select("db_id", "since")

    def filter_required(objects: DataFrame) -> DataFrame:
        # Incremental captures need only the tables, because tables are scripted by name.
        is_required = isnull("since") | (col("object_type") == TABLE)
        return (
            lookup_join(objects, since_by_db, ["db_id"], "inner")
            .filter(is_required)
            .drop("since")
        )

    def get_captured_objects(baseline: DataFrame) -> DataFrame:
        snapshot = changes.build_initial_snapshot(
            changes.roll_up_with_trail(ddl_events), baseline
        )
        is_captured = isnotnull("last_event_seq") | isnull("since")
        return (
            lookup_join(snapshot, since_by_db, ["db_id"])
            .filter(is_captured)
            .drop("since")
        )

    if rendered_catalog is None:
        pruned_fleet = fleet.with_tables(catalog_objects=filter_required(fleet.objects))
        return script_objects(
            fleet, get_captured_objects(catalog.get_baseline_objects(pruned_fleet))
        )
    objects, bodies = (
        get_captured_objects(filter_required(rendered_catalog.baseline)),
        rendered_catalog.bodies,
    )
    if not since_by_db.dropna(subset="since").isEmpty():
        objects, script_ids, object_count = _materialize_with_script_ids(objects)
        bodies = bloom_prefilter(bodies, OBJECT_ID, script_ids, object_count)
    return Capture(fleet, objects, scripts.with_scripts(objects, bodies))


def script_objects(fleet: Fleet, objects: DataFrame, newline: str = LF) -> Capture:
    """Script the given objects, first pruning the catalog if it is too large to broadcast."""
    pruned_fleet = fleet
    if not (is_broadcastable(fleet.columns) and is_broadcastable(fleet.objects)):
        objects, script_ids, object_count = _materialize_with_script_ids(objects)
        pruned_fleet = catalog.prune_catalog(fleet, script_ids, object_count)
    bodies = scripts.script_bodies(pruned_fleet, newline)
    return Capture(fleet, objects, scripts.with_scripts(objects, bodies, newline))


def _materialize_with_script_ids(
    objects: DataFrame,
) -> tuple[DataFrame, DataFrame, int]:
    """Return the materialized objects, the catalog ids to script them from, and the row count."""
    with defaulting_to(objects.sparkSession, SORT_AGGREGATE_CONF):
        objects, object_count = materialize_counted(objects)
    script_ids = objects.select(
        "db_id", scripts.script_id().alias("object_id")
    ).dropna()
    return objects, script_ids, object_count
