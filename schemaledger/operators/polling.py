"""Poll all sources of the fleet in one batch, each from its own checkpoint.

Sources can share a database. Its events are read and its objects scripted only once, from the
earliest of their checkpoints, and per-source metrics are then derived from running totals. This
needs object-level granularity only where sources are staggered, i.e. have different checkpoints.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from schemaledger.distributed.joins import lookup_join, size_aware_join
from schemaledger.distributed.ordered import (
    max_preceding,
    min_preceding,
    sum_preceding,
    with_later_facts,
    with_running_columns,
)
from schemaledger.distributed.scratch import materialize, materialize_with_metric
from schemaledger.functions.formats import MODULE_SCRIPT_TEMPLATE, render_template
from schemaledger.functions.times import MICROSECOND, time_bucket, timestamp_literal
from schemaledger.model import OBJECT_ID, OBJECT_KEY, TABLE
from schemaledger.operators import changes, runs
from schemaledger.operators.capture import RenderedCatalog, capture_per_database
from schemaledger.operators.events import (
    get_delivered_events,
    filter_trace_by_checkpoints,
    deduplicate_events,
)
from schemaledger.sources.fleet import Fleet


def pending_changes(fleet: Fleet) -> DataFrame:
    """Summarize each enabled source's backlog of events and objects after its checkpoint."""
    sources = runs.get_active_sources(fleet.settings).selectExpr(
        "source_name", "db_id", "last_change_time AS time"
    )
    min_checkpoints = materialize(
        sources.groupBy("db_id").agg(F.min("time").alias("since"))
    )
    events = deduplicate_events(
        get_delivered_events(filter_trace_by_checkpoints(fleet, min_checkpoints))
    )
    pending_events = materialize(
        events.selectExpr(*OBJECT_KEY, "event_seq", "change_time AS time")
    )
    event_facts = pending_events.selectExpr(
        "db_id", "time", "event_seq", "time AS event_time"
    )
    # An object is pending if and only if its latest event is pending.
    object_facts = pending_events.groupBy(*OBJECT_KEY).agg(F.max("time").alias("time"))
    backlog = with_later_facts(
        sources,
        event_facts.unionByName(object_facts, allowMissingColumns=True),
        ["db_id"],
        "time",
        pending_events=sum_preceding(isnotnull("event_seq").cast("int")),
        pending_objects=sum_preceding(isnotnull("name_key").cast("int")),
        oldest_change_time=min_preceding("event_time"),
        newest_change_time=max_preceding("event_time"),
    )
    return backlog.withColumnRenamed("time", "checkpoint_time")


class FleetPoll:
    """A single poll of all enabled sources at time `now`."""

    def __init__(self, fleet: Fleet, now: datetime):
        self.fleet = fleet
        self.now = now
        self.sources = materialize(self._plan())
        min_since = when(F.max("is_first_run") == 0, F.min("since"))
        is_staggered = (~min_since.eqNullSafe(F.max("since"))).alias("is_staggered")
        sources_by_db = self.sources.filter("is_success").groupBy("db_id")
        self._databases, self._staggered_count = materialize_with_metric(
            sources_by_db.agg(min_since.alias("since"), is_staggered),
            count_if("is_staggered"),
        )
        events = get_delivered_events(
            filter_trace_by_checkpoints(fleet, self._databases)
        )
        self._events = materialize(events.select(*changes.TRAIL_INPUT_COLUMNS))

    def _plan(self) -> DataFrame:
        """Return the enabled sources with `since` (null for a full reload) and any poll error."""
        error = (
            when(isnull("db_id"), "the source names no database")
            .when(isnull("trace_enabled"), "the database is not monitored")
            .when(~col("trace_enabled"), "tracing is off")
            .otherwise("")
        )
        first_run_flag = runs.first_run_flag(self.now)
        enabled_sources = self.fleet.settings.filter("is_enabled")
        return lookup_join(enabled_sources, self.fleet.databases, ["db_id"]).select(
            "source_name",
            "source_id",
            "db_id",
            "last_change_time",
            "last_success_time",
            runs.stored_checkpoint().alias("checkpoint_time"),
            first_run_flag,
            when(first_run_flag == 0, runs.stored_checkpoint()).alias("since"),
            (error == "").alias("is_success"),
            error.alias("error_desc"),
        )

    def scripts(self, rendered_catalog: RenderedCatalog | None = None) -> DataFrame:
        """Return every object captured by at least one source, with its audit trail and script."""
        return capture_per_database(
            self.fleet, self._databases, self._events, rendered_catalog
        ).scripted

    def outcomes(self, scripts: DataFrame) -> DataFrame:
        """Return each source's capture metrics over `scripts` and its updated checkpoint."""
        facts = self._script_facts(scripts)
        if self._staggered_count:
            facts = facts.unionByName(
                self._definition_facts(), allowMissingColumns=True
            )
        totals = with_later_facts(
            self.sources.withColumnRenamed("since", "time"),
            facts,
            ["db_id"],
            "time",
            update_count=sum_preceding("objects"),
            script_chars=sum_preceding("chars"),
            latest_change=max_preceding("captured_change"),
        )
        updates = {
            "last_change_time": changes.next_checkpoint(col("latest_change"), self.now),
            "last_success_time": timestamp_literal(self.now),
        }
        is_success = col("is_success")
        return totals.withColumns(
            {
                name: when(is_success, value).otherwise(col(name))
                for name, value in updates.items()
            }
        ).drop("time", "latest_change")

    def _staggered(self, df: DataFrame, how: str) -> DataFrame:
        """Join `df` with the databases whose sources are staggered."""
        staggered_dbs = self._databases.filter("is_staggered").drop("since")
        return size_aware_join(df, staggered_dbs, self._staggered_count, ["db_id"], how)

    def _script_facts(self, scripts: DataFrame) -> DataFrame:
        """Aggregate object counts and checkpoint-independent script lengths by last event time.

        An unchanged object has a null time, so only a full reload counts it. Sources that are not
        staggered all capture the same objects, so their database is aggregated into one row.
        """
        is_changed = isnotnull("last_event_seq")
        is_staggered = isnotnull("is_staggered")
        header = render_template(MODULE_SCRIPT_TEMPLATE, body=lit(""))
        is_changed_module = is_changed & (col("object_type") != TABLE)
        script_text = when(is_staggered & is_changed_module, header).otherwise(
            col("source_code")
        )
        change_time = when(is_changed, col("last_change_time"))
        return (
            self._staggered(scripts, "left")
            .groupBy("db_id", when(is_staggered, change_time).alias("step"))
            .agg(
                F.max(change_time).alias("time"),
                count("*").alias("objects"),
                F.max("last_change_time").alias("captured_change"),
                F.sum(length(script_text)).alias("chars"),
            )
            .drop("step")
        )

    def _definition_facts(self) -> DataFrame:
        """Compute the deltas in module definition length as a staggered checkpoint moves earlier.

        A module is scripted from the maximum id among its captured events. Whenever the running
        maximum increases, the new id's definition length is added and the previous one's is
        subtracted.
        """
        module_ids = (
            self._staggered(self._events, "left_semi")
            .filter((col("object_type") != TABLE) & isnotnull("object_id"))
            .groupBy(*OBJECT_KEY, "object_id")
            .agg(F.max("change_time").alias("time"))
            .withColumn("age", -time_bucket("time", MICROSECOND))
        )
        max_id_changes = with_running_columns(
            materialize(module_ids),
            OBJECT_KEY,
            ["age", "object_id"],
            replaced=max_preceding("object_id"),
        ).filter("replaced IS NULL OR object_id > replaced")
        signed_ids = max_id_changes.selectExpr(
            "db_id", "time", "stack(2, object_id, 1, replaced, -1) AS (object_id, sign)"
        )
        modules = self._staggered(self.fleet.modules, "left_semi")
        definition_lengths = modules.selectExpr(
            *OBJECT_ID, "length(definition) AS chars"
        )
        return signed_ids.join(definition_lengths, OBJECT_ID).selectExpr(
            *OBJECT_ID, "time", "sign * chars AS chars"
        )
