"""Aggregate DDL events into one row per changed object."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from schemaledger.distributed.hot_keys import find_hot_key_hashes
from schemaledger.distributed.ordered import (
    count_preceding,
    deduplicate_by_key,
    with_running_columns,
)
from schemaledger.distributed.scratch import materialize
from schemaledger.functions.aggregates import collect_ordered
from schemaledger.functions.formats import INITIAL_LOAD_NOTE, LF, escape_xml
from schemaledger.functions.times import (
    HOUR,
    ceil_to_midnight,
    time_bucket,
    timestamp_literal,
)
from schemaledger.model import (
    EVENT_ORDER,
    IDLE_LOOKBACK,
    SENTINEL_TIMESTAMP,
    OBJECT_KEY,
)
from schemaledger.operators.events import audit_line, get_traced_databases

# The event columns required by `roll_up_with_trail`.
TRAIL_INPUT_COLUMNS = [
    *OBJECT_KEY,
    *EVENT_ORDER,
    "db_name",
    "object_name",
    "object_id",
    "operation",
    "server_name",
    "login_name",
]
_LAST_EVENT_RENAMES = {
    "change_time": "last_change_time",
    "event_seq": "last_event_seq",
    "operation": "last_operation",
}


def _aggregate_latest_event(
    events: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest event of each group, but with the group's maximum `object_id`."""
    latest_event = F.max(struct(*EVENT_ORDER, "operation", "object_name")).alias(
        "latest"
    )
    max_aggs = (F.max(name).alias(name) for name in ("object_id", "db_name"))
    aggregated = events.groupBy(*by).agg(latest_event, *max_aggs, *extra_aggs)
    return aggregated.select("*", "latest.*").drop("latest")


def roll_up(
    events: DataFrame, *extra_aggs: Column, by: Sequence[str] = OBJECT_KEY
) -> DataFrame:
    """Return the time, operation and object name of each object's latest event, plus `extra_aggs`.

    `object_id` is the maximum id, not the latest. If a module is recreated with a lower id, the
    stale id is used and its script is empty; `find_script_gaps` reports such cases.
    """
    return _aggregate_latest_event(events, by, *extra_aggs).withColumnsRenamed(
        _LAST_EVENT_RENAMES
    )


def _build_trail_segments(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's latest event with its deduplicated audit lines and event/line counts."""
    line = concat(escape_xml(audit_line()), lit(LF)).alias("line")
    entries = sort_array(collect_set(struct(*EVENT_ORDER, "line"))).alias("entries")
    trail_columns = {
        "operation_text": array_join("entries.line", ""),
        "event_count": size("entries").cast("long"),
        "line_count": size(array_compact("entries.line")).cast("long"),
    }
    return (
        _aggregate_latest_event(events.select("*", line), by, entries)
        .withColumns(trail_columns)
        .drop("entries")
    )


def build_hourly_trails(events: DataFrame, by: Sequence[str] = OBJECT_KEY) -> DataFrame:
    """Build each object's audit trail in hourly segments, with the latest event of each segment.

    Duplicate events fall in the same hour and are removed there, so the input may contain them.
    """
    bucketed = events.withColumn("hour", time_bucket("change_time", HOUR))
    return _build_trail_segments(bucketed, [*by, "hour"]).drop("hour")


def build_paged_trails(events: DataFrame, page_events: int) -> DataFrame:
    """Build each object's audit trail in pages of `page_events` events; `page_no` starts at 1.

    A hot key's events are numbered slice by slice, so task and value sizes stay bounded even if all
    its events have the same timestamp.
    """
    if page_events < 1:
        raise ValueError(f"page_events must be positive, not {page_events}")
    deduplicated = materialize(deduplicate_by_key(events, "event_seq"))
    numbered = with_running_columns(
        deduplicated, OBJECT_KEY, EVENT_ORDER, earlier=count_preceding()
    )
    paged = numbered.withColumn("page_no", expr(f"earlier DIV {page_events} + 1"))
    return _build_trail_segments(paged, [*OBJECT_KEY, "page_no"])


def roll_up_with_trail(events: DataFrame, by: Sequence[str] = OBJECT_KEY) -> DataFrame:
    """Like `roll_up`, adding the full audit trail (`operation_text`) and its event/line counts.

    To handle skew, a hot key's events are sorted and rendered per hour across many tasks, and only
    the rendered segments are concatenated into the final value. All other events are shuffled once,
    before rendering. Hot keys are detected eagerly, so `events` is read more than once.
    """
    hot_hashes = find_hot_key_hashes(events, by)
    if not hot_hashes:
        return _build_trails_single_stage(events, by)
    is_hot_key = xxhash64(*by).isin(hot_hashes)
    non_hot_trails = _build_trails_single_stage(events.filter(~is_hot_key), by)
    return non_hot_trails.unionByName(
        _build_trails_two_stage(events.filter(is_hot_key), by)
    )


def _build_trails_single_stage(events: DataFrame, by: Sequence[str]) -> DataFrame:
    trails = _build_trail_segments(
        events.repartition(*by).sortWithinPartitions(*by), by
    )
    trail_text = when(col("line_count") > 0, col("operation_text"))
    return trails.withColumn("operation_text", trail_text).withColumnsRenamed(
        _LAST_EVENT_RENAMES
    )


def _build_trails_two_stage(events: DataFrame, by: Sequence[str]) -> DataFrame:
    trail_text = array_join(collect_ordered("operation_text", EVENT_ORDER), "")
    return roll_up(
        build_hourly_trails(events, by),
        when(F.sum("line_count") > 0, trail_text).alias("operation_text"),
        F.sum("event_count").alias("event_count"),
        F.sum("line_count").alias("line_count"),
        by=by,
    )


def daily_changes(events: DataFrame) -> DataFrame:
    """Return one row per object and day, as a poll at each midnight would have reported it."""
    by = ["poll_time", *OBJECT_KEY]
    daily = roll_up_with_trail(
        events.withColumn("poll_time", ceil_to_midnight("change_time")), by
    )
    return daily.select(
        *by,
        "object_id",
        "last_change_time",
        "last_operation",
        "operation_text",
        "event_count",
    )


def _unchanged_object_defaults() -> dict[str, Column]:
    return {
        "last_change_time": timestamp_literal(SENTINEL_TIMESTAMP),
        "last_operation": lit(""),
        "operation_text": lit(INITIAL_LOAD_NOTE),
    }


def get_unchanged_objects(baseline: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """Return the catalog objects whose key is not in `changed_keys`, with default change values."""
    return baseline.join(changed_keys, OBJECT_KEY, "left_anti").withColumns(
        _unchanged_object_defaults()
    )


def with_live_ids(changes: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add `live_object_id`, the id of the current catalog object with the same key, if any."""
    live_ids = baseline.selectExpr(*OBJECT_KEY, "object_id AS live_object_id")
    return changes.join(live_ids, OBJECT_KEY, "left")


def build_initial_snapshot(changes: DataFrame, baseline: DataFrame) -> DataFrame:
    """Combine changed objects, including dropped ones, with unchanged ones; add `live_object_id`.

    `last_event_seq` is null for unchanged objects.
    """
    catalog_columns = ["db_name", "object_name", "object_id"]
    live = col("live")
    fallbacks = {
        name: live.getField(name) for name in catalog_columns
    } | _unchanged_object_defaults()
    is_unchanged = isnull("last_event_seq")
    filled_columns = {
        name: when(is_unchanged, fallbacks[name]).otherwise(col(name))
        for name in changes.columns
        if name in fallbacks
    }
    live_objects = baseline.select(*OBJECT_KEY, struct(*catalog_columns).alias("live"))
    return (
        changes.join(live_objects, OBJECT_KEY, "full")
        .withColumns({**filled_columns, "live_object_id": live.getField("object_id")})
        .drop("live")
    )


def next_checkpoint(latest_change: Column, now: datetime) -> Column:
    """Return the next poll's start: the latest captured change, or else `now - IDLE_LOOKBACK`.

    This can be earlier than the previous checkpoint, in which case changes are captured again.
    """
    return coalesce(latest_change, timestamp_literal(now - IDLE_LOOKBACK))


def next_checkpoints(
    changes: DataFrame, databases: DataFrame, now: datetime, **conditions: Column
) -> DataFrame:
    """Return the next checkpoint of each traced database, including idle ones.

    Each keyword argument maps an output column name to a filter on the changes to consider.
    """
    latest_changes = changes.groupBy("db_id").agg(
        *(
            F.max(when(condition, col("last_change_time"))).alias(name)
            for name, condition in conditions.items()
        )
    )
    return (
        get_traced_databases(databases)
        .join(latest_changes, "db_id", "left")
        .select(
            "db_id",
            *(next_checkpoint(col(name), now).alias(name) for name in conditions),
        )
    )
