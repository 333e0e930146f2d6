"""Select the sources to poll, and apply poll reports to the run log and source state."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from schemaledger.distributed.joins import lookup_join
from schemaledger.distributed.ordered import (
    count_preceding,
    deduplicate_by_key,
    with_running_columns,
)
from schemaledger.distributed.scratch import materialize
from schemaledger.functions.names import fold
from schemaledger.functions.times import diff_truncated_seconds, timestamp_literal
from schemaledger.model import SENTINEL_TIMESTAMP, REPORT_ORDER, STALE_AFTER_SECONDS

# Report columns copied to the run log, where they are all non-nullable.
RUN_LOG_VALUE_COLUMNS = [
    "is_success",
    "time_use",
    "update_count",
    "error_count",
    "error_desc",
    "last_change_time",
]
STATE_COLUMNS = [
    "last_update",
    "last_change_time",
    "last_success_time",
    "is_last_success",
]
PLAN_COLUMNS = [
    "source_name",
    "source_type",
    "connection_string",
    "local_path",
    "vcs_type",
    "vcs_executable",
    "vcs_path",
    "poll_interval",
    "last_update",
    "last_change_time",
    "last_success_time",
]


def stored_checkpoint() -> Column:
    """Return a source's checkpoint, defaulting to `SENTINEL_TIMESTAMP` when it is null."""
    return coalesce("last_change_time", timestamp_literal(SENTINEL_TIMESTAMP))


def first_run_flag(now: datetime) -> Column:
    """Return 1 if a source has no recent successful run and needs a full reload, else 0."""
    is_fresh = (
        diff_truncated_seconds("last_success_time", timestamp_literal(now))
        < STALE_AFTER_SECONDS
    )
    return when(is_fresh, 0).otherwise(1).alias("is_first_run")


def get_active_sources(settings: DataFrame) -> DataFrame:
    """Return the enabled sources, each with a non-null checkpoint in `last_change_time`."""
    return settings.filter("is_enabled").withColumn(
        "last_change_time", stored_checkpoint()
    )


def source_plan(settings: DataFrame, now: datetime) -> DataFrame:
    """Return the sources to poll, with their checkpoints and full-reload flags."""
    return get_active_sources(settings).select(*PLAN_COLUMNS, first_run_flag(now))


def source_key() -> Column:
    """Return the normalized `source_name`, the join key between reports and sources."""
    return fold("source_name").alias("source_key")


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate redelivered reports by `run_seq`."""
    return deduplicate_by_key(reports, "run_seq")


def rejection_reason(is_known: Column) -> Column:
    """Return a report's rejection reason, or null if it is valid. Requires a `source_id` column."""
    has_null = array_contains(array(*map(isnull, RUN_LOG_VALUE_COLUMNS)), True)
    return (
        when(~is_known, "unknown_source")
        .when(isnull("source_id"), "no_source_id")
        .when(has_null, "null_value")
        .alias("reason")
    )


def resolve_reports(reports: DataFrame, settings: DataFrame) -> DataFrame:
    """Add each report's `source_id` and its rejection `reason`, if any.

    If several sources share a normalized name, the one whose name sorts first is used.
    """
    sources = settings.groupBy(source_key()).agg(
        F.min(struct("source_name", "source_id")).alias("source")
    )
    return (
        lookup_join(reports.select("*", source_key()), sources, ["source_key"])
        .withColumn("source_id", col("source.source_id"))
        .select(*reports.columns, "source_id", rejection_reason(isnotnull("source")))
    )


def build_log_rows(valid_reports: DataFrame, last_log_id: int) -> DataFrame:
    """Convert resolved reports to log rows, assigning ids after `last_log_id` in run order."""
    batch = materialize(
        valid_reports.withColumn("first_id", lit(last_log_id + 1).cast("long"))
    )
    sort_columns = [*REPORT_ORDER, "source_name"]
    return with_running_columns(
        batch, ["first_id"], sort_columns, earlier=count_preceding()
    ).selectExpr(
        "run_seq",
        "first_id + earlier AS log_id",
        "source_id",
        *RUN_LOG_VALUE_COLUMNS,
        "run_time AS update_time",
    )


def get_latest_runs(runs: DataFrame, group_key: Column | str) -> DataFrame:
    """Return each source's `last_run` and `last_success`. Duplicate-safe; supports streaming."""
    run = struct(*REPORT_ORDER, "is_success", "last_change_time")
    return runs.groupBy(group_key).agg(
        F.max(run).alias("last_run"),
        F.max(when(col("is_success"), run)).alias("last_success"),
    )


def build_state_updates() -> dict[str, Column]:
    """Build the state column updates for sources joined to the output of `get_latest_runs`.

    Every run updates the run time and outcome. Only a successful run updates the checkpoint, and
    it overwrites the stored value even if the new one is older or null.
    """
    field_mapping = {
        "last_update": ("last_run", "run_time"),
        "is_last_success": ("last_run", "is_success"),
        "last_success_time": ("last_success", "run_time"),
        "last_change_time": ("last_success", "last_change_time"),
    }
    return {
        name: when(isnull(run), col(name)).otherwise(col(run).getField(field))
        for name, (run, field) in field_mapping.items()
    }


def update_source_state(
    settings: DataFrame, latest_runs: DataFrame, on: str = "source_key"
) -> DataFrame:
    """Update the state columns in `settings` from `latest_runs`, joining on the `on` column."""
    joined = lookup_join(settings.select("*", source_key()), latest_runs, [on])
    return joined.withColumns(build_state_updates()).select(*settings.columns)


def apply_reports(settings: DataFrame, reports: DataFrame) -> DataFrame:
    """Apply a batch of reports to the settings, including reports that the run log rejects."""
    return update_source_state(settings, get_latest_runs(reports, source_key()))


def reset(settings: DataFrame, sources: DataFrame) -> DataFrame:
    """Clear the checkpoint and last success time of each `source_name` in `sources`."""
    reset_flags = sources.selectExpr("source_name", "true AS is_reset").distinct()
    cleared_columns = {
        name: when(isnull("is_reset"), col(name))
        for name in ("last_change_time", "last_success_time")
    }
    return (
        settings.join(reset_flags, "source_name", "left")
        .withColumns(cleared_columns)
        .drop("is_reset")
    )


def with_report_counts(settings: DataFrame, reports: DataFrame) -> DataFrame:
    """Add `runs_applied`, the number of distinct reports matching each source's name."""
    counts = reports.groupBy(source_key()).agg(
        count_distinct("run_seq").alias("runs_applied")
    )
    joined = lookup_join(settings.select("*", source_key()), counts, ["source_key"])
    return joined.fillna({"runs_applied": 0}).drop("source_key")


def run_history(run_log: DataFrame, settings: DataFrame) -> DataFrame:
    """Left join source names to the run log: one row per match on `source_id`, or a null name."""
    return lookup_join(
        run_log, settings.select("source_id", "source_name"), ["source_id"]
    ).select(
        "log_id",
        "source_name",
        "is_success",
        "time_use",
        "update_count",
        "error_count",
        "error_desc",
        "update_time",
        "last_change_time",
    )
