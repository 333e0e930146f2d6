"""Poller health metrics computed from the run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lower,
    percentile_approx,
    regexp_replace,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    substring_index,
    when,
)

from schemaledger.distributed.joins import lookup_join
from schemaledger.distributed.ordered import (
    count_preceding,
    max_preceding,
    previous,
    with_running_columns,
)
from schemaledger.functions.formats import LF, normalize_whitespace
from schemaledger.functions.times import (
    date_of,
    diff_truncated_seconds,
    timestamp_literal,
)
from schemaledger.model import LOG_ORDER, SENTINEL_TIMESTAMP, STALE_AFTER_SECONDS

SOURCE_KEY = ["source_id"]
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of each approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def _run_date() -> Column:
    return date_of("update_time").alias("run_date")


def null_if_failed(column: str) -> Column:
    """Return the given run log column for successful runs and null for failed runs."""
    return when(col("is_success"), col(column))


def compute_source_reliability(run_log: DataFrame) -> DataFrame:
    """Compute each source's daily success rate, workload and successful poll duration."""
    return run_log.groupBy("source_id", _run_date()).agg(
        count("*").alias("run_count"),
        count_if("is_success").alias("success_count"),
        (count_if("is_success") / count("*")).alias("success_rate"),
        F.sum("update_count").alias("update_total"),
        F.sum("error_count").alias("error_total"),
        avg(null_if_failed("time_use")).alias("mean_time_use"),
        F.max(null_if_failed("time_use")).alias("max_time_use"),
    )


def failure_streaks(run_log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed polls, with its first error and recovery time.

    Uses gaps-and-islands grouping: a streak and the success that ends it share the same count of
    preceding successes.
    """
    is_success = col("is_success")
    runs = run_log.select("source_id", *LOG_ORDER, "is_success")
    failure_time = when(~is_success, col("update_time"))
    streaks = (
        with_running_columns(
            runs, SOURCE_KEY, LOG_ORDER, successes=count_preceding(is_success)
        )
        .groupBy("source_id", "successes")
        .agg(
            F.min(struct(*LOG_ORDER)).getField("log_id").alias("first_log_id"),
            F.min("update_time").alias("started_at"),
            F.max(failure_time).alias("last_failed_at"),
            count(failure_time).alias("failure_count"),
            F.max(null_if_failed("update_time")).alias("recovered_at"),
        )
        .filter("failure_count > 0")
    )
    # Error messages are long, so join them after aggregation to keep them out of the sort.
    errors = run_log.filter(~is_success).selectExpr(
        "log_id first_log_id", "error_desc first_error"
    )
    return streaks.join(errors, "first_log_id").select(
        "first_log_id",
        "source_id",
        "started_at",
        "last_failed_at",
        "failure_count",
        "first_error",
        "recovered_at",
    )


def checkpoint_regressions(run_log: DataFrame) -> DataFrame:
    """Return the successful polls that moved their source's checkpoint backwards."""
    successful_runs = run_log.filter("is_success").select(
        "source_id", *LOG_ORDER, "last_change_time"
    )
    with_previous = with_running_columns(
        successful_runs,
        SOURCE_KEY,
        LOG_ORDER,
        previous_log_id=previous("log_id"),
        previous_checkpoint=previous("last_change_time"),
    )
    checkpoint = col("last_change_time")
    return with_previous.filter(checkpoint < col("previous_checkpoint")).select(
        "log_id",
        "source_id",
        "update_time",
        "previous_log_id",
        "previous_checkpoint",
        checkpoint.alias("new_checkpoint"),
        (checkpoint == timestamp_literal(SENTINEL_TIMESTAMP)).alias("is_reset"),
    )


def forced_reloads(run_log: DataFrame) -> DataFrame:
    """Summarize the count and cost of full reloads triggered by staleness, per source."""
    runs = with_running_columns(
        run_log.select(
            "source_id", *LOG_ORDER, "is_success", "time_use", "update_count"
        ),
        SOURCE_KEY,
        LOG_ORDER,
        last_success_time=max_preceding(null_if_failed("update_time")),
    ).withColumn(
        "stale_seconds", diff_truncated_seconds("last_success_time", "update_time")
    )
    is_reload = isnull("stale_seconds") | (col("stale_seconds") >= STALE_AFTER_SECONDS)
    return runs.groupBy("source_id").agg(
        count("*").alias("run_count"),
        count_if(is_reload).alias("reload_count"),
        F.sum("time_use").alias("total_time_use"),
        F.sum(when(is_reload, col("time_use"))).alias("reload_time_use"),
        F.sum(when(is_reload, col("update_count"))).alias("reload_updates"),
        F.max("stale_seconds").alias("longest_stale_seconds"),
    )


def summarize_error_signatures(run_log: DataFrame) -> DataFrame:
    """Group errors by signature: the message's first line with quoted names and numbers masked."""
    first_line = substring_index("error_desc", LF, 1)
    masked_line = regexp_replace(
        regexp_replace(first_line, "'[^']*'", "?"), "[0-9]+", "#"
    )
    return (
        run_log.filter("NOT is_success OR error_count > 0")
        .groupBy(lower(normalize_whitespace(masked_line)).alias("signature"))
        .agg(
            count("*").alias("run_count"),
            count_distinct("source_id").alias("source_count"),
            F.min("update_time").alias("first_seen"),
            F.max("update_time").alias("last_seen"),
            F.min("log_id").alias("example_log_id"),
        )
    )


def rebuild_source_state(settings: DataFrame, run_log: DataFrame) -> DataFrame:
    """Rebuild each source's state from the run log and flag whether the stored state matches."""
    run = struct(*LOG_ORDER, "is_success", "last_change_time")
    last_run = F.max(run)
    last_success = F.max(when(col("is_success"), run))
    state_columns = {
        "last_update": last_run["update_time"],
        "is_last_success": last_run["is_success"],
        "last_success_time": last_success["update_time"],
        "last_change_time": last_success["last_change_time"],
    }
    rebuilt_state = run_log.groupBy("source_id").agg(
        *(expr.alias(name) for name, expr in state_columns.items())
    )
    stored_state = settings.select(
        "source_name", "source_id", struct(*state_columns).alias("stored")
    )
    in_sync = (struct(*state_columns) == col("stored")).alias("in_sync")
    return lookup_join(stored_state, rebuilt_state, SOURCE_KEY).select(
        "source_name", *state_columns, in_sync
    )


def estimate_run_time_quantiles(run_log: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 poll durations by day and success status."""
    quantiles = percentile_approx(
        "time_use", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return run_log.groupBy(_run_date(), "is_success").agg(
        count("*").alias("run_count"),
        F.max("time_use").alias("max_time_use"),
        *(quantiles[position].alias(name) for position, name in enumerate(_QUANTILES)),
    )


def run_time_model(run_log: DataFrame) -> DataFrame:
    """Fit a per-source linear regression of successful poll duration on the number of scripts written."""

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    y, x = "time_use", "update_count"
    intercept = when(has_variance(y), regr_intercept(y, x)).otherwise(F.min(y))
    slope = when(has_variance(y), regr_slope(y, x)).otherwise(0.0)
    return (
        run_log.filter("is_success")
        .groupBy("source_id")
        .agg(
            count("*").alias("run_count"),
            when(has_variance(x), intercept).alias("base_time"),
            when(has_variance(x), slope).alias("time_per_update"),
            when(has_variance(x) & has_variance(y), regr_r2(y, x)).alias("r_squared"),
        )
    )
