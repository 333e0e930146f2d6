"""Poller health metrics and diagnostics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schemaledger.analytics import poll_health, risk
from schemaledger.jobs.written import load_persisted_fleet


def source_reliability(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the daily success rate, workload and duration of each source's polls."""
    return poll_health.compute_source_reliability(
        load_persisted_fleet(spark, data_dir, out).run_log
    )


def failure_streaks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find each streak of consecutive failed polls, with its first error and its recovery."""
    return poll_health.failure_streaks(
        load_persisted_fleet(spark, data_dir, out).run_log
    )


def checkpoint_regressions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find successful polls that moved a checkpoint backwards, causing changes to be recaptured."""
    return poll_health.checkpoint_regressions(
        load_persisted_fleet(spark, data_dir, out).run_log
    )


def forced_reloads(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the count and cost of each source's full reloads forced by an hour without success."""
    return poll_health.forced_reloads(
        load_persisted_fleet(spark, data_dir, out).run_log
    )


def error_signatures(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Group poll error messages by signature to identify recurring causes."""
    return poll_health.summarize_error_signatures(
        load_persisted_fleet(spark, data_dir, out).run_log
    )


def source_state_rebuild(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild each source's state from the run log and compare it with the stored state."""
    fleet = load_persisted_fleet(spark, data_dir, out)
    return poll_health.rebuild_source_state(fleet.settings, fleet.run_log)


def run_time_quantiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the median and tail quantiles of poll duration per day."""
    return poll_health.estimate_run_time_quantiles(
        load_persisted_fleet(spark, data_dir, out).run_log
    )


def run_time_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Regress each source's poll duration on scripts written, to estimate full reload cost."""
    return poll_health.run_time_model(
        load_persisted_fleet(spark, data_dir, out).run_log
    )


def run_failure_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 1, 25),
    out: str | None = None,
) -> DataFrame:
    """Predict the failure probability of each poll from `cutoff` on, training on earlier polls."""
    return risk.predict_run_failure_risk(
        load_persisted_fleet(spark, data_dir, out).run_log, cutoff
    )
