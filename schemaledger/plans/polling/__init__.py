"""Polling: source selection, pending changes and the run log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schemaledger.distributed.scratch import new_scratch_path
from schemaledger.jobs import poll_cycle as poll_job
from schemaledger.jobs import run_log as log_job
from schemaledger.jobs.written import load_fleet_with_trace, load_persisted_fleet
from schemaledger.operators import polling, runs
from schemaledger.plans import resolve_now
from schemaledger.sources.fleet import Fleet


def active_sources(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the enabled sources with their configuration and checkpoint."""
    settings = load_persisted_fleet(spark, data_dir, out).settings
    return runs.get_active_sources(settings).select(*runs.PLAN_COLUMNS)


def first_run_flags(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    out: str | None = None,
) -> DataFrame:
    """Flag whether each source, enabled or not, would need a full reload if polled at `now`."""
    settings = load_persisted_fleet(spark, data_dir, out).settings
    return settings.select(
        "source_name", "last_success_time", runs.first_run_flag(resolve_now(now, out))
    )


def source_plan(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    out: str | None = None,
) -> DataFrame:
    """Return the sources to poll, with their checkpoints and full-reload flags."""
    return runs.source_plan(
        load_persisted_fleet(spark, data_dir, out).settings, resolve_now(now, out)
    )


def pending_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each enabled source's backlog of changes after its stored checkpoint."""
    return polling.pending_changes(load_persisted_fleet(spark, data_dir, out))


def poll_cycle(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    out: str | None = None,
) -> DataFrame:
    """Poll the fleet once: store each source's scripts, log its run and update its checkpoint."""
    fleet = load_fleet_with_trace(spark, data_dir, out)
    outcomes = poll_job.poll_cycle(
        fleet, resolve_now(now, out), out or new_scratch_path(spark)
    )
    return outcomes.drop("source_id", "time_use", "error_desc", "checkpoint_time")


def poll_round(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    out: str | None = None,
) -> DataFrame:
    """Poll the fleet once, also reporting each source's starting checkpoint and stored totals."""
    fleet = load_fleet_with_trace(spark, data_dir, out)
    return poll_job.run_poll_round(
        fleet, resolve_now(now, out), out or new_scratch_path(spark)
    )


def reset_sources(
    spark: SparkSession, data_dir: str, out: str, names: list[str]
) -> DataFrame:
    """Force a full reload of the named sources on the next poll. Other sources keep their state."""
    sources = spark.createDataFrame(zip(names), "source_name string")
    settings = poll_job.reset_sources(Fleet.open(spark, data_dir), sources, out)
    return settings.select("source_name", *runs.STATE_COLUMNS)


def resolve_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll report with its source id and its rejection reason, if any."""
    fleet = Fleet.open(spark, data_dir)
    return runs.resolve_reports(runs.deduplicate_reports(fleet.reports), fleet.settings)


def rejected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll reports that cannot be logged, with their rejection reasons."""
    fleet = Fleet.open(spark, data_dir)
    rejected = runs.resolve_reports(fleet.reports, fleet.settings).filter(
        "reason IS NOT NULL"
    )
    return rejected.select(
        "run_seq", "run_time", "source_name", "source_id", "reason"
    ).distinct()


def source_state_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the settings table with the pending reports applied, without writing anything."""
    fleet = Fleet.open(spark, data_dir)
    return runs.apply_reports(fleet.settings, fleet.reports)


def run_log_append(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append each valid report to the run log with a new id, and return the full log."""
    fleet = Fleet.open(spark, data_dir)
    run_log = log_job.RunLog(fleet.run_log, out or new_scratch_path(spark))
    run_log.record_reports(fleet.reports, fleet.settings)
    return run_log.read()


def record_runs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Log the pending reports, quarantine the invalid ones and update each source's state."""
    fleet = Fleet.open(spark, data_dir)
    settings = log_job.record_runs(fleet, out or new_scratch_path(spark))
    state = settings.select("source_name", "source_id", *runs.STATE_COLUMNS)
    return runs.with_report_counts(state, fleet.reports)


def run_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the run log with source names, and register it as the temp view `run_history`.

    If `out` is given, the result includes the runs that jobs have logged there.
    """
    fleet = load_persisted_fleet(spark, data_dir, out)
    runs.run_history(fleet.run_log, fleet.settings).createOrReplaceTempView(
        "run_history"
    )
    return spark.table("run_history")
