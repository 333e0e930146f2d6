"""A fleet-wide poll cycle: capture changes, store scripts, log runs and advance checkpoints."""

import time
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from schemaledger.distributed.joins import lookup_join
from schemaledger.distributed.scratch import scratch_scope
from schemaledger.functions.times import timestamp_literal
from schemaledger.jobs.run_log import RunLog, SourceSettings
from schemaledger.jobs.script_store import ScriptStore
from schemaledger.operators import runs
from schemaledger.operators.capture import RenderedCatalog
from schemaledger.operators.polling import FleetPoll
from schemaledger.sources.commits import DEFAULT_LABEL, CommitTable
from schemaledger.sources.fleet import Fleet, InputError

_OUTCOME_SCHEMA = """
    source_name string, source_id bigint, db_id bigint, is_first_run int, is_success boolean,
    update_count bigint, script_chars bigint, last_change_time timestamp_ntz,
    last_success_time timestamp_ntz, time_use int, error_desc string, checkpoint_time timestamp_ntz
"""
_POLL_LABEL_FORMAT = "poll-%Y%m%dT%H%M%S%f"


def poll_cycle(
    fleet: Fleet,
    now: datetime,
    out: str,
    rendered_catalog: RenderedCatalog | None = None,
) -> DataFrame:
    """Poll every enabled source at `now` and return one outcome per source.

    The write order makes the cycle safe to interrupt. Scripts are stored first, with an idempotent
    upsert. Outcomes are committed next, labeled with the cycle's timestamp; the run log and the
    settings are derived from them, so a retry completes the cycle without polling again.
    Checkpoints advance last. An incomplete previous cycle is completed before anything else.

    Cycles over the same catalog snapshot can share `rendered_catalog` to avoid rendering it again.
    """
    spark = fleet.settings.sparkSession
    label = now.strftime(_POLL_LABEL_FORMAT)
    outcome_table = _get_outcome_table(fleet, out)
    with scratch_scope(spark):
        _complete_last_cycle(fleet, out)
        if (outcomes_df := outcome_table.written(label)) is not None:
            return outcomes_df
        start_time = time.monotonic()
        settings_df = SourceSettings(fleet.settings, out).current()
        poll = FleetPoll(fleet.with_tables(source_settings=settings_df), now)
        stored_df = ScriptStore(spark, out).upsert(poll.scripts(rendered_catalog))
        # Sources are polled in one batch, so each records the duration of the whole capture.
        elapsed_ms = lit(round((time.monotonic() - start_time) * 1000))
        outcomes_df = outcome_table.append(
            poll.outcomes(stored_df).withColumn("time_use", elapsed_ms), label
        )
        _complete_last_cycle(fleet, out)
    return outcomes_df


def run_poll_round(
    fleet: Fleet,
    now: datetime,
    out: str,
    rendered_catalog: RenderedCatalog | None = None,
) -> DataFrame:
    """Run `poll_cycle` and return each outcome with its starting checkpoint and database script count."""
    outcomes_df = poll_cycle(fleet, now, out, rendered_catalog)
    script_counts_df = (
        ScriptStore(outcomes_df.sparkSession, out).scripts().groupBy("db_id").count()
    )
    return lookup_join(outcomes_df, script_counts_df, ["db_id"]).select(
        "source_name",
        "db_id",
        "checkpoint_time",
        "is_first_run",
        "is_success",
        "update_count",
        "script_chars",
        "last_change_time",
        "last_success_time",
        zeroifnull("count").alias("stored_scripts"),
    )


def reset_sources(fleet: Fleet, sources_df: DataFrame, out: str) -> DataFrame:
    """Mark each `source_name` in `sources_df` for a full reload on the next poll; return the settings."""
    if unknown_source := sources_df.join(
        fleet.settings, "source_name", "left_anti"
    ).first():
        raise InputError(f"there is no source named {unknown_source['source_name']!r}")
    with scratch_scope(sources_df.sparkSession):
        _complete_last_cycle(fleet, out)
    settings_table = SourceSettings(fleet.settings, out)
    return settings_table.replace(runs.reset(settings_table.current(), sources_df))


def _get_outcome_table(fleet: Fleet, out: str) -> CommitTable:
    return CommitTable(
        fleet.settings.sparkSession, f"{out}/poll_outcomes", _OUTCOME_SCHEMA
    )


def _complete_last_cycle(fleet: Fleet, out: str) -> None:
    """Log the last committed outcomes and advance the checkpoints, unless already done."""
    outcome_table = _get_outcome_table(fleet, out)
    settings_table = SourceSettings(fleet.settings, out)
    for *_, label in outcome_table.live_commits()[-1:]:
        if label != DEFAULT_LABEL and settings_table.written(label) is None:
            reports_df = _to_run_reports(
                outcome_table.written(label),
                datetime.strptime(label, _POLL_LABEL_FORMAT),
            )
            RunLog(fleet.run_log, out).record_poll(reports_df, label)
            latest_runs_df = runs.get_latest_runs(reports_df, "source_name")
            settings_table.replace(
                runs.update_source_state(
                    settings_table.current(), latest_runs_df, "source_name"
                ),
                label,
            )


def _to_run_reports(outcomes_df: DataFrame, now: datetime) -> DataFrame:
    reports_df = outcomes_df.withColumns(
        {
            "run_seq": lit(None).cast("long"),
            "run_time": timestamp_literal(now),
            "update_count": col("update_count").try_cast("int"),
            "error_count": (~col("is_success")).cast("int"),
            "last_change_time": runs.stored_checkpoint(),
        }
    )
    return reports_df.select("*", runs.rejection_reason(is_known=lit(True)))
