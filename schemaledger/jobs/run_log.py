"""The run log and source state tables, and the job that records poll reports in them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from schemaledger.distributed.scratch import materialize
from schemaledger.operators import runs
from schemaledger.sources import schemas
from schemaledger.sources.commits import ArchiveTable, CommitTable
from schemaledger.sources.fleet import Fleet, InputError


class RunLog:
    """An append-only run log: the input history, which is never rewritten, plus appended runs.

    Runs that violate the log's not-null constraints go to `quarantine` with a rejection reason.
    """

    def __init__(self, history_df: DataFrame, out: str):
        spark = history_df.sparkSession
        self.history = history_df
        log_schema = f"run_seq bigint, {schemas.RUN_LOG}"
        self.appended = ArchiveTable(
            spark, f"{out}/run_log", log_schema, "run_seq", "update_time"
        )
        quarantine_schema = f"{schemas.RUN_RESULTS}, source_id bigint, reason string"
        self.quarantine = ArchiveTable(
            spark, f"{out}/rejected_runs", quarantine_schema, "run_seq", "run_time"
        )

    def read(self) -> DataFrame:
        """Return the union of the history and the appended runs."""
        return self.history.unionByName(
            self.appended.read().select(*self.history.columns)
        )

    def record_reports(self, reports_df: DataFrame, settings_df: DataFrame) -> None:
        """Log or quarantine each report, skipping those whose `run_seq` is already recorded."""
        resolved_df = materialize(runs.resolve_reports(reports_df, settings_df))
        valid_df = resolved_df.filter("reason IS NULL").withColumn(
            "update_time", col("run_time")
        )
        self.appended.append(
            runs.build_log_rows(self.appended.unseen(valid_df), self._last_id())
        )
        self.quarantine.add(resolved_df.filter("reason IS NOT NULL"))

    def record_poll(self, resolved_df: DataFrame, label: str) -> None:
        """Log or quarantine a poll cycle's runs. They have no `run_seq`, so `label` is the idempotency key."""
        if self.appended.written(label) is None:
            valid_df = resolved_df.filter("reason IS NULL")
            self.appended.append(runs.build_log_rows(valid_df, self._last_id()), label)
        if self.quarantine.written(label) is None:
            self.quarantine.append(resolved_df.filter("reason IS NOT NULL"), label)

    def _last_id(self) -> int:
        """Return the maximum `log_id` across the history, which may have grown, and the appended runs.

        Ids increase monotonically, so the latest non-empty commit holds the maximum appended id.
        """
        max_history_id = self.history.agg(F.max("log_id")).first()[0] or 0
        for commit in reversed(self.appended.live_commits()):
            max_appended_id = (
                self.appended.scan([commit]).agg(F.max("log_id")).first()[0]
            )
            if max_appended_id is not None:
                self._refuse_shared_ids(max_history_id)
                return max(max_history_id, max_appended_id)
        return max_history_id

    def _refuse_shared_ids(self, max_history_id: int) -> None:
        candidate_ids_df = (
            self.appended.read()
            .select("log_id")
            .filter(col("log_id") <= max_history_id)
        )
        if not candidate_ids_df.isEmpty() and (
            duplicate := candidate_ids_df.join(self.history, "log_id").first()
        ):
            raise InputError(
                f"run_log has log_id {duplicate['log_id']}, as an appended run does"
            )


class SourceSettings(CommitTable):
    """The source settings table, including the state persisted by previous runs."""

    def __init__(self, configured_df: DataFrame, out: str):
        super().__init__(
            configured_df.sparkSession,
            f"{out}/source_settings",
            schemas.SOURCE_SETTINGS,
        )
        self.configured = configured_df

    def current(self) -> DataFrame:
        """Return the currently configured sources, each with its last persisted state, if any.

        This picks up sources that were added, changed or disabled since the last run.
        """
        if not self.live_commits():
            return self.configured
        stored_state_df = self.read().select(
            "source_name", struct(*runs.STATE_COLUMNS).alias("written")
        )
        state = coalesce("written", struct(*runs.STATE_COLUMNS))
        return (
            self.configured.join(stored_state_df, "source_name", "left")
            .withColumns({name: state.getField(name) for name in runs.STATE_COLUMNS})
            .select(*self.columns)
        )


def record_runs(fleet: Fleet, out: str) -> DataFrame:
    """Record the fleet's poll reports and return the updated settings.

    Redelivered reports are ignored. A report is marked as applied only after the state is written;
    if the job is interrupted in between, applying the report again produces the same state.
    """
    RunLog(fleet.run_log, out).record_reports(fleet.reports, fleet.settings)
    schema = "run_seq bigint, run_time timestamp_ntz"
    settings_table = SourceSettings(fleet.settings, out)
    applied_table = ArchiveTable(
        settings_table.spark, f"{out}/applied_reports", schema, "run_seq", "run_time"
    )
    new_reports_df = applied_table.unseen(fleet.reports)
    updated_settings_df = settings_table.replace(
        runs.apply_reports(settings_table.current(), new_reports_df)
    )
    applied_table.append(new_reports_df)
    return updated_settings_df
