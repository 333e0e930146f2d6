"""Streaming jobs that process incoming poll report files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct

from schemaledger.distributed.joins import lookup_join
from schemaledger.jobs.run_log import RunLog, SourceSettings
from schemaledger.model import REPORT_ORDER
from schemaledger.operators import runs
from schemaledger.sources.commits import CommitTable
from schemaledger.streaming.job import StreamJob


class SourceStateStream(StreamJob):
    """Write each source's latest run, latest success and checkpoint to the settings table.

    The state store holds two reports per source name, so a late report cannot overwrite newer state.
    """

    name = "source_state"
    input_table = "run_results"
    output_mode = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return runs.get_latest_runs(stream_df, runs.source_key())

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        settings = SourceSettings(self.fleet().settings, self.out)
        settings.replace(runs.update_source_state(settings.current(), batch_df))

    def read(self) -> DataFrame:
        settings = SourceSettings(self.fleet().settings, self.out)
        return settings.current().select("source_name", *runs.STATE_COLUMNS)


class RunLogStream(StreamJob):
    """Append each report exactly once to the run log or its quarantine table."""

    name = "run_log"
    input_table = "run_results"

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        fleet = self.fleet()
        RunLog(fleet.run_log, self.out).record_reports(batch_df, fleet.settings)

    def read(self) -> DataFrame:
        return RunLog(self.fleet().run_log, self.out).appended.read().drop("event_date")


class FailureAlertStream(StreamJob):
    """Alert on sources with three or more consecutive failed polls since their last success.

    Reports older than a source's last success cannot affect future alerts, so only that success
    and the subsequent failures are retained between micro-batches.
    """

    name = "failure_alerts"
    input_table = "run_results"
    MIN_FAILURES = 3

    @property
    def alerts(self) -> CommitTable:
        """The output table of failure alerts."""
        schema = """
            source_key string, failure_count bigint, failing_since timestamp_ntz,
            last_run_time timestamp_ntz
        """
        return CommitTable(self.spark, f"{self.out}/failure_alerts", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_failed = expr("is_success IS NOT TRUE").alias("failed")
        valid_df = stream_df.dropna(subset="source_name")
        return valid_df.select(runs.source_key(), *REPORT_ORDER, is_failed)

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        schema = (
            "source_key string, run_time timestamp_ntz, run_seq bigint, failed boolean"
        )
        state_table = CommitTable(self.spark, f"{self.out}/recent_reports", schema)
        reports_df = state_table.read().unionByName(batch_df)
        sort_key = struct(*REPORT_ORDER)
        last_success_df = (
            reports_df.filter("NOT failed")
            .groupBy("source_key")
            .agg(F.max(sort_key).alias("success"))
        )
        retained_df = state_table.replace(
            lookup_join(reports_df, last_success_df, ["source_key"])
            .filter(isnull("success") | (sort_key >= col("success")))
            .drop("success")
            .distinct()
        )
        self.alerts.replace(
            retained_df.filter("failed")
            .groupBy("source_key")
            .agg(
                count("*").alias("failure_count"),
                F.min("run_time").alias("failing_since"),
                F.max("run_time").alias("last_run_time"),
            )
            .filter(col("failure_count") >= self.MIN_FAILURES)
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
