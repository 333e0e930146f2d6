"""Backfills and single-day reruns for the daily changes table."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from schemaledger.functions.times import DAY, date_of, timestamp_literal
from schemaledger.operators.changes import daily_changes
from schemaledger.operators.events import filter_changes_since
from schemaledger.sources.commits import CommitTable


class DailyChanges(CommitTable):
    """A table with one record per object and midnight poll, partitioned by `poll_date`."""

    def __init__(self, spark: SparkSession, out: str):
        schema = """
            poll_time timestamp_ntz, db_id bigint, name_key string, object_type string,
            object_id bigint, last_change_time timestamp_ntz, last_operation string,
            operation_text string, event_count bigint, poll_date date
        """
        super().__init__(
            spark, f"{out}/daily_changes", schema, {"poll_date": date_of("poll_time")}
        )

    def backfill(self, events_df: DataFrame) -> None:
        """Overwrite the whole table with the daily changes computed from `events_df`."""
        self.replace(daily_changes(events_df))

    def rerun(self, events_df: DataFrame, poll_date: date) -> None:
        """Overwrite one `poll_date`, reading only the events of the day leading up to its poll."""
        midnight = datetime.combine(poll_date, time())
        until_midnight_df = events_df.filter(
            col("change_time") <= timestamp_literal(midnight)
        )
        day_events_df = filter_changes_since(until_midnight_df, midnight - DAY)
        self.append(daily_changes(day_events_df), poll_date.isoformat())

    def read(self) -> DataFrame:
        """Read each date from the latest commit that covers it, even if that commit is empty."""
        commits = self.live_commits()
        reruns_by_date = {
            date.fromisoformat(c.label): c for c in commits if c.mode == "append"
        }
        base_df = self.scan([commit for commit in commits if commit.mode == "replace"])
        unchanged_df = base_df.filter(~col("poll_date").isin(list(reruns_by_date)))
        return unchanged_df.union(self.scan(list(reruns_by_date.values()))).select(
            *self.columns
        )

    def _tidy(self) -> None:
        """Use full compaction only: reruns overwrite dates, so they cannot be merged with each other."""
        if len(self.live_commits()) > self.COMMITS_PER_TIER**2:
            self.compact()
