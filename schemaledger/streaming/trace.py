"""Streaming jobs that process incoming audit trace files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, isnotnull, lit, when

from schemaledger.analytics import sessions
from schemaledger.distributed.scratch import materialize
from schemaledger.functions.times import (
    HOUR,
    MINUTE,
    floor_timestamp,
    timestamp_literal,
)
from schemaledger.jobs.script_store import ScriptStore
from schemaledger.model import BEGIN, COMMIT, ROLLBACK, TABLE, TRANSACTION_KEY
from schemaledger.operators.capture import capture_events
from schemaledger.operators.events import (
    audit_line,
    filter_ddl_records,
    get_delivered_events,
)
from schemaledger.sources.commits import ArchiveTable, MergeOnReadTable
from schemaledger.sources.schemas import get_column_names
from schemaledger.streaming.job import StreamJob


class ChangeSetStream(StreamJob):
    """Capture changes continuously, upserting each micro-batch into the script store as one poll.

    Progress is tracked by file rather than event time, so late-arriving events are still captured.
    """

    name = "change_set"
    input_table = "trace_events"

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        fleet = self.fleet(batch_df)
        capture_result = capture_events(fleet, get_delivered_events(fleet))
        ScriptStore(self.spark, self.out).upsert(capture_result.scripted)

    def read(self) -> DataFrame:
        return ScriptStore(self.spark, self.out).scripts().drop("object_id")


class AuditFeedStream(StreamJob):
    """Archive decoded, deduplicated DDL events to retain them after the trace files roll over."""

    name = "audit_feed"
    input_table = "trace_events"
    _SCHEMA = """
        event_seq bigint, db_id bigint, object_name string, object_type string, operation string,
        change_time timestamp_ntz, audit_line string
    """

    @property
    def archive(self) -> ArchiveTable:
        """The output archive table, which can be queried by date."""
        path = f"{self.out}/audit_feed"
        return ArchiveTable(self.spark, path, self._SCHEMA, "event_seq", "change_time")

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        events_df = get_delivered_events(self.fleet(batch_df)).withColumn(
            "audit_line", audit_line()
        )
        self.archive.add(materialize(events_df.select(*get_column_names(self._SCHEMA))))

    def read(self) -> DataFrame:
        return self.archive.read().drop("event_date")


class DropCountTable(MergeOnReadTable):
    """DROP counts per database and one-hour sliding window, aggregated across batches by `total`."""

    def __init__(self, spark: SparkSession, path: str, total: Callable[[str], Column]):
        schema = """
            db_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, drop_count bigint,
            table_drop_count bigint
        """
        super().__init__(spark, path, schema, sort_by=["window_start"])
        self.total = total

    def combine(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            self.total(name).alias(name) for name in ("drop_count", "table_drop_count")
        )
        return df.groupBy("db_id", "window_start", "window_end").agg(*agg_exprs)


class DropAlertStream(StreamJob):
    """Alert when a database has at least `min_drops` DROP events in a one-hour sliding window.

    Late events are never discarded. DROP events are deduplicated against an archive, and their
    counts are merged into a table of all windows. Each batch reads back only the time range it affects.
    """

    name = "drop_alerts"
    input_table = "trace_events"
    SLIDE = 15 * MINUTE

    def __init__(
        self, spark: SparkSession, data_dir: str, out: str, min_drops: int = 5
    ):
        super().__init__(spark, data_dir, out)
        self.min_drops = min_drops
        self.counts = DropCountTable(spark, f"{out}/drop_counts", F.sum)
        self.alerts = DropCountTable(spark, f"{out}/drop_alerts", F.max)

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        delta_df = self.counts.written(batch_label)
        if delta_df is None:
            delta_df = self.counts.merge(
                self._window_counts(batch_df, batch_label), batch_label
            )
        min_start, max_start = delta_df.agg(
            F.min("window_start"), F.max("window_start")
        ).first()
        in_range = col("window_start").between(
            timestamp_literal(min_start), timestamp_literal(max_start)
        )
        alerts_df = self.counts.read().filter(
            in_range & (col("drop_count") >= self.min_drops)
        )
        self.alerts.merge(
            alerts_df.join(delta_df, ["db_id", "window_start"], "left_semi")
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _window_counts(self, batch_df: DataFrame, batch_label: str) -> DataFrame:
        schema = "event_seq bigint, db_id bigint, object_type string, change_time timestamp_ntz"
        archive = ArchiveTable(
            self.spark, f"{self.out}/drop_events", schema, "event_seq", "change_time"
        )
        drops_df = get_delivered_events(self.fleet(batch_df)).filter(
            "operation = 'DROP'"
        )
        new_drops_df = archive.admit(
            materialize(drops_df.select(*get_column_names(schema))), batch_label
        )
        latest_start = floor_timestamp("change_time", self.SLIDE)
        window_starts = array(
            *(latest_start - n * self.SLIDE for n in range(HOUR // self.SLIDE))
        )
        per_event_columns = {
            "window_end": col("window_start") + HOUR,
            "drop_count": lit(1),
            "table_drop_count": (col("object_type") == TABLE).cast("int"),
        }
        return self.counts.combine(
            new_drops_df.withColumn("window_start", explode(window_starts)).withColumns(
                per_event_columns
            )
        )


class SessionTable(MergeOnReadTable):
    """Session changelog in which `weight` 1 inserts a session and -1 retracts a superseded one."""

    def __init__(self, spark: SparkSession, out: str):
        schema = """
            db_id bigint, login_key string, session_start timestamp_ntz, session_end timestamp_ntz,
            event_count bigint, drop_count bigint, weight bigint
        """
        super().__init__(spark, f"{out}/sessions", schema, sort_by=["session_end"])

    def combine(self, df: DataFrame) -> DataFrame:
        session_columns = [name for name in self.columns if name != "weight"]
        return (
            df.groupBy(*session_columns)
            .agg(F.sum("weight").alias("weight"))
            .filter("weight != 0")
        )


class SessionStream(StreamJob):
    """Sessionize events per login, merging sessions when a late event fills the gap between them.

    Spark's session windows emit a session only after the watermark closes it. This job exposes open
    sessions immediately, and each batch updates only stored sessions within the session gap of its
    time range.
    """

    name = "deployment_sessions"
    input_table = "trace_events"

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        table = SessionTable(self.spark, self.out)
        if table.written(batch_label) is not None:
            return
        schema = """
            event_seq bigint, db_id bigint, login_name string, operation string,
            change_time timestamp_ntz
        """
        archive = ArchiveTable(
            self.spark, f"{self.out}/session_events", schema, "event_seq", "change_time"
        )
        events_df = get_delivered_events(self.fleet(batch_df)).select(
            *get_column_names(schema)
        )
        new_events_df = archive.admit(materialize(events_df), batch_label)
        min_time, max_time = new_events_df.agg(
            F.min("change_time"), F.max("change_time")
        ).first()
        partials_df = sessions.spans(new_events_df).drop("slot")
        affected_df = materialize(
            self.read()
            .filter(
                col("session_end") >= timestamp_literal(min_time) - sessions.SESSION_GAP
            )
            .filter(
                col("session_start")
                <= timestamp_literal(max_time) + sessions.SESSION_GAP
            )
            .join(partials_df, sessions.SESSION_PARTITION_KEY, "left_semi")
        )
        inserts_df = sessions.merge_partial_sessions(
            partials_df.unionByName(affected_df)
        ).withColumn("weight", lit(1))
        retractions_df = affected_df.withColumn("weight", lit(-1))
        table.merge(table.combine(inserts_df.unionByName(retractions_df)), batch_label)

    def read(self) -> DataFrame:
        return SessionTable(self.spark, self.out).read().drop("weight")


class TransactionTable(MergeOnReadTable):
    """Per-transaction state, stored as partial aggregates that can be merged in any batch order."""

    def __init__(self, spark: SparkSession, out: str):
        schema = """
            db_id bigint, transaction_id bigint, statement_count bigint, began_at timestamp_ntz,
            ended_at timestamp_ntz, rolled_back boolean
        """
        super().__init__(spark, f"{out}/transactions", schema)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*TRANSACTION_KEY).agg(
            F.sum("statement_count").alias("statement_count"),
            F.min("began_at").alias("began_at"),
            F.max("ended_at").alias("ended_at"),
            bool_or("rolled_back").alias("rolled_back"),
        )


class TransactionStream(StreamJob):
    """Classify each DDL transaction as committed, rolled back or open.

    A commit or rollback record is applied even if it arrives before its begin records or long after.
    """

    name = "transaction_outcomes"
    input_table = "trace_events"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_ddl_records(stream_df, BEGIN, COMMIT, ROLLBACK).dropna(
            subset=TRANSACTION_KEY
        )

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        table = TransactionTable(self.spark, self.out)
        if table.written(batch_label) is not None:
            return
        schema = """
            event_seq bigint, db_id bigint, transaction_id bigint, event_subclass int,
            start_time timestamp_ntz
        """
        path = f"{self.out}/transaction_records"
        new_records_df = ArchiveTable(
            self.spark, path, schema, "event_seq", "start_time"
        ).admit(batch_df, batch_label)
        is_begin = col("event_subclass") == BEGIN
        partials_df = new_records_df.select(
            *TRANSACTION_KEY,
            is_begin.cast("long").alias("statement_count"),
            when(is_begin, col("start_time")).alias("began_at"),
            when(~is_begin, col("start_time")).alias("ended_at"),
            (col("event_subclass") == ROLLBACK).alias("rolled_back"),
        )
        table.merge(table.combine(partials_df), batch_label)

    def read(self) -> DataFrame:
        outcome = (
            when(col("rolled_back"), "rolled_back")
            .when(isnotnull("ended_at"), "committed")
            .otherwise("open")
        )
        started_df = (
            TransactionTable(self.spark, self.out).read().filter("statement_count > 0")
        )
        return started_df.withColumn("outcome", outcome).drop("rolled_back")
