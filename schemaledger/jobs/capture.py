"""Persist capture results and run incremental captures from the stored checkpoints."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from schemaledger.distributed.joins import lookup_join
from schemaledger.distributed.scratch import materialize, scratch_scope
from schemaledger.jobs.script_store import ScriptStore
from schemaledger.operators.capture import Capture, capture_per_database
from schemaledger.operators.events import (
    get_delivered_events,
    filter_trace_by_checkpoints,
    get_traced_databases,
)
from schemaledger.sources.commits import CommitTable, publish
from schemaledger.sources.fleet import Fleet


class PerDatabaseTable(CommitTable):
    """A table with one row per database."""

    def update(self, updates_df: DataFrame) -> None:
        """Upsert rows by `db_id`, leaving all other databases unchanged."""
        self.replace(
            updates_df.unionByName(self.read().join(updates_df, "db_id", "left_anti"))
        )


def get_checkpoint_table(spark: SparkSession, out: str) -> PerDatabaseTable:
    """Return the table that stores the checkpoint for each database's next capture."""
    schema = "db_id bigint, next_checkpoint timestamp_ntz"
    return PerDatabaseTable(spark, f"{out}/next_checkpoints", schema)


def tracing(spark: SparkSession, out: str) -> PerDatabaseTable:
    """Return the table that stores whether tracing was enabled at each database's last capture."""
    schema = "db_id bigint, db_name string, trace_enabled boolean"
    return PerDatabaseTable(spark, f"{out}/tracing", schema)


def publish_capture(capture: Capture, now: datetime, out: str) -> DataFrame:
    """Merge a capture into the script store and the other tables, and return its change set.

    Checkpoints are written last, so they never advance past the stored scripts.
    """
    spark = capture.scripted.sparkSession
    stored_df = ScriptStore(spark, out).upsert(capture.scripted)
    object_name = regexp_extract("file_name", r"(?s)^\[\w+\](.*)\.sql\z", 1)
    stored_df = stored_df.withColumn("object_name", object_name)
    stored_capture = replace(capture, objects=stored_df, scripted=stored_df)
    tracing(spark, out).update(stored_capture.tracing())
    publish(stored_capture.unnamed_events(), f"{out}/unnamed_events")
    get_checkpoint_table(spark, out).update(stored_capture.next_checkpoints(now))
    return stored_capture.change_set()


def capture_from_checkpoints(fleet: Fleet, now: datetime, out: str) -> DataFrame:
    """Capture each traced database strictly after its stored checkpoint, or in full if it has none.

    Returns the change set with the starting checkpoint as `checkpoint_time`.
    """
    spark = fleet.databases.sparkSession
    checkpoints_df = get_checkpoint_table(spark, out).read()
    with scratch_scope(spark):
        databases_df = get_traced_databases(fleet.databases).join(
            checkpoints_df, "db_id", "left"
        )
        start_times_df = materialize(
            databases_df.selectExpr("db_id", "next_checkpoint AS since")
        )
        fleet = filter_trace_by_checkpoints(fleet, start_times_df)
        capture = capture_per_database(
            fleet, start_times_df, get_delivered_events(fleet)
        )
        change_set_df = publish_capture(capture, now, out)
    return lookup_join(
        change_set_df, checkpoints_df.toDF("db_id", "checkpoint_time"), ["db_id"]
    )
