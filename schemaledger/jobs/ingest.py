"""Ingest exported rollover files into a single event table."""

from pyspark.sql import SparkSession

from schemaledger.distributed.scratch import (
    materialize,
    materialize_counted,
    scratch_scope,
)
from schemaledger.sources.commits import ArchiveTable, CommitTable
from schemaledger.sources.rollover import (
    FILE_VERSION_SCHEMA,
    list_rollover_files,
    scan_rollover_files,
)
from schemaledger.sources.schemas import TRACE_EVENTS


class TraceTable:
    """Ingested trace data: deduplicated `events` that can be read by date, and a `quarantine` of
    malformed records with their source file names."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.events = ArchiveTable(
            spark, f"{out}/trace_events", TRACE_EVENTS, "event_seq", "start_time"
        )
        self.quarantine = CommitTable(
            spark, f"{out}/unparsed_records", "file_name string, unparsed string"
        )
        self.loaded_files = CommitTable(
            spark, f"{out}/loaded_files", FILE_VERSION_SCHEMA
        )

    def ingest(self, input_dir: str, file_pattern: str = "log*") -> int:
        """Load the new or modified rollover files in `input_dir` and return the file count.

        Files are marked as loaded last. An interrupted run parses them again without adding duplicates.
        """
        with scratch_scope(self.spark):
            files_df = list_rollover_files(self.spark, input_dir, file_pattern)
            new_files_df, file_count = materialize_counted(
                files_df.subtract(self.loaded_files.read())
            )
            if file_count:
                # Spark parses only the fields a query uses, so materialize to validate full records once.
                records_df = materialize(scan_rollover_files(new_files_df))
                self.events.add(records_df.filter("unparsed IS NULL"))
                malformed_df = records_df.filter("unparsed IS NOT NULL").select(
                    *self.quarantine.columns
                )
                self.quarantine.append(malformed_df.subtract(self.quarantine.read()))
                self.loaded_files.append(new_files_df)
        return file_count
