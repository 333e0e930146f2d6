"""Load a fleet together with the tables persisted by the jobs."""

from pyspark.sql import DataFrame, SparkSession

from schemaledger.jobs.ingest import TraceTable
from schemaledger.jobs.run_log import RunLog, SourceSettings
from schemaledger.sources.fleet import Fleet


def load_fleet_with_trace(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Fleet:
    """Load the fleet in `data_dir`, using the trace ingested into `output_dir` if there is one."""
    fleet = Fleet.open(spark, data_dir)
    if output_dir and (events := TraceTable(spark, output_dir).events).live_commits():
        return fleet.with_tables(trace_events=events.read())
    return fleet


def load_persisted_fleet(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Fleet:
    """Load the fleet in `data_dir` with the trace, source state and run log from `output_dir`."""
    base_fleet = load_fleet_with_trace(spark, data_dir, output_dir)

    def load_table(name: str) -> DataFrame:
        if name == "source_settings":
            return SourceSettings(base_fleet.settings, output_dir).current()
        return (
            RunLog(base_fleet.run_log, output_dir).read()
            if name == "run_log"
            else base_fleet.table(name)
        )

    return Fleet(load_table) if output_dir else base_fleet
