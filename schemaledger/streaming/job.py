"""Base class for streaming jobs: file source, checkpointing and trigger modes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from schemaledger.distributed.scratch import scratch_scope
from schemaledger.session import defaulting_to
from schemaledger.sources import schemas
from schemaledger.sources.fleet import Fleet

# State grows with the fleet, so use RocksDB to keep it on executor disk instead of the JVM heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that incrementally updates tables under `out` from one input table's Parquet files.

    `data_dir` holds the fleet's other tables. The checkpoint is also stored under `out`, so
    restarting a job with the same `out` resumes it.
    """

    name: str
    input_table: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, data_dir: str, out: str):
        self.spark = spark
        self.data_dir = data_dir
        self.out = out

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, with Spark-managed state."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of `transform` output; a replayed batch has the same label."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def fleet(self, input_df: DataFrame | None = None) -> Fleet:
        """Open the current fleet tables, overriding the input table with `input_df` if given."""
        fleet = Fleet.open(self.spark, self.data_dir)
        return (
            fleet
            if input_df is None
            else fleet.with_tables(**{self.input_table: input_df})
        )

    def start(
        self,
        inbox: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as "1 minute", or `availableNow` if None."""
        reader = self.spark.readStream.schema(schemas.TABLES[self.input_table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(reader.parquet(inbox))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.out}/progress/{self.name}")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
        )
        with defaulting_to(self.spark, _STATE_STORE_CONF):
            return writer.start()

    def drain(self, inbox: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files and return the result."""
        self.start(inbox, files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset if the checkpoint is lost, so include the query ID to keep labels unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(self.spark):
            self.absorb(batch_df, f"{query_id}-{batch_id}")
