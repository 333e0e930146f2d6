"""Tables for the latest script of each object and for the script export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    lower,
    max_by,
    octet_length,
    pmod,
    sha2,
    struct,
    zeroifnull,
)

from schemaledger.distributed.joins import lookup_join
from schemaledger.distributed.scratch import materialize
from schemaledger.functions.names import file_name
from schemaledger.model import OBJECT_KEY
from schemaledger.session import SORT_AGGREGATE_CONF, defaulting_to
from schemaledger.sources.commits import CommitTable, MergeOnReadTable

# Number of partition directories, bucketed by database. Existing tables depend on this value.
_NUM_BUCKETS = 16
_KEY_SCHEMA = "db_id bigint, name_key string, object_type string, file_name string"


def _bucket_columns() -> dict[str, Column]:
    return {"db_bucket": pmod("db_id", lit(_NUM_BUCKETS)).cast("int")}


def _database_filter(db_id: int) -> Column:
    return (col("db_bucket") == db_id % _NUM_BUCKETS) & (col("db_id") == db_id)


class ScriptStore(MergeOnReadTable):
    """One row per captured object. Rows are never deleted, so dropped objects are retained."""

    def __init__(self, spark: SparkSession, out: str):
        schema = f"""
            {_KEY_SCHEMA}, object_id bigint, last_change_time timestamp_ntz, last_operation string,
            operation_text string, source_code string, db_name string, last_event_seq bigint,
            db_bucket int
        """
        super().__init__(spark, f"{out}/scripts", schema, _bucket_columns(), OBJECT_KEY)

    def upsert(self, captured_df: DataFrame) -> DataFrame:
        """Upsert the captured scripts and return the rows as written.

        Scripts and audit trails are large, so they are written without repartitioning.
        """
        with defaulting_to(captured_df.sparkSession, SORT_AGGREGATE_CONF):
            return self.append(captured_df.select("*", file_name()), deal=False)

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge the versions of each object into one row.

        Scripts reflect the catalog at capture time, so the script comes from the latest commit.
        The history comes from the row with the latest event, with ties going to the earlier
        commit, so neither a late event nor a replayed batch can roll it back.
        """
        script = struct("db_name", "object_id", "source_code")
        event_cols = ["last_change_time", "last_event_seq"]
        history = struct(*event_cols, "last_operation", "operation_text", "file_name")
        recency = struct(isnotnull("last_event_seq"), *event_cols, -col("commit_no"))
        # Keys are unique within a commit, so map-side aggregation would only add a needless sort.
        return (
            df.repartition(*OBJECT_KEY)
            .groupBy(*OBJECT_KEY, "db_bucket")
            .agg(
                max_by(script, "commit_no").alias("script"),
                max_by(history, recency).alias("history"),
            )
            .select(*OBJECT_KEY, "db_bucket", "script.*", "history.*")
        )

    def scripts(self, db_id: int | None = None) -> DataFrame:
        """Return the stored scripts of all databases, or of one using partition pruning."""
        df = (
            self.read()
            if db_id is None
            else self.read().filter(_database_filter(db_id))
        )
        return df.drop("db_name", "last_event_seq", "db_bucket")


class ScriptExport(CommitTable):
    """All scripts with their file names and manifest columns, fully overwritten by each run.

    Scripts are stored as rows rather than files: a fleet has too many for a file system, their
    names may contain any character, and names may collide.
    """

    def __init__(self, spark: SparkSession, out: str):
        schema = f"""
            {_KEY_SCHEMA}, size_bytes bigint, sha256 string, name_clashes bigint,
            source_code string, db_bucket int
        """
        super().__init__(
            spark, f"{out}/export", schema, _bucket_columns(), ["db_id", "file_name"]
        )

    def publish(self, captured_df: DataFrame) -> None:
        """Overwrite the export with the captured scripts."""
        scripts = materialize(
            captured_df.select(*OBJECT_KEY, file_name(), "source_code")
        )
        keyed = scripts.withColumn("file_key", lower("file_name"))
        collisions = keyed.groupBy("db_id", "file_key").count().filter("count > 1")
        manifest_cols = {
            "size_bytes": octet_length("source_code").cast("long"),
            "sha256": sha2("source_code", 256),
            "name_clashes": zeroifnull(col("count") - 1),
        }
        self.replace(
            lookup_join(keyed, collisions, ["db_id", "file_key"]).withColumns(
                manifest_cols
            )
        )

    def manifest(self) -> DataFrame:
        """Return each script's size, checksum and file name collision count within its database."""
        return self.read().drop("source_code", "db_bucket")

    def file(self, db_id: int, name: str) -> DataFrame:
        """Return the scripts exported under a file name; more than one if names collide."""
        return self.read().filter(_database_filter(db_id) & (col("file_name") == name))
