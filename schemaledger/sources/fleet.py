"""Input tables for a database fleet: the audit trace, catalog snapshot and poller records."""

from collections.abc import Callable, Iterable
from functools import cache, lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rtrim

from schemaledger.sources import files, schemas


class InputError(ValueError):
    """Raised when an input table is missing or lacks a declared column."""


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the file or directory `<folder>/<table>.parquet` with its declared schema."""
    path = f"{folder}/{table}.parquet"
    modified = files.get_modification_time(spark, path)
    if modified is None:
        raise InputError(f"table {table} is missing: nothing at {path}")
    _validate_columns(spark, table, path, modified)
    return spark.read.schema(schemas.TABLES[table]).parquet(path)


@lru_cache(maxsize=len(schemas.TABLES))
def _validate_columns(
    spark: SparkSession, table: str, path: str, modified: int
) -> None:
    """Raise `InputError` if the Parquet files are missing a declared column.

    Spark would otherwise fill the column with nulls, producing incomplete scripts. Streaming jobs
    reopen their tables for every micro-batch, so the check is cached until `modified` changes.
    """
    actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
    missing_columns = [
        name
        for name in schemas.get_column_names(schemas.TABLES[table])
        if name not in actual_columns
    ]
    if missing_columns:
        raise InputError(
            f"table {table} at {path} lacks the columns {', '.join(missing_columns)}"
        )


def _table_property(name: str) -> property:
    return property(lambda fleet: fleet.table(name), doc=f"The `{name}` table.")


class Fleet:
    """Lazily loaded DataFrames for the tables in `schemas.TABLES`.

    `Fleet.open` reads a directory of Parquet tables. For any other source, pass a loader that maps
    a table name to a DataFrame, such as `Fleet(spark.table)`.
    """

    trace = _table_property("trace_events")
    databases = _table_property("monitored_dbs")
    table_types = _table_property("catalog_table_types")
    modules = _table_property("catalog_modules")
    types = _table_property("catalog_types")
    columns = _table_property("catalog_columns")
    indexes = _table_property("catalog_indexes")
    index_keys = _table_property("catalog_index_keys")
    settings = _table_property("source_settings")
    run_log = _table_property("run_log")
    reports = _table_property("run_results")

    def __init__(self, loader: Callable[[str], DataFrame]):
        self.table = cache(loader)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Fleet":
        """Create a fleet backed by the Parquet tables in `folder`."""
        return cls(partial(read_table, spark, folder))

    @property
    def objects(self) -> DataFrame:
        """The `catalog_objects` table, with trailing spaces trimmed from `object_type`."""
        return self.table("catalog_objects").withColumn(
            "object_type", rtrim("object_type")
        )

    def objects_of_type(self, *object_types: str) -> DataFrame:
        """Return the catalog objects of the given types."""
        return self.objects.filter(col("object_type").isin(*object_types))

    def with_tables(self, **tables: DataFrame) -> "Fleet":
        """Return a new fleet with the given tables overridden."""
        return Fleet(lambda name: tables[name] if name in tables else self.table(name))

    def only(self, db_ids: Iterable[int]) -> "Fleet":
        """Return a new fleet with every table that has a `db_id` column filtered to `db_ids`."""
        db_filter = col("db_id").isin(list(db_ids))

        def load_filtered(name: str) -> DataFrame:
            df = self.table(name)
            return df.filter(db_filter) if "db_id" in df.columns else df

        return Fleet(load_filtered)
