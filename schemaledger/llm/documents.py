"""Read corpus tables and build document keys that work with any ids and extra columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def doc_key() -> Column:
    """Return the join key `doc`, which sorts by id and works even with null or duplicate ids."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("doc")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each document in a `row` struct beside its `doc` key to avoid column name collisions."""
    return docs.select(doc_key(), struct("*").alias("row"))


def unwrap_documents(wrapped: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original columns of wrapped documents, replacing or adding `columns`."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return wrapped.select(row.alias("row")).select("row.*")
