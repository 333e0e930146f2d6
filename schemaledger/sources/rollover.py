"""Readers for audit trace rollover files exported as CSV, JSON Lines or Parquet.

Text files may be compressed. See `csv_records` for the CSV dialect.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    isnull,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from schemaledger.sources.csv_records import parse_csv
from schemaledger.sources.schemas import TRACE_EVENTS, get_column_names

FILE_VERSION_SCHEMA = "path string, length bigint, modified_ms bigint"
_REQUIRED_COLUMNS = ["event_seq", "event_class", "start_time"]
_COMPRESSION_SUFFIX = r"(\.gz|\.bz2|\.snappy)?"
# Maps each Spark reader format to the file extension pattern it handles.
_FORMAT_PATTERNS = {
    "text": rf"\.csv{_COMPRESSION_SUFFIX}$",
    "json": rf"\.jsonl?{_COMPRESSION_SUFFIX}$",
    "parquet": r"\.parquet$",
}


def list_rollover_files(
    spark: SparkSession, folder: str, name_glob: str = "log*"
) -> DataFrame:
    """List supported files under `folder` matching `<name_glob>.*` as `FILE_VERSION_SCHEMA` rows."""
    files_df = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup="true",
        pathGlobFilter=f"{name_glob}.*",
    )
    return files_df.filter(
        col("path").rlike("|".join(_FORMAT_PATTERNS.values()))
    ).selectExpr("path", "length", "unix_millis(modificationTime) AS modified_ms")


def scan_rollover_files(files_df: DataFrame) -> DataFrame:
    """Read all records from files listed by `list_rollover_files`.

    The paths are collected to the driver because Spark needs them to plan the scan. Adds
    `file_name` and `unparsed` columns. `unparsed` is null for a valid record and holds the record's
    text if it is malformed or missing a required field.
    """
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row["path"]) for row in files_df.collect()
    ]
    format_dfs = (
        _read_files(
            files_df.sparkSession,
            file_format,
            [path for path in paths if re.search(pattern, path)],
        )
        for file_format, pattern in _FORMAT_PATTERNS.items()
    )
    is_incomplete = array_contains(array(*map(isnull, _REQUIRED_COLUMNS)), True)
    incomplete_json = when(
        is_incomplete, to_json(struct(*get_column_names(TRACE_EVENTS)))
    )
    return reduce(DataFrame.union, format_dfs).withColumn(
        "unparsed", coalesce("unparsed", incomplete_json)
    )


def _read_files(
    spark: SparkSession, file_format: str, paths: Sequence[str]
) -> DataFrame:
    schema = f"{TRACE_EVENTS}, unparsed string"
    if not paths:
        return spark.createDataFrame([], f"{schema}, file_name string").limit(0)
    if file_format == "text":
        return parse_csv(
            spark.read.text(paths, lineSep="\n"), StructType.fromDDL(TRACE_EVENTS)
        )
    df = spark.read.load(
        paths, file_format, schema, columnNameOfCorruptRecord="unparsed"
    )
    return df.withColumn("file_name", col("_metadata.file_path"))
