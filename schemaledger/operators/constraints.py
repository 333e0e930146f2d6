"""Validate not-null, length and primary key constraints, which file sources do not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from schemaledger.distributed.joins import lookup_join
from schemaledger.functions.names import fold
from schemaledger.operators.runs import RUN_LOG_VALUE_COLUMNS


@dataclass(frozen=True)
class TableConstraints:
    """The constraints on a table. `row_key` is the column that identifies a violating row."""

    table_name: str
    row_key: str
    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    primary_key: Sequence[str] = ()


# The constraints declared on the pollers' tables; lengths are in characters.
FLEET_CONSTRAINTS = (
    TableConstraints(
        "source_settings",
        row_key="source_name",
        max_length={
            "source_name": 50,
            "source_type": 20,
            "connection_string": 200,
            "local_path": 200,
            "vcs_type": 200,
            "vcs_executable": 200,
            "vcs_path": 200,
        },
        primary_key=["source_name"],
    ),
    TableConstraints(
        "run_results",
        row_key="run_seq",
        not_null=["source_name", *RUN_LOG_VALUE_COLUMNS],
        max_length={"source_name": 50},
    ),
    TableConstraints("monitored_dbs", row_key="db_id", max_length={"db_name": 50}),
)


def find_violations(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Return one row per constraint violation, identified by row key, column and rule."""
    row_key = col(constraints.row_key).cast("string").alias("row_key")
    checks = [
        when(isnull(name), _violation_struct(name, "is_null"))
        for name in constraints.not_null
    ]
    checks += [
        when(length(name) > limit, _violation_struct(name, "too_long"))
        for name, limit in constraints.max_length.items()
    ]
    check_results = array(*checks).cast(
        "array<struct<column_name: string, rule_name: string>>"
    )
    violations = df.select(row_key, inline(array_compact(check_results)))
    if constraints.primary_key:
        key_violation = _violation_struct(
            ",".join(constraints.primary_key), "duplicate_key"
        )
        duplicates = _find_duplicate_key_rows(df, constraints.primary_key)
        violations = violations.unionByName(
            duplicates.select(row_key, inline(array(key_violation)))
        )
    return violations.distinct().select(
        lit(constraints.table_name).alias("table_name"), "*"
    )


def _violation_struct(column_name: str, rule_name: str) -> Column:
    return struct(
        lit(column_name).alias("column_name"), lit(rule_name).alias("rule_name")
    )


def _find_duplicate_key_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the distinct rows that share a key, after normalizing string columns with `fold`."""
    dtypes = dict(df.dtypes)
    normalized_key = [
        fold(name).alias(name) if dtypes[name] == "string" else name
        for name in key_columns
    ]
    keyed = df.distinct().withColumn("_primary_key", struct(*normalized_key))
    duplicate_keys = keyed.groupBy("_primary_key").count().filter("count > 1")
    return lookup_join(keyed, duplicate_keys, ["_primary_key"], "left_semi")
