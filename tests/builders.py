"""Test row builders that provide defaults for the columns a test does not specify.

All names, logins and connection strings are synthetic.
"""

from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from schemaledger.model import OBJECT_TYPES, OPERATIONS
from schemaledger.sources.schemas import TABLES

SINCE = datetime(2024, 1, 15)
NOW = datetime(2024, 1, 31)
TYPE_CODES = {
    "int": 56,
    "real": 59,
    "datetime": 61,
    "bit": 104,
    "decimal": 106,
    "bigint": 127,
    "varbinary": 165,
    "varchar": 167,
    "nvarchar": 231,
    "nchar": 239,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    columns = (column.split() for column in TABLES[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    assert all(set(row) <= set(schema.names) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_fleet(data_dir: Path, **tables: list[dict]) -> str:
    databases = tables.setdefault("monitored_dbs", [database()])
    tables.setdefault(
        "catalog_types", [t for db in databases for t in data_types(db["db_id"])]
    )
    assert set(tables) <= set(TABLES)
    for table in TABLES:
        write_rows(Path(data_dir) / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def values(df, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars if exactly one column is given."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


@contextmanager
def configured(spark, settings: dict[str, str]):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after the checkpoint (`SINCE`)."""
    return SINCE + timedelta(minutes=minutes)


def database(db_id=1, name="shop", traced=True) -> dict:
    return {
        "db_id": db_id,
        "db_name": name,
        "server_name": "srv",
        "trace_enabled": traced,
    }


def data_types(db_id: int) -> list[dict]:
    return [
        {"db_id": db_id, "type_code": code, "type_name": name}
        for name, code in TYPE_CODES.items()
    ]


def event(seq, name="t", operation="ALTER", minutes=1, kind="U", **columns) -> dict:
    return {
        "event_seq": seq,
        "db_id": 1,
        "object_id": 1,
        "object_name": name,
        "object_type_code": {label: code for code, label in OBJECT_TYPES.items()}.get(
            kind, 21587
        ),
        "event_class": {label: code for code, label in OPERATIONS.items()}.get(
            operation, 20
        ),
        "event_subclass": 0,
        "start_time": at(minutes),
        "server_name": "srv",
        "login_name": "ann",
        "application_name": "editor",
    } | columns


def catalog_object(
    object_id, name, kind="U", schema="dbo", parent=None, db_id=1
) -> dict:
    return {
        "db_id": db_id,
        "object_id": object_id,
        "schema_name": schema,
        "object_name": name,
        "object_type": kind.ljust(2),
        "parent_object_id": parent,
    }


def module(object_id, definition, db_id=1) -> dict:
    return {"db_id": db_id, "object_id": object_id, "definition": definition}


def column(object_id, column_no, name, data_type="int", size=10, **columns) -> dict:
    return {
        "db_id": 1,
        "object_id": object_id,
        "column_no": column_no,
        "column_name": name,
        "type_code": TYPE_CODES.get(data_type, 999),
        "max_length": size,
        "num_precision": size,
        "is_nullable": True,
        "is_identity": False,
    } | columns


def index(object_id, index_no, name, db_id=1) -> dict:
    return {
        "db_id": db_id,
        "object_id": object_id,
        "index_no": index_no,
        "index_name": name,
    }


def index_keys(object_id, index_no, key_columns, included=(), db_id=1) -> list[dict]:
    index_columns = [
        *enumerate(key_columns, 1),
        *((0, column_no) for column_no in included),
    ]
    base_row = {"db_id": db_id, "object_id": object_id, "index_no": index_no}
    return [
        base_row | {"key_no": key_no, "column_no": column_no}
        for key_no, column_no in index_columns
    ]


def source(name="shop", source_id=1, **columns) -> dict:
    return {
        "source_name": name,
        "source_id": source_id,
        "db_id": 1,
        "source_type": "database",
        "connection_string": "Server=db.invalid",
        "local_path": "scripts",
        "vcs_type": "git",
        "vcs_executable": "git",
        "poll_interval": 60,
        "is_enabled": True,
    } | columns


def _outcome(ok) -> dict:
    return {
        "is_success": ok,
        "time_use": 100,
        "update_count": 1,
        "error_count": 0,
        "error_desc": "",
        "last_change_time": SINCE,
    }


def report(seq, name="shop", ok=True, minutes=0, **columns) -> dict:
    return (
        {"run_seq": seq, "run_time": at(minutes), "source_name": name}
        | _outcome(ok)
        | columns
    )


def logged(log_id, source_id=1, ok=True, minutes=0, **columns) -> dict:
    run = {"log_id": log_id, "source_id": source_id, "update_time": at(minutes)}
    return run | _outcome(ok) | columns
