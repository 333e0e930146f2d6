"""Tests for reading, validating and ingesting input data."""

import gzip
import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from schemaledger import Fleet
from schemaledger.jobs.ingest import TraceTable
from schemaledger.operators.constraints import TableConstraints, find_violations
from schemaledger.operators.events import ddl_events
from schemaledger.plans.loading import catalog_load, trace_scan
from schemaledger.sources.fleet import InputError
from schemaledger.sources.schemas import CATALOG_TABLES
from tests.builders import configured, event, values, write_rows
from tests.shuffles import count_shuffled_rows

# Synthetic test data, including the malformed records.
CSV = (
    "event_seq,db_id,object_id,object_name,object_type_code,event_class,event_subclass,"
    "start_time,server_name,login_name,application_name,transaction_id\n"
    '1,1,1, t ,8277,46,0,2024-01-15T00:00:00.000001,"",,"a,""b""\\\r\n订单",7\n'
    "2,1,1,t,8277,46,0,yesterday,srv,ann,editor,7\n"
    "3,1\n"
)
JSON_LINES = [
    json.dumps(event(4, minutes=1440), default=str),
    json.dumps(event(5), default=str),
    '{"event_seq": 6, "db_id": ',
    '{"db_id": 7}',
]


@pytest.mark.parametrize("table", CATALOG_TABLES)
def test_missing_table_error_includes_table_name(spark, make_dir, table):
    data_dir = make_dir()
    Path(data_dir, f"{table}.parquet").unlink()
    with pytest.raises(InputError, match=f"table {table} is missing"):
        catalog_load(spark, data_dir)


def test_column_dropped_between_loads_is_reported_by_name(spark, make_dir):
    data_dir = make_dir()
    catalog_load(spark, data_dir)
    path = f"{data_dir}/catalog_indexes.parquet"
    pq.write_table(pq.read_table(path).drop_columns("index_name"), path)
    with pytest.raises(
        InputError, match="catalog_indexes .* lacks the columns index_name"
    ):
        catalog_load(spark, data_dir)


def test_fleet_accepts_narrower_id_types(spark, make_fleet):
    base_fleet = make_fleet(trace_events=[event(1)])
    int_id_df = base_fleet.databases.withColumn(
        "db_id", base_fleet.databases["db_id"].cast("int")
    )
    fleet = Fleet(
        lambda name: int_id_df if name == "monitored_dbs" else base_fleet.table(name)
    )
    assert values(ddl_events(fleet), "db_name") == ["shop"]


def test_find_violations_supports_custom_constraints(spark):
    rows = [
        (1, "ab", 1),
        (1, "ab", 1),
        (2, "abc", 2),
        (3, "ABC ", 2),
        (4, None, 2),
        (5, "订单表", 2),
    ]
    df = spark.createDataFrame(rows, "id int, name string, region int")
    constraints = TableConstraints(
        "t", "id", ["name"], {"name": 3}, primary_key=["name", "region"]
    )
    assert values(find_violations(df, constraints)) == [
        ("t", "2", "name,region", "duplicate_key"),
        ("t", "3", "name", "too_long"),
        ("t", "3", "name,region", "duplicate_key"),
        ("t", "4", "name", "is_null"),
    ]


def test_ingests_rollover_files_once_and_quarantines_malformed_records(
    spark, tmp_path, out
):
    export_dir = tmp_path / "exports"
    write_rows(
        export_dir / "server_b" / "log_3.parquet", "trace_events", [event(5), event(8)]
    )
    (export_dir / "log_1.csv").write_bytes(CSV.encode())
    (export_dir / "log_2.json.gz").write_bytes(
        gzip.compress("\n".join(JSON_LINES).encode())
    )
    (export_dir / "inventory.json").write_text(json.dumps(event(9), default=str))

    table = TraceTable(spark, out)
    assert table.ingest(str(export_dir)) == 3
    write_rows(export_dir / "log [4].parquet", "trace_events", [event(8), event(10)])
    assert [table.ingest(str(export_dir)), table.ingest(str(export_dir))] == [1, 0]

    string_columns = ["object_name", "server_name", "login_name", "application_name"]
    loaded = values(table.events.read(), "event_seq", *string_columns)
    assert [row[0] for row in loaded] == [1, 4, 5, 8, 10]
    assert loaded[0] == (1, " t ", "", None, 'a,"b"\\\r\n订单')
    assert values(table.events.on(date(2024, 1, 16)), "event_seq") == [4]
    quarantined = [
        Path(name).name for name in values(table.quarantine.read(), "file_name")
    ]
    assert quarantined == ["log_1.csv"] * 2 + ["log_2.json.gz"] * 2


def test_truncated_csv_records_do_not_affect_valid_records(spark, tmp_path, out):
    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    rng, expected = random.Random(1), []
    edge_case_values = [
        None,
        "",
        "ann",
        "a\r\nb",
        "\n",
        'x\n\n"y",\n',
        ",",
        '"',
        "\r",
        " \\ ",
    ]
    columns = CSV.partition("\n")[0].split(",")
    for file_no in range(8):
        header = rng.sample(columns, len(columns)) if file_no else columns
        lines = [",".join(header)]
        for seq in range(200 * file_no, 200 * file_no + 200):
            overrides = {
                name: rng.choice(edge_case_values)
                for name in columns
                if name.endswith("_name")
            }
            row = event(seq, transaction_id=None, **(overrides if seq % 3 else {}))
            expected.append(tuple(row[name] for name in columns))
            if seq % 20 == 1:
                # Simulate a record truncated by an interrupted write.
                full_record = ",".join(
                    format_field(event(-1).get(name)) for name in header
                )
                lines.append(full_record[: full_record.index('"ann') + 2])
            lines.append(",".join(format_field(row[name]) for name in header))
        line_end = "\r\n" if file_no % 2 else "\n"
        (tmp_path / f"log_{file_no}.csv").write_bytes(line_end.join(lines).encode())
    (tmp_path / "log_short.csv").write_text(
        "event_seq,event_class,start_time\n-2,46,2024-01-01"
    )

    assert values(trace_scan(spark, str(tmp_path))) == expected
    table = TraceTable(spark, out)
    table.ingest(str(tmp_path))
    quarantined = {
        Path(name).name for name in values(table.quarantine.read(), "file_name")
    }
    assert quarantined == {path.name for path in tmp_path.glob("*.csv")}


def test_csv_scan_does_not_shuffle_file_into_one_partition(spark, tmp_path):
    records = [f"{n},1,1,t,8277,46,0,2024-01-15,srv,ann,editor,7" for n in range(5000)]
    (tmp_path / "log.csv").write_text("\n".join([CSV.partition("\n")[0], *records]))

    def scan():
        assert values(trace_scan(spark, str(tmp_path)), "event_seq") == list(
            range(5000)
        )

    assert count_shuffled_rows(spark, scan) < 100


def test_parses_multiline_csv_records_across_file_splits(spark, spread_out, tmp_path):
    embedded_record = "0,1,1,t,8277,46,0,2024-01-15,srv,ann,editor,7\n"
    object_names = ["t", "a\nb", f"a\n{embedded_record * 40}b", "\n" * 1100] * 3
    lines = [CSV.partition("\n")[0]]
    for seq, name in enumerate(object_names):
        # Precede each valid record with a synthetic truncated one.
        lines += [
            '-1,1,1,"cut',
            f'{seq},1,1,"{name}",8277,46,0,2024-01-15,srv,"a\nn",editor,7',
        ]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        scanned_df = trace_scan(spark, str(tmp_path))
    assert values(scanned_df, "event_seq", "object_name") == list(
        enumerate(object_names)
    )
