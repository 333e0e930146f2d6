"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from schemaledger import cli
from tests.builders import database, event, report, source, values, write_rows


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_options_map_to_query_parameters(spark, make_dir, out):
    data_dir = make_dir(
        monitored_dbs=[database(1), database(2)],
        trace_events=[
            event(1, "early"),
            event(2, "late", minutes=9),
            event(3, minutes=9, db_id=2),
        ],
    )
    options = ["--since", "2024-01-15 00:05", "--db-ids", "1"]
    cli.main(["change_set", data_dir, *options, "--save", out])
    assert values(spark.read.parquet(out), "db_id", "name_key") == [(1, "late")]


def test_now_defaults_to_current_time(spark, make_dir, out):
    last_success_times = {"fresh": datetime.now(), "stale": datetime(2024, 1, 31)}
    sources = [
        source(name, last_success_time=timestamp)
        for name, timestamp in last_success_times.items()
    ]
    cli.main(["source_plan", make_dir(source_settings=sources), "--save", out])
    plan_df = spark.read.parquet(out)
    assert values(plan_df, "source_name", "is_first_run") == [
        ("fresh", 0),
        ("stale", 1),
    ]


def test_since_option_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["change_set", "anywhere"])
    assert "required: --since" in capsys.readouterr().err


def test_stream_processes_available_input_and_prints_result(
    make_dir, tmp_path, out, capsys
):
    failures = [report(seq, ok=False) for seq in range(3)]
    write_rows(tmp_path / "inbox" / "1.parquet", "run_results", failures)
    cli.main(
        ["stream_failure_alerts", make_dir(), out, "--inbox", str(tmp_path / "inbox")]
    )
    assert "shop|" in capsys.readouterr().out


def test_missing_table_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="table source_settings is missing"):
        cli.main(["source_plan", str(tmp_path)])
