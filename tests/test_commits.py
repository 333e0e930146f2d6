"""Tests for commit tables: idempotent writes, compaction, and shuffle and metadata costs."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from schemaledger.sources import files
from schemaledger.sources.commits import ArchiveTable, CommitTable
from tests.builders import values
from tests.faults import stopped_while_writing
from tests.shuffles import count_shuffled_rows


def events(spark, *ids: int):
    id_expr = f"explode(array({', '.join(f'{n}L' for n in ids)})) AS id"
    return spark.sql(f"SELECT {id_expr}, TIMESTAMP_NTZ '2024-01-15' AS time")


@pytest.fixture
def archive(spark, out, monkeypatch):
    monkeypatch.setattr(CommitTable, "COMMITS_PER_TIER", 2)
    return ArchiveTable(
        spark, f"{out}/events", "id bigint, time timestamp_ntz", "id", "time"
    )


def test_batch_retry_after_compaction_is_idempotent(spark, archive):
    for batch in range(5):
        archive.admit(events(spark, 0, batch), f"batch-{batch}")
    assert [commit.mode for commit in archive.live_commits()] == ["tier2", "append"]
    assert values(archive.admit(events(spark, 0, 2), "batch-2"), "id") == [2]
    assert values(archive.read(), "id") == [0, 1, 2, 3, 4]


def test_ignores_interrupted_writes_and_truncated_manifests(spark, archive):
    archive.add(events(spark, 1))
    with stopped_while_writing("events"):
        archive.admit(events(spark, 2), "second")
    # Simulate a manifest truncated by an interrupted write.
    Path(archive.folder, "_manifests", f"{2:09d}").write_text("commit=0000")
    assert values(archive.read(), "id") == [1]
    assert values(archive.admit(events(spark, 3), "second"), "id") == [3]
    assert values(archive.read(), "id") == [1, 3]


def hourly_events(spark, start: int, end: int):
    time_expr = "TIMESTAMP_NTZ '2024-01-15' + id DIV 100 * INTERVAL 1 HOUR AS time"
    return spark.range(start, end).selectExpr("id", time_expr)


def test_added_rows_are_shuffled_once(spark, archive):
    df = hourly_events(spark, 0, 5000).union(hourly_events(spark, 0, 100))
    assert count_shuffled_rows(spark, lambda: archive.add(df)) <= 5100
    assert values(archive.read(), "id") == list(range(5000))


def test_deduplicating_against_stored_ids_does_not_reshuffle_batch(
    spark, spread_out, out
):
    archive = ArchiveTable(spark, out, "id bigint, time timestamp_ntz", "id", "time")
    archive.add(hourly_events(spark, 0, 1050))
    assert (
        count_shuffled_rows(
            spark, lambda: archive.add(hourly_events(spark, 1000, 6000))
        )
        < 5500
    )
    assert values(archive.read(), "id") == list(range(6000))


def test_frequent_appends_leave_few_commits_and_need_no_file_listing(monkeypatch):
    fake_fs = {}
    mock_matching = Mock(return_value=[])
    monkeypatch.setattr(
        files, "exists", mock_exists := Mock(wraps=lambda _, path: path in fake_fs)
    )
    monkeypatch.setattr(
        files, "write_new", lambda _, path, text: fake_fs.update({path: text})
    )
    monkeypatch.setattr(files, "read_text", lambda _, path: fake_fs[path])
    monkeypatch.setattr(files, "matching", mock_matching)
    mock_df = Mock()
    writer = mock_df.withColumns().select().write.option().partitionBy()
    writer.parquet = lambda path: fake_fs.update({f"{path}/_SUCCESS": ""})
    monkeypatch.setattr(CommitTable, "scan", lambda table, commits: mock_df)
    table = CommitTable(None, "table", "id bigint")
    for _ in range(1440):
        table.append(mock_df)
    mock_matching.reset_mock()
    mock_exists.reset_mock()
    assert len(table.live_commits()) == 2 + 6 + 4
    assert not mock_matching.called and mock_exists.call_count < 30
