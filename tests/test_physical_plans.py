"""Tests for physical plan properties whose performance impact only shows on large inputs."""

import re

import pytest

from schemaledger import Fleet, capture
from schemaledger.distributed import joins
from schemaledger.distributed.scratch import materialize
from schemaledger.jobs.ingest import TraceTable
from schemaledger.jobs.script_store import ScriptStore
from schemaledger.operators import details, events
from tests.builders import SINCE, at, column, configured, values
from tests.shuffles import count_shuffled_rows


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def fleet(spark, awkward_dir):
    return Fleet.open(spark, awkward_dir)


def test_checkpoint_and_database_filters_are_pushed_down_to_trace_scan(plan_of, fleet):
    plan = plan_of(
        events.get_events_since(fleet.only([1, 2]), SINCE).select("name_key")
    )
    (scan,) = (line for line in plan.splitlines() if "trace_events.parquet" in line)
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", scan
    ).groups()
    for predicate in (
        "GreaterThan(start_time,2024-01-15",
        "In(db_id, [1,2])",
        "In(event_class",
    ):
        assert predicate in pushed_filters
    assert "login_name" not in read_schema


def test_capture_uses_only_equi_joins_and_no_python_udfs(plan_of, spread_out, fleet):
    plan = plan_of(capture(fleet, initial=True).change_set())
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_deduplication_reuses_catalog_join_shuffle(plan_of, spread_out, fleet):
    plan_without_dedup = plan_of(events.get_delivered_events(fleet))
    assert plan_of(events.ddl_events(fleet)).count(
        "Exchange"
    ) == plan_without_dedup.count("Exchange")


def test_indexes_are_combined_with_keys_columns_and_constraints_in_one_shuffle(
    plan_of, spread_out, fleet
):
    assert plan_of(details.build_index_key_catalog(fleet)).count("Exchange") == 1


@pytest.mark.parametrize("row_limit, broadcasts", [(12, 1), (6, 2), (5, 1), (3, 0)])
def test_data_types_are_broadcast_only_within_row_limit(
    plan_of, make_fleet, monkeypatch, row_limit, broadcasts
):
    custom_types = {1: "phone", **dict.fromkeys(range(2, 7), "email")}
    fleet = make_fleet(
        catalog_types=[
            {"db_id": db_id, "type_code": code, "type_name": name}
            for db_id, custom_type in custom_types.items()
            for code, name in ((56, "int"), (300, custom_type))
        ],
        catalog_columns=[
            column(1, 1, "c", db_id=db_id, type_code=300) for db_id in range(1, 8)
        ],
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", row_limit)
    typed_df = details.get_typed_columns(fleet)
    assert plan_of(typed_df).count("BroadcastExchange") == broadcasts
    assert dict(values(typed_df, "db_id", "type_name")) == custom_types | {7: None}


def test_single_database_read_prunes_store_partitions(spark, plan_of, fleet, out):
    store = ScriptStore(spark, out)
    store.append(store.upsert(capture(fleet, SINCE).scripted))
    plan = plan_of(store.scripts(db_id=2))
    assert re.search(r"PartitionFilters: \[.*db_bucket#\d+ = 2", plan)
    assert "EqualTo(db_id,2)" in plan


def test_scripts_are_written_without_shuffle_and_merged_in_one_sort(
    spark, plan_of, fleet, out
):
    store = ScriptStore(spark, out)
    scripted_df = materialize(capture(fleet, SINCE).scripted)
    assert (
        count_shuffled_rows(
            spark, lambda: [store.upsert(scripted_df), store.upsert(scripted_df)]
        )
        == 0
    )
    assert plan_of(store.scripts()).count("Sort [") == 1
    assert store.scripts().count() == scripted_df.count() > 0


def test_incremental_scans_push_down_time_filter_and_prune_date_partitions(
    spark, plan_of, fleet, out
):
    def get_trace_scans(df) -> list[str]:
        return [line for line in plan_of(df).splitlines() if "out/trace_events" in line]

    def poll_events(*checkpoints):
        checkpoints_df = spark.createDataFrame(
            checkpoints, "db_id long, since timestamp_ntz"
        )
        return events.get_delivered_events(
            events.filter_trace_by_checkpoints(ingested_fleet, checkpoints_df)
        )

    ingested_fleet = fleet.with_tables(
        trace_events=TraceTable(spark, out).events.add(fleet.trace)
    )
    (unnamed_scan,) = get_trace_scans(capture(ingested_fleet, SINCE).unnamed_events())
    (steady_state_scan,) = get_trace_scans(poll_events((1, SINCE), (2, at(9000))))
    incremental_scan, reload_scan = get_trace_scans(poll_events((1, SINCE), (2, None)))
    for scan in (unnamed_scan, steady_state_scan, incremental_scan):
        assert "GreaterThan(start_time,2024-01-15" in scan
        assert re.search(r"PartitionFilters: \[.*event_date#\d+ >= 2024-01-15", scan)
    assert "EqualTo(db_id,2)" in reload_scan
