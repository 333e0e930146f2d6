"""Tests that polling avoids redundant work without changing its results."""

from datetime import timedelta

import pytest

from schemaledger import Fleet
from schemaledger.distributed.scratch import materialize
from schemaledger.jobs.poll_cycle import run_poll_round
from schemaledger.jobs.script_store import ScriptStore
from schemaledger.operators import changes, events, polling, scripts
from schemaledger.operators.capture import RenderedCatalog, capture_per_database
from schemaledger.session import GROUP_LIMIT_SETTING
from tests.builders import (
    NOW,
    SINCE,
    at,
    configured,
    database,
    event,
    module,
    catalog_object,
    source,
    values,
)
from tests.shuffles import count_shuffled_rows

CHECKPOINT_SCHEMA = "db_id long, since timestamp_ntz"


def test_audit_trail_rollup_uses_one_shuffle_unless_object_exceeds_group_limit(
    spark, make_fleet
):
    trace = [event(n, "busy", minutes=60 * n) for n in (3, 1, 2, 2, 4, 5)]
    trace += [event(6, "quiet"), event(7, "unsigned", login_name=None)]
    delivered_df = materialize(
        events.get_delivered_events(make_fleet(trace_events=trace))
    )
    rollup_df = changes.roll_up_with_trail(delivered_df)
    assert count_shuffled_rows(spark, rollup_df.collect) == len(trace)
    counts = values(rollup_df, "name_key", "event_count", "line_count")
    assert counts == [("busy", 5, 5), ("quiet", 1, 1), ("unsigned", 1, 0)]
    assert values(rollup_df.filter("operation_text IS NULL"), "name_key") == [
        "unsigned"
    ]
    with configured(spark, {GROUP_LIMIT_SETTING: "3"}):
        assert values(changes.roll_up_with_trail(delivered_df)) == values(rollup_df)


def test_many_full_reloads_share_one_scan_with_incremental_reads(
    spark, make_fleet, monkeypatch, capsys
):
    monkeypatch.setattr(events, "_MAX_LISTED_DATABASES", 1)
    trace = [
        event(10 * db + n, minutes=n, db_id=db) for db in (1, 2, 3, 4) for n in (1, 2)
    ]
    checkpoints_df = spark.createDataFrame(
        [(1, None), (2, None), (3, at(1))], CHECKPOINT_SCHEMA
    )
    filtered_df = events.filter_trace_by_checkpoints(
        make_fleet(trace_events=trace), checkpoints_df
    ).trace
    filtered_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert values(filtered_df, "event_seq") == [11, 12, 21, 22, 32]


@pytest.mark.parametrize("since", [None, SINCE])
def test_prerendered_catalog_produces_same_scripts(spark, awkward_dir, since):
    checkpoints_df = spark.createDataFrame([(1, since), (2, None)], CHECKPOINT_SCHEMA)
    fleet = events.filter_trace_by_checkpoints(
        Fleet.open(spark, awkward_dir), checkpoints_df
    )
    delivered_df = materialize(events.get_delivered_events(fleet))
    result = capture_per_database(
        fleet, checkpoints_df, delivered_df, RenderedCatalog.of(fleet)
    )
    assert (
        values(result.scripted)
        == values(capture_per_database(fleet, checkpoints_df, delivered_df).scripted)
        != []
    )


def test_poll_rounds_reuse_prerendered_catalog(spark, make_fleet, monkeypatch, out):
    fleet = make_fleet(
        source_settings=[source()],
        catalog_objects=[catalog_object(1, "p", "P")],
        catalog_modules=[module(1, "text")],
    )
    rendered_catalog = RenderedCatalog.of(fleet)
    monkeypatch.delattr(scripts, "script_bodies")
    for now in (NOW, NOW + timedelta(days=1)):
        poll_df = run_poll_round(fleet, now, out, rendered_catalog)
        assert values(poll_df, "is_first_run", "update_count", "stored_scripts") == [
            (1, 1, 1)
        ]
    store = ScriptStore(spark, out)
    assert len(store.live_commits()) == 2
    assert values(store.scripts(), "source_code") == ["USE shop\nGO\ntext"]


def test_objects_are_preaggregated_unless_source_checkpoints_differ(
    make_fleet, monkeypatch
):
    checkpoints = {"early": (1, 0), "late": (1, 1), "one": (2, 0), "other": (2, 0)}
    rebuild_events = [
        event(n, "p", minutes=n, kind="P", object_id=3 - n) for n in (1, 2)
    ]
    bulk_events = [
        event(n, f"p{n}", minutes=n, kind="P", db_id=2, object_id=n)
        for n in range(10, 40)
    ]
    fleet = make_fleet(
        monitored_dbs=[database(1), database(2)],
        source_settings=[
            source(
                name,
                n,
                db_id=db_id,
                last_change_time=at(minutes),
                last_success_time=NOW,
            )
            for n, (name, (db_id, minutes)) in enumerate(checkpoints.items())
        ],
        catalog_modules=[
            module(1, "new"),
            module(2, "older"),
            module(10, "text", db_id=2),
        ],
        trace_events=rebuild_events + bulk_events,
    )
    fact_counts = []
    original_fn = polling.with_later_facts

    def spy_on_fact_counts(marks, facts, *args, **kwargs):
        fact_counts.append(facts.filter("db_id = 2").count())
        return original_fn(marks, facts, *args, **kwargs)

    monkeypatch.setattr(polling, "with_later_facts", spy_on_fact_counts)
    poll = polling.FleetPoll(fleet, NOW)
    header_length = len("USE shop\nGO\n")
    columns = "source_name", "update_count", "script_chars", "last_change_time"
    assert values(poll.outcomes(poll.scripts()), *columns) == [
        ("early", 1, header_length + len("older"), at(2)),
        ("late", 1, header_length + len("new"), at(2)),
        ("one", 30, 30 * header_length + len("text"), at(39)),
        ("other", 30, 30 * header_length + len("text"), at(39)),
    ]
    assert fact_counts == [1]
