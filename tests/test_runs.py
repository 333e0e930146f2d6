"""Tests for source polling and how run reports update the run log and source state."""

from datetime import datetime, timedelta

from schemaledger import Fleet
from schemaledger.operators import runs
from tests.awkward import generate_edge_case_tables
from tests.builders import NOW, at, report, source, values


def test_staleness_counts_second_boundaries_crossed(make_fleet):
    ages = {"just stale": 3599.1, "just fresh": 3599, "future": -60}
    fleet = make_fleet(
        source_settings=[
            *(
                source(n, last_success_time=NOW - timedelta(seconds=age))
                for n, age in ages.items()
            ),
            source("new"),
            source("disabled", is_enabled=False),
        ]
    )
    plan_df = runs.source_plan(fleet.settings, NOW)
    first_run_flags = dict(values(plan_df, "source_name", "is_first_run"))
    assert first_run_flags == {"just stale": 1, "just fresh": 0, "future": 0, "new": 1}
    assert set(values(plan_df, "last_change_time")) == {datetime(1900, 1, 1)}


def test_rejected_report_still_updates_state(make_fleet):
    fleet = make_fleet(
        source_settings=[source("no id", None), source("shop")],
        run_results=[
            report(1, "who"),
            report(2, "NO ID ", minutes=2),
            report(3, "shop", minutes=3, time_use=None),
            report(4, "shop", ok=False),
        ],
    )
    reasons = dict(
        values(runs.resolve_reports(fleet.reports, fleet.settings), "run_seq", "reason")
    )
    assert reasons == {1: "unknown_source", 2: "no_source_id", 3: "null_value", 4: None}
    state_df = runs.apply_reports(fleet.settings, fleet.reports)
    assert values(state_df, "source_name", "last_success_time") == [
        ("no id", at(2)),
        ("shop", at(3)),
    ]


def test_only_successful_runs_update_checkpoint_and_can_rewind_it(make_fleet):
    fleet = make_fleet(
        source_settings=[
            source(name, last_change_time=at(50)) for name in ("cleared", "shop")
        ],
        run_results=[
            report(1, minutes=61, ok=False, last_change_time=at(55)),
            report(2, minutes=60, last_change_time=at(10)),
            report(3, "cleared", last_change_time=None),
        ],
    )
    state_df = runs.apply_reports(fleet.settings, fleet.reports)
    assert values(state_df, "source_name", *runs.STATE_COLUMNS) == [
        ("cleared", at(0), None, at(0), True),
        ("shop", at(61), at(10), at(60), False),
    ]


def test_applying_reports_in_batch_matches_sequential_updates(spark, awkward_dir):
    tables = generate_edge_case_tables(seed=1)
    for run in sorted(
        tables["run_results"], key=lambda run: (run["run_time"], run["run_seq"])
    ):
        for row in tables["source_settings"]:
            if (
                row["source_name"].lower().rstrip()
                == (run["source_name"] or "?").lower().rstrip()
            ):
                row.update(
                    last_update=run["run_time"], is_last_success=run["is_success"]
                )
                if run["is_success"]:
                    row["last_success_time"] = run["run_time"]
                    row["last_change_time"] = run["last_change_time"]

    fleet = Fleet.open(spark, awkward_dir)
    state_rows = runs.apply_reports(fleet.settings, fleet.reports).collect()
    expected = {row["source_name"]: row for row in tables["source_settings"]}
    assert {row.source_name: row.asDict() for row in state_rows} == expected
