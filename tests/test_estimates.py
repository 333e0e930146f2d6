"""Test sketches, clustering, scoring and ML models against exact values and held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations
from statistics import mean

import pytest

from schemaledger import Fleet
from schemaledger.analytics import activity, co_change, poll_health, risk, sessions
from schemaledger.analytics.login_clusters import cluster_logins
from schemaledger.operators.events import ddl_events
from schemaledger.plans.activity import active_object_estimates
from tests.builders import at, event, logged, values

MINUTES_PER_DAY = 1440


def normalize_login(login: str | None) -> str:
    return (login or "").lower().rstrip(" ")


@pytest.fixture(scope="module")
def awkward_events(spark, awkward_dir):
    return ddl_events(Fleet.open(spark, awkward_dir))


def test_distinct_counts_from_stored_sketches(spark, awkward_dir, awkward_events, out):
    events = awkward_events.collect()

    def expected_object_count(subset):
        distinct_objects = {(e.db_id, e.name_key, e.object_type) for e in subset}
        return pytest.approx(len(distinct_objects), rel=0.03, abs=1)

    estimates = active_object_estimates(spark, awkward_dir, out).collect()
    assert {row.change_date for row in estimates} == {
        e.change_time.date() for e in events
    }
    for row in estimates:
        day_events = [e for e in events if e.change_time.date() == row.change_date]
        week_events = [
            e for e in events if 0 <= (row.change_date - e.change_time.date()).days < 7
        ]
        logins = {
            normalize_login(e.login_name)
            for e in week_events
            if e.login_name is not None
        }
        assert row[1:] == (
            len(day_events),
            expected_object_count(day_events),
            expected_object_count(week_events),
            len(logins),
        )

    summaries_df = spark.read.parquet(f"{out}/daily_summaries")
    assert summaries_df.agg(activity.estimate_distinct_count("objects")).first()[
        0
    ] == expected_object_count(events)


def test_approximate_quantiles_are_within_rank_tolerance(make_fleet):
    rng = random.Random(3)
    durations = {
        True: [int(rng.lognormvariate(6, 2)) for _ in range(30_000)],
        False: [0, 0, 2**30],
    }
    runs = [(ok, time_use) for ok, group in durations.items() for time_use in group]
    fleet = make_fleet(
        run_log=[logged(n, ok=ok, time_use=t) for n, (ok, t) in enumerate(runs)]
    )
    for row in poll_health.estimate_run_time_quantiles(fleet.run_log).collect():
        exact = sorted(durations.pop(row.is_success))
        assert (row.run_count, row.max_time_use) == (len(exact), exact[-1])
        tolerance = len(exact) / 1000 + 1
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            min_rank = bisect_left(exact, estimate) + 1
            max_rank = bisect_right(exact, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * len(exact) <= max_rank + tolerance
    assert not durations


def test_logins_are_assigned_to_nearest_centroid(make_fleet):
    rng, trace = random.Random(4), []
    profiles = [
        ("CREATE", "P", 12),
        ("DROP", "U", 3),
        ("ALTER", "U", 12),
        ("ALTER", "P", 23),
    ]
    for login_no in range(24):
        for _ in range(20):
            operation, object_type, hour = (
                profiles[login_no % 4] if rng.random() < 0.9 else rng.choice(profiles)
            )
            login = {"login_name": f"{login_no % 4}-{login_no}"}
            trace.append(
                event(len(trace), "t", operation, hour * 60, object_type, **login)
            )
    trace += [event(1000 + n, login_name="rare" if n < 4 else None) for n in range(12)]
    logins = cluster_logins(ddl_events(make_fleet(trace_events=trace))).collect()

    features_by_cluster = defaultdict(list)
    for row in logins:
        login_events = [e for e in trace if e["login_name"] == row.login_key]
        assert row.drop_share == mean(e["event_class"] == 47 for e in login_events)
        assert row.night_share == mean(e["start_time"].hour != 12 for e in login_events)
        features_by_cluster[row.cluster_no].append(row[2:6])
    centroids = {
        cluster_no: [mean(axis) for axis in zip(*vectors)]
        for cluster_no, vectors in features_by_cluster.items()
    }
    assert len(logins) == 24
    assert sorted(centroids) == [0, 1, 2, 3]
    assert len({(row.login_key[0], row.cluster_no) for row in logins}) == 4
    for row in logins:
        assert row.cluster_no == min(
            centroids, key=lambda cluster_no: math.dist(row[2:6], centroids[cluster_no])
        )


def test_logins_with_identical_features_share_a_cluster_even_if_fewer_than_k_result(
    make_fleet,
):
    operations = {"a": "DROP", "b": "DROP", "c": "ALTER"}
    trace = [
        event(n, "t", operations[name], login_name=name)
        for n, name in enumerate("abc" * 5)
    ]
    clustered_df = cluster_logins(ddl_events(make_fleet(trace_events=trace)))
    assert values(clustered_df, "login_key", "cluster_no") == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
    ]


def generate_outage_runs() -> list[dict]:
    """Generate hourly poll runs with failure streaks, plus one source that starts late."""
    rng, run_log = random.Random(5), []
    for source_id in range(20):
        ok = True
        for hour in range(200):
            ok = rng.random() < (0.95 if ok else 0.3)
            run_log.append(logged(len(run_log), source_id, ok, 60 * hour))
    return [*run_log, logged(len(run_log), 99, minutes=60 * 150)]


def test_failure_risk_predicts_held_out_polls_without_label_leakage(make_fleet):
    def predict(run_log) -> dict:
        scores = risk.predict_run_failure_risk(
            make_fleet(run_log=run_log).run_log, cut=at(60 * 120)
        )
        return dict(values(scores, "log_id", "failure_probability"))

    run_log = generate_outage_runs()
    scores = predict(run_log)
    failed = {log_id: not run_log[log_id]["is_success"] for log_id in scores}
    base_rate = mean(failed.values())
    assert len(scores) == 20 * 80 + 1
    assert mean((scores[n] - failed[n]) ** 2 for n in scores) < 0.65 * base_rate * (
        1 - base_rate
    )

    flip_time = at(60 * 160)
    for run in run_log:
        run["is_success"] ^= run["update_time"] >= flip_time
    scores_after_flip = predict(run_log)
    assert all(
        scores_after_flip[n] == scores[n]
        for n in scores
        if run_log[n]["update_time"] <= flip_time
    )


def test_change_risk_ranks_held_out_week_without_label_leakage(make_fleet):
    def predict(events):
        return risk.predict_object_change_risk(
            ddl_events(make_fleet(trace_events=events)), at(21 * MINUTES_PER_DAY)
        )

    rng, trace = random.Random(6), []
    for table_no in range(500):
        rate = rng.choice([0.02, 0.05, 0.4])
        days = [day for day in range(28) if rng.random() < rate]
        trace += [
            event(100 * table_no + day, f"t{table_no}", minutes=day * MINUTES_PER_DAY)
            for day in days
        ]
    scores = values(predict(trace), "name_key", "change_probability", "changed")

    positives = [probability for _, probability, changed in scores if changed]
    negatives = [probability for _, probability, changed in scores if not changed]
    assert (
        mean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        > 0.8
    )
    no_holdout_df = predict(
        [row for row in trace if row["start_time"] < at(21 * MINUTES_PER_DAY)]
    )
    assert values(no_holdout_df, "name_key", "change_probability") == [
        row[:2] for row in scores
    ]


def test_association_rules_are_exact_when_largest_transactions_are_pruned(
    make_fleet, monkeypatch
):
    monkeypatch.setattr(co_change, "SMALL_TRANSACTION", 2)
    rng = random.Random(7)
    sizes = [1] * 5 + [2, 3, 4] * 12 + [9, 9, 17, 17, 40, 40]
    baskets = [rng.sample(range(size + 2), size) for size in sizes]
    changes = [
        (txn_id, item) for txn_id, basket in enumerate(baskets) for item in basket
    ]
    trace = [
        event(n, f"t{item}", transaction_id=txn_id)
        for n, (txn_id, item) in enumerate(changes * 2)
    ]

    support = Counter(item for _, item in changes)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = [
        (f"t{a}", f"t{b}", n)
        for (a, b), n in pair_counts.items()
        if n >= max(5, support[a] / 2)
    ]
    rules_df = co_change.co_change_rules(ddl_events(make_fleet(trace_events=trace)))
    assert values(rules_df, "name_key", "other_name_key", "pair_count") == sorted(
        expected
    )


def reference_sessions(events) -> dict[tuple, list]:
    events_by_session = defaultdict(list)
    open_sessions = {}
    for e in sorted(events, key=lambda e: e.change_time):
        db_login = e.db_id, normalize_login(e.login_name)
        start, end = open_sessions.get(db_login, (e.change_time, e.change_time))
        if e.change_time - end > timedelta(minutes=30):
            start = e.change_time
        open_sessions[db_login] = start, e.change_time
        events_by_session[*db_login, start].append(e)
    return events_by_session


def reference_excess_bits(
    events_by_session: dict[tuple, list], feature_fn
) -> dict[tuple, float]:
    distributions = {
        key: {
            value: n / len(events)
            for value, n in Counter(map(feature_fn, events)).items()
        }
        for key, events in events_by_session.items()
    }

    def cross_entropy(key) -> float:
        other_sessions = [
            distributions[other]
            for other in distributions
            if other != key and other[1] == key[1]
        ]
        bits = 0.0
        for value, frequency in distributions[key].items():
            fleet_prior = mean(
                session.get(value, 0.0) for session in distributions.values()
            )
            weight = (
                sum(session.get(value, 0) for session in other_sessions) + fleet_prior
            )
            bits -= frequency * math.log2(weight / (len(other_sessions) + 1))
        return bits

    cross_entropies = {key: cross_entropy(key) for key in distributions}
    return {
        key: max(
            bits
            - mean(s for other, s in cross_entropies.items() if other[1] == key[1]),
            0,
        )
        for key, bits in cross_entropies.items()
    }


def test_session_anomaly_scores_match_reference(awkward_events):
    features = {
        "hours": lambda e: e.change_time.hour // 3,
        "database": lambda e: e.db_id,
        "tool": lambda e: e.application_name or "",
        "operation": lambda e: e.operation,
    }
    events_by_session = reference_sessions(awkward_events.collect())
    scored_rows = sessions.score_session_anomalies(awkward_events).collect()
    for name, feature_fn in features.items():
        bits = {row[:3]: row[f"{name}_bits"] for row in scored_rows}
        assert bits == pytest.approx(
            reference_excess_bits(events_by_session, feature_fn), abs=1e-5
        )


def test_nighttime_drop_from_new_application_is_anomalous(make_fleet):
    normal_events = [
        event(day, minutes=day * MINUTES_PER_DAY + 600) for day in range(10)
    ]
    anomaly = event(
        99, "t", "DROP", 11 * MINUTES_PER_DAY + 180, application_name="shell"
    )
    scored_df = sessions.score_session_anomalies(
        ddl_events(make_fleet(trace_events=[*normal_events, anomaly]))
    )
    *normal_sessions, (score, start) = values(scored_df, "score", "session_start")
    assert start == anomaly["start_time"]
    assert score > 15
    assert {score for score, _ in normal_sessions} == {0}
