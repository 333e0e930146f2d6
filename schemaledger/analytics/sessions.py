"""Sessionize change events by login and database, with a 30-minute inactivity timeout.

Events are first pre-aggregated into 30-minute time buckets, since a session cannot time out within
a bucket. Only these aggregates are sorted, so even the busiest login sorts at most 48 rows per day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    hour,
    lit,
    log2,
    struct,
    when,
)

from schemaledger.distributed.joins import lookup_join
from schemaledger.distributed.scratch import materialize, materialize_with_metric
from schemaledger.functions.names import login_key
from schemaledger.functions.times import time_bucket
from schemaledger.model import FLEET_OBJECT_KEY

SESSION_GAP = timedelta(minutes=30)
SESSION_PARTITION_KEY = ["db_id", "login_key"]
SESSION_KEY = [*SESSION_PARTITION_KEY, "session_start"]

_HOURS_PER_BAND = 3
# Weight, in sessions, of the fleet-wide prior used to smooth each login's behavior profile.
_FLEET_PRIOR_SESSIONS = 1.0


def _session_aggregates() -> dict[str, Column]:
    return {
        "session_end": F.max("session_end"),
        "event_count": F.sum("event_count"),
        "drop_count": F.sum("drop_count"),
    }


def _assign_time_slots(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {"login_key": login_key(), "slot": time_bucket("change_time", SESSION_GAP)}
    )


def spans(events: DataFrame) -> DataFrame:
    """Aggregate events into one partial session per database, login and 30-minute `slot`."""
    return (
        _assign_time_slots(events)
        .groupBy(*SESSION_PARTITION_KEY, "slot")
        .agg(
            F.min("change_time").alias("session_start"),
            F.max("change_time").alias("session_end"),
            count("*").alias("event_count"),
            count_if(col("operation") == "DROP").alias("drop_count"),
        )
    )


def _propagate_session_start(partial_sessions: DataFrame) -> DataFrame:
    """Set each partial session's `session_start` to the start of the full session it belongs to."""
    time_window = Window.partitionBy(*SESSION_PARTITION_KEY).orderBy(
        "session_start", "session_end"
    )
    previous_end = F.max("session_end").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("session_start")
    new_session_start = when(
        previous_end.isNull() | (start - previous_end > SESSION_GAP), start
    )
    with_boundaries = partial_sessions.withColumn("opening", new_session_start)
    return with_boundaries.withColumn(
        "session_start", F.max("opening").over(time_window)
    ).drop("opening")


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions into full ones. Inputs may overlap in time but must not share events."""
    aggregates = (agg.alias(name) for name, agg in _session_aggregates().items())
    return (
        _propagate_session_start(partial_sessions)
        .groupBy(*SESSION_KEY)
        .agg(*aggregates)
    )


def sessionize_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return each event's time, operation and given columns, with its session key and totals."""
    selected_events = materialize(
        events.select("db_id", "login_name", "change_time", "operation", *columns)
    )
    session_window = Window.partitionBy(*SESSION_KEY)
    totals = {
        name: agg.over(session_window) for name, agg in _session_aggregates().items()
    }
    slots = _propagate_session_start(spans(selected_events)).withColumns(totals)
    return lookup_join(
        _assign_time_slots(selected_events),
        slots,
        [*SESSION_PARTITION_KEY, "slot"],
        "inner",
    )


def deployment_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session, the natural unit for a commit or a release review."""
    return (
        sessionize_events(events, *FLEET_OBJECT_KEY)
        .groupBy(*SESSION_KEY, *_session_aggregates())
        .agg(count_distinct(*FLEET_OBJECT_KEY).alias("object_count"))
        .select(
            *SESSION_KEY, "session_end", "event_count", "object_count", "drop_count"
        )
    )


def _behavior_features() -> dict[str, Column]:
    return {
        "hours": floor(hour("change_time") / _HOURS_PER_BAND).cast("string"),
        "database": col("db_id").cast("string"),
        "tool": coalesce("application_name", lit("")),
        "operation": col("operation"),
    }


def score_session_anomalies(events: DataFrame) -> DataFrame:
    """Score each session by its deviation from the login's baseline behavior, for security review.

    Each feature's `_bits` column is the session's surprisal in excess of the login's average; each
    bit halves the likelihood. `score` is their sum and `main_reason` names the largest contributor.
    A login whose behavior normally varies is therefore not flagged for that variation, and one with
    no `other_sessions` has no baseline and scores 0.
    """
    features = list(_behavior_features())
    surprisal = materialize(
        _compute_surprisal(sessionize_events(events, "application_name"))
    )
    baseline = surprisal.groupBy("login_key").agg(
        *(avg(name).alias(f"usual_{name}") for name in features)
    )
    excess_bits = {
        name: F.round(greatest(col(name) - col(f"usual_{name}"), lit(0.0)), 6)
        for name in features
    }
    top_feature = greatest(
        *(
            struct(bits.alias("bits"), lit(name).alias("habit"))
            for name, bits in excess_bits.items()
        )
    )
    return lookup_join(surprisal, baseline, ["login_key"], "inner").select(
        *SESSION_KEY,
        "session_end",
        "event_count",
        "other_sessions",
        *(bits.alias(f"{name}_bits") for name, bits in excess_bits.items()),
        sum(excess_bits.values()).alias("score"),
        when(top_feature["bits"] > 0, top_feature["habit"]).alias("main_reason"),
    )


def _compute_surprisal(events: DataFrame) -> DataFrame:
    """Compute the mean -log2 probability of events per session and feature, given the login's other
    sessions. Sessions are weighted equally, so one very large session cannot dominate the baseline.
    """
    features = _behavior_features()
    feature_key = ["habit", "value"]
    session_columns = [*SESSION_KEY, "session_end", "event_count"]
    # A session belongs to one database, so it has exactly one row for that feature.
    session_count_expr = count_if(col("habit") == "database")
    shares, session_count = materialize_with_metric(
        events.withColumns(features)
        .unpivot(session_columns, list(features), *feature_key)
        .groupBy(*session_columns, *feature_key)
        .agg((count("*") / col("event_count")).alias("share")),
        session_count_expr,
    )

    login_weights = shares.groupBy("login_key", *feature_key).agg(
        F.sum("share").alias("login_weight")
    )
    fleet_weights = login_weights.groupBy(*feature_key).agg(
        F.sum("login_weight").alias("fleet_weight")
    )
    other_session_counts = shares.groupBy("login_key").agg(
        (session_count_expr - 1).alias("other_sessions")
    )
    profiles = lookup_join(
        lookup_join(login_weights, fleet_weights, feature_key, "inner"),
        other_session_counts,
        ["login_key"],
        "inner",
    )

    leave_one_out_weight = greatest(col("login_weight") - col("share"), lit(0.0))
    prior = _FLEET_PRIOR_SESSIONS * col("fleet_weight") / max(session_count, 1)
    probability = (leave_one_out_weight + prior) / (
        col("other_sessions") + _FLEET_PRIOR_SESSIONS
    )
    bits = -col("share") * log2(probability)
    return (
        lookup_join(shares, profiles, ["login_key", *feature_key], "inner")
        .groupBy(*session_columns, "other_sessions")
        .agg(
            *(F.sum(when(col("habit") == name, bits)).alias(name) for name in features)
        )
    )
