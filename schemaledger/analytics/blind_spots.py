"""Detect changes that polling-based capture misses, delays or misreports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from schemaledger.distributed.joins import lookup_join
from schemaledger.distributed.ordered import (
    following,
    max_preceding,
    min_preceding,
    with_later_facts,
    with_running_columns,
)
from schemaledger.distributed.scratch import materialize
from schemaledger.functions.times import MILLISECOND, elapsed
from schemaledger.model import (
    COMMIT,
    EVENT_ORDER,
    OBJECT_ID,
    OBJECT_KEY,
    ROLLBACK,
    TABLE,
    TRACKED_TYPES,
    TRANSACTION_KEY,
)
from schemaledger.operators import changes, runs
from schemaledger.operators.events import filter_ddl_records
from schemaledger.sources.fleet import Fleet

# Polls are replicated per database only if at most this many databases share the source ID.
_MAX_POLL_COPIES = 8


def find_dropped_tables(events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Find changed tables whose name is no longer in the catalog, and who last dropped them."""
    drop_event = when(col("operation") == "DROP", struct(*EVENT_ORDER, "login_name"))
    tables = changes.roll_up(
        events.filter(col("object_type") == TABLE), F.max(drop_event).alias("drop")
    )
    return tables.join(baseline, OBJECT_KEY, "left_anti").selectExpr(
        "db_id",
        "name_key",
        "object_name",
        "last_change_time",
        "last_operation",
        "drop.change_time AS dropped_at",
        "drop.login_name AS dropped_by",
    )


def find_script_gaps(
    events: DataFrame, baseline: DataFrame, readable_modules: DataFrame
) -> DataFrame:
    """Find changed modules whose script would contain only a header, and report the cause."""
    modules = changes.roll_up(events.filter(col("object_type") != TABLE))
    unreadable = lookup_join(
        changes.with_live_ids(modules, baseline),
        readable_modules,
        OBJECT_ID,
        "left_anti",
    )
    cause = (
        when(isnull("live_object_id"), "not_in_catalog")
        .when(col("object_type") == "TT", "table_type")
        .when(~equal_null("object_id", "live_object_id"), "stale_id")
        .otherwise("no_text")
    )
    return unreadable.select(
        *OBJECT_KEY, "object_id", "live_object_id", cause.alias("cause")
    )


def find_trace_catalog_mismatches(events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Find objects whose latest event contradicts the catalog, indicating a lost event or a rename."""
    last_id = (
        F.max(struct(*EVENT_ORDER, "object_id")).getField("object_id").alias("last_id")
    )
    latest = changes.with_live_ids(changes.roll_up(events, last_id), baseline)
    is_dropped = col("last_operation") == "DROP"
    mismatches = latest.filter(is_dropped == isnotnull("live_object_id"))
    current_names = baseline.selectExpr(
        "db_id", "object_type", "object_id AS last_id", "object_name AS current_name"
    )
    finding = (
        when(is_dropped, "dropped_but_present")
        .when(isnotnull("current_name"), "renamed")
        .otherwise("vanished")
    )
    return lookup_join(
        mismatches, current_names, ["db_id", "object_type", "last_id"]
    ).select(
        *OBJECT_KEY,
        "last_operation",
        "last_change_time",
        finding.alias("finding"),
        when(~is_dropped, col("current_name")).alias("current_name"),
    )


def find_uncommitted_changes(events: DataFrame, trace: DataFrame) -> DataFrame:
    """Return distinct events whose transaction was rolled back or has no recorded end."""
    rollback_time = when(col("event_subclass") == ROLLBACK, col("start_time"))
    ended_transactions = (
        filter_ddl_records(trace, COMMIT, ROLLBACK)
        .groupBy(*TRANSACTION_KEY)
        .agg(F.min(rollback_time).alias("rollback_time"), lit(True).alias("ended"))
    )
    outcome = when(isnull("ended"), "open").when(
        isnotnull("rollback_time"), "rolled_back"
    )
    return (
        lookup_join(
            events.filter(isnotnull("transaction_id")),
            ended_transactions,
            TRANSACTION_KEY,
        )
        .filter(outcome.isNotNull())
        .select(
            "event_seq",
            *TRANSACTION_KEY,
            "name_key",
            "object_type",
            "operation",
            "change_time",
            outcome.alias("outcome"),
            "rollback_time",
        )
        .distinct()
    )


def late_events(events: DataFrame) -> DataFrame:
    """Find events at or behind their database's high-water mark, which a checkpoint may have skipped."""
    arrivals = materialize(events.select("event_seq", *OBJECT_KEY, "change_time"))
    return (
        with_running_columns(
            arrivals,
            ["db_id"],
            ["event_seq"],
            high_water_time=max_preceding("change_time"),
        )
        .filter("change_time <= high_water_time")
        .withColumn(
            "lateness_ms", elapsed("change_time", "high_water_time", MILLISECOND)
        )
    )


def with_polled_at(
    events: DataFrame, settings: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Add `polled_at`, the time of the database's first successful poll at or after each event.

    Source IDs are entered manually, so any number of databases can share one. For high-fanout IDs,
    events are matched to polls by source ID to avoid replicating the polls for every database.
    """

    def with_next_poll(
        df: DataFrame, polls: DataFrame, join_key: str, output_col: str
    ) -> DataFrame:
        is_poll = isnull("event_seq")
        aggs = {output_col: min_preceding(when(is_poll, col("change_time")))}
        poll_times = polls.selectExpr(join_key, "update_time AS change_time")
        return with_later_facts(
            df, poll_times, [join_key], "change_time", inclusive=True, **aggs
        )

    polls = run_log.filter("is_success")
    source_db_pairs = settings.select("source_id", "db_id").dropna().distinct()
    high_fanout_sources = (
        source_db_pairs.groupBy("source_id")
        .count()
        .filter(col("count") > _MAX_POLL_COPIES)
    )

    low_fanout_pairs = lookup_join(
        source_db_pairs, high_fanout_sources, ["source_id"], "left_anti"
    )
    db_polls = lookup_join(polls, low_fanout_pairs, ["source_id"], "inner")
    polled = with_next_poll(events, db_polls, "db_id", "polled_at")
    if high_fanout_sources.isEmpty():
        return polled

    high_fanout_pairs = lookup_join(
        source_db_pairs, high_fanout_sources, ["source_id"], "left_semi"
    )
    high_fanout_events = lookup_join(
        events.select("db_id", *EVENT_ORDER), high_fanout_pairs, ["db_id"], "inner"
    )
    shared_polls = (
        with_next_poll(high_fanout_events, polls, "source_id", "shared_poll")
        .groupBy("event_seq")
        .agg(F.min("shared_poll").alias("shared_poll"))
    )
    joined = polled.join(shared_polls, "event_seq", "left")
    return joined.withColumn("polled_at", least("polled_at", "shared_poll")).drop(
        "shared_poll"
    )


def capture_lag(
    events: DataFrame, settings: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Compute the lag from each event to the next successful poll, or null if there is none yet."""
    polled = with_polled_at(
        events.select("event_seq", "db_id", "change_time"), settings, run_log
    )
    return polled.withColumn("lag_ms", elapsed("change_time", "polled_at", MILLISECOND))


def lost_versions(
    events: DataFrame, settings: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Find objects with versions that were overwritten before a poll could capture them."""
    history = materialize(events.select(*OBJECT_KEY, *EVENT_ORDER, "operation"))
    versions = with_running_columns(
        history, OBJECT_KEY, EVENT_ORDER, replaced_at=following("change_time")
    ).filter("operation != 'DROP'")
    is_lost = col("replaced_at") <= coalesce("polled_at", "replaced_at")
    return (
        with_polled_at(versions, settings, run_log)
        .groupBy(*OBJECT_KEY)
        .agg(
            count("*").alias("version_count"),
            count_if(is_lost).alias("lost_count"),
            F.max(when(is_lost, col("change_time"))).alias("last_lost_time"),
        )
        .filter("lost_count > 0")
    )


def find_coverage_gaps(fleet: Fleet, now: datetime) -> DataFrame:
    """Find databases whose changes are not reaching version control, and count the objects at risk."""
    source_status = fleet.settings.groupBy("db_id").agg(
        bool_or("is_enabled").alias("any_enabled"),
        bool_or(col("is_enabled") & (runs.first_run_flag(now) == 0)).alias("any_fresh"),
        F.max("last_success_time").alias("last_success_time"),
    )
    object_counts = fleet.objects_of_type(*TRACKED_TYPES).groupBy("db_id").count()
    reason = (
        when(~col("trace_enabled"), "tracing_off")
        .when(isnull("any_enabled"), "no_source")
        .when(~col("any_enabled"), "all_disabled")
        .when(~col("any_fresh"), "stale")
    )
    return (
        fleet.databases.join(source_status, "db_id", "left")
        .filter(reason.isNotNull())
        .join(object_counts, "db_id", "left")
        .select(
            "db_id",
            "db_name",
            "server_name",
            reason.alias("reason"),
            "last_success_time",
            zeroifnull("count").alias("object_count"),
        )
    )
