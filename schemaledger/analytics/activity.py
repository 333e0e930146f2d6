"""Change activity metrics for the fleet, by date, database, object and login."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    nullif,
    row_number,
    sequence,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from schemaledger.distributed.ordered import previous, with_running_columns
from schemaledger.distributed.scratch import materialize, materialize_with_metric
from schemaledger.functions.aggregates import max_by_weight
from schemaledger.functions.names import fold, login_key
from schemaledger.functions.times import date_of
from schemaledger.model import EVENT_ORDER, FLEET_OBJECT_KEY, OBJECT_KEY

DAYS_PER_WEEK = 7
# 2^14 registers give a standard error of 0.8% in at most 8 kB.
_SKETCH_PRECISION = 14


def build_change_activity_cube(events: DataFrame) -> DataFrame:
    """Return exact event, object and database counts by day, type and operation, with subtotals.

    A plain cube with two distinct counts would expand each event into 24 rows. Instead, aggregate
    by object and then by database, adding each subtotal as late as possible.
    """

    def with_subtotal(df: DataFrame, dimension: str) -> DataFrame:
        return df.withColumn(dimension, explode(array(dimension, lit("ALL"))))

    dimensions = ["change_day", "object_type", "operation"]
    sum_exprs = [F.sum(name).alias(name) for name in ("event_count", "object_count")]
    dated_events = events.withColumn(
        "change_day", date_of("change_time").cast("string")
    )
    object_counts = (
        with_subtotal(with_subtotal(dated_events, "change_day"), "operation")
        .groupBy(*dimensions, "db_id", "name_key")
        .agg(count("*").alias("event_count"), lit(1).alias("object_count"))
    )
    db_counts = (
        with_subtotal(object_counts, "object_type")
        .groupBy(*dimensions, "db_id")
        .agg(*sum_exprs)
    )
    return db_counts.groupBy(*dimensions).agg(*sum_exprs, count("*").alias("db_count"))


def most_changed_objects(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequently changed objects per database, with login and rebuild counts."""
    history = materialize(
        events.select(*OBJECT_KEY, *EVENT_ORDER, "operation", login_key())
    )
    is_rebuild = expr("before = 'DROP' AND operation = 'CREATE'")
    object_stats = (
        with_running_columns(
            history, OBJECT_KEY, EVENT_ORDER, before=previous("operation")
        )
        .groupBy(*OBJECT_KEY)
        .agg(
            count("*").alias("event_count"),
            count_distinct(nullif("login_key", lit(""))).alias("login_count"),
            count_if(is_rebuild).alias("rebuild_count"),
        )
    )
    db_totals = history.groupBy("db_id").agg(count("*").alias("db_events"))
    # Spark applies the rank limit within each task before shuffling objects by database.
    rank_window = Window.partitionBy("db_id").orderBy(
        desc("event_count"), *FLEET_OBJECT_KEY
    )
    return (
        object_stats.withColumn("churn_rank", row_number().over(rank_window))
        .filter(col("churn_rank") <= top_n)
        .join(db_totals, "db_id")
        .selectExpr(
            "db_id",
            "churn_rank",
            *FLEET_OBJECT_KEY,
            "event_count",
            "login_count",
            "rebuild_count",
            "event_count / db_events AS db_share",
        )
    )


def summarize_login_activity(events: DataFrame) -> DataFrame:
    """Summarize each login's changes across the fleet, including its most used application."""
    changes = materialize(
        events.select(
            login_key(), *OBJECT_KEY, "operation", "change_time", "application_name"
        )
    )
    count_cols = {f"{name.lower()}_count": name for name in ("CREATE", "ALTER", "DROP")}

    def build_rollup_aggs(*extra_aggs: Column) -> list[Column]:
        return [
            *(F.sum(name).alias(name) for name in count_cols),
            *extra_aggs,
            F.sum("object_count").alias("object_count"),
            F.min("first_change_time").alias("first_change_time"),
            F.max("last_change_time").alias("last_change_time"),
        ]

    object_stats = changes.groupBy("login_key", *OBJECT_KEY).agg(
        *(
            count_if(col("operation") == operation).alias(name)
            for name, operation in count_cols.items()
        ),
        lit(1).alias("object_count"),
        F.min("change_time").alias("first_change_time"),
        F.max("change_time").alias("last_change_time"),
    )
    db_stats = object_stats.groupBy("login_key", "db_id").agg(*build_rollup_aggs())
    login_stats = db_stats.groupBy("login_key").agg(
        *build_rollup_aggs(count("*").alias("db_count"))
    )
    main_applications = (
        changes.groupBy("login_key", "application_name")
        .count()
        .groupBy("login_key")
        .agg(max_by_weight("application_name", "count").alias("main_application"))
    )
    return login_stats.join(main_applications, "login_key")


def change_spikes(
    events: DataFrame, min_events: int = 10, factor: int = 3
) -> DataFrame:
    """Find days when a database's event count exceeds `factor` times its daily average over the
    previous week. The first week of the trace is excluded because it has no baseline.
    """
    daily_counts, first_day = materialize_with_metric(
        events.groupBy(
            "db_id", date_of("change_time").alias("change_date"), login_key()
        )
        .count()
        .groupBy("db_id", "change_date")
        .agg(
            F.sum("count").alias("event_count"),
            max_by_weight("login_key", "count").alias("top_login"),
        )
        .withColumn("day", unix_date("change_date")),
        F.min("day"),
    )
    prior_week_window = (
        Window.partitionBy("db_id").orderBy("day").rangeBetween(-DAYS_PER_WEEK, -1)
    )
    event_count = col("event_count")
    return (
        daily_counts.withColumn(
            "previous_count", zeroifnull(F.sum(event_count).over(prior_week_window))
        )
        .filter(col("day") - DAYS_PER_WEEK >= lit(first_day))
        .filter(
            (event_count >= min_events)
            & (DAYS_PER_WEEK * event_count > factor * col("previous_count"))
        )
        .select("db_id", "change_date", "event_count", "previous_count", "top_login")
    )


def find_frequent_object_names(
    events: DataFrame, support_denominator: int = 250
) -> DataFrame:
    """Find object names that account for at least `1 / support_denominator` of all events.

    These are candidates for an ignore list. Counts are partially aggregated before the shuffle, so
    no approximation is needed and `event_estimate` is exact.
    """
    counts = events.groupBy(*FLEET_OBJECT_KEY).agg(count("*").alias("event_estimate"))
    counts, total_events = materialize_with_metric(counts, F.sum("event_estimate"))
    return counts.withColumn("total_events", lit(total_events).cast("long")).filter(
        col("event_estimate") * support_denominator >= col("total_events")
    )


def daily_summaries(events: DataFrame) -> DataFrame:
    """Return daily event counts with HyperLogLog sketches of objects and logins."""
    login_hash = when(isnotnull("login_name"), xxhash64(fold("login_name")))
    return events.groupBy(date_of("change_time").alias("change_date")).agg(
        count("*").alias("event_count"),
        hll_sketch_agg(xxhash64(*OBJECT_KEY), _SKETCH_PRECISION).alias("objects"),
        hll_sketch_agg(login_hash, _SKETCH_PRECISION).alias("logins"),
    )


def estimate_distinct_count(sketch_col: str) -> Column:
    """Return an aggregate estimating distinct `objects` or `logins` over `daily_summaries` rows."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def estimate_weekly_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct objects per day, and distinct objects and logins over a rolling 7-day window."""
    window_end_dates = sequence(
        "change_date", date_add("change_date", DAYS_PER_WEEK - 1)
    )
    weekly_counts = (
        summaries.withColumn("change_date", explode(window_end_dates))
        .groupBy("change_date")
        .agg(
            estimate_distinct_count("objects").alias("week_objects"),
            estimate_distinct_count("logins").alias("week_logins"),
        )
    )
    day_objects = hll_sketch_estimate("objects").alias("day_objects")
    return summaries.select("change_date", "event_count", day_objects).join(
        weekly_counts, "change_date"
    )
