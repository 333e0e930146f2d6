"""Models that predict poll failures and future object changes.

Both are logistic regressions on a few discretized features. Training examples are aggregated into
a bounded table of weighted feature combinations regardless of input size, so fitting takes one
pass over the data, and scoring is a plain column expression.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    expr,
    isnull,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from schemaledger.analytics.poll_health import SOURCE_KEY, null_if_failed
from schemaledger.distributed.ordered import (
    count_preceding,
    max_preceding,
    previous,
    with_running_columns,
)
from schemaledger.distributed.scratch import materialize, materialize_with_metric
from schemaledger.functions.times import DAY, MINUTE, elapsed, timestamp_literal
from schemaledger.model import EVENT_ORDER, LOG_ORDER, OBJECT_KEY, TABLE


def _quantized_log(value: Column) -> Column:
    """Return the natural logarithm rounded to the nearest 0.25."""
    return F.round(log(value) * 4) / 4


def fit_probability_model(
    examples: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression for a boolean `label` and return its probability as a column expression."""
    feature_columns = [col(name).cast("double") for name in features]
    weighted_examples = examples.groupBy(
        array(*feature_columns).alias("values"), col(label).cast("int")
    ).count()
    # A pseudocount of 0.5 per class keeps the fit well-defined on empty or single-class input.
    prior = examples.sparkSession.range(2).select(
        lit([0.0] * len(feature_columns)), "id", lit(0.5)
    )
    # The aggregated data is small; one sorted partition fixes the summation order for a deterministic fit.
    training_data = (
        weighted_examples.union(prior)
        .toDF("values", "label", "weight")
        .repartition(1)
        .sortWithinPartitions("values", "label", "weight")
        .withColumn("features", array_to_vector("values"))
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5).fit(
        training_data
    )
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(feature_columns, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_run_failure_risk(run_log: DataFrame, cut: datetime) -> DataFrame:
    """Predict the failure probability of each run at or after `cut`, as of the run's start.

    The model is trained on runs before `cut`. Features use only the source's earlier runs: the
    last outcome, the current outage duration, the failure history and the time since the last run.
    """
    runs = with_running_columns(
        run_log.select("source_id", *LOG_ORDER, "is_success"),
        SOURCE_KEY,
        LOG_ORDER,
        runs=count_preceding(),
        failures=count_preceding(~col("is_success")),
        last_run=previous(struct("is_success", "update_time")),
        last_success_time=max_preceding(null_if_failed("update_time")),
    )

    def log_minutes(start: str, end: str) -> Column:
        return F.round(log1p(zeroifnull(elapsed(start, end, MINUTE))))

    features = {
        "is_new": isnull("last_run"),
        "is_failing": expr("last_run.is_success IS FALSE"),
        "never_succeeded": isnull("last_success_time"),
        "outage": log_minutes("last_success_time", "last_run.update_time"),
        "pause": log_minutes("last_run.update_time", "update_time"),
        "failure_odds": _quantized_log(expr("(failures + 1) / (runs - failures + 10)")),
    }
    labels = {
        "failed": ~col("is_success"),
        "is_past": col("update_time") < timestamp_literal(cut),
    }
    labeled_runs = runs.withColumns(features | labels)
    examples = materialize(
        labeled_runs.select("log_id", "source_id", *features, *labels)
    )
    probability = fit_probability_model(
        examples.filter("is_past"), list(features), "failed"
    )
    return examples.filter("NOT is_past").select(
        "log_id", "source_id", "failed", probability.alias("failure_probability")
    )


def predict_object_change_risk(
    events: DataFrame, cut: datetime, horizon_days: int = 7
) -> DataFrame:
    """Predict the probability that each object seen before `cut` changes in the next `horizon_days`.

    The model is trained on features as of one horizon before `cut`, labeled by whether the object
    changed between then and `cut`. Later events only populate `changed`, the evaluation label.
    """
    change_time = col("change_time")
    history_end = timestamp_literal(cut - timedelta(microseconds=1))
    age = when(
        change_time <= history_end, elapsed(change_time, history_end, DAY)
    ).otherwise(-1)
    last_event = F.max(struct(*EVENT_ORDER, "operation")).alias("last")
    daily_activity, max_age = materialize_with_metric(
        events.filter(change_time < timestamp_literal(cut + horizon_days * DAY))
        .groupBy(*OBJECT_KEY, age.alias("age"))
        .agg(count("*").alias("events"), last_event),
        F.max("age"),
    )
    observed_days = (max_age or 0) + 1
    features = ["event_rate", "day_rate", "idle_time", "is_dropped", "is_table"]
    training_data = _build_object_features(
        daily_activity, horizon_days, horizon_days, observed_days
    )
    probability = fit_probability_model(training_data, features, "changed").alias(
        "change_probability"
    )
    scoring_data = _build_object_features(
        daily_activity, 0, horizon_days, observed_days
    )
    return scoring_data.select(*OBJECT_KEY, "past_events", "changed", probability)


def _build_object_features(
    daily_activity: DataFrame, offset_days: int, horizon_days: int, observed_days: int
) -> DataFrame:
    """Build each object's features and `changed` label as of `offset_days` before the cutoff.

    Counts are normalized to daily rates so they are comparable across histories of different lengths.
    """
    age = col("age") - offset_days
    is_past = age >= 0
    past_events = F.sum(when(is_past, col("events")))
    history_days = max(observed_days - offset_days, 1)
    return (
        daily_activity.groupBy(*OBJECT_KEY)
        .agg(
            past_events.alias("past_events"),
            bool_or(age.between(-horizon_days, -1)).alias("changed"),
            _quantized_log(past_events / history_days).alias("event_rate"),
            _quantized_log(count_if(is_past) / history_days).alias("day_rate"),
            _quantized_log(F.min(when(is_past, age)) + 1).alias("idle_time"),
            (F.max(when(is_past, col("last")))["operation"] == "DROP").alias(
                "is_dropped"
            ),
            (col("object_type") == TABLE).alias("is_table"),
        )
        .dropna(subset="past_events")
    )
