"""Change activity across the fleet: authors, volumes and anomalies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schemaledger.analytics import activity, co_change, risk, sessions
from schemaledger.analytics import login_clusters as clustering
from schemaledger.distributed.scratch import new_scratch_path
from schemaledger.operators.events import ddl_events, get_delivered_events
from schemaledger.sources.commits import publish
from schemaledger.sources.fleet import Fleet


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ddl_events(Fleet.open(spark, data_dir))


def deployment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize changes by login and database."""
    return sessions.deployment_sessions(_events(spark, data_dir))


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sessions by deviation from the login's usual hours, databases, tools and activity."""
    return sessions.score_session_anomalies(_events(spark, data_dir))


def change_activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate change volume by day, object type and operation, with all subtotals."""
    return activity.build_change_activity_cube(_events(spark, data_dir))


def most_changed_objects(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the most frequently changed objects in each database."""
    return activity.most_changed_objects(_events(spark, data_dir), top)


def login_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each login changed and with which application, for access reviews."""
    return activity.summarize_login_activity(_events(spark, data_dir))


def change_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a database's change volume spiked relative to the preceding week."""
    return activity.change_spikes(_events(spark, data_dir))


def frequent_object_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the object names with the most change events, as candidates for an ignore list."""
    return activity.find_frequent_object_names(_events(spark, data_dir))


def active_object_estimates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct objects changed per day and week."""
    summaries = activity.daily_summaries(_events(spark, data_dir))
    stored_summaries = publish(
        summaries, f"{out or new_scratch_path(spark)}/daily_summaries"
    )
    return activity.estimate_weekly_distinct_counts(stored_summaries)


def login_clusters(spark: SparkSession, data_dir: str, clusters: int = 4) -> DataFrame:
    """Cluster logins by their change patterns."""
    return clustering.cluster_logins(_events(spark, data_dir), clusters)


def co_change_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that change together, to warn when a release changes one without the other."""
    return co_change.co_change_rules(get_delivered_events(Fleet.open(spark, data_dir)))


def object_change_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 1, 24)
) -> DataFrame:
    """Predict the probability that each object changes again in the week after `cutoff`."""
    return risk.predict_object_change_risk(_events(spark, data_dir), cutoff)
