"""Spark session defaults and the configuration that controls task sizing."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

GROUP_LIMIT_SETTING = "spark.schemaledger.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000
# Aggregate rows already partitioned and sorted by the grouping key in one pass, with no extra sort.
SORT_AGGREGATE_CONF = {"spark.sql.execution.replaceHashWithSortAgg": "true"}

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Recording a Python call site for every expression doubles the time to build a large plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Any other session with AQE enabled also works."""
    conf = (
        SparkConf()
        .setAppName("schemaledger")
        .setAll((_DEFAULT_CONF | (settings or {})).items())
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def defaulting_to(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply config defaults without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows a group can have before it is split across tasks."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))
