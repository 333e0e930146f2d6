"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage in iterative jobs, allows column
pruning downstream, and gives the optimizer an accurate size before it chooses a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from schemaledger.session import defaulting_to
from schemaledger.sources import files

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
LOW_DISK_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Without this, a write's shuffle files stay on the executors until a later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory; only local mode falls back to the temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_application_dir(context: SparkContext, parent: str) -> str:
    """Return this application's scratch directory, which is deleted on exit."""
    app_dir = f"{parent}/schemaledger-{uuid.uuid4().hex}"
    file_system, path = files.resolve_path(context, app_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return app_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is deleted when the current scope or application ends."""
    parent = _current_scope.get() or _get_application_dir(
        spark.sparkContext, get_shared_dir(spark)
    )
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch data on exit, so that it does not accumulate in a long-running job."""
    scope_dir = new_scratch_path(spark)
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        file_system, path = files.resolve_path(spark, scope_dir)
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that reads from it."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete the intermediate scratch tables it created."""
    output_path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(build_df(), output_path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute one aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    return materialize_with_metric(rows, count("*"))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with defaulting_to(rows.sparkSession, LOW_DISK_WRITE_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
