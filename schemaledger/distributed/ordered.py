"""Skew-tolerant window functions over ordered groups of any size.

A plain window sorts each group in one task. Here the few hot keys too large for that are range
partitioned into consecutive slices. Each slice is aggregated to one row, a window over those rows
computes each slice's carry-over from the others, and that is combined with a window within the slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from schemaledger.distributed.hot_keys import find_hot_key_hashes
from schemaledger.distributed.scratch import materialize
from schemaledger.functions import ColumnOrName, as_column
from schemaledger.functions.times import MICROSECOND, time_bucket
from schemaledger.session import get_shuffle_partitions


@dataclass(frozen=True)
class RunningColumn:
    """A window computation over an ordered group that can be evaluated slice by slice."""

    value: Column
    # (value, window) -> the result; applied to the rows of a slice and to the slices of a group.
    over: Callable[[Column, WindowSpec], Column]
    # (value, sort key) -> an aggregate that summarizes a whole slice.
    summary: Callable[[Column, Column], Column]
    # (result within the slice, result over the other slices) -> the row's result.
    combine: Callable[[Column, Column], Column]


def _aggregate_preceding(
    value: ColumnOrName, agg_func: Callable, combine: Callable
) -> RunningColumn:
    def over(column: Column, window: WindowSpec) -> Column:
        return agg_func(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return RunningColumn(
        as_column(value), over, lambda column, _: agg_func(column), combine
    )


def _adjacent_value(
    value: ColumnOrName, offset_func: Callable, boundary_agg: Callable
) -> RunningColumn:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    return RunningColumn(
        struct(as_column(value).alias("value")),
        lambda column, window: offset_func(column).over(window),
        boundary_agg,
        lambda local, carry: coalesce(local, carry).getField("value"),
    )


def sum_preceding(value: ColumnOrName) -> RunningColumn:
    """Return the sum over all preceding rows, or 0 if there are none."""
    return _aggregate_preceding(
        value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def count_preceding(condition: Column | None = None) -> RunningColumn:
    """Count the preceding rows, optionally only those that match `condition`."""
    return sum_preceding(lit(1) if condition is None else condition.cast("int"))


def max_preceding(value: ColumnOrName) -> RunningColumn:
    """Return the maximum over all preceding rows."""
    return _aggregate_preceding(value, F.max, greatest)


def min_preceding(value: ColumnOrName) -> RunningColumn:
    """Return the minimum over all preceding rows."""
    return _aggregate_preceding(value, F.min, least)


def previous(value: ColumnOrName) -> RunningColumn:
    """Return the value from the previous row, like `lag`."""
    return _adjacent_value(value, lag, max_by)


def following(value: ColumnOrName) -> RunningColumn:
    """Return the value from the next row, like `lead`."""
    return _adjacent_value(value, lead, min_by)


def with_running_columns(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], **columns: RunningColumn
) -> DataFrame:
    """Add running columns, partitioned by `by` and sorted by ascending `order_by`, which must not tie.

    Detects hot keys eagerly and reads `df` again later, so materialize an expensive input first.
    """
    hot_hashes = find_hot_key_hashes(df, by)
    if not hot_hashes:
        return _compute_running_by_group(df, by, order_by, columns)
    is_hot = xxhash64(*by).isin(hot_hashes)
    non_skewed_df = _compute_running_by_group(df.filter(~is_hot), by, order_by, columns)
    return non_skewed_df.unionByName(
        _compute_running_by_slice(df.filter(is_hot), by, order_by, columns)
    )


def _compute_running_by_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, RunningColumn],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    null_carry = lit(None)
    return df.withColumns(
        {
            name: spec.combine(spec.over(spec.value, window), null_carry)
            for name, spec in columns.items()
        }
    )


def _compute_running_by_slice(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, RunningColumn],
) -> DataFrame:
    # Range boundaries are nondeterministic, so materialize to keep the slice ids stable.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionByRange(num_partitions, *by, *order_by)
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
    slice_key = ["_slice", *by]

    sort_key = struct(*order_by)
    summary_df = sliced_df.groupBy(*slice_key).agg(
        *(
            spec.summary(spec.value, sort_key).alias(name)
            for name, spec in columns.items()
        )
    )
    summary_window = Window.partitionBy(*by).orderBy("_slice")
    carry_cols = [
        spec.over(col(name), summary_window).alias(name)
        for name, spec in columns.items()
    ]
    carry_df = summary_df.select(
        struct(*slice_key).alias("_heir"), struct(*carry_cols).alias("_carried")
    )

    local_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    local_cols = {
        name: spec.over(spec.value, local_window) for name, spec in columns.items()
    }
    carry = col("_carried")
    combined_cols = {
        name: spec.combine(col(name), carry[name]) for name, spec in columns.items()
    }
    return (
        sliced_df.repartitionById(num_partitions, "_slice")
        .withColumns(local_cols)
        # Safe to broadcast: one row per range plus one per hot key, under twice the partition count.
        .join(broadcast(carry_df), struct(*slice_key) == col("_heir"))
        .withColumns(combined_cols)
        .drop("_slice", "_heir", "_carried")
    )


def with_later_facts(
    marks: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    time: str,
    *,
    inclusive: bool = False,
    **columns: RunningColumn,
) -> DataFrame:
    """For each row of `marks`, add aggregates over the `facts` in its group with a later `time`.

    An inequality join would pair every mark with every later fact. Instead both inputs are unioned
    and sorted from newest to oldest, so that `sum_preceding`, `min_preceding` and `max_preceding`
    cover exactly the later facts. `inclusive` also includes facts with the same time as the mark.
    A null time sorts as the oldest, and a mark with a null time aggregates over every fact.
    """
    union_df = marks.withColumn("_is_mark", lit(True)).unionByName(
        facts, allowMissingColumns=True
    )
    mark_rank = when(lit(inclusive) | isnull(time), 1).otherwise(-1)
    sort_cols = {
        "_age": coalesce(-time_bucket(time, MICROSECOND), lit(1)),
        "_rank": when(col("_is_mark"), mark_rank).otherwise(0),
        "_spread": xxhash64(*union_df.columns),
    }
    result_df = with_running_columns(
        materialize(union_df).withColumns(sort_cols), by, list(sort_cols), **columns
    )
    return result_df.filter("_is_mark").select(*marks.columns, *columns)


def deduplicate_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are exact duplicates.

    `dropDuplicates` does the same, but as an aggregate that buffers every column, which takes about
    twice as long. This version also removes duplicates map-side, before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(key_cols[0]))
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")
