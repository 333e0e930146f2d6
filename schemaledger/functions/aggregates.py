"""Deterministic aggregates whose results do not depend on input row order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    sort_array,
    struct,
    when,
)

from schemaledger.functions import ColumnOrName, as_column


def collect_ordered(value: ColumnOrName, order_by: Sequence[str]) -> Column:
    """Collect a group's values, including nulls, into an array sorted by ascending `order_by`."""
    entries = collect_list(struct(*order_by, as_column(value).alias("value")))
    return sort_array(entries).getField("value")


def concat_ordered(
    text: ColumnOrName, order_by: Sequence[str], separator: str = ""
) -> Column:
    """Concatenate a group's strings in ascending `order_by` order; return null if any is null."""
    return when(
        count(text) == count("*"),
        array_join(collect_ordered(text, order_by), separator),
    )


def max_by_weight(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the non-null value with the highest weight, breaking ties by the smallest value."""
    value = as_column(value)
    sort_key = struct((-as_column(weight)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key)).getField("value")
