"""Globally ordered row numbering without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from schemaledger.distributed.scratch import materialize
from schemaledger.functions import ColumnOrName

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_ordered_id(
    df: DataFrame, order_by: Sequence[ColumnOrName], id_col: str
) -> DataFrame:
    """Add a non-consecutive id that increases with `order_by`. Materialize before reusing it."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(id_col, monotonically_increasing_id())


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], id_col: str
) -> DataFrame:
    """Add a 0-based row number by `order_by`. `df` is scanned twice, so materialize it first."""
    indexed_df = materialize(with_ordered_id(df, order_by, id_col))
    partition_id = shiftright(id_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    prefix_sums = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offsets = expr(f"array({', '.join(f'{offset}L' for offset in prefix_sums)})")
    return indexed_df.withColumn(
        id_col, offsets[partition_id] + col(id_col) % 2**_ROW_BITS
    )
