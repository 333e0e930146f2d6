"""Skew-tolerant equi-joins, and broadcast joins for tables with a bounded or known row count.

For all other joins, Spark broadcasts a side it estimates to be under
`spark.sql.autoBroadcastJoinThreshold`, and shuffles both sides otherwise.
"""

from collections.abc import Iterable, Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from schemaledger.distributed.hot_keys import find_hot_key_hashes
from schemaledger.functions import ColumnOrName
from schemaledger.session import get_shuffle_partitions

BROADCAST_ROWS = 1_000_000
# Iterative jobs keep several broadcasts in memory at once, so each has to be smaller.
_MAX_CONCURRENT_BROADCASTS = 4
GRID_BLOCK_ROWS = 500
# The Bloom filter sets three bits in one 64-bit word per key. Its false positive rate is 1% at four
# keys per word and 15% at sixteen.
_FILTER_WORDS, _MAX_FILTER_WORDS = 2**19, 2**23
_BLOOM_KEYS_PER_WORD = 4
_ROW_COUNT_CACHE_SIZE = 256
_row_count_cache: dict[tuple, int] = {}


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like `df.join(table, on, how)`, but let adaptive query execution (AQE) split hot keys.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no downstream
    operator relies on the join's partitioning. A join with a per-key aggregate, or one followed by
    a grouping that includes the key, does not qualify and sends the whole hot key to one task.
    Adding a hash of the key to the join condition forces dedicated shuffles; the seed prevents
    them from being reused by another lookup join on the same key.
    """
    key_aliases = {name: f"_their_{name}" for name in on}
    right_key_names = list(key_aliases.values())
    seed = lit(crc32(" ".join(df.columns + table.columns).encode()))
    right_key = _cast_to_field_types(right_key_names, [df.schema[name] for name in on])
    hash_condition = xxhash64(seed, *on) == xxhash64(seed, *right_key)
    key_condition = expr(
        " AND ".join(f"`{name}` = `{alias}`" for name, alias in key_aliases.items())
    )
    return df.join(
        table.withColumnsRenamed(key_aliases), hash_condition & key_condition, how
    ).drop(*right_key_names)


def size_aware_join(
    df: DataFrame, table: DataFrame, size: int, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow table of at most `size` rows, by broadcast if small or else by `lookup_join`."""
    if size * _MAX_CONCURRENT_BROADCASTS < BROADCAST_ROWS:
        joined = df.join(broadcast(table), list(on), how)
        return joined.select(*df.columns, *joined.drop(*df.columns).columns)
    return lookup_join(df, table, on, how)


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], spread: str, probe: DataFrame
) -> DataFrame:
    """Left join `table`, broadcasting it if its row count is small and salting hot keys otherwise.

    AQE splits a plain `lookup_join` only once a partition reaches hundreds of megabytes, which is
    too large when expensive processing follows. Here the rows of a hot key are distributed across
    all tasks by a hash of the `spread` column. Hot keys are detected in `probe`, a cheaper proxy
    for `df`; detection is skipped for streams. Adds a `salt` column, so that a later grouping that
    includes `on` and `salt` can reuse the join's shuffle.
    """
    if is_broadcastable(table):
        return df.join(broadcast(table), list(on), "left").withColumn("salt", lit(0))
    hot_hashes = [] if probe.isStreaming else find_hot_key_hashes(probe, on)
    is_hot = xxhash64(*_cast_to_field_types(on, probe.select(*on).schema)).isin(
        hot_hashes
    )
    salt_count = when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn("salt", pmod(F.hash(spread), salt_count))
    replicated_table = table.withColumn(
        "salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_table, [*on, "salt"], "left")


def is_broadcastable(table: DataFrame) -> bool:
    """Count the rows of a narrow table and return whether it is small enough to broadcast.

    Streaming jobs call this for every micro-batch, so the count is cached by plan and input size.
    """
    input_bytes = table._jdf.queryExecution().analyzed().stats().sizeInBytes()
    key = table.semanticHash(), table.schema.simpleString(), str(input_bytes)
    if (row_count := _row_count_cache.get(key)) is None:
        if len(_row_count_cache) >= _ROW_COUNT_CACHE_SIZE:
            _row_count_cache.clear()
        row_count = _row_count_cache[key] = table.count()
    return row_count <= BROADCAST_ROWS


def _cast_to_field_types(
    columns: Sequence[str], fields: Iterable[StructField]
) -> list[Column]:
    """Cast columns to the types of `fields`, since equal values of different types hash differently."""
    data_types = (field.dataType.simpleString() for field in fields)
    return [
        expr(f"try_cast(`{name}` AS {data_type})")
        for name, data_type in zip(columns, data_types)
    ]


def bloom_prefilter(
    df: DataFrame, key: Sequence[ColumnOrName], filter_keys: DataFrame, size: int = 0
) -> DataFrame:
    """Prefilter a join input to the rows whose key is in `filter_keys`, plus some false positives.

    `df` is not shuffled. Only a Bloom filter is broadcast, which scales up to a fixed limit with
    `size`, the optional row count of `filter_keys`. Identical filters in one plan are built once.
    """
    return _apply_bloom_filter(df, key, filter_keys, size, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """Anti join against a table of `size` keys, avoiding a shuffle for almost all retained rows."""
    on = keys.columns
    if size * _MAX_CONCURRENT_BROADCASTS < BROADCAST_ROWS:
        return size_aware_join(df, keys, size, on, "left_anti")
    false_positives = bloom_prefilter(df, on, keys, size).join(
        disable_broadcast(keys), on, "left_anti"
    )
    return _apply_bloom_filter(df, on, keys, size, "left_anti").unionByName(
        false_positives
    )


def _apply_bloom_filter(
    df: DataFrame,
    key: Sequence[ColumnOrName],
    filter_keys: DataFrame,
    size: int,
    how: str,
) -> DataFrame:
    """Semi join or anti join `df` against a Bloom filter built from `filter_keys`."""
    word_count = min(
        max(size // _BLOOM_KEYS_PER_WORD, _FILTER_WORDS), _MAX_FILTER_WORDS
    )
    word_index_sql = f"pmod(_hash, {word_count})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(_hash, {n})))" for n in (46, 52, 58)
    )
    key_hash = xxhash64(
        *_cast_to_field_types(filter_keys.columns, df.select(*key).schema)
    ).alias("_hash")
    bloom_filter = filter_keys.select(key_hash).groupBy(
        expr(f"{word_index_sql} AS _word")
    )
    bloom_filter = bloom_filter.agg(expr(f"bit_or({bitmask_sql}) AS _bits"))
    might_contain = expr(f"{word_index_sql} = _word AND (({bitmask_sql}) & ~_bits) = 0")
    hashed_df = df.withColumn("_hash", xxhash64(*key))
    return hashed_df.join(broadcast(bloom_filter), might_contain, how).drop("_hash")


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint Spark to use a sort-merge join for this table instead of broadcasting it.

    Spark estimates table size from file size, and column or type metadata compresses to about a
    byte per row, so it would otherwise broadcast many millions of rows.
    """
    return table.hint("merge")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a table eagerly, then hint a broadcast join if it is small or a sort-merge join if not."""
    return broadcast(table) if is_broadcastable(table) else disable_broadcast(table)


def grid_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on keys that may have many rows on both sides.

    AQE sizes tasks by their input, so it misses a key whose output is far larger than its input.
    Here each key's rows are split into blocks on both sides, and each pair of blocks is joined
    independently. Both inputs are read twice.
    """

    def count_blocks(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*on).agg(ceil(count("*") / GRID_BLOCK_ROWS).alias(alias))

    grid = count_blocks(left, "_row").join(count_blocks(right, "_column"), list(on))
    cell_key = [*on, "_row", "_column"]

    def partition_by_cell(
        df: DataFrame, split_axis: str, replicate_axis: str
    ) -> DataFrame:
        return (
            lookup_join(df, grid, on, "inner")
            .withColumn(split_axis, pmod(xxhash64(*df.columns), col(split_axis)))
            .withColumn(
                replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *cell_key)
        )

    joined = partition_by_cell(left, "_row", "_column").join(
        partition_by_cell(right, "_column", "_row"), cell_key
    )
    return joined.drop("_row", "_column")
