"""Distributed suffix array and longest common prefix (LCP) array, using only DataFrame operations.

The input has one row per (`doc`, `pos`), with a `symbol` column of type long. Consecutive positions
in a document form a string. A gap in positions ends the string, and suffixes never extend past the
end of their string. Other columns are passed through.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    last,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from schemaledger.distributed.joins import lookup_join, size_aware_join
from schemaledger.distributed.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metric,
)
from schemaledger.llm.numbering import with_row_number, with_ordered_id
from schemaledger.session import get_shuffle_partitions

_POSITION_KEY = ["doc", "pos"]
# Broadcasting is only worthwhile for a table at least this many times smaller than the text.
_BROADCAST_RATIO = 4


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Add each suffix's index in sorted order (`slot`), its length (`remaining`) and its `lcp`.

    `lcp` is the length of the longest common prefix with the suffix in the previous slot. Ties
    between equal suffixes are broken by document and position.
    """
    # Counts of symbols at offsets of at least 0, 1, 2, 4, ... bound each iteration's join size.
    count_exprs = ", ".join(f"count_if(before >= {2**step // 2})" for step in range(32))
    text, sizes = materialize_with_metric(
        _with_string_offsets(symbols), expr(f"array({count_exprs})")
    )
    suffixes = with_row_number(
        _rank_by_prefix_doubling(text, sizes), ["ranks", *_POSITION_KEY], "slot"
    )
    return _with_lcp(suffixes, text).select(
        *symbols.columns, "slot", "remaining", "lcp"
    )


def find_lcp_intervals(suffixes: DataFrame, max_depth: int) -> DataFrame:
    """Return one row per suffix and `depth`, up to `max_depth`, at which its prefix is repeated.

    Consecutive slots linked by an `lcp` of at least `depth` form an interval. `shared` is the
    length of the longest prefix common to its suffixes, `n_docs` is their distinct document count,
    and `first` is their earliest (`doc`, `pos`). An interval may span any number of tasks.
    """
    suffixes, n_suffixes = materialize_counted(suffixes)
    block_size = n_suffixes // get_shuffle_partitions(suffixes.sparkSession) + 1
    exploded = suffixes.select(
        "*",
        expr(f"slot DIV {block_size}").alias("block"),
        explode(sequence(lit(1), least("remaining", lit(max_depth)))).alias("depth"),
    )
    interval_start = F.max(when(col("lcp") < col("depth"), col("slot")))
    preceding_blocks = Window.partitionBy("depth").orderBy("block")
    preceding_blocks = preceding_blocks.rowsBetween(Window.unboundedPreceding, -1)
    # Small enough to broadcast: one row per depth and shuffle partition.
    carried_starts = (
        exploded.groupBy("depth", "block")
        .agg(interval_start.alias("opening"))
        .select(
            "depth", "block", F.max("opening").over(preceding_blocks).alias("carried")
        )
    )
    block_window = Window.partitionBy("depth", "block").orderBy("slot")
    members = materialize(
        exploded.withColumn("opening", interval_start.over(block_window))
        .join(broadcast(carried_starts), ["depth", "block"])
        .select(
            *suffixes.columns, "depth", coalesce("opening", "carried").alias("opening")
        )
    )
    intervals = members.groupBy("depth", "opening").agg(
        F.min(when(col("slot") > col("opening"), col("lcp"))).alias("shared"),
        F.min(struct(*_POSITION_KEY)).alias("first"),
        count_distinct("doc").alias("n_docs"),
    )
    repeats = intervals.filter("shared IS NOT NULL")
    return lookup_join(members, repeats, ["depth", "opening"], "inner").drop("opening")


def _with_string_offsets(symbols: DataFrame) -> DataFrame:
    """Add each symbol's offset within its string (`before`) and its suffix length (`remaining`)."""
    string_no = col("pos") - row_number().over(Window.partitionBy("doc").orderBy("pos"))
    string_window = Window.partitionBy("doc", "string_no")
    return symbols.withColumn("string_no", string_no).select(
        *symbols.columns,
        (col("pos") - F.min("pos").over(string_window)).alias("before"),
        (F.max("pos").over(string_window) - col("pos") + 1).alias("remaining"),
    )


def _rank_by_prefix_doubling(text: DataFrame, sizes: list[int]) -> DataFrame:
    """Add the sort key `ranks`, whose element k is the rank of the suffix's first 2^k symbols.

    A suffix is resolved once its prefix is unique or it equals every suffix with that prefix, so
    each iteration processes only the remaining ties (Dementiev et al., 2008). Only distinct rank
    pairs are sorted, regardless of how many suffixes share them.
    """

    def join_lookup(
        df: DataFrame, lookup: DataFrame, size: int, on: list[str]
    ) -> DataFrame:
        is_small = size * _BROADCAST_RATIO <= sizes[0]
        return (
            size_aware_join(df, lookup, size, on)
            if is_small
            else lookup_join(df, lookup, on)
        )

    tied = text.withColumn("ranks", array("symbol"))
    tied_count = sizes[0]
    resolved, prefix_len = [], 1
    while tied_count:
        shifted = (
            reduce(DataFrame.unionByName, resolved, tied)
            .filter(col("before") >= prefix_len)
            .selectExpr("doc", f"pos - {prefix_len} AS pos", "ranks AS ahead")
        )
        paired = join_lookup(
            tied, shifted, sizes[prefix_len.bit_length()], _POSITION_KEY
        ).selectExpr(
            *tied.columns,
            "concat(slice(ranks, -1, 1), coalesce(ahead, array())) AS pair",
        )
        prefix_len *= 2
        pairs = paired.groupBy("pair").agg(
            ((count("*") > 1) & (F.max("remaining") > prefix_len)).alias("is_tied")
        )
        ranked = join_lookup(
            paired, with_ordered_id(pairs, ["pair"], "rank"), tied_count, ["pair"]
        )
        updated, tied_count = materialize_with_metric(
            ranked.selectExpr(
                *text.columns, "array_append(ranks, rank) AS ranks", "is_tied"
            ),
            count_if("is_tied"),
        )
        resolved.append(updated.filter("NOT is_tied").drop("is_tied"))
        tied = updated.filter("is_tied").drop("is_tied")
    return reduce(DataFrame.unionByName, resolved or [tied])


def _with_lcp(suffixes: DataFrame, text: DataFrame) -> DataFrame:
    """Add `lcp` by bounding it within a factor of two from the ranks, then comparing symbols.

    If two consecutive positions have sort-order predecessors that are also consecutive, both
    matches end at the same position. Only the last suffix in such a chain is compared, for a total
    of O(n log n) symbol comparisons (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = suffixes.selectExpr(
        "slot + 1 AS slot", "struct(doc, pos, ranks, remaining) AS other"
    )
    lcp_bounds = suffixes.join(predecessors, "slot", "left").selectExpr(
        *suffixes.drop("ranks").columns,
        "other.doc AS other_doc",
        "other.pos - pos AS shift",
        "coalesce(array_position(zip_with(ranks, other.ranks, (a, b) -> a = b), false), 1) - 1"
        " AS equal_ranks",
        "CASE equal_ranks WHEN -1 THEN remaining WHEN 0 THEN 0"
        " ELSE shiftleft(1, int(equal_ranks - 1)) END AS at_least",
        "greatest(least(2 * at_least - 1, remaining, other.remaining), 0) AS at_most",
    )
    pos_window = Window.partitionBy("doc").orderBy("pos")
    alignment = struct("other_doc", "shift")
    extends_chain = (col("at_least") > 1) & alignment.eqNullSafe(
        lead(alignment).over(pos_window)
    )
    chained = materialize(lcp_bounds.withColumn("goes_on", extends_chain))

    to_compare = chained.filter("NOT goes_on AND at_least < at_most").selectExpr(
        *_POSITION_KEY,
        "other_doc",
        "shift",
        "explode(sequence(pos + at_least, pos + at_most - 1)) AS at",
    )
    left_symbols = text.selectExpr("doc", "pos AS at", "symbol")
    right_symbols = text.selectExpr(
        "doc AS other_doc", "pos AS other_at", "symbol AS other_symbol"
    )
    mismatches = (
        to_compare.join(left_symbols, ["doc", "at"])
        .withColumn("other_at", col("at") + col("shift"))
        .join(right_symbols, ["other_doc", "other_at"])
        .filter("symbol != other_symbol")
        .groupBy(*_POSITION_KEY)
        .agg(F.min("at").alias("mismatch"))
    )
    match_end = expr("IF(goes_on, NULL, coalesce(mismatch, pos + at_most))")
    reverse_pos_window = Window.partitionBy("doc").orderBy(desc("pos"))
    lcp = last(match_end, ignorenulls=True).over(reverse_pos_window) - col("pos")
    return chained.join(mismatches, _POSITION_KEY, "left").withColumn("lcp", lcp)
