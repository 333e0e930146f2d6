"""Association rules between objects that are changed in the same transaction.

Enumerating all pairs is quadratic in transaction size, which is too expensive for bulk loads. If a
rule A -> B requires B to occur in n of A's transactions, B must still occur at least once after any
n - 1 of them are excluded. Candidate generation therefore skips up to n - 1 of each item's largest
transactions, and only candidates that can still reach n are checked against the skipped ones. The
result is exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    struct,
    when,
)

from schemaledger.distributed.joins import grid_join, lookup_join
from schemaledger.distributed.scratch import materialize, materialize_with_metric
from schemaledger.model import FLEET_OBJECT_KEY, TRANSACTION_KEY

# Transactions with at most this many frequent items are cheap to self-join and are never excluded.
SMALL_TRANSACTION = 64


def co_change_rules(
    events: DataFrame, min_count: int = 5, min_confidence: float = 0.5
) -> DataFrame:
    """Mine rules of the form "a transaction that changes A also changes B" across all databases.

    Duplicate events do not affect the result.
    """
    transaction_items = materialize(
        events.filter(isnotnull("transaction_id"))
        .select(*TRANSACTION_KEY, *FLEET_OBJECT_KEY)
        .distinct()
        .select(*TRANSACTION_KEY, struct(*FLEET_OBJECT_KEY).alias("item"))
    )
    transaction_count = transaction_items.select(*TRANSACTION_KEY).distinct().count()
    min_pair_count = greatest(floor(col("support") * min_confidence), lit(min_count))
    item_supports = materialize(
        transaction_items.groupBy("item")
        .agg(count("*").alias("support"))
        .filter(col("support") >= min_count)
        .withColumn("needed", min_pair_count)
    )
    pairs = _count_pairs(
        lookup_join(transaction_items, item_supports, ["item"], "inner")
    )

    confidence = col("pair_count") / col("support")
    return pairs.filter(
        (col("pair_count") >= min_count) & (confidence >= min_confidence)
    ).select(
        "item.*",
        col("other.name_key").alias("other_name_key"),
        col("other.object_type").alias("other_type"),
        "pair_count",
        confidence.alias("confidence"),
        (confidence * transaction_count / col("other_support")).alias("lift"),
    )


def _count_pairs(frequent_items: DataFrame) -> DataFrame:
    """Compute the exact `pair_count` for each (`item`, `other`) pair that could reach `needed`."""
    size = col("count")
    tier = when(size > SMALL_TRANSACTION, ceil(log2(size))).otherwise(0).alias("tier")
    tiers = (
        frequent_items.groupBy(*TRANSACTION_KEY)
        .count()
        .filter(size > 1)
        .select(*TRANSACTION_KEY, tier)
    )
    tiered = lookup_join(frequent_items, tiers, TRANSACTION_KEY, "inner")
    items, max_tier = materialize_with_metric(tiered, F.max("tier"))
    other_exprs = [*TRANSACTION_KEY, "item AS other", "support AS other_support"]
    small_txn_items, large_txn_items = (
        items.filter(t).selectExpr(*other_exprs) for t in ("tier = 0", "tier > 0")
    )
    pair_cols = ["item", "other", "support", "other_support", "needed"]
    is_candidate = expr("item != other AND other_support >= needed")
    if not max_tier:
        cooccurrences = items.join(small_txn_items, TRANSACTION_KEY).filter(
            is_candidate
        )
        return cooccurrences.groupBy(*pair_cols).agg(count("*").alias("pair_count"))

    items = materialize(lookup_join(items, _compute_excluded_tiers(items), ["item"]))
    is_excluded = coalesce(col("tier") >= col("first_left_out"), lit(False))
    candidates = materialize(
        grid_join(
            items.filter("tier > 0").filter(~is_excluded),
            large_txn_items,
            TRANSACTION_KEY,
        )
        .unionByName(items.filter("tier = 0").join(small_txn_items, TRANSACTION_KEY))
        .filter(is_candidate)
        .groupBy(*pair_cols, "left_out")
        .agg(count("*").alias("pair_count"))
        .filter("pair_count + coalesce(left_out, 0) >= needed")
    )
    excluded_txns = items.filter(is_excluded).select("item", *TRANSACTION_KEY)
    excluded_txn_matches = (
        grid_join(candidates.select(*pair_cols), excluded_txns, ["item"])
        .join(large_txn_items, [*TRANSACTION_KEY, "other"], "left_semi")
        .select(*pair_cols, lit(1))
    )
    partial_counts = candidates.select(*pair_cols, "pair_count").union(
        excluded_txn_matches
    )
    return partial_counts.groupBy(*pair_cols).agg(
        F.sum("pair_count").alias("pair_count")
    )


def _compute_excluded_tiers(items: DataFrame) -> DataFrame:
    """Return each item's lowest excluded size tier and its excluded transaction count (`left_out`)."""
    tier_desc_window = Window.partitionBy("item").orderBy(desc("tier"))
    return (
        items.filter("tier > 0")
        .groupBy("item", "needed", "tier")
        .count()
        .withColumn("so_far", F.sum("count").over(tier_desc_window))
        .filter("so_far < needed")
        .groupBy("item")
        .agg(F.min("tier").alias("first_left_out"), F.max("so_far").alias("left_out"))
    )
