"""An exact Jaccard similarity self-join that avoids an all-pairs comparison.

Identical sets are deduplicated by their hash, the `shape` column. Each set's tokens are sorted by
ascending frequency; two similar sets must then share several tokens in their prefixes (prefix
filtering, Xiao et al., 2008). Candidates are joined on signatures of up to three such tokens, because
a single token stops being selective when a database grows and its vocabulary does not. The tokens of
a large set are hash partitioned into classes and only combined within a class (Wang et al., 2016),
which keeps the number of signatures proportional to the set size.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from schemaledger.distributed.joins import grid_join, lookup_join, disable_broadcast
from schemaledger.distributed.scratch import materialize
from schemaledger.functions.aggregates import collect_ordered
from schemaledger.functions.formats import digest

_SIGNATURE_TOKENS = 3
_OVERLAP_PER_CLASS = 6


def find_similar_sets(
    sets_df: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find all pairs of sets within a database whose Jaccard similarity is at least `threshold`.

    `sets_df` has `db_id`, `id` and `tokens`, an array of distinct strings; sets smaller than
    `min_size` are excluded. Returns `db_id`, `id` < `other_id`, `shared` and `similarity`.
    """
    hashed_df = materialize(
        sets_df.filter(F.size("tokens") >= min_size).withColumn(
            "shape", digest(to_json(sort_array("tokens")))
        )
    )
    distinct_sets_df = materialize(_order_tokens_by_frequency(hashed_df))
    width = min(_SIGNATURE_TOKENS, ceil(threshold * min_size))
    candidates_df = _find_candidate_pairs(
        materialize(_build_prefix_signatures(distinct_sets_df, threshold, width)),
        threshold,
    )
    self_pairs_df = distinct_sets_df.filter("copies > 1").selectExpr(
        "db_id", "id", "id AS other_id"
    )

    pairs_df = lookup_join(
        candidates_df.union(self_pairs_df), distinct_sets_df, ["db_id", "id"], "inner"
    )
    pairs_df = lookup_join(
        pairs_df, _add_other_prefix(distinct_sets_df), ["db_id", "other_id"], "inner"
    )
    overlap = F.size(array_intersect("tokens", "other_tokens")).cast("long")
    union_size = F.size("tokens") + F.size("other_tokens") - overlap
    similar_df = materialize(
        pairs_df.filter(overlap >= _ceil_fraction(union_size, threshold)).select(
            "db_id",
            "shape",
            "other_shape",
            overlap.alias("shared"),
            (overlap / union_size).alias("similarity"),
        )
    )

    ids_df = hashed_df.select("db_id", "shape", "id")
    left_ids_df = lookup_join(similar_df, ids_df, ["db_id", "shape"], "inner")
    id_pairs_df = grid_join(
        left_ids_df, _add_other_prefix(ids_df), ["db_id", "other_shape"]
    )
    return id_pairs_df.filter("shape != other_shape OR id < other_id").select(
        "db_id",
        least("id", "other_id").alias("id"),
        greatest("id", "other_id").alias("other_id"),
        "shared",
        "similarity",
    )


def _add_other_prefix(df: DataFrame, *keys: str) -> DataFrame:
    join_keys = {"db_id", *keys}
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return `ceil(fraction * size)` using integer arithmetic."""
    scaled = size.cast("long") * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator))


def _order_tokens_by_frequency(hashed_df: DataFrame) -> DataFrame:
    """Return each distinct set with its minimum id and its tokens sorted by ascending frequency.

    Frequencies are counted per database. The first `unshared` tokens occur in no other distinct set.
    """
    distinct_sets_df = hashed_df.groupBy("db_id", "shape", "tokens").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    tokens_df = distinct_sets_df.select(
        "db_id", "shape", "id", "copies", explode("tokens").alias("token")
    )
    token_counts_df = tokens_df.groupBy("db_id", "token").agg(count("*").alias("uses"))
    return (
        lookup_join(
            tokens_df, disable_broadcast(token_counts_df), ["db_id", "token"], "inner"
        )
        .groupBy("db_id", "shape", "id", "copies")
        .agg(
            collect_ordered("token", ["uses"]).alias("tokens"),
            count_if(col("uses") == 1).alias("unshared"),
        )
    )


def _build_prefix_signatures(
    distinct_sets_df: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Generate a signature for each combination of `width` same-class tokens in a set's prefix.

    With c classes, the first (width - 1) * c + 1 tokens that two sets share include `width` of
    one class. A pair uses the classes of its smaller set, so signatures are generated for each size
    `tier` that the set or a smaller match can have. `skipped` is the minimum number of the set's
    tokens that a match must lack if this is the first signature they share.
    """

    def size_tier(size: Column) -> Column:
        num_classes = greatest(
            _ceil_fraction(size, threshold) / _OVERLAP_PER_CLASS, lit(1.0)
        )
        return floor(log2(num_classes)).cast("int")

    size = col("size")
    num_classes = expr("shiftleft(1, tier)")
    prefix_overlap = (width - 1) * num_classes + 1
    min_match_size = _ceil_fraction(size, threshold)
    prefix = F.slice("tokens", 1, (size - min_match_size + prefix_overlap).cast("int"))
    indexed_tokens = transform(
        prefix, lambda t, i: struct(xxhash64(t).alias("hash"), i.alias("at"))
    )
    shared_tokens = F.filter(
        indexed_tokens, lambda token: token["at"] >= col("unshared")
    )
    combinations_df = (
        distinct_sets_df.withColumn("size", F.size("tokens"))
        .withColumn(
            "tier", explode(sequence(size_tier(min_match_size), size_tier(size)))
        )
        .withColumns({"signature": xxhash64("tier"), "rest": shared_tokens})
    )
    current_token = col("chosen")

    def can_extend_signature(token: Column) -> Column:
        same_class = pmod(token["hash"], num_classes) == pmod(
            current_token["hash"], num_classes
        )
        return same_class & (token["at"] > current_token["at"])

    update_cols = {
        "signature": xxhash64("signature", current_token["hash"]),
        "rest": F.filter("rest", can_extend_signature),
    }
    for _ in range(width):
        combinations_df = combinations_df.withColumn(
            "chosen", explode("rest")
        ).withColumns(update_cols)
    return combinations_df.select(
        "db_id",
        "signature",
        "id",
        "size",
        (col("tier") == size_tier(size)).alias("is_own_tier"),
        greatest(current_token["at"] + 1 - prefix_overlap, lit(0)).alias("skipped"),
    )


def _find_candidate_pairs(signatures_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of distinct sets that share a signature and pass the positional filter."""
    size = col("size")
    other_size = col("other_size")
    overlap_ratio = threshold / (1 + threshold)
    max_overlap = size - col("skipped")
    smaller_df = signatures_df.filter("is_own_tier").filter(
        max_overlap >= _ceil_fraction(2 * size, overlap_ratio)
    )
    required_overlap = _ceil_fraction(size + other_size, overlap_ratio)
    return (
        lookup_join(
            smaller_df,
            _add_other_prefix(signatures_df, "signature"),
            ["db_id", "signature"],
            "inner",
        )
        .filter("size < other_size OR (size = other_size AND id < other_id)")
        .filter(
            least(max_overlap, other_size - col("other_skipped")) >= required_overlap
        )
        .select("db_id", "id", "other_id")
        .distinct()
    )
