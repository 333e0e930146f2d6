"""Near-duplicate detection with a Chosen Path similarity join (Christiani, Pagh, Sivertsen, 2018).

1. Documents with identical shingle sets are collapsed into one set, embedded as MinHash tokens.
2. Each run splits the sets recursively. A bucket samples 1 / threshold token positions on average,
   and the sets that share a sampled token form a child bucket. Splitting stops when a bucket is
   small, or too dense for further splits to shrink it.
3. Runs are added until a pair at the threshold shares a final bucket with the target probability.
4. Buckets that exceed one block overlap heavily, so their sets are grouped once around a central
   pivot. Jaccard distance is a metric, so all sets within half the maximum distance of the pivot
   are linked to each other. They form a core, whose links are counted without pairwise comparison.
5. All other pairs are compared by brute force in bounded-size tiles (pairs of blocks): filtered by
   sketch first, then verified against the texts.

No step materializes pairs. A group of m similar texts, r of them outside its core, takes about
m (r + 1) comparisons, which the tiles distribute across executors.
"""

from functools import partial, reduce
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    from_json,
    greatest,
    inline,
    lag,
    lead,
    least,
    pmod,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from schemaledger.distributed.graphs import connected_components
from schemaledger.distributed.joins import (
    broadcast_if_small,
    lookup_join,
    bloom_prefilter,
    size_aware_join,
)
from schemaledger.distributed.scratch import (
    materialize,
    materialize_counted,
    materialize_and_clean_up,
    materialize_with_metric,
)
from schemaledger.llm import batches, shingles, tiles
from schemaledger.llm.documents import (
    DOC_KEY_TYPE,
    doc_key,
    unwrap_documents,
    wrap_documents,
)
from schemaledger.session import get_shuffle_partitions

_NUM_MINHASH_TOKENS = 64
_SKETCH_BYTES = 128
_MAX_BATCH_BYTES = 2**20
_PLANNED_DEPTH = 8
# Splitting barely shrinks a bucket if its largest children together hold this fraction of its rows.
_DENSE_THRESHOLD = 0.9
_SIGNATURE_SCHEMA = f"doc {DOC_KEY_TYPE}, digest binary, n_shingles long, tokens binary, sketch binary, bits long"


class SimilarityJoinConfig(NamedTuple):
    """Match criteria and size limits for the similarity join.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at
    least `threshold`. There are no false positives. A pair exactly at the threshold is found with
    probability `recall` even in the deepest bucket, and other pairs with higher probability.

    Buckets with at most `bucket_sets` sets are not split. Each block of a bucket is limited to
    roughly `block_sets` sets and `block_shingles` shingles.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    bucket_sets: int = 256
    block_sets: int = 1024
    block_shingles: int = 2**19
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame, join: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` for each row of `docs`.

    A cluster is a connected component of linked documents, and `class_id` is its minimum `doc_id`.
    `n_links` counts the other rows linked to the document, including exact copies and duplicate
    rows. Text is lowercased and split on whitespace, and a text shorter than the shingle width is
    a single shingle. Null or blank texts have no links. Null ids sort first, and other columns are
    ignored.
    """
    return _assign_clusters(docs, join).selectExpr(
        "doc.doc_id", "first.doc_id AS class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, join: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping unlinked rows and each cluster's first row, with all columns."""
    duplicates = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_duplicate_docs(docs, join)
    )
    wrapped = wrap_documents(docs)
    unique_rows = wrapped.join(
        broadcast_if_small(duplicates.select("doc")), "doc", "left_anti"
    )
    repeated_keys = broadcast_if_small(duplicates.filter("doc = first").select("doc"))
    deduplicated = wrapped.join(repeated_keys, "doc", "left_semi").dropDuplicates(
        ["doc"]
    )
    return unwrap_documents(unique_rows.union(deduplicated))


def compute_required_runs(join: SimilarityJoinConfig, depth: int) -> int:
    """Return the number of runs needed to reach the target recall at the given path depth.

    The paths shared by a pair at the threshold are modeled as a branching process, averaged over
    the number of tokens the pair may have in common.
    """
    similarity = join.threshold
    match_counts = np.arange(_NUM_MINHASH_TOKENS + 1)
    match_probs = [
        comb(_NUM_MINHASH_TOKENS, n)
        * similarity**n
        * (1 - similarity) ** (_NUM_MINHASH_TOKENS - n)
        for n in match_counts
    ]
    branches, extra_branch_prob = divmod(1 / similarity, 1)
    miss_prob = np.zeros(_NUM_MINHASH_TOKENS + 1)
    for _ in range(depth):
        branch_miss_prob = 1 - match_counts / _NUM_MINHASH_TOKENS * (1 - miss_prob)
        miss_prob = branch_miss_prob**branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
        )
    for runs in range(1, 1000):
        if np.dot(match_probs, miss_prob**runs) <= 1 - join.recall:
            return runs
    raise ValueError(
        f"a recall of {join.recall} is out of reach at threshold {similarity}"
    )


def _find_duplicate_docs(docs: DataFrame, join: SimilarityJoinConfig) -> DataFrame:
    """Return each linked `doc` that has multiple rows or is not the `first` of its cluster."""
    linked = (
        _assign_clusters(docs, join)
        .filter("n_links > 0")
        .groupBy("doc", "first")
        .count()
    )
    return linked.filter("doc != first OR count > 1")


def _assign_clusters(docs: DataFrame, join: SimilarityJoinConfig) -> DataFrame:
    """Return each row's `doc` key, the `first` document of its cluster, and `n_links`."""
    if not 0 < join.threshold <= 1:
        raise ValueError(
            f"threshold must be above 0 and at most 1, not {join.threshold}"
        )
    texts = docs.select(doc_key(), col("text").alias("text"))
    signatures = materialize(_compute_signatures(texts, join))
    sets = materialize(
        signatures.groupBy("digest").agg(
            F.min("doc").alias("doc"),
            count("*").alias("copies"),
            *(
                first(name).alias(name)
                for name in ("n_shingles", "tokens", "sketch", "bits")
            ),
        )
    )
    links = _find_links(
        _assign_final_buckets(sets.filter("n_shingles > 0"), join), sets, texts, join
    )
    linked, linked_count = materialize_counted(
        links.groupBy("doc").agg(
            F.sum("links").alias("links"),
            sort_array(collect_set("root")).alias("roots"),
        )
    )
    with_roots = size_aware_join(sets, linked, linked_count, ["doc"]).selectExpr(
        "digest",
        "coalesce(roots[0], doc) AS root",
        "IF(n_shingles > 0, copies - 1 + coalesce(links, 0), 0) AS n_links",
    )
    clusters = size_aware_join(
        with_roots.filter("n_links > 0"), *_merge_cluster_roots(linked), ["root"]
    )
    members = size_aware_join(signatures, *materialize_counted(clusters), ["digest"])
    return members.selectExpr(
        "doc", "coalesce(least, root, doc) AS first", "coalesce(n_links, 0) AS n_links"
    )


def _merge_cluster_roots(linked: DataFrame) -> tuple[DataFrame, int]:
    """Map each `root` of a multi-root cluster to its `least` root; also return the row count.

    Sets are already connected within each tile, so the only remaining edges are between the
    `roots` assigned to the same set in different tiles.
    """
    root_pairs = linked.selectExpr(
        "roots[0] AS root", "explode(array_remove(roots, roots[0])) other"
    )
    edges = root_pairs.selectExpr(
        "0L AS db_id", "to_json(root) AS source", "to_json(other) AS target"
    )
    roots = materialize(
        connected_components(edges.distinct()).withColumn(
            "root", from_json("node", DOC_KEY_TYPE)
        )
    )
    min_roots = roots.groupBy("component").agg(F.min("root").alias("least"))
    return materialize_counted(
        lookup_join(roots, min_roots, ["component"]).select("root", "least")
    )


def _compute_signatures(texts: DataFrame, join: SimilarityJoinConfig) -> DataFrame:
    """Compute each text's MinHash values: full (`tokens`), 8-bit (`sketch`) and 1-bit (`bits`)."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingles.build_shingle_sets(batch["text"], join.width)
        hashes = shingles.compute_minhashes(sets, _SKETCH_BYTES, join.seed)
        return pa.record_batch(
            {
                "doc": batch["doc"],
                "digest": batches.matrix_to_binary(shingles.compute_digests(sets)),
                "n_shingles": sets.sizes,
                "tokens": batches.matrix_to_binary(hashes[:, :_NUM_MINHASH_TOKENS]),
                "sketch": batches.matrix_to_binary(hashes.astype(np.uint8)),
                "bits": np.packbits(hashes[:, :_NUM_MINHASH_TOKENS] % 2 == 1).view(
                    np.int64
                ),
            }
        )

    return texts.mapInArrow(
        lambda rows: map(
            hash_batch, batches.split_batches_by_bytes(rows, _MAX_BATCH_BYTES)
        ),
        _SIGNATURE_SCHEMA,
    )


def _assign_final_buckets(sets: DataFrame, join: SimilarityJoinConfig) -> DataFrame:
    """Return each `doc` that shares a final bucket, with those `buckets` as (`path`, `blocks`)."""
    small_dfs = []
    dense_dfs = []
    runs = 0
    depth = _PLANNED_DEPTH
    while runs < (required_runs := compute_required_runs(join, depth)):
        root_paths = f"transform(sequence({runs + 1}, {required_runs}), run -> xxhash64({join.seed}, run))"
        members = sets.withColumn("path", explode(expr(root_paths)))
        first_level = len(small_dfs)
        while True:
            children = _children(members, join)
            sizes = children.groupBy("path").count()
            large_buckets, large_count = materialize_counted(
                sizes.filter(col("count") > join.bucket_sets)
            )
            if not large_count:
                small_dfs.append(children.select("doc", "path", "n_shingles"))
                break
            level = materialize(
                size_aware_join(
                    children, large_buckets, large_count, ["path"]
                ).withColumn("tokens", expr("IF(count IS NULL, NULL, tokens)"))
            )
            small_dfs.append(
                level.filter("count IS NULL").select("doc", "path", "n_shingles")
            )
            oversized = level.filter("count IS NOT NULL")
            classified = size_aware_join(
                oversized,
                *materialize_counted(_find_dense_buckets(oversized, join)),
                ["path"],
            )
            dense_dfs.append(
                classified.filter("blocks IS NOT NULL").select("doc", "path", "blocks")
            )
            members = classified.filter("blocks IS NULL")
        runs = required_runs
        depth = max(depth, len(small_dfs) - first_level)
    candidates = _filter_by_set_size(reduce(DataFrame.union, small_dfs), join)
    buckets = reduce(
        DataFrame.union, dense_dfs, candidates.selectExpr("doc", "path", "1 AS blocks")
    )
    return buckets.groupBy("doc").agg(
        collect_list(struct("path", "blocks")).alias("buckets")
    )


def _filter_by_set_size(members: DataFrame, join: SimilarityJoinConfig) -> DataFrame:
    """Keep members whose bucket has another set close enough in size to reach the threshold.

    Chance collisions grow with the corpus, and each would otherwise be shuffled to its bucket.
    """
    size_window = Window.partitionBy("path").orderBy("n_shingles")
    size = col("n_shingles")
    ratio = greatest(
        lag(size).over(size_window) / size, size / lead(size).over(size_window)
    )
    return members.withColumn("ratio", ratio).filter(col("ratio") >= join.threshold)


def _children(members: DataFrame, join: SimilarityJoinConfig) -> DataFrame:
    """Explode each member into child buckets, one per token position sampled by its `path`."""
    branches = f"floor({1 / join.threshold}D + pmod(path, 65536) / 65536)"
    token = f"substring(tokens, 4 * int(pmod(xxhash64(path, branch), {_NUM_MINHASH_TOKENS})) + 1, 4)"
    return members.withColumn(
        "branch", expr(f"explode(sequence(1, {branches}))")
    ).selectExpr(
        "doc",
        "n_shingles",
        "bits",
        "tokens",
        f"xxhash64(path, branch, {token}) AS path",
    )


def _find_dense_buckets(members: DataFrame, join: SimilarityJoinConfig) -> DataFrame:
    """Return the `path` of each dense bucket and the number of `blocks` to split it into.

    If a fraction p of the members have a bit set, (2p - 1)^2 estimates their mean similarity s.
    This is the probability that two members land in the same child, so a child holds a fraction of
    up to sqrt(s) in each of the 1 / threshold branches. If that leaves about as many rows as
    before, every level copies the whole group, and the depth and required runs grow with its size.
    """
    estimate_sum = " + ".join(
        f"pow(2 * avg(getbit(bits, {n})) - 1, 2)" for n in range(_NUM_MINHASH_TOKENS)
    )
    buckets = members.groupBy("path").agg(
        expr(f"({estimate_sum}) / {_NUM_MINHASH_TOKENS}").alias("similarity"),
        _required_blocks("count(*)", "sum(n_shingles)", join).alias("blocks"),
    )
    return buckets.filter(sqrt("similarity") >= _DENSE_THRESHOLD * join.threshold).drop(
        "similarity"
    )


def _required_blocks(
    n_sets: str, n_shingles: str, join: SimilarityJoinConfig
) -> Column:
    """Return the number of blocks needed for set and shingle counts given as SQL expressions."""
    load = greatest(
        expr(n_sets) / join.block_sets, expr(n_shingles) / join.block_shingles
    )
    return least(expr(n_sets), ceil(load)).cast("int")


def _find_links(
    buckets: DataFrame, sets: DataFrame, texts: DataFrame, join: SimilarityJoinConfig
) -> DataFrame:
    """Return the `links` count and local `root` of each linked `doc`, per tile or core."""
    bucketed, multi_block_count = materialize_with_metric(
        buckets.join(sets.select("doc", "copies", "n_shingles", "sketch"), "doc"),
        count_if(array_max("buckets.blocks") > 1),
    )
    if not multi_block_count:
        return _compare_blocks(_explode_bucket_members(bucketed), texts, join)

    def join_on_key(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        return size_aware_join(rows, lookup, multi_block_count, [key])

    pivot_assignments = _assign_pivots(bucketed)
    cores = _find_core_members(pivot_assignments, texts, join)
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("doc").alias("root")
    )
    core_links = join_on_key(cores, totals, "core").selectExpr(
        "doc", "total - copies AS links", "root"
    )

    # The sets assigned to a pivot form an extra bucket, and all other buckets skip their pairs.
    memberships = join_on_key(
        pivot_assignments.drop("copies"), cores.drop("copies"), "doc"
    )
    bucketed = materialize(join_on_key(bucketed, memberships, "doc"))
    pivot_members = bucketed.dropna(subset="group").withColumns(
        {
            "path": col("group"),
            "blocks": col("reach"),
            "earlier": array().cast("array<long>"),
        }
    )
    members = (
        _explode_bucket_members(bucketed).drop("block").withColumn("core", col("group"))
    )
    tile_links = _compare_blocks(
        _reassign_blocks_around_cores(members.unionByName(pivot_members), join),
        texts,
        join,
    )
    return core_links.filter("links > 0").union(tile_links)


def _explode_bucket_members(bucketed: DataFrame) -> DataFrame:
    """Return one row per set and bucket, with the set's `block` and its `earlier` buckets."""
    return bucketed.select("*", inline("buckets")).selectExpr(
        "*",
        "pmod(xxhash64(doc), blocks) AS block",
        "filter(buckets.path, another -> another < path) AS earlier",
    )


def _assign_pivots(bucketed: DataFrame) -> DataFrame:
    """Assign each set in a multi-block bucket to the `pivot` of its largest bucket.

    A bucket's pivot is its most central set: the one whose buckets have the most blocks in total.
    That total, `reach`, is an upper bound on the blocks needed for the sets assigned to the pivot.
    The pivot's hash is their `group` id.
    """
    reach = expr(
        "aggregate(buckets.blocks, 0L, (total, more) -> total + more) AS reach"
    )
    multi_block_groups = (
        _explode_bucket_members(bucketed).filter("blocks > 1").groupBy("path")
    )
    pivots = multi_block_groups.agg(
        F.max(struct(reach, "copies", "doc")).alias("pivot")
    )
    largest_bucket = expr(
        "array_max(transform(buckets, one -> struct(one.blocks, one.path)))"
    )
    with_largest_bucket = bucketed.select(
        "doc", "copies", inline(array(largest_bucket))
    )
    return materialize(
        size_aware_join(
            with_largest_bucket, *materialize_counted(pivots), ["path"], "inner"
        ).selectExpr(
            "doc",
            "copies",
            "pivot.doc AS pivot",
            "pivot.reach",
            "xxhash64(pivot.doc) AS group",
        )
    )


def _find_core_members(
    pivot_assignments: DataFrame, texts: DataFrame, join: SimilarityJoinConfig
) -> DataFrame:
    """Return each `doc` that is close to its pivot, with its `copies` and group id as `core`."""
    tiled = pivot_assignments.selectExpr(
        "xxhash64(group, pmod(xxhash64(doc), reach)) AS tile", "group AS core", "*"
    )
    pivots = tiled.selectExpr("tile", "core", "pivot AS doc", "0L AS copies").distinct()
    return _in_tiles(
        _join_texts(tiled.select(*pivots.columns).union(pivots), texts),
        partial(tiles.near_pivot, width=join.width, threshold=join.threshold),
        f"doc {DOC_KEY_TYPE}, copies long, core long",
    )


def _reassign_blocks_around_cores(
    members: DataFrame, join: SimilarityJoinConfig
) -> DataFrame:
    """Reassign blocks so that no tile contains only members of a bucket's largest `core`.

    Pairs within a `core` are counted separately, so it is treated as an `earlier` bucket. The
    largest core takes the last blocks and is compared only with the preceding `rim` blocks, which
    hold the remaining members. A bucket with no rim blocks needs no tiles.
    """
    core_groups = members.filter("blocks > 1").groupBy("path", "core")
    core_sizes = core_groups.agg(
        count("*").alias("n_sets"), F.sum("n_shingles").alias("n_shingles")
    )
    buckets = core_sizes.groupBy("path").agg(
        expr("max(IF(core IS NULL, NULL, struct(n_sets, n_shingles, core))) AS main"),
        *(F.sum(name).alias(name) for name in ("n_sets", "n_shingles")),
    )
    core_sets = "zeroifnull(main.n_sets)"
    core_shingles = "zeroifnull(main.n_shingles)"
    layouts = buckets.select(
        "path",
        col("main.core").alias("main_core"),
        _required_blocks(core_sets, core_shingles, join).alias("core_blocks"),
        _required_blocks(
            f"n_sets - {core_sets}", f"n_shingles - {core_shingles}", join
        ).alias("rim"),
    )
    layouts, layout_count = materialize_counted(layouts)
    remaining = size_aware_join(
        members, layouts.filter("rim = 0"), layout_count, ["path"], "left_anti"
    )
    with_layout = size_aware_join(remaining, layouts, layout_count, ["path"])
    in_main_core = col("core") == col("main_core")
    doc_hash = xxhash64("doc")
    rim_blocks = coalesce("rim", "blocks")
    core_blocks = zeroifnull("core_blocks")
    block = when(in_main_core, rim_blocks + pmod(doc_hash, core_blocks)).otherwise(
        pmod(doc_hash, rim_blocks)
    )
    return with_layout.withColumns(
        {
            "block": block,
            "blocks": when(in_main_core, rim_blocks).otherwise(
                rim_blocks + core_blocks
            ),
            "earlier": array_compact(array_append("earlier", col("core"))),
        }
    )


def _compare_blocks(
    members: DataFrame, texts: DataFrame, join: SimilarityJoinConfig
) -> DataFrame:
    """Compare each member's `block` with the first `blocks` blocks of its bucket."""
    tiled = members.withColumn(
        "other", expr("explode(sequence(0, blocks - 1))")
    ).selectExpr(
        "xxhash64(path, least(block, other), greatest(block, other)) AS tile",
        "doc",
        "copies",
        "n_shingles",
        "sketch",
        "tinyint(sign(block - other)) AS side",
        "earlier",
    )
    candidates = _in_tiles(
        tiled,
        partial(tiles.screen, threshold=join.threshold),
        f"tile long, doc {DOC_KEY_TYPE}, copies long, partners binary",
    )
    return _in_tiles(
        _join_texts(candidates, texts),
        partial(tiles.verify, width=join.width, threshold=join.threshold),
        f"doc {DOC_KEY_TYPE}, links long, root {DOC_KEY_TYPE}",
    )


def _join_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each `doc` to its `text`; a Bloom filter keeps most other texts out of the shuffle."""
    filtered_texts = bloom_prefilter(texts, ["doc.doc_id"], rows.select("doc.doc_id"))
    return rows.join(filtered_texts.dropDuplicates(["doc"]), "doc")


def _in_tiles(rows: DataFrame, step: partial, schema: str) -> DataFrame:
    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), "tile")
    sorted_rows = partitioned.sortWithinPartitions("tile", "doc")
    return materialize(
        sorted_rows.mapInArrow(
            lambda partition: tiles.map_tiles(step, partition), schema
        )
    )
