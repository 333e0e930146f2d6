"""Maximum inner product search by multi-probe p-stable LSH (Datar et al., 2004; Lv et al., 2007).

Vectors are sharded by a hash of their id, so that duplicate vectors do not cause skew. Each task
indexes one shard and searches it for one block of queries, and the top candidates from all shards
are then merged.
"""

import heapq
from collections.abc import Iterator
from itertools import islice
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from schemaledger.llm.batches import sizes_to_offsets, concat_ranges
from schemaledger.session import get_shuffle_partitions

_PROBE_STEPS = (1, 2, 4, 8, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512)
_WIDTH_PER_DISTANCE = 2.5
_SLOTS_PER_VECTOR = 4
# Shard size scales with the square root of the row count, keeping shard count and size moderate.
_SHARD_ROWS_SQRT_FACTOR = 64
_CELL_KEY = ["dimensions", "shard", "block"]


class SearchConfig(NamedTuple):
    """Search parameters and partition sizing.

    Each query returns `k` neighbours. A task builds `tables` hash tables and uses the fewest probes
    that reach `recall`, measured against brute force on a sample of at most `sample_queries` of its
    queries. Shards and query blocks are capped at roughly `max_rows` rows.
    """

    k: int = 20
    recall: float = 0.95
    tables: int = 24
    sample_queries: int = 64
    max_rows: int = 2**16
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate top-k vectors by inner product, excluding its own id.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Returns `query_id`, `rank`
    (1-based, ties broken by lowest id), `vec_id`, `score` (exact, in double precision) and
    `sample_recall`, the recall measured on a sample by the task that produced the row.

    A row is skipped if its id is null, or its vector is null, zero, or has a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate ids count once, with their
    highest score. A query with at most `k` candidates returns all of them.
    """
    vector_count = vectors.count()
    shard_rows = min(_SHARD_ROWS_SQRT_FACTOR * sqrt(vector_count + 1), config.max_rows)
    num_shards = max(1, ceil(vector_count / shard_rows))
    num_blocks = max(1, ceil(queries.count() / shard_rows))

    def assign_cells(
        df: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return _filter_valid_vectors(df).select(
            "*",
            lit(hash_col == "block").alias("is_query"),
            size("embedding").alias("dimensions"),
            pmod(F.hash("vec_id"), num_buckets).alias(hash_col),
            explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
        )

    candidates_df = (
        assign_cells(vectors, "shard", num_shards, "block", num_blocks)
        .unionByName(assign_cells(queries, "block", num_blocks, "shard", num_shards))
        .repartition(
            max(get_shuffle_partitions(vectors.sparkSession), num_shards), *_CELL_KEY
        )
        .groupBy(*_CELL_KEY)
        .applyInArrow(
            lambda cell: _search_cell(cell, config),
            "query_id long, vec_id long, score double, sample_recall double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= config.k).select(
        "query_id", "rank", "vec_id", "score", "sample_recall"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.selectExpr("bigint(vec_id) AS vec_id", "embedding AS embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    )


def generate_perturbations(hashes: int) -> Iterator[tuple[int, ...]]:
    """Yield perturbation sets (bucket boundaries to cross), most likely to find a neighbour first.

    Boundary 0 is nearest to the query, and boundary 2 * hashes - 1 - n is opposite boundary n. Sets
    are popped from a min-heap by cost, the sum of their boundaries' expected squared distances.
    """
    scale = 4 * (hashes + 1) * (hashes + 2)
    near_costs = [n * (n + 1) / scale for n in range(1, hashes + 1)]
    costs = near_costs + [
        1 - n / (hashes + 1) + near_costs[n - 1] for n in range(hashes, 0, -1)
    ]
    yield ()
    heap = [(costs[0], (0,))] if hashes else []
    while heap:
        cost, boundaries = heapq.heappop(heap)
        if not any(len(costs) - 1 - boundary in boundaries for boundary in boundaries):
            yield boundaries
        if (next_boundary := boundaries[-1] + 1) < len(costs):
            expanded_cost = cost + costs[next_boundary]
            heapq.heappush(
                heap,
                (
                    expanded_cost - costs[boundaries[-1]],
                    (*boundaries[:-1], next_boundary),
                ),
            )
            heapq.heappush(heap, (expanded_cost, (*boundaries, next_boundary)))


class MultiprobeIndex:
    """LSH index whose tables are each keyed by `hashes` Gaussian projections quantized to `width`."""

    def __init__(
        self, points: np.ndarray, tables: int, hashes: int, width: float, seed: int
    ):
        rng = np.random.default_rng(seed)
        self._size = len(points)
        self._slots = _SLOTS_PER_VECTOR * len(points) + 1
        self._directions = (
            rng.standard_normal((points.shape[1], tables, hashes)) / width
        )
        self._shifts = rng.random((tables, hashes))
        # A slot is linear in the bucket coordinates, so crossing a boundary shifts it by a constant.
        self._strides = rng.integers(1, self._slots, (tables, hashes))
        self._table_starts = np.arange(tables) * self._slots
        perturbations = list(islice(generate_perturbations(hashes), _PROBE_STEPS[-1]))
        self._is_crossed = np.zeros((2 * hashes, len(perturbations)))
        for probe, boundaries in enumerate(perturbations):
            self._is_crossed[list(boundaries), probe] = 1
        chunks = np.array_split(points, len(points) // 4096 + 1)
        keys = np.concatenate([self._keys(self._project(chunk)) for chunk in chunks])
        slots = (keys % self._slots + self._table_starts).ravel()
        self._rows = (np.argsort(slots) // tables).astype(np.int32)
        counts = np.bincount(slots, minlength=tables * self._slots)
        self._bounds = sizes_to_offsets(counts).astype(np.int32)

    def candidates(self, point: np.ndarray, num_probes: int) -> np.ndarray:
        """Return a mask of the indexed points in the first `num_probes` buckets of any table."""
        projection = self._project(point)
        boundary_order = np.argsort(np.hstack([projection % 1, 1 - projection % 1]))
        steps = np.take_along_axis(
            np.hstack([-self._strides, self._strides]), boundary_order, 1
        )
        key_deltas = (steps.astype(float) @ self._is_crossed[:, :num_probes]).astype(
            np.int64
        )
        slots = (
            (self._keys(projection) + key_deltas.T) % self._slots + self._table_starts
        ).ravel()
        starts = self._bounds[slots]
        is_candidate = np.zeros(self._size, bool)
        is_candidate[
            self._rows[concat_ranges(starts, self._bounds[slots + 1] - starts)]
        ] = True
        return is_candidate

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self._directions, 1) + self._shifts

    def _keys(self, projections: np.ndarray) -> np.ndarray:
        return (np.floor(projections).astype(np.int64) * self._strides).sum(axis=-1)


class _Side(NamedTuple):
    """A task's indexed vectors or its queries, sorted by id.

    `points` are the vectors mapped onto the unit sphere with one extra dimension, where maximum
    inner product equals minimum Euclidean distance (Neyshabur and Srebro, 2015).
    """

    ids: np.ndarray
    vectors: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, is_query: bool) -> "_Side":
        table = table.sort_by("vec_id")
        values = table["embedding"].combine_chunks().flatten().to_numpy()
        vectors = values.astype(np.float64).reshape(len(table), -1)
        axis = 1 if is_query else None
        scaled = vectors / np.abs(vectors).max(axis=axis, keepdims=True)
        scaled /= np.linalg.norm(scaled, axis=1, keepdims=True).max(
            axis=axis, keepdims=True
        )
        extra_dim = np.sqrt(
            np.maximum(1 - np.square(scaled).sum(axis=1, keepdims=True), 0)
        )
        return cls(table["vec_id"].to_numpy(), vectors, np.hstack([scaled, extra_dim]))

    def best(
        self, rows: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top `k` distinct ids among `rows`."""
        # Unlike BLAS, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,kj->ki", self.vectors.take(rows, axis=0), queries).max(
            axis=0
        )
        ids = self.ids[rows]
        group_starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[: len(ids)])
        rows = rows[group_starts]
        scores = np.maximum.reduceat(scores, group_starts)
        candidates = np.arange(len(rows))
        if len(rows) > k:
            candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        return rows[top_k], scores[top_k]


def _build_tuned_index(
    shard: _Side, queries: _Side, config: SearchConfig
) -> tuple[MultiprobeIndex, int, float]:
    """Return an index, the fewest probes reaching the target recall, and the recall on the sample.

    If no probe count is enough, retry with fewer hashes, down to one bucket holding every vector.
    """
    shuffled_indices = np.random.default_rng(config.seed).permutation(len(queries.ids))
    ground_truth, distances = {}, []
    for query_idx in shuffled_indices[: config.sample_queries]:
        other_rows = np.flatnonzero(shard.ids != queries.ids[query_idx])
        ground_truth[query_idx], _ = shard.best(
            other_rows, queries.vectors[[query_idx]], config.k
        )
        distances.append(
            np.linalg.norm(
                shard.points[ground_truth[query_idx][-1:]] - queries.points[query_idx]
            )
        )
    width = _WIDTH_PER_DISTANCE * max(np.quantile(distances, 0.9), 1e-6)
    for hashes in [*range(len(shard.ids).bit_length(), 0, -2), 0]:
        index = MultiprobeIndex(shard.points, config.tables, hashes, width, config.seed)
        for num_probes in _PROBE_STEPS:
            is_found = np.concatenate(
                [
                    index.candidates(queries.points[i], num_probes)[true_rows]
                    for i, true_rows in ground_truth.items()
                ]
            )
            recall = is_found.mean() if len(is_found) else 1.0
            # Require a margin of two standard errors so a small sample does not pass by chance.
            if (
                recall - 2 * sqrt(recall * (1 - recall) / (len(is_found) + 1))
                >= config.recall
            ):
                return index, num_probes, recall
    raise ValueError(f"recall must be at most 1, not {config.recall}")


def _search_cell(cell: pa.Table, config: SearchConfig) -> pa.Table:
    is_query = cell["is_query"].to_numpy()
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    recall = 1.0
    if is_query.any() and not is_query.all():
        shard = _Side.of(cell.filter(~is_query), is_query=False)
        queries = _Side.of(cell.filter(is_query), is_query=True)
        index, num_probes, recall = _build_tuned_index(shard, queries, config)
        query_ids, group_starts = np.unique(queries.ids, return_index=True)
        for query_id, query_rows in zip(
            query_ids, np.split(np.arange(len(queries.ids)), group_starts[1:])
        ):
            is_other = shard.ids != query_id
            is_candidate = np.any(
                [
                    index.candidates(point, num_probes)
                    for point in queries.points[query_rows]
                ],
                0,
            )
            # Fall back to scanning the whole shard if the probed buckets hold too few vectors.
            for mask in (is_other & is_candidate, is_other):
                rows, scores = shard.best(
                    np.flatnonzero(mask), queries.vectors[query_rows], config.k
                )
                if len(rows) == config.k:
                    break
            results.append((np.full(len(rows), query_id), shard.ids[rows], scores))
    columns = dict(
        zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*results)))
    )
    return pa.table(columns | {"sample_recall": np.full(len(columns["score"]), recall)})
