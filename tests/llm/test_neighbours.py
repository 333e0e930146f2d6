from itertools import islice

import numpy as np
import pytest

from schemaledger.llm.neighbours import (
    MultiprobeIndex,
    SearchConfig,
    find_nearest_neighbours,
    generate_perturbations,
)

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("shape", ["uniform", "mixed norms", "hot vector"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 32), np.float32)
    if shape == "mixed norms":
        vectors *= rng.lognormal(size=(3000, 1))
    if shape == "hot vector":
        vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), SearchConfig(max_rows=1200)
    )
    scores = np.einsum("ij,kj->ik", vectors[::20].astype(float), vectors.astype(float))
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    exact_top_k = np.argsort(-scores, kind="stable")[:, :20]
    rows = neighbours_df.orderBy("query_id", "rank").collect()
    assert [row.rank for row in rows] == [*range(1, 21)] * 150
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert [r.score for r in rows] == pytest.approx(
        [scores[r[0] // 20, r.vec_id] for r in rows]
    )
    assert (
        np.mean([row.vec_id in exact_top_k[row.query_id // 20] for row in rows]) >= 0.93
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [2.0, 5.0]), (2, [2.0, -1.0]), (3, [-1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [9.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        valid_rows[1],
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS score"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"),
        SearchConfig(max_rows=5),
    )
    expected = [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    assert sorted(row[:4] for row in neighbours_df.collect()) == expected
    assert (
        find_nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0)).collect()
        == []
    )


def test_perturbations_are_ordered_by_boundary_distance_and_exclude_opposite_pairs():
    assert list(islice(generate_perturbations(8), 4)) == [(), (0,), (1,), (0, 1)]
    assert (
        len(set(generate_perturbations(3)))
        == len(list(generate_perturbations(3)))
        == 3**3
    )


def test_more_probes_add_candidates_without_full_scan():
    points = np.random.default_rng(2).standard_normal((4000, 16))
    index = MultiprobeIndex(points, tables=4, hashes=12, width=8.0, seed=0)
    single_probe = index.candidates(points[0], 1)
    multi_probe = index.candidates(points[0], 30)
    assert (
        single_probe[0]
        and (single_probe <= multi_probe).all()
        and single_probe.sum() < multi_probe.sum() < 2000
    )
