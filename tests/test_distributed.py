"""Test distributed joins, windows and graph algorithms against reference implementations."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, count, permutations
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when

from schemaledger.distributed import graphs, in_task, joins, ordered, scratch
from schemaledger.distributed.similarity import find_similar_sets
from schemaledger.session import GROUP_LIMIT_SETTING
from tests.builders import at, configured, values


def test_running_columns_carry_across_partitions_of_skewed_groups(spark, spread_out):
    rng = random.Random(1)
    groups = ["hot"] * 150 + [None] * 40 + ["a", "a", "b"]
    rows = [
        (group, n, rng.choice([None, rng.randrange(50)]))
        for n, group in enumerate(groups)
    ]
    expected = {}
    for group, position, _ in rows:
        before = [value for g, n, value in rows if g == group and n < position]
        after = [value for g, n, value in rows if g == group and n > position]
        non_null = [value for value in before if value is not None]
        neighbours = (before or [None])[-1], (after or [None])[0]
        expected[position] = [
            len(before),
            sum(non_null),
            max(non_null, default=None),
            *neighbours,
        ]

    running_columns = {
        "count": ordered.count_preceding(),
        "sum": ordered.sum_preceding("value"),
        "max": ordered.max_preceding("value"),
        "previous": ordered.previous("value"),
        "following": ordered.following("value"),
    }
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "name string, n int, value int"
    )
    result_df = ordered.with_running_columns(df, ["name"], ["n"], **running_columns)
    assert {
        n: actual for n, *actual in values(result_df, "n", *running_columns)
    } == expected


def test_skewed_group_is_partitioned_evenly(spark, spread_out):
    df = spark.range(8000).withColumn("name", lit("hot"))
    numbered_df = ordered.with_running_columns(
        df, ["name"], ["id"], earlier=ordered.count_preceding()
    )
    partition_counts_df = (
        numbered_df.filter("earlier = id").groupBy(spark_partition_id()).count()
    )
    sizes = values(partition_counts_df, "count")
    assert sum(sizes) == 8000
    assert max(sizes) < 1500


@pytest.mark.parametrize("inclusive, expected", [(False, [5, 1, 0]), (True, [5, 3, 0])])
def test_with_later_facts_aggregates_subsequent_rows_per_group(
    spark, spread_out, inclusive, expected
):
    schema = "db_id int, time timestamp_ntz, amount int"
    cutoffs_df = spark.createDataFrame(
        [(1, None, 0), (1, at(2), 0), (2, at(0), 0)], schema
    )
    facts_df = spark.createDataFrame(
        [(1, t, 1) for t in (None, at(1), at(2), at(2), at(3))], schema
    )
    aggs = {"later": ordered.sum_preceding("amount")}
    result_df = ordered.with_later_facts(
        cutoffs_df, facts_df, ["db_id"], "time", inclusive=inclusive, **aggs
    )
    assert values(result_df, "later") == sorted(expected)


@pytest.fixture(scope="module")
def sides(spark):
    def make_join_input(name: str, num_rows: int, num_keys: int):
        key = when(col("id") % 7 > 0, col("id") % num_keys)
        return spark.range(num_rows).select(key.alias("key"), col("id").alias(name))

    return make_join_input("left", 60, 5), make_join_input("right", 30, 3)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spread_out, sides, how):
    left, right = sides
    assert values(joins.lookup_join(left, right, ["key"], how)) == values(
        left.join(right, "key", how)
    )


def test_grid_join_matches_builtin_join(spread_out, sides, monkeypatch):
    monkeypatch.setattr(joins, "GRID_BLOCK_ROWS", 3)
    left, right = sides
    assert values(joins.grid_join(left, right, ["key"])) == values(
        left.join(right, "key")
    )


def test_lookup_join_triggers_aqe_skew_split_where_builtin_join_does_not(
    spark, spread_out
):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )
    counts_df = skewed_df.groupBy("key").count()
    rare_keys_df = spark.range(1, 9).toDF("key")
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }

    def uses_skew_join(joined_df) -> bool:
        joined_df.collect()
        return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    with configured(spark, skew_conf):
        assert uses_skew_join(joins.lookup_join(skewed_df, counts_df, ["key"]))
        assert uses_skew_join(
            joins.lookup_join(
                skewed_df,
                joins.lookup_join(counts_df, rare_keys_df, ["key"], "anti"),
                ["key"],
            )
        )
        assert not uses_skew_join(skewed_df.join(counts_df, "key", "left"))


def test_salted_join_distributes_hot_key_across_partitions(spark, spread_out):
    skewed_df = spark.range(4000).selectExpr(
        "id", "IF(id < 3000, 1, nullif(id, 3000)) AS key"
    )
    lookup_df = spark.range(0, 4000, 1, 2).selectExpr("int(id) AS key", "-id AS value")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = joins.salted_join(
            skewed_df, lookup_df, ["key"], spread="id", probe=skewed_df
        )
        actual = values(
            joined_df.withColumn("task", spark_partition_id()), "key", "value", "task"
        )
    assert [row[:2] for row in actual] == values(
        skewed_df.join(lookup_df, "key", "left"), "key", "value"
    )
    assert len({partition_id for key, _, partition_id in actual if key == 1}) >= 4


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(-500, 500).selectExpr("int(id * 7)")
    matched_ids = set(
        values(
            joins.bloom_prefilter(spark.range(-50_000, 50_000), ["id"], keys_df), "id"
        )
    )
    assert matched_ids >= set(range(-3500, 3500, 7))
    assert len(matched_ids) < 1020


def reference_distances(edges) -> dict[tuple, int]:
    """Return the shortest path length for each (source, target) pair connected by a path."""
    distances = dict.fromkeys(edges, 1)
    for length in count(2):
        new_pairs = {
            (a, d) for a, b in distances for c, d in edges if b == c
        } - distances.keys()
        if not new_pairs:
            return distances
        distances |= dict.fromkeys(new_pairs, length)


def shortest(edges) -> list:
    return sorted(
        (a, b, hops)
        for (a, b), hops in reference_distances(edges).items()
        if a != b and a % 2
    )


def nearest(edges) -> list:
    paths = [*shortest(edges), *((a, a, 0) for a, _ in edges if a % 2)]
    farthest_first = sorted(paths, key=lambda path: (path[2], path[0]), reverse=True)
    return sorted(
        {node: (node, origin, hops) for origin, node, hops in farthest_first}.values()
    )


def longest(edges) -> list:
    paths = reference_distances(edges)

    def max_depth(node) -> int:
        return max((1 + max_depth(b) for a, b in edges if a == node), default=0)

    nodes_reaching_cycle = {a for a, b in paths if (b, b) in paths}
    return [
        (a, None if a in nodes_reaching_cycle else max_depth(a))
        for a in sorted({a for a, _ in edges})
    ]


def cycles(edges) -> list:
    paths = reference_distances(edges)
    groups = defaultdict(list)
    for a, b in paths:
        if (b, a) in paths:
            groups[a].append(b)
    return sorted((node, min(group)) for node, group in groups.items())


def components(edges) -> list:
    return cycles([*edges, *((b, a) for a, b in edges)])


GRAPH_ALGORITHMS = {
    "shortest_paths": shortest,
    "nearest_origins": nearest,
    "longest_paths": longest,
    "cycle_groups": cycles,
    "connected_components": components,
}
NODES = st.integers(-2, 9)


@pytest.mark.parametrize("search", GRAPH_ALGORITHMS)
@given(
    st.lists(
        st.tuples(NODES, NODES).filter(lambda e: e[0] != e[1]), max_size=20, unique=True
    )
)
def test_in_task_graph_algorithms_match_reference(search, edges):
    has_origins = search in ("shortest_paths", "nearest_origins")
    input_edges = [(a, b, a % 2) for a, b in edges] if has_origins else edges
    assert sorted(getattr(in_task, search)(input_edges)) == GRAPH_ALGORITHMS[search](
        edges
    )


def random_graph(seed: int, acyclic: bool = False) -> list[tuple]:
    rng = random.Random(seed)
    candidate_edges = (combinations if acyclic else permutations)(
        rng.sample(range(-2, 12), 10), 2
    )
    return rng.sample(list(candidate_edges), rng.randrange(1, 17))


# Each fleet includes graphs both above and below the group size limit.
FLEET_GRAPHS = {
    "chain": [[(n + 1, n) for n in range(6)] + [(5, 1)], [(1, 2), (2, 1), (3, 1)]],
    "acyclic": [random_graph(seed, acyclic=True) for seed in range(30)],
    "tangled": [random_graph(seed) for seed in range(100)],
}


@pytest.mark.parametrize("search", GRAPH_ALGORITHMS)
@pytest.mark.parametrize("shape", FLEET_GRAPHS)
def test_distributed_graph_algorithms_match_reference(spark, spread_out, search, shape):
    edges_by_db = dict(enumerate(FLEET_GRAPHS[shape]))
    rows = [
        (db_id, a, b, a % 2 == 1)
        for db_id, edges in edges_by_db.items()
        for a, b in edges
    ]
    edges = spark.createDataFrame(
        rows, "db_id long, source long, target long, is_origin boolean"
    )
    expected = [
        (db_id, *row)
        for db_id, db_edges in edges_by_db.items()
        for row in GRAPH_ALGORITHMS[search](db_edges)
    ]
    assert values(getattr(graphs, search)(edges)) == expected


def test_long_chain_in_large_graph_converges_in_few_iterations(spark, monkeypatch):
    materialize_spy = Mock(wraps=graphs.materialize_counted)
    monkeypatch.setattr(graphs, "materialize_counted", materialize_spy)
    source_expr = "IF(id <= 300, id - 1, 0) AS source"
    edges = spark.range(1, 2001).selectExpr("1L AS db_id", source_expr, "id AS target")
    with configured(spark, {GROUP_LIMIT_SETTING: "1000"}):
        paths = graphs.shortest_paths(edges.withColumn("is_origin", col("source") == 0))
    assert values(paths, "distance") == [1] * 1700 + list(range(1, 301))
    assert materialize_spy.call_count < 10


def test_dense_graph_origins_are_distributed_across_partitions(spark):
    rows = [(1, a, b, True) for a, b in permutations(range(60), 2)]
    edges = spark.createDataFrame(
        rows, "db_id long, source long, target long, is_origin boolean"
    )
    with configured(spark, {GROUP_LIMIT_SETTING: str(len(rows))}):
        paths = graphs.shortest_paths(edges)
    assert values(paths) == [(1, a, b, 1) for _, a, b, _ in rows]
    assert paths.select(spark_partition_id()).distinct().count() > 1


def test_handles_paths_deeper_than_recursion_limit():
    cycle_edges = [(n, (n + 1) % 5000) for n in range(5000)]
    assert dict(in_task.longest_paths(cycle_edges[:-1]))[0] == 4999
    assert dict(in_task.cycle_groups(cycle_edges)) == dict.fromkeys(range(5000), 0)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng, token_sets = random.Random(2), []
    for size in (3, 5, 6, 9, 14, 15, 29, 31, 60, 250):
        base_tokens = rng.sample(range(2 * size), size)
        for _ in range(12):
            extra_tokens = rng.sample(range(3 * size), rng.randrange(size // 6 + 2))
            token_sets.append(
                {
                    *rng.sample(base_tokens, size - rng.randrange(size // 6 + 2)),
                    *extra_tokens,
                }
            )
    expected = [
        (i % 2, i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
        if i % 2 == j % 2
        and min(len(a), len(b)) >= 5
        and len(a & b) >= threshold * len(a | b)
    ]
    rows = [
        (i % 2, i, [str(token) for token in tokens])
        for i, tokens in enumerate(token_sets)
    ]
    df = spark.createDataFrame(rows, "db_id long, id long, tokens array<string>")
    assert len(expected) > 50
    assert values(find_similar_sets(df, threshold, min_size=5)) == sorted(expected)


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_table_dir(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        scoped_dir = get_table_dir(scratch.materialize(spark.range(1)))
        assert scoped_dir.is_relative_to(urlparse(scratch.get_shared_dir(spark)).path)
    assert unscoped_dir.exists()
    assert not scoped_dir.exists()


def test_result_is_readable_after_intermediate_tables_are_deleted(spark):
    intermediate_paths = []

    def build():
        intermediate_df = scratch.materialize(spark.range(3))
        intermediate_paths.extend(
            Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()
        )
        return intermediate_df.filter("id > 0")

    assert values(scratch.materialize_and_clean_up(spark, build), "id") == [1, 2]
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        scratch.get_shared_dir(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.get_shared_dir(mock_spark) == "hdfs:///shared"
