"""Graph algorithms with no depth limit, run on one graph per database.

Every function takes edges with the columns `db_id`, `source` and `target`. Nodes can be of any
orderable type, and self-loops are not allowed. Nearly all databases have only a few dozen edges,
and each graph within the group limit is solved in a single pass. Larger graphs are distributed
across the cluster and pruned or solved with iterative joins, so only they incur a shuffle per step.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from schemaledger.distributed import in_task
from schemaledger.distributed.joins import lookup_join
from schemaledger.distributed.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metric,
)
from schemaledger.session import get_group_limit, get_shuffle_partitions

_EDGE_COLUMNS = ["db_id", "source", "target"]
_OUTPUT_BATCH_ROWS = 10_000
_STEPS_PER_MERGE = 16
# Approximate cap on the edges a task traverses across all origins, as a multiple of the group limit.
_SEARCHES_PER_TASK = 20


class _GraphAlgorithm(NamedTuple):
    """An in-memory graph algorithm and its output schema, where `{node}` stands for the node type."""

    solve: Callable[[list[tuple]], Iterator[tuple]]
    result: str


_SHORTEST_PATHS = _GraphAlgorithm(
    in_task.shortest_paths, "origin {node}, node {node}, distance int"
)
_NEAREST_ORIGINS = _GraphAlgorithm(
    in_task.nearest_origins, "node {node}, origin {node}, distance int"
)
_LONGEST_PATHS = _GraphAlgorithm(in_task.longest_paths, "node {node}, length int")
_CYCLE_GROUPS = _GraphAlgorithm(in_task.cycle_groups, "node {node}, component {node}")
_CONNECTED_COMPONENTS = _GraphAlgorithm(
    in_task.connected_components, "node {node}, component {node}"
)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from each `origin`, with its shortest `distance` in hops.

    The `is_origin` column of `edges` marks the source nodes to start from.
    """
    return _dispatch_by_graph_size(
        edges.select(*_EDGE_COLUMNS, "is_origin"),
        _SHORTEST_PATHS,
        _shortest_paths_by_joins,
    )


def nearest_origins(edges: DataFrame) -> DataFrame:
    """Return the nearest origin of each reachable `node`, including the origins themselves.

    Ties go to the smallest origin. `is_origin` is as in `shortest_paths`, but every node is visited
    only once.
    """
    return _dispatch_by_graph_size(
        edges.select(*_EDGE_COLUMNS, "is_origin"),
        _NEAREST_ORIGINS,
        _nearest_origins_by_joins,
    )


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the longest path `length` from each source `node`, or null if it reaches a cycle."""
    return _dispatch_by_graph_size(
        edges.select(*_EDGE_COLUMNS), _LONGEST_PATHS, _longest_paths_by_joins
    )


def cycle_groups(edges: DataFrame) -> DataFrame:
    """Label each `node` on a cycle with the smallest node in its strongly connected `component`."""
    return _dispatch_by_graph_size(
        edges.select(*_EDGE_COLUMNS), _CYCLE_GROUPS, _cycle_groups_by_joins
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its weakly connected `component`."""
    return _dispatch_by_graph_size(
        edges.select(*_EDGE_COLUMNS),
        _CONNECTED_COMPONENTS,
        _connected_components_by_joins,
    )


def _dispatch_by_graph_size(
    edges: DataFrame,
    algorithm: _GraphAlgorithm,
    solve_by_joins: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    limit = get_group_limit(edges.sparkSession)
    edges, edge_count = materialize_counted(edges)
    if edge_count <= limit:
        return _run_per_graph(edges, algorithm)
    graph_sizes = edges.groupBy("db_id").count()
    large_graphs, large_count = materialize_counted(
        graph_sizes.where(col("count") > limit)
    )
    if not large_count:
        return _run_per_graph(edges, algorithm)
    small_results = _run_per_graph(
        lookup_join(edges, large_graphs, ["db_id"], "left_anti"), algorithm
    )
    return small_results.unionByName(
        solve_by_joins(lookup_join(edges, large_graphs, ["db_id"], "left_semi"))
    )


def _run_per_graph(edges: DataFrame, algorithm: _GraphAlgorithm) -> DataFrame:
    """Run `algorithm` on many small graphs per task, holding one graph in memory at a time."""
    solve, result_ddl = algorithm
    schema = StructType.fromDDL(
        "db_id bigint, " + result_ddl.format(node=dict(edges.dtypes)["source"])
    )
    arrow_schema = to_arrow_schema(schema)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = (
            (db_id, *result_row)
            for (db_id, _), graph_edges in groupby(rows, itemgetter(0, -1))
            for result_row in solve([edge[1:-1] for edge in graph_edges])
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    partition_key = ["db_id", "block"]
    if algorithm is _SHORTEST_PATHS:
        # Set the partition count explicitly, or AQE would coalesce the blocks based on input size.
        partitioned = _replicate_by_origin_block(edges).repartition(
            get_shuffle_partitions(edges.sparkSession), *partition_key
        )
    else:
        partitioned = edges.withColumn("block", lit(0)).repartition(*partition_key)
    return partitioned.sortWithinPartitions(*partition_key).mapInArrow(
        solve_partition, schema
    )


def _replicate_by_origin_block(edges: DataFrame) -> DataFrame:
    """Replicate each graph once per `block` of its origins to bound the work per task."""
    graph_window = Window.partitionBy("db_id")
    edge_no = row_number().over(Window.partitionBy("db_id", "source").orderBy("target"))
    origin_count = count_if(col("is_origin") & (col("edge_no") == 1)).over(graph_window)
    max_edges_per_task = _SEARCHES_PER_TASK * get_group_limit(edges.sparkSession)
    return (
        edges.repartition("db_id")
        .withColumn("edge_no", edge_no)
        .withColumn(
            "blocks",
            ceil(origin_count * F.count("*").over(graph_window) / max_edges_per_task),
        )
        .where("blocks > 0")
        .withColumn("block", expr("explode(sequence(0, blocks - 1))"))
        .withColumn(
            "is_origin", expr("is_origin AND pmod(hash(source), blocks) = block")
        )
        .select(*_EDGE_COLUMNS, "is_origin", "block")
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"source": col("target"), "target": col("source")})


def _peel_edge_layers(edges: DataFrame) -> tuple[list[DataFrame], bool]:
    """Prune edges into sink nodes repeatedly; return the layers and whether the last fits in a task.

    Layer n, counting from 1, holds the edges that start a path of at least n edges. If the last
    layer does not fit in a task, all of its edges lead to a cycle.
    """
    limit = get_group_limit(edges.sparkSession)
    edges, edge_count = materialize_counted(edges)
    layers, previous_count = [edges], None
    while edge_count > limit and edge_count != previous_count:
        non_sink_nodes = edges.selectExpr("db_id", "source AS target").distinct()
        previous_count = edge_count
        edges, edge_count = materialize_counted(
            lookup_join(edges, non_sink_nodes, ["db_id", "target"], "left_semi")
        )
        layers.append(edges)
    return layers, edge_count <= limit


def _shortest_paths_by_joins(edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from each origin, all in parallel.

    Step n needs only the edges that end a path of n edges. Once those fit in a task, the remaining
    steps run in memory, so a long chain does not cost one shuffle per edge.
    """
    layers, fits_in_task = _peel_edge_layers(
        _reverse_edges(edges.select(*_EDGE_COLUMNS))
    )
    origins = edges.where("is_origin").selectExpr(
        "db_id", "source AS origin", "source AS node"
    )
    visited = frontier = materialize(origins.distinct().withColumn("distance", lit(0)))
    for step in count(1):
        candidate_edges = _reverse_edges(layers[min(step, len(layers)) - 1])
        is_last_step = fits_in_task and step == len(layers)
        if is_last_step:
            start_nodes = frontier.selectExpr(
                "db_id", "node AS source", "true AS is_origin"
            ).distinct()
            hops = _run_per_graph(
                candidate_edges.join(start_nodes, ["db_id", "source"], "left"),
                _SHORTEST_PATHS,
            )
        else:
            hops = candidate_edges.withColumn("length", lit(1))
        hops = hops.toDF("db_id", "node", "target", "length")
        frontier, frontier_size = materialize_counted(
            lookup_join(frontier, hops, ["db_id", "node"], "inner")
            .groupBy("db_id", "origin", col("target").alias("node"))
            .agg(F.min(col("distance") + col("length")).alias("distance"))
            .join(visited, ["db_id", "origin", "node"], "left_anti")
        )
        visited = visited.unionByName(frontier)
        if is_last_step or not frontier_size:
            break
        if step % _STEPS_PER_MERGE == 0:
            visited = materialize(visited)
    return visited.where("distance > 0")


def _nearest_origins_by_joins(edges: DataFrame) -> DataFrame:
    """Run a single multi-source breadth-first search from all origins."""
    origins = edges.where("is_origin").selectExpr(
        "db_id", "source AS node", "source AS origin"
    )
    visited = frontier = materialize(origins.distinct().withColumn("distance", lit(0)))
    hops = edges.selectExpr("db_id", "source AS node", "target")
    for step in count(1):
        frontier, frontier_size = materialize_counted(
            lookup_join(hops, frontier, ["db_id", "node"], "inner")
            .groupBy("db_id", col("target").alias("node"))
            .agg(F.min("origin").alias("origin"), lit(step).alias("distance"))
            .join(visited, ["db_id", "node"], "left_anti")
        )
        if not frontier_size:
            return visited
        visited = visited.unionByName(frontier)
        if step % _STEPS_PER_MERGE == 0:
            visited = materialize(visited)


def _longest_paths_by_joins(edges: DataFrame) -> DataFrame:
    (*outer_layers, remaining_edges), fits_in_task = _peel_edge_layers(edges)
    if fits_in_task:
        remaining_lengths = _run_per_graph(remaining_edges, _LONGEST_PATHS).withColumn(
            "length", col("length") + len(outer_layers)
        )
    else:
        remaining_lengths = remaining_edges.selectExpr(
            "db_id", "source AS node", "int(NULL) AS length"
        )
    layer_lengths = (
        layer.select("db_id", "source", lit(n))
        for n, layer in enumerate(outer_layers, 1)
    )
    max_length = when(F.count("length") == F.count("*"), F.max("length")).alias(
        "length"
    )
    return (
        reduce(DataFrame.union, layer_lengths, remaining_lengths)
        .groupBy("db_id", "node")
        .agg(max_length)
    )


def _find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Find each node's smallest descendant (`ahead`) and ancestor (`behind`), including itself."""
    label_key = ["db_id", "is_ahead", "node"]
    bidirectional_edges = edges.withColumn("is_ahead", lit(True)).unionByName(
        _reverse_edges(edges).withColumn("is_ahead", lit(False))
    )
    propagation_edges = bidirectional_edges.selectExpr(
        "db_id", "is_ahead", "target AS node", "source AS reader"
    )
    nodes = bidirectional_edges.selectExpr(
        "db_id", "is_ahead", "explode(array(source, target)) AS node"
    )
    labels, updated_count = materialize_counted(
        nodes.distinct().withColumn("label", col("node"))
    )
    while updated_count:
        # Pointer jumping: each node also reads its label's label, halving long chains at every step.
        shortcuts = labels.selectExpr(
            "db_id", "is_ahead", "label AS node", "node AS reader"
        )
        candidate_labels = lookup_join(
            propagation_edges.union(shortcuts), labels, label_key, "inner"
        ).selectExpr("db_id", "is_ahead", "reader AS node", "label", "NULL AS old")
        min_labels = (
            candidate_labels.union(
                labels.selectExpr(*label_key, "label", "label AS old")
            )
            .groupBy(*label_key)
            .agg(F.min("label").alias("label"), F.min("old").alias("old"))
        )
        labels, updated_count = materialize_with_metric(
            min_labels, expr("count_if(label < old)")
        )
    return labels.groupBy("db_id", "node").agg(
        max_by("label", "is_ahead").alias("ahead"),
        min_by("label", "is_ahead").alias("behind"),
    )


def _cycle_groups_by_joins(edges: DataFrame) -> DataFrame:
    """Find strongly connected components by forward and backward label propagation.

    Nodes whose smallest descendant and ancestor are the same node form that node's component. The
    members of any other component share both labels, so edges between nodes with different labels
    are removed and the search is repeated on the remaining graph.
    """
    components = []
    layers, fits_in_task = _peel_edge_layers(edges)
    while not fits_in_task:
        labels = materialize(_find_min_reachable_nodes(layers[-1]))
        # A node that equals both of its labels is on a cycle only if another node shares them.
        non_root_members = labels.where("ahead = behind AND ahead != node")
        components.append(
            _label_star_components(
                non_root_members.select("db_id", "node", "ahead").toDF(*_EDGE_COLUMNS)
            )
        )
        unassigned = labels.where("ahead != behind")
        sources, targets = (
            unassigned.withColumnRenamed("node", endpoint)
            for endpoint in _EDGE_COLUMNS[1:]
        )
        labeled_edges = lookup_join(layers[-1], sources, ["db_id", "source"], "inner")
        same_label_edges = lookup_join(
            labeled_edges, targets, ["db_id", "target", "ahead", "behind"], "left_semi"
        )
        layers, fits_in_task = _peel_edge_layers(
            same_label_edges.select(*_EDGE_COLUMNS)
        )
    return reduce(
        DataFrame.union, components, _run_per_graph(layers[-1], _CYCLE_GROUPS)
    )


def _connected_components_by_joins(edges: DataFrame) -> DataFrame:
    """Find components by alternating large-star and small-star steps (Kiveris et al., 2014).

    Each component contracts to a star around its smallest node in a logarithmic number of steps.
    """

    def with_min_neighbor(df: DataFrame) -> DataFrame:
        min_neighbors = df.groupBy("db_id", "source").agg(
            F.min("target").alias("least")
        )
        return lookup_join(df, min_neighbors, ["db_id", "source"], "inner")

    checksums = []
    while len(checksums) < 2 or checksums[-1] != checksums[-2]:
        large_stars = materialize(
            with_min_neighbor(edges.unionByName(_reverse_edges(edges)))
            .where("target > source")
            .selectExpr("db_id", "target AS source", "least(source, least) AS target")
            .distinct()
        )
        small_stars = with_min_neighbor(large_stars).selectExpr(
            "db_id", "IF(target = least, source, target) AS source", "least AS target"
        )
        edges, checksum = materialize_with_metric(
            small_stars.distinct(), bit_xor(xxhash64(*_EDGE_COLUMNS))
        )
        checksums.append(checksum)
    return _label_star_components(edges)


def _label_star_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its star's center as `component`. Edges must point to the centers."""
    members = edges.selectExpr(
        "db_id", "explode(array(source, target)) AS node", "target"
    )
    return members.distinct().withColumnRenamed("target", "component")
