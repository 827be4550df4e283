"""Graph algorithms built on iterative joins. Each runs to convergence with no iteration limit."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.numbers import or_zero
from spokeflow.operators.hot_keys import find_hot_keys
from spokeflow.operators.joins import lookup_join, materialize_with_size
from spokeflow.runtime.settings import BROADCAST_BYTES, get_shuffle_partitions
from spokeflow.runtime.workspace import (
    cached,
    materialize,
    materialize_with_metrics,
    step_tables,
)

# Iterations chained into one plan before truncating lineage and checking convergence.
RANK_STEPS_PER_CHECK = 8
PATH_STEPS_PER_CHECK = 4


@dataclass(frozen=True)
class PartitionedEdges:
    """Edges (src, dst, ...) partitioned once, so that each iteration only moves node values.

    ``lanes`` is the array of salts for a source node, or None if the node values can be broadcast.
    """

    placed: DataFrame
    lanes: Column | None

    def carrying(self, node_values: DataFrame) -> DataFrame:
        """Inner join the edges to ``node_values`` (node, ...) on the source node."""
        node_values = node_values.withColumnRenamed("node", "src")
        if self.lanes is None:
            return self.placed.join(F.broadcast(node_values), "src")
        node_values = node_values.withColumn("lane", F.explode(self.lanes))
        return self.placed.join(node_values.hint("merge"), ["src", "lane"])

    def look_up(self, df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        """Join to a lookup table no larger than the node values, reusing their size estimate."""
        if self.lanes is None:
            return df.join(F.broadcast(lookup_df), key)
        return lookup_join(df, lookup_df, [key], "inner")


@contextmanager
def placed_edges(edges: DataFrame, value_bytes: int) -> Iterator[PartitionedEdges]:
    """Partition and cache edges for joins with node values of size ``value_bytes``.

    If the values can be broadcast, edges are partitioned by destination so iterations need no
    shuffle. Otherwise they are partitioned by source, salting hot keys and replicating their values.
    """
    if value_bytes <= BROADCAST_BYTES.of(edges.sparkSession):
        partitioned_df = edges.repartition("dst")
        salts = None
    else:
        is_hot = find_hot_keys(edges, ["src"])
        num_partitions = get_shuffle_partitions(edges.sparkSession)
        num_salts = (
            F.lit(1) if is_hot is None else F.when(is_hot, num_partitions).otherwise(1)
        )
        salts = F.sequence(F.lit(0), num_salts - 1)
        partitioned_df = (
            edges.withColumn("lane", F.pmod(F.hash("dst"), num_salts))
            .repartition(num_partitions, "src", "lane")
            .sortWithinPartitions("src", "lane")
        )
    with cached(partitioned_df):
        yield PartitionedEdges(partitioned_df, salts)


def self_loops(nodes: DataFrame, **columns: float) -> DataFrame:
    """Create a self-loop for each node, which preserves its row across iterations."""
    constants = [F.lit(value).alias(name) for name, value in columns.items()]
    return nodes.select(
        F.col("node").alias("src"), F.col("node").alias("dst"), *constants
    )


def edge_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that appears as a source or destination."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute each node's PageRank (``rank``) from weighted edges (src, dst, weight).

    The random walk follows an edge with probability ``damping``. Otherwise, or at a dangling node,
    it teleports to a random node. Both cases teleport uniformly, so ranks are proportional to the
    solution of ``x = 1 - damping + damping * inflow(x)``. Once the maximum residual is at most
    ``e * (1 - damping)``, every x is within relative error ``e`` of that solution. This guarantees
    that each rank is within the relative ``tolerance``, regardless of how x was computed.
    """
    ranks, size_bytes = materialize_with_size(
        edge_nodes(edges).withColumn("rank", F.lit(1.0))
    )
    outflows = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions = lookup_join(edges, outflows, ["src"]).selectExpr(
        "src", "dst", "weight / outflow"
    )
    rank = F.col("rank")
    prev_rank = F.col("before")
    target = F.col("target")
    rank_aggs = [
        F.max(F.when(F.col("src") == F.col("dst"), rank)).alias("before"),
        (1 - damping + damping * F.sum(rank * F.col("share"))).alias("target"),
    ]
    metrics = [or_zero(F.max(F.abs(target - prev_rank))), F.sum(target)]
    step_sizes = _chebyshev_step_sizes(damping)
    prev_residual = math.inf
    with (
        placed_edges(
            materialize(self_loops(ranks, share=0.0).union(transitions)), size_bytes
        ) as graph,
        step_tables(edges.sparkSession) as checkpoint,
    ):
        while True:
            for step_size in step_sizes:
                ranks = (
                    graph.carrying(ranks)
                    .groupBy(F.col("dst").alias("node"))
                    .agg(*rank_aggs)
                )
                ranks = ranks.withColumn(
                    "rank", prev_rank + step_size * (target - prev_rank)
                )
            ranks, (residual, total) = materialize_with_metrics(
                ranks, *metrics, keep=checkpoint
            )
            if residual <= (1 - damping) * tolerance / (2 + tolerance):
                return materialize(
                    ranks.select("node", (target / (total or 1.0)).alias("rank"))
                )
            if residual > prev_residual * damping ** len(step_sizes):
                step_sizes = [1.0] * len(step_sizes)
            prev_residual = residual


def _chebyshev_step_sizes(damping: float) -> list[float]:
    """Return step sizes that halve the iteration count, unless the graph has one-way cycles."""
    num_steps = RANK_STEPS_PER_CHECK
    return [
        1 / (1 - damping * math.cos(math.pi * (step + 0.5) / num_steps))
        for step in range(num_steps)
    ]


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the minimum ``cost`` from any source to each reachable node, breaking ties by ``hops``.

    Edges are (src, dst, length), with positive integer lengths.
    """
    zero = F.lit(0).cast("long")
    initial_cols = [
        "node",
        zero.alias("cost"),
        zero.alias("hops"),
        F.lit(True).alias("improved"),
    ]
    nodes, size_bytes = materialize_with_size(
        edge_nodes(edges).union(sources.select("node")).distinct().select(*initial_cols)
    )
    edges_with_loops = materialize(
        edges.select("src", "dst", "length").union(self_loops(nodes, length=0))
    )
    is_hop = F.col("length") > 0
    candidate = F.struct(
        (F.col("cost") + F.col("length")).alias("cost"),
        (F.col("hops") + is_hop.cast("long")).alias("hops"),
        is_hop.alias("improved"),
    )
    paths = sources.select(*initial_cols)
    with (
        placed_edges(edges_with_loops, size_bytes) as graph,
        step_tables(edges.sparkSession) as checkpoint,
    ):
        while True:
            for _ in range(PATH_STEPS_PER_CHECK):
                paths = (
                    graph.carrying(paths)
                    .filter(F.col("improved") | ~is_hop)
                    .groupBy(F.col("dst").alias("node"))
                    .agg(F.min(candidate).alias("best"))
                    .select("node", "best.*")
                )
            paths, (improved_count,) = materialize_with_metrics(
                paths, F.count_if("improved"), keep=checkpoint
            )
            if not improved_count:
                return materialize(paths.drop("improved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes in edges (src, dst) to the smallest node of their ``component``, omitting its row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which repeatedly halve the length of long chains.
    """
    pairs = edges.filter("src != dst").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other")
    )
    node = F.col("node")
    neighbor = F.col("other")
    min_neighbor = F.col("hub")
    leaf = F.when(neighbor == min_neighbor, node).otherwise(neighbor)
    is_unconverged = (F.count("*") > 1) & F.bool_or(neighbor < node)
    with step_tables(edges.sparkSession) as checkpoint:
        while True:
            larger_neighbors = _with_min_neighbor(_symmetrize(pairs)).filter(
                neighbor > node
            )
            pairs = larger_neighbors.select(
                neighbor.alias("node"), min_neighbor.alias("other")
            )
            pairs = _with_min_neighbor(pairs).select(
                leaf.alias("node"), min_neighbor.alias("other")
            )
            pairs = checkpoint(pairs.distinct())
            node_status = (
                _symmetrize(pairs)
                .groupBy("node")
                .agg(is_unconverged.alias("is_unsettled"))
            )
            if node_status.filter("is_unsettled").isEmpty():
                return materialize(pairs.withColumnRenamed("other", "component"))


def _symmetrize(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.select("other", "node"))


def _with_min_neighbor(pairs: DataFrame) -> DataFrame:
    """Add a ``hub`` column with the minimum ID among each node and its neighbors."""
    min_neighbors = pairs.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("hub")
    )
    return lookup_join(pairs, min_neighbors, ["node"], "inner")
