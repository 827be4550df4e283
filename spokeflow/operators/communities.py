"""Modularity-based community detection using a parallel variant of the Louvain method."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.numbers import or_zero
from spokeflow.operators.graph import (
    PartitionedEdges,
    edge_nodes,
    placed_edges,
    self_loops,
)
from spokeflow.operators.joins import lookup_join, materialize_with_size
from spokeflow.runtime.workspace import (
    Materializer,
    materialize,
    materialize_with_metrics,
    step_tables,
)

# Minimum modularity gain that counts as progress.
MIN_GAIN = 1e-3

# Each sweep applies only about half the proposed moves, so end a level after this many stall.
MAX_STALLED_SWEEPS = 2


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign a community ``label`` to each node, treating edges (src, dst, weight) as undirected.

    Nodes move to the neighboring community with the highest modularity gain. Each community is then
    contracted to a single node, and the process repeats until modularity stops improving.
    """
    edges = edges.select("src", "dst", "weight")
    symmetric_edges = edges.union(edges.select("dst", "src", "weight"))
    membership = None
    with step_tables(edges.sparkSession) as checkpoint:
        graph = _sum_edge_weights(
            symmetric_edges.union(self_loops(edge_nodes(edges), weight=0))
        )
        graph, (total_weight,) = materialize_with_metrics(
            graph, F.sum("weight"), keep=checkpoint
        )
        while True:
            degrees = graph.groupBy("dst").agg(
                F.sum("weight").cast("double").alias("degree")
            )
            singletons, size_bytes = materialize_with_size(
                degrees.selectExpr("dst AS node", "dst AS label", "degree")
            )
            edges_with_degree = lookup_join(
                graph, degrees.toDF("dst", "dst_degree"), ["dst"]
            )
            with placed_edges(edges_with_degree, size_bytes) as level_edges:
                labels, gain = _move_nodes(
                    level_edges, singletons, float(total_weight or 1), checkpoint
                )
            if membership is None:
                membership = labels
            else:
                membership = checkpoint(
                    _relabel_nodes(level_edges, membership, labels, "label")
                )
            if gain < MIN_GAIN:
                return materialize(membership)
            graph = checkpoint(
                _sum_edge_weights(
                    _relabel_nodes(level_edges, graph, labels, "src", "dst")
                )
            )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _relabel_nodes(
    edges: PartitionedEdges, df: DataFrame, labels: DataFrame, *columns: str
) -> DataFrame:
    """Replace the node IDs in the given columns with their community labels."""
    for column in columns:
        df = edges.look_up(df, labels.toDF(column, "renamed"), column)
        df = df.drop(column).withColumnRenamed("renamed", column)
    return df


def _move_nodes(
    edges: PartitionedEdges,
    labels: DataFrame,
    total_weight: float,
    checkpoint: Materializer,
) -> tuple[DataFrame, float]:
    """Move nodes until modularity stalls, and return the best (node, label) rows and their gain."""
    metrics = [or_zero(F.sum("score")), F.count_if(F.col("wish") != F.col("label"))]
    history = []
    for sweep in count():
        proposals = _propose_moves(edges, labels, total_weight)
        proposals, (modularity, pending_moves) = materialize_with_metrics(
            proposals, *metrics, keep=checkpoint
        )
        history.append((modularity, proposals))
        scores = [score for score, _ in history]
        if (
            not pending_moves
            or max(scores) < max(scores[:-MAX_STALLED_SWEEPS], default=-1) + MIN_GAIN
        ):
            break
        # Rehash labels each sweep and only move to a lower hash, so two nodes cannot swap labels.
        current_hash, proposed_hash = (
            F.xxhash64(name, F.lit(sweep)) for name in ("label", "wish")
        )
        new_label = F.when(proposed_hash < current_hash, F.col("wish")).otherwise(
            F.col("label")
        )
        labels = proposals.select("node", new_label.alias("label"), "degree")
    modularity, best_labels = max(history, key=lambda entry: entry[0])
    return best_labels.select("node", "label"), modularity - history[0][0]


def _propose_moves(
    edges: PartitionedEdges, labels: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node's current label, proposed label (``wish``) and modularity contribution."""
    volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    is_self_loop = F.col("src") == F.col("dst")
    candidates = (
        edges.carrying(edges.look_up(labels, volumes, "label"))
        .groupBy(F.col("dst").alias("node"), "label")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.when(is_self_loop, 0).otherwise(F.col("weight"))).alias("pull"),
            F.bool_or(is_self_loop).alias("is_own"),
            F.max("volume").alias("volume"),
            F.max("dst_degree").alias("degree"),
        )
    )
    is_current = F.col("is_own")
    degree = F.col("degree")
    volume = F.col("volume")
    gain = (
        F.col("pull")
        - degree * (volume - F.when(is_current, degree).otherwise(0)) / total_weight
    )
    score = (F.col("weight") - degree * volume / total_weight) / total_weight
    return candidates.groupBy("node").agg(
        F.max(F.when(is_current, F.col("label"))).alias("label"),
        F.max_by("label", F.struct(gain, is_current, "label")).alias("wish"),
        F.max(degree).alias("degree"),
        F.max(F.when(is_current, score)).alias("score"),
    )
