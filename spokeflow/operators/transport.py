"""Distributed solver for the transportation problem, with distance as the cost.

An initial plan matches supply to demand along a space-filling curve. Its moves are then partitioned
into tiles of bounded size, and each tile is solved exactly, in parallel, with its supply and demand
fixed. This keeps the plan feasible and never increases its cost. Tiles alternate between sparse
samples of a wide area, which fix long-range detours, and whole neighborhoods. Iteration stops when
a lower bound proves the plan close enough to optimal, or a full pass yields no improvement.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.geo import EARTH_RADIUS_M, PRECISION_M, distance_m
from spokeflow.functions.numbers import or_zero, truncating_div
from spokeflow.operators.ordered import with_window_measures, running_max, running_sum
from spokeflow.runtime.workspace import (
    materialize,
    materialize_with_metrics,
    step_tables,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each tile's cost matrix is held in memory and has up to MOVES_PER_TILE ** 2 entries.
MOVES_PER_TILE = 400

# Accept a plan once its cost is provably within this factor of the optimum.
MAX_DETOUR = 1.5

# Number of districts in the coarse problem that provides dual prices for the lower bound.
PRICED_DISTRICTS = 1000


def plan_transport(sites: DataFrame, moves_per_tile: int = MOVES_PER_TILE) -> DataFrame:
    """Plan moves (from_id, to_id, amount, distance_m) between sites (site_id, position, balance).

    Sites with a positive balance are sources and those with a negative balance are sinks. No site
    sends or receives more than its balance, and the plan exhausts either all supply or all demand.
    """
    metrics = F.count("*"), or_zero(F.sum(F.col("amount") * _distance()))
    with step_tables(sites.sparkSession) as keep:
        moves, (num_moves, cost) = materialize_with_metrics(
            _build_initial_plan(sites), *metrics, keep=keep
        )
        iteration, lower_bound = 0, (
            distance_lower_bound(sites) if num_moves > moves_per_tile else 0
        )
        while num_moves:
            num_tiles, previous_cost = math.ceil(num_moves / moves_per_tile), cost
            for interleave_factor in _interleave_factors(num_tiles):
                iteration += 1
                improved_moves = _solve_tiles(
                    _assign_tiles(moves, moves_per_tile, interleave_factor, iteration),
                    num_tiles,
                )
                moves, (num_moves, cost) = materialize_with_metrics(
                    improved_moves, *metrics, keep=keep
                )
            if (
                num_tiles == 1
                or cost <= MAX_DETOUR * lower_bound
                or math.isclose(cost, previous_cost)
            ):
                break
        plan = moves.select(
            F.col("giver.site_id").alias("from_id"),
            F.col("taker.site_id").alias("to_id"),
            "amount",
            _distance().alias("distance_m"),
        )
        return materialize(plan.dropna(subset=["from_id", "to_id"]))


def distance_lower_bound(sites: DataFrame, districts: int = PRICED_DISTRICTS) -> float:
    """Return a lower bound on the total distance of any plan for these sites.

    If the dual prices of any two locations differ by at most their distance, each unit travels at
    least as far as its price increase. Prices are extended from the exact solution of a coarse,
    district-level problem.
    """
    position = F.col("position")
    indexed_sites = sites.withColumn(
        "curve", _z_order_index(position, 0).cast("double")
    )
    quantiles = [i / districts for i in range(1, districts + 1)]
    boundaries = indexed_sites.agg(
        F.percentile_approx("curve", quantiles, 10 * districts)
    ).scalar()
    district = F.size(F.filter("cuts", lambda boundary: boundary < F.col("curve")))
    centroid = F.struct(*(F.avg(position[name]) for name in ("latitude", "longitude")))
    by_district = indexed_sites.withColumn("cuts", boundaries).groupBy(district)
    district_totals = by_district.agg(centroid, F.sum("balance")).toArrow()

    # Treat the larger side as supply, and add a zero-cost dummy sink to absorb the excess.
    sign = 1 if district_totals[2].to_numpy().sum() >= 0 else -1
    balances = sign * district_totals[2].to_numpy()
    balances = np.append(balances, -balances.sum())
    centroids = np.vstack(
        [_unit_vectors(district_totals[1].combine_chunks()), np.full(3, np.nan)]
    )
    is_source, is_sink = balances > 0, balances < 0
    if not is_source.any():
        return 0.0
    sink_vectors = centroids[is_sink]
    tree = _run_network_simplex(
        _cost_matrix(centroids[is_source], sink_vectors),
        balances[is_source],
        -balances[is_sink],
    )
    sink_prices = tree.prices[is_source.sum() :]

    @F.arrow_udf("double")
    def price_at(positions: pa.Array) -> pa.Array:
        vectors = _unit_vectors(positions)
        return pa.array(
            [
                np.max(sink_prices - _cost_matrix(vector[None], sink_vectors))
                for vector in vectors
            ]
        )

    (weighted_price_sum,) = sites.agg(
        F.sum(price_at(position) * F.col("balance"))
    ).first()
    return -sign * weighted_price_sum - sink_prices[-1] * balances[-1]


def _distance() -> Column:
    return distance_m(F.col("giver.position"), F.col("taker.position"))


def _interleave_factors(num_tiles: int) -> list[int]:
    """Return how many tiles share a curve segment in each iteration of a pass, largest first."""
    factors = [num_tiles]
    while factors[-1] > 1:
        factors.append(math.ceil(factors[-1] / 6))
    return factors if num_tiles == 1 else [*factors, 1]


def _z_order_index(position: Column, iteration: int) -> Column:
    """Return a position's Z-order index, offset so that cell boundaries move in each iteration."""

    def spread_bits(degrees: Column) -> Column:
        cell = F.floor(
            F.pmod(degrees + iteration * math.sqrt(2), F.lit(360.0)) / 360 * (1 << 30)
        )
        return F.conv(F.bin(cell), 4, 10).cast("long")

    return 2 * spread_bits(position["latitude"]) + spread_bits(position["longitude"])


def _build_initial_plan(sites: DataFrame) -> DataFrame:
    """Match the n-th unit of supply to the n-th unit of demand along the Z-order curve.

    A dummy site with no id or position absorbs the imbalance. Its moves represent unmatched units.
    """
    sites = sites.select("site_id", "position", "balance")
    dummy_site = sites.agg((-F.sum("balance")).alias("balance"))
    amounts = materialize(
        sites.unionByName(dummy_site, allowMissingColumns=True)
        .filter("balance != 0")
        .select(
            "site_id",
            F.struct("site_id", "position").alias("site"),
            (F.col("balance") < 0).alias("takes"),
            F.abs("balance").alias("amount"),
            _z_order_index(F.col("position"), 0).alias("curve"),
        )
    )
    intervals = with_window_measures(
        amounts, ["takes"], ["curve", "site_id"], until=running_sum("amount")
    )
    interval = F.struct("until", "site")
    overlaps = with_window_measures(
        materialize(intervals.withColumn("since", F.col("until") - F.col("amount"))),
        [],
        ["since", "takes"],
        giving=running_max(F.when(~F.col("takes"), interval)),
        taking=running_max(F.when(F.col("takes"), interval)),
    )
    moves = overlaps.dropna(subset="taking").select(
        F.col("giving.site").alias("giver"),
        F.col("taking.site").alias("taker"),
        (F.least("giving.until", "taking.until") - F.col("since")).alias("amount"),
    )
    return moves.filter("amount > 0")


def _assign_tiles(
    moves: DataFrame, moves_per_tile: int, interleave_factor: int, iteration: int
) -> DataFrame:
    """Assign each move a ``tile`` in Z-order, round-robin over ``interleave_factor`` tiles at a time.

    Each task assigns its own range of the curve, so its first and last tiles may be smaller.
    """
    endpoints = ["giver.position", "taker.position"]
    anchor = F.coalesce(*(endpoints if iteration % 2 else reversed(endpoints)))
    indexed_moves = moves.withColumn("curve", _z_order_index(anchor, iteration))
    sorted_moves = indexed_moves.orderBy("curve", "giver", "taker")
    index = F.col("index")
    numbered_moves = sorted_moves.withColumn("index", F.monotonically_increasing_id())
    tile = (
        truncating_div(index, moves_per_tile * interleave_factor) * interleave_factor
        + index % interleave_factor
    )
    return numbered_moves.select(*moves.columns, tile.alias("tile"))


def _solve_tiles(tiled_moves: DataFrame, num_partitions: int) -> DataFrame:
    # Tiles are small but CPU-intensive, so prevent Spark from coalescing them into few partitions.
    return (
        tiled_moves.withColumn("task", (F.col("tile") % num_partitions).cast("int"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", "tile")
        .applyInArrow(_solve_tile, tiled_moves.drop("tile").schema)
        .groupBy("giver", "taker")
        .agg(F.sum("amount").alias("amount"))
    )


def _tile_sites(
    tile: pa.Table, site_col: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the tile's distinct sites in ``site_col``, their total amounts and their unit vectors."""
    sites = tile[site_col].combine_chunks()
    codes = (
        sites.field("site_id")
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    distinct_sites = sites.take(np.unique(codes, return_index=True)[1])
    amounts = np.zeros(len(distinct_sites), np.int64)
    np.add.at(amounts, codes, tile["amount"].to_numpy())
    return distinct_sites, amounts, _unit_vectors(distinct_sites.field("position"))


def _unit_vectors(positions: pa.StructArray) -> np.ndarray:
    lat, lon = (
        np.radians(degrees.to_numpy(zero_copy_only=False))
        for degrees in positions.flatten()
    )
    components = [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    return np.column_stack(components)


def _cost_matrix(source_vectors: np.ndarray, sink_vectors: np.ndarray) -> np.ndarray:
    """Return great-circle distances in meters between unit vectors, or 0 for a missing position."""
    chords = np.linalg.norm(source_vectors[:, None] - sink_vectors[None], axis=2)
    return np.nan_to_num(2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chords / 2, 1)))


def _solve_tile(tile: pa.Table) -> pa.Table:
    sources, supply, source_vectors = _tile_sites(tile, "giver")
    sinks, demand, sink_vectors = _tile_sites(tile, "taker")
    flow = min_cost_flow(_cost_matrix(source_vectors, sink_vectors), supply, demand)
    source_idx, sink_idx = np.nonzero(flow)
    return pa.table(
        {
            "giver": sources.take(source_idx),
            "taker": sinks.take(sink_idx),
            "amount": flow[source_idx, sink_idx],
        }
    )


def min_cost_flow(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Solve min-cost flow by network simplex. Total ``supply`` must equal total ``demand``."""
    tree = _run_network_simplex(cost, supply, demand)
    num_sources = len(supply)
    flow = np.zeros(cost.shape, np.int64)
    for node, parent in tree.parents.items():
        amount = (tree.flows[node] + num_sources) // (2 * num_sources + 1)
        flow[min(node, parent), max(node, parent) - num_sources] = amount
    return flow


def _run_network_simplex(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> "_FlowTree":
    num_sources = len(supply)
    # Scale and perturb the amounts to avoid degeneracy, so every pivot strictly reduces the cost.
    scale = 2 * num_sources + 1
    amounts = [amount * scale + 1 for amount in supply.tolist()]
    amounts += [amount * scale for amount in demand.tolist()]
    amounts[-1] += num_sources

    tree = _FlowTree(cost, amounts)
    prices = tree.prices
    while True:
        savings = prices[num_sources:] - prices[:num_sources, None] - cost
        candidate_sources = np.flatnonzero(savings.max(axis=1) > PRECISION_M)
        if not len(candidate_sources):
            return tree
        for source, sink in zip(
            candidate_sources.tolist(),
            savings[candidate_sources].argmax(axis=1).tolist(),
        ):
            saving = prices[num_sources + sink] - prices[source] - cost[source, sink]
            if saving > PRECISION_M:
                tree.exchange(source, num_sources + sink, saving)


class _FlowTree:
    """Spanning tree for the network simplex. Sources are numbered before sinks; node 0 is the root.

    Each node stores the flow on the edge to its parent. ``prices`` holds the dual prices (node
    potentials): on every tree edge, the sink's price exceeds the source's by the edge cost.
    """

    def __init__(self, cost: np.ndarray, amounts: list[int]):
        self.parents: dict[int, int] = {}
        self.children: list[set[int]] = [set() for _ in amounts]
        self.flows = [0] * len(amounts)
        self.prices = np.zeros(len(amounts))
        remaining = list(amounts)
        source = 0
        sink = len(cost) - 1
        for _ in range(len(amounts) - 1):
            if remaining[source]:
                sink += 1
                node, parent, sign = sink, source, 1
            else:
                source += 1
                node, parent, sign = source, sink, -1
            self._attach(node, parent, min(remaining[source], remaining[sink]))
            self.prices[node] = (
                self.prices[parent] + sign * cost[source, sink - len(cost)]
            )
            remaining[source] -= self.flows[node]
            remaining[sink] -= self.flows[node]

    def exchange(self, source: int, sink: int, saving: float) -> None:
        """Pivot: push maximum flow over the entering edge and remove the edge left with zero flow."""
        paths = [self._path_to_root(source), self._path_to_root(sink)]
        while all(paths) and paths[0][-1] == paths[1][-1]:
            del paths[0][-1], paths[1][-1]
        leaving_node = min(paths[0][::2] + paths[1][::2], key=self.flows.__getitem__)
        flow = self.flows[leaving_node]
        for path in paths:
            for index, node in enumerate(path):
                self.flows[node] += flow if index % 2 else -flow

        # Re-root the detached subtree at the entering edge by reversing the parent links.
        path = paths[0]
        parent = sink
        price_delta = saving
        if leaving_node not in path:
            path = paths[1]
            parent = source
            price_delta = -saving
        for node in path[: path.index(leaving_node) + 1]:
            self.children[self.parents[node]].remove(node)
            previous_flow = self.flows[node]
            self._attach(node, parent, flow)
            parent, flow = node, previous_flow
        subtree = path[:1]
        for node in subtree:
            subtree.extend(self.children[node])
        self.prices[subtree] += price_delta

    def _attach(self, node: int, parent: int, flow: int) -> None:
        self.parents[node], self.flows[node] = parent, flow
        self.children[parent].add(node)

    def _path_to_root(self, node: int) -> list[int]:
        path = []
        while node:
            path.append(node)
            node = self.parents[node]
        return path
