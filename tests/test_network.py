"""Test graph and geospatial operators against brute-force reference implementations."""

import heapq
import math
from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest

from spokeflow.functions.geo import EARTH_RADIUS_M
from spokeflow.operators.communities import find_communities
from spokeflow.operators.graph import connected_components, page_rank, shortest_paths
from spokeflow.operators.nearest import find_nearest_sites
from spokeflow.operators.transport import (
    min_cost_flow,
    distance_lower_bound,
    plan_transport,
)
from spokeflow.plans import network
from tests.compare import assert_rows, to_sorted_rows, fetch_sql_rows
from tests.rows import table

EDGE_SCHEMA = "src string, dst string, weight bigint"
POSITION_FIELD = "position struct<latitude: double, longitude: double>"
ROUTE_COUNTS_SQL = (
    "SELECT start_station_id, end_station_id, count(*) FROM valid_trips GROUP BY ALL"
)


def distance_metres(origin: tuple, destination: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = np.radians(origin), np.radians(destination)
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    half_chord = np.sqrt(np.sin((lat2 - lat1) / 2) ** 2 + lon_term)
    return float(2 * EARTH_RADIUS_M * np.arcsin(half_chord))


def reference_pagerank(edges: list[tuple]) -> dict[str, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transitions[nodes.index(src), nodes.index(dst)] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def dijkstra(edges: list[tuple], source: str) -> list[tuple]:
    settled, queue = {}, [(0, 0, source)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (node, cost, hops)
            for _, dst, length in (edge for edge in edges if edge[0] == node):
                heapq.heappush(queue, (cost + length, hops + 1, dst))
    return list(settled.values())


def test_page_rank_handles_hub_and_dangling_nodes(spark, tiny_limits):
    edges = [("hub", f"leaf {n}", n + 1) for n in range(20)] + [("hub", "hub", 5)]
    ranks = page_rank(table(spark, EDGE_SCHEMA, edges), damping=0.85, tolerance=1e-2)
    assert dict(to_sorted_rows(ranks)) == pytest.approx(
        reference_pagerank(edges), rel=1e-2
    )


def test_page_rank_converges_on_directed_cycle(spark):
    edges = [("outside", "a", 1), ("a", "b", 1), ("b", "c", 1), ("c", "a", 1)]
    ranks = page_rank(table(spark, EDGE_SCHEMA, edges), damping=0.85, tolerance=1e-2)
    assert dict(to_sorted_rows(ranks)) == pytest.approx(
        reference_pagerank(edges), rel=1e-2
    )


def test_station_flow_rank(spark, sample_dir):
    routes = fetch_sql_rows(sample_dir, ROUTE_COUNTS_SQL)
    actual = to_sorted_rows(network.station_flow_rank(spark, sample_dir))
    assert {row[0]: row[1] for row in actual} == pytest.approx(
        reference_pagerank(routes), rel=1e-4
    )
    for station, _, departures, arrivals in actual:
        assert departures == sum(trips for src, _, trips in routes if src == station)
        assert arrivals == sum(trips for _, dst, trips in routes if dst == station)


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark, either_limits):
    edges = [(str(n), str(n + 1), 1) for n in range(9)] + [
        ("0", "2", 2),
        ("0", "9", 10),
    ]
    edges += [("0", f"leaf {n}", 3) for n in range(20)] + [
        ("unreachable", "0", 1),
        ("5", "1", 1),
    ]
    edges_df = table(spark, "src string, dst string, length bigint", edges)
    assert_rows(
        shortest_paths(edges_df, table(spark, "node string", [("0",)])),
        dijkstra(edges, "0"),
    )


def test_station_travel_times(spark, sample_dir, awkward_dir):
    edges_sql = """
        SELECT start_station_id, end_station_id, quantile_disc(duration_seconds, 0.5)
        FROM valid_trips
        WHERE start_station_id <> end_station_id AND duration_seconds > 0
        GROUP BY ALL HAVING count(*) >= 3"""
    busiest_sql = "SELECT station_id FROM trip_events GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1"
    for data_dir in (sample_dir, awkward_dir):
        expected = dijkstra(
            fetch_sql_rows(data_dir, edges_sql),
            fetch_sql_rows(data_dir, busiest_sql)[0][0],
        )
        assert_rows(network.station_travel_times(spark, data_dir), expected)


def test_connected_components_on_long_chains(spark):
    nodes = [f"{n:03}" for n in Random(4).sample(range(400), 400)]
    chains = nodes[:330], nodes[330:398], nodes[398:]
    edges = [(src, dst, 1) for chain in chains for src, dst in zip(chain, chain[1:])]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows(connected_components(table(spark, EDGE_SCHEMA, edges)), expected)


def test_detects_planted_communities(spark, tiny_limits):
    groups = [{f"{n}{letter}" for n in range(6)} for letter in "abc"]
    edges = [(*pair, 5) for group in groups for pair in combinations(sorted(group), 2)]
    edges += [("0a", "1b", 1), ("2b", "3c", 1), ("alone", "alone", 2)]
    communities = defaultdict(set)
    for node, label in to_sorted_rows(
        find_communities(table(spark, EDGE_SCHEMA, edges))
    ):
        communities[label].add(node)
    assert sorted(communities.values(), key=min) == [*groups, {"alone"}]


def test_grid_modularity_is_close_to_square_block_baseline(spark):
    cells = {f"{x}-{y}": (x, y) for x in range(12) for y in range(12)}
    edges = [
        (a, b, 1)
        for a, b in combinations(cells, 2)
        if math.dist(cells[a], cells[b]) == 1
    ]

    def modularity(labels: dict) -> float:
        volumes = Counter(labels[node] for edge in edges for node in edge[:2])
        coverage = sum(labels[src] == labels[dst] for src, dst, _ in edges) / len(edges)
        return coverage - sum(
            (volume / volumes.total()) ** 2 for volume in volumes.values()
        )

    actual_labels = dict(
        to_sorted_rows(find_communities(table(spark, EDGE_SCHEMA, edges)))
    )
    block_labels = {name: (x // 4, y // 4) for name, (x, y) in cells.items()}
    assert modularity(actual_labels) > 0.96 * modularity(block_labels)


def test_intra_district_trip_share_exceeds_random_baseline(spark, sample_dir):
    stations = network.station_communities(spark, sample_dir).toPandas()
    routes = fetch_sql_rows(sample_dir, ROUTE_COUNTS_SQL)
    district = dict(zip(stations.station_id, stations.district_id))
    internal_trips = sum(
        trips for src, dst, trips in routes if district[src] == district[dst]
    )
    shares = (
        stations.groupby("district_id").departures.sum() / stations.departures.sum()
    )
    assert internal_trips == stations.departures_inside.sum()
    assert internal_trips / stations.departures.sum() > max(
        0.5, (shares**2).sum() + 0.1
    )


def test_nearest_sites_handles_dense_cluster_pole_and_antimeridian(spark):
    rng = Random(6)

    def sample_point() -> tuple[float, float]:
        dense = (40 + rng.gauss(0, 3e-4), -74 + rng.gauss(0, 3e-4))
        sparse = (40 + rng.gauss(0, 0.02), -74 + rng.gauss(0, 0.02))
        pole = (90 - rng.random() / 200, rng.uniform(-180, 180))
        antimeridian = (
            rng.random() / 200,
            rng.choice([-1, 1]) * (180 - rng.random() / 200),
        )
        return rng.choice([dense, dense, sparse, pole, antimeridian, (0.0, 0.0)])

    sites = [(f"site {n}", sample_point()) for n in range(600)]
    points = [sample_point() for _ in range(80)]
    expected = []
    for point in set(points):
        distances = [
            (name, distance_metres(point, site))
            for name, site in sorted(sites, reverse=True)
        ]
        nearest = enumerate(sorted(distances, key=lambda pair: pair[1])[:3], 1)
        expected += [
            (*point, name, rank)
            for rank, (name, distance) in nearest
            if distance <= 500
        ]
    actual = find_nearest_sites(
        table(spark, POSITION_FIELD, [(point,) for point in points]),
        table(spark, f"site_id string, {POSITION_FIELD}", sites),
        count=3,
        radius_m=500,
    )
    assert_rows(actual.select("position.*", "site_id", "site_rank"), expected)


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    sources, sinks = (
        np.unique(rng.integers(0, 5, 6), return_inverse=True)[1] for _ in range(2)
    )
    supply = np.bincount(sources)
    demand = np.bincount(sinks)
    cost = rng.integers(0, 6, (len(supply), len(demand))).astype(float)
    flow = min_cost_flow(cost, supply, demand)
    assert (
        flow.min() >= 0
        and all(flow.sum(axis=1) == supply)
        and all(flow.sum(axis=0) == demand)
    )
    assert (flow * cost).sum() == min(
        cost[sources, order].sum() for order in permutations(sinks)
    )


def compute_detour(moves: list[tuple], sites: list[tuple]) -> float:
    """Assert the moves are feasible and complete; return the ratio of their cost to the optimum."""
    positions = {name: position for name, position, _ in sites}
    surplus = {name: balance for name, _, balance in sites if balance > 0}
    deficit = {name: -balance for name, _, balance in sites if balance < 0}
    total_flow = min(sum(surplus.values()), sum(deficit.values()))
    cost = np.zeros((len(surplus) + 1, len(deficit) + 1))
    cost[:-1, :-1] = [
        [distance_metres(positions[src], positions[dst]) for dst in deficit]
        for src in surplus
    ]
    supply, demand = (
        np.array([*amounts.values(), sum(other_amounts.values()) - total_flow])
        for amounts, other_amounts in ((surplus, deficit), (deficit, surplus))
    )
    cost = cost[supply > 0][:, demand > 0]
    min_cost = (
        min_cost_flow(cost, supply[supply > 0], demand[demand > 0]) * cost
    ).sum()

    assert len({move[:2] for move in moves}) == len(moves)
    assert sum(amount for _, _, amount, _ in moves) == total_flow
    for source, sink, amount, distance in moves:
        surplus[source] -= amount
        deficit[sink] -= amount
        assert amount > 0 and surplus[source] >= 0 and deficit[sink] >= 0
        assert distance == pytest.approx(
            distance_metres(positions[source], positions[sink]), abs=1e-6
        )
    return sum(amount * distance for _, _, amount, distance in moves) / min_cost


def test_multi_tile_transport_plan_is_near_optimal(spark):
    rng = Random(7)
    sites = [
        (f"site {n}", (40 + rng.random() / 10, rng.random() / 10), rng.randrange(-9, 9))
        for n in range(300)
    ]
    sites.append(("hub", (40.05, 0.05), 200))
    sites_df = table(spark, f"site_id string, {POSITION_FIELD}, balance bigint", sites)
    moves = to_sorted_rows(plan_transport(sites_df, moves_per_tile=60))
    assert compute_detour(moves, sites) < 1.2
    min_cost = sum(
        amount * distance for *_, amount, distance in moves
    ) / compute_detour(moves, sites)
    assert distance_lower_bound(
        sites_df.withColumn("balance", -sites_df.balance)
    ) == pytest.approx(min_cost)
    assert 0.6 * min_cost < distance_lower_bound(sites_df, districts=40) < min_cost


def test_rebalancing_moves(spark, sample_dir):
    sites_sql = """
        SELECT station_id, [latitude, longitude], sum(change)::BIGINT
        FROM station_positions JOIN (SELECT station_id, change FROM trip_events) USING (station_id)
        GROUP BY ALL"""
    moves = to_sorted_rows(network.rebalancing_moves(spark, sample_dir))
    assert compute_detour(
        moves, fetch_sql_rows(sample_dir, sites_sql)
    ) == pytest.approx(1)
