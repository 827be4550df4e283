"""Graph analytics on the station network, with stations as nodes and observed trips as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core.events import balance_change
from spokeflow.core.places import station_positions
from spokeflow.core.trips import ROUTE_COLUMNS, read_trips, trip_events
from spokeflow.operators.communities import find_communities
from spokeflow.operators.graph import connected_components, page_rank, shortest_paths
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.quantiles import exact_percentiles
from spokeflow.operators.transport import plan_transport
from spokeflow.plans.station_activity import busiest
from spokeflow.runtime.workspace import materialize

# PageRank damping factor: the probability that a bike follows a trip instead of a random jump.
FOLLOW_PROBABILITY = 0.85
RANK_TOLERANCE = 1e-4

# Station pairs with fewer trips than this are treated as noise, not as a regular connection.
MIN_REGULAR_TRIPS = 3


def _route_counts(trips: DataFrame) -> DataFrame:
    return materialize(
        trips.groupBy(*ROUTE_COLUMNS).count().toDF("src", "dst", "weight")
    )


def compute_flow_ranks(trips: DataFrame) -> DataFrame:
    """Compute each station's PageRank, with edges weighted by trip count."""
    routes = _route_counts(trips)
    flows = (
        routes.selectExpr(
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, leaving, arriving)"
        )
        .groupBy("node")
        .agg(F.sum("leaving").alias("departures"), F.sum("arriving").alias("arrivals"))
    )
    ranks = page_rank(routes, FOLLOW_PROBABILITY, RANK_TOLERANCE).join(flows, "node")
    return ranks.withColumnsRenamed({"node": "station_id", "rank": "flow_rank"})


def find_service_areas(trips: DataFrame) -> DataFrame:
    """Find connected components over regular connections, labeled by their minimum station id."""
    pair_counts = materialize(
        trips.groupBy(
            F.least(*ROUTE_COLUMNS).alias("src"),
            F.greatest(*ROUTE_COLUMNS).alias("dst"),
        ).count()
    )
    is_edge = (F.col("src") != F.col("dst")) & (F.col("count") >= MIN_REGULAR_TRIPS)
    degrees = (
        pair_counts.select(
            F.explode(F.array("src", "dst")).alias("node"), is_edge.alias("is_link")
        )
        .groupBy("node")
        .agg(F.count_if("is_link").alias("links"))
    )
    station_areas = materialize(
        degrees.join(
            connected_components(pair_counts.filter(is_edge)), "node", "left"
        ).selectExpr(
            "node AS station_id", "coalesce(component, node) AS area_id", "links"
        )
    )
    area_sizes = station_areas.groupBy("area_id").agg(F.count("*").alias("area_size"))
    return lookup_join(station_areas, area_sizes, ["area_id"]).select(
        "station_id", "area_id", "area_size", "links"
    )


def compute_travel_times(trips: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the shortest travel time from ``origins`` (station_id) to each reachable station.

    Each leg is a directed regular connection, weighted by its median trip duration. Ties are
    broken by the fewest legs.
    """
    valid_trips = trips.filter(
        "start_station_id != end_station_id AND duration_seconds > 0"
    )
    edges = (
        exact_percentiles(
            valid_trips, ROUTE_COLUMNS, "duration_seconds", {"length": 50}
        )
        .filter(F.col("value_count") >= MIN_REGULAR_TRIPS)
        .selectExpr("start_station_id AS src", "end_station_id AS dst", "length")
    )
    sources = origins.select(F.col("station_id").alias("node"))
    paths = shortest_paths(materialize(edges), materialize(sources))
    return paths.selectExpr(
        "node AS station_id", "cost AS travel_seconds", "hops AS legs"
    )


def find_districts(trips: DataFrame) -> DataFrame:
    """Assign stations to districts using community detection on the trip graph.

    Districts are chosen to contain far more internal trips than expected by chance. Each takes
    the id of its station with the most departures. ``departures_inside`` counts a station's
    departures that end in its own district.
    """
    routes = _route_counts(trips)
    communities = find_communities(routes)
    for endpoint in ("src", "dst"):
        labels = communities.select(
            F.col("node").alias(endpoint), F.col("label").alias(f"{endpoint}_label")
        )
        routes = lookup_join(routes, labels, [endpoint])
    flows = routes.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("departures"),
        F.expr("sum(weight) FILTER (WHERE src_label = dst_label) AS departures_inside"),
    )
    stations = materialize(communities.join(flows, "node", "left").fillna(0))
    districts = stations.groupBy("label").agg(
        F.max_by("node", F.struct("departures", "node")).alias("district_id"),
        F.count("*").alias("district_size"),
    )
    return lookup_join(stations, districts, ["label"]).selectExpr(
        "node AS station_id",
        "district_id",
        "district_size",
        "departures",
        "departures_inside",
    )


def plan_truck_moves(trips: DataFrame) -> DataFrame:
    """Plan short truck moves from stations with a bike surplus to stations with a deficit."""
    balance = F.sum(balance_change()).alias("balance")
    balances = trip_events(trips).groupBy("station_id").agg(balance)
    sites = balances.join(station_positions(trips), "station_id")
    moves = plan_transport(
        materialize(sites.withColumnRenamed("station_id", "site_id"))
    )
    return moves.selectExpr(
        "from_id AS from_station_id",
        "to_id AS to_station_id",
        "amount AS bikes",
        "distance_m",
    )


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by PageRank to show where bikes accumulate in the long run."""
    return compute_flow_ranks(read_trips(spark, data_dir))


def station_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations that regularly exchange bikes, revealing isolated areas and stations."""
    return find_service_areas(read_trips(spark, data_dir))


def station_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time from the busiest station to each reachable station."""
    trips = read_trips(spark, data_dir)
    return compute_travel_times(trips, busiest(trip_events(trips)))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find districts with mostly internal trips, for use as rebalancing crew territories."""
    return find_districts(read_trips(spark, data_dir))


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan truck moves that offset net bike flow while keeping the total distance low."""
    return plan_truck_moves(read_trips(spark, data_dir))
