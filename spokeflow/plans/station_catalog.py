"""Station reference data: names, positions and nearest neighbors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core.events import read_events
from spokeflow.core.places import (
    compute_median_positions,
    station_positions,
    with_endpoint_position,
)
from spokeflow.core.trips import (
    ROUTE_COLUMNS,
    explode_endpoints,
    endpoint_column,
    read_trips,
    trip_events,
)
from spokeflow.functions.text import non_empty, trimmed
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.nearest import find_nearest_sites
from spokeflow.operators.ordered import (
    with_window_measures,
    key_total,
    previous_value,
    running_count,
    top_per_key,
)
from spokeflow.runtime.workspace import materialize
from spokeflow.sources.tables import read_table

DOCKLESS_RADIUS_M = 250.0
WALKING_RADIUS_M = 500.0
MAX_ALTERNATIVES = 3


def _aggregate_station_observations(trips: DataFrame) -> DataFrame:
    recency_key = F.when(
        non_empty("station_name"), F.struct("event_instant", "row_id", "is_end")
    )
    events = trip_events(trips)
    return events.groupBy("station_id").agg(
        F.max_by("station_name", recency_key).alias("station_name"),
        F.count("*").alias("sightings"),
        F.min("event_instant").alias("first_seen"),
        F.max("event_instant").alias("last_seen"),
    )


def build_directory(trips: DataFrame) -> DataFrame:
    """Return each station's latest non-empty name, median position and observed service period."""
    stations = _aggregate_station_observations(trips).join(
        station_positions(trips), "station_id", "left"
    )
    return stations.select(
        "station_id",
        "station_name",
        "position.*",
        "sightings",
        "first_seen",
        "last_seen",
    )


def find_id_variants(trips: DataFrame) -> DataFrame:
    """Find station ids that differ from a more frequent id only in case or trailing zeros.

    Spreadsheets reformat ids such as 2011.10, which splits one station's metrics across two ids.
    ``same_name`` distinguishes these errors from separate stations with similar ids.
    """
    normalized_id = F.regexp_replace(
        F.upper("station_id"), r"\A(\d+)(?:\.0*|(\.\d*[1-9])0*)\z", "$1$2"
    )
    stations = materialize(
        _aggregate_station_observations(trips).withColumn("stem", normalized_id)
    )
    canonical_station = F.max(
        F.struct("sightings", "station_id", "station_name")
    ).alias("usual")
    return (
        lookup_join(stations, stations.groupBy("stem").agg(canonical_station), ["stem"])
        .filter("station_id != usual.station_id")
        .selectExpr(
            "station_id",
            "sightings",
            "usual.station_id AS usual_id",
            "usual.sightings AS usual_sightings",
            "coalesce(station_name = usual.station_name, false) AS same_name",
        )
    )


def build_name_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names, ignoring events without a name.

    Each row covers a consecutive run of a station's events with exactly the same name.
    """
    named_events = with_window_measures(
        events.filter(non_empty("station_name")),
        ["station_id"],
        ["seq"],
        name_before=previous_value("station_name"),
        place=running_count(),
        events=key_total(F.lit(1)),
    )
    name_changes = named_events.filter(
        ~F.col("station_name").eqNullSafe(F.col("name_before"))
    ).select(
        "station_id",
        "station_name",
        F.col("seq").alias("from_seq"),
        F.col("arrived_at").alias("valid_from"),
        (F.col("events") - F.col("place") + 1).alias("events_from_here"),
    )
    # The window is ordered newest first, so the previous row holds the next version.
    versions = with_window_measures(
        materialize(name_changes),
        ["station_id"],
        ["events_from_here"],
        valid_to=previous_value("valid_from"),
        events_after=previous_value("events_from_here"),
        age=running_count(),
        versions=key_total(F.lit(1)),
    )
    return versions.select(
        "station_id",
        F.expr("versions - age + 1 AS name_version"),
        "station_name",
        "from_seq",
        "valid_from",
        "valid_to",
        F.expr("events_from_here - coalesce(events_after, 0) AS event_count"),
    )


def match_dockless(
    raw_trips: DataFrame, radius_m: float = DOCKLESS_RADIUS_M
) -> DataFrame:
    """Match trip endpoints with a position but no station id to the nearest station in range."""
    endpoints = explode_endpoints(raw_trips).withColumn(
        "station_id", trimmed(endpoint_column(*ROUTE_COLUMNS))
    )
    docked = with_endpoint_position(endpoints.filter(non_empty("station_id")))
    dockless = with_endpoint_position(endpoints.filter(~non_empty("station_id")))
    endpoint_type = F.when(F.col("is_end"), "end").otherwise("start").alias("side")
    dockless = materialize(
        dockless.dropna(subset="position").select("row_id", endpoint_type, "position")
    )
    stations = compute_median_positions(docked).withColumnRenamed(
        "station_id", "site_id"
    )
    nearest_stations = find_nearest_sites(dockless, stations, 1, radius_m)
    return lookup_join(dockless, nearest_stations, ["position"]).select(
        "row_id", "side", F.col("site_id").alias("station_id"), "distance_m"
    )


def find_neighbors(
    stations: DataFrame,
    max_neighbors: int = MAX_ALTERNATIVES,
    radius_m: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Find the nearest neighbors within ``radius_m`` of each station (station_id, position)."""
    stations = materialize(stations)
    sites = stations.withColumnRenamed("station_id", "site_id")
    # Fetch one extra site because each station also matches itself.
    sites_by_position = (
        find_nearest_sites(stations, sites, max_neighbors + 1, radius_m)
        .groupBy("position")
        .agg(
            F.expr("collect_list(struct(site_id AS neighbor_id, distance_m)) AS around")
        )
    )
    neighbors = (
        lookup_join(stations, sites_by_position, ["position"])
        .select("station_id", F.inline("around"))
        .filter("neighbor_id != station_id")
    )
    distance_order = [F.asc("distance_m"), F.desc("neighbor_id")]
    ranked = top_per_key(
        neighbors, ["station_id"], distance_order, max_neighbors, "neighbor_rank"
    )
    return ranked.select("station_id", "neighbor_rank", "neighbor_id", "distance_m")


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a station directory from trips, since the source does not provide one."""
    return build_directory(read_trips(spark, data_dir))


def station_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report station ids that appear to be malformed variants of another id."""
    return find_id_variants(read_trips(spark, data_dir))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's names from the log with their validity intervals."""
    return build_name_history(read_events(spark, data_dir))


def dockless_station_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each dockless pickup or drop-off to the nearest known station."""
    return match_dockless(read_table(spark, data_dir, "trip_history"))


def nearby_station_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alternatives within walking distance for when a station is empty or full."""
    return find_neighbors(station_positions(read_trips(spark, data_dir)))
