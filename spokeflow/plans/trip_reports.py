"""Reports on valid trips: routes, ridership, durations, distances and fleet utilization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.core.places import with_position
from spokeflow.core.trips import (
    ROUTE_COLUMNS,
    explode_endpoints,
    endpoint_column,
    read_trips,
    trip_events,
)
from spokeflow.core.views import explode_trip_directions
from spokeflow.functions.geo import distance_m
from spokeflow.functions.times import hour_of_day, hour_start, month_start, utc_date
from spokeflow.operators.frequent import find_frequent_keys
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.ordered import with_window_measures, running_count, running_sum
from spokeflow.operators.quantiles import exact_percentiles
from spokeflow.runtime.workspace import materialize, stored

DURATION_PERCENTILES = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}

# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Minimum support and maximum count error for a popular route, as fractions of all trips.
POPULAR_ROUTE_SHARE = 0.0005
POPULAR_ROUTE_ERROR = 0.0001


def chronological_events(trips: DataFrame) -> DataFrame:
    """Return all trip events, numbered from 1 by time, then row ID, then start before end."""
    name_cols = ["start_station_name", "end_station_name"]
    trips = stored(
        trips.select(
            "row_id", "ride_id", *ROUTE_COLUMNS, *name_cols, "started_at", "ended_at"
        )
    )
    order_by = ["event_instant", "row_id", "is_end"]
    numbered = with_window_measures(
        trip_events(trips), [], order_by, event_position=running_count()
    )
    event_cols = ["ride_id", "event_type", "station_id", "station_name", "event_time"]
    return numbered.select("event_position", "row_id", *event_cols)


def summarize_routes(trips: DataFrame) -> DataFrame:
    """Compute each route's trip count, mean duration, reverse count and share of origin trips."""
    routes = materialize(
        trips.groupBy(*ROUTE_COLUMNS).agg(
            F.count("*").alias("trips"),
            (F.sum("duration_seconds") / F.count("*")).alias("avg_duration_seconds"),
        )
    )
    origin_totals = routes.groupBy("start_station_id").agg(
        F.sum("trips").alias("origin_trips")
    )
    trip_count = F.col("trips")
    # Each window partition has at most two rows: a route and its reverse.
    two_way_count = F.sum(trip_count).over(
        Window.partitionBy(F.least(*ROUTE_COLUMNS), F.greatest(*ROUTE_COLUMNS))
    )
    is_round_trip = F.col("start_station_id") == F.col("end_station_id")
    return lookup_join(routes, origin_totals, ["start_station_id"]).select(
        *routes.columns,
        F.when(is_round_trip, trip_count)
        .otherwise(two_way_count - trip_count)
        .alias("reverse_trips"),
        (trip_count / F.col("origin_trips")).alias("origin_share"),
    )


def ridership_cube(trips: DataFrame) -> DataFrame:
    """Aggregate trips into a cube by month, rider type and bike type. Null marks a subtotal."""
    dimensions = ["month_start", "member_casual", "rideable_type"]
    # Pre-aggregate by station because the cube expands each input row into eight.
    by_station = (
        trips.withColumn("month_start", month_start("started_at"))
        .groupBy(*dimensions, "start_station_id")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("start_station_id") == F.col("end_station_id")).alias(
                "round_trips"
            ),
            F.sum("duration_seconds").alias("total_seconds"),
        )
    )
    return by_station.cube(*dimensions).agg(
        *(
            F.sum(name).alias(name)
            for name in ("trips", "round_trips", "total_seconds")
        ),
        F.count_distinct("start_station_id").alias("start_stations"),
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact duration percentiles per station, separately for departures and arrivals."""
    keys = ["station_id", "trip_role"]
    percentiles = exact_percentiles(
        explode_trip_directions(trips), keys, "duration_seconds", DURATION_PERCENTILES
    )
    return percentiles.withColumnRenamed("value_count", "trips")


def estimated_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate duration percentiles per start date and rider type using mergeable sketches."""
    probabilities = [percent / 100 for percent in DURATION_PERCENTILES.values()]
    daily_stats = trips.groupBy(
        utc_date("started_at").alias("start_date"), "member_casual"
    ).agg(
        F.count("*").alias("trips"),
        F.percentile_approx("duration_seconds", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = {
        name: F.get("quantiles", index)
        for index, name in enumerate(DURATION_PERCENTILES)
    }
    return daily_stats.withColumns(quantiles).drop("quantiles")


def find_popular_routes(
    trips: DataFrame,
    min_share: float = POPULAR_ROUTE_SHARE,
    max_error: float = POPULAR_ROUTE_ERROR,
) -> DataFrame:
    """Find all routes with at least ``min_share`` of trips, none below ``min_share - max_error``."""
    frequent_routes = find_frequent_keys(trips, ROUTE_COLUMNS, min_share, max_error)
    return frequent_routes.withColumnRenamed("estimate", "estimated_trips")


def hourly_peaks(trips: DataFrame) -> DataFrame:
    """Compute peak trip concurrency and when it first occurs, for each hour with a trip start.

    A trip is in progress from its start (inclusive) to its end (exclusive).
    """
    endpoints = explode_endpoints(trips.filter("ended_at > started_at")).select(
        endpoint_column("started_at", "ended_at").alias("at"),
        (~F.col("is_end")).cast("int").alias("starts"),
    )
    deltas = materialize(
        endpoints.groupBy("at").agg(
            F.sum("starts").alias("starts"),
            F.sum(2 * F.col("starts") - 1).alias("change"),
        )
    )
    concurrency = with_window_measures(deltas, [], ["at"], level=running_sum("change"))
    hourly_stats = concurrency.groupBy(hour_start("at").alias("hour_start")).agg(
        F.sum("starts").alias("trips_started"),
        F.max("level").alias("highest"),
        F.min_by("at", F.struct(-F.col("level"), "at")).alias("highest_at"),
        F.min("at").alias("first_change_at"),
        F.min_by(F.col("level") - F.col("change"), "at").alias("inherited"),
    )
    # Concurrency carried over from earlier hours applies until the hour's first change.
    is_peak_at_start = F.expr("first_change_at > hour_start AND inherited >= highest")
    return hourly_stats.filter("trips_started > 0").select(
        "hour_start",
        "trips_started",
        F.when(is_peak_at_start, F.col("inherited"))
        .otherwise(F.col("highest"))
        .alias("peak_in_progress"),
        F.when(is_peak_at_start, F.col("hour_start"))
        .otherwise(F.col("highest_at"))
        .alias("peak_at"),
    )


def distances_and_speeds(trips: DataFrame) -> DataFrame:
    """Compute straight-line km and speed of one-way trips by bike type, rider type and hour."""
    one_way_trips = trips.filter(
        "start_station_id != end_station_id AND duration_seconds > 0"
    )
    for endpoint in ("start", "end"):
        one_way_trips = with_position(
            one_way_trips, endpoint, f"{endpoint}_lat", f"{endpoint}_lng"
        ).dropna(subset=endpoint)
    total_km = F.sum(distance_m(F.col("start"), F.col("end"))) / 1000
    return (
        one_way_trips.withColumn("hour_of_day", hour_of_day("started_at"))
        .groupBy("rideable_type", "member_casual", "hour_of_day")
        .agg(
            F.count("*").alias("trips"),
            total_km.alias("total_km"),
            (total_km / (F.sum("duration_seconds") / 3600)).alias("speed_kmh"),
        )
    )


def trip_events_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trip start and end events, numbered chronologically for replay."""
    return chronological_events(read_trips(spark, data_dir))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix, including trip counts in the reverse direction."""
    return summarize_routes(read_trips(spark, data_dir))


def rider_bike_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly ridership by rider type and bike type."""
    return ridership_cube(read_trips(spark, data_dir))


def station_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and tail durations per station, which are more robust to outliers than means."""
    return duration_percentiles(read_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations per day and rider type. Scales to years of trips."""
    return estimated_duration_quantiles(read_trips(spark, data_dir))


def approx_popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent routes without counting every station pair."""
    return find_popular_routes(read_trips(spark, data_dir))


def peak_rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent rides per hour, for fleet sizing."""
    return hourly_peaks(read_trips(spark, data_dir))


def trip_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip distance and speed by bike type, rider type and hour of day."""
    return distances_and_speeds(read_trips(spark, data_dir))
