"""Single-station, batch and point-in-time lookups of station state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core import views
from spokeflow.core.events import balance_change, read_events
from spokeflow.functions.text import non_empty
from spokeflow.operators.columns import alias_columns
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.ordered import with_window_measures, running_max, running_sum
from spokeflow.sources.tables import read_table

LAST_ACTIVITY = "last-activity"
BIKE_BALANCE = "bike-balance"
BUSIEST = "busiest"
TRIP_STATS = "trip-stats"


def last_activities(stored: DataFrame) -> DataFrame:
    """Return the timestamp and type of the last event for each station that has one."""
    return stored.filter(non_empty("last_timestamp")).select(
        "station_id", *views.LAST_ACTIVITY_FIELDS
    )


def bike_balances(stored: DataFrame) -> DataFrame:
    """Return arrivals minus departures since the log began (a net change, not an inventory)."""
    return stored.dropna(subset="balance").select("station_id", "balance")


def top_of_ranking(stored: DataFrame) -> DataFrame:
    """Return the station with the highest ranking score, or no rows if none has a score."""
    ranking = stored.dropna(subset=views.SCORE).orderBy(
        *views.ranking_order(views.SCORE)
    )
    return ranking.limit(1).select(
        "station_id", F.col(views.SCORE).alias("event_count")
    )


def trip_statistics(stored: DataFrame) -> DataFrame:
    """Return trip counts and mean durations for each station that has trip totals."""
    return stored.filter(views.has_trip_totals()).select(
        "station_id", *alias_columns(views.trip_stats())
    )


# Maps each endpoint to the function that builds its responses from the stored views.
ENDPOINTS = {
    LAST_ACTIVITY: last_activities,
    BIKE_BALANCE: bike_balances,
    BUSIEST: top_of_ranking,
    TRIP_STATS: trip_statistics,
}


def responses(stored: DataFrame, endpoint: str) -> DataFrame:
    """Return all responses for an endpoint, using the read service's field names."""
    if endpoint not in ENDPOINTS:
        raise ValueError(
            f"unknown endpoint {endpoint!r}; choose from {', '.join(ENDPOINTS)}"
        )
    column_mapping = {"last_timestamp": "timestamp", "last_event_type": "event_type"}
    return ENDPOINTS[endpoint](stored).withColumnsRenamed(column_mapping)


def look_up(
    stored: DataFrame, endpoint: str, station_id: str | None = None
) -> DataFrame:
    """Return the response row for a single request, or no rows if the station is not found."""
    results = responses(stored, endpoint)
    return (
        results
        if endpoint == BUSIEST
        else results.filter(F.col("station_id") == station_id)
    )


def _requested_station() -> Column:
    return (
        F.when(F.col("endpoint") == BUSIEST, "")
        .otherwise(F.col("station_id"))
        .alias("asked")
    )


def answer_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one response row per request to a known endpoint.

    On a lookup miss, ``found`` is false and the response fields are null.
    """
    results, *remaining_results = (
        handler(stored).withColumn("endpoint", F.lit(endpoint))
        for endpoint, handler in ENDPOINTS.items()
    )
    for endpoint_results in remaining_results:
        results = results.unionByName(endpoint_results, allowMissingColumns=True)
    valid_requests = requests.filter(F.col("endpoint").isin(*ENDPOINTS))
    request_keys = valid_requests.select(
        "request_id", "endpoint", _requested_station()
    ).distinct()
    return lookup_join(
        request_keys, results.select("*", _requested_station()), ["endpoint", "asked"]
    ).select(
        "request_id",
        "endpoint",
        F.col("station_id").isNotNull().alias("found"),
        *results.drop("endpoint").columns,
    )


def lookup_requested_states(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Return the request count and state (null if not found) of each requested station."""
    request_counts = (
        requests.dropna(subset="station_id")
        .groupBy("station_id")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    found = F.col("event_count").isNotNull().alias("found")
    return request_counts.join(states, "station_id", "left").select(
        "station_id", "requests", found, "balance", *views.LAST_ACTIVITY_FIELDS
    )


def lookup_state_as_of_request(requests: DataFrame, events: DataFrame) -> DataFrame:
    """For each last-activity and bike-balance request, the state from the events arrived by then.

    Requests are sorted in among their station's events, so nothing is joined by a time range.
    """
    request_rows = requests.filter(
        F.col("endpoint").isin(LAST_ACTIVITY, BIKE_BALANCE)
    ).select(
        "station_id",
        F.col("requested_at").alias("at"),
        F.lit(True).alias("is_request"),
        F.col("request_id").alias("id"),
        F.lit(0).alias("change"),
    )
    event_rows = events.select(
        "station_id",
        F.col("arrived_at").alias("at"),
        F.lit(False).alias("is_request"),
        F.col("seq").alias("id"),
        balance_change().alias("change"),
        views.last_activity().alias("activity"),
    )
    timeline = with_window_measures(
        event_rows.unionByName(request_rows.distinct(), allowMissingColumns=True),
        ["station_id"],
        ["at", "is_request", "id"],
        event_count=running_sum((~F.col("is_request")).cast("int")),
        balance=running_sum("change"),
        last=running_max("activity"),
    )
    found = F.col("event_count") > 0
    return timeline.filter("is_request").select(
        F.col("id").alias("request_id"),
        "station_id",
        found.alias("found"),
        *(
            F.when(found, F.col(name)).alias(name)
            for name in ("event_count", "balance")
        ),
        *(F.col("last")[name].alias(name) for name in views.LAST_ACTIVITY_FIELDS),
    )


def answer_station_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to the logged requests using only the saved views."""
    stored = views.with_score(read_table(spark, data_dir, "saved_views"))
    return answer_requests(read_table(spark, data_dir, "station_requests"), stored)


def station_set_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of all requested stations, including lookup misses."""
    states = views.compute_station_state(read_events(spark, data_dir))
    return lookup_requested_states(
        read_table(spark, data_dir, "station_requests"), states
    )


def station_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the station state that the service should have returned at request time."""
    requests = read_table(spark, data_dir, "station_requests")
    return lookup_state_as_of_request(requests, read_events(spark, data_dir))
