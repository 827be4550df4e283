"""Station views and their change feeds, computed directly from the event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core import views
from spokeflow.core.events import balance_change, read_events
from spokeflow.core.pairing import build_trips_from_events
from spokeflow.operators.columns import alias_columns
from spokeflow.operators.ordered import (
    with_window_measures,
    key_total,
    running_count,
    running_sum,
)
from spokeflow.runtime.workspace import materialize, stored


def event_counts(events: DataFrame) -> DataFrame:
    """Count events of all types per station."""
    return events.groupBy("station_id").agg(F.count("*").alias("event_count"))


def busiest(events: DataFrame, count: int = 1) -> DataFrame:
    """Return the top ``count`` stations by total events, breaking ties by descending id."""
    return event_counts(events).orderBy(*views.ranking_order()).limit(count)


def with_busiest_rank(
    station_counts: DataFrame, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank within each partition, by descending event_count and then descending id."""
    ranked = with_window_measures(
        materialize(station_counts),
        partition_keys,
        ["event_count", "station_id"],
        from_bottom=running_count(),
        stations=key_total(F.lit(1)),
    )
    return ranked.select(
        *station_counts.columns, F.expr("stations - from_bottom + 1 AS busiest_rank")
    )


def mean_trip_durations(trips: DataFrame) -> DataFrame:
    """Compute outbound and inbound trip counts and mean durations for each station with trips."""
    return views.compute_trip_totals(trips).select(
        "station_id", *alias_columns(views.trip_stats())
    )


def state_changes(events: DataFrame) -> DataFrame:
    """Return one row per event with the station's cumulative state after that event."""
    running_state = with_window_measures(
        events,
        ["station_id"],
        ["seq"],
        balance=running_sum(balance_change()),
        event_count=running_count(),
    )
    column_mapping = {"event_time": "last_timestamp", "event_type": "last_event_type"}
    return running_state.withColumnsRenamed(column_mapping).select(
        "seq", "station_id", *views.STATE_FIELDS
    )


def trip_total_changes(trips: DataFrame) -> DataFrame:
    """Return two rows per trip with the updated running totals of its origin and destination.

    ``seq`` comes from the event that completed the trip. For a round trip, the departure is
    ordered before the arrival.
    """
    required_columns = ["start_station_id", "end_station_id", "duration_seconds"]
    trip_directions = views.explode_trip_directions(
        materialize(trips.selectExpr("completed_seq AS seq", *required_columns))
    )
    running_totals = {
        name: running_sum(increment)
        for name, increment in views.trip_total_increments().items()
    }
    return with_window_measures(
        trip_directions, ["station_id"], ["seq", "is_end"], **running_totals
    ).select(
        "seq", "trip_role", "station_id", "duration_seconds", *views.TRIP_TOTAL_FIELDS
    )


def view_changes(events: DataFrame) -> DataFrame:
    """Union the state and trip change feeds in the view writer's format, tagged by ``kind``.

    Updates are numbered from 1. An event's state update precedes those of the trip it completes.
    """
    state_updates = state_changes(events).withColumn("kind", F.lit(views.STATION_STATE))
    trip_updates = trip_total_changes(build_trips_from_events(events)).withColumn(
        "kind", F.lit(views.TRIP_STATS)
    )
    updates = state_updates.unionByName(trip_updates, allowMissingColumns=True).select(
        F.col("seq").alias("event_seq"),
        "kind",
        F.col("trip_role").eqNullSafe(views.ARRIVE).alias("arrives"),
        "station_id",
        F.struct(*views.STATE_FIELDS, *views.TRIP_TOTAL_FIELDS).alias("view_fields"),
        F.col("event_count").alias(views.SCORE),
    )
    sort_keys = ["event_seq", "kind", "arrives"]
    sequenced_updates = with_window_measures(
        stored(updates), [], sort_keys, seq=running_count()
    )
    return sequenced_updates.select(
        "seq", "kind", "station_id", "view_fields", views.SCORE
    )


def station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last activity, net bike balance and event count of each station."""
    return views.compute_station_state(read_events(spark, data_dir))


def busiest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station with the most events in the entire log."""
    return busiest(read_events(spark, data_dir))


def station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stations by descending event count."""
    return with_busiest_rank(event_counts(read_events(spark, data_dir)))


def station_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and mean durations of each station's outbound and inbound paired trips."""
    return mean_trip_durations(build_trips_from_events(read_events(spark, data_dir)))


def station_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of station state after each event."""
    return state_changes(read_events(spark, data_dir))


def trip_stats_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of station trip totals after each outbound or inbound trip."""
    return trip_total_changes(build_trips_from_events(read_events(spark, data_dir)))


def view_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all station view changes as one ordered feed for downstream replication."""
    return view_changes(read_events(spark, data_dir))
