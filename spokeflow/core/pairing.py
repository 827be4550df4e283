"""Pair each ride's start and end events, regardless of arrival order.

The log is keyed by station, so a ride's events are delivered independently and the end often
arrives first. The first event stays pending for up to a day. A duplicate of a pending event is
ignored, and an event that arrives after its trip has completed becomes a new pending event.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.core.events import TRIP_END, is_ride_event, filter_timestamped_events
from spokeflow.functions.times import DAY, seconds_between
from spokeflow.operators.waiting import COMPLETES, apply_waiting_rule, pending_row

# How long a pending event waits for its match, measured in log arrival time.
MAX_WAIT = DAY

DEPART = "depart"
ARRIVE = "arrive"

PAIR_COLUMNS = (
    "start_seq",
    "end_seq",
    "ride_id",
    "start_station_id",
    "end_station_id",
    "duration_seconds",
)


def get_ride_events(events_df: DataFrame) -> DataFrame:
    """Filter valid events to trip starts and ends with a parseable timestamp."""
    return filter_timestamped_events(events_df.filter(is_ride_event())).select(
        "ride_id",
        "seq",
        "arrived_at",
        (F.col("event_type") == TRIP_END).alias("is_end"),
        "station_id",
        "event_instant",
    )


def compute_pairing_steps(ride_events_df: DataFrame) -> DataFrame:
    """Compute each event's pairing outcome on arrival. See :func:`apply_waiting_rule`."""
    return apply_waiting_rule(ride_events_df, ["ride_id"], F.col("is_end"), MAX_WAIT)


def get_completed_trips(steps_df: DataFrame) -> DataFrame:
    """Return one row per trip. Event type decides start and end, so durations can be negative."""
    current_event = F.col("own")
    pending_event = F.col("holder")
    start = F.when(current_event["is_end"], pending_event).otherwise(current_event)
    end = F.when(current_event["is_end"], current_event).otherwise(pending_event)
    return steps_df.filter(F.col("outcome") == COMPLETES).select(
        start["seq"].alias("start_seq"),
        end["seq"].alias("end_seq"),
        "ride_id",
        start["station_id"].alias("start_station_id"),
        end["station_id"].alias("end_station_id"),
        seconds_between(start["event_instant"], end["event_instant"]).alias(
            "duration_seconds"
        ),
        start["event_instant"].alias("started_at"),
        end["event_instant"].alias("ended_at"),
        current_event["seq"].alias("completed_seq"),
        current_event["arrived_at"].alias("completed_at"),
        pending_event["is_end"].alias("end_first"),
    )


def build_trips_from_events(events_df: DataFrame) -> DataFrame:
    """Build completed trips from a full log of valid events."""
    return get_completed_trips(compute_pairing_steps(get_ride_events(events_df)))


def get_pending_events(steps_df: DataFrame) -> DataFrame:
    """Return the events still awaiting a match, with the schema of :func:`get_ride_events`."""
    pending_df = steps_df.select("ride_id", pending_row().alias("half")).dropna(
        subset="half"
    )
    return pending_df.select("ride_id", "half.*")


def is_completed_or_pending() -> Column:
    """Match the steps (about half) read by :func:`get_completed_trips` or :func:`get_pending_events`."""
    return (F.col("outcome") == COMPLETES) | F.col("is_last")


def get_first_ride_events(ride_events_df: DataFrame) -> DataFrame:
    """Return each ride's event count (``halves``) and its first ``start`` and ``end`` events.

    A missing start or end is a struct of null fields.
    """

    def first_event_where(condition: Column) -> Column:
        # Use one aggregate per field so that Spark can prune the ones a query does not read.
        sort_key = F.when(condition, F.col("seq"))
        fields = ("seq", "arrived_at", "station_id", "event_instant")
        return F.struct(*(F.min_by(name, sort_key).alias(name) for name in fields))

    return ride_events_df.groupBy("ride_id").agg(
        F.count("*").alias("halves"),
        first_event_where(~F.col("is_end")).alias("start"),
        first_event_where(F.col("is_end")).alias("end"),
    )
