"""Ride event schema, validation rules and station metric expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.text import non_empty
from spokeflow.functions.times import HOUR, event_instant, micros_between
from spokeflow.operators.columns import built_once, with_columns_no_pushdown
from spokeflow.sources.logs import stream_table
from spokeflow.sources.tables import read_table

TRIP_START = "trip_start"
TRIP_END = "trip_end"

# Declared event schema: JSON field -> column name, in published order. All fields are strings.
EVENT_FIELDS = {
    "ride_id": "ride_id",
    "event_type": "event_type",
    "station_id": "station_id",
    "station_name": "station_name",
    "rideable_type": "rideable_type",
    "member_casual": "member_casual",
    "timestamp": "event_time",
}

# An event missing any of these fields is invalid and is not counted.
REQUIRED_FIELDS = ("ride_id", "event_type", "station_id", "timestamp")
REQUIRED_COLUMNS = tuple(EVENT_FIELDS[field] for field in REQUIRED_FIELDS)

# Maximum gap between event time and arrival time before an event is considered late or misdated.
ALLOWED_DELAY = 2 * HOUR


@built_once
def is_valid() -> Column:
    """Check that no required value is null or empty, without trimming or parsing timestamps."""
    return non_empty(*REQUIRED_COLUMNS)


def is_ride_event() -> Column:
    """Check whether the event is a trip start or a trip end."""
    return F.col("event_type").isin(TRIP_START, TRIP_END)


def ride_event_type(is_end: Column) -> Column:
    """Map the ``is_end`` flag to its event type."""
    return F.when(is_end, TRIP_END).otherwise(TRIP_START)


@built_once
def balance_change() -> Column:
    """Return the station's bike balance delta: +1 for an end, -1 for a start, otherwise 0."""
    event_type = F.col("event_type")
    return (
        F.when(event_type == TRIP_END, 1)
        .when(event_type == TRIP_START, -1)
        .otherwise(0)
    )


def flow_counts() -> list[Column]:
    """Return the aggregate expressions for ``departures`` and ``arrivals``."""
    event_type = F.col("event_type")
    return [
        F.count_if(event_type == TRIP_START).alias("departures"),
        F.count_if(event_type == TRIP_END).alias("arrivals"),
    ]


@built_once
def readable_instant() -> Column:
    """Parse ``event_time`` as a timestamp, returning null if it is unparseable."""
    return event_instant(F.col("event_time"))


def arrival_delay_micros() -> Column:
    """Return microseconds from event time to arrival; negative if the source clock was ahead."""
    return micros_between("event_instant", "arrived_at")


def is_on_time() -> Column:
    """Check whether arrival time is within ``ALLOWED_DELAY`` of event time, in either direction."""
    return F.abs(arrival_delay_micros()) <= ALLOWED_DELAY


def valid_events(df: DataFrame) -> DataFrame:
    """Filter to valid events of any type, keeping duplicates."""
    return df.filter(is_valid())


def with_instant(events: DataFrame) -> DataFrame:
    """Add ``event_instant`` if the column is missing. Unparseable timestamps become null."""
    if "event_instant" in events.columns:
        return events
    return with_columns_no_pushdown(events, {"event_instant": readable_instant()})


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Filter to events with a parseable timestamp, adding it as ``event_instant``."""
    return with_instant(events).filter(F.isnotnull("event_instant"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid events from ``data_dir``."""
    return valid_events(read_table(spark, data_dir, "ride_events"))


def stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``seq``, ``arrived_at`` and the required columns of all events, valid or not."""
    events = stream_table(spark, data_dir, "ride_events")
    return events.select("seq", "arrived_at", *REQUIRED_COLUMNS)
