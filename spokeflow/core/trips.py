"""Validate raw trip rows and explode trips into start and end events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core.events import EVENT_FIELDS, ride_event_type
from spokeflow.functions.json_text import ascii_escaped, json_object
from spokeflow.functions.text import non_empty, trimmed
from spokeflow.functions.times import event_time_text, seconds_between, trip_instant
from spokeflow.operators.columns import built_once, with_columns_no_pushdown
from spokeflow.sources.tables import read_table

# The columns of a trip file, in their usual order.
TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)
COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")
REQUIRED_TRIP_COLUMNS = tuple(
    name for name in TRIP_COLUMNS if name not in COORDINATE_COLUMNS
)
ROUTE_COLUMNS = ("start_station_id", "end_station_id")

_ID_COLUMNS = ("ride_id", *ROUTE_COLUMNS)
_TIME_COLUMNS = ("started_at", "ended_at")


@built_once
def _trimmed_columns() -> dict[str, Column]:
    return {name: trimmed(name) for name in REQUIRED_TRIP_COLUMNS}


def validate_trips(raw_df: DataFrame) -> DataFrame:
    """Trim raw trip rows, parse their timestamps and add a rejection ``reason`` (null if valid).

    The reason is 'missing_id' if the ride id or either station id is missing, otherwise 'bad_time'
    if either timestamp is unparseable. An end time before the start time is allowed.
    """
    id_columns = {name: F.col(name) for name in _ID_COLUMNS}
    time_columns = {name: trip_instant(F.col(name)) for name in _TIME_COLUMNS}
    has_bad_time = F.isnull("started_at") | F.isnull("ended_at")
    reason = F.when(~non_empty(*_ID_COLUMNS), "missing_id").when(
        has_bad_time, "bad_time"
    )
    typed_df = with_columns_no_pushdown(
        raw_df.withColumns(_trimmed_columns()), id_columns | time_columns
    )
    return typed_df.withColumn("reason", reason)


def with_duration(trips_df: DataFrame) -> DataFrame:
    """Add the signed ``duration_seconds`` column."""
    return trips_df.withColumn(
        "duration_seconds", seconds_between("started_at", "ended_at")
    )


def get_valid_trips(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with their signed ``duration_seconds``."""
    return with_duration(validated_df.filter(F.col("reason").isNull()).drop("reason"))


def valid_trips(raw_df: DataFrame) -> DataFrame:
    """Validate raw rows and return the valid trips, trimmed and typed. Duplicates are kept."""
    return get_valid_trips(validate_trips(raw_df))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid trips from ``data_dir``."""
    return valid_trips(read_table(spark, data_dir, "trip_history"))


def explode_endpoints(df: DataFrame) -> DataFrame:
    """Explode each row into two, with ``is_end`` set to false and true."""
    return df.withColumn("is_end", F.explode(F.lit([False, True])))


def endpoint_column(start_column: str, end_column: str) -> Column:
    """Select the start or end column based on ``is_end`` from :func:`explode_endpoints`."""
    return F.when(F.col("is_end"), F.col(end_column)).otherwise(F.col(start_column))


@built_once
def _event_columns() -> dict[str, Column]:
    timestamp = endpoint_column("started_at", "ended_at")
    return {
        "event_type": ride_event_type(F.col("is_end")),
        "station_id": endpoint_column("start_station_id", "end_station_id"),
        "station_name": endpoint_column("start_station_name", "end_station_name"),
        "event_instant": timestamp,
        "event_time": event_time_text(timestamp),
    }


def trip_events(trips_df: DataFrame) -> DataFrame:
    """Explode each trip into a start event at its origin and an end event at its destination."""
    return explode_endpoints(trips_df).withColumns(_event_columns())


@built_once
def event_payload() -> Column:
    """Serialize a :func:`trip_events` row as the JSON payload to publish."""
    generated_columns = ("event_type", "event_time")
    return json_object(
        {
            field: (
                F.col(column)
                if column in generated_columns
                else ascii_escaped(F.col(column))
            )
            for field, column in EVENT_FIELDS.items()
        }
    )
