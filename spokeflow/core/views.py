"""Station views: one row per station with its state, trip totals and ranking score.

Values are absolute rather than deltas, so writes are idempotent. Trip totals are stored as sums and
counts so that they can be merged later, and are null until a trip starts or ends at the station.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.core.events import balance_change
from spokeflow.core.pairing import ARRIVE, DEPART
from spokeflow.core.trips import explode_endpoints, endpoint_column
from spokeflow.functions.numbers import or_zero, rounded_mean
from spokeflow.functions.text import non_empty
from spokeflow.operators.columns import alias_columns

LAST_ACTIVITY_FIELDS = ("last_timestamp", "last_event_type")
STATE_FIELDS = (*LAST_ACTIVITY_FIELDS, "balance", "event_count")
TRIP_TOTAL_FIELDS = ("depart_sum", "depart_count", "arrive_sum", "arrive_count")
SCORE = "activity_score"
VIEW_FIELDS = (*STATE_FIELDS, *TRIP_TOTAL_FIELDS, SCORE)

# View update kinds and the fields that each one writes.
STATION_STATE = "station_state"
TRIP_STATS = "trip_stats"
UPDATE_KINDS = {STATION_STATE: (*STATE_FIELDS, SCORE), TRIP_STATS: TRIP_TOTAL_FIELDS}


def last_activity() -> Column:
    """An event as a struct of ``seq`` and the last-activity fields; the greatest arrived last."""
    return F.struct(
        "seq",
        F.col("event_time").alias("last_timestamp"),
        F.col("event_type").alias("last_event_type"),
    )


def compute_station_state(events_df: DataFrame) -> DataFrame:
    """Compute each station's net bike balance, event count and latest event by arrival order."""
    return (
        events_df.groupBy("station_id")
        .agg(
            F.max_by(last_activity(), "seq").alias("last"),
            F.sum(balance_change()).alias("balance"),
            F.count("*").alias("event_count"),
        )
        .select("*", "last.*")
        .select("station_id", *STATE_FIELDS)
    )


def explode_trip_directions(trips_df: DataFrame) -> DataFrame:
    """Explode each trip into a departure from its origin and an arrival at its destination."""
    return explode_endpoints(trips_df).withColumns(
        {
            "trip_role": F.when(F.col("is_end"), ARRIVE).otherwise(DEPART),
            "station_id": endpoint_column("start_station_id", "end_station_id"),
        }
    )


def trip_total_increments() -> dict[str, Column]:
    """Return the increment to each station trip total for an :func:`explode_trip_directions` row."""
    arrivals = F.col("is_end").cast("long")
    departures = 1 - arrivals
    duration = F.col("duration_seconds")
    return dict(
        zip(
            TRIP_TOTAL_FIELDS,
            (departures * duration, departures, arrivals * duration, arrivals),
        )
    )


def compute_trip_totals(trips_df: DataFrame) -> DataFrame:
    """Sum trip seconds and counts per station and direction. A round trip counts in both."""
    sums = {
        name: F.sum(increment) for name, increment in trip_total_increments().items()
    }
    return (
        explode_trip_directions(trips_df)
        .groupBy("station_id")
        .agg(*alias_columns(sums))
    )


def build_station_views(events_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Build station views from the given events and trips only, without any stored state."""
    return with_score(
        compute_station_state(events_df).join(
            compute_trip_totals(trips_df), "station_id", "full"
        )
    )


def with_score(views_df: DataFrame) -> DataFrame:
    """Set each view's ranking score to its event count."""
    return views_df.withColumn(SCORE, F.col("event_count")).select(
        "station_id", *VIEW_FIELDS
    )


def fill_missing_totals(views_df: DataFrame) -> DataFrame:
    """Select state and trip totals for reporting, filling null numeric values with 0."""
    metrics = {
        name: or_zero(name) for name in ("balance", "event_count", *TRIP_TOTAL_FIELDS)
    }
    return views_df.select("station_id", *LAST_ACTIVITY_FIELDS, *alias_columns(metrics))


def has_trip_totals() -> Column:
    """Check whether any of a view's trip totals is non-null."""
    return F.coalesce(*TRIP_TOTAL_FIELDS).isNotNull()


def trip_stats() -> dict[str, Column]:
    """Derive trip counts and mean durations from a view's totals. Means are null without trips."""
    departures = or_zero("depart_count")
    arrivals = or_zero("arrive_count")
    return {
        "departure_trips": departures,
        "arrival_trips": arrivals,
        "avg_departure_seconds": rounded_mean(or_zero("depart_sum"), departures),
        "avg_arrival_seconds": rounded_mean(or_zero("arrive_sum"), arrivals),
    }


def ranking_order(count_col: str = "event_count") -> list[Column]:
    """Return the sort order of all rankings: count, then station id (bytewise), both descending."""
    return [F.desc(count_col), F.desc("station_id")]


def _join_stored_views(changes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    previous_df = stored_df.select("station_id", F.struct(*VIEW_FIELDS).alias("stored"))
    return changes_df.join(previous_df, "station_id", "left")


def merge_view_increments(stored_df: DataFrame, increments_df: DataFrame) -> DataFrame:
    """Merge increments from a later log range, returning absolute views of the affected stations."""
    stored_view = F.col("stored")
    latest_activity = {
        name: F.coalesce(name, stored_view[name]) for name in LAST_ACTIVITY_FIELDS
    }
    sums = {
        name: F.coalesce(F.col(name) + stored_view[name], name, stored_view[name])
        for name in VIEW_FIELDS
        if name not in LAST_ACTIVITY_FIELDS
    }
    return _join_stored_views(increments_df, stored_df).select(
        "station_id", *alias_columns(latest_activity | sums)
    )


def update_error_reason() -> Column:
    """Return an update's rejection reason: 'unknown_kind', 'missing_station' or null if valid."""
    is_known_kind = F.col("kind").isin(*UPDATE_KINDS)
    return (
        F.when(is_known_kind & non_empty("station_id"), F.lit(None))
        .when(is_known_kind, "missing_station")
        .otherwise("unknown_kind")
    )


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return each field's latest non-null value per station, from updates of the matching kind."""
    latest_values = {}
    for kind, fields in UPDATE_KINDS.items():
        for name in fields:
            value = F.col(name) if name == SCORE else F.col("view_fields")[name]
            is_field_set = (F.col("kind") == kind) & value.isNotNull()
            latest_values[name] = F.max_by(value, F.when(is_field_set, F.col("seq")))
    return (
        updates_df.filter(update_error_reason().isNull())
        .groupBy("station_id")
        .agg(*alias_columns(latest_values))
    )


def overwrite_views(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the views to upsert for updated stations. Null fields keep their stored values."""
    merged_values = {
        name: F.coalesce(name, F.col("stored")[name]) for name in VIEW_FIELDS
    }
    return _join_stored_views(updates_df, stored_df).select(
        "station_id", *alias_columns(merged_values)
    )
