"""Trip reconstruction from the event log, with reports on duplicate and unmatched ride events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core.events import ride_event_type, read_events
from spokeflow.core.pairing import (
    MAX_WAIT,
    PAIR_COLUMNS,
    get_first_ride_events,
    build_trips_from_events,
    compute_pairing_steps,
    get_ride_events,
)
from spokeflow.functions.numbers import unit_hash
from spokeflow.functions.text import non_empty
from spokeflow.functions.times import (
    MINUTE,
    hour_start,
    micros_between,
    seconds_between,
    shift_timestamp,
)
from spokeflow.operators.columns import alias_columns
from spokeflow.operators.ordered import with_window_measures, running_sum
from spokeflow.operators.waiting import COMPLETES, IGNORED, REPLACES, pending_row
from spokeflow.runtime.workspace import materialize
from spokeflow.sources.tables import read_table

# Pairing timeouts compared in the report, from one minute to three days.
WAIT_LIMITS_MINUTES = (1, 10, 60, 360, 1440, 4320)

SAMPLE_FRACTION = 0.1


def pair_unambiguous_trips(ride_events: DataFrame) -> DataFrame:
    """Build trips from rides with exactly one start and one end event. No timeout applies."""
    start, end = F.col("start"), F.col("end")
    is_unambiguous = (
        (F.col("halves") == 2) & start["seq"].isNotNull() & end["seq"].isNotNull()
    )
    rides = get_first_ride_events(ride_events).filter(is_unambiguous)
    return rides.select(
        start["seq"].alias("start_seq"),
        end["seq"].alias("end_seq"),
        "ride_id",
        start["station_id"].alias("start_station_id"),
        end["station_id"].alias("end_station_id"),
        seconds_between(start["event_instant"], end["event_instant"]).alias(
            "duration_seconds"
        ),
    )


def find_ignored_halves(pairing_steps: DataFrame) -> DataFrame:
    """Return events ignored because their ride already had a pending event of the same type.

    ``same_content`` is true if the station and event time match those of the pending event.
    """
    same_content = F.expr(
        "own.station_id = holder.station_id AND own.event_instant = holder.event_instant"
    )
    return pairing_steps.filter(F.col("outcome") == IGNORED).select(
        "own.seq",
        "ride_id",
        ride_event_type(F.col("own.is_end")).alias("event_type"),
        F.col("holder.seq").alias("kept_seq"),
        same_content.alias("same_content"),
    )


def find_unmatched_halves(pairing_steps: DataFrame, as_of: Column) -> DataFrame:
    """Return unmatched ride events with their status at ``as_of``: 'expired' or 'waiting'."""
    replaced_event = F.when(F.col("outcome") == REPLACES, F.col("holder"))
    unmatched_events = pairing_steps.select(
        "ride_id", F.explode(F.array(replaced_event, pending_row())).alias("half")
    )
    is_expired = micros_between("half.arrived_at", as_of) >= MAX_WAIT
    return unmatched_events.dropna(subset="half").select(
        "half.seq",
        "ride_id",
        ride_event_type(F.col("half.is_end")).alias("event_type"),
        "half.station_id",
        F.when(is_expired, "expired").otherwise("waiting").alias("status"),
    )


def backlog(pairing_steps: DataFrame, as_of: Column) -> DataFrame:
    """Count new, paired, expired and remaining pending events per arrival hour up to ``as_of``.

    An event stays pending until its trip completes or it expires after one day. Hours with no
    changes are omitted.
    """
    outcome = F.col("outcome")
    current_arrival = "own.arrived_at"
    pending_arrival = "holder.arrived_at"

    def build_delta(
        timestamp: Column | str, began: int, paired: int, expired: int
    ) -> Column:
        counts = {
            "began": F.lit(began),
            "paired": F.lit(paired),
            "expired": F.lit(expired),
        }
        return F.struct(F.unix_micros(timestamp).alias("at"), *alias_columns(counts))

    # Each pending event emits its expiry up front. The matching event, if any, retracts it.
    pending_deltas = F.array(
        build_delta(current_arrival, 1, 0, 0),
        build_delta(shift_timestamp(current_arrival, MAX_WAIT), 0, 0, 1),
    )
    completed_at = F.greatest(current_arrival, pending_arrival)
    expires_at = shift_timestamp(pending_arrival, MAX_WAIT)
    completion_deltas = F.array(
        build_delta(completed_at, 0, 1, 0), build_delta(expires_at, 0, 0, -1)
    )
    hourly_counts = (
        pairing_steps.filter(outcome != IGNORED)
        .select(
            F.inline(
                F.when(outcome == COMPLETES, completion_deltas).otherwise(
                    pending_deltas
                )
            )
        )
        .filter(F.col("at") <= F.unix_micros(as_of))
        .groupBy(hour_start(F.timestamp_micros("at")).alias("hour_start"))
        .agg(*(F.sum(name).alias(name) for name in ("began", "paired", "expired")))
        .filter("began + paired + expired > 0")
    )
    pending_count = running_sum(F.expr("began - paired - expired"))
    return with_window_measures(
        materialize(hourly_counts), [], ["hour_start"], waiting=pending_count
    )


def compare_wait_limits(
    ride_events: DataFrame, limits_minutes: Sequence[int] = WAIT_LIMITS_MINUTES
) -> DataFrame:
    """Count the rides that would be paired or lost under each timeout.

    A ride is paired if the arrival gap between its first start and first end is below the timeout.
    """
    wait_micros = F.abs(micros_between("start.arrived_at", "end.arrived_at"))
    is_end_first = F.col("end.seq") < F.col("start.seq")
    timeout_metrics = [
        F.struct(
            F.lit(minutes).alias("limit_minutes"),
            F.count_if(wait_micros < minutes * MINUTE).alias("paired_rides"),
            F.count_if(wait_micros >= minutes * MINUTE).alias("lost_rides"),
            F.count_if((wait_micros < minutes * MINUTE) & is_end_first).alias(
                "end_first_rides"
            ),
        )
        for minutes in limits_minutes
    ]
    return (
        get_first_ride_events(ride_events)
        .agg(F.array(*timeout_metrics).alias("limits"))
        .select(F.inline("limits"))
    )


def sample_rides(events: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Sample rides deterministically by a hash of ``ride_id``, keeping all of their events."""
    return events.filter(non_empty("ride_id") & (unit_hash("ride_id") < fraction))


def _read_pairing_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_pairing_steps(get_ride_events(read_events(spark, data_dir)))


def _latest_arrival_time(spark: SparkSession, data_dir: str) -> Column:
    return read_table(spark, data_dir, "ride_events").agg(F.max("arrived_at")).scalar()


def ride_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips paired from the log, whether the start or the end event arrived first."""
    trips = build_trips_from_events(read_events(spark, data_dir))
    return trips.select(*PAIR_COLUMNS, "started_at", "ended_at")


def ride_pairs_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose pairing does not depend on duplicate handling or arrival order."""
    return pair_unambiguous_trips(get_ride_events(read_events(spark, data_dir)))


def duplicate_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride events that pairing ignores because one of the same type is already pending."""
    return find_ignored_halves(_read_pairing_steps(spark, data_dir))


def unmatched_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride events that remain unmatched at the end of the log."""
    return find_unmatched_halves(
        _read_pairing_steps(spark, data_dir), _latest_arrival_time(spark, data_dir)
    )


def pairing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of pending events at the end of each hour, for sizing the pairing state."""
    return backlog(
        _read_pairing_steps(spark, data_dir), _latest_arrival_time(spark, data_dir)
    )


def pairing_wait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paired and lost rides per timeout, and how often the end event arrives first."""
    return compare_wait_limits(get_ride_events(read_events(spark, data_dir)))


def sample_whole_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of rides with all their events, so pairing still works."""
    sample = sample_rides(read_table(spark, data_dir, "ride_events"))
    return sample.select("seq", "ride_id", "event_type", "station_id", "event_time")
