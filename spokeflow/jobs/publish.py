"""Publish trips to a chronological log of JSON events, keyed by station."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core.events import EVENT_FIELDS
from spokeflow.core.trip_records import (
    get_accepted_records,
    validate_lines,
    compute_file_stats,
    get_rejected_records,
)
from spokeflow.core.trips import (
    REQUIRED_TRIP_COLUMNS,
    event_payload,
    read_trips,
    trip_events,
)
from spokeflow.jobs.reporting import append_and_count, append_excluded_rows
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.ordered import with_window_measures, running_count
from spokeflow.operators.spread import repartition_if_needed
from spokeflow.runtime.workspace import cached, new_temp_location, stored
from spokeflow.sources.logs import EVENT_LOG
from spokeflow.sources.store import Commit, Store, save_table
from spokeflow.sources.tables import read_table

DEFAULT_LOG_PARTITIONS = 3

REJECTED = "rejected"
FILES = "files"

LINE_ORIGIN_COLUMNS = ("file_name", "line_no")

# Commit notes key for the log's record count, which is also the seq of its last record.
LOG_LENGTH = "log_length"


def log_order(origin_columns: Sequence[str]) -> list[str]:
    """Return the log's sort columns: event time, then trip origin, then start before end."""
    return ["event_instant", *origin_columns, "is_end"]


def log_partition_of(key: Column | str, log_partitions: int) -> Column:
    """Hash a key to the ``log_partition`` that holds all of its records."""
    return F.pmod(F.hash(key), F.lit(log_partitions)).alias("log_partition")


def append_events(
    commit: Commit,
    trips_df: DataFrame,
    origin_columns: Sequence[str],
    log_partitions: int,
) -> None:
    """Append the trips' events to the log. ``origin_columns`` uniquely identify each trip.

    A station's records all get the same ``log_partition``, and are ordered by ``seq``. Files hold
    consecutive ranges of ``seq``, so a skewed station or partition is still written by many tasks.
    """
    log_length = commit.notes.get(LOG_LENGTH, 0)
    events_df = trip_events(trips_df.select(*origin_columns, *REQUIRED_TRIP_COLUMNS))
    numbered_df = with_window_measures(
        events_df, [], log_order(origin_columns), number=running_count()
    )
    records_df = numbered_df.select(
        (F.col("number") + log_length).alias("seq"),
        log_partition_of("station_id", log_partitions),
        F.current_timestamp().alias("arrived_at"),
        F.col("station_id").alias("record_key"),
        event_payload().alias("payload"),
    )
    commit.notes[LOG_LENGTH] = log_length + append_and_count(
        commit, EVENT_LOG, records_df, watched=True
    )


def add_files(
    commit: Commit, lines_df: DataFrame, log_partitions: int = DEFAULT_LOG_PARTITIONS
) -> None:
    """Append each file's events, rejected records and stats, skipping already loaded file names."""
    lines_df = repartition_if_needed(lines_df, "line_no")
    if FILES in commit.base.tables:
        loaded_files_df = commit.base.read(FILES).select("file_name")
        lines_df = lookup_join(lines_df, loaded_files_df, ["file_name"], "left_anti")
    with cached(validate_lines(lines_df)) as validated_df:
        commit.append(FILES, compute_file_stats(validated_df))
        append_excluded_rows(commit, REJECTED, get_rejected_records(validated_df))
        append_events(
            commit,
            get_accepted_records(validated_df),
            LINE_ORIGIN_COLUMNS,
            log_partitions,
        )


def publish_lines(
    lines_df: DataFrame, log_location: str, log_partitions: int = DEFAULT_LOG_PARTITIONS
) -> Store:
    """Publish the lines of whole trip files to the log. No file is published twice."""
    store = Store(lines_df.sparkSession, log_location)
    with store.commit() as commit:
        add_files(commit, lines_df, log_partitions)
    return store


def dry_run(
    trips_df: DataFrame, origin_columns: Sequence[str], text_location: str
) -> DataFrame:
    """Write each event's JSON line to text files in a new folder, in log order.

    Nothing is published. Returns the ``origin_columns``, ``event_type`` and ``json_line``.
    """
    sort_columns = log_order(origin_columns)
    json_line = event_payload().alias("json_line")
    lines_df = stored(
        trip_events(trips_df).select(*sort_columns, "event_type", json_line)
    )
    lines_df.orderBy(*sort_columns).select("json_line").write.text(text_location)
    return lines_df.select(*origin_columns, "event_type", "json_line")


def get_events_with_key_position(log_df: DataFrame) -> DataFrame:
    """Parse a log published by this module, adding each event's row number within its key."""
    numbered_df = with_window_measures(
        log_df, ["record_key"], ["seq"], key_position=running_count()
    )
    event = F.from_json(
        "payload", ", ".join(f"`{field}` string" for field in EVENT_FIELDS)
    )
    columns = [
        F.col("event")[field].alias(column) for field, column in EVENT_FIELDS.items()
    ]
    return numbered_df.withColumn("event", event).select(
        "record_key", "key_position", *columns
    )


def publish_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trip files, and read their events back from the log."""
    lines_df = read_table(spark, data_dir, "trip_csv_lines")
    return get_events_with_key_position(
        publish_lines(lines_df, new_temp_location(spark, "event-log")).read(EVENT_LOG)
    )


def trip_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the trip file records that yield no events, without publishing the others."""
    rejected_df = get_rejected_records(
        validate_lines(read_table(spark, data_dir, "trip_csv_lines"))
    )
    return save_table(
        rejected_df, new_temp_location(spark, "trip-quarantine"), REJECTED
    )


def trip_events_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's line exactly as it would be published, to compare across producers."""
    return dry_run(
        read_trips(spark, data_dir), ["row_id"], new_temp_location(spark, "json-lines")
    )
