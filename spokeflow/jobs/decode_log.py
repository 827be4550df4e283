"""Decode the raw log into a table of typed events and a dead-letter table."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokeflow.core.decoding import validate_records, decode_log, get_invalid_records
from spokeflow.core.events import EVENT_FIELDS, readable_instant, valid_events
from spokeflow.jobs.progress import advance_progress
from spokeflow.jobs.reporting import record_row_count
from spokeflow.operators.spread import repartition_if_needed
from spokeflow.runtime.workspace import new_temp_location
from spokeflow.sources.store import Commit, Store, save_table
from spokeflow.sources.tables import read_table

RIDE_EVENTS = "ride_events"
QUARANTINED = "quarantined"
DROPPED = "dropped"


def add_events(commit: Commit, log: DataFrame) -> None:
    """Append the log's valid events to ``ride_events``, and count the dropped records."""
    observation = Observation()
    decoded_df = decode_log(repartition_if_needed(log, "seq")).observe(
        observation, F.count("reason").alias(DROPPED)
    )
    instant = readable_instant().alias("event_instant")
    events_df = valid_events(decoded_df).select(
        "seq", "arrived_at", *EVENT_FIELDS.values(), instant
    )
    commit.append(RIDE_EVENTS, events_df, watched=True)
    record_row_count(commit, DROPPED, observation.get[DROPPED])


def write_events(log: DataFrame, location: str) -> Store:
    """Overwrite the store's ``ride_events`` with the valid events of the whole log."""
    store = Store(log.sparkSession, location)
    with store.commit(afresh=True) as commit:
        advance_progress(commit, log)
        add_events(commit, log)
    return store


def write_quarantine(log: DataFrame, location: str) -> DataFrame:
    """Overwrite ``quarantined`` with the records that the views skip or that cannot be paired."""
    validated_df = validate_records(decode_log(repartition_if_needed(log, "seq")))
    return save_table(get_invalid_records(validated_df), location, QUARANTINED)


def event_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of the raw log as typed events."""
    log_df = read_table(spark, data_dir, "event_log")
    return (
        write_events(log_df, new_temp_location(spark, "events"))
        .read(RIDE_EVENTS)
        .drop("arrived_at")
    )


def event_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid records of the raw log, unmodified, each with its rejection reason."""
    log_df = read_table(spark, data_dir, "event_log")
    return write_quarantine(log_df, new_temp_location(spark, "log-quarantine"))
