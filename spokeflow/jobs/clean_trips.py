"""Load raw trip rows into a cleaned table, and into a table deduplicated by ride."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokeflow.core.trips import (
    ROUTE_COLUMNS,
    validate_trips,
    valid_trips,
    with_duration,
)
from spokeflow.jobs.reporting import record_row_count
from spokeflow.operators.joins import lookup_join
from spokeflow.runtime.workspace import cached, new_temp_location
from spokeflow.sources.store import Store
from spokeflow.sources.tables import read_table

CHECKED_ROWS = "checked_rows"
REJECTED = "rejected"
RIDES = "rides"
LOADED_FILES = "loaded_files"

# The outcome value for valid trips. Invalid rows use their rejection reason instead.
CLEAN = "clean"

_CLEAN_COLUMNS = (
    "row_id",
    "ride_id",
    "rideable_type",
    "member_casual",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
    "started_at",
    "ended_at",
    "duration_seconds",
)

# The columns that a later export of a ride can correct.
_RIDE_ATTRIBUTES = (*ROUTE_COLUMNS, "started_at", "ended_at")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the source and rejection reason of each invalid row."""
    return validated_df.dropna(subset="reason").select(
        "row_id", "source_file", "ride_id", "reason"
    )


def write_clean_trips(rows: DataFrame, location: str) -> Store:
    """Overwrite ``checked_rows``, and record the ``rejected`` count in the commit's notes.

    The Parquet output is partitioned by ``outcome``, so one pass writes both the clean trips and
    the rejected rows.
    """
    store = Store(rows.sparkSession, location)
    observation = Observation()
    outcome = F.coalesce("reason", F.lit(CLEAN)).alias("outcome")
    validated_df = with_duration(validate_trips(rows)).observe(
        observation, F.count("reason").alias(REJECTED)
    )
    with store.commit(afresh=True) as commit:
        output_df = validated_df.select(*_CLEAN_COLUMNS, "source_file", outcome)
        commit.upsert(CHECKED_ROWS, output_df, keys=(), partition_by=["outcome"])
        record_row_count(commit, REJECTED, observation.get[REJECTED])
    return store


def read_clean_trips(store: Store) -> DataFrame:
    """Read the valid trips written by :func:`write_clean_trips`. Other partitions are pruned."""
    return (
        store.read(CHECKED_ROWS)
        .filter(F.col("outcome") == CLEAN)
        .select(*_CLEAN_COLUMNS)
    )


def _merge_ride_versions(versions_df: DataFrame) -> DataFrame:
    """Deduplicate by ride. Accepts single trips and merged rows, so merge order does not matter."""
    attributes = F.struct(*_RIDE_ATTRIBUTES)
    merged_df = versions_df.groupBy("ride_id").agg(
        F.max_by(F.struct("row_id", "source_file", *_RIDE_ATTRIBUTES), "row_id").alias(
            "latest"
        ),
        F.sum("copies").alias("copies"),
        (F.bool_or("corrected") | (F.min(attributes) != F.max(attributes))).alias(
            "corrected"
        ),
    )
    return merged_df.select("ride_id", "latest.*", "copies", "corrected")


def load_rides(rows: DataFrame, location: str) -> Store:
    """Upsert whole source files into ``rides``, keeping the highest row_id for each ride.

    Files are recorded in ``loaded_files`` in the same commit, and skipped in later loads.
    """
    store = Store(rows.sparkSession, location)
    with store.commit() as commit:
        if LOADED_FILES in commit.base.tables:
            rows = lookup_join(
                rows, commit.base.read(LOADED_FILES), ["source_file"], "left_anti"
            )
        trips_df = valid_trips(rows).withColumns(
            {"copies": F.lit(1), "corrected": F.lit(False)}
        )
        with cached(_merge_ride_versions(trips_df)) as incoming_df:
            existing_df = commit.base.read_or_empty(
                RIDES, incoming_df, needed_by=incoming_df
            )
            matched_df = existing_df.join(incoming_df, "ride_id", "left_semi")
            commit.upsert(
                RIDES,
                _merge_ride_versions(incoming_df.unionByName(matched_df)),
                ["ride_id"],
            )
        commit.append(
            LOADED_FILES, rows.groupBy("source_file").agg(F.count("*").alias("rows"))
        )
    return store


def trip_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table and read back the valid trips, trimmed and typed."""
    raw_df = read_table(spark, data_dir, "trip_history")
    return read_clean_trips(
        write_clean_trips(raw_df, new_temp_location(spark, "clean-trips"))
    )


def trip_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trip rows that fail validation, each with its rejection reason."""
    return get_rejected_rows(
        validate_trips(read_table(spark, data_dir, "trip_history"))
    )


def trip_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the older exports, upsert the latest one, and return one row per ride."""
    raw_df = read_table(spark, data_dir, "trip_history")
    location = new_temp_location(spark, "rides")
    latest_file = raw_df.agg(F.max_by("source_file", "row_id")).first()[0]
    load_rides(raw_df.filter(F.col("source_file") != latest_file), location)
    return load_rides(
        raw_df.filter(F.col("source_file") == latest_file), location
    ).read(RIDES)
