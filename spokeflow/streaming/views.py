"""Streaming jobs that incrementally update the stored station views."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeflow.core import views
from spokeflow.functions.times import timestamp_literal
from spokeflow.jobs.view_store import (
    VIEWS,
    add_records,
    add_stretch,
    apply_updates,
    seed_views,
)
from spokeflow.runtime.workspace import new_temp_location
from spokeflow.sources.logs import read_log, stream_log, stream_table
from spokeflow.sources.store import Store
from spokeflow.sources.tables import read_table
from spokeflow.streaming.replay import get_checkpoint_location, replay
from spokeflow.streaming.runner import (
    StreamOptions,
    await_stop,
    start_event_job,
    start_log_job,
)

# Monday morning rush hour, when many rides are in progress.
RESTART_DRILL_STOP_AT = datetime(2025, 6, 2, 8, tzinfo=UTC)


def start_log_views(
    log: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Start the main job, which updates the views from raw records and quarantines invalid ones."""
    return start_log_job(log, output, options, add_records)


def start_event_views(
    events: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Start a job that updates the views from a log of decoded events."""
    return start_event_job(events, output, options, add_stretch)


def start_view_writer(
    updates: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Start a job that updates the views from a feed of absolute values computed upstream."""
    return start_log_job(updates, output, options, apply_updates)


def run_restart_drill(
    spark: SparkSession, source: str, stop_at: datetime, output: str
) -> DataFrame:
    """Stop the view job before the first arrival at or after ``stop_at``, then resume to the end.

    Returns the stored counters for the 'stopped' and 'resumed' phases.
    """
    log = read_log(spark, source, "ride_events")
    views_by_phase = {}
    after_stop = log.filter(F.col("arrived_at") >= timestamp_literal(stop_at))
    for phase, stop_seq in (
        ("stopped", after_stop.agg(F.min("seq")).first()[0]),
        ("resumed", None),
    ):
        options = StreamOptions(
            get_checkpoint_location(output), interval=None, stop_before=stop_seq
        )
        await_stop(
            start_event_views(stream_log(spark, source, "ride_events"), output, options)
        )
        views_by_phase[phase] = Store(spark, output).read(VIEWS)

    output_columns = [
        "station_id",
        "event_count",
        "balance",
        "depart_count",
        "arrive_count",
    ]
    stopped, resumed = (
        views.fill_missing_totals(snapshot).select(
            F.lit(phase).alias("phase"), *output_columns
        )
        for phase, snapshot in views_by_phase.items()
    )
    return stopped.union(resumed)


def aggregate_ride_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full raw log through the main streaming job and return the resulting views."""
    log = stream_table(spark, data_dir, "event_log").select(
        "seq", "arrived_at", "payload"
    )
    return views.fill_missing_totals(replay(log, start_log_views).read(VIEWS))


def resume_views_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view counters at a rush-hour stop and after the job resumes and finishes."""
    source = f"{data_dir}/ride_events.parquet"
    return run_restart_drill(
        spark, source, RESTART_DRILL_STOP_AT, new_temp_location(spark, "views")
    )


def upsert_view_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved views after upserting all updates. Values that were never set stay null."""
    store = seed_views(
        read_table(spark, data_dir, "saved_views"), new_temp_location(spark, "views")
    )
    replay(stream_table(spark, data_dir, "view_updates"), start_view_writer, store.root)
    return store.read(VIEWS)
