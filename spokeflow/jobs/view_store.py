"""Maintain the stored station views: apply batches of log records or updates, or rebuild in full.

The streaming job, the batch merge and the rebuild all call :func:`add_stretch`, so their results
are consistent and any of them can resume from a store written by another.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core import views
from spokeflow.core.decoding import (
    QUARANTINE_COLUMNS,
    validate_records,
    decode_log,
    get_invalid_records,
)
from spokeflow.core.events import REQUIRED_COLUMNS, valid_events
from spokeflow.core.pairing import (
    MAX_WAIT,
    get_completed_trips,
    is_completed_or_pending,
    compute_pairing_steps,
    get_ride_events,
    get_pending_events,
)
from spokeflow.functions.times import micros_between
from spokeflow.jobs.decode_log import QUARANTINED
from spokeflow.jobs.progress import Extent, Progress, advance_progress, read_recent
from spokeflow.jobs.reporting import append_excluded_rows
from spokeflow.operators.columns import alias_columns
from spokeflow.operators.joins import prefilter_by_keys
from spokeflow.operators.spread import repartition_if_needed
from spokeflow.runtime.workspace import cached, materialize, new_temp_location
from spokeflow.sources.store import Commit, Store
from spokeflow.sources.tables import read_table

VIEWS = "views"
SKIPPED = "skipped"

# Changelog of unpaired ride events: ``change`` is 1 when an event is still pending at the end of
# its commit, and -1 when it stops being pending.
PENDING = "waiting"

# The rides seen in each commit. Read only when the log's clock moves backwards.
RIDES_SEEN = "rides_met"


def _net_changes(changes: DataFrame) -> DataFrame:
    event_cols = changes.drop("change", "commit").columns
    return (
        changes.groupBy(*event_cols)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def read_pending_events(store: Store) -> DataFrame:
    """Return ride events pending for less than a day as of the store's last record arrival."""
    head = store.head()
    changes = head.read(PENDING, arrived_from=Progress.of(head).now - MAX_WAIT + 1)
    return _net_changes(changes).drop("change")


def _read_pending_for_rides(commit: Commit, ride_events: DataFrame) -> DataFrame:
    """Return pending events from earlier commits that share a ride id with ``ride_events``."""
    changes = prefilter_by_keys(
        read_recent(commit, PENDING, ride_events, MAX_WAIT), ride_events, ["ride_id"]
    )
    pending = _net_changes(changes).drop("change")
    min_exprs = [F.min(name).alias(name) for name in ("seq", "arrived_at")]
    seen = ride_events.groupBy("ride_id").agg(*min_exprs)
    commit.revise(RIDES_SEEN, seen)
    if Progress.of(commit).earliest >= Progress.of(commit.base).clock:
        return pending
    # The clock moved backwards, so expired events re-enter the lookback window. Exclude those
    # already superseded by a later event for the same ride.
    later = read_recent(commit, RIDES_SEEN, seen, 0).toDF(
        "later_ride", "later_seq", "later_at"
    )
    is_later = (F.col("later_ride") == F.col("ride_id")) & (
        F.col("later_seq") > F.col("seq")
    )
    has_expired = micros_between("arrived_at", "later_at") >= MAX_WAIT
    return pending.join(later, is_later & has_expired, "left_anti")


@contextmanager
def continued_pairing(commit: Commit, events: DataFrame) -> Iterator[DataFrame]:
    """Yield the trips completed by pairing ``events`` with each other or stored pending events.

    Only rides that appear in ``events`` are paired, and only their pending-state changes are
    written when the context exits.
    """
    ride_events = get_ride_events(events).withColumn("was_waiting", F.lit(False))
    if PENDING in commit.base.tables:
        # Materialize because pairing reads its input twice and this lookup scans the new events.
        pending = materialize(_read_pending_for_rides(commit, ride_events)).withColumn(
            "was_waiting", F.lit(True)
        )
        ride_events = ride_events.unionByName(pending)
    with cached(
        compute_pairing_steps(ride_events).filter(
            is_completed_or_pending() | F.col("own.was_waiting")
        )
    ) as steps:
        yield get_completed_trips(steps)
        # Run after the yield: the union scans ``steps`` twice concurrently, and both scans would
        # compute it if the cache were still empty.
        before = steps.filter("own.was_waiting").selectExpr(
            "ride_id", "own.*", "-1 AS change"
        )
        after = get_pending_events(steps).withColumn("change", F.lit(1))
        changes = before.unionByName(after).drop("was_waiting")
        commit.revise(PENDING, _net_changes(changes), settle=_net_changes)


def add_stretch(commit: Commit, rows: DataFrame) -> None:
    """Merge the next batch of event log rows into the views, upserting only affected stations."""
    events = valid_events(rows)
    with (
        continued_pairing(commit, events) as trips,
        cached(views.build_station_views(events, trips)) as increments,
    ):
        existing = commit.base.read_or_empty(VIEWS, increments, needed_by=increments)
        commit.upsert(
            VIEWS, views.merge_view_increments(existing, increments), ["station_id"]
        )


def add_records(commit: Commit, log: DataFrame, note_progress: bool = False) -> None:
    """Merge the next batch of raw log records into the views and quarantine invalid records.

    Set ``note_progress`` to advance progress during the decoding pass if the caller has not
    already done so.
    """

    def quarantine(records: DataFrame) -> None:
        append_excluded_rows(commit, QUARANTINED, get_invalid_records(records))

    columns = [*QUARANTINE_COLUMNS, *REQUIRED_COLUMNS, "arrived_at", "event_instant"]
    with cached(
        validate_records(decode_log(repartition_if_needed(log, "seq"))).select(*columns)
    ) as records:
        if note_progress:
            advance_progress(commit, records, Extent.of(records, during=quarantine))
        else:
            quarantine(records)
        add_stretch(commit, records)


def apply_updates(commit: Commit, updates: DataFrame) -> None:
    """Overwrite views with absolute values, and record invalid updates as skipped."""
    invalid = updates.withColumn("reason", views.update_error_reason()).dropna(
        subset="reason"
    )
    append_excluded_rows(commit, SKIPPED, invalid)
    with cached(views.get_latest_updates(updates)) as latest:
        existing = commit.base.read_or_empty(VIEWS, latest, needed_by=latest)
        commit.upsert(VIEWS, views.overwrite_views(existing, latest), ["station_id"])


def seed_views(saved: DataFrame, location: str) -> Store:
    """Initialize a store from saved views. A store that already has views is left unchanged."""
    store = Store(saved.sparkSession, location)
    if VIEWS not in store.head().tables:
        with store.commit() as commit:
            commit.replace(VIEWS, views.with_score(saved), ["station_id"])
    return store


def merge_events(rows: DataFrame, location: str) -> Store:
    """Merge the event log rows that follow the store's last processed record."""
    store = Store(rows.sparkSession, location)
    with store.commit() as commit:
        new_rows = Progress.of(commit).unseen(rows)
        advance_progress(commit, new_rows)
        add_stretch(commit, new_rows)
    return store


def rebuild_views(log: DataFrame, location: str) -> Store:
    """Rebuild the store from the full raw log, replacing all of its contents."""
    store = Store(log.sparkSession, location)
    with store.commit(afresh=True) as commit:
        add_records(commit, log, note_progress=True)
    return store


def build_station_responses(views_df: DataFrame) -> DataFrame:
    """Return each station's state, with trip counts and mean durations instead of raw totals."""
    return views_df.select(
        "station_id", *views.STATE_FIELDS, *alias_columns(views.trip_stats())
    )


def rebuild_station_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the views from the full raw log and return the station responses."""
    store = rebuild_views(
        read_table(spark, data_dir, "event_log"), new_temp_location(spark, "views")
    )
    return build_station_responses(store.read(VIEWS))


def merge_events_into_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved views updated with subsequent events."""
    store = seed_views(
        read_table(spark, data_dir, "saved_views"), new_temp_location(spark, "views")
    )
    merge_events(read_table(spark, data_dir, "ride_events"), store.root)
    return views.fill_missing_totals(store.read(VIEWS))
