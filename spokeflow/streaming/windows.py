"""Streaming aggregations over event-time windows.

Only events that arrive within two hours before or after their event time are counted. A micro-batch
can therefore only change stored rows with an arrival in the preceding few hours, and only those are
reread. A watermark would also bound the state, but a single far-future timestamp would advance it
permanently, and Spark would drop subsequent events.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeflow.core.events import (
    ALLOWED_DELAY,
    balance_change,
    flow_counts,
    is_on_time,
    stream_arrivals,
    filter_timestamped_events,
    valid_events,
)
from spokeflow.core.views import ranking_order
from spokeflow.functions.times import HOUR, MINUTE, micros_between, time_bucket
from spokeflow.jobs.progress import Progress, read_recent
from spokeflow.jobs.reporting import append_excluded_rows
from spokeflow.operators.ordered import top_per_key
from spokeflow.runtime.workspace import cached
from spokeflow.sources.store import Commit, Store
from spokeflow.streaming.replay import replay
from spokeflow.streaming.runner import StreamOptions, start_log_job

WINDOWS = "windows"
SET_ASIDE = "set_aside"
HOURLY_WINDOWS = "hours"
LEADERBOARD_CANDIDATES = "contenders"
SESSIONS = "sessions"

FLOW_WINDOW = 15 * MINUTE
LEADERBOARD_WINDOW = HOUR
LEADERBOARD_SIZE = 3

# Maximum gap between consecutive events in the same session.
SESSION_GAP = 30 * MINUTE

# Maximum arrival gap between two events with the same event time, one early and the other late.
_ARRIVAL_SPREAD = 2 * ALLOWED_DELAY

_STATION_WINDOW_KEY = ["station_id", "window_start"]
_STATION_SESSION_KEY = ["station_id", "session_start"]


def _filter_on_time_events(rows: DataFrame) -> DataFrame:
    return filter_timestamped_events(valid_events(rows)).filter(is_on_time())


def _last_arrival() -> Column:
    return F.max("arrived_at").alias("arrived_at")


def _count_by_window(rows: DataFrame, duration: int, *aggregates: Column) -> DataFrame:
    """Compute ``event_count`` and ``aggregates`` per station and window, with a 15-minute slide."""
    window = F.window(
        "event_instant", f"{duration} microseconds", f"{FLOW_WINDOW} microseconds"
    )
    windowed_events = _filter_on_time_events(rows).withColumn(
        "window_start", window["start"]
    )
    return windowed_events.groupBy(*_STATION_WINDOW_KEY).agg(
        F.count("*").alias("event_count"), *aggregates, _last_arrival()
    )


def _union_with_stored(
    commit: Commit, table_name: str, new: DataFrame, key: list[str], span: int
) -> DataFrame:
    """Union new rows, flagged ``is_new``, with at least the stored rows active within ``span``."""
    stored = read_recent(
        commit, table_name, new, span + _ARRIVAL_SPREAD, needed_by=new.select(*key)
    )
    new = new.withColumn("is_new", F.lit(True))
    stored = stored.withColumn("is_new", F.lit(False))
    return new.unionByName(stored)


def _add_stored_counts(
    commit: Commit, table_name: str, counts: DataFrame, duration: int
) -> DataFrame:
    """Return the windows in ``counts`` with their previously stored counts added."""
    count_columns = counts.drop(*_STATION_WINDOW_KEY, "arrived_at").columns
    sums = [F.sum(name).alias(name) for name in count_columns]
    return (
        _union_with_stored(commit, table_name, counts, _STATION_WINDOW_KEY, duration)
        .groupBy(*_STATION_WINDOW_KEY)
        .agg(*sums, _last_arrival(), F.bool_or("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def add_flow_windows(commit: Commit, rows: DataFrame) -> None:
    """Upsert the 15-minute windows affected by new log rows, and record early or late events."""
    excluded_events = filter_timestamped_events(valid_events(rows)).filter(
        ~is_on_time()
    )
    append_excluded_rows(commit, SET_ASIDE, excluded_events.select(*rows.columns))
    net_change = F.sum(balance_change()).alias("net_change")
    counts = _count_by_window(rows, FLOW_WINDOW, *flow_counts(), net_change)
    commit.upsert(
        WINDOWS,
        _add_stored_counts(commit, WINDOWS, counts, FLOW_WINDOW),
        _STATION_WINDOW_KEY,
    )


def start_flow_windows(
    events: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain 15-minute station counts in ``windows``; send early or late events to ``set_aside``.

    A window's ``arrived_at`` is the latest arrival time among its events.
    """
    return start_log_job(events, output, options, add_flow_windows)


def leaderboard(counts: DataFrame) -> DataFrame:
    """Return the top three stations by event count in each window."""
    top_stations = top_per_key(
        counts, ["window_start"], ranking_order(), LEADERBOARD_SIZE, "busiest_rank"
    )
    return top_stations.select(
        "window_start", "busiest_rank", "station_id", "event_count"
    )


def add_contenders(commit: Commit, rows: DataFrame) -> None:
    """Upsert the one-hour sliding windows affected by new log rows, and their top stations."""
    counts = _count_by_window(rows, LEADERBOARD_WINDOW)
    with cached(
        _add_stored_counts(commit, HOURLY_WINDOWS, counts, LEADERBOARD_WINDOW)
    ) as updates:
        commit.upsert(HOURLY_WINDOWS, updates, _STATION_WINDOW_KEY)
        # Counts only grow, so a final top station also ranks in the last micro-batch to update it.
        commit.upsert(
            LEADERBOARD_CANDIDATES,
            leaderboard(updates).drop("busiest_rank"),
            _STATION_WINDOW_KEY,
        )


def start_leaderboard(
    events: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain :func:`leaderboard` candidates per one-hour sliding window in ``contenders``."""
    return start_log_job(events, output, options, add_contenders)


def _session_aggregates() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("event_count", "net_change")]
    return [F.max("session_end").alias("session_end"), *sums, _last_arrival()]


def _build_partial_sessions(rows: DataFrame) -> DataFrame:
    """Pre-aggregate by station and 30-minute bucket, whose events always share a session.

    This limits skew: a hot station has no more rows than any other that is active all day.
    """
    event_time = F.col("event_instant")
    initial_columns = {
        "session_end": event_time,
        "event_count": F.lit(1),
        "net_change": balance_change(),
    }
    return (
        _filter_on_time_events(rows)
        .withColumns(initial_columns)
        .groupBy("station_id", time_bucket(event_time, SESSION_GAP).alias("period"))
        .agg(F.min(event_time).alias("session_start"), *_session_aggregates())
        .drop("period")
    )


def _with_merged_session_start(partials: DataFrame) -> DataFrame:
    """Add ``joined_start``, the start of the merged session containing each partial session."""
    window = Window.partitionBy("station_id").orderBy("session_start", "is_new")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.col("gap")
    new_session_start = F.when(
        gap.isNull() | (gap > SESSION_GAP), F.col("session_start")
    )
    partials = partials.withColumn("gap", micros_between(previous_end, "session_start"))
    return partials.withColumn(
        "joined_start", F.max(new_session_start).over(window)
    ).drop("gap")


def add_sessions(commit: Commit, rows: DataFrame) -> None:
    """Upsert the sessions that new log rows start, extend or merge."""
    partials = _union_with_stored(
        commit, SESSIONS, _build_partial_sessions(rows), ["station_id"], SESSION_GAP
    )
    partials = _with_merged_session_start(partials.filter("event_count > 0"))
    updates = (
        partials.groupBy("station_id", F.col("joined_start").alias("session_start"))
        .agg(*_session_aggregates(), F.bool_or("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    if SESSIONS in commit.base.tables:
        superseded = partials.filter("NOT is_new AND joined_start < session_start")
        tombstones = superseded.withColumns(
            {"event_count": F.lit(0), "net_change": F.lit(0)}
        )
        updates = updates.union(tombstones.select(*updates.columns))
    commit.upsert(SESSIONS, updates, _STATION_SESSION_KEY)


def start_sessions(
    events: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain each station's activity sessions in ``sessions``, for :func:`read_sessions`.

    A session that a late event merges into an earlier one remains as a tombstone with zero events.
    """
    return start_log_job(events, output, options, add_sessions)


def read_sessions(store: Store, closed_only: bool = False) -> DataFrame:
    """Return all sessions or, with ``closed_only``, those that no later arrival can extend."""
    head = store.head()
    sessions = head.read(SESSIONS).filter("event_count > 0").drop("arrived_at")
    if not closed_only:
        return sessions
    cutoff_micros = Progress.of(head).now - ALLOWED_DELAY - SESSION_GAP
    return sessions.filter(F.unix_micros("session_end") < cutoff_micros)


def station_flow_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure and arrival counts per station and 15-minute window."""
    store = replay(stream_arrivals(spark, data_dir), start_flow_windows)
    return store.read(WINDOWS).drop("arrived_at")


def busiest_last_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest stations per one-hour window, sliding every 15 minutes."""
    return leaderboard(
        replay(stream_arrivals(spark, data_dir), start_leaderboard).read(
            LEADERBOARD_CANDIDATES
        )
    )


def station_activity_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's activity sessions with their net change in bikes."""
    return read_sessions(replay(stream_arrivals(spark, data_dir), start_sessions))
