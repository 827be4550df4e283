"""Streaming alert jobs for draining, filling or silent stations and for overdue rides.

Deadline-based alerts cannot be retracted, so they are emitted only after the *watermark* passes
the deadline. Reports read from a store remain exact even when records arrive behind the watermark.
"""

from datetime import timedelta
from functools import partial
from statistics import median_low

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeflow.core.events import (
    TRIP_END,
    TRIP_START,
    balance_change,
    is_ride_event,
    stream_arrivals,
    valid_events,
)
from spokeflow.functions.numbers import or_zero
from spokeflow.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    seconds_between,
    shift_timestamp,
    time_bucket,
)
from spokeflow.jobs.progress import MIN_TIME_MICROS, Progress, read_recent
from spokeflow.jobs.reporting import record_row_count
from spokeflow.operators.joins import prefilter_by_keys
from spokeflow.operators.ordered import (
    with_window_measures,
    previous_value,
    running_max,
    running_sum,
)
from spokeflow.runtime.workspace import cached
from spokeflow.sources.store import Commit, Store
from spokeflow.streaming.replay import replay
from spokeflow.streaming.runner import StreamOptions, start_log_job

ALERTS = "alerts"
BALANCES = "balances"
OPEN_RIDES = "open_rides"
RETURNS = "returns"
SILENCES = "silences"
ACTIVE_PERIODS = "spells"
LATE_RECORDS = "behind_the_clock"

# Net change in a station's bike balance that triggers the next alert.
BALANCE_ALERT_STEP = 10

# Timeouts for unreturned bikes and inactive stations, measured in the log's arrival time.
RETURN_TIMEOUT = 2 * HOUR
SILENCE_THRESHOLD = 12 * HOUR

# The watermark uses the median arrival time of this many recent records to ignore single outliers.
CLOCK_QUORUM = 5


def add_balance_alerts(commit: Commit, rows: DataFrame) -> None:
    """Append a batch's balance alerts and upsert the updated station balances and baselines.

    A balance changes by one bike at a time, so its baseline (``mark``) is always the last multiple
    of the alert step it reached. An alert fires when it reaches a different multiple, so two window
    functions find all alerts without iterating over a station's events.
    """
    change = balance_change().cast("long").alias("change")
    movements = (
        valid_events(rows)
        .filter(is_ride_event())
        .select("station_id", "seq", "arrived_at", change)
    )
    state_template = movements.selectExpr("station_id", "0L AS balance", "0L AS mark")
    stored_state = commit.base.read_or_empty(
        BALANCES, state_template, needed_by=movements
    )

    def union_stored_state(df: DataFrame, state_expr: str) -> DataFrame:
        """Add an initial row per stored station, with a null ``seq`` so that it sorts first."""
        initial_rows = stored_state.selectExpr("station_id", state_expr)
        return df.unionByName(initial_rows, allowMissingColumns=True)

    changes = union_stored_state(movements, "balance AS change")
    balances = with_window_measures(
        changes, ["station_id"], ["seq"], balance=running_sum("change")
    )
    threshold_hits = balances.filter(
        F.col("seq").isNotNull() & (F.col("balance") % BALANCE_ALERT_STEP == 0)
    )
    with cached(union_stored_state(threshold_hits, "mark AS balance")) as baselines:
        balance = F.col("balance")
        baseline = or_zero("mark")
        alert = F.when(balance < baseline, "draining").when(
            balance > baseline, "filling"
        )
        alerts = with_window_measures(
            baselines, ["station_id"], ["seq"], mark=previous_value("balance")
        ).select("seq", "station_id", "arrived_at", alert.alias("alert"), "balance")
        commit.append(ALERTS, alerts.dropna(subset=["seq", "alert"]))

        closing_balances = changes.groupBy("station_id").agg(
            F.sum("change").alias("balance"), F.count("seq").alias("moves")
        )
        latest_baseline = F.max_by(balance, F.struct("seq")).alias("mark")
        updated_state = (
            closing_balances.filter("moves > 0")
            .join(
                baselines.groupBy("station_id").agg(latest_baseline),
                "station_id",
                "left",
            )
            .select("station_id", balance, baseline.alias("mark"))
        )
        commit.upsert(BALANCES, updated_state, ["station_id"])


def start_balance_alerts(
    events: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Append to ``alerts`` when a station has lost or gained ten bikes since its last alert."""
    return start_log_job(events, output, options, add_balance_alerts)


def _find_unmatched_starts(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Return trip starts with no matching end arriving within the return timeout, before or after.

    Each start is sorted by its deadline among the ride's end events, so only the latest preceding
    end needs checking. This avoids comparing every start with every end.
    """
    deadlines = starts.withColumns(
        {"at": shift_timestamp("arrived_at", RETURN_TIMEOUT), "is_start": F.lit(True)}
    )
    returns = ends.selectExpr("ride_id", "seq", "arrived_at AS at", "false AS is_start")
    timeline = with_window_measures(
        deadlines.unionByName(returns, allowMissingColumns=True),
        ["ride_id"],
        ["at", "is_start", "seq"],
        last_return=running_max(F.when(~F.col("is_start"), F.col("at"))),
    )
    is_matched = (
        micros_between("last_return", "arrived_at") <= RETURN_TIMEOUT
    ).eqNullSafe(True)
    return timeline.filter(F.col("is_start") & ~is_matched).select(*starts.columns)


def _advance_watermark(
    commit: Commit, rows: DataFrame, clock_slack: timedelta
) -> tuple[int, int]:
    """Count late records, update the watermark, and return its previous and current values."""
    initial_state = {
        "witnesses": [],
        "current": MIN_TIME_MICROS,
        "furthest": MIN_TIME_MICROS,
    }
    previous_state = commit.notes.get("horizon", initial_state)
    arrival_micros = F.unix_micros("arrived_at")
    has_late_records = Progress.of(commit).earliest < previous_state["furthest"]
    late_count = (
        rows.filter(arrival_micros < previous_state["furthest"]).count()
        if has_late_records
        else 0
    )
    record_row_count(commit, LATE_RECORDS, late_count)

    latest_rows = rows.orderBy(F.desc("seq")).select(arrival_micros).take(CLOCK_QUORUM)
    recent_arrivals = [
        *(micros for (micros,) in latest_rows),
        *previous_state["witnesses"],
    ][:CLOCK_QUORUM]
    watermark = (
        median_low(recent_arrivals) - to_micros(clock_slack)
        if recent_arrivals
        else MIN_TIME_MICROS
    )
    max_watermark = max(watermark, previous_state["furthest"])
    commit.notes["horizon"] = {
        "witnesses": recent_arrivals,
        "current": watermark,
        "furthest": max_watermark,
    }
    return previous_state["current"], watermark


def _age_micros(timestamp_col: str, now_micros: int) -> Column:
    return now_micros - F.unix_micros(timestamp_col)


def _to_overdue_alerts(starts: DataFrame) -> DataFrame:
    due_at = shift_timestamp("arrived_at", RETURN_TIMEOUT).alias("due_at")
    return starts.select("seq", "ride_id", "station_id", due_at)


def add_overdue_rides(commit: Commit, rows: DataFrame, clock_slack: timedelta) -> None:
    """Append alerts for overdue unmatched trip starts and store those not yet due as open rides."""
    _, watermark = _advance_watermark(commit, rows, clock_slack)
    events = valid_events(rows)
    columns = ["seq", "ride_id", "arrived_at"]
    starts = events.filter(F.col("event_type") == TRIP_START).select(
        *columns, "station_id"
    )
    ends = events.filter(F.col("event_type") == TRIP_END).select(*columns)
    recent_ends = prefilter_by_keys(
        read_recent(commit, RETURNS, ends, RETURN_TIMEOUT), rows, ["ride_id"]
    )
    all_starts = starts.unionByName(commit.base.read_or_empty(OPEN_RIDES, starts))
    commit.revise(RETURNS, ends)
    with cached(
        _find_unmatched_starts(all_starts, ends.unionByName(recent_ends))
    ) as open_rides:
        is_overdue = _age_micros("arrived_at", watermark) > RETURN_TIMEOUT
        commit.append(ALERTS, _to_overdue_alerts(open_rides.filter(is_overdue)))
        commit.replace(OPEN_RIDES, open_rides.filter(~is_overdue))


def start_overdue_rides(
    events: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Append to ``alerts`` each trip start that has no matching end within two hours."""
    process_batch = partial(add_overdue_rides, clock_slack=options.clock_slack)
    return start_log_job(events, output, options, process_batch)


def close_overdue_rides(store: Store) -> None:
    """At the end of a log, append alerts for rides overdue as of its maximum arrival time."""
    with store.commit() as commit:
        open_rides = commit.base.read(OPEN_RIDES)
        is_overdue = (
            _age_micros("arrived_at", Progress.of(commit).clock) > RETURN_TIMEOUT
        )
        commit.append(ALERTS, _to_overdue_alerts(open_rides.filter(is_overdue)))
        commit.replace(OPEN_RIDES, open_rides.filter(~is_overdue))


def read_overdue_rides(store: Store) -> DataFrame:
    """Return the stored alerts, excluding any invalidated by late-arriving trip ends."""
    head = store.head()
    if not head.notes[LATE_RECORDS]:
        return head.read(ALERTS)
    starts = head.read(ALERTS).withColumn(
        "arrived_at", shift_timestamp("due_at", -RETURN_TIMEOUT)
    )
    return _to_overdue_alerts(
        _find_unmatched_starts(
            starts, prefilter_by_keys(head.read(RETURNS), starts, ["ride_id"])
        )
    )


def _merge_active_periods(spells: DataFrame) -> DataFrame:
    """Merge active periods into one ``first`` to ``arrived_at`` range per station and time bucket.

    The bucket width equals the silence threshold, so merging cannot hide a reportable silence.
    """
    buckets = spells.groupBy(
        "station_id", time_bucket("first", SILENCE_THRESHOLD).alias("period")
    )
    merged = buckets.agg(
        F.min("first").alias("first"), F.max("arrived_at").alias("arrived_at")
    )
    return merged.drop("period")


def _find_silences(spells: DataFrame, now_micros: int) -> DataFrame:
    """Return the activity gaps that have reached the silence threshold as of ``now_micros``.

    After merging, each station has at most two active periods per day.
    """
    next_start = F.lead("first").over(Window.partitionBy("station_id").orderBy("first"))
    gaps = _merge_active_periods(spells).select(
        "station_id",
        F.col("arrived_at").alias("silent_since"),
        next_start.alias("resumed_at"),
    )
    gap_micros = F.least(
        micros_between("silent_since", "resumed_at"),
        _age_micros("silent_since", now_micros),
    )
    return gaps.filter(gap_micros >= SILENCE_THRESHOLD)


def add_silences(commit: Commit, rows: DataFrame, clock_slack: timedelta) -> None:
    """Store each station's active periods and append silences newly confirmed by the watermark."""
    previous_watermark, watermark = _advance_watermark(commit, rows, clock_slack)
    activity = valid_events(rows).selectExpr(
        "station_id", "arrived_at AS first", "arrived_at"
    )
    with cached(_merge_active_periods(activity)) as periods:
        commit.revise(ACTIVE_PERIODS, periods, settle=_merge_active_periods)
        recent_periods = commit.base.read_or_empty(
            ACTIVE_PERIODS, periods, arrived_from=previous_watermark - SILENCE_THRESHOLD
        )
        silences = _find_silences(periods.unionByName(recent_periods), watermark)
        commit.append(
            SILENCES,
            silences.filter(
                _age_micros("silent_since", previous_watermark) < SILENCE_THRESHOLD
            ),
        )


def start_silent_stations(
    events: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Append to ``silences`` once a station has been inactive for twelve hours."""
    process_batch = partial(add_silences, clock_slack=options.clock_slack)
    return start_log_job(events, output, options, process_batch)


def read_silences(store: Store) -> DataFrame:
    """Return all silences with their duration, measuring open ones to the maximum arrival time."""
    head = store.head()
    max_arrival = Progress.of(head).clock
    duration = seconds_between(
        "silent_since", F.nvl("resumed_at", F.timestamp_micros(F.lit(max_arrival)))
    )
    return _find_silences(head.read(ACTIVE_PERIODS), max_arrival).withColumn(
        "silent_seconds", duration
    )


def balance_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return an alert for each net loss or gain of ten bikes at a station."""
    return replay(stream_arrivals(spark, data_dir), start_balance_alerts).read(ALERTS)


def overdue_rides_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return the rides with no end reported within two hours."""
    store = replay(stream_arrivals(spark, data_dir), start_overdue_rides)
    close_overdue_rides(store)
    return read_overdue_rides(store)


def silent_stations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return every period of station inactivity lasting twelve hours or more."""
    return read_silences(
        replay(stream_arrivals(spark, data_dir), start_silent_stations)
    )
