"""Streaming jobs that pair ride endpoints (start and end events) and deduplicate events."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeflow.core.events import (
    ALLOWED_DELAY,
    REQUIRED_COLUMNS,
    is_on_time,
    readable_instant,
    stream_arrivals,
    valid_events,
)
from spokeflow.core.pairing import PAIR_COLUMNS, get_ride_events
from spokeflow.functions.numbers import or_zero
from spokeflow.functions.times import (
    DAY,
    MINUTE,
    micros_between,
    seconds_between,
    time_bucket,
)
from spokeflow.jobs.progress import read_recent
from spokeflow.jobs.reporting import append_excluded_rows
from spokeflow.jobs.view_store import continued_pairing
from spokeflow.operators.joins import lookup_join, prefilter_by_keys
from spokeflow.operators.waiting import IGNORED, apply_waiting_rule, split_by_key_size
from spokeflow.runtime.settings import (
    MAX_IN_LIST_KEYS,
    SLICE_ROWS,
    get_shuffle_partitions,
)
from spokeflow.runtime.workspace import cached, materialize_with_metrics
from spokeflow.sources.store import Commit
from spokeflow.streaming.replay import replay
from spokeflow.streaming.runner import StreamOptions, start_log_job

TRIPS = "trips"
PAIRS = "pairs"
RIDE_ENDPOINTS = "halves"
EXCLUDED_RECORDS = "set_aside"
RIDE_EVENTS = "ride_events"
SEEN_EVENTS = "seen"

# Maximum event-time interval between a start and an end for the two to be paired.
MAX_RIDE_DURATION = DAY

# How long an event is retained in the deduplication state, measured in arrival time.
DEDUPE_RETENTION = DAY

# Duplicates share an event time, so state is sorted and looked up by time buckets of this size.
DEDUPE_PERIOD = 10 * MINUTE


def add_trips(commit: Commit, rows: DataFrame) -> None:
    """Append the trips completed by this batch."""
    with continued_pairing(commit, valid_events(rows)) as trips:
        commit.append(TRIPS, trips.select(*PAIR_COLUMNS, "completed_at", "end_first"))


def start_ride_pairs(
    events: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Append each trip to ``trips`` as soon as both its start and end events have arrived."""
    return start_log_job(events, output, options, add_trips)


def interval_pairs(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Join each start to its ride's ends in the next 24 hours, where either side ``is_new``.

    Most rides have few events, which are shuffled once and joined on the ride ID alone. Only events
    of skewed rides are counted and replicated to finer join keys that spread them across tasks.
    """
    day = time_bucket("event_instant", DAY)
    endpoint = F.struct("seq", "station_id", "event_instant")
    starts = starts.withColumn("start", endpoint)
    ends = ends.withColumn("end", endpoint)
    endpoints = starts.unionByName(ends, allowMissingColumns=True).withColumn(
        "day", day
    )
    non_skewed, skewed = split_by_key_size(endpoints, ["ride_id"])
    joined = _join_by_ride(*_split_starts_and_ends(non_skewed))
    if skewed is not None:
        joined = joined.unionByName(
            _join_by_ride_and_day(*_split_starts_and_ends(skewed))
        )

    time_cols = ("start.event_instant", "end.event_instant")
    return joined.filter(
        micros_between(*time_cols).between(0, MAX_RIDE_DURATION)
    ).select(
        F.col("start.seq").alias("start_seq"),
        F.col("end.seq").alias("end_seq"),
        "ride_id",
        F.col("start.station_id").alias("start_station_id"),
        F.col("end.station_id").alias("end_station_id"),
        seconds_between(*time_cols).alias("duration_seconds"),
    )


def _split_starts_and_ends(endpoints: DataFrame) -> tuple[DataFrame, DataFrame]:
    return endpoints.filter(F.isnotnull("start")), endpoints.filter(F.isnotnull("end"))


def _join_by_ride(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Join starts to ends on the ride ID, keeping pairs where either side is new."""
    starts = starts.select("ride_id", "start", F.col("is_new").alias("has_new_start"))
    ends = ends.select("ride_id", "end", F.col("is_new").alias("has_new_end"))
    joined = starts.join(ends, "ride_id").filter("has_new_start OR has_new_end")
    return joined.select("ride_id", "start", "end")


def _join_by_ride_and_day(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Join each start to its ride's ends on the same or next ``day``, where either side is new.

    A join key produces its start count times its end count in pairs. If that is too many for one
    task, both sides are salted so that each combination of salts gets its own join key.
    """
    spark, join_keys, day = (
        starts.sparkSession,
        ["ride_id", "day", "has_new_end"],
        F.col("day"),
    )
    new_end_flags = F.when(F.col("is_new"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    starts = starts.withColumn("has_new_end", F.explode(new_end_flags))
    starts = starts.withColumn("day", F.explode(F.array(day, day + 1)))
    ends = ends.withColumn("has_new_end", F.col("is_new"))
    starts, ends = starts.select(*join_keys, "start"), ends.select(*join_keys, "end")

    max_pairs = SLICE_ROWS.of(spark)
    salt_counts = [
        F.ceil(F.count(side) / math.isqrt(max_pairs)).alias(f"{side}_lanes")
        for side in ("start", "end")
    ]
    key_sizes = (
        starts.unionByName(ends, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            (F.count("start") * F.count("end").cast("double")).alias("pairs"),
            *salt_counts,
        )
    )
    skewed_keys, (num_skewed,) = materialize_with_metrics(
        key_sizes.filter(F.col("pairs") > max_pairs), F.count("*")
    )
    if num_skewed:
        starts, ends = (
            lookup_join(side, skewed_keys, join_keys) for side in (starts, ends)
        )
        join_keys, num_partitions = [
            *join_keys,
            "start_lane",
            "end_lane",
        ], get_shuffle_partitions(spark)
        # This join has a high fan-out, so Spark must not coalesce its small input partitions.
        starts = _salt_and_replicate(starts, "start", "end").repartition(
            num_partitions, *join_keys
        )
        ends = _salt_and_replicate(ends, "end", "start").repartition(
            num_partitions, *join_keys
        )
    return starts.join(ends, join_keys).select("ride_id", "start", "end")


def _salt_and_replicate(
    endpoints: DataFrame, this_side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt for this side, and replicate it for every salt of the other side."""
    num_salts, num_other_salts = (
        F.coalesce(f"{side}_lanes", F.lit(1)) for side in (this_side, other_side)
    )
    salted = endpoints.withColumn(
        f"{this_side}_lane", F.pmod(F.xxhash64(f"{this_side}.seq"), num_salts)
    )
    return salted.withColumn(
        f"{other_side}_lane", F.explode(F.sequence(F.lit(0), num_other_salts - 1))
    )


def _deduplicate_endpoints(commit: Commit, endpoints: DataFrame) -> DataFrame:
    """Deduplicate incoming and stored endpoints of the same rides, flagging new ones ``is_new``."""
    dedupe_keys = ["ride_id", "is_end", "station_id", "event_instant"]
    incoming = endpoints.select(*dedupe_keys, "seq", "arrived_at")
    # An early start and a late end can each widen the gap between arrivals by ALLOWED_DELAY.
    stored = read_recent(
        commit, RIDE_ENDPOINTS, incoming, MAX_RIDE_DURATION + 2 * ALLOWED_DELAY
    )
    return (
        prefilter_by_keys(stored, incoming, ["ride_id"])
        .withColumn("is_new", F.lit(False))
        .unionByName(incoming.withColumn("is_new", F.lit(True)))
        .groupBy(*dedupe_keys)
        .agg(*(F.min(name).alias(name) for name in ("seq", "arrived_at", "is_new")))
    )


def add_interval_pairs(commit: Commit, rows: DataFrame) -> None:
    """Append the event-time pairs in which at least one endpoint is new."""
    with (
        cached(get_ride_events(valid_events(rows))) as endpoints,
        cached(
            _deduplicate_endpoints(commit, endpoints.filter(is_on_time()))
        ) as deduped,
    ):
        append_excluded_rows(commit, EXCLUDED_RECORDS, endpoints.filter(~is_on_time()))
        commit.revise(RIDE_ENDPOINTS, deduped.filter("is_new").drop("is_new"))
        commit.append(
            PAIRS,
            interval_pairs(deduped.filter("NOT is_end"), deduped.filter("is_end")),
        )


def start_interval_pairs(
    events: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Join each start to its ride's ends in the next 24 hours, and append them to ``pairs``.

    Endpoints are deduplicated, keeping the lowest seq. Those whose arrival and event times differ
    by more than two hours go to ``set_aside``, which keeps the state bounded.
    """
    return start_log_job(events, output, options, add_interval_pairs)


def _build_period_filter(events: DataFrame) -> Column:
    """Build a Parquet pushdown filter that matches at least the periods of these events."""
    max_keys = MAX_IN_LIST_KEYS.of(events.sparkSession)
    periods = [
        period for (period,) in events.select("period").distinct().take(max_keys + 1)
    ]
    return F.col("period").isin(periods) if len(periods) <= max_keys else F.lit(True)


def _sort_by_period(events: DataFrame) -> DataFrame:
    return events.sortWithinPartitions("period")


def add_first_copies(commit: Commit, rows: DataFrame) -> None:
    """Append valid events, dropping duplicates of any event retained less than a day earlier."""
    period = or_zero(time_bucket(readable_instant(), DEDUPE_PERIOD))
    events = valid_events(rows).withColumns({"period": period, "is_new": F.lit(True)})
    if SEEN_EVENTS in commit.base.tables:
        seen = read_recent(commit, SEEN_EVENTS, events, DEDUPE_RETENTION).filter(
            _build_period_filter(events)
        )
        seen = prefilter_by_keys(seen, rows, REQUIRED_COLUMNS).withColumn(
            "is_new", F.lit(False)
        )
        events = events.unionByName(seen, allowMissingColumns=True)
    # With all events on the same side, the first stays pending and its duplicates are ignored.
    outcomes = apply_waiting_rule(
        events, REQUIRED_COLUMNS, F.lit(False), DEDUPE_RETENTION
    )
    should_emit = (F.col("outcome") != IGNORED) & F.col("own.is_new")
    with cached(
        outcomes.filter(should_emit).select(*REQUIRED_COLUMNS, "own.*")
    ) as deduped:
        commit.append(RIDE_EVENTS, deduped.select(*rows.columns), watched=True)
        state_updates = deduped.select("period", "seq", "arrived_at", *REQUIRED_COLUMNS)
        commit.revise(
            SEEN_EVENTS, _sort_by_period(state_updates), settle=_sort_by_period
        )


def start_dedupe(
    events: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Write valid, deduplicated events to ``ride_events`` for downstream jobs."""
    return start_log_job(events, output, options, add_first_copies)


def ride_pairs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairing stream's trips, with completion time and which endpoint arrived first."""
    return replay(stream_arrivals(spark, data_dir), start_ride_pairs).read(TRIPS)


def ride_pairs_interval_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return starts paired with ends by event time rather than arrival order."""
    return replay(stream_arrivals(spark, data_dir), start_interval_pairs).read(PAIRS)


def event_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events, dropping duplicates that arrive within a day."""
    return replay(stream_arrivals(spark, data_dir), start_dedupe).read(RIDE_EVENTS)
