"""Incrementally loaded summary tables that count each event exactly once.

Each store tracks the records it has processed, so loads may overlap and arrive in any order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.core.events import (
    flow_counts,
    is_ride_event,
    filter_timestamped_events,
    valid_events,
)
from spokeflow.functions.times import utc_date, week_start
from spokeflow.jobs.progress import filter_unprocessed, mark_processed
from spokeflow.runtime.workspace import cached, new_temp_location
from spokeflow.sources.logs import split_into_chunks
from spokeflow.sources.store import Store
from spokeflow.sources.tables import read_table

DAILY_FLOWS = "daily_flows"
RIDE_SKETCHES = "ride_sketches"

# Log2 of the maximum number of HLL registers. Gives a standard error of 0.6 percent.
SKETCH_PRECISION = 15

_STATION_DAY_KEYS = ["station_id", "event_date"]
_STATION_WEEK_KEYS = ["station_id", "week_start"]
_DAILY_COUNTS = ("departures", "arrivals", "other_events")


def compute_daily_flow_updates(existing: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the rows to upsert: dates with new counts, and all later closing balances."""
    # A station has one row per date, so the number of dates bounds each window partition.
    station_window = Window.partitionBy("station_id").orderBy("event_date")
    net_change = F.col("arrivals") - F.col("departures")
    sums = [F.sum(name).alias(name) for name in _DAILY_COUNTS]
    return (
        new_counts.withColumn("is_added", F.lit(True))
        .unionByName(
            existing.select(*new_counts.columns, F.lit(False).alias("is_added"))
        )
        .repartition("station_id")
        .groupBy(*_STATION_DAY_KEYS)
        .agg(*sums, F.max("is_added").alias("is_added"))
        .withColumns(
            {
                "net_change": net_change,
                "closing_balance": F.sum(net_change).over(station_window),
                "is_revised": F.max("is_added").over(station_window),
            }
        )
        .filter("is_revised")
        .drop("is_added", "is_revised")
    )


def load_daily_flows(rows: DataFrame, location: str) -> Store:
    """Aggregate unprocessed event log rows into ``daily_flows``, partitioned by event date."""
    store = Store(rows.sparkSession, location)
    with store.commit() as commit:
        new_rows = filter_unprocessed(commit.base, rows)
        mark_processed(commit, new_rows)
        counts = (
            filter_timestamped_events(valid_events(new_rows))
            .groupBy("station_id", utc_date("event_instant").alias("event_date"))
            .agg(*flow_counts(), F.count_if(~is_ride_event()).alias("other_events"))
        )
        with cached(counts):
            stations = counts.select("station_id")
            existing = commit.base.read_or_empty(
                DAILY_FLOWS, counts, needed_by=stations
            )
            updates = compute_daily_flow_updates(existing, counts).hint(
                "rebalance", "event_date"
            )
            commit.upsert(
                DAILY_FLOWS, updates, _STATION_DAY_KEYS, partition_by=["event_date"]
            )
    return store


def load_ride_sketches(rows: DataFrame, location: str) -> Store:
    """Append event counts and ride id sketches for new rows, per station and arrival week."""
    store = Store(rows.sparkSession, location)
    with store.commit() as commit:
        new_rows = filter_unprocessed(commit.base, rows)
        mark_processed(commit, new_rows)
        sketches = (
            valid_events(new_rows)
            .groupBy("station_id", week_start("arrived_at").alias("week_start"))
            .agg(
                F.count("*").alias("event_count"),
                F.hll_sketch_agg("ride_id", SKETCH_PRECISION).alias("rides"),
            )
        )
        commit.append(RIDE_SKETCHES, sketches)
    return store


def distinct_rides(sketches: DataFrame) -> DataFrame:
    """Count events and estimate distinct rides per station and week. Null keys mark totals."""
    merged = sketches.cube(*_STATION_WEEK_KEYS).agg(
        F.sum("event_count").alias("event_count"),
        F.hll_union_agg("rides").alias("rides"),
    )
    # A self-union forces a register-based estimate, which does not depend on input order.
    estimate = F.hll_sketch_estimate(F.hll_union("rides", "rides"))
    return merged.select(
        *_STATION_WEEK_KEYS, "event_count", estimate.alias("distinct_rides")
    )


def station_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures, arrivals and closing balance per station and day, loaded in chunks."""
    location = new_temp_location(spark, "daily-flows")
    for chunk, _ in split_into_chunks(
        read_table(spark, data_dir, "ride_events"), at_least=2
    ):
        load_daily_flows(chunk, location)
    return Store(spark, location).read(DAILY_FLOWS)


def approx_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rides per station and week, with totals, from stored HLL sketches."""
    log = read_table(spark, data_dir, "ride_events")
    store = load_ride_sketches(log, new_temp_location(spark, "ride-sketches"))
    return distinct_rides(store.read(RIDE_SKETCHES))
