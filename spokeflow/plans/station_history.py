"""Station activity aggregated by month, week, day and hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.core.events import (
    balance_change,
    flow_counts,
    read_events,
    filter_timestamped_events,
)
from spokeflow.core.trips import read_trips, trip_events
from spokeflow.core.views import ranking_order
from spokeflow.functions.times import (
    hour_of_day,
    iso_weekday,
    month_start,
    utc_date,
    week_start,
)
from spokeflow.operators.ordered import with_window_measures, running_sum, top_per_key
from spokeflow.plans.station_activity import with_busiest_rank
from spokeflow.runtime.workspace import materialize

DAILY_TOP_N = 10


def monthly_views(timestamped_events: DataFrame) -> DataFrame:
    """Compute each station's event count, balance, latest event and rank per event-time month."""
    latest_event = F.max(F.struct("event_instant", "seq", "event_type"))
    monthly_stats = timestamped_events.groupBy(
        month_start("event_instant").alias("month_start"), "station_id"
    ).agg(
        F.count("*").alias("event_count"),
        F.sum(balance_change()).alias("balance"),
        latest_event["event_instant"].alias("last_event_at"),
        latest_event["event_type"].alias("last_event_type"),
    )
    return with_busiest_rank(monthly_stats, ["month_start"])


def daily_top_stations(
    timestamped_events: DataFrame, count: int = DAILY_TOP_N
) -> DataFrame:
    """Return the ``count`` busiest stations per date with their share of that date's events."""
    station_counts = materialize(
        timestamped_events.groupBy(
            utc_date("event_instant").alias("event_date"), "station_id"
        ).agg(F.count("*").alias("event_count"))
    )
    daily_totals = station_counts.groupBy("event_date").agg(
        F.sum("event_count").alias("day_count")
    )
    return (
        top_per_key(
            station_counts, ["event_date"], ranking_order(), count, "busiest_rank"
        )
        .join(daily_totals, "event_date")
        .withColumn("day_share", F.col("event_count") / F.col("day_count"))
        .select("event_date", "busiest_rank", "station_id", "event_count", "day_share")
    )


def balance_ranges(trips: DataFrame) -> DataFrame:
    """Compute the peak deficit and range of the running balance per station and date.

    The balance starts each day at 0, and changes with the same timestamp are netted.
    ``lowest_at`` is null if the balance never goes negative.
    """
    partition_keys = ["station_id", "event_date"]
    balance_deltas = (
        trip_events(trips)
        .groupBy(
            "station_id", utc_date("event_instant").alias("event_date"), "event_instant"
        )
        .agg(F.sum(balance_change()).alias("change"))
    )
    balances = with_window_measures(
        materialize(balance_deltas),
        partition_keys,
        ["event_instant"],
        balance=running_sum("change"),
    )
    min_balance = F.least(F.min("balance"), F.lit(0))
    min_balance_at = F.min(F.struct("balance", "event_instant"))["event_instant"]
    return balances.groupBy(*partition_keys).agg(
        (-min_balance).alias("bikes_needed"),
        (F.greatest(F.max("balance"), F.lit(0)) - min_balance).alias("docks_needed"),
        F.sum("change").alias("net_change"),
        F.when(min_balance < 0, min_balance_at).alias("lowest_at"),
    )


def weekly_profiles(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per station, weekday and hour.

    ``station_share`` is each bucket's fraction of the station's total events.
    """
    hourly_flows = (
        trip_events(trips)
        .groupBy(
            "station_id",
            iso_weekday("event_instant").alias("iso_weekday"),
            hour_of_day("event_instant").alias("hour_of_day"),
        )
        .agg(*flow_counts())
    )
    event_count = F.col("departures") + F.col("arrivals")
    # Each window partition has at most 168 rows (7 days x 24 hours).
    return hourly_flows.withColumn(
        "station_share",
        event_count / F.sum(event_count).over(Window.partitionBy("station_id")),
    )


def weekly_growth(trips: DataFrame) -> DataFrame:
    """Compute week-over-week growth in each station's event count, up to the latest week."""
    weekly_counts = materialize(
        trip_events(trips)
        .groupBy("station_id", week_start("event_instant").alias("week_start"))
        .count()
    )
    current_counts = weekly_counts.selectExpr(
        "station_id", "week_start", "count AS current", "0 AS before"
    )
    previous_counts = weekly_counts.filter(
        F.col("week_start") < weekly_counts.agg(F.max("week_start")).scalar()
    ).select("station_id", F.date_add("week_start", 7), F.lit(0), "count")
    return (
        current_counts.union(previous_counts)
        .groupBy("station_id", "week_start")
        .agg(
            F.sum("current").alias("event_count"),
            F.sum("before").alias("previous_count"),
        )
        .withColumn("growth", F.try_divide("event_count", "previous_count") - 1)
    )


def station_monthly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's activity, balance and rank per calendar month."""
    return monthly_views(filter_timestamped_events(read_events(spark, data_dir)))


def busiest_stations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest stations for each day."""
    return daily_top_stations(filter_timestamped_events(read_events(spark, data_dir)))


def station_balance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bikes and docks each station needed per day to operate without rebalancing."""
    return balance_ranges(read_trips(spark, data_dir))


def station_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's departures and arrivals by weekday and hour."""
    return weekly_profiles(read_trips(spark, data_dir))


def station_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week growth per station, including stations that became inactive."""
    return weekly_growth(read_trips(spark, data_dir))
