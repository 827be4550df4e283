"""Station-level models: demand forecasting, usage clustering and anomaly detection."""

import math
from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.core.events import arrival_delay_micros, read_events, with_instant
from spokeflow.core.trips import read_trips
from spokeflow.functions.numbers import or_zero
from spokeflow.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    weekday_weekend_hour,
    shift_timestamp,
    time_bucket,
)
from spokeflow.models.features import (
    DEFAULT_CUTOFF,
    TIME_BUCKETS,
    starts_before,
    warn_if_not_converged,
)
from spokeflow.operators.joins import lookup_join
from spokeflow.runtime.settings import get_shuffle_partitions
from spokeflow.runtime.workspace import materialize, materialize_with_metrics

TRAINING_WEEKS = 3
HOURS_PER_WEEK = 168

# Smoothing strength: at this many events, the station and network profiles have equal weight.
PRIOR_EVENT_COUNT = TIME_BUCKETS

NUM_STATION_CLUSTERS = 3
MIN_PROFILE_DEPARTURES = 20
CLUSTERING_STARTS = 4

# A longer delay between event time and arrival time indicates a faulty clock.
MAX_PLAUSIBLE_DELAY = 2 * DAY

# Family-wise error rate: the accepted probability of any false alarm, regardless of log length.
FALSE_ALARM_PROBABILITY = 0.05

# A surge must also reach this multiple of the expected activity.
SURGE_FACTOR = 2


def _count_by_time_bucket(departures: DataFrame) -> DataFrame:
    """Return each start station's total ``departures`` and ``counts`` per weekday/weekend hour."""
    counts_by_bucket = F.map_from_entries(F.collect_list(F.struct("cell", "count")))
    buckets = F.sequence(F.lit(0), F.lit(TIME_BUCKETS - 1))
    counts = F.transform(
        buckets, lambda bucket: or_zero(F.try_element_at("per_cell", bucket))
    )
    return (
        departures.groupBy(
            F.col("start_station_id").alias("station_id"),
            weekday_weekend_hour("started_at").alias("cell"),
        )
        .count()
        .groupBy("station_id")
        .agg(F.sum("count").alias("departures"), counts_by_bucket.alias("per_cell"))
        .select("station_id", "departures", counts.alias("counts"))
    )


def _aggregate_per_time_bucket(agg_func, array_col: str) -> Column:
    return F.array(
        *(agg_func(F.get(array_col, bucket)) for bucket in range(TIME_BUCKETS))
    )


def forecast_departures(
    trips: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return predicted and actual hourly departures per station for the week from the cutoff.

    Each station's average volume over the previous three weeks is distributed across weekday and
    weekend hours by its usage profile. Sparse profiles are smoothed toward the network profile.
    """
    trips = materialize(
        trips.filter(~starts_before(cutoff - timedelta(weeks=TRAINING_WEEKS)))
        .filter(starts_before(cutoff + timedelta(weeks=1)))
        .select("start_station_id", "started_at")
    )
    stations = materialize(_count_by_time_bucket(trips.filter(starts_before(cutoff))))
    network_profile = stations.agg(
        _aggregate_per_time_bucket(lambda n: F.sum(n) / F.sum("departures"), "counts")
    )

    start = timestamp_literal(cutoff)
    bucket = weekday_weekend_hour("hour_start")
    volume = F.col("departures")
    smoothed_count = F.get("counts", bucket) + PRIOR_EVENT_COUNT * F.get(
        "network", bucket
    )
    share = smoothed_count / (volume + PRIOR_EVENT_COUNT)
    days_per_week = F.when(bucket < 24, 5).otherwise(2)
    forecast = (
        stations.withColumn("network", network_profile.scalar())
        .withColumn(
            "hour",
            F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1).cast("long"))),
        )
        .withColumn("hour_start", shift_timestamp(start, F.col("hour") * HOUR))
        .withColumn(
            "predicted_departures", volume * share / (TRAINING_WEEKS * days_per_week)
        )
    )
    hour = time_bucket(
        shift_timestamp("started_at", -F.unix_micros(start)), HOUR
    ).alias("hour")
    actual = (
        trips.filter(~starts_before(cutoff))
        .groupBy(F.col("start_station_id").alias("station_id"), hour)
        .count()
    )
    return forecast.join(actual, ["station_id", "hour"], "left").select(
        "station_id",
        "hour_start",
        or_zero("count").alias("departures"),
        "predicted_departures",
    )


def cluster_stations(
    trips: DataFrame, num_clusters: int = NUM_STATION_CLUSTERS
) -> DataFrame:
    """Cluster stations with enough departures by their share of departures per time bucket.

    Runs k-means to convergence with several seeds and selects the lowest-cost model.
    """
    stations = _count_by_time_bucket(trips).filter(
        F.col("departures") >= MIN_PROFILE_DEPARTURES
    )
    profile = F.transform("counts", lambda count: count / F.col("departures"))
    stations = materialize(
        stations.select("station_id", "departures", profile.alias("profile"))
    )
    if stations.isEmpty():
        assignments = stations.withColumn("cluster_id", F.lit(0))
    else:
        points = stations.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            k=num_clusters,
            tol=1e-12,
            maxIter=1000,
            initSteps=3,
            predictionCol="cluster_id",
        )
        models = (kmeans.setSeed(seed).fit(points) for seed in range(CLUSTERING_STARTS))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        warn_if_not_converged(best_model, best_model.summary.numIter)
        assignments = best_model.transform(points)
    centers = assignments.groupBy("cluster_id").agg(
        _aggregate_per_time_bucket(F.avg, "profile").alias("center")
    )
    squared_diffs = F.zip_with("profile", "center", lambda x, mean: (x - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return lookup_join(assignments, centers, ["cluster_id"]).select(
        "station_id", "departures", "cluster_id", distance.alias("center_distance")
    )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Return the event ``count`` per station and ``hour``.

    Events with implausible timestamps fall back to their arrival hour, clamped to the range of
    hours covered by the remaining events.
    """
    is_plausible = (
        arrival_delay_micros().between(-HOUR, MAX_PLAUSIBLE_DELAY).eqNullSafe(True)
    )
    event_time = F.when(is_plausible, F.col("event_instant")).otherwise(
        F.col("arrived_at")
    )
    keys = [
        "station_id",
        time_bucket(event_time, HOUR).alias("hour"),
        is_plausible.alias("credible"),
    ]
    plausible_hour = F.when(F.col("credible"), F.col("hour"))
    counts, (min_hour, max_hour) = materialize_with_metrics(
        with_instant(events).groupBy(*keys).count(),
        F.min(plausible_hour),
        F.max(plausible_hour),
    )
    hour = F.least(F.greatest("hour", F.lit(min_hour)), F.lit(max_hour)).alias("hour")
    return counts.groupBy("station_id", hour).agg(F.sum("count").alias("count"))


def _build_hourly_calendar(counts: DataFrame) -> DataFrame:
    """Build numbered hourly slots with observed (``network``) and mean (``usual``) event totals.

    Network-wide gaps are compressed to at most one week of slots, each weighted by ``repeats``, so
    a multi-year gap costs no more than a one-week gap.
    """
    # There is one row per hour, so window sizes are bounded by the time range.
    by_hour = Window.orderBy("hour")
    bucket = weekday_weekend_hour(F.timestamp_micros(F.col("hour") * HOUR))
    network_counts = counts.groupBy("hour").agg(F.sum("count").alias("network"))
    return (
        network_counts.withColumn(
            "gap", or_zero(F.lead("hour").over(by_hour) - F.col("hour") - 1)
        )
        .withColumn(
            "lag",
            F.explode(F.sequence(F.lit(0), F.least("gap", F.lit(HOURS_PER_WEEK)))),
        )
        .selectExpr(
            "hour + lag AS hour",
            "if(lag = 0, network, 0) AS network",
            f"if(lag = 0, 1, (gap - lag) div {HOURS_PER_WEEK} + 1) AS repeats",
        )
        .withColumns({"slot": F.row_number().over(by_hour), "cell": bucket})
        .withColumn("usual", F.avg("network").over(Window.partitionBy("cell")))
    )


def estimate_expected_activity(counts: DataFrame) -> DataFrame:
    """Return observed and expected ``events`` from each station's first ``hour`` to the log's end.

    The expected count scales all other stations' activity in the same hour by the station's typical
    ratio for that time bucket, so network-wide effects such as weather and holidays are not flagged.
    Hours with no events anywhere use the station's share of the network's average activity instead.
    """
    calendar, (last_slot,) = materialize_with_metrics(
        _build_hourly_calendar(counts), F.count("*")
    )
    # Zero-fill the slots between each count and the station's next one.
    by_station = Window.partitionBy("station_id")
    by_bucket = Window.partitionBy("station_id", "cell")
    fill_until = F.coalesce(
        F.lead("slot").over(by_station.orderBy("slot")) - 1, F.lit(last_slot)
    )
    slots = (
        lookup_join(counts, calendar.select("hour", "slot"), ["hour"])
        .repartition(get_shuffle_partitions(counts.sparkSession), "station_id")
        .withColumn("until", fill_until)
        .selectExpr(
            "station_id", "count", "posexplode(sequence(slot, until)) AS (lag, slot)"
        )
        .selectExpr("station_id", "slot", "if(lag = 0, count, 0) AS events")
    )
    events = F.col("events")
    other_events = F.col("network") - F.col("events")

    def sum_other_hours(value: Column, window) -> Column:
        return F.sum(value).over(window) - value

    overall_ratio = (sum_other_hours(events, by_station) + 1) / (
        sum_other_hours(other_events, by_station) + 1
    )
    ratio = (sum_other_hours(events, by_bucket) + 1) / (
        sum_other_hours(other_events, by_bucket) + 1 / overall_ratio
    )
    expected_in_gap = F.col("repeats") * F.col("usual") * ratio / (1 + ratio)
    expected = F.when(F.col("network") > 0, ratio * (other_events + 1)).otherwise(
        expected_in_gap
    )
    last_hour = (F.col("hour") + HOURS_PER_WEEK * (F.col("repeats") - 1)).alias(
        "last_hour"
    )
    return lookup_join(slots, calendar, ["slot"]).select(
        "station_id", "hour", last_hour, events, expected.alias("expected_events")
    )


def _deviance_residual() -> Column:
    """Return the Poisson deviance residual in standard deviations, negative if below expected."""
    observed = F.col("events")
    expected = F.col("expected_events")
    deviance = 2 * (
        or_zero(observed * F.log(observed / expected)) - observed + expected
    )
    return F.signum(observed - expected) * F.sqrt(F.abs(deviance))


def find_anomalies(events: DataFrame) -> DataFrame:
    """Find periods in which a station has far more events than expected, or none at all.

    A 'surge' is a run of individually significant hours. An 'outage' is a run of zero-event hours
    that is significant in aggregate, which also detects a low-volume station that is down for a day.
    """
    counts, (active_hours,) = materialize_with_metrics(
        hourly_counts(events), F.count("*")
    )
    threshold = math.sqrt(2 * math.log((active_hours + 1) / FALSE_ALARM_PROBABILITY))
    observed = F.col("events")
    expected = F.col("expected_events")
    is_surge = (_deviance_residual() >= threshold) & (
        observed >= SURGE_FACTOR * expected
    )
    anomaly_type = (
        F.when(is_surge, "surge").when(observed == 0, "outage").otherwise("normal")
    )
    station_window = Window.partitionBy("station_id").orderBy("hour")
    return (
        estimate_expected_activity(counts)
        .withColumn("kind", anomaly_type)
        .withColumn("begins", F.col("kind") != F.lag("kind").over(station_window))
        .withColumn("spell", F.count_if("begins").over(station_window))
        .filter("kind != 'normal'")
        .groupBy("station_id", "spell", "kind")
        .agg(
            F.timestamp_micros(F.min("hour") * HOUR).alias("started_at"),
            F.timestamp_micros((F.max("last_hour") + 1) * HOUR).alias("ended_at"),
            F.sum(observed).alias("events"),
            F.sum(expected).alias("expected_events"),
        )
        .withColumn("score", _deviance_residual())
        .filter(F.abs("score") >= threshold)
        .drop("spell")
    )


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly departures per station for the week after the cutoff."""
    return forecast_departures(read_trips(spark, data_dir))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by daily usage, e.g. residential, office and leisure."""
    return cluster_stations(read_trips(spark, data_dir))


def station_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect surges and outages relative to each station's hourly baseline."""
    return find_anomalies(read_events(spark, data_dir))
