"""Trip data quality checks: column profiling, outlier detection and event log reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core.events import read_events
from spokeflow.core.pairing import get_first_ride_events, get_ride_events
from spokeflow.core.trips import ROUTE_COLUMNS, TRIP_COLUMNS, read_trips
from spokeflow.functions.numbers import or_zero
from spokeflow.functions.text import trimmed
from spokeflow.functions.times import DAY, SECOND
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.quantiles import exact_percentiles
from spokeflow.runtime.workspace import stored
from spokeflow.sources.tables import read_table

# Minimum trips for a reliable route median, and the multiple of it above which a trip is slow.
MIN_ROUTE_TRIPS = 10
SLOW_FACTOR = 3


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each trip column: null, blank, padded and distinct counts, max length and mode."""
    cell = F.col("cell")
    value = F.col("value")
    is_non_blank = F.col("value") != ""
    value_stats = (
        df.unpivot([], list(TRIP_COLUMNS), "column_name", "cell")
        .withColumn("value", trimmed(cell))
        .groupBy("column_name", "value")
        .agg(
            F.count(cell).alias("cells"),
            F.count_if(cell.isNull()).alias("nulls"),
            F.count_if(cell != value).alias("padded"),
            F.max(F.length(cell)).alias("length"),
        )
    )
    all_columns = df.sparkSession.range(1).select(
        F.explode(F.lit(list(TRIP_COLUMNS))).alias("column_name")
    )
    most_frequent = F.max(F.when(is_non_blank, F.struct("cells", "value")))
    return (
        value_stats.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            or_zero(F.sum("nulls")).alias("null_cells"),
            or_zero(F.sum(F.when(~is_non_blank, F.col("cells")))).alias("blank_cells"),
            or_zero(F.sum(F.when(is_non_blank, F.col("padded")))).alias("padded_cells"),
            F.count_if(is_non_blank).alias("distinct_values"),
            or_zero(F.max("length")).cast("long").alias("max_length"),
            most_frequent["value"].alias("top_value"),
            or_zero(most_frequent["cells"]).alias("top_count"),
        )
    )


def find_duration_outliers(trips: DataFrame) -> DataFrame:
    """Return outliers with the first matching reason: not_positive, over_a_day, slow_for_route."""
    trips = stored(
        trips.select("row_id", "ride_id", *ROUTE_COLUMNS, "duration_seconds")
    )
    medians = exact_percentiles(
        trips, ROUTE_COLUMNS, "duration_seconds", {"route_median_seconds": 50}
    )
    duration = F.col("duration_seconds")
    median = F.col("route_median_seconds")
    reason = (
        F.when(duration <= 0, "not_positive")
        .when(duration > DAY // SECOND, "over_a_day")
        .when((median > 0) & (duration > SLOW_FACTOR * median), "slow_for_route")
    )
    return (
        lookup_join(
            trips,
            medians.filter(F.col("value_count") >= MIN_ROUTE_TRIPS),
            ROUTE_COLUMNS,
        )
        .select("row_id", "ride_id", duration, median, reason.alias("reason"))
        .dropna(subset="reason")
    )


def reconcile(trips: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Compare the latest trip row with the first start and end events, per ride in either input."""
    trip_struct = F.struct("row_id", *ROUTE_COLUMNS, "started_at", "ended_at")
    latest_trips = trips.groupBy("ride_id").agg(
        F.max_by(trip_struct, "row_id").alias("trip")
    )
    trip = F.col("trip")
    start = F.col("start")
    end = F.col("end")
    status = (
        F.when(trip.isNull(), "stream_only")
        .when(F.isnull("halves"), "history_only")
        .when(start["seq"].isNull(), "start_missing")
        .when(end["seq"].isNull(), "end_missing")
        .when(trip["start_station_id"] != start["station_id"], "station_differs")
        .when(trip["end_station_id"] != end["station_id"], "station_differs")
        .when(trip["started_at"] != start["event_instant"], "time_differs")
        .when(trip["ended_at"] != end["event_instant"], "time_differs")
        .otherwise("matched")
    )
    return latest_trips.join(
        get_first_ride_events(ride_events), "ride_id", "full"
    ).select(
        "ride_id",
        status.alias("status"),
        "trip.row_id",
        start["seq"].alias("start_seq"),
        end["seq"].alias("end_seq"),
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, padding and the most frequent value for each raw trip column."""
    return profile_columns(read_table(spark, data_dir, "trip_history"))


def trip_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips with outlier durations that distort station averages."""
    return find_duration_outliers(read_trips(spark, data_dir))


def trip_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the trip files against the event log for each ride."""
    return reconcile(
        read_trips(spark, data_dir), get_ride_events(read_events(spark, data_dir))
    )
