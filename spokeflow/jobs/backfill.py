"""End-to-end backfill: publish trip rows to the event log, rebuild the views and query them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core import views
from spokeflow.core.trips import COORDINATE_COLUMNS, get_valid_trips, validate_trips
from spokeflow.jobs.clean_trips import get_rejected_rows
from spokeflow.jobs.publish import DEFAULT_LOG_PARTITIONS, REJECTED, append_events
from spokeflow.jobs.reporting import append_excluded_rows
from spokeflow.jobs.view_store import VIEWS, rebuild_views
from spokeflow.operators.columns import alias_columns
from spokeflow.plans.lookups import top_of_ranking
from spokeflow.runtime.workspace import cached, new_temp_location
from spokeflow.sources.logs import EVENT_LOG
from spokeflow.sources.store import Store
from spokeflow.sources.tables import read_table


def backfill(
    raw_df: DataFrame,
    log_location: str,
    views_location: str,
    log_partitions: int = DEFAULT_LOG_PARTITIONS,
) -> DataFrame:
    """Overwrite the log and views from raw trip rows, and return each station's lookup results.

    Invalid rows go to the log store's ``rejected`` table. All events share one arrival time, so no
    start or end event expires while waiting to be paired.
    """
    log_store = Store(raw_df.sparkSession, log_location)
    with (
        log_store.commit(afresh=True) as commit,
        cached(validate_trips(raw_df.drop(*COORDINATE_COLUMNS))) as validated_df,
    ):
        append_excluded_rows(commit, REJECTED, get_rejected_rows(validated_df))
        append_events(commit, get_valid_trips(validated_df), ["row_id"], log_partitions)

    views_df = rebuild_views(log_store.read(EVENT_LOG), views_location).read(VIEWS)
    busiest_id = top_of_ranking(views_df).select("station_id").scalar()
    return views_df.select(
        "station_id",
        *views.STATE_FIELDS,
        (F.col("station_id") == busiest_id).alias("is_busiest"),
        *alias_columns(views.trip_stats()),
    )


def trips_to_station_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a temporary log and views, and return all four lookup results for every station."""
    raw_df = read_table(spark, data_dir, "trip_history")
    return backfill(
        raw_df, new_temp_location(spark, "event-log"), new_temp_location(spark, "views")
    )
