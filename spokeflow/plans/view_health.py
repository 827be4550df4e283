"""Consistency and lag checks for the materialized views against the event log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core import views
from spokeflow.core.decoding import decode_log
from spokeflow.core.events import REQUIRED_COLUMNS, valid_events
from spokeflow.core.pairing import build_trips_from_events
from spokeflow.functions.numbers import or_zero
from spokeflow.functions.times import seconds_between
from spokeflow.operators.spread import repartition_if_needed
from spokeflow.runtime.workspace import materialize, step_tables
from spokeflow.sources.tables import read_table


def _is_consumed(consumed_seq: int | None) -> Column:
    return F.lit(False) if consumed_seq is None else F.col("seq") <= consumed_seq


def view_differences(
    snapshot: DataFrame, log: DataFrame, consumed_seq: int | None
) -> DataFrame:
    """Return mismatched station fields, with ``stored_value`` and ``replayed_value`` as strings.

    The raw log is replayed only up to ``consumed_seq``, so the view job can keep running. A station
    missing from one side has nulls on that side, and null trip totals are treated as 0.
    """

    def build_comparison(name: str) -> Column:
        values = (F.col(side)[name] for side in ("stored", "replayed"))
        actual, expected = (
            map(or_zero, values) if name in views.TRIP_TOTAL_FIELDS else values
        )
        return F.struct(
            F.lit(name).alias("field_name"),
            actual.cast("string").alias("stored_value"),
            expected.cast("string").alias("replayed_value"),
        )

    fields = [name for name in views.VIEW_FIELDS if name in snapshot.columns]
    events = valid_events(
        decode_log(repartition_if_needed(log.filter(_is_consumed(consumed_seq)), "seq"))
    )
    with step_tables(log.sparkSession) as materialize_temp:
        events = materialize_temp(events.select("seq", "arrived_at", *REQUIRED_COLUMNS))
        replayed = views.build_station_views(events, build_trips_from_events(events))
        replayed = replayed.select("station_id", F.struct(*fields).alias("replayed"))
        return materialize(
            snapshot.select("station_id", F.struct(*fields).alias("stored"))
            .join(replayed, "station_id", "full")
            .select("station_id", F.inline(F.array(*map(build_comparison, fields))))
            .filter("NOT stored_value <=> replayed_value")
        )


def view_lag(log: DataFrame, consumed_seq: int | None) -> DataFrame:
    """Compute the consumed record count and the backlog size and age for each log partition.

    Records after ``consumed_seq`` are pending. Lag is relative to the whole log's latest arrival.
    """

    def when_pending(value: Column) -> Column:
        return F.when(~_is_consumed(consumed_seq), value)

    partition_stats = materialize(
        log.groupBy("log_partition").agg(
            F.count_if(_is_consumed(consumed_seq)).alias("read_records"),
            F.count_if(~_is_consumed(consumed_seq)).alias("pending_records"),
            or_zero(F.sum(when_pending(F.octet_length("payload")))).alias(
                "pending_bytes"
            ),
            F.min(when_pending(F.col("seq"))).alias("next_seq"),
            F.min(when_pending(F.col("arrived_at"))).alias("oldest"),
            F.max("arrived_at").alias("latest"),
        )
    )
    lag = seconds_between("oldest", partition_stats.agg(F.max("latest")).scalar())
    return partition_stats.withColumn("lag_seconds", or_zero(lag)).drop(
        "oldest", "latest"
    )


def _get_snapshot_position(snapshot: DataFrame) -> int | None:
    return snapshot.agg(F.max("reached_seq")).first()[0]


def audit_station_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields where the view snapshot differs from a replay of the records it consumed."""
    snapshot, log = (
        read_table(spark, data_dir, name) for name in ("view_snapshot", "event_log")
    )
    return view_differences(snapshot, log, _get_snapshot_position(snapshot))


def view_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the view snapshot's lag behind each log partition, in records and seconds."""
    consumed_seq = _get_snapshot_position(read_table(spark, data_dir, "view_snapshot"))
    return view_lag(read_table(spark, data_dir, "event_log"), consumed_seq)
