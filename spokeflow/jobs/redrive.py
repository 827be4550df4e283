"""Recover the events that were dropped because of producer schema drift."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core.decoding import decode_log, parse_payloads
from spokeflow.core.events import EVENT_FIELDS, REQUIRED_COLUMNS, is_valid
from spokeflow.functions.json_text import string_or_null
from spokeflow.functions.times import event_time_text
from spokeflow.jobs.progress import filter_unprocessed, mark_processed
from spokeflow.jobs.publish import DEFAULT_LOG_PARTITIONS, LOG_LENGTH, log_partition_of
from spokeflow.jobs.reporting import append_and_count, record_row_count
from spokeflow.operators.columns import with_columns_no_pushdown, alias_columns
from spokeflow.operators.ordered import with_window_measures, running_count
from spokeflow.operators.spread import repartition_if_needed
from spokeflow.runtime.workspace import cached, new_temp_location
from spokeflow.sources.logs import EVENT_LOG
from spokeflow.sources.store import Store
from spokeflow.sources.tables import read_table

UNUSABLE = "unusable"

# Maps a schema field to the alias that some producers use for it.
KNOWN_RENAMES = {"station_id": "stationId", "timestamp": "Timestamp"}

# Integer timestamps up to this value are interpreted as epoch milliseconds.
MAX_EPOCH_MILLIS = 10**13 - 1


def repair_records(dropped_df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Repair raw records and return their event columns. The results may still be invalid.

    A missing schema field falls back to its alias, which sets ``renamed``. A timestamp in epoch
    milliseconds is then converted to an event time, which sets ``time_converted``.
    """
    fields = F.try_variant_get("document", "$", "map<string, variant>")
    parsed_df = with_columns_no_pushdown(parse_payloads(dropped_df), {"fields": fields})

    def get_field(name: str) -> Column:
        return F.col("fields")[name]

    values = {
        name: F.coalesce(get_field(name), get_field(renames.get(name, name)))
        for name in EVENT_FIELDS
    }
    renamed_flags = [
        get_field(name).isNull() & get_field(alias).isNotNull()
        for name, alias in renames.items()
    ]
    raw_time = values["timestamp"]
    epoch_millis = F.when(
        F.schema_of_variant(raw_time) == "BIGINT", raw_time.try_cast("long")
    )
    instant = F.timestamp_millis(
        F.when(epoch_millis.between(1, MAX_EPOCH_MILLIS), epoch_millis)
    )
    event_columns = {
        EVENT_FIELDS[name]: string_or_null(value) for name, value in values.items()
    }
    event_columns["event_time"] = F.coalesce(
        event_time_text(instant), event_columns["event_time"]
    )
    return parsed_df.select(
        "seq",
        "arrived_at",
        *alias_columns(event_columns),
        F.array_max(F.array(F.lit(False), *renamed_flags)).alias("renamed"),
        instant.isNotNull().alias("time_converted"),
    )


def redrive(
    log_df: DataFrame, location: str, renames: Mapping[str, str] = KNOWN_RENAMES
) -> Store:
    """Append the successfully repaired records to the ``event_log`` of another store.

    They get that log's next ``seq`` values and keep their own as ``original_seq``. No record is
    recovered twice, and those that remain invalid are counted and retried on the next run.
    """
    store = Store(log_df.sparkSession, location)
    log_df = repartition_if_needed(log_df.select("seq", "arrived_at", "payload"), "seq")
    dropped_df = decode_log(log_df).dropna(subset="reason").select(*log_df.columns)
    with (
        store.commit() as commit,
        cached(
            repair_records(filter_unprocessed(commit.base, dropped_df), renames)
        ) as repaired_df,
    ):
        is_recovered = is_valid().eqNullSafe(True)
        log_length = commit.notes.get(LOG_LENGTH, 0)
        fields = alias_columns(
            {name: F.col(column) for name, column in EVENT_FIELDS.items()}
        )
        records_df = with_window_measures(
            repaired_df.filter(is_recovered), [], ["seq"], number=running_count()
        ).select(
            (F.col("number") + log_length).alias("seq"),
            log_partition_of("station_id", DEFAULT_LOG_PARTITIONS),
            "arrived_at",
            F.col("station_id").alias("record_key"),
            F.to_json(F.struct(*fields)).alias("payload"),
            F.col("seq").alias("original_seq"),
            "renamed",
            "time_converted",
        )
        commit.notes[LOG_LENGTH] = log_length + append_and_count(
            commit, EVENT_LOG, records_df, watched=True
        )
        mark_processed(commit, repaired_df.filter(is_recovered))
        commit.notes[UNUSABLE] = 0
        record_row_count(commit, UNUSABLE, repaired_df.filter(~is_recovered).count())
    return store


def redrive_drifted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropped events recovered by renaming fields and converting timestamps."""
    store = redrive(
        read_table(spark, data_dir, EVENT_LOG), new_temp_location(spark, "recovered")
    )
    return decode_log(store.read(EVENT_LOG)).select(
        F.col("original_seq").alias("seq"),
        *REQUIRED_COLUMNS,
        "renamed",
        "time_converted",
    )
