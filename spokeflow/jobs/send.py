"""Incrementally send an event log to a topic, so that each run sends only new records."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core.decoding import QUARANTINE_COLUMNS, decode_log, get_invalid_records
from spokeflow.functions.times import timestamp_literal
from spokeflow.jobs.progress import filter_unprocessed, mark_processed
from spokeflow.jobs.reporting import append_excluded_rows
from spokeflow.operators.ordered import with_window_measures, running_count
from spokeflow.operators.spread import repartition_if_needed
from spokeflow.runtime.workspace import cached, new_temp_location, step_tables
from spokeflow.sources.kafka import (
    MESSAGES_PER_BATCH,
    TopicWriter,
    events_to_messages,
    make_file_topic_writer,
)
from spokeflow.sources.logs import split_into_chunks
from spokeflow.sources.store import Store
from spokeflow.sources.tables import read_table

NOT_SENT = "not_sent"
SENDS = "sends"

SECOND_LOAD_FROM = datetime(2025, 6, 2, tzinfo=UTC)


def send_unsent(
    log_df: DataFrame,
    topic_writer: TopicWriter,
    location: str,
    most_rows: int = MESSAGES_PER_BATCH,
) -> Store:
    """Send the valid events not yet marked as processed at ``location``, regardless of their seq.

    One task sends all of a station's messages, however large the cluster, so they go in batches of
    up to ``most_rows``. That bounds the task size for even the busiest station.

    Delivery is at-least-once: a batch is committed after it is written, so a crash in between
    resends that batch. Consumers can deduplicate on the seq header. Invalid records are stored in
    ``not_sent``.
    """
    store = Store(log_df.sparkSession, location)
    head = store.head()
    send_no = head.notes.get(SENDS, 0) + 1
    with step_tables(log_df.sparkSession) as materialize:
        unsent_df = filter_unprocessed(head, log_df.select("seq", "payload"))
        for batch_df, _ in split_into_chunks(
            materialize(unsent_df) if head.number else unsent_df, most_rows
        ):
            decoded_df = decode_log(repartition_if_needed(batch_df, "seq")).select(
                *QUARANTINE_COLUMNS, "station_id"
            )
            with cached(decoded_df), store.commit() as commit:
                append_excluded_rows(commit, NOT_SENT, get_invalid_records(decoded_df))
                mark_processed(commit, decoded_df)
                commit.notes[SENDS] = send_no
                topic_writer(
                    events_to_messages(decoded_df.filter("reason IS NULL"), send_no)
                )
    return store


def read_sent(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Read the messages in a file-backed topic, adding each one's row number within its key."""
    headers = F.map_from_entries("headers")
    messages_df = spark.read.parquet(topic_dir).select(
        headers["seq"].cast("string").cast("long").alias("seq"),
        headers["send_no"].cast("string").cast("int").alias("send_no"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
    )
    return with_window_measures(
        messages_df, ["message_key"], ["send_no", "seq"], key_position=running_count()
    )


def send_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the log's first weeks, then the full log twice, and return the topic's messages."""
    log_df = read_table(spark, data_dir, "event_log")
    topic_dir = new_temp_location(spark, "topic")
    progress_location = new_temp_location(spark, "sent")
    for input_df in (
        log_df.filter(F.col("arrived_at") < timestamp_literal(SECOND_LOAD_FROM)),
        log_df,
        log_df,
    ):
        send_unsent(input_df, make_file_topic_writer(topic_dir), progress_location)
    return read_sent(spark, topic_dir)
