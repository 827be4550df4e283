"""Streaming jobs that ingest the raw log from files or Kafka, decode it and archive it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeflow.functions.numbers import or_zero
from spokeflow.functions.times import utc_date
from spokeflow.jobs.decode_log import add_events
from spokeflow.jobs.publish import DEFAULT_LOG_PARTITIONS, LOG_LENGTH, add_files
from spokeflow.jobs.reporting import append_and_count
from spokeflow.runtime.workspace import cached, new_temp_location
from spokeflow.sources.kafka import messages_to_log
from spokeflow.sources.logs import EVENT_LOG, stream_table
from spokeflow.sources.store import Commit
from spokeflow.sources.tables import SCHEMAS
from spokeflow.sources.trip_files import number_lines
from spokeflow.streaming.replay import replay
from spokeflow.streaming.runner import (
    StreamOptions,
    start_idempotent_job,
    start_job,
    start_log_job,
    start_query,
)


def _publish_files(commit: Commit, text: DataFrame, log_partitions: int) -> None:
    add_files(commit, number_lines(text), log_partitions)


def start_file_ingestion(
    text: DataFrame,
    output: str,
    options: StreamOptions,
    log_partitions: int = DEFAULT_LOG_PARTITIONS,
) -> StreamingQuery:
    """Ingest each trip file in a watched folder exactly once.

    Events go to ``event_log``, invalid records to ``rejected`` and per-file summaries to ``files``.
    """
    process_batch = partial(_publish_files, log_partitions=log_partitions)
    return start_idempotent_job(text, output, options, process_batch)


def add_messages(commit: Commit, messages: DataFrame) -> None:
    """Append Kafka messages to the raw log."""
    log_length = commit.notes.get(LOG_LENGTH, 0)
    with cached(messages):
        records = messages_to_log(messages, after_seq=log_length)
        commit.notes[LOG_LENGTH] = log_length + append_and_count(
            commit, EVENT_LOG, records, watched=True
        )


def start_topic_ingestion(
    messages: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Ingest a Kafka topic into ``event_log``, so every job and rebuild sees the same order."""
    return start_job(messages, output, options, add_messages)


def start_decoding(
    log: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Decode raw records into ``ride_events`` once, for all the jobs that read typed events."""
    return start_log_job(log, output, options, add_events)


def start_archive(
    log: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Archive every raw record, unchanged and exactly once, partitioned by arrival date."""
    dated_log = log.withColumn("arrival_date", utc_date("arrived_at"))
    writer = (
        dated_log.writeStream.format("parquet")
        .partitionBy("arrival_date")
        .option("path", output)
    )
    return start_query(writer, options)


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read the archived records. Filtering on ``arrival_date`` enables partition pruning."""
    return spark.read.schema(f"{SCHEMAS[EVENT_LOG]}, arrival_date date").parquet(
        location
    )


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Compute record counts, payload bytes and ``seq`` range per arrival date and log partition."""
    return archive.groupBy("arrival_date", "log_partition").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        or_zero(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def archive_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw log and return a summary of the archive."""
    location = new_temp_location(spark, "archive")
    replay(
        stream_table(spark, data_dir, EVENT_LOG, ordered=False), start_archive, location
    )
    return summarize_archive(read_archive(spark, location))
