"""Kafka source and sink for the raw event log. Broker access requires Spark's Kafka connector."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.operators.ordered import with_window_measures, running_count, running_max
from spokeflow.runtime.settings import get_shuffle_partitions
from spokeflow.runtime.workspace import materialize

MESSAGE_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, key binary, value binary"
)

# Caps the micro-batch size so a cold start processes a topic's backlog in several commits.
MESSAGES_PER_BATCH = 20_000_000

FILE_TOPIC_PARTITIONS = 3

# Writes messages (key, value, headers), preserving row order within each task.
TopicWriter = Callable[[DataFrame], None]


def build_source_options(
    brokers: str,
    topic: str,
    group_id: str | None = None,
    messages_per_batch: int = MESSAGES_PER_BATCH,
    overrides: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build Kafka options for reading from the earliest offsets. ``overrides`` take precedence."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(messages_per_batch),
    }
    return (
        options
        | ({"kafka.group.id": group_id} if group_id else {})
        | dict(overrides or {})
    )


def stream_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read a topic as a stream, using options from :func:`build_source_options`."""
    return spark.readStream.format("kafka").options(**options).load()


def messages_to_log(messages: DataFrame, after_seq: int = 0) -> DataFrame:
    """Convert Kafka messages to raw log records with a global ``seq`` and their ``message_offset``.

    Partitions are interleaved by message timestamp. Offset order is preserved within each
    partition, even when timestamps are out of order.
    """
    with_max_ts = with_window_measures(
        messages, ["partition"], ["offset"], reached=running_max("timestamp")
    )
    order_by = ["reached", "partition", "offset"]
    return with_window_measures(
        materialize(with_max_ts), [], order_by, number=running_count()
    ).select(
        (F.col("number") + after_seq).alias("seq"),
        F.col("partition").alias("log_partition"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("offset").alias("message_offset"),
    )


def events_to_messages(events: DataFrame, send_no: int) -> DataFrame:
    """Convert (seq, station_id, payload) rows to Kafka messages keyed by station.

    ``seq`` and ``send_no`` are sent as headers. Kafka only guarantees ordering per producer, so a
    single task sends all of a station's messages.
    """
    header_values = {"seq": F.col("seq"), "send_no": F.lit(send_no)}
    headers = [
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    ]
    return (
        events.repartition(get_shuffle_partitions(events.sparkSession), "station_id")
        .sortWithinPartitions("seq")
        .select(
            F.col("station_id").cast("binary").alias("key"),
            F.col("payload").cast("binary").alias("value"),
            F.array(*headers).alias("headers"),
        )
    )


def make_topic_writer(
    brokers: str, topic: str, overrides: Mapping[str, str] | None = None
) -> TopicWriter:
    """Create a Kafka topic writer. The producer partitions messages by key."""
    options = {"kafka.bootstrap.servers": brokers, "topic": topic, "kafka.acks": "all"}
    options |= {"kafka.enable.idempotence": "true", **(overrides or {})}
    return lambda messages: messages.write.format("kafka").options(**options).save()


def make_file_topic_writer(
    output_dir: str, num_partitions: int = FILE_TOPIC_PARTITIONS
) -> TopicWriter:
    """Create a writer that emulates a topic in Parquet, assigning ``partition`` by key hash."""

    def write(messages: DataFrame) -> None:
        partitioned = messages.withColumn(
            "partition", F.pmod(F.hash("key"), F.lit(num_partitions))
        )
        partitioned.write.mode("append").parquet(output_dir)

    return write
