"""Test pipeline outputs: Kafka messages, exports, responses and redriven events."""

import json

import pytest
from pyspark.sql import functions as F

from spokeflow.core.views import with_score
from spokeflow.jobs import exports, redrive, send, view_store
from spokeflow.plans.lookups import look_up
from spokeflow.sources import kafka
from spokeflow.sources.logs import read_log
from tests.compare import assert_rows
from tests.rows import END, START, at, event, make_df, iso_timestamp, record, table


def make_scored_views(spark, *rows: dict):
    return with_score(make_df(spark, "saved_views", list(rows)))


def test_kafka_source_accepts_consumer_group_rate_limit_and_extra_options():
    assert kafka.build_source_options(
        "host:1", "rides", "views", 500, {"minPartitions": "64"}
    ) == {
        "kafka.bootstrap.servers": "host:1",
        "subscribe": "rides",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "kafka.group.id": "views",
        "minPartitions": "64",
    }
    assert "kafka.group.id" not in kafka.build_source_options("host:1", "rides")


def test_messages_are_partitioned_by_station_in_log_order(spark):
    rows = [(seq, f"S{seq % 40}", f"{seq:03}") for seq in reversed(range(200))]
    events = table(spark, "seq long, station_id string, payload string", rows)
    partition_id = F.spark_partition_id().alias("task")
    messages = kafka.events_to_messages(events, 1).select("*", partition_id).collect()
    assert len({message.task for message in messages}) > 3
    assert len({(message.task, bytes(message.key)) for message in messages}) == 40
    values = [message.value for message in messages if message.key == b"S7"]
    assert values == [b"007", b"047", b"087", b"127", b"167"]


def test_send_is_idempotent_and_checkpoints_only_after_write(spark, folder):
    rows = [record(event("r", START, station, 0)) for station in ("A", "A", "")]
    log = make_df(spark, "event_log", rows)
    topic = f"{folder}/topic"
    progress = f"{folder}/progress"

    def failing_writer(messages) -> None:
        raise ConnectionError("outage made up for the test")

    with pytest.raises(ConnectionError):
        send.send_unsent(log, failing_writer, progress)
    for input_df in (log.filter("seq = 2"), log, log):
        store = send.send_unsent(
            input_df, kafka.make_file_topic_writer(topic), progress
        )
    sent = send.read_sent(spark, topic).drop("message_value")
    assert_rows(sent, [(2, 1, "A", 1), (1, 2, "A", 2)])
    assert_rows(
        store.read(send.NOT_SENT).select("seq", "reason"), [(3, "missing_field")]
    )


def test_hot_key_is_sent_in_ordered_bounded_batches(spark, folder):
    log = make_df(
        spark, "event_log", [record(event(f"r{n}", START, "A", n)) for n in range(6)]
    )
    batches = []

    def write(messages):
        batches.append([json.loads(row.value)["ride_id"] for row in messages.collect()])

    send.send_unsent(log, write, folder, most_rows=2)
    assert batches == [["r0", "r1"], ["r2", "r3"], ["r4", "r5"]]


def test_export_path_contains_no_rows_from_previous_export(spark, folder):
    for view in ({"station_id": "A", "balance": 1}, {"station_id": "B", "balance": -2}):
        export_path = exports.export_views(make_scored_views(spark, view), folder)
    assert_rows(spark.read.parquet(export_path), [("station:B:state", "balance", "-2")])


def test_only_changed_views_are_exported_with_their_score(spark, folder):
    before = [{"station_id": name, "balance": 1, "event_count": 1} for name in "ABC"]
    after = make_scored_views(
        spark, before[0], before[1] | {"balance": 2}, before[2] | {"depart_sum": 0}
    )
    exports.export_views(make_scored_views(spark, *before), folder)
    total_fields = ("depart_sum", "depart_count", "arrive_sum", "arrive_count")
    assert_rows(
        spark.read.parquet(exports.export_changes(after, folder)),
        [
            ("station:B:state", "balance", "2"),
            ("station:B:state", "event_count", "1"),
            ("stations:activity", "B", "1"),
            *(("station:C:trip_stats", name, "0") for name in total_fields),
        ],
    )
    assert_rows(spark.read.parquet(exports.export_changes(after, folder)), [])


def test_documents_and_lookups_use_service_field_names(spark):
    views_df = make_scored_views(
        spark, {"station_id": 'A"', "last_timestamp": iso_timestamp(0)}
    )
    expected = {"station_id": 'A"', "timestamp": iso_timestamp(0), "event_type": None}
    ((path, document),) = exports.build_response_documents(views_df).collect()
    assert (path, json.loads(document)) == ('/stations/A"/last-activity', expected)
    assert look_up(views_df, "last-activity", 'A"').first().asDict() == expected


def test_events_with_schema_drift_are_redriven_once_and_counted_in_views(spark, folder):
    fragments = [
        '"stationId": "A", "timestamp": 1748822400001',
        f'"station_id": "A", "Timestamp": "{iso_timestamp(1)}"',
        f'"dock": "B", "timestamp": "{iso_timestamp(2)}"',
        f'"station_id": "fine", "timestamp": "{iso_timestamp(3)}"',
        f'"station_id": null, "stationId": "A", "timestamp": "{iso_timestamp(4)}"',
        *(
            f'"station_id": "A", "timestamp": {timestamp}'
            for timestamp in ("1.0", "1e3", "0", 10**13)
        ),
    ]
    payloads = [
        f'{{"ride_id": "r", "event_type": "{END}", {fragment}}}'
        for fragment in fragments
    ]
    log = make_df(
        spark,
        "event_log",
        [{"arrived_at": at(0), "payload": text} for text in payloads],
    )
    assert redrive.redrive(log, f"{folder}/log").head().notes[redrive.UNUSABLE] == 6
    store = redrive.redrive(log, f"{folder}/log", {"station_id": "dock"})
    assert store.head().notes[redrive.UNUSABLE] == 5

    recovered = read_log(spark, store.root)
    timestamp = F.get_json_object("payload", "$.timestamp")
    assert_rows(
        recovered.select("original_seq", timestamp, "renamed", "time_converted"),
        [
            (1, "2025-06-02T00:00:00.001000+00:00", True, True),
            (2, iso_timestamp(1), True, False),
            (3, iso_timestamp(2), True, False),
        ],
    )
    views_df = view_store.rebuild_views(recovered, f"{folder}/views").read(
        view_store.VIEWS
    )
    assert_rows(views_df.select("station_id", "event_count"), [("A", 2), ("B", 1)])
