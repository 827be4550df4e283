"""Tests for decoding and encoding raw records."""

import json

from spokeflow.core.decoding import validate_records, decode_log
from spokeflow.core.events import EVENT_FIELDS
from spokeflow.jobs.publish import trip_events_json_lines
from spokeflow.sources.kafka import messages_to_log
from tests.compare import assert_rows, fetch_sql_rows
from tests.rows import START, at, event, record, table

VALID_PAYLOAD = record(event("R1", START, "S1", 0))["payload"]


def payload_with_field(name: str, value: str) -> str:
    return f'{VALID_PAYLOAD[:-1]}, "{name}": {value}}}'


def test_reports_first_validation_error_per_payload(spark):
    # Synthetic malformed payloads.
    not_json = [
        None,
        "",
        "x",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD * 2,
        f"{VALID_PAYLOAD} x",
        f"{VALID_PAYLOAD},",
        f"{VALID_PAYLOAD},1]",
    ]
    not_json += [
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("}", ",}"),
        f"\u00a0{VALID_PAYLOAD}",
    ]
    not_json += [
        payload_with_field("x", value)
        for value in ("NaN", "01", '"\\q"', '"\t"', '"\\u12"')
    ]
    falsy_values = [
        "null",
        '""',
        "0",
        "-0",
        "0.00",
        "0e5",
        "-0.0",
        "-0E0",
        "false",
        "[ ]",
        "{ }",
    ]
    non_strings = ["7", "0.1", "true", "[0]", '{"a": ""}', "9" * 50]
    accepted = [
        VALID_PAYLOAD,
        f" {VALID_PAYLOAD}\r\n",
        payload_with_field("station_id", '" "'),
        payload_with_field("x", "[{}]"),
    ]
    accepted += [
        payload_with_field("station_id", '"0"'),
        payload_with_field("station_name", "5"),
    ]
    expected = {
        (None, None): accepted,
        ("not_json", None): not_json,
        ("not_object", None): ["5", "null", "[1]", '"text"', f"[{VALID_PAYLOAD}]"],
        ("missing_field", "ride_id"): [
            "{}",
            VALID_PAYLOAD.replace("ride_id", "Ride_id"),
        ],
        ("missing_field", "event_type"): ['{"ride_id": 5}'],
        ("missing_field", "station_id"): [
            payload_with_field("station_id", value) for value in falsy_values
        ],
        ("wrong_type", "timestamp"): [
            payload_with_field("timestamp", value) for value in non_strings
        ],
        ("bad_time", "timestamp"): [payload_with_field("timestamp", '"noon"')],
    }
    rows = [
        (payload, *error)
        for error, payloads in expected.items()
        for payload in payloads
    ]
    log_df = table(
        spark, "payload string, sent string", [(row[0], row[0]) for row in rows]
    )
    assert_rows(
        validate_records(decode_log(log_df)).select("sent", "reason", "field_name"),
        rows,
    )


def test_decoding_unescapes_values_and_keeps_last_duplicate_key(spark):
    names = [
        '"\\u6cb3 \\ud83d\\udeb2 \\"\\/"',
        '"first", "station_name": "second"',
        '"a"',
        "12",
    ]
    names += [f'{name}, "battery": 80' for name in names]
    payloads = [payload_with_field("station_name", name) for name in names]
    log_df = table(spark, "payload string", [(payload,) for payload in payloads])
    expected = [('河 \U0001f6b2 "/',), ("second",), ("a",), (None,)]
    assert_rows(decode_log(log_df).select("station_name"), expected * 2)


def test_json_lines_match_json_dumps_exactly(spark, awkward_dir, sample_dir):
    query = f"SELECT row_id, {', '.join(EVENT_FIELDS.values())} FROM trip_events"
    for data_dir in (awkward_dir, sample_dir):
        expected = [
            (row_id, values[1], json.dumps(dict(zip(EVENT_FIELDS, values))))
            for row_id, *values in fetch_sql_rows(data_dir, query)
        ]
        assert_rows(trip_events_json_lines(spark, data_dir), expected)


def test_topic_partitions_merge_by_timestamp_and_preserve_offset_order(spark):
    messages_df = table(
        spark,
        "partition int, offset bigint, timestamp timestamp, key binary, value binary",
        [
            (0, 10, at(5), b"S1", b"second"),
            (0, 11, at(1), b"S1", b"third"),
            (1, 3, at(2), None, "fïrst".encode()),
            (1, 4, at(6), b"S2", None),
        ],
    )
    assert_rows(
        messages_to_log(messages_df, after_seq=100),
        [
            (101, 1, at(2), None, "fïrst", 3),
            (102, 0, at(5), "S1", "second", 10),
            (103, 0, at(1), "S1", "third", 11),
            (104, 1, at(6), "S2", None, 4),
        ],
    )
