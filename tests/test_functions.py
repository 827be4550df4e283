"""Tests comparing column expressions with Python's parsers and exact arithmetic."""

import csv
import json
from datetime import UTC, datetime
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from spokeflow.core.places import with_position
from spokeflow.functions import csv_cells, geo, json_text, numbers, times
from spokeflow.functions.text import WHITE_SPACE, trimmed
from tests.awkward import MALFORMED_EVENT_TIMES, MALFORMED_TRIP_TIMES
from tests.compare import assert_rows, to_sorted_rows
from tests.rows import at, table


def assert_maps(spark, column_fn, expected: dict, value_type: str = "string") -> None:
    df = table(spark, f"value {value_type}", [(value,) for value in expected])
    assert_rows(df.select("value", column_fn(F.col("value"))), list(expected.items()))


def test_trimming_removes_only_unicode_whitespace(spark):
    unchanged = {text: text for text in ("\u200ba", "\ufeffa", "a\x1f")}
    assert_maps(
        spark, trimmed, {f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b", None: "", **unchanged}
    )


def test_parses_trip_timestamps(spark):
    valid = {
        "2025-06-02 08:00:00": datetime(2025, 6, 2, 8),
        "2025-6-2 8:0:0.1": datetime(2025, 6, 2, 8, 0, 0, 100_000),
        "2024-02-29 23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
    }
    invalid = dict.fromkeys([*MALFORMED_TRIP_TIMES, "0000-01-01 00:00:00", "", None])
    assert_maps(spark, times.trip_instant, valid | invalid)


def test_parses_event_timestamps(spark):
    texts = [
        f"2025-06-02T08:00:00{fraction}{offset}"
        for fraction in ("", ".5", ".000001")
        for offset in ("Z", "+00:00", "-00:00", "+05:30", "-04:00", "+23:59", "-19:00")
    ]
    valid = {
        text: datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)
        for text in texts
    }
    bad_offsets = [
        f"2025-06-02T08:00:00{offset}" for offset in ("z", "+0000", "+24:00", "+01:60")
    ]
    invalid = dict.fromkeys([*MALFORMED_EVENT_TIMES, *bad_offsets, "", None])
    assert_maps(spark, times.event_instant, valid | invalid)


def test_formats_event_timestamps_with_zero_or_six_fractional_digits(spark):
    timestamps = [
        datetime(year, 3, 9, 2, 30, 0, micros)
        for year, micros in product((1, 999, 1969, 2025, 9999), (0, 1, 120_000))
    ]
    expected = {
        timestamp: timestamp.replace(tzinfo=UTC).isoformat() for timestamp in timestamps
    }
    assert_maps(spark, times.event_time_text, expected, "timestamp")


def test_durations_are_truncated_toward_zero(spark):
    start = times.timestamp_literal(at(0).replace(tzinfo=UTC))
    expected = {at(12): 720, at(59.999999 / 60): 59, at(-90.5 / 60): -90, at(-0.001): 0}
    assert_maps(
        spark, lambda end: times.seconds_between(start, end), expected, "timestamp"
    )


def test_timestamp_literal_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(at(0))


def test_means_round_exact_ties_to_even(spark):
    pairs = [
        *product(range(-60, 61), (0, 1, 3, 8, 40, 200)),
        (2**63 - 1, 7),
        (10**15 + 5, 1000),
    ]
    df = table(spark, "total bigint, count bigint", pairs)
    assert_rows(
        df.withColumn("mean", numbers.rounded_mean(F.col("total"), F.col("count"))),
        [
            (total, n, float(round(Fraction(total, n), 2)) if n else None)
            for total, n in pairs
        ],
    )


def test_json_escaping_matches_json_dumps(spark):
    texts = [f"a{chr(code)}b" for code in range(256)]
    texts += [
        "",
        "河桥 \U0001f6b2\U0001f6b2",
        '\\"\n/',
        "$1 \\u0041",
        "é" * 5000,
        "\u2028\r\n",
    ]
    assert_maps(
        spark, json_text.ascii_escaped, {text: json.dumps(text)[1:-1] for text in texts}
    )


def test_csv_parsing_matches_csv_reader_for_all_short_lines(spark):
    lines = [
        "".join(line)
        for length in range(1, 7)
        for line in product('a,"\\', repeat=length)
    ]

    def parse_with_python(line: str) -> list[str] | None:
        records = list(csv.reader([line, "next"]))
        return records[0] if len(records) == 2 else None

    def parse_with_spark(line):
        raw = csv_cells.split_raw_cells(line)
        return F.when(
            ~csv_cells.has_unclosed_quote(line, raw),
            F.transform(raw, csv_cells.unquoted),
        )

    lines.append('"' + 'long "" cell, ' * 5000 + '",b')
    assert_maps(
        spark, parse_with_spark, {line: parse_with_python(line) for line in lines}
    )


def test_coordinates_must_be_plain_decimals_in_range(spark):
    valid = [(" +40.5\t", "-180"), ("0.0", "0")]
    invalid = [(text, "0") for text in ("NaN", "90.1", "4e1", ".5", "5.", "", None)]
    raw_df = table(spark, "lat string, lng string", [*valid, *invalid, ("0", "180.01")])
    positions_df = with_position(raw_df, "position", "lat", "lng").dropna(
        subset="position"
    )
    assert_rows(positions_df.select("position.*"), [(40.5, -180.0), (0.0, 0.0)])


def test_distances_across_date_line_and_to_antipode(spark):
    def compute_distance_m(*degrees: float):
        lat1, lng1, lat2, lng2 = map(F.lit, degrees)
        return geo.distance_m(geo.position(lat1, lng1), geo.position(lat2, lng2))

    distances_df = spark.range(1).select(
        compute_distance_m(0, 179.5, 0, -179.5), compute_distance_m(40, -74, -40, 106)
    )
    assert to_sorted_rows(distances_df)[0] == pytest.approx((111_194.93, 20_015_086.8))
