"""Small synthetic input tables with malformed records, ties and boundary cases.

Timestamps use coarse steps, so intervals of exactly 30 minutes, 2, 12 and 24 hours are common. The
data is skewed towards one station and one ride ID, and arrival times sometimes go backwards.
"""

import csv
import io
import json
from datetime import UTC, timedelta, timezone
from random import Random

from spokeflow.core.trips import REQUIRED_TRIP_COLUMNS, TRIP_COLUMNS
from spokeflow.core.views import TRIP_TOTAL_FIELDS
from tests.rows import END, START, at, iso_timestamp, record

# The last two sort differently in UTF-8 and in UTF-16.
STATIONS = [
    "S1",
    "S2",
    "2011.10",
    "2011.1",
    "9",
    "10",
    "qx1",
    "QX1",
    "\U0001f6b2",
    "\ufb01",
]
NAMES = ["Pier"] * 3 + [
    "pier",
    'The "Old", Mill',
    "Dock \\ 2/3",
    "河\tØ\x7f",
    " ",
    "",
    None,
]
MISSING_VALUES = ["", None]
MICROSECOND = 1 / 60_000_000

MALFORMED_EVENT_TIMES = [
    "soon",
    " 2025-06-02T08:00:00Z",
    "2025-06-02T08:00:00",
    "2025-06-02 08:00:00Z",
    "2025-02-30T08:00:00Z",
    "2025-06-02T24:00:00Z",
    "2025-06-02T08:00:60Z",
    "2025-06-02T08:00:00.1234567Z",
    "2025-06-02T08:00:00Z\n",
]
MALFORMED_TRIP_TIMES = [
    "2025-06-02T08:00:00",
    "2025-06-02 08:00",
    "2025-06-02 08:00:00.",
    "2025-06-02 08:00:00Z",
    "2025-06-02 08:00:00.1234567",
    "2025-13-02 08:00:00",
    "2025-02-29 08:00:00",
    "2025-06-02 24:00:00",
    "2025-06-02 08:00:60",
    "２０２５-06-02 08:00:00",
]


def _biased_choice(rng: Random, default, *alternatives, share: float = 0.93):
    return default if rng.random() < share else rng.choice(alternatives)


def _random_station_id(rng: Random) -> str | None:
    return _biased_choice(
        rng, rng.choice(["S1"] * 4 + STATIONS), " ", "S1 ", "\u00a0S2", *MISSING_VALUES
    )


def _random_event_time(rng: Random, minute: float) -> str | None:
    offset = rng.choice(
        [0] * 8 + [-15, -30, -120, 120, -120 - MICROSECOND, 121, -2880, -29e6]
    )
    zone = rng.choice(
        [UTC, UTC, timezone(timedelta(hours=-4)), timezone(timedelta(hours=5.5))]
    )
    iso_text = at(minute + offset).replace(tzinfo=UTC).astimezone(zone).isoformat()
    formatted = rng.choice([iso_text, iso_text.replace("+00:00", "Z")])
    return _biased_choice(rng, formatted, *MALFORMED_EVENT_TIMES, *MISSING_VALUES)


def _generate_events(rng: Random, count: int) -> list[dict]:
    rows, minute = [], 0
    for index in range(count):
        minute += _biased_choice(
            rng, rng.choice([0, 0, 15, 30]), 120, 720, 1440, -60, -240
        )
        arrival = {"seq": 7 * index - 100, "arrived_at": at(minute)}
        if rows and rng.random() < 0.25:
            rows.append(rng.choice([rows[0]] * 30 + rows[-60:]) | arrival)
            continue
        # Alternate long runs of mostly starts and mostly ends so that balances vary widely.
        event_type = _biased_choice(
            rng, [START, END][index // 150 % 2], START, END, share=0.4
        )
        ride_id = _biased_choice(
            rng, f"R{index // 5 - rng.randrange(8)}", "0000", share=0.7
        )
        rows.append(
            arrival
            | {
                "ride_id": _biased_choice(
                    rng, ride_id, " ", f"{ride_id} ", *MISSING_VALUES
                ),
                "event_type": _biased_choice(
                    rng, event_type, "maintenance", "TRIP_END", *MISSING_VALUES
                ),
                "station_id": _random_station_id(rng),
                "station_name": rng.choice(NAMES),
                "rideable_type": rng.choice(["classic_bike", "electric_bike", None]),
                "event_time": _random_event_time(rng, minute),
            }
        )
    return rng.sample(rows, len(rows))


def _corrupt_payload(rng: Random, payload: str) -> str | None:
    field = rng.choice(
        ["ride_id", "event_type", "station_id", "timestamp", "station_name", "x"]
    )
    value = rng.choice(
        [0, 0.0, 12, 1.5, False, True, [], {}, ["a"], {"a": 1}, "", "0", None]
    )
    with_appended_field = f'{payload[:-1]}, "{field}": {json.dumps(value)}}}'
    variants = [
        payload[:-5],
        payload * 2,
        f"{payload} x",
        f"{payload}]",
        f"{payload},1",
    ]
    variants += [
        payload.replace('"', "'"),
        payload.replace(f'"{field}"', '"other"'),
        f"[{payload}]",
    ]
    variants += [payload.replace("ride_id", "ride\\u005fid"), f"\n {payload}\t"]
    variants += [
        payload.replace("station_id", "stationId"),
        f'{payload[:-1]}, "timestamp": 1001}}',
    ]
    variants += ["5", "null", '"text"', "{}", *MISSING_VALUES]
    return rng.choice([with_appended_field, rng.choice(variants)])


def _generate_log_records(rng: Random, count: int) -> list[dict]:
    rows = [record(row) for row in _generate_events(rng, count)]
    for row in rows:
        if rng.random() < 0.3:
            row["payload"] = _corrupt_payload(rng, row["payload"])
        row["record_key"] = _biased_choice(rng, row["record_key"], "S2", None)
        row["log_partition"] = rng.choice([0, 0, 1, 2])
    return rows


def _random_trip_time(rng: Random, minute: float) -> str | None:
    time = at(minute)
    unpadded = (
        f"{time.year}-{time.month}-{time.day} {time.hour}:{time.minute}:{time.second}"
    )
    parseable = _biased_choice(rng, str(time), unpadded, f"\t{time}\u00a0")
    return _biased_choice(
        rng, parseable, *MALFORMED_TRIP_TIMES, *MISSING_VALUES, share=0.96
    )


def _random_trip_endpoint(rng: Random, prefix: str) -> dict:
    station_id = _biased_choice(
        rng, _random_station_id(rng), "", f"rare{rng.randrange(9)}"
    )
    position = (
        STATIONS.index(station_id) // 2
        if station_id in STATIONS
        else rng.uniform(-3, 8)
    )
    latitude = f"{40 + position**2 / 2000:.6f}"
    return {
        f"{prefix}_station_id": station_id,
        f"{prefix}_station_name": rng.choice(NAMES),
        f"{prefix}_lat": _biased_choice(
            rng, latitude, " +40.1\t", "NaN", "999", "4e1", ".5", *MISSING_VALUES
        ),
        f"{prefix}_lng": _biased_choice(
            rng, "-74", "0.0", "180", "-180.1", "74.", *MISSING_VALUES
        ),
    }


def _generate_trips(rng: Random, count: int) -> list[dict]:
    rows = []
    for index in range(count):
        start_minute = (
            rng.choice([-21, -2, -1, 0, 6, 14]) * 1440 + rng.randrange(-8, 8) * 15
        )
        duration = _biased_choice(
            rng, rng.choice([5, 15, 15, 60]), 0, -1.51, 1440, 1441, share=0.85
        )
        row = {
            "ride_id": _biased_choice(
                rng, f"R{index // 3}", "0000", " R1", *MISSING_VALUES, share=0.8
            ),
            "rideable_type": rng.choice(
                ["classic_bike", "electric_bike ", "Tandem", None]
            ),
            "member_casual": rng.choice(["member", "member", "casual", "Casual", ""]),
            "started_at": _random_trip_time(rng, start_minute),
            "ended_at": _random_trip_time(rng, start_minute + duration),
            **_random_trip_endpoint(rng, "start"),
            **_random_trip_endpoint(rng, "end"),
        }
        source_metadata = {
            "row_id": 3 * index,
            "source_file": f"{rng.randrange(3)}.csv",
        }
        rows.append(
            _biased_choice(rng, row, row, *rows[-5:], share=0.85) | source_metadata
        )
    return rng.sample(rows, len(rows))


def _generate_file_lines(rng: Random, columns: list[str], count: int) -> list[str]:
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(columns)
    writer.writerows(
        [row.get(name, "x") for name in columns] for row in _generate_trips(rng, count)
    )
    header, *records = buffer.getvalue().splitlines()
    lines = [header]
    for line in records:
        truncated = line[: rng.randrange(len(line))]
        variants = [
            truncated,
            truncated,
            "",
            header,
            f"{line},more",
            f'{line},"open',
            f'{line},6" nail',
        ]
        lines.append(_biased_choice(rng, line, *variants, share=0.8))
    return lines


def _generate_csv_line_rows(rng: Random) -> list[dict]:
    files = {
        "large.csv": _generate_file_lines(rng, list(TRIP_COLUMNS), 150),
        "Ø reversed+1.csv": _generate_file_lines(
            rng, ["note", *reversed(REQUIRED_TRIP_COLUMNS)], 50
        ),
        "a/named twice.csv": _generate_file_lines(rng, [*TRIP_COLUMNS, "ride_id"], 30),
        "padded header.csv": _generate_file_lines(
            rng, [" ride_id", *TRIP_COLUMNS[1:]], 5
        ),
        "header only.csv": _generate_file_lines(rng, list(TRIP_COLUMNS), 0),
        "headless.csv": _generate_file_lines(rng, list(TRIP_COLUMNS), 5),
    }
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
        if (file_name, line_no) != ("headless.csv", 1)
    ]


def _random_view_fields(rng: Random) -> dict:
    fields = {name: rng.randrange(-3, 41) for name in ("balance", "event_count")}
    if rng.random() < 0.7:
        fields |= {name: rng.choice([0, 1, 7, 8, 40]) for name in TRIP_TOTAL_FIELDS}
    fields["last_timestamp"] = _biased_choice(
        rng, iso_timestamp(rng.randrange(99)), "", share=0.8
    )
    fields["last_event_type"] = rng.choice([START, END])
    return {
        name: _biased_choice(rng, value, None, share=0.8)
        for name, value in fields.items()
    }


def _generate_view_updates(rng: Random, count: int) -> list[dict]:
    return [
        {
            "kind": _biased_choice(
                rng, rng.choice(["station_state", "trip_stats"]), "other", None
            ),
            "station_id": _biased_choice(rng, _random_station_id(rng), f"rare{index}"),
            "view_fields": _biased_choice(rng, _random_view_fields(rng), None),
            "activity_score": _biased_choice(rng, rng.randrange(50), None),
        }
        for index in range(count)
    ]


def _generate_requests(rng: Random, events: list[dict], count: int) -> list[dict]:
    endpoints = ["last-activity", "bike-balance", "trip-stats", "busiest"]
    rows = [
        {
            "request_id": index,
            "requested_at": _biased_choice(
                rng, rng.choice(events)["arrived_at"], at(-9999)
            ),
            "endpoint": _biased_choice(
                rng, rng.choice(endpoints), "Busiest", "health", None
            ),
            "station_id": _biased_choice(rng, _random_station_id(rng), "unknown"),
        }
        for index in range(count)
    ]
    return rows + rows[::7]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    events = _generate_events(rng, 900)
    saved_station_ids = [*STATIONS[:-1], "retired", ""]
    return {
        "ride_events": events,
        "event_log": _generate_log_records(rng, 600),
        "trip_history": _generate_trips(rng, 600),
        "trip_csv_lines": _generate_csv_line_rows(rng),
        "view_updates": _generate_view_updates(rng, 300),
        "saved_views": [
            {"station_id": station_id, **_random_view_fields(rng)}
            for station_id in saved_station_ids
        ],
        "station_requests": _generate_requests(rng, events, 300),
        "view_snapshot": [
            {
                "station_id": station_id,
                "reached_seq": rng.randrange(400),
                **_random_view_fields(rng),
            }
            for station_id in saved_station_ids
        ],
    }
