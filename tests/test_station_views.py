"""Test the business rules for the station views and the four lookup endpoints."""

import pytest

from spokeflow.core import views
from spokeflow.core.events import read_events, valid_events
from spokeflow.core.pairing import build_trips_from_events
from spokeflow.plans import lookups
from spokeflow.plans.station_activity import (
    busiest,
    mean_trip_durations,
    view_update_feed,
)
from tests.compare import assert_rows, to_sorted_rows
from tests.rows import END, START, event, make_df, iso_timestamp

DAY = 24 * 60


def events(spark, *rows):
    return valid_events(make_df(spark, "ride_events", list(rows)))


def test_station_state(spark):
    log = events(
        spark,
        *(event(ride, START, "drained", 0) for ride in "abc"),
        event("d", START, "even", 0),
        event("e", END, "even", 60),
        event("f", END, "out of order", 60),
        event("g", END, "out of order", 5),
        event("h", "maintenance", "workshop", 0, event_time="unreadable"),
        event("", START, "uncounted", 0),
    )
    assert_rows(
        views.compute_station_state(log),
        [
            ("drained", iso_timestamp(0), START, -3, 3),
            ("even", iso_timestamp(60), END, 0, 2),
            ("out of order", iso_timestamp(5), END, 2, 2),
            ("workshop", "unreadable", "maintenance", 0, 1),
        ],
    )


def test_busiest_breaks_ties_by_greatest_id_in_byte_order(spark):
    log = events(
        spark,
        *(event("r", START, station, 0) for station in ["10", "9", "10", "9", "A"]),
    )
    assert_rows(busiest(log), [("9", 2)])


def test_pairs_start_and_end_events(spark, either_limits):
    # Per ride: event type codes, arrival times in minutes, and expected (start, end) index pairs.
    cases = {
        "start first": ("SE", [0, 1], [(0, 1)]),
        "end first": ("ES", [0, 1], [(1, 0)]),
        "same half twice": ("SS", [0, 1], []),
        "the first copy is kept": ("SSE", [0, 1, 2], [(0, 2)]),
        "a replayed pair counts again": ("SESE", [0, 1, 2, 3], [(0, 1), (2, 3)]),
        "runs": ("SSEEES", [0] * 6, [(0, 2), (5, 3)]),
        "just in time": ("SE", [0, DAY - 0.001], [(0, 1)]),
        "expired": ("SES", [0, DAY, DAY + 1], [(2, 1)]),
        "a copy does not extend the wait": ("SSE", [0, DAY - 1, DAY], []),
    }
    rows, expected = [], []
    for ride, (type_codes, minutes, pairs) in cases.items():
        expected += [
            (ride, len(rows) + 1 + start, len(rows) + 1 + end) for start, end in pairs
        ]
        types = [START if code == "S" else END for code in type_codes]
        rows += [
            event(ride, event_type, "S1", minute)
            for event_type, minute in zip(types, minutes)
        ]
    trips = build_trips_from_events(events(spark, *rows))
    assert_rows(trips.select("ride_id", "start_seq", "end_seq"), expected)


def test_mean_durations_by_direction(spark):
    trips = [("A", "B", 10), ("A", "B", 15), ("A", "A", 5), ("C", "B", -1.5)]
    rows = [event("unfinished", START, "D", 0)]
    for ride, (origin, destination, minutes) in enumerate(trips):
        rows += [
            event(str(ride), END, destination, minutes),
            event(str(ride), START, origin, 0),
        ]
    assert_rows(
        mean_trip_durations(build_trips_from_events(events(spark, *rows))),
        [("A", 3, 1, 600.0, 300.0), ("B", 0, 3, None, 470.0), ("C", 1, 0, -90.0, None)],
    )


def test_update_feed_final_state_matches_views(spark, awkward_dir):
    log = read_events(spark, awkward_dir)
    feed = view_update_feed(spark, awkward_dir)
    trips = build_trips_from_events(log)
    assert_rows(
        feed.select("seq"), [(n + 1,) for n in range(log.count() + 2 * trips.count())]
    )
    final_state = views.get_latest_updates(feed).select(
        "station_id", *views.VIEW_FIELDS
    )
    assert_rows(final_state, to_sorted_rows(views.build_station_views(log, trips)))


@pytest.fixture(scope="module")
def stored(spark):
    columns = ("station_id", *views.STATE_FIELDS, *views.TRIP_TOTAL_FIELDS)
    rows = [
        ("A", iso_timestamp(7), END, -9, 120, 2100, 3, 1, 8),
        ("B", "", START, 0, 340, 0, 0, 280, 1),
        ("no trips", iso_timestamp(1), START, -1, 1, None, None, None, None),
    ]
    return views.with_score(
        make_df(spark, "saved_views", [dict(zip(columns, row)) for row in rows])
    )


@pytest.mark.parametrize(
    ("endpoint", "station", "answer"),
    [
        ("last-activity", "A", ("A", iso_timestamp(7), END)),
        ("last-activity", "B", None),
        ("last-activity", "unknown", None),
        ("bike-balance", "A", ("A", -9)),
        ("bike-balance", "B", ("B", 0)),
        ("bike-balance", "A ", None),
        ("busiest", None, ("B", 340)),
        ("trip-stats", "A", ("A", 3, 8, 700.0, 0.12)),
        ("trip-stats", "B", ("B", 0, 1, None, 280.0)),
        ("trip-stats", "no trips", None),
    ],
)
def test_single_lookups(stored, endpoint, station, answer):
    assert_rows(lookups.look_up(stored, endpoint, station), [answer] if answer else [])


def test_busiest_lookup_returns_no_rows_for_empty_views(stored):
    assert lookups.look_up(stored.limit(0), "busiest").isEmpty()


def test_unknown_endpoint_raises_value_error(stored):
    with pytest.raises(ValueError, match="unknown endpoint"):
        lookups.look_up(stored, "weather", "A")
