"""Test reports against hand-computed results, covering ties, boundary values and nulls."""

import math
from datetime import date

from spokeflow.core.events import filter_timestamped_events
from spokeflow.core.pairing import get_ride_events
from spokeflow.core.trips import valid_trips
from spokeflow.plans import (
    log_quality,
    lookups,
    rides,
    station_catalog,
    station_history,
    trip_quality,
    view_health,
)
from tests.compare import assert_rows
from tests.rows import (
    END,
    START,
    at,
    event,
    make_df,
    iso_timestamp,
    record,
    table,
    trip,
    write_tables,
)

DAY = 24 * 60
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def make_events_df(spark, *rows: dict):
    return make_df(spark, "ride_events", list(rows))


def make_valid_trips_df(spark, *rows: dict):
    return valid_trips(make_df(spark, "trip_history", list(rows)))


def test_field_profile_uses_last_duplicate_key_and_reports_missing_fields(spark):
    payloads = [
        '{"ride_id": "a"}',
        '{"ride_id": "a", "ride_id": 7, "Ride_id": null}',
        "{}",
        "[]",
    ]
    log = [
        {"arrived_at": at(DAY - 1), "payload": payload}
        for payload in [*payloads, None, "{}"]
    ]
    profile = log_quality.profile_fields(make_df(spark, "event_log", log))
    assert_rows(
        profile.filter("lower(field_name) = 'ride_id'"),
        [
            (date(2025, 6, 2), "ride_id", "string", 1, 1, True),
            (date(2025, 6, 2), "ride_id", "number", 1, 2, False),
            (date(2025, 6, 2), "Ride_id", "null", 1, 2, False),
            (date(2025, 6, 2), "ride_id", "absent", 2, 3, False),
        ],
    )


def test_partition_health_measures_arrival_gaps_across_hours(spark):
    log = [
        record(event("r", START, "A", 60, arrived_at=at(59))) | {"record_key": None},
        record(event("r", END, "A", 61, event_time="soon")),
        record(event("", END, "A", 0, arrived_at=at(62))) | {"record_key": "B"},
    ]
    assert_rows(
        log_quality.partition_health(make_df(spark, "event_log", log)),
        [(0, at(0), 1, 0, 1, -60, None), (0, at(60), 2, 1, 0, None, 120)],
    )


def test_two_hour_delay_is_not_late_and_equal_timestamp_is_not_out_of_order(spark):
    events = make_events_df(
        spark,
        event("r", START, "A", 10, arrived_at=at(130)),
        event("r", START, "A", 10, arrived_at=at(131)),
        event("r", START, "B", 10, arrived_at=at(8)),
        event("r", START, "B", 9, arrived_at=at(8)),
        event("r", START, "C", 9, event_time="soon"),
    )
    expected = [("A", 2, 0, 1, 0, 121 * 60, True), ("B", 2, 1, 0, 2, -60, False)]
    assert_rows(log_quality.summarize_lateness(events), expected)


def test_event_with_different_timestamp_format_is_not_a_duplicate(spark):
    start = event("r", START, "A", 0)
    reformatted = start | {"event_time": "2025-06-02T00:00:00Z"}
    events = make_events_df(
        spark, start, start, start | {"station_name": "Pier"}, reformatted
    )
    assert_rows(log_quality.measure_duplicate_impact(events), [("A", 4, -4, 2, -2, 3)])


def test_unchanged_event_count_is_a_restatement_not_a_rewind(spark):
    updates = [
        {
            "kind": "station_state",
            "station_id": "A",
            "view_fields": {"event_count": count},
        }
        for count in (5, 5, None, 3, 4)
    ]
    updates.append(
        {"kind": "trip_stats", "station_id": "A", "view_fields": {"event_count": 9}}
    )
    audit = log_quality.rewinds(make_df(spark, "view_updates", updates))
    assert_rows(audit, [("A", 4, 1, 3, 5, 4, False)])


def test_directory_uses_latest_name_and_lower_median_position(spark):
    trips = make_valid_trips_df(
        spark,
        trip("A", "B", 0, start_station_name="Old", start_lat="10", start_lng="4"),
        trip("A", "B", 0, start_station_name=" New ", start_lat="20", start_lng="3"),
        trip("A", "B", 5, start_station_name=" ", start_lat="91", start_lng="0"),
    )
    assert_rows(
        station_catalog.build_directory(trips),
        [
            ("A", "New", 10.0, 3.0, 3, at(0), at(5)),
            ("B", None, None, None, 3, at(10), at(15)),
        ],
    )


def test_id_variants_map_to_most_common_spelling(spark):
    trips = make_valid_trips_df(
        spark, trip("7.10", "7.10"), trip("7.1", "70"), trip("qx", "QX")
    )
    expected = [("7.1", 1, "7.10", 2, False), ("QX", 1, "qx", 1, False)]
    assert_rows(station_catalog.find_id_variants(trips), expected)


def test_reverted_name_creates_new_version(spark):
    names = ["Pier", None, "Pier", "pier", "", "Pier"]
    rows = [
        event("r", END, "A", n, station_name=name) for n, name in enumerate(names, 1)
    ]
    assert_rows(
        station_catalog.build_name_history(make_events_df(spark, *rows)),
        [
            ("A", 1, "Pier", 1, at(1), at(4), 2),
            ("A", 2, "pier", 4, at(4), at(6), 1),
            ("A", 3, "Pier", 6, at(6), None, 1),
        ],
    )


def test_dockless_match_respects_radius_and_breaks_ties_by_greatest_id(spark):
    rows = [
        trip(station, " ", start_lat="0", start_lng="0", end_lat=latitude, end_lng="0")
        for station, latitude in (("A", "0.002"), ("B", "0.003"), ("A", "NaN"))
    ]
    assert_rows(
        station_catalog.match_dockless(make_df(spark, "trip_history", rows)),
        [(1, "end", "B", 0.002 * METRES_PER_DEGREE), (2, "end", None, None)],
    )


def test_finds_three_nearest_neighbors_within_walking_distance(spark):
    latitudes = {"A": 0.0, "B": 0.0, "C": 0.004, "D": 0.004, "E": 0.004, "far": -0.0046}
    schema = "station_id string, position struct<latitude: double, longitude: double>"
    stations = table(
        spark, schema, [(name, (lat, 0.0)) for name, lat in latitudes.items()]
    )
    distance_m = 0.004 * METRES_PER_DEGREE
    assert_rows(
        station_catalog.find_neighbors(stations).filter("station_id IN ('A', 'far')"),
        [("A", 1, "B", 0.0), ("A", 2, "E", distance_m), ("A", 3, "D", distance_m)],
    )


def test_monthly_views_use_latest_event_and_break_rank_ties_by_greatest_id(spark):
    events = make_events_df(
        spark,
        *(event("r", event_type, "A", 9) for event_type in (START, END)),
        *(
            event("r", event_type, "B", minute)
            for event_type, minute in ((END, 9), ("repair", 8))
        ),
        event("r", START, "B", 0, event_time="2025-06-01T01:00:00+02:00"),
    )
    assert_rows(
        station_history.monthly_views(filter_timestamped_events(events)),
        [
            (date(2025, 6, 1), "A", 2, 0, at(9), END, 2),
            (date(2025, 6, 1), "B", 2, 1, at(9), END, 1),
            (date(2025, 5, 1), "B", 1, -1, at(-DAY - 60), START, 1),
        ],
    )


def test_daily_share_denominator_includes_stations_outside_top_n(spark):
    events = filter_timestamped_events(
        make_events_df(spark, *(event("r", END, name, 0) for name in "AABC"))
    )
    expected = [(date(2025, 6, 2), 1, "A", 2, 0.5), (date(2025, 6, 2), 2, "C", 1, 0.25)]
    assert_rows(station_history.daily_top_stations(events, count=2), expected)


def test_balance_ranges_net_simultaneous_events_and_use_earliest_minimum(spark):
    trips = make_valid_trips_df(
        spark, trip("A", "B", 0), trip("B", "A", 10), trip("A", "B", 30)
    )
    expected = [
        ("A", date(2025, 6, 2), 1, 1, -1, at(0)),
        ("B", date(2025, 6, 2), 0, 1, 1, None),
    ]
    assert_rows(station_history.balance_ranges(trips), expected)


def test_weekly_profiles_aggregate_across_weeks(spark):
    trips = make_valid_trips_df(spark, trip("A", "A", -5), trip("A", "A", 7 * DAY))
    expected = [("A", 7, 23, 1, 0, 0.25), ("A", 1, 0, 1, 2, 0.75)]
    assert_rows(station_history.weekly_profiles(trips), expected)


def test_weekly_growth_reports_zero_events_for_newly_inactive_station(spark):
    week1, week2 = date(2025, 6, 2), date(2025, 6, 9)
    assert_rows(
        station_history.weekly_growth(
            make_valid_trips_df(spark, trip("A", "B"), trip("A", "A", 7 * DAY))
        ),
        [
            *(("A", week1, 1, 0, None), ("A", week2, 2, 1, 1.0)),
            *(("B", week1, 1, 0, None), ("B", week2, 0, 1, -1.0)),
        ],
    )


def test_column_profile_distinguishes_null_blank_and_padded_values(spark):
    rows = [{"ride_id": value} for value in (None, " ", "a", " a", "b", "b", "🚲🚲🚲")]
    profile = trip_quality.profile_columns(make_df(spark, "trip_history", rows))
    assert_rows(
        profile.filter("column_name IN ('ride_id', 'end_lat')"),
        [("ride_id", 1, 1, 1, 3, 3, "b", 2), ("end_lat", 7, 0, 0, 0, 0, None, 0)],
    )


def test_durations_at_upper_thresholds_are_not_outliers(spark):
    minutes = {"B": [10] * 8 + [30, 31], "C": [10] * 6 + [DAY, DAY + 1, 0]}
    rows = [
        trip("A", end, 0, duration, ride_id="r")
        for end in minutes
        for duration in minutes[end]
    ]
    assert_rows(
        trip_quality.find_duration_outliers(make_valid_trips_df(spark, *rows)),
        [
            (10, "r", 31 * 60, 600, "slow_for_route"),
            (18, "r", 86_460, None, "over_a_day"),
            (19, "r", 0, None, "not_positive"),
        ],
    )


def test_reconciliation_compares_last_trip_with_first_start_and_end_events(spark):
    superseded = trip("X", "X", ride_id="a")
    trips = make_valid_trips_df(
        spark, superseded, *(trip("A", "B", ride_id=ride) for ride in "abcdef")
    )
    events = make_events_df(
        spark,
        *(event(ride, START, "A", 0) for ride in "abcdg"),
        *(event("a", END, "B", 10), event("a", END, "X", 10), event("b", END, "X", 11)),
        *(event("c", END, "B", 11), event("e", END, "B", 10)),
    )
    assert_rows(
        trip_quality.reconcile(trips, get_ride_events(events)),
        [
            ("a", "matched", 2, 1, 6),
            ("b", "station_differs", 3, 2, 8),
            ("c", "time_differs", 4, 3, 9),
            ("d", "end_missing", 5, 4, None),
            ("e", "start_missing", 6, None, 10),
            ("f", "history_only", 7, None, None),
            ("g", "stream_only", None, 5, None),
        ],
    )


def test_as_of_lookup_includes_events_received_by_request_time(spark):
    request_values = [
        (1, "A", 9),
        (2, "A", 10),
        (3, "A", 20),
        (3, "A", 20),
        (4, None, 20),
    ]
    requests = [
        {
            "request_id": n,
            "endpoint": "bike-balance",
            "station_id": name,
            "requested_at": at(time),
        }
        for n, name, time in request_values
    ]
    events = make_events_df(spark, event("r", END, "A", 20), event("r", START, "A", 10))
    assert_rows(
        lookups.lookup_state_as_of_request(
            make_df(spark, "station_requests", requests), events
        ),
        [
            (1, "A", False, None, None, None, None),
            (2, "A", True, 1, -1, iso_timestamp(10), START),
            (3, "A", True, 2, 0, iso_timestamp(10), START),
            (4, None, False, None, None, None, None),
        ],
    )


def test_pairing_backlog_counts_new_paired_and_expired_entries(spark, tmp_path):
    events = [
        *(
            event("lost", START, "A", 0),
            event("lost", START, "A", 1),
            event("r", END, "A", 2),
        ),
        *(event("r", START, "A", 61), event("last", START, "A", DAY)),
    ]
    assert_rows(
        rides.pairing_backlog(spark, write_tables(tmp_path, {"ride_events": events})),
        [(at(0), 2, 0, 0, 2), (at(60), 0, 1, 0, 1), (at(DAY), 1, 0, 1, 1)],
    )


def test_view_lag_spans_oldest_pending_record_to_latest_overall(spark):
    records = [(0, 30, "read"), (1, 20, "é"), (1, 10, None)]
    rows = [
        {"log_partition": n, "arrived_at": at(time), "payload": x}
        for n, time, x in records
    ]
    log = make_df(spark, "event_log", rows)
    assert_rows(
        view_health.view_lag(log, 1), [(0, 1, 0, 0, None, 0), (1, 0, 2, 2, 2, 1200)]
    )
    assert_rows(view_health.view_lag(log, None).select("pending_records"), [(1,), (2,)])


def test_view_audit_replays_only_up_to_last_processed_seq(spark):
    log = make_df(
        spark,
        "event_log",
        [record(event("r", event_type, "A", 0)) for event_type in (START, END)],
    )
    correct_fields = {
        "last_timestamp": iso_timestamp(0),
        "last_event_type": START,
        "balance": -1,
        "depart_sum": 0,
    }
    snapshot = [
        {"station_id": "A", "event_count": 2, **correct_fields},
        {"station_id": "B", "arrive_sum": 5},
    ]
    assert_rows(
        view_health.view_differences(make_df(spark, "view_snapshot", snapshot), log, 1),
        [("A", "event_count", "2", "1"), ("B", "arrive_sum", "5", "0")],
    )
