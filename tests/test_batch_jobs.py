"""Tests that batch jobs are idempotent and support incremental and out-of-order loads."""

import json
from datetime import UTC, date

import pytest

from spokeflow.functions.times import SECOND, utc_date
from spokeflow.jobs import clean_trips, decode_log, publish, summaries, view_store
from spokeflow.jobs.progress import Progress
from spokeflow.jobs.view_store import VIEWS, read_pending_events
from spokeflow.sources.logs import EVENT_LOG, read_log
from tests.compare import assert_rows, to_sorted_rows
from tests.rows import (
    END,
    HEADER,
    START,
    at,
    csv_line,
    event,
    make_df,
    iso_timestamp,
    record,
    trip,
)


def test_merge_keeps_pending_events_and_is_idempotent(spark, folder):
    saved_df = make_df(
        spark, "saved_views", [{"station_id": "A", "balance": 5, "event_count": 7}]
    )
    events_df = make_df(
        spark, "ride_events", [event("r", START, "A", 0), event("r", END, "B", 12)]
    )
    store = view_store.seed_views(saved_df, folder)
    view_store.merge_events(events_df.filter("seq = 1"), folder)
    assert_rows(read_pending_events(store).select("ride_id"), [("r",)])

    view_store.merge_events(events_df, folder)
    view_store.merge_events(events_df, folder)
    view_store.seed_views(saved_df, folder)
    assert_rows(
        store.read(VIEWS),
        [
            ("A", iso_timestamp(0), START, 4, 8, 720, 1, 0, 0, 8),
            ("B", iso_timestamp(12), END, 1, 1, 0, 0, 720, 1, 1),
        ],
    )
    assert (
        read_pending_events(store).isEmpty() and Progress.of(store.head()).last_seq == 2
    )


def test_clock_regression_matches_expired_events_unless_superseded(spark, folder):
    rows = [
        *(event(ride, START, ride, 0) for ride in ("released", "replaced")),
        *(event("replaced", event_type, "later", 2000) for event_type in (START, END)),
        *(event(ride, END, ride, 10) for ride in ("released", "replaced")),
    ]
    for count in (2, 4, 6):
        store = view_store.merge_events(
            make_df(spark, "ride_events", rows[:count]), folder
        )
    departures_df = store.read(VIEWS).select("station_id", "depart_count")
    assert_rows(departures_df, [("released", 1), ("replaced", None), ("later", 1)])


def test_rebuild_overwrites_existing_state(spark, folder):
    view_store.seed_views(
        make_df(spark, "saved_views", [{"station_id": "stale"}]), folder
    )
    records = [record(event("r", START, "A", 0)), record(event("", END, "B", 1))]
    for _ in range(2):
        store = view_store.rebuild_views(make_df(spark, "event_log", records), folder)
        assert_rows(store.read(VIEWS).select("station_id", "event_count"), [("A", 1)])
        assert_rows(store.read(decode_log.QUARANTINED).select("seq"), [(2,)])
        assert store.head().notes[decode_log.QUARANTINED] == 1


def test_rebuild_reads_each_record_once(spark, folder):
    read_count = spark.sparkContext.accumulator(0)

    def track_read(row):
        read_count.add(1)
        return row

    log_df = make_df(
        spark,
        "event_log",
        [record(event("r", event_type, "A", 0)) for event_type in (START, END)],
    )
    store = view_store.rebuild_views(
        log_df.rdd.map(track_read).toDF(log_df.schema), folder
    )
    assert_rows(store.read(VIEWS).select("event_count", "depart_count"), [(2, 1)])
    assert read_count.value == 2


def test_rebuild_tracks_progress_for_malformed_duplicate_and_empty_input(spark, folder):
    start = record(event("r", START, "A", 5, seq=1))
    # Synthetic malformed payloads.
    malformed = [
        {"arrived_at": at(9), "payload": None},
        {"arrived_at": None, "payload": ""},
        {"arrived_at": at(1), "payload": "{"},
        {"arrived_at": at(3), "payload": "[]"},
    ]
    store = view_store.rebuild_views(
        make_df(spark, "event_log", [start, start, *malformed]), folder
    )
    times = [
        int(at(minute).replace(tzinfo=UTC).timestamp()) * SECOND for minute in (9, 1, 3)
    ]
    assert Progress.of(store.head()) == Progress(6, *times)
    assert store.head().notes[decode_log.QUARANTINED] == 4
    assert_rows(read_pending_events(store).select("seq"), [(1,)])

    store = view_store.rebuild_views(make_df(spark, "event_log", []), folder)
    assert Progress.of(store.head()) == Progress() and store.read(VIEWS).isEmpty()


def test_decoding_is_idempotent_and_counts_dropped_records(spark, folder):
    records = [record(event("r", START, "A", 0)), record(event("r", END, "", 1))]
    for _ in range(2):
        store = decode_log.write_events(make_df(spark, "event_log", records), folder)
    assert read_log(spark, folder, "ride_events").count() == 1
    assert store.head().notes[decode_log.DROPPED] == 1


def test_cleaning_counts_rejected_rows(spark, folder):
    rows = [trip("A", "B"), trip("A", " "), trip("A", "B", ended_at="")]
    store = clean_trips.write_clean_trips(make_df(spark, "trip_history", rows), folder)
    outcomes_df = store.read(clean_trips.CHECKED_ROWS).select("row_id", "outcome")
    assert_rows(outcomes_df, [(1, "clean"), (2, "missing_id"), (3, "bad_time")])
    (output_dir,) = store.head().folders(clean_trips.CHECKED_ROWS)
    assert_rows(
        spark.read.parquet(f"{output_dir}/outcome=clean").select("row_id"), [(1,)]
    )
    assert store.head().notes[clean_trips.REJECTED] == 2


def test_ride_loads_are_idempotent_and_order_independent(spark, folder):
    original = trip("A", "B", ride_id="r", row_id=1, source_file="first.csv")
    correction = trip("A", "C", ride_id="r", row_id=2, source_file="second.csv")
    for row in (correction, original, correction):
        store = clean_trips.load_rides(make_df(spark, "trip_history", [row]), folder)
    expected = ("r", 2, "second.csv", "A", "C", at(0), at(10), 2, True)
    assert_rows(store.read(clean_trips.RIDES), [expected])
    assert_rows(
        store.read(clean_trips.LOADED_FILES), [("first.csv", 1), ("second.csv", 1)]
    )


def test_late_event_updates_only_its_date_and_later_closing_balances(spark, folder):
    events = [event("r", END, "A", 1440 * day) for day in range(3)]
    late_event = event("r", START, "A", 1440, seq=9, arrived_at=at(5000))
    summaries.load_daily_flows(make_df(spark, "ride_events", events), folder)
    store = summaries.load_daily_flows(
        make_df(spark, "ride_events", [*events, late_event]), folder
    )
    columns = ["event_date", "closing_balance"]
    expected = [
        (at(1440 * day).date(), balance) for day, balance in enumerate([1, 1, 2])
    ]
    assert_rows(store.read(summaries.DAILY_FLOWS).select(*columns), expected)
    updated_df = spark.read.parquet(store.head().folders(summaries.DAILY_FLOWS)[-1])
    assert_rows(updated_df.select(*columns), expected[1:])


@pytest.mark.parametrize("days", [(2, 3), (3, 2, 3, 2)])
def test_summary_loads_by_arrival_date_are_idempotent_and_order_independent(
    spark, folder, days
):
    rows = [
        event(f"r{n}", END, "A", 0, arrived_at=at(minute))
        for n, minute in enumerate([0, 1440, 1])
    ]
    events_df = make_df(spark, "ride_events", rows)
    flows_dir = f"{folder}/flows"
    sketches_dir = f"{folder}/rides"
    for day in days:
        batch_df = events_df.filter(utc_date("arrived_at") == date(2025, 6, day))
        daily_df = summaries.load_daily_flows(batch_df, flows_dir).read(
            summaries.DAILY_FLOWS
        )
        weekly_df = summaries.load_ride_sketches(batch_df, sketches_dir).read(
            summaries.RIDE_SKETCHES
        )
    assert_rows(daily_df, [("A", date(2025, 6, 2), 0, 3, 0, 3, 3)])
    assert_rows(
        summaries.distinct_rides(weekly_df)["event_count", "distinct_rides"],
        [(3, 3)] * 4,
    )


def test_published_log_is_chronological_and_partitioned_by_station(
    spark, folder, tiny_limits
):
    trips = [trip(f"S{n % 7}", "hub", minute=-n, minutes=3) for n in range(40)]
    rows = [
        {"file_name": "june.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate([HEADER, *map(csv_line, trips)], 1)
    ]
    for _ in range(2):
        store = publish.publish_lines(make_df(spark, "trip_csv_lines", rows), folder)
    records = sorted(to_sorted_rows(store.read(EVENT_LOG).drop("arrived_at")))
    events = [json.loads(payload) for _, _, _, payload in records]
    assert [seq for seq, _, _, _ in records] == list(range(1, 81))
    assert events == sorted(events, key=lambda fields: fields["timestamp"])
    assert [key for _, _, key, _ in records] == [
        fields["station_id"] for fields in events
    ]
    assert len({(key, partition) for _, partition, key, _ in records}) == 8
