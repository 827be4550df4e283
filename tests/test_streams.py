"""Test streaming jobs against a growing input directory, including restarts and crashes."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spokeflow.core.pairing import get_ride_events
from spokeflow.jobs.progress import Progress
from spokeflow.jobs.view_store import (
    SKIPPED,
    VIEWS,
    PENDING,
    merge_events,
    read_pending_events,
)
from spokeflow.runtime.session import configured
from spokeflow.runtime.settings import CHUNK_BYTES_PER_CORE, CHUNK_ROWS_PER_CORE
from spokeflow.sources.logs import stream_log
from spokeflow.sources.store import Store
from spokeflow.sources.trip_files import read_lines, stream_lines
from spokeflow.streaming import alerts, intake, rides, runner, views, windows
from spokeflow.streaming.runner import StreamOptions, await_stop
from tests.compare import assert_rows
from tests.rows import (
    END,
    HEADER,
    START,
    make_arrow_table,
    at,
    csv_line,
    event,
    make_df,
    record,
    table,
    trip,
    write_tables,
)

DAY = 24 * 60

# An event timestamped three days ahead of the surrounding records.
FUTURE_OUTLIER_EVENT = event("other", "maintenance", "Z", 3 * DAY)

# Synthetic invalid events: each has one null or empty field, or an unparseable timestamp.
INVALID_EVENTS = [
    event("faulty", START, "F", 0) | {column: value}
    for column in ("ride_id", "event_type", "station_id", "event_time")
    for value in (None, "")
] + [event("faulty", START, "F", 0, event_time="noon")]


class StreamJobHarness:
    """Run a streaming job on a log directory, restarting from the checkpoint for each delivery."""

    def __init__(self, spark, folder: str, start, log_table: str = "ride_events"):
        self.spark = spark
        self.start = start
        self.log_table = log_table
        self.log, self.length = Path(folder, "log"), 0
        self.log.mkdir()
        self.store = Store(spark, f"{folder}/output")
        self.options = StreamOptions(f"{folder}/checkpoint", None, timedelta())

    def deliver(self, *rows: dict, copies: int = 1) -> int:
        """Append rows to the log, run the job and return the input row count across all scans."""
        log_rows = [
            row | {"seq": seq} for seq, row in enumerate(rows, self.length + 1)
        ] * copies
        self.length += len(rows)
        pq.write_table(
            make_arrow_table(self.log_table, log_rows),
            self.log / f"{self.length}.parquet",
        )
        stream = stream_log(self.spark, str(self.log), self.log_table)
        query = self.start(stream, self.store.root, self.options)
        assert query.awaitTermination(300)
        return sum(progress.numInputRows for progress in query.recentProgress)

    def assert_table(self, name: str, columns: str, expected: list[tuple]) -> None:
        assert_rows(self.store.read(name).select(*columns.split()), expected)


@pytest.fixture
def deliver_and_crash(monkeypatch):
    """Inject a failure after the output commit, before Spark marks the micro-batch complete."""
    commit_batch = runner.commit_batch

    def commit_then_fail(*args):
        commit_batch(*args)
        raise ConnectionError("crash made up for the test")

    def deliver(job: StreamJobHarness, *rows: dict) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(runner, "commit_batch", commit_then_fail)
            job.deliver(*rows)

    return deliver


def test_running_jobs_propagate_new_files_to_views(spark, tmp_path):
    inbox_dir, log_dir, views_dir = (
        str(tmp_path / name) for name in ("inbox", "log", "views")
    )
    for folder in (inbox_dir, log_dir):
        Path(folder).mkdir()

    def make_options(job_name: str) -> StreamOptions:
        return StreamOptions(
            f"{tmp_path}/{job_name}-checkpoint", interval="100 milliseconds"
        )

    consumer = views.start_log_views(
        stream_log(spark, log_dir), views_dir, make_options("views")
    )
    producer = intake.start_file_ingestion(
        stream_lines(spark, inbox_dir), log_dir, make_options("watch")
    )
    try:
        for file_number in (1, 2):
            upload = tmp_path / f"{file_number}.csv"
            upload.write_text(
                f"{HEADER}\n{csv_line(trip('A', 'B', file_number))}\ncut short"
            )
            upload.rename(Path(inbox_dir, upload.name))
            producer.processAllAvailable()
            consumer.processAllAvailable()
            balances_df = (
                Store(spark, views_dir).read(VIEWS).select("station_id", "balance")
            )
            assert_rows(balances_df, [("A", -file_number), ("B", file_number)])
    finally:
        producer.stop()
        consumer.stop()
    assert Store(spark, views_dir).head().notes["quarantined"] == 0


def test_views_count_a_redelivered_batch_once(spark, folder, deliver_and_crash):
    job = StreamJobHarness(spark, folder, views.start_log_views, "event_log")
    deliver_and_crash(job, record(event("r", END, "B", 12)))
    job.deliver(record(event("r", START, "A", 0, arrived_at=at(13))))
    columns = "station_id event_count activity_score depart_sum arrive_sum"
    job.assert_table(VIEWS, columns, [("A", 1, 1, 720, 0), ("B", 1, 1, 0, 720)])
    assert job.store.head().number == 2


def test_stream_resumes_from_views_written_by_batch_job(spark, folder):
    job = StreamJobHarness(spark, folder, views.start_event_views)
    start = event("r", START, "A", 0)
    end = event("r", END, "A", 1)
    merge_events(make_df(spark, "ride_events", [start]), job.store.root)
    job.deliver(start, end)
    job.assert_table(VIEWS, "event_count depart_count", [(2, 1)])


def test_checkpoint_with_missing_output_is_rejected(spark, folder):
    job = StreamJobHarness(spark, folder, alerts.start_silent_stations)
    job.deliver(event("r", START, "A", 0))
    job.store = Store(spark, f"{folder}/elsewhere")
    with pytest.raises(
        StreamingQueryException, match="does not continue from the checkpoint"
    ):
        job.deliver(event("r", END, "A", 1))


def test_records_with_out_of_order_seq_or_arrival_time_are_counted(spark, folder):
    job = StreamJobHarness(spark, folder, alerts.start_overdue_rides)
    job.length = 10
    job.deliver(event("r", END, "A", 60))
    job.length = 0
    job.deliver(event("r", END, "A", 59), event("r", END, "A", 60))
    metadata = job.store.head().notes
    assert (metadata["out_of_order"], metadata["behind_the_clock"]) == (2, 1)
    job.assert_table(alerts.RETURNS, "seq", [(1,), (2,), (11,)])


@pytest.mark.parametrize("sizes", [(3,), (2, 1), (1, 2), (1, 1, 1)])
def test_future_outlier_does_not_drop_trips_for_any_batch_split(spark, folder, sizes):
    job = StreamJobHarness(spark, folder, rides.start_ride_pairs)
    rows = iter(
        [FUTURE_OUTLIER_EVENT, event("r", START, "A", 10), event("r", END, "B", 22)]
    )
    for batch_size in sizes:
        job.deliver(*(next(rows) for _ in range(batch_size)))
    job.assert_table(rides.TRIPS, "ride_id duration_seconds", [("r", 720)])


def test_batch_writes_only_changed_pending_events(spark, folder):
    job = StreamJobHarness(spark, folder, rides.start_ride_pairs)
    job.deliver(*(event(f"r{n}", START, "A", n) for n in range(20)))
    job.deliver(event("r3", END, "B", 30), event("r4", START, "A", 30))
    changes_df = spark.read.parquet(job.store.head().folders(PENDING)[-1])
    assert_rows(changes_df.select("ride_id", "change"), [("r3", -1)])
    job.deliver(event("r3", END, "B", 31), event("r4", END, "B", 31))
    job.assert_table(rides.TRIPS, "start_seq end_seq", [(4, 21), (5, 24)])


def test_backlog_is_committed_in_chunks_and_resumes_after_stop(spark, folder):
    job = StreamJobHarness(spark, folder, views.start_event_views)
    cores = spark.sparkContext.defaultParallelism
    rows = [event(f"r{n // 2}", (START, END)[n % 2], "A", n) for n in range(4 * cores)]
    pq.write_table(make_arrow_table("ride_events", rows), job.log / "backlog.parquet")
    with configured(spark, {CHUNK_ROWS_PER_CORE.key: 2}):
        for stop, counts in ((4, (3, 1)), (None, (4 * cores, 2 * cores))):
            stream = stream_log(spark, str(job.log), "ride_events")
            await_stop(
                job.start(
                    stream, job.store.root, replace(job.options, stop_before=stop)
                )
            )
            job.assert_table(VIEWS, "event_count depart_count", [counts])
    assert job.store.head().number >= 2 + (cores > 1)


@pytest.mark.parametrize("stop", [None, 41])
def test_view_job_scans_batch_once_for_sizing_and_once_for_processing(
    spark, folder, stop
):
    job = StreamJobHarness(spark, folder, views.start_event_views)
    job.options = replace(job.options, stop_before=stop)
    for event_type, minute in ((START, 0), (END, 5)):
        assert (
            job.deliver(*(event(f"r{n}", event_type, "A", minute) for n in range(20)))
            == 2 * 20
        )
    job.assert_table(VIEWS, "event_count depart_count", [(40, 20)])
    assert job.store.head().number == 2


def test_view_job_handles_invalid_duplicate_and_empty_input(spark, folder):
    job = StreamJobHarness(spark, folder, views.start_event_views)
    job.deliver()
    assert Progress.of(job.store.head()) == Progress()
    # A ride event with no arrival time is counted, but does not stay pending after its commit.
    job.deliver(
        event("r", START, "A", 0), event("s", START, "A", 0, arrived_at=None), copies=2
    )
    end_events = [event(ride_id, END, "B", 12) for ride_id in "rs"]
    job.deliver(*end_events, *INVALID_EVENTS, event("", END, "B", 7), copies=2)
    expected = [("A", 4, -4, 1, 0), ("B", 4, 4, 0, 1), ("F", 2, -2, None, None)]
    job.assert_table(
        VIEWS, "station_id event_count balance depart_count arrive_count", expected
    )
    progress = Progress.of(job.store.head())
    assert (progress.last_seq, progress.last_arrival()) == (
        job.length,
        at(7).replace(tzinfo=UTC),
    )


@pytest.mark.parametrize(
    "stop, stopped", [(0, []), (10, [(1, -1, 0, 0)]), (11, [(2, 0, 1, 1)])]
)
def test_view_job_stops_and_resumes_at_log_boundaries(spark, tmp_path, stop, stopped):
    rows = [event("r", START, "A", 0), event("r", END, "A", 10)]
    source = f"{write_tables(tmp_path, {'ride_events': rows})}/ride_events.parquet"
    phases_df = views.run_restart_drill(
        spark, source, at(stop).replace(tzinfo=UTC), f"{tmp_path}/views"
    )
    expected_at_stop = [("stopped", "A", *counters) for counters in stopped]
    assert_rows(phases_df, [*expected_at_stop, ("resumed", "A", 2, 0, 1, 1)])


def test_deduplication_tolerates_future_outlier_and_crash(
    spark, folder, deliver_and_crash
):
    job = StreamJobHarness(spark, folder, rides.start_dedupe)
    first_event = event("r", START, "A", 0)
    deliver_and_crash(job, first_event, FUTURE_OUTLIER_EVENT)
    job.deliver(first_event | {"arrived_at": at(DAY - 1)})
    job.deliver(first_event | {"arrived_at": at(DAY)})
    job.assert_table(rides.RIDE_EVENTS, "seq", [(1,), (2,), (4,)])


def test_interval_pairs_tolerate_future_outlier_and_crash(
    spark, folder, deliver_and_crash
):
    job = StreamJobHarness(spark, folder, rides.start_interval_pairs)
    deliver_and_crash(
        job, event("r", START, "A", 10), event("r", END, "B", 20), FUTURE_OUTLIER_EVENT
    )
    job.deliver(*(event("r", END, "B", minute) for minute in (20, DAY + 10, DAY + 11)))
    job.assert_table(rides.PAIRS, "start_seq end_seq", [(1, 2), (1, 5)])


def test_interval_pairs_scan_batch_once_for_sizing_and_once_for_pairing(spark, folder):
    job = StreamJobHarness(spark, folder, rides.start_interval_pairs)
    for event_type, minute in ((START, 0), (END, 5)):
        assert (
            job.deliver(*(event(f"r{n}", event_type, "A", minute) for n in range(20)))
            == 2 * 20
        )
    job.assert_table(
        rides.PAIRS, "start_seq end_seq", [(n, n + 20) for n in range(1, 21)]
    )


def test_interval_pairs_handle_invalid_late_duplicate_and_empty_input(spark, folder):
    job = StreamJobHarness(spark, folder, rides.start_interval_pairs)
    job.deliver()
    end_events = [
        event("r", END, "B", 10, arrived_at=ts)
        for ts in (at(131), None, at(130), at(10))
    ]
    job.deliver(
        event("r", START, "A", 0),
        *end_events,
        *INVALID_EVENTS,
        event("faulty", END, "B", 1),
        copies=2,
    )
    job.assert_table(rides.PAIRS, "start_seq end_seq", [(1, 4)])
    job.assert_table(rides.EXCLUDED_RECORDS, "seq", [(2,), (2,)])
    assert job.store.head().notes[rides.EXCLUDED_RECORDS] == 2


def test_interval_pairs_distribute_skewed_ride_across_partitions(spark, tiny_limits):
    rows = [
        event("r", event_type, "A", 0) for event_type in (START, END) for _ in range(40)
    ]
    events_df = get_ride_events(make_df(spark, "ride_events", rows)).withColumn(
        "is_new", F.lit(True)
    )
    pairs_df = rides.interval_pairs(
        events_df.filter("NOT is_end"), events_df.filter("is_end")
    )
    row_counts = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 1600 and max(row_counts) < 400


def test_future_outlier_does_not_trigger_overdue_alert(spark, folder):
    job = StreamJobHarness(spark, folder, alerts.start_overdue_rides)
    job.deliver(event("r", START, "A", 10), FUTURE_OUTLIER_EVENT)
    job.deliver(event("r", END, "B", 22))
    job.assert_table(alerts.ALERTS, "ride_id", [])


def test_overdue_report_excludes_false_positives_after_clock_moves_backward(
    spark, folder
):
    job = StreamJobHarness(spark, folder, alerts.start_overdue_rides)
    job.deliver(
        event("r", START, "A", 10),
        event("out", START, "A", 10),
        FUTURE_OUTLIER_EVENT,
        FUTURE_OUTLIER_EVENT,
        FUTURE_OUTLIER_EVENT,
    )
    job.deliver(event("r", END, "B", 22))
    job.assert_table(alerts.ALERTS, "ride_id", [("r",), ("out",)])
    assert_rows(alerts.read_overdue_rides(job.store).select("ride_id"), [("out",)])


def test_silence_alert_ignores_future_outlier_and_fires_once_on_timeout(spark, folder):
    job = StreamJobHarness(spark, folder, alerts.start_silent_stations)
    job.deliver(event("r", START, "A", 10), FUTURE_OUTLIER_EVENT)
    job.assert_table(alerts.SILENCES, "station_id", [])
    for _ in range(2):
        job.deliver(*(event("r", END, "B", 730) for _ in range(3)))
        job.assert_table(alerts.SILENCES, "station_id silent_since", [("A", at(10))])


def test_balances_and_alert_state_are_restored_after_crash(
    spark, folder, deliver_and_crash
):
    job = StreamJobHarness(spark, folder, alerts.start_balance_alerts)
    deliver_and_crash(job, *[event("r", START, "A", 0)] * 12)
    job.deliver(*[event("r", END, "A", 1)] * 13)
    expected = [(10, "draining", -10), (24, "filling", 0)]
    job.assert_table(alerts.ALERTS, "seq alert balance", expected)


def test_view_writer_reports_unknown_kinds_once(
    spark, folder, deliver_and_crash, caplog
):
    job = StreamJobHarness(spark, folder, views.start_view_writer, "view_updates")
    update = {"kind": "station_state", "station_id": "A", "view_fields": {"balance": 5}}
    deliver_and_crash(job, update | {"activity_score": 9}, update | {"kind": "weather"})
    job.deliver(update | {"view_fields": {"balance": 3}})
    job.assert_table(VIEWS, "station_id balance activity_score", [("A", 3, 9)])
    job.assert_table(SKIPPED, "seq kind reason", [(2, "weather", "unknown_kind")])
    assert job.store.head().notes[SKIPPED] == 1 == caplog.text.count("1 rows skipped")


def test_leaderboard_updates_ranking_after_crash(spark, folder, deliver_and_crash):
    job = StreamJobHarness(spark, folder, windows.start_leaderboard)
    deliver_and_crash(job, *(event("r", END, station, 0) for station in "ABCD"))
    job.deliver(event("r", END, "A", 1))
    leaderboard_df = windows.leaderboard(job.store.read(windows.LEADERBOARD_CANDIDATES))
    ranking = [(1, "A", 2), (2, "D", 1), (3, "C", 1)]
    assert_rows(
        leaderboard_df, [(at(-15 * n), *entry) for n in range(4) for entry in ranking]
    )


def test_windows_count_events_before_unix_epoch(spark, tmp_path):
    minute = (datetime(1969, 12, 31, 12) - at(0)) / timedelta(minutes=1)
    data_dir = write_tables(tmp_path, {"ride_events": [event("r", END, "A", minute)]})
    flows_df = windows.station_flow_windows_stream(spark, data_dir)
    assert_rows(flows_df, [("A", at(minute), 1, 0, 1, 1)])
    expected_leaderboard = [(at(minute - 15 * n), 1, "A", 1) for n in range(4)]
    assert_rows(windows.busiest_last_hour_stream(spark, data_dir), expected_leaderboard)
    sessions_df = windows.station_activity_sessions_stream(spark, data_dir)
    assert_rows(sessions_df, [("A", at(minute), at(minute), 1, 1)])


def test_pending_events_expire_after_one_day(spark, folder):
    job = StreamJobHarness(spark, folder, rides.start_ride_pairs)
    job.deliver(
        event("old", START, "A", 0),
        event("new", START, "A", 1),
        event("r", END, "A", 2),
    )
    job.deliver(event("r", START, "B", 0, arrived_at=at(DAY)))
    assert_rows(read_pending_events(job.store).select("ride_id"), [("new",)])
    job.assert_table(
        rides.TRIPS, "ride_id completed_at end_first", [("r", at(DAY), True)]
    )


def test_windows_handle_late_events_after_crash(spark, folder, deliver_and_crash):
    job = StreamJobHarness(spark, folder, windows.start_flow_windows)
    early_event = event("ahead", END, "B", 240, arrived_at=at(120))
    deliver_and_crash(job, event("r", START, "A", 0), early_event)
    job.deliver(
        event("late", END, "A", 1, arrived_at=at(121)),
        event("too late", END, "A", 1, arrived_at=at(122)),
    )
    expected = [("A", at(0), 2, 0), ("B", at(240), 1, 1)]
    job.assert_table(
        windows.WINDOWS, "station_id window_start event_count net_change", expected
    )
    job.assert_table(windows.SET_ASIDE, "ride_id", [("too late",)])


def test_late_event_merges_two_open_sessions(spark, folder):
    job = StreamJobHarness(spark, folder, windows.start_sessions)
    job.deliver(event("r", END, "A", 0), event("r", END, "A", 60))
    job.deliver(
        event("r", END, "A", 30, arrived_at=at(90)), event("r", START, "B", DAY)
    )
    job.deliver(event("r", START, "B", DAY + 1))
    closed_session = ("A", at(0), at(60), 3, 3)
    open_session = ("B", at(DAY), at(DAY + 1), 2, -2)
    assert_rows(windows.read_sessions(job.store, closed_only=True), [closed_session])
    assert_rows(windows.read_sessions(job.store), [closed_session, open_session])


def deliver_with_clock_skew(job: StreamJobHarness) -> list[tuple[str, int]]:
    """Deliver end events up to the early and late arrival limits, mixed with future outliers.

    Return (station, minute) for each delivered event.
    """
    rng, end_events = random.Random(5), []
    for day, delay in ((0, -120), (2, 0), (0, 120), (2, 120), (0, 0)):
        batch = [
            (rng.choice("ABCD"), day * DAY + 10 * rng.randrange(24)) for _ in range(14)
        ]
        rows = [event("r", END, *end, arrived_at=at(end[1] + delay)) for end in batch]
        job.deliver(*rows, FUTURE_OUTLIER_EVENT | {"event_type": END})
        end_events += [*batch, ("Z", 3 * DAY)]
    return end_events


def test_sessions_match_reference_under_clock_skew(spark, folder):
    job = StreamJobHarness(spark, folder, windows.start_sessions)
    sessions = []
    job.options = replace(job.options, checkpoint=f"{folder}/a checkpoint")
    for station, minute in sorted(deliver_with_clock_skew(job)):
        if (
            not sessions
            or sessions[-1][0] != station
            or minute - sessions[-1][1][-1] > 30
        ):
            sessions.append((station, []))
        sessions[-1][1].append(minute)
    expected = [
        (name, at(times[0]), at(times[-1]), len(times), len(times))
        for name, times in sessions
    ]
    assert_rows(windows.read_sessions(job.store), expected)


def test_leaderboard_matches_reference_under_clock_skew(spark, folder):
    job = StreamJobHarness(spark, folder, windows.start_leaderboard)
    counts_by_window = defaultdict(Counter)
    for station, minute in deliver_with_clock_skew(job):
        for slide_offset in range(4):
            counts_by_window[(minute // 15 - slide_offset) * 15][station] += 1
    expected = [
        (at(start), rank, *entry)
        for start, counts in counts_by_window.items()
        for rank, entry in zip(
            (1, 2, 3), sorted(counts.items(), key=itemgetter(1, 0))[::-1]
        )
    ]
    assert_rows(
        windows.leaderboard(job.store.read(windows.LEADERBOARD_CANDIDATES)), expected
    )


def test_earliest_and_latest_allowed_arrivals_share_a_session(spark, folder):
    job = StreamJobHarness(spark, folder, windows.start_sessions)
    job.deliver(event("r", END, "A", 0, arrived_at=at(-120)))
    job.options = replace(job.options, checkpoint=f"{folder}/new-checkpoint")
    job.deliver(event("r", START, "A", 30, arrived_at=at(150)))
    assert_rows(windows.read_sessions(job.store), [("A", at(0), at(30), 2, 0)])


def test_future_outlier_does_not_drop_window_events(spark, folder):
    job = StreamJobHarness(spark, folder, windows.start_flow_windows)
    job.deliver(event("r", START, "A", 0), FUTURE_OUTLIER_EVENT)
    for minute in (1, 2):
        job.deliver(event("r", END, "A", minute))
    expected = [("A", at(0), 3, 1), ("Z", at(3 * DAY), 1, 0)]
    job.assert_table(
        windows.WINDOWS, "station_id window_start event_count net_change", expected
    )


def test_silence_is_reported_before_station_resumes(spark, folder):
    job = StreamJobHarness(spark, folder, alerts.start_silent_stations)
    job.deliver(event("r", START, "quiet", 0), event("r", END, "other", 720))
    assert_rows(alerts.read_silences(job.store), [("quiet", at(0), None, 720 * 60)])
    job.deliver(event("r", START, "quiet", 800))
    assert_rows(alerts.read_silences(job.store), [("quiet", at(0), at(800), 800 * 60)])


def test_overdue_alert_fires_after_deadline_and_is_not_retracted(spark, folder):
    job = StreamJobHarness(spark, folder, alerts.start_overdue_rides)
    job.deliver(event("out", START, "A", 0), event("other", END, "A", 120))
    job.assert_table(alerts.ALERTS, "ride_id", [])
    job.deliver(event("out", END, "A", 121), event("other", START, "A", 122))
    job.deliver(event("r", "maintenance", "A", DAY))
    job.assert_table(alerts.ALERTS, "ride_id due_at", [("out", at(120))])


def test_archive_writes_all_records_partitioned_by_arrival_date(spark, folder):
    job = StreamJobHarness(spark, folder, intake.start_archive, "event_log")
    job.deliver({"log_partition": 2, "arrived_at": at(DAY - 1)})
    job.deliver(
        {"log_partition": 0, "arrived_at": at(DAY), "record_key": "A", "payload": "{"}
    )
    partition_dirs = sorted(
        path.name for path in Path(job.store.root).glob("arrival_date=*")
    )
    assert partition_dirs == ["arrival_date=2025-06-02", "arrival_date=2025-06-03"]
    assert_rows(
        intake.read_archive(spark, job.store.root).drop("arrival_date"),
        [(1, 2, at(DAY - 1), None, None), (2, 0, at(DAY), "A", "{")],
    )


def test_archive_processes_backlog_in_bounded_batches(spark, tmp_path):
    log_dir, archive_dir, checkpoint_dir = (
        tmp_path / name for name in ("log", "archive", "checkpoint")
    )
    log_dir.mkdir()
    for seq in (1, 2, 3):
        rows = [{"seq": seq, "log_partition": 0, "arrived_at": at(seq)}]
        pq.write_table(make_arrow_table("event_log", rows), log_dir / f"{seq}.parquet")
    with configured(spark, {CHUNK_BYTES_PER_CORE.key: 1}):
        stream = stream_log(spark, str(log_dir), ordered=False)
    options = StreamOptions(str(checkpoint_dir), interval=None)
    assert intake.start_archive(stream, str(archive_dir), options).awaitTermination(300)
    assert len(list(checkpoint_dir.glob("commits/[0-9]"))) == 3
    assert_rows(
        intake.read_archive(spark, str(archive_dir)).select("seq"), [(1,), (2,), (3,)]
    )


def test_topic_sequence_numbers_continue_across_batches(spark, folder):
    schema = (
        "partition int, offset bigint, timestamp timestamp, key binary, value binary"
    )
    options = StreamOptions(f"{folder}/checkpoint", interval=None)
    for offset in (5, 6):
        message_df = table(spark, schema, [(0, offset, at(0), b"A", b"%d" % offset)])
        message_df.write.mode("append").parquet(f"{folder}/topic")
        stream = spark.readStream.schema(schema).parquet(f"{folder}/topic")
        assert intake.start_topic_ingestion(
            stream, f"{folder}/log", options
        ).awaitTermination(300)
    log_df = Store(spark, f"{folder}/log").read("event_log")
    assert_rows(log_df.select("seq", "payload"), [(1, "5"), (2, "6")])


def test_line_numbers_are_preserved_when_file_is_split_across_partitions(
    spark, tmp_path
):
    files = {
        "a b+c%20é.csv": [f"línea {n}" * (n % 3) for n in range(500)],
        "sub/z.csv": ["only"],
    }
    (tmp_path / "sub").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert_rows(read_lines(spark, str(tmp_path)), expected)
