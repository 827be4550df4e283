"""End-to-end CLI tests, from CSV ingestion to query results."""

import json
from pathlib import Path

import pytest

from spokeflow.cli import main
from spokeflow.sources.store import Store
from tests.compare import assert_rows
from tests.rows import END, HEADER, START, csv_line, iso_timestamp, trip, write_tables


@pytest.fixture
def run(spark, folder, capsys):
    """Provide a CLI runner that expands `@` to the test directory and returns stdout."""

    def run_command(command: str, exit_code: int = 0) -> str:
        assert (
            main([arg.replace("@", f"{folder}/") for arg in command.split()])
            == exit_code
        )
        return capsys.readouterr().out

    return run_command


def write_inbox_file(folder: str, name: str, *trips: dict) -> None:
    Path(folder, "inbox").mkdir(exist_ok=True)
    Path(folder, "inbox", name).write_text(
        "\n".join([HEADER, *map(csv_line, trips)]), "utf-8"
    )


def test_pipeline_publishes_csv_files_builds_views_and_serves_lookups(
    spark, folder, run
):
    write_inbox_file(folder, "may.csv", trip("A", "B", 0, 12), trip("A", "", 5))
    run("publish @inbox @log")
    run("stream views @log @views --checkpoint @views-checkpoint --once")
    write_inbox_file(folder, "june.csv", trip("A", "Ø", 60, 6))
    for checkpoint in ("first", "first", "fresh"):
        run(f"watch @inbox @log --checkpoint @{checkpoint}-checkpoint --once")
    run("audit @log @views")
    run("stream views @log @views --checkpoint @views-checkpoint --once")

    def run_lookup(request: str) -> list:
        return list(json.loads(run(f"lookup @views {request}")).values())

    assert run_lookup("last-activity Ø") == ["Ø", iso_timestamp(66), END]
    assert run_lookup("bike-balance A") == ["A", -2]
    assert run_lookup("busiest") == ["A", 2]
    assert run_lookup("trip-stats A") == ["A", 2, 0, 540.0, None]
    assert run("lookup @views bike-balance unknown", exit_code=1) == ""
    assert json.loads(run("status @views"))["progress"]["last_seq"] == 4

    run("read @log rejected --save @rejected")
    rejected_df = spark.read.parquet(f"{folder}/rejected").drop("line_text")
    assert_rows(rejected_df, [("may.csv", 3, "missing_id")])


def test_dry_run_writes_ordered_lines_without_publishing(folder, run):
    write_inbox_file(folder, "may.csv", trip("A", "B", 5, 1), trip("C", "D", 0, 12))
    run("publish @inbox/may.csv @log --dry-run @lines")
    part_files = sorted(Path(folder, "lines").glob("part-*"))
    events = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    order = [(fields["station_id"], fields["event_type"]) for fields in events]
    assert order == [("C", START), ("A", START), ("B", END), ("D", END)]
    run("status @log", exit_code=1)


def test_backfill_can_be_exported_and_audit_detects_mismatched_views(
    spark, tmp_path, run
):
    saved_views = [{"station_id": "A", "event_count": 9}]
    write_tables(
        tmp_path, {"trip_history": [trip("A", "A")], "saved_views": saved_views}
    )
    run("backfill @trip_history.parquet @log @views")
    for _ in range(2):
        entries_df = spark.read.parquet(run("export @views @export").strip())
    assert_rows(
        entries_df.filter("store_key = 'stations:activity'"),
        [("stations:activity", "A", "2")],
    )
    assert spark.read.parquet(run("export @views @export --changed").strip()).isEmpty()
    assert (
        f"{tmp_path}/export/versions/entries/commit=1"
        in run("superseded @export").split()
    )
    run("publish-responses @views @responses")
    assert Store(spark, f"{tmp_path}/responses").read("responses").count() == 4
    for _ in range(2):
        run("send-topic @log @topic @sent")
    assert spark.read.parquet(f"{tmp_path}/topic").count() == 2
    assert "pending_records" in run("lag @log @views")
    run("redrive @log @recovered --rename station_id=dock")
    assert json.loads(run("status @recovered"))["unusable"] == 0

    run("batch seed-views @saved_views.parquet @other")
    assert "replayed" in run("audit @log @other", exit_code=1)


def test_decoded_events_feed_downstream_streams(spark, sample_dir, folder, run):
    run(
        f"stream decode {sample_dir}/event_log.parquet @events --checkpoint @first --once"
    )
    run("stream event-views @events @views --checkpoint @second --once")
    run(f"audit {sample_dir}/event_log.parquet @views")


def test_runs_query_by_name(sample_dir, run):
    assert "event_count" in run(f"query busiest_station {sample_dir}")
