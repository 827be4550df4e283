"""Run the bike-share jobs. Locations are paths on any file system that Spark can reach."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spokeflow.catalog import all_queries
from spokeflow.core.trip_records import get_accepted_records, validate_lines
from spokeflow.jobs import (
    backfill,
    clean_trips,
    decode_log,
    exports,
    publish,
    redrive,
    send,
    summaries,
    view_store,
)
from spokeflow.jobs.progress import Progress
from spokeflow.plans import lookups, view_health
from spokeflow.runtime.session import build_session
from spokeflow.sources import kafka
from spokeflow.sources.logs import read_log, stream_log
from spokeflow.sources.store import MissingTable, Store
from spokeflow.sources.trip_files import read_lines, stream_lines
from spokeflow.streaming import alerts, intake, rides, views, windows
from spokeflow.streaming.runner import StreamOptions, await_stop

# Each job with the kind of table that it reads.
BATCH_JOBS = {
    "rebuild-views": (view_store.rebuild_views, "event_log"),
    "seed-views": (view_store.seed_views, "saved_views"),
    "merge-views": (view_store.merge_events, "ride_events"),
    "decode": (decode_log.write_events, "event_log"),
    "quarantine": (decode_log.write_quarantine, "event_log"),
    "clean-trips": (clean_trips.write_clean_trips, "trip_history"),
    "load-rides": (clean_trips.load_rides, "trip_history"),
    "daily-flows": (summaries.load_daily_flows, "ride_events"),
    "ride-sketches": (summaries.load_ride_sketches, "ride_events"),
}
STREAM_JOBS = {
    "views": (views.start_log_views, "event_log"),
    "archive": (intake.start_archive, "event_log"),
    "decode": (intake.start_decoding, "event_log"),
    "event-views": (views.start_event_views, "ride_events"),
    "view-writer": (views.start_view_writer, "view_updates"),
    "dedupe": (rides.start_dedupe, "ride_events"),
    "pairs": (rides.start_ride_pairs, "ride_events"),
    "interval-pairs": (rides.start_interval_pairs, "ride_events"),
    "flow-windows": (windows.start_flow_windows, "ride_events"),
    "leaderboard": (windows.start_leaderboard, "ride_events"),
    "sessions": (windows.start_sessions, "ride_events"),
    "balance-alerts": (alerts.start_balance_alerts, "ride_events"),
    "overdue-rides": (alerts.start_overdue_rides, "ride_events"),
    "silent-stations": (alerts.start_silent_stations, "ride_events"),
}


class CommandFailed(Exception):
    """A command has no answer, or has found a fault."""


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish trip CSV files to the event log, each file once."""
    lines = read_lines(spark, args.files)
    if args.dry_run:
        publish.dry_run(
            get_accepted_records(validate_lines(lines)),
            publish.LINE_ORIGIN_COLUMNS,
            args.dry_run,
        )
    else:
        publish.publish_lines(lines, args.log, args.partitions)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Publish trip CSV files as they appear in a folder."""
    text = stream_lines(spark, args.folder)
    options = _stream_options(args)
    intake.start_file_ingestion(
        text, args.log, options, args.partitions
    ).awaitTermination()


def _land_topic(spark: SparkSession, args: Namespace) -> None:
    """Copy a Kafka topic into the event log."""
    source = (
        args.brokers,
        args.topic,
        args.group,
        args.batch_messages,
        dict(args.option),
    )
    messages = kafka.stream_topic(spark, kafka.build_source_options(*source))
    intake.start_topic_ingestion(
        messages, args.log, _stream_options(args)
    ).awaitTermination()


def _send_topic(spark: SparkSession, args: Namespace) -> None:
    """Send the events that were not yet sent to a topic, keyed by station."""
    if args.brokers:
        write = kafka.make_topic_writer(args.brokers, args.topic, dict(args.option))
    else:
        write = kafka.make_file_topic_writer(args.topic)
    send.send_unsent(read_log(spark, args.log), write, args.progress)


def _redrive(spark: SparkSession, args: Namespace) -> None:
    """Repair events that were dropped for their format, and append them to a second log."""
    renames = dict(args.rename) or redrive.KNOWN_RENAMES
    redrive.redrive(read_log(spark, args.log), args.recovered, renames)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a stream job from its checkpoint. 'views' is the main one."""
    start, table = STREAM_JOBS[args.job]
    source = stream_log(spark, args.source, table, ordered=args.job != "archive")
    options = replace(_stream_options(args), stop_before=args.stop_before)
    await_stop(start(source, args.output, options))


def _batch(spark: SparkSession, args: Namespace) -> None:
    """Run a batch job."""
    run, table = BATCH_JOBS[args.job]
    run(read_log(spark, args.source, table), args.output)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Replace the event log and the views by what raw trip rows give."""
    rows = read_log(spark, args.rows, "trip_history")
    _save_or_show(backfill.backfill(rows, args.log, args.views, args.partitions), args)


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Answer one request from the stored views, as JSON."""
    if args.station is None and args.endpoint != lookups.BUSIEST:
        raise CommandFailed(f"{args.endpoint} needs a station id")
    stored = Store(spark, args.views).read(view_store.VIEWS)
    answer = lookups.look_up(stored, args.endpoint, args.station).first()
    if answer is None:
        raise CommandFailed(f"the views hold no answer to {args.endpoint} yet")
    print(json.dumps(answer.asDict()))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the views as entries for a key-value store, and print the folder to load."""
    export = exports.export_changes if args.changed else exports.export_views
    print(export(Store(spark, args.views).read(view_store.VIEWS), args.export))


def _publish_responses(spark: SparkSession, args: Namespace) -> None:
    """Write every answer as a JSON document under its path, replacing an earlier publication."""
    exports.publish_responses(
        Store(spark, args.views).read(view_store.VIEWS), args.output
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check that the stored views equal a replay of the log, and list where they do not."""
    head = Store(spark, args.views).head()
    log = read_log(spark, args.log)
    stored = head.read(view_store.VIEWS)
    position = Progress.of(head).last_seq
    differences = view_health.view_differences(stored, log, position)
    if not differences.isEmpty():
        _save_or_show(differences, args)
        raise CommandFailed("the views differ from the log")


def _lag(spark: SparkSession, args: Namespace) -> None:
    """Show how far the views are behind each partition of the log."""
    position = Progress.of(Store(spark, args.views).head()).last_seq
    _save_or_show(view_health.view_lag(read_log(spark, args.log), position), args)


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a store no longer reads, for a retention policy to expire."""
    for folder in Store(spark, args.store).superseded_folders():
        print(folder)


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show a store's tables, how far it has read and what it has left out, as JSON."""
    head = Store(spark, args.store).head()
    if not head.number:
        raise CommandFailed(f"{args.store} holds no commit")
    progress = Progress.of(head)
    status = {"commit": head.number, "tables": sorted(head.tables), **head.notes}
    status["progress"] = {
        "last_seq": progress.last_seq,
        "last_arrival": progress.last_arrival(),
    }
    print(json.dumps(status, default=str))


def _read(spark: SparkSession, args: Namespace) -> None:
    """Read one table of a store."""
    _save_or_show(Store(spark, args.store).read(args.table), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _save_or_show(all_queries()[args.name](spark, args.data), args)


def _save_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(truncate=40)


def _stream_options(args: Namespace) -> StreamOptions:
    interval = None if args.once else args.interval
    return StreamOptions(args.checkpoint, interval, timedelta(seconds=args.clock_slack))


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def build_parser() -> ArgumentParser:
    """The commands, each described by the docstring of its function."""
    streams, publishes, delivers, connects = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    settings = {"type": _setting, "action": "append", "default": []}
    streams.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its position"
    )
    streams.add_argument(
        "--interval", default=StreamOptions.interval, help="time between commits"
    )
    streams.add_argument(
        "--once", action="store_true", help="take in what is there, then stop"
    )
    streams.add_argument(
        "--clock-slack",
        type=float,
        default=StreamOptions.clock_slack.total_seconds(),
        help="seconds by which arrival times may step back",
    )
    publishes.add_argument(
        "--partitions",
        type=int,
        default=publish.DEFAULT_LOG_PARTITIONS,
        help="of the event log",
    )
    delivers.add_argument(
        "--save", metavar="FOLDER", help="write all rows instead of a preview"
    )
    connects.add_argument(
        "--option", metavar="NAME=VALUE", help="for the connector", **settings
    )

    parser = ArgumentParser(prog="spokeflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, arguments: str, *groups: ArgumentParser, **choices
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        about = run.__doc__
        command = commands.add_parser(
            name, help=about, description=about, parents=groups
        )
        command.set_defaults(run=run)
        for argument in arguments.split():
            allowed = sorted(choices[argument]) if argument in choices else None
            listing = allowed and ", ".join(allowed)
            command.add_argument(
                argument, metavar=argument.upper(), choices=allowed, help=listing
            )
        return command

    add(_publish, "files log", publishes).add_argument(
        "--dry-run",
        metavar="FOLDER",
        help="write the JSON lines there and publish nothing",
    )
    add(_watch, "folder log", streams, publishes)
    land = add(_land_topic, "brokers topic log", streams, connects)
    land.add_argument("--group", help="the consumer group")
    land.add_argument(
        "--batch-messages",
        type=int,
        default=kafka.MESSAGES_PER_BATCH,
        help="the most per commit",
    )
    add(_send_topic, "log topic progress", connects).add_argument(
        "--brokers", help="without them, TOPIC is a folder that stands in for a topic"
    )
    add(_redrive, "log recovered").add_argument(
        "--rename",
        metavar="FIELD=SENT_AS",
        help="another name of a declared field",
        **settings,
    )
    add(_stream, "job source output", streams, job=STREAM_JOBS).add_argument(
        "--stop-before", type=int, metavar="SEQ", help="halt there; not for the archive"
    )
    add(_batch, "job source output", job=BATCH_JOBS)
    add(_backfill, "rows log views", publishes, delivers)
    add(_lookup, "views endpoint", endpoint=lookups.ENDPOINTS).add_argument(
        "station", nargs="?"
    )
    add(_export, "views export").add_argument(
        "--changed", action="store_true", help="only what differs from the last export"
    )
    add(_publish_responses, "views output")
    add(_audit, "log views", delivers)
    add(_lag, "log views", delivers)
    add(_status, "store")
    add(_superseded, "store")
    add(_read, "store table", delivers)
    add(_query, "name data", delivers, name=all_queries())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, in the active Spark session if there is one, and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (CommandFailed, MissingTable) as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0
