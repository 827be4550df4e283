"""Start streaming jobs with exactly-once processing of each micro-batch.

Jobs that depend on arrival order keep their state in tables of their output store rather than in a
per-key state function. A micro-batch can then use the batch operators, which spread a hot station
or ride over many tasks and stay in the JVM. State, output and batch ID are committed atomically.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta
from functools import lru_cache

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokeflow.core.events import REQUIRED_COLUMNS, with_instant
from spokeflow.jobs.progress import Extent, Progress, advance_progress
from spokeflow.runtime.workspace import cached
from spokeflow.sources.logs import split_into_chunks
from spokeflow.sources.store import Commit, Store

logger = logging.getLogger(__name__)

# Processes one micro-batch within a commit.
Step = Callable[[Commit, DataFrame], None]

# Splits a micro-batch into one chunk per commit, each with the next chunk's starting seq, if any.
BatchSplitter = Callable[[DataFrame], Iterable[tuple[DataFrame, int | None]]]


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    The job triggers and checkpoints once per ``interval``; with None it processes the available
    data and stops. Deadline-based alerts are delayed by ``clock_slack`` to tolerate out-of-order
    arrival times. With ``stop_before``, a log job stops before that ``seq``, even in the middle of
    a backlog, and resumes from there on restart.
    """

    checkpoint: str
    interval: str | None = "30 seconds"
    clock_slack: timedelta = timedelta(minutes=5)
    stop_before: int | None = None


class StopReached(Exception):
    """Raised to stop a job at ``stop_before``. Spark then redelivers the unfinished micro-batch."""


def await_stop(query: StreamingQuery) -> None:
    """Block until the query has caught up or reached ``stop_before``."""
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if StopReached.__name__ not in str(exc):
            raise


def start_query(writer: DataStreamWriter, options: StreamOptions) -> StreamingQuery:
    """Start a stream from its checkpoint, or from the earliest record if it has none."""
    if options.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=options.interval)
    return writer.option("checkpointLocation", options.checkpoint).start()


def _read_through(rows: DataFrame) -> None:
    rows.write.format("noop").mode("append").save()


def commit_batch(
    store: Store,
    step: Step,
    cut: BatchSplitter,
    batch: DataFrame,
    stream_id: str,
    batch_id: int,
) -> None:
    """Apply one micro-batch to the store, skipping chunks that are already committed."""
    last_applied = store.head().notes.get("stream", {})
    if last_applied.get("id") == stream_id and last_applied["batch"] >= batch_id:
        logger.info("%s: batch %d was delivered again", store.root, batch_id)
        if last_applied["batch"] > batch_id or last_applied["rest_from"] is None:
            # The input stream may be stateful, and Spark saves state only when its output is read.
            _read_through(batch)
            return
        batch = batch.filter(F.col("seq") >= last_applied["rest_from"])
    for chunk, next_seq in cut(batch):
        with store.commit() as commit:
            position = {
                "batch": batch_id,
                "rest_from": next_seq,
                "commit": commit.number,
            }
            commit.notes["stream"] = {"id": stream_id, **position}
            step(commit, chunk)


def _uncut(batch: DataFrame) -> Iterable[tuple[DataFrame, None]]:
    return [(batch, None)]


def _follows_last_commit(commit: Commit) -> bool:
    """Return whether the store's last commit holds the preceding chunk of the same stream."""
    current = commit.notes["stream"]
    previous = commit.base.notes.get("stream", {})
    if (previous.get("id"), previous.get("commit")) != (
        current["id"],
        commit.base.number,
    ):
        return False
    return current["batch"] == previous["batch"] + (previous["rest_from"] is None)


def _start_foreach_batch(
    stream: DataFrame,
    output: str,
    options: StreamOptions,
    step: Step,
    cut: BatchSplitter,
) -> StreamingQuery:
    spark = stream.sparkSession
    store = Store(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        commit_batch(store, step, cut, batch, stream_id, batch_id)

    return start_query(stream.writeStream.foreachBatch(process_batch), options)


def _checkpoint_mismatch_error(commit: Commit, options: StreamOptions) -> RuntimeError:
    return RuntimeError(
        f"{commit.base.store.root} does not continue from the checkpoint {options.checkpoint}"
    )


def start_job(
    stream: DataFrame, output: str, options: StreamOptions, step: Step
) -> StreamingQuery:
    """Run ``step`` once per micro-batch. The output store must be exclusive to this checkpoint."""

    def run_checked_step(commit: Commit, batch: DataFrame) -> None:
        is_first = (
            commit.notes["stream"]["batch"] == 0 and "stream" not in commit.base.notes
        )
        if not (is_first or _follows_last_commit(commit)):
            raise _checkpoint_mismatch_error(commit, options)
        step(commit, batch)

    return _start_foreach_batch(stream, output, options, run_checked_step, _uncut)


def start_idempotent_job(
    stream: DataFrame,
    output: str,
    options: StreamOptions,
    step: Step,
    cut: BatchSplitter = _uncut,
) -> StreamingQuery:
    """Run an idempotent ``step``, which allows the store to be ahead of the checkpoint."""

    def run_checked_step(commit: Commit, batch: DataFrame) -> None:
        if commit.notes["stream"]["batch"] > 0 and not commit.base.notes:
            raise _checkpoint_mismatch_error(commit, options)
        step(commit, batch)

    return _start_foreach_batch(stream, output, options, run_checked_step, cut)


def start_log_job(
    log: DataFrame,
    output: str,
    options: StreamOptions,
    step: Step,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Run ``step`` on each new chunk of a log that arrives in ``seq`` order.

    A backlog is split into chunks of bounded size, each committed separately. The step can read the
    log's current time from :class:`Progress`. If the store is ahead of the checkpoint, such as after
    a rebuild or a lost checkpoint, records that are already committed are skipped.

    Spark does not push filters into a micro-batch, so each pass over a chunk scans the whole backlog.
    For a multi-pass step, ``prepare`` adds the columns the passes share and must not drop rows.
    Its result is cached one chunk at a time, so the cache does not grow with the backlog.
    """
    stop_seqs = [] if options.stop_before is None else [options.stop_before]
    # A micro-batch is usually one chunk, so splitting and progress tracking can share its extent.
    get_extent = lru_cache(maxsize=1)(Extent.of)

    def split_batch(batch: DataFrame) -> Iterable[tuple[DataFrame, int | None]]:
        extent = get_extent(batch)
        reached_stops = [stop_seq for stop_seq in stop_seqs if extent.reaches(stop_seq)]
        for chunk, next_seq in split_into_chunks(
            batch, cuts=reached_stops, row_count=extent.rows
        ):
            yield chunk, next_seq
            if next_seq in reached_stops:
                raise StopReached(f"stopped before seq {next_seq}, as asked")

    def process_chunk(commit: Commit, rows: DataFrame) -> None:
        if not _follows_last_commit(commit):
            commit.notes["resumed_after"] = Progress.of(commit).last_seq
        new_rows = Progress(commit.notes["resumed_after"]).unseen(rows)
        if prepare is None:
            advance_progress(commit, new_rows, get_extent(new_rows))
            step(commit, new_rows)
        else:
            with cached(prepare(new_rows)) as prepared:
                advance_progress(
                    commit, prepared, Extent.of(prepared, during=_read_through)
                )
                step(commit, prepared)

    return start_idempotent_job(log, output, options, process_chunk, split_batch)


def start_event_job(
    events: DataFrame, output: str, options: StreamOptions, step: Step
) -> StreamingQuery:
    """Start a log job on decoded events, reading required columns and timestamps once per chunk."""
    # Columns can only be pruned here, before the stream is split into micro-batches.
    pruned_events = events.select("seq", "arrived_at", *REQUIRED_COLUMNS)
    return start_log_job(pruned_events, output, options, step, prepare=with_instant)
