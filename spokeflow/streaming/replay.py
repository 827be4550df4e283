"""Replay a stored log in place through a streaming job, using the job's live settings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokeflow.runtime.workspace import new_temp_location
from spokeflow.sources.store import Store
from spokeflow.streaming.runner import StreamOptions

# Starts a streaming query given an input stream, an output location and options.
StreamJob = Callable[[DataFrame, str, StreamOptions], StreamingQuery]


def get_checkpoint_location(output: str) -> str:
    """Return the checkpoint location for a replay that writes to ``output``."""
    return f"{output.rstrip('/')}-checkpoint"


def replay(stream: DataFrame, job: StreamJob, output: str | None = None) -> Store:
    """Run the job over all available input. ``output`` defaults to a new temporary location."""
    output = output or new_temp_location(stream.sparkSession, "replay")
    job(
        stream, output, StreamOptions(get_checkpoint_location(output), interval=None)
    ).awaitTermination()
    return Store(stream.sparkSession, output)
