"""Track a store's progress through a log, checkpointed in the same commit as the results."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.jobs.reporting import record_row_count
from spokeflow.runtime.workspace import materialize_with_metrics
from spokeflow.sources.store import Commit, Snapshot

PROCESSED = "taken"

# Sentinel time in microseconds, earlier than any real timestamp.
MIN_TIME_MICROS = -(1 << 62)


@dataclass(frozen=True)
class Progress:
    """The highest processed ``seq``, and three arrival times in microseconds.

    ``clock`` is the maximum so far. ``earliest`` is the minimum in the latest batch, and ``now``
    is the arrival time of that batch's last record.
    """

    last_seq: int | None = None
    clock: int = MIN_TIME_MICROS
    earliest: int = MIN_TIME_MICROS
    now: int = MIN_TIME_MICROS

    @classmethod
    def of(cls, version: Snapshot | Commit) -> "Progress":
        return cls(**version.notes.get("progress", {}))

    def last_arrival(self) -> datetime | None:
        """Return the last record's arrival time, which indicates job lag; None if there is none."""
        if self.now == MIN_TIME_MICROS:
            return None
        return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=self.now)

    def unseen(self, log_df: DataFrame) -> DataFrame:
        """Return the records after the last processed ``seq``."""
        return (
            log_df
            if self.last_seq is None
            else log_df.filter(F.col("seq") > self.last_seq)
        )


@dataclass(frozen=True)
class Extent:
    """The row count of a log batch, and its ``seq`` and arrival time ranges, if it has any.

    Times are in microseconds, and ``now`` is the arrival time of the last record.
    """

    rows: int
    first_seq: int | None
    last_seq: int | None
    earliest: int | None
    latest: int | None
    now: int | None

    @classmethod
    def of(
        cls, df: DataFrame, during: Callable[[DataFrame], None] | None = None
    ) -> "Extent":
        """Compute the extent in its own pass, or ``during`` an action that reads every row once."""
        arrival = (
            F.unix_micros("arrived_at") if "arrived_at" in df.columns else F.lit(None)
        )
        aggregates = [F.count("*"), F.min("seq"), F.max("seq")]
        aggregates += [F.min(arrival), F.max(arrival), F.max_by(arrival, "seq")]
        if during is None:
            return cls(*df.agg(*aggregates).first())
        _, values = materialize_with_metrics(df, *aggregates, keep=during)
        return cls(*values)

    def reaches(self, seq: int) -> bool:
        """Check whether any record has this ``seq`` or a higher one."""
        return self.last_seq is not None and self.last_seq >= seq

    def comes_after(self, seq: int | None) -> bool:
        """Check that no record has this ``seq`` or a lower one."""
        return seq is None or self.first_seq is None or self.first_seq > seq


def _max_or_none(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)


def advance_progress(
    commit: Commit, batch_df: DataFrame, extent: Extent | None = None
) -> None:
    """Advance the commit's progress past all records in the batch, valid or not.

    Out-of-order records are accepted too, but are counted and logged as a warning. If there are
    none and ``extent`` is given, the batch is not scanned.
    """
    previous = Progress.of(commit)
    extent = extent or Extent.of(batch_df)
    out_of_order_df = batch_df.filter(F.col("seq") <= previous.last_seq)
    record_row_count(
        commit,
        "out_of_order",
        0 if extent.comes_after(previous.last_seq) else out_of_order_df.count(),
    )
    updated = Progress(
        last_seq=_max_or_none(extent.last_seq, previous.last_seq),
        clock=_max_or_none(extent.latest, previous.clock),
        earliest=previous.now if extent.earliest is None else extent.earliest,
        now=previous.now if extent.now is None else extent.now,
    )
    commit.notes["progress"] = asdict(updated)


def read_recent(
    commit: Commit,
    table_name: str,
    template_df: DataFrame,
    lookback: int,
    needed_by: DataFrame | None = None,
) -> DataFrame:
    """Read the stored rows that arrived at most ``lookback`` before this commit's earliest record.

    Folders of older rows are pruned without being opened. Each batch derives the cutoff from its
    own records alone, so an outlier timestamp cannot make a later batch miss a row that it needs.
    """
    cutoff = Progress.of(commit).earliest - lookback
    return commit.base.read_or_empty(
        table_name, template_df, arrived_from=cutoff, needed_by=needed_by
    )


def filter_unprocessed(snapshot: Snapshot, log_df: DataFrame) -> DataFrame:
    """Return the records never passed to :func:`mark_processed`, regardless of load order."""
    if PROCESSED not in snapshot.tables:
        return log_df
    min_seq, max_seq = log_df.agg(F.min("seq"), F.max("seq")).first()
    return log_df.join(
        snapshot.read(PROCESSED).filter(F.col("seq").between(min_seq, max_seq)),
        "seq",
        "left_anti",
    )


def mark_processed(commit: Commit, records_df: DataFrame) -> None:
    """Mark these records as processed by storing their ``seq``."""
    commit.revise(PROCESSED, records_df.select("seq"))
