"""Store and count the rows that a job excludes or flags as suspect."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokeflow.sources.store import Commit

logger = logging.getLogger(__name__)


def record_row_count(commit: Commit, name: str, count: int) -> None:
    """Increment the named counter in the commit's notes, and warn if ``count`` is nonzero."""
    commit.notes[name] = commit.notes.get(name, 0) + count
    if count:
        logger.warning(
            "%s: %d rows %s", commit.base.store.root, count, name.replace("_", " ")
        )


def append_and_count(
    commit: Commit, table_name: str, df: DataFrame, watched: bool = False
) -> int:
    """Append the rows to a table, and count them in the same pass."""
    observation = Observation()
    commit.append(
        table_name, df.observe(observation, F.count("*").alias("rows")), watched
    )
    return observation.get["rows"]


def append_excluded_rows(commit: Commit, table_name: str, df: DataFrame) -> None:
    """Append the rows to a table, and add their count to the counter of the same name."""
    record_row_count(commit, table_name, append_and_count(commit, table_name, df))
