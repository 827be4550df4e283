"""Parquet tables with atomic multi-table commits.

A job's output, state and input offset must be updated atomically, or a crash between two writes
loses or duplicates rows. A job therefore writes its tables in place under its commit number, then
writes a small commit marker. Rows whose commit has no marker are never read::

    <root>/trips/commit_date=2025-06-02/commit=7/part-*.parquet    append-only rows
    <root>/versions/views/commit=7/part-*.parquet                  versioned, mutable rows
    <root>/_commits/7.json                                         commit marker

A store supports one writer at a time. Readers are never blocked and never see a partial commit.
"""

import json
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.operators.joins import prefilter_by_keys
from spokeflow.runtime.files import HadoopFiles, OwnedDirectory

# Compact this many delta folders into one when each covers the same number of commits. Tiered
# compaction keeps both the folder count and write amplification low as commits accumulate.
MERGED_FOLDERS = 8

# Number of recent commits that a writer retains for readers that are still running.
KEPT_COMMITS = 120


class MissingTable(LookupError):
    """Raised when the requested table does not exist in the store."""


def _get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = F.struct(*df.drop(*keys).columns)
    return (
        df.groupBy(*keys)
        .agg(F.max_by(values, "commit").alias("row"))
        .select(*keys, "row.*")
    )


@dataclass(frozen=True)
class Snapshot:
    """A store's tables and metadata (``notes``) as of one commit. Commit 0 is the empty store."""

    store: "Store"
    number: int
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    abandoned: list[int] = field(default_factory=list)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders. A fully overwritten table has a single folder."""
        return [
            f"{self.store.root}/{part['folder']}" for part in self._table(name)["parts"]
        ]

    def read(
        self,
        name: str,
        *,
        arrived_from: int | None = None,
        needed_by: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table as of this snapshot.

        ``arrived_from`` (microseconds) filters out rows with an earlier ``arrived_at`` and prunes
        folders that contain only such rows. For a keyed table, keys that do not appear in
        ``needed_by`` may be filtered out before any shuffle.
        """
        parts = self._table(name)["parts"]
        keys = self._table(name)["keys"]
        if arrived_from is None:
            df = self._scan(name, parts)
        else:
            recent_parts = [
                part
                for part in parts
                if part.get("latest", arrived_from) >= arrived_from
            ]
            is_recent = F.col("arrived_at") >= F.timestamp_micros(F.lit(arrived_from))
            df = self._scan(name, recent_parts or parts[-1:]).filter(is_recent)
        columns = df.drop("commit").columns
        if needed_by is not None:
            df = prefilter_by_keys(
                df, needed_by, [key for key in keys if key in needed_by.columns]
            )
        return (_get_latest_rows(df, keys) if keys and len(parts) > 1 else df).select(
            *columns
        )

    def read_or_empty(self, name: str, template_df: DataFrame, **options) -> DataFrame:
        """Like :meth:`read`, but a missing table is empty with the schema of ``template_df``."""
        return (
            self.read(name, **options) if name in self.tables else template_df.limit(0)
        )

    def _table(self, name: str) -> dict:
        if name not in self.tables:
            raise MissingTable(f"{self.store.root} holds no table {name!r}")
        return self.tables[name]

    def _scan(self, name: str, parts: list[dict]) -> DataFrame:
        table = self.tables[name]
        root = self.store.root
        commit = F.col("commit")
        schema = StructType.fromJson(table["schema"]).add("commit", "long")
        reader = self.store.spark.read.schema(schema).option("basePath", root)
        df = reader.parquet(*(f"{root}/{part['folder']}" for part in parts))
        is_committed = commit.between(table["first"], self.number) & ~commit.isin(
            self.abandoned
        )
        return df.filter(is_committed).select(*schema.names)


class Commit:
    """Pending changes on top of the ``base`` snapshot. Unchanged tables and notes carry over."""

    def __init__(self, base: Snapshot, number: int):
        self.base, self.number = base, number
        self.notes = dict(base.notes)
        self.tables = dict(base.tables)
        self.written: dict[str, OwnedDirectory] = {}
        self.hidden: dict[str, str] = {}

    def append(self, name: str, df: DataFrame, watched: bool = False) -> None:
        """Append immutable rows to a table.

        A streaming reader consumes files as soon as they appear, so rows of a ``watched`` table are
        staged in a hidden folder that is renamed once the commit can no longer fail.
        """
        date_folder = f"{name}/commit_date={datetime.now(UTC).date()}"
        folder = final_folder = f"{date_folder}/commit={self.number}"
        if watched:
            folder = f"{date_folder}/_{self.number}"
            self.hidden[folder] = final_folder
        self._write(folder, df)
        self._describe(name, df, [{"folder": name}])

    def replace(self, name: str, df: DataFrame, keys: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``."""
        self.tables.pop(name, None)
        self.upsert(name, df, keys)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Insert or overwrite one row per key."""
        self.revise(
            name, df, lambda merged: _get_latest_rows(merged, keys), partition_by
        )
        self.tables[name]["keys"] = list(keys)

    def revise(
        self,
        name: str,
        changes: DataFrame,
        settle: Callable[[DataFrame], DataFrame] = lambda merged: merged,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Add rows to a state table. During compaction, ``settle`` may reduce the merged rows."""
        parts = self.tables[name]["parts"] if name in self.tables else []
        num_retained = len(parts)
        num_commits = 1
        merge_size = MERGED_FOLDERS - 1
        while (
            num_retained >= merge_size
            and parts[num_retained - merge_size]["commits"] == num_commits
        ):
            num_retained = num_retained - merge_size
            num_commits = num_commits * MERGED_FOLDERS
        if num_retained < len(parts):
            merged = changes.withColumn("commit", F.lit(self.number))
            merged = merged.unionByName(self.base._scan(name, parts[num_retained:]))
            changes = settle(merged).select(*changes.columns)

        part = {
            "folder": f"versions/{name}/commit={self.number}",
            "commits": num_commits,
        }
        if "arrived_at" in changes.columns:
            observation = Observation()
            max_arrival = F.max(F.unix_micros("arrived_at")).alias("latest")
            self._write(
                part["folder"], changes.observe(observation, max_arrival), partition_by
            )
            part["latest"] = observation.get["latest"] or 0
        else:
            self._write(part["folder"], changes, partition_by)
        self._describe(name, changes, [*parts[:num_retained], part])

    def _write(
        self, folder: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        store = self.base.store
        directory = self.written[folder] = OwnedDirectory(
            HadoopFiles(store.spark), store.root, folder
        )
        df.write.mode("append").partitionBy(*partition_by).parquet(directory.location)

    def _describe(self, name: str, df: DataFrame, parts: list[dict]) -> None:
        first_commit = (
            self.tables[name]["first"] if name in self.tables else self.number
        )
        schema = df.schema.jsonValue()
        self.tables[name] = {
            "first": first_commit,
            "parts": parts,
            "keys": [],
            "schema": schema,
        }


class Store:
    """A folder of tables and their commit markers. Failed commit numbers are never reused."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFiles(spark)
        self._own_versions: dict[str, OwnedDirectory] = {}
        self._superseded: deque[list[OwnedDirectory]] = deque()

    def exists(self) -> bool:
        """Return whether a commit has ever been started in this store."""
        return self._files.exists(f"{self.root}/_commits")

    def snapshot(self, number: int) -> Snapshot:
        """Return the snapshot as of the given commit."""
        manifest = (
            json.loads(self._files.read_text(self._marker(number))) if number else {}
        )
        manifest.pop("hidden", None)
        return Snapshot(self, number, **manifest)

    def head(self) -> Snapshot:
        """Return the latest committed snapshot."""
        number = self._last_begun()
        while number and not self._files.exists(self._marker(number)):
            number -= 1
        return self.snapshot(number)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.head().read(name)

    @contextmanager
    def commit(self, afresh: bool = False) -> Iterator[Commit]:
        """Commit all writes in the block atomically, or roll them back if the block fails.

        With ``afresh``, the commit inherits no tables or notes from earlier commits.
        """
        number = self._last_begun() + 1
        if self._files.exists(self._marker(number - 1, "decided")):
            self._finish(number - 1)
        self._files.write_text(self._marker(number, "begun"), "")
        head = self.head()
        commit = Commit(Snapshot(self, head.number) if afresh else head, number)
        try:
            yield commit
            if self._last_begun() != number:
                raise FileExistsError(f"another job has begun to write to {self.root}")
        except Exception:
            for folder in commit.written.values():
                folder.remove()
            raise
        manifest = {
            "tables": commit.tables,
            "notes": commit.notes,
            "hidden": commit.hidden,
        }
        manifest["abandoned"] = [
            *commit.base.abandoned,
            *range(head.number + 1, number),
        ]
        self._files.write_text(self._marker(number, "draft"), json.dumps(manifest))
        self._files.rename(
            self._marker(number, "draft"), self._marker(number, "decided")
        )
        self._finish(number)
        self._retire_own_versions(commit)

    def superseded_folders(self) -> list[str]:
        """List old version folders that the latest commit no longer references.

        Intended for a retention policy: a writer cleans up its own superseded versions, but never
        those of an earlier run.
        """
        head = self.head()
        active_folders = {
            part["folder"] for table in head.tables.values() for part in table["parts"]
        }
        folders = (
            f"versions/{table}/{version}"
            for table in self._files.names_in(f"{self.root}/versions")
            for version in self._files.names_in(f"{self.root}/versions/{table}")
            if int(version.removeprefix("commit=")) < head.number
        )
        return [
            f"{self.root}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def _marker(self, number: int, stage: str = "json") -> str:
        return f"{self.root}/_commits/{number}.{stage}"

    def _last_begun(self) -> int:
        """Find the last started commit number by binary search, to avoid listing every commit."""
        number, step = 0, 1
        while self._files.exists(self._marker(step, "begun")):
            step *= 2
        while step := step // 2:
            if self._files.exists(self._marker(number + step, "begun")):
                number += step
        return number

    def _finish(self, number: int) -> None:
        """Finalize a commit in the ``decided`` stage. If interrupted, the next writer retries."""
        decided_marker = self._marker(number, "decided")
        for staging_folder, final_folder in json.loads(
            self._files.read_text(decided_marker)
        )["hidden"].items():
            if self._files.exists(f"{self.root}/{staging_folder}"):
                self._files.rename(
                    f"{self.root}/{staging_folder}", f"{self.root}/{final_folder}"
                )
        self._files.rename(decided_marker, self._marker(number))

    def _retire_own_versions(self, commit: Commit) -> None:
        active_folders = {
            part["folder"]
            for table in commit.tables.values()
            for part in table["parts"]
        }
        owned = self._own_versions
        self._superseded.append(
            [owned.pop(folder) for folder in owned.keys() - active_folders]
        )
        owned |= {
            name: folder
            for name, folder in commit.written.items()
            if name in active_folders
        }
        if len(self._superseded) >= KEPT_COMMITS:
            for folder in self._superseded.popleft():
                folder.remove()


def save_table(df: DataFrame, location: str, name: str) -> DataFrame:
    """Overwrite one table of the store at ``location`` and return the stored rows."""
    store = Store(df.sparkSession, location)
    with store.commit() as commit:
        commit.replace(name, df)
    return store.read(name)
