"""Test that commits are atomic and that jobs only delete files they wrote."""

from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pytest

from spokeflow.runtime.files import HadoopFiles
from spokeflow.runtime.workspace import (
    SHARED_DIR_SETTING,
    scratch_folder,
    get_shared_dir,
)
from spokeflow.sources import store as stores
from spokeflow.sources.store import MissingTable, Store
from tests.compare import assert_rows
from tests.rows import table


def counts(spark, **values: int):
    return table(spark, "name string, count bigint", list(values.items()))


def test_failed_commit_leaves_tables_and_metadata_unchanged(spark, folder):
    store = Store(spark, folder)
    with store.commit() as commit:
        commit.append("log", counts(spark, a=1))
        commit.notes["position"] = 1
    with pytest.raises(ZeroDivisionError), store.commit() as commit:
        commit.append("log", counts(spark, b=2))
        commit.notes["position"] = 2
        raise ZeroDivisionError
    assert_rows(store.read("log"), [("a", 1)])
    assert store.head().notes == {"position": 1}
    assert [path.name for path in Path(folder).glob("log/*/*")] == ["commit=1"]
    with pytest.raises(MissingTable):
        store.read("other")


def test_write_conflict_fails_the_later_commit(spark, folder):
    with pytest.raises(FileExistsError), Store(spark, folder).commit() as slow_commit:
        slow_commit.notes["writer"] = "slow"
        with Store(spark, folder).commit() as fast_commit:
            fast_commit.notes["writer"] = "quick"
    assert Store(spark, folder).head().notes == {"writer": "quick"}


def test_rows_without_commit_marker_are_never_read(spark, folder):
    for name in ("kept", "lost", "later"):
        with suppress(SystemExit), Store(spark, folder).commit() as commit:
            commit.append("log", counts(spark, **{name: 1}))
            commit.upsert("totals", counts(spark, **{name: 1}), ["name"])
            if name == "lost":
                raise SystemExit("crash made up for the test")
        expected = [("kept", 1), ("later", 1)] if name == "later" else [("kept", 1)]
        for table_name in ("log", "totals"):
            assert_rows(Store(spark, folder).read(table_name), expected)
    assert any(Path(folder).glob("log/*/commit=2/*.parquet"))


def test_streaming_readers_see_only_committed_rows(spark, folder, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(Store, "_finish", lambda store, number: None)
        with Store(spark, folder).commit() as commit:
            commit.append("log", counts(spark, a=1), watched=True)
    assert (
        not any(Path(folder).glob("log/*/commit=*"))
        and Store(spark, folder).head().number == 0
    )
    with Store(spark, folder).commit() as commit:
        commit.append("log", counts(spark, b=2), watched=True)
    assert_rows(
        spark.read.parquet(f"{folder}/log")["name", "commit"], [("a", 1), ("b", 2)]
    )
    assert_rows(Store(spark, folder).read("log"), [("a", 1), ("b", 2)])


def test_compaction_bounds_folder_count_and_deletes_only_own_folders(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(stores, "MERGED_FOLDERS", 3)
    monkeypatch.setattr(stores, "KEPT_COMMITS", 2)
    store = Store(spark, folder)
    for number in range(1, 20):
        store = Store(spark, folder) if number in (2, 5) else store
        with store.commit() as commit:
            commit.upsert(
                "totals", counts(spark, a=number, **{f"only {number}": 0}), ["name"]
            )
            commit.append("log", counts(spark, a=number))
        assert (
            len(store.head().folders("totals")) <= 5
            and len(store.head().folders("log")) == 1
        )
    assert store.read("totals").count() == 20 and store.read("log").count() == 19
    for number in (18, 19):
        assert_rows(
            store.snapshot(number).read("totals").filter("count > 0"), [("a", number)]
        )
    prior_run_commits = [1, 3, 4]
    readable_commits = [9, 18, 19]
    superseded_paths = [
        f"{folder}/versions/totals/commit={number}" for number in prior_run_commits
    ]
    assert store.superseded_folders() == superseded_paths
    retained_commits = {
        int(path.name[7:]) for path in Path(folder, "versions", "totals").iterdir()
    }
    assert retained_commits == {*prior_run_commits, *readable_commits}


def test_unmodified_tables_remain_readable_after_commit(spark, folder):
    store = Store(spark, folder)
    for name in ("first", "second", "second"):
        with store.commit() as commit:
            commit.replace(name, counts(spark, a=commit.number))
    assert_rows(store.read("first").union(store.read("second")), [("a", 1), ("a", 3)])


def test_scratch_folder_is_created_under_shared_dir_and_cleaned_up(spark):
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    fs = HadoopFiles(spark)
    with scratch_folder(spark) as scratch_dir:
        assert scratch_dir.startswith(shared_dir) and fs.exists(scratch_dir)
    assert fs.exists(shared_dir) and not fs.exists(scratch_dir)


def test_shared_dir_is_required_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
