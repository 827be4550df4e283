"""Materialization of intermediate results to shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spokeflow.runtime.files import HadoopFiles, OwnedDirectory
from spokeflow.runtime.session import configured, is_local

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

# Writes a DataFrame to the shared directory and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="spokeflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    temp_dir = OwnedDirectory(HadoopFiles(spark), get_shared_dir(spark))
    try:
        yield temp_dir.location
    finally:
        temp_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a wide or large DataFrame as Parquet, by default in the shared directory.

    Unlike :func:`materialize`, this allows column pruning. Upstream shuffle files are released
    after the write.
    """
    spark = rows.sparkSession
    location = f"{folder or get_shared_dir(spark)}/table-{uuid.uuid4().hex}"
    with configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(location, compression="zstd")
    return spark.read.schema(rows.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column, keep: Materializer = materialize
) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    columns = {
        f"value_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    materialized = keep(
        rows.observe(
            observation, *(column.alias(name) for name, column in columns.items())
        )
    )
    metrics = observation.get
    return materialized, [metrics[name] for name in columns]


@contextmanager
def step_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a replacement for :func:`materialize` in loops. Its tables are deleted on exit.

    A checkpoint inherits its plan's size estimate. Joins multiply estimates, so their digit count
    doubles on each iteration until planning stalls. Writing a table resets it to the actual size.
    """
    with scratch_folder(spark) as temp_dir:
        yield lambda rows: stored(rows, temp_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame across actions and unpersist it on exit. Lost blocks are recomputed."""
    # Let AQE coalesce small partitions, each of which would otherwise become an output file.
    coalesce_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True}
    with configured(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
