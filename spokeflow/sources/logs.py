"""Batch and streaming readers for event logs and other input tables at any location."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.runtime.files import HadoopFiles
from spokeflow.runtime.settings import (
    MIN_CHUNKS,
    CHUNK_BYTES_PER_CORE,
    CHUNK_ROWS_PER_CORE,
)
from spokeflow.sources.store import Store
from spokeflow.sources.tables import SCHEMAS

EVENT_LOG = "event_log"

# Copied files often keep an old modification time, so raise maxFileAge to avoid skipping them.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def read_log(spark: SparkSession, location: str, table: str = EVENT_LOG) -> DataFrame:
    """Read an input table from a job's store or from plain Parquet files."""
    store = Store(spark, location)
    if store.exists():
        return store.read(table)
    return spark.read.schema(SCHEMAS[table]).parquet(location, recursiveFileLookup=True)


def stream_log(
    spark: SparkSession, location: str, table: str = EVENT_LOG, ordered: bool = True
) -> DataFrame:
    """Read an input table as a stream, starting from its earliest records.

    Each micro-batch reads all new files, so it never sees a partial commit. Later files must have
    higher ``seq`` values than earlier ones. If ``ordered`` is false, a backlog is read in
    size-limited micro-batches instead.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).options(**FILE_STREAM_OPTIONS)
    if not ordered:
        batch_bytes = (
            CHUNK_BYTES_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
        )
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    store = Store(spark, location)
    file_path = F.col("_metadata.file_path")
    commit_id = F.regexp_extract(
        file_path, rf"/{table}/commit_date=[^/]+/commit=(\d+)/", 1
    )
    if table_metadata := store.head().tables.get(table):
        is_current = commit_id.try_cast("long") >= table_metadata["first"]
        return reader.parquet(f"{store.root}/{table}").filter(is_current)
    if HadoopFiles(spark).is_file(location):
        # The streaming file source accepts a directory or a glob, but not a single file path.
        parent, separator, filename = location.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{filename}}}")
    # An empty directory may later become a store, so exclude files from its other tables.
    return reader.parquet(location).filter(
        (commit_id != "") | ~file_path.rlike(r"/commit=\d+/")
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, ordered: bool = True
) -> DataFrame:
    """Read a table from the data directory as a stream."""
    return stream_log(spark, f"{data_dir}/{table}.parquet", table, ordered)


def split_into_chunks(
    log: DataFrame,
    max_rows: float = math.inf,
    at_least: int = 1,
    cuts: Sequence[int] = (),
    row_count: int | None = None,
) -> Iterator[tuple[DataFrame, int | None]]:
    """Yield consecutive ``seq`` ranges with their exclusive upper bound (``None`` for the last).

    The approximate chunk size scales with the number of cores, up to ``max_rows``. The log is
    counted first unless ``row_count`` is provided.
    """
    spark, row_count = log.sparkSession, log.count() if row_count is None else row_count
    chunk_rows = min(
        max_rows, CHUNK_ROWS_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
    )
    num_chunks = min(
        row_count,
        max(at_least, MIN_CHUNKS.of(spark), math.ceil(row_count / chunk_rows)),
    )
    if num_chunks > 1:
        probabilities = [
            (i * row_count // num_chunks + 0.5) / row_count
            for i in range(1, num_chunks)
        ]
        accuracy = max(1000, 20 * num_chunks)
        cuts = [
            *cuts,
            *log.agg(F.percentile_approx("seq", probabilities, accuracy)).first()[0],
        ]
    remaining = log
    for boundary in sorted(set(cuts)):
        yield remaining.filter(F.col("seq") < boundary), boundary
        remaining = log.filter(F.col("seq") >= boundary)
    yield remaining, None
