"""Read trip CSV files as numbered lines. Large files are split across tasks like any text input."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.operators.joins import lookup_join
from spokeflow.runtime.files import HadoopFiles
from spokeflow.runtime.workspace import materialize
from spokeflow.sources.logs import FILE_STREAM_OPTIONS


def _with_file_metadata(lines: DataFrame, location: str) -> DataFrame:
    """Add each line's file path, relative to ``location``, and the start offset of its block."""
    root = HadoopFiles(lines.sparkSession).absolute_path(location).rstrip("/") + "/"
    # The path is a URI, where "+" is literal. Escape it so that it is not decoded as a space.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    root_pos = F.instr(path, root)
    relative_path = F.when(root_pos > 0, F.substr(path, root_pos + len(root)))
    return lines.select(
        relative_path.otherwise(path).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Convert lines in scan order to (file_name, line_no, line_text) without shuffling them.

    A task reads a block's lines in order, so a line's number is its position in the block plus the
    line counts of the file's preceding blocks.
    """
    scanned = materialize(lines.withColumn("scan_id", F.monotonically_increasing_id()))
    blocks = scanned.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("scan_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = blocks.select(
        "file_name", "block", (last_line_no - F.col("last_id")).alias("shift")
    )
    return lookup_join(scanned, offsets, ["file_name", "block"]).select(
        "file_name", (F.col("scan_id") + F.col("shift")).alias("line_no"), "line_text"
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read the UTF-8 files at ``location`` as numbered lines."""
    return number_lines(
        _with_file_metadata(
            spark.read.text(location, recursiveFileLookup=True), location
        )
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a folder's lines as input for :func:`number_lines`. Files must be added atomically."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **FILE_STREAM_OPTIONS
    )
    return _with_file_metadata(reader.text(folder), folder)
