"""Tuning thresholds read from the Spark session. They affect plan selection, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Approximate row count at which a key is split across multiple tasks.
SLICE_ROWS = Limit("spark.spokeflow.sliceRows", 20_000)

# A ride or duplicated event with more rows than this is treated as a skewed key.
FOLD_THRESHOLD_ROWS = Limit("spark.spokeflow.foldRows", 64)

# Maximum number of skewed keys in an IN filter. Above this, a join is used instead.
MAX_IN_LIST_KEYS = Limit("spark.spokeflow.listedKeys", 200)

# Maximum measured size of a table that may be broadcast.
BROADCAST_BYTES = Limit("spark.spokeflow.broadcastBytes", 64 << 20)

# Rows per core in each commit when processing a log backlog.
CHUNK_ROWS_PER_CORE = Limit("spark.spokeflow.stretch.rowsPerCore", 2_000_000)

# Input file bytes per core in each commit, for jobs that do not depend on log order.
CHUNK_BYTES_PER_CORE = Limit("spark.spokeflow.stretch.bytesPerCore", 256 << 20)

# Minimum number of commits to split a backlog into.
MIN_CHUNKS = Limit("spark.spokeflow.stretch.minCount", 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
