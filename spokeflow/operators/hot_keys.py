"""Detect hot keys that are too large for one task and split them into ordered slices.

A key is hot if its row count exceeds the total divided by the target slice count. There are always
fewer hot keys than target slices, which bounds the data collected here regardless of table size.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spokeflow.functions.numbers import unit_hash
from spokeflow.operators.columns import with_columns_no_pushdown
from spokeflow.runtime.settings import SLICE_ROWS, get_shuffle_partitions
from spokeflow.runtime.workspace import materialize_with_metrics

# Slices are hash-partitioned, so each task needs several to balance the load.
SLICES_PER_TASK = 8

# Limits the hot keys and slice boundaries embedded in a query plan, regardless of cluster size.
MAX_TARGET_SLICES = 100_000

# Rows sampled per slice to choose boundaries. Slice sizes then vary by about one eighth.
SAMPLES_PER_SLICE = 64

# Name of the column that holds each row's slice number.
SLICE = "slice_number"

_SORT_KEY = "_place"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Slices:
    """Rows with a ``SLICE`` column, which is null unless ``is_hot`` is true.

    Slice numbers increase with the sort order within each key and are less than ``count``.
    """

    rows: DataFrame
    is_hot: Column
    count: int


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, which is constant if ``keys`` is empty."""
    return F.expr(_hash_sql(keys))


def has_key_hash(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Test whether :func:`key_hash` is in ``hashes``. Uses SQL so a long list is one JVM call."""
    return F.expr(
        f"{_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def _default_slice_count(spark: SparkSession) -> int:
    return min(MAX_TARGET_SLICES, SLICES_PER_TASK * get_shuffle_partitions(spark))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = 0
) -> Column | None:
    """Return a predicate for hot keys with exact counts above ``min_rows``, or None if none exist."""
    spark = df.sparkSession
    counts = df.groupBy(key_hash(keys).alias("hash")).count()
    rows_per_slice = counts.agg(F.sum("count") / _default_slice_count(spark)).scalar()
    threshold = F.greatest(rows_per_slice, F.lit(min_rows or SLICE_ROWS.of(spark)))
    hot_keys = counts.filter(F.col("count") > threshold).collect()
    return has_key_hash(keys, (key.hash for key in hot_keys)) if hot_keys else None


def slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    shares: int = 0,
    min_rows: int = 0,
    max_rows: float = math.inf,
) -> Slices | None:
    """Split each hot key into slices by ``order_by`` range, or return None if no key is hot.

    The target slice size is the row count divided by ``shares``, clamped to ``min_rows`` and
    ``max_rows``. As in Spark's range partitioning, boundaries are sampled in one scan. Here they
    are also embedded as literals, so slice assignment is deterministic across scans and retries.
    The sort order must have no ties.
    """
    spark = df.sparkSession
    sort_key = F.col(_SORT_KEY)
    shares = shares or _default_slice_count(spark)
    min_rows = min_rows or SLICE_ROWS.of(spark)
    keyed_df = df.withColumn(
        _SORT_KEY, F.struct(key_hash(keys).alias("key_hash"), *order_by)
    )

    # Sample for the smallest slice size, estimate the row count, then downsample to match it.
    rate = min(1, SAMPLES_PER_SLICE / min_rows)
    samples, (sample_count,) = materialize_with_metrics(
        keyed_df.select(sort_key).filter(_is_sampled(rate)), F.count("*")
    )
    estimated_rows = sample_count / rate
    slice_rows = math.ceil(
        max(
            min_rows,
            estimated_rows / MAX_TARGET_SLICES,
            min(max_rows, estimated_rows / shares),
        )
    )
    boundaries = (
        _compute_slice_boundaries(samples, slice_rows)
        if estimated_rows > slice_rows
        else []
    )
    if not boundaries:
        return None
    is_hot = has_key_hash(keys, {hash_value for hash_value, _ in boundaries})
    return Slices(
        _assign_slice_numbers(
            keyed_df, is_hot, [key_json for _, key_json in boundaries]
        ),
        is_hot,
        len(boundaries) + 1,
    )


def _is_sampled(rate: float) -> Column:
    return unit_hash(_SORT_KEY) < rate


def _compute_slice_boundaries(
    samples: DataFrame, slice_rows: int
) -> list[tuple[int, str]]:
    """Return the (key hash, JSON sort key) boundary after each full slice, in ascending order."""
    sort_key = F.col(_SORT_KEY)
    spacing = min(SAMPLES_PER_SLICE, slice_rows)
    rank = F.row_number().over(
        Window.partitionBy(sort_key["key_hash"]).orderBy(sort_key)
    )
    boundaries = (
        samples.filter(_is_sampled(spacing / slice_rows))
        .withColumn("rank", rank)
        .filter(F.col("rank") % spacing == 0)
        .select(
            sort_key["key_hash"], "rank", F.to_json(sort_key, _LOSSLESS_JSON_OPTIONS)
        )
    )
    return [
        (hash_value, key_json)
        for hash_value, _, key_json in sorted(boundaries.collect())
    ]


def _assign_slice_numbers(
    df: DataFrame, is_hot: Column, boundaries: list[str]
) -> DataFrame:
    """Assign slice numbers by binary search, using one projection per level to enable codegen."""
    boundaries_type = ArrayType(df.schema[_SORT_KEY].dataType)
    slice_number = F.col(SLICE)
    df = df.withColumn(SLICE, F.when(is_hot, 0))
    for height in reversed(range(len(boundaries).bit_length())):
        level_json = F.lit(
            f"[{','.join(boundaries[(1 << height) - 1 :: 2 << height])}]"
        )
        go_right = F.get(
            F.from_json(level_json, boundaries_type, _LOSSLESS_JSON_OPTIONS),
            slice_number,
        ) <= F.col(_SORT_KEY)
        df = df.withColumn(SLICE, 2 * slice_number + F.when(go_right, 1).otherwise(0))
    return with_columns_no_pushdown(df.drop(_SORT_KEY), {SLICE: slice_number})
