"""Join helpers that choose a strategy based on measured data size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.numbers import or_zero
from spokeflow.operators.hot_keys import find_hot_keys, key_hash
from spokeflow.runtime.settings import BROADCAST_BYTES
from spokeflow.runtime.workspace import materialize_with_metrics

# Memory overhead of a broadcast hash table, excluding the values themselves.
BYTES_PER_ROW = 32
BYTES_PER_COLUMN = 16


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its estimated broadcast size in bytes."""
    row_bytes = F.lit(BYTES_PER_ROW + BYTES_PER_COLUMN * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += or_zero(F.octet_length(F.col(name).cast("string")))
    df, (size_bytes,) = materialize_with_metrics(df, or_zero(F.sum(row_bytes)))
    return df, size_bytes


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one row per join key.

    A small lookup table is broadcast in full. For a larger one, only the rows matching hot keys are
    broadcast (few by construction), and the remaining fact rows use a sort-merge join.
    """
    keys = list(keys)
    lookup_df, size_bytes = materialize_with_size(lookup_df)
    if size_bytes <= BROADCAST_BYTES.of(lookup_df.sparkSession):
        return fact_df.join(F.broadcast(lookup_df), keys, how)
    is_hot = find_hot_keys(fact_df, keys)
    if is_hot is None:
        return fact_df.join(lookup_df.hint("merge"), keys, how)
    hot_joined_df = fact_df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), keys, how
    )
    return hot_joined_df.unionByName(
        fact_df.filter(~is_hot).join(lookup_df.hint("merge"), keys, how)
    )


def prefilter_by_keys(
    state_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the state rows matching the batch's keys, without shuffling the state.

    This limits a small batch to the relevant part of a large state table. Keys are hashed into only
    as many buckets as can be broadcast, so a larger batch just raises the false positive rate.
    """
    num_buckets = BROADCAST_BYTES.of(batch_df.sparkSession) // (
        BYTES_PER_ROW + BYTES_PER_COLUMN
    )
    bucket = F.pmod(key_hash(keys), F.lit(max(1, num_buckets)))
    batch_buckets = batch_df.select(bucket.alias("_bucket")).distinct()
    return state_df.join(
        F.broadcast(batch_buckets), bucket == F.col("_bucket"), "left_semi"
    )
