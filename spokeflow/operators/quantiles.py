"""Exact percentiles per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.columns import alias_columns
from spokeflow.operators.ordered import with_window_measures, key_total, running_sum
from spokeflow.runtime.workspace import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per key with ``value_count`` and each named percentile of ``value_col``.

    Uses the nearest-rank method: percentile p of n values has rank ceil(p * n / 100), so 50 gives
    the lower median. Spark's built-in exact percentile holds all of a key's values in memory; this
    counts equal values before the shuffle and computes the cumulative counts in slices.
    """
    histogram = materialize(df.groupBy(*keys, value_col).count())
    cumulative_counts = with_window_measures(
        histogram,
        keys,
        [value_col],
        reached=running_sum("count"),
        value_count=key_total("count"),
    )
    percentile_exprs = {
        name: F.min(
            F.when(
                F.col("reached") * 100 >= F.col("value_count") * percentile,
                F.col(value_col),
            )
        )
        for name, percentile in percentiles.items()
    }
    return cumulative_counts.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"), *alias_columns(percentile_exprs)
    )
