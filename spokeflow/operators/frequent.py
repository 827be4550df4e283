"""Heavy-hitter detection in bounded memory using mergeable Misra-Gries summaries."""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.runtime.workspace import materialize_with_metrics

# Lets executors run the functions below without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], support: float, error: float
) -> DataFrame:
    """Return keys found in at least a ``support`` fraction of rows, with a count ``estimate``.

    Regardless of row order and partitioning, estimates never overcount, and undercount by less than
    ``error`` times the total row count. No key below ``support - error`` is therefore returned.
    Each task stores and shuffles only ``1 / error`` counters. Keys must not be null.
    """
    keys, max_counters = list(keys), math.ceil(1 / error)
    unit_counts = df.select(*keys, F.lit(1).cast("long").alias("estimate"))
    summaries = unit_counts.mapInArrow(
        lambda batches: _summarize_partition(batches, keys, max_counters),
        unit_counts.schema.toNullable(),
    )
    is_sentinel = F.col(keys[0]).isNull()
    merged, (total_count, discarded_count) = materialize_with_metrics(
        summaries.groupBy(*keys).agg(F.sum("estimate").alias("estimate")),
        F.sum("estimate"),
        F.sum(F.when(is_sentinel, F.col("estimate"))),
    )
    # Whenever a key is decremented, at least `max_counters` other keys are decremented too.
    max_undercount = (discarded_count or 0) // (max_counters + 1)
    threshold = math.ceil(round((total_count or 0) * support, 6)) - max_undercount
    return merged.filter(~is_sentinel & (F.col("estimate") >= threshold))


def _summarize_partition(
    batches: Iterator[pa.RecordBatch], keys: list[str], max_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counters, then a null-key sentinel row with the total discarded count."""
    summary, row_count = None, 0
    for batch in batches:
        row_count += batch.num_rows
        table = pa.table(batch.columns, batch.schema.names)
        table = table if summary is None else pa.concat_tables([summary, table])
        aggregated = table.group_by(keys, use_threads=False).aggregate(
            [("estimate", "sum")]
        )
        counts = aggregated["estimate_sum"].to_numpy()
        if len(counts) > max_counters:
            counts = counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
        summary = (
            aggregated.select(keys)
            .append_column("estimate", pa.array(counts))
            .filter(counts > 0)
        )
    if summary is not None:
        yield from summary.to_batches()
        discarded_count = row_count - int(summary["estimate"].to_numpy().sum())
        yield pa.RecordBatch.from_pylist(
            [{"estimate": discarded_count}], summary.schema
        )
