"""Skew-resistant window functions that avoid processing a hot key in a single task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokeflow.functions.numbers import or_zero
from spokeflow.operators.columns import alias_columns
from spokeflow.operators.hot_keys import SLICE, Slices, slice_hot_keys
from spokeflow.runtime.settings import SLICE_ROWS, get_shuffle_partitions

# Row count at which a global window (no partition keys) is split into slices.
UNSLICED_TABLE_ROWS = 1_000

_SLICE_KEY = "_slice_key"
_CARRIED = "_carried"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into a per-slice result and a carryover from other slices.

    ``within`` evaluates the function inside a slice. ``summary`` aggregates a slice to one value,
    given its row ordering. ``across`` derives each slice's carryover from the summaries of its key,
    and ``combine`` merges that carryover with the per-slice result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_carry(own: Column, carried: Column) -> Column:
    return own + or_zero(carried)


def running_sum(value: Column | str) -> WindowMeasure:
    """Compute the cumulative sum of a non-null column, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_running_frame(window)),
        summary=lambda order: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=_add_carry,
    )


def running_count() -> WindowMeasure:
    """Compute the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> WindowMeasure:
    """Compute the cumulative maximum, including the current row."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_running_frame(window)),
        summary=lambda order: F.max(value),
        across=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def preceding_max(value: Column | str) -> WindowMeasure:
    """Compute the cumulative maximum, excluding the current row."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda order: F.max(value),
        across=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def previous_value(value: Column | str) -> WindowMeasure:
    """Lag a non-null column by one row. The result is null for the first row of each key."""
    return WindowMeasure(
        within=lambda window: F.lag(value).over(window),
        summary=lambda order: F.max_by(value, order),
        across=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def key_total(value: Column | str) -> WindowMeasure:
    """Compute the sum of a non-null column over all rows of each key."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda order: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window))
        - summary,
        combine=_add_carry,
    )


def _slice_if_skewed(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Slices | None:
    if keys:
        return slice_hot_keys(df, keys, order)
    # A global window uses one slice per partition, so the output is sorted across partitions.
    num_partitions = max(2, get_shuffle_partitions(df.sparkSession))
    min_rows = min(UNSLICED_TABLE_ROWS, SLICE_ROWS.of(df.sparkSession))
    return slice_hot_keys(df, keys, order, shares=num_partitions, min_rows=min_rows)


def with_window_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add the measures, partitioned by ``keys`` and sorted by ascending ``order`` (no ties allowed).

    Uses a plain window if there are no hot keys. Otherwise, hot keys are split into slices that are
    windowed in parallel, and one summary row per slice propagates values between slices. Either
    way, the rows are shuffled once. The key columns are scanned up to three times, so cache or
    materialize the input if they are expensive to compute.

    If ``keys`` is empty, the window spans the whole table and the result is sorted by ``order``.
    """
    slices = _slice_if_skewed(df, keys, order)
    if slices is None:
        return _apply_plain_window(df, keys, order, measures)

    sliced_df = (
        slices.rows if keys else slices.rows.repartitionById(slices.count, SLICE)
    )
    windowed_df = _apply_plain_window(sliced_df, [*keys, SLICE], order, measures)
    # Safe to broadcast: one row per slice, which scales with shuffle partitions, not data volume.
    carryovers = F.broadcast(
        _carried(slices.rows.filter(slices.is_hot), keys, order, measures)
    )
    combined_exprs = {
        name: measure.combine(F.col(name), F.col(_CARRIED)[name])
        for name, measure in measures.items()
    }
    return (
        windowed_df.join(
            carryovers, F.struct(*keys, SLICE) == F.col(_SLICE_KEY), "left"
        )
        .withColumns(combined_exprs)
        .drop(SLICE, _SLICE_KEY, _CARRIED)
    )


def _apply_plain_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _carried(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    summary_exprs = {
        name: measure.summary(F.struct(*order)) for name, measure in measures.items()
    }
    window = Window.partitionBy(*keys).orderBy(SLICE)
    carryover_exprs = {
        name: measure.across(F.col(name), window) for name, measure in measures.items()
    }
    slice_summaries = sliced_df.groupBy(*keys, SLICE).agg(*alias_columns(summary_exprs))
    return slice_summaries.select(
        F.struct(*keys, SLICE).alias(_SLICE_KEY),
        F.struct(*alias_columns(carryover_exprs)).alias(_CARRIED),
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the group limit in each task before the shuffle, so hot keys need no slicing.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)
