"""Parallel implementation of the waiting rule for hot keys.

The rule is sequential, but the only state passed from one range of a key's rows to the next is the
pending row. A hot key is therefore split into slices by ``seq`` and processed in three steps:

1. Each slice computes, in parallel, its final pending row for any pending row it could inherit.
   This depends only on the inherited row's side and deadline, and is stored as a table of *cases*.
2. One task per key propagates the state across slices, reading a few cases per slice and no rows.
3. Each slice scans its rows, again in parallel, starting from the pending row it actually inherits.

A slice whose rows are all on one side has a case for nearly every row, since any of them may be the
first to pass the deadline. These cases are initially excluded from step 2. When it needs one, it
records the deadline, continues with an estimate, and is rerun with the cases near that deadline
until no estimates remain.
"""

import sys
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from spokeflow.operators.hot_keys import SLICE, slice_hot_keys
from spokeflow.operators.ordered import top_per_key
from spokeflow.runtime.settings import SLICE_ROWS
from spokeflow.runtime.workspace import materialize, materialize_with_metrics

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Step 1 holds a whole slice in memory, so add more slices rather than exceed this size.
MAX_SLICE_ROWS = 1_000_000

# Step 2 always reads OUTER_CASES at each end of a slice, plus NEARBY_CASES per unresolved deadline.
OUTER_CASES = 3
NEARBY_CASES = 500

_SLICE_GROUP_KEYS = ["key", SLICE]
_EARLIEST, _LATEST = -(1 << 63), (1 << 63) - 1
_NOBODY, _SAME_HOLDER = -1, -2

# A pending row on `side` with a deadline in [`earliest`, `latest`] stays or is replaced by `next_*`.
_CASE_SCHEMA = pa.schema(
    {
        "side": pa.bool_(),
        "earliest": pa.int64(),
        "latest": pa.int64(),
        "stays": pa.bool_(),
        "next_seq": pa.int64(),
        "next_side": pa.bool_(),
        "next_deadline": pa.int64(),
        "is_outer": pa.bool_(),
    }
)
_CARRYOVER_SCHEMA = pa.schema(
    {
        SLICE: pa.int32(),
        "holder_seq": pa.int64(),
        "unmet_deadline": pa.int64(),
        "continues": pa.bool_(),
    }
)


def match_in_slices(df: DataFrame, keys: Sequence[str], timeout_us: int) -> DataFrame:
    """Add ``holder`` and ``is_last`` to a DataFrame with the key columns and the ``own`` struct."""
    df = df.select(
        F.struct(*keys).alias("key"),
        "own",
        "own.seq",
        "own.side",
        F.unix_micros("own.arrived_at").alias("time"),
        F.lit(False).alias("inherited"),
    )
    df, (row_count,) = materialize_with_metrics(df, F.count("*"))
    may_need_slicing = row_count > SLICE_ROWS.of(df.sparkSession)
    slices = (
        slice_hot_keys(df, ["key"], ["seq"], max_rows=MAX_SLICE_ROWS)
        if may_need_slicing
        else None
    )
    if slices is None:
        transitions = _sweep_slices(df.withColumn(SLICE, F.lit(0)), timeout_us)
    else:
        # Safe to broadcast: one row per slice, and the slice count is bounded at any data volume.
        carryovers = F.broadcast(
            _compute_carryovers(slices.rows.where(slices.is_hot), timeout_us)
        )
        inherited_keys = carryovers.select(
            *_SLICE_GROUP_KEYS, F.col("holder_seq").alias("seq")
        )
        inherited_df = df.join(inherited_keys, ["key", "seq"]).withColumn(
            "inherited", F.lit(True)
        )
        transitions = (
            _sweep_slices(slices.rows.unionByName(inherited_df), timeout_us)
            .join(carryovers, _SLICE_GROUP_KEYS, "left")
            .withColumn(
                "is_last", F.col("is_last") & ~F.col("continues").eqNullSafe(True)
            )
        )
    return transitions.select("key.*", "own", "holder", "is_last")


def _extend_schema(
    df: DataFrame, columns: Sequence[str], extra_fields: pa.Schema
) -> StructType:
    return StructType([*df.select(*columns).schema, *from_arrow_schema(extra_fields)])


def _compute_carryovers(sliced_df: DataFrame, timeout_us: int) -> DataFrame:
    """Return each slice's inherited ``holder_seq`` and whether its key ``continues`` after it."""
    cases = materialize(
        sliced_df.select(*_SLICE_GROUP_KEYS, "seq", "side", "time")
        .groupBy(*_SLICE_GROUP_KEYS)
        .applyInArrow(
            lambda table: _build_slice_cases(table, timeout_us),
            _extend_schema(sliced_df, _SLICE_GROUP_KEYS, _CASE_SCHEMA),
        )
    )
    selected_cases = cases.where("is_outer")
    while True:
        carryovers = selected_cases.groupBy("key").applyInArrow(
            lambda key_cases: _propagate_pending_state(key_cases, timeout_us),
            _extend_schema(sliced_df, ["key"], _CARRYOVER_SCHEMA),
        )
        carryovers, (num_unresolved,) = materialize_with_metrics(
            carryovers, F.count("unmet_deadline")
        )
        if not num_unresolved:
            return carryovers
        unresolved_df = carryovers.select(*_SLICE_GROUP_KEYS, "unmet_deadline").dropna(
            subset="unmet_deadline"
        )
        candidate_cases = cases.join(
            F.broadcast(unresolved_df), _SLICE_GROUP_KEYS
        ).where("latest >= unmet_deadline")
        nearby_cases = top_per_key(
            candidate_cases,
            [*_SLICE_GROUP_KEYS, "side"],
            [F.asc("latest")],
            NEARBY_CASES,
            "rank",
        )
        selected_cases = materialize(
            selected_cases.unionByName(nearby_cases.select(*cases.columns))
        )


def _sweep_slices(sliced_df: DataFrame, timeout_us: int) -> DataFrame:
    schema = StructType([*sliced_df.select(*_SLICE_GROUP_KEYS, "own").schema])
    schema.add("holder", schema["own"].dataType).add("is_last", "boolean")
    window = Window.partitionBy(*_SLICE_GROUP_KEYS).orderBy("seq")
    adjacent_seqs = {"is_first": F.lag("seq"), "is_last": F.lead("seq")}
    flagged_df = sliced_df.withColumns(
        {name: seq.over(window).isNull() for name, seq in adjacent_seqs.items()}
    )
    flagged_df = flagged_df.sortWithinPartitions(*_SLICE_GROUP_KEYS, "seq")
    return flagged_df.mapInArrow(lambda batches: _sweep(batches, timeout_us), schema)


def _with_group_columns(
    result: pa.Table, group: pa.Table, columns: Sequence[str]
) -> pa.Table:
    """Prepend the group's values for ``columns`` to every row of ``result``."""
    group_keys = group.select(columns).take(np.zeros(result.num_rows, int))
    return pa.table(
        [*group_keys.columns, *result.columns], [*columns, *result.column_names]
    )


def _sweep(
    batches: Iterator[pa.RecordBatch], timeout_us: int
) -> Iterator[pa.RecordBatch]:
    """Step 3: scan a partition's slices. An inherited pending row sorts first and is not emitted."""
    carried_row = None
    deadline = _EARLIEST
    pending_side = False
    for batch in batches:
        # Index 0 is the pending row carried over from the previous batch, if any.
        candidates = pa.concat_arrays(
            [carried_row or pa.nulls(1, batch["own"].type), batch["own"]]
        )
        pending_indices, pending_idx = [], 0
        events = zip(*_columns_to_lists(batch, "is_first", "time", "side"))
        for index, (is_first, time, side) in enumerate(events, 1):
            if is_first:
                pending_idx = None
            pending_indices.append(pending_idx)
            if pending_idx is None or time >= deadline:
                pending_idx = index
                deadline = time + timeout_us
                pending_side = side
            elif side != pending_side:
                pending_idx, deadline = None, _EARLIEST
        pending_rows = candidates.take(
            pa.array([*pending_indices, pending_idx], pa.int64())
        )
        transitions = batch.select([*_SLICE_GROUP_KEYS, "own"]).append_column(
            "holder", pending_rows[:-1]
        )
        yield transitions.append_column("is_last", batch["is_last"]).filter(
            pc.invert(batch["inherited"])
        )
        carried_row = pending_rows[-1:]


def _columns_to_lists(table: pa.Table | pa.RecordBatch, *columns: str) -> list[list]:
    return [table[name].to_numpy(zero_copy_only=False).tolist() for name in columns]


def _final_pending_indices(
    times: list[int], sides: list[bool], timeout_us: int
) -> list[int]:
    """For each row, return the index of the slice's final pending row if that row becomes pending."""
    final_pending = [_NOBODY] * (len(times) + 1)
    opposite_idx = len(times)
    # Monotonic stack of later same-side rows that set a new maximum time, farthest first.
    stack: list[int] = []
    for index in reversed(range(len(times))):
        if index + 1 < len(times) and sides[index] != sides[index + 1]:
            opposite_idx, stack = index + 1, []
        deadline = times[index] + timeout_us
        if num_past_deadline := bisect_right(stack, -deadline, key=lambda i: -times[i]):
            final_pending[index] = final_pending[stack[num_past_deadline - 1]]
        elif opposite_idx == len(times):
            final_pending[index] = index
        else:
            final_pending[index] = final_pending[
                opposite_idx if times[opposite_idx] >= deadline else opposite_idx + 1
            ]
        while stack and times[stack[-1]] <= times[index]:
            stack.pop()
        stack.append(index)
    return final_pending


def _build_slice_cases(table: pa.Table, timeout_us: int) -> pa.Table:
    """Step 1: build one slice's cases for an inherited pending row on either side."""
    table = table.sort_by("seq")
    final_pending = np.array(
        _final_pending_indices(*_columns_to_lists(table, "time", "side"), timeout_us)
    )
    cases = [
        _build_side_cases(table, final_pending, side, timeout_us)
        for side in (False, True)
    ]
    return _with_group_columns(pa.concat_tables(cases), table, _SLICE_GROUP_KEYS)


def _build_side_cases(
    table: pa.Table, final_pending: np.ndarray, side: bool, timeout_us: int
) -> pa.Table:
    """Build the cases for an inherited pending row on ``side``.

    The first row at or past its deadline replaces it, unless an opposite-side row matches it first.
    """
    seqs, times, sides = (table[name].to_numpy() for name in ("seq", "time", "side"))
    opposite_indices = np.flatnonzero(sides != side)
    prefix_len = opposite_indices[0] + 1 if len(opposite_indices) else len(times)
    latest, expiry_indices = np.unique(
        np.maximum.accumulate(times[:prefix_len]), return_index=True
    )
    latest = np.append(latest, _LATEST)
    next_pending = np.append(
        final_pending[expiry_indices],
        final_pending[prefix_len] if len(opposite_indices) else _SAME_HOLDER,
    )

    # Merge adjacent deadline ranges with the same final pending row into one case.
    is_case_end = np.append(next_pending[1:] != next_pending[:-1], True)
    latest = latest[is_case_end]
    next_pending = next_pending[is_case_end]
    row_indices = next_pending.clip(min=0)
    rank = np.arange(len(next_pending))
    cases = {
        "side": np.full(len(next_pending), side),
        "earliest": np.append(_EARLIEST, latest[:-1] + 1),
        "latest": latest,
        "stays": next_pending == _SAME_HOLDER,
        "next_seq": pa.array(seqs[row_indices], mask=next_pending < 0),
        "next_side": sides[row_indices],
        # Represent the empty state as a pending row that has already expired.
        "next_deadline": np.where(
            next_pending < 0, _EARLIEST, times[row_indices] + timeout_us
        ),
        "is_outer": np.minimum(rank, rank[::-1]) < OUTER_CASES,
    }
    return pa.table(cases, _CASE_SCHEMA)


def _propagate_pending_state(key_cases: pa.Table, timeout_us: int) -> pa.Table:
    """Step 2: propagate one key's pending row across its slices."""
    carryovers = []
    seq, side, deadline = None, False, _EARLIEST
    sorted_cases = key_cases.drop_columns("key").sort_by(SLICE).to_pylist()
    for slice_id, cases in groupby(sorted_cases, itemgetter(SLICE)):
        carryovers.append({SLICE: slice_id, "holder_seq": seq, "continues": True})
        for case in cases:
            if case["side"] == side and case["earliest"] <= deadline <= case["latest"]:
                if not case["stays"]:
                    seq = case["next_seq"]
                    side = case["next_side"]
                    deadline = case["next_deadline"]
                break
        else:
            carryovers[-1]["unmet_deadline"] = deadline
            deadline += timeout_us
    carryovers[-1]["continues"] = False
    return _with_group_columns(
        pa.Table.from_pylist(carryovers, _CARRYOVER_SCHEMA), key_cases, ["key"]
    )
