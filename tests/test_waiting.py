"""Test each execution strategy of the waiting rule against a Python reference implementation."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from spokeflow.functions.times import to_micros
from spokeflow.operators.waiting import (
    COMPLETES,
    IGNORED,
    REPLACES,
    WAITS,
    apply_waiting_rule,
)
from spokeflow.runtime.session import configured
from spokeflow.runtime.settings import (
    BROADCAST_BYTES,
    FOLD_THRESHOLD_ROWS,
    MAX_IN_LIST_KEYS,
    SLICE_ROWS,
)
from tests.compare import assert_rows
from tests.rows import at, table

MAX_WAIT = timedelta(minutes=60)
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}

SETTINGS_BY_STRATEGY = {
    "windows only": {FOLD_THRESHOLD_ROWS.key: 10**9},
    "crowded keys in one piece": {FOLD_THRESHOLD_ROWS.key: 8, **SMALL_BATCH_SETTINGS},
    "hot keys in slices": {
        FOLD_THRESHOLD_ROWS.key: 8,
        SLICE_ROWS.key: 30,
        **SMALL_BATCH_SETTINGS,
    },
    "too many crowded keys to list": {
        FOLD_THRESHOLD_ROWS.key: 1,
        MAX_IN_LIST_KEYS.key: 3,
        SLICE_ROWS.key: 100,
    },
    "too many to broadcast": {
        FOLD_THRESHOLD_ROWS.key: 4,
        MAX_IN_LIST_KEYS.key: 3,
        BROADCAST_BYTES.key: 0,
    },
}


def arrivals() -> list[tuple]:
    """Generate rows for many low-volume keys and four hot keys.

    The hot keys cover mixed sides, long same-side runs, a single side and out-of-order timestamps.
    """
    rng, rows = Random(5), []
    for seq in range(2500):
        key = rng.choice(
            ["mixed", "runs", "one side", "wild clock", f"small {seq // 20}"]
        )
        side_by_key = {"runs": seq // 400 % 2 == 0, "one side": False}
        minute = seq // 3 + (rng.randrange(-200, 200) if key == "wild clock" else 0)
        rows.append((key, seq, at(minute), side_by_key.get(key, rng.random() < 0.5)))
    return rows


def reference_steps(rows: list[tuple]) -> list[tuple]:
    pending_by_key = {}
    steps = []
    last_seq_by_key = {key: seq for key, seq, _, _ in rows}
    for key, seq, arrived_at, side in rows:
        pending_seq, pending_since, pending_side = pending_by_key.get(
            key, (None, None, None)
        )
        if pending_seq is None or arrived_at - pending_since >= MAX_WAIT:
            outcome, pending_by_key[key] = WAITS if pending_seq is None else REPLACES, (
                seq,
                arrived_at,
                side,
            )
        elif side == pending_side:
            outcome = IGNORED
        else:
            outcome = COMPLETES
            del pending_by_key[key]
        steps.append((key, seq, pending_seq, outcome, seq == last_seq_by_key[key]))
    return steps


@pytest.mark.parametrize("path", SETTINGS_BY_STRATEGY)
def test_each_strategy_matches_reference(spark, path):
    rows = arrivals()
    shuffled = Random(0).sample(rows, len(rows))
    input_df = table(
        spark, "name string, seq bigint, arrived_at timestamp, is_end boolean", shuffled
    )
    with configured(spark, SETTINGS_BY_STRATEGY[path]):
        steps_df = apply_waiting_rule(
            input_df, ["name"], F.col("is_end"), to_micros(MAX_WAIT)
        )
        actual_df = steps_df.selectExpr(
            "name", "own.seq", "holder.seq AS held", "outcome", "is_last"
        )
        assert_rows(actual_df, reference_steps(rows))
