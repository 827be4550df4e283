"""Tests comparing each event-time interval join strategy with a nested-loop reference."""

from datetime import timedelta
from itertools import product
from random import Random

import pytest

from spokeflow.runtime.session import configured
from spokeflow.runtime.settings import (
    BROADCAST_BYTES,
    FOLD_THRESHOLD_ROWS,
    MAX_IN_LIST_KEYS,
    SLICE_ROWS,
)
from spokeflow.streaming.rides import interval_pairs
from tests.compare import assert_rows
from tests.rows import at, table

SCHEMA = "ride_id string, seq bigint, station_id string, event_instant timestamp, is_new boolean"

SETTINGS_BY_STRATEGY = {
    "by ride only": {FOLD_THRESHOLD_ROWS.key: 10**9},
    "crowded rides by day": {FOLD_THRESHOLD_ROWS.key: 4},
    "crowded days in lanes": {FOLD_THRESHOLD_ROWS.key: 4, SLICE_ROWS.key: 30},
    "too many crowded rides to list": {
        FOLD_THRESHOLD_ROWS.key: 4,
        MAX_IN_LIST_KEYS.key: 1,
    },
    "too many to broadcast": {
        FOLD_THRESHOLD_ROWS.key: 4,
        MAX_IN_LIST_KEYS.key: 1,
        BROADCAST_BYTES.key: 0,
    },
}


def halves(seqs: range) -> list[tuple]:
    """Generate events near the 24-hour join bounds, with duplicates and rare, hot and null keys."""
    rng, rows = Random(seqs.start), []
    for seq in seqs:
        ride_id = rng.choice(["crowded", None, *2 * [f"small {seq // 8}"]])
        minute = rng.choice([-1, 0, 1, 1439, 1440, 1441, 2880])
        rows.append(
            (ride_id, seq, rng.choice(["A", "B", None]), at(minute), rng.random() < 0.5)
        )
    return rows + rows[:10]


def reference_pairs(starts: list[tuple], ends: list[tuple]) -> list[tuple]:
    pairs = []
    for start, end in product(starts, ends):
        ride_id, start_seq, origin, started_at, is_new_start = start
        end_ride_id, end_seq, destination, ended_at, is_new_end = end
        seconds = (ended_at - started_at) // timedelta(seconds=1)
        if (
            ride_id
            and ride_id == end_ride_id
            and (is_new_start or is_new_end)
            and 0 <= seconds <= 86_400
        ):
            pairs.append((start_seq, end_seq, ride_id, origin, destination, seconds))
    return pairs


@pytest.mark.parametrize("path", SETTINGS_BY_STRATEGY)
def test_each_join_strategy_matches_reference(spark, path):
    starts = halves(range(0, 400, 2))
    ends = halves(range(1, 400, 2))
    with configured(spark, SETTINGS_BY_STRATEGY[path]):
        pairs_df = interval_pairs(
            table(spark, SCHEMA, starts), table(spark, SCHEMA, ends)
        )
    assert_rows(pairs_df, reference_pairs(starts, ends))


def test_returns_no_pairs_when_either_side_is_empty(spark):
    events_df = table(spark, SCHEMA, halves(range(20)))
    empty_df = table(spark, SCHEMA, [])
    assert_rows(interval_pairs(events_df, empty_df), [])
    assert_rows(interval_pairs(empty_df, events_df), [])


def test_start_events_are_not_exploded_without_hot_keys(spark, capsys):
    starts_df, ends_df = (
        table(spark, SCHEMA, halves(range(first_seq, 40, 2))) for first_seq in (0, 1)
    )
    interval_pairs(starts_df, ends_df).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Generate" not in plan
