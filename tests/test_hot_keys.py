"""Tests that windows, joins and percentiles stay exact and balanced under key skew."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokeflow.operators import ordered
from spokeflow.operators.frequent import find_frequent_keys
from spokeflow.operators.hot_keys import SLICE, find_hot_keys, slice_hot_keys
from spokeflow.operators.joins import lookup_join, prefilter_by_keys
from spokeflow.operators.quantiles import exact_percentiles
from spokeflow.runtime.session import configured
from tests.compare import assert_rows, to_sorted_rows
from tests.rows import at, table


@pytest.fixture(scope="module")
def values():
    rng = Random(2)
    return [
        (rng.choice(["hot", None, f"key {i % 40}"]), at(i / 6e7), rng.randrange(-9, 99))
        for i in rng.sample(range(3000), 3000)
    ]


@pytest.fixture(scope="module")
def rows(spark, values):
    return table(spark, "key string, at timestamp, value bigint", values)


@pytest.mark.parametrize("keys", [["key"], []])
def test_measures_match_native_window_functions(rows, either_limits, keys):
    window = Window.partitionBy(*keys).orderBy("at")
    expected_df = rows.select(
        "*",
        F.count("*").over(window).alias("place"),
        F.sum("value").over(window).alias("sum"),
        F.max("value").over(window).alias("record"),
        F.max("value")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("to_beat"),
        F.lag("value").over(window).alias("before"),
        F.sum("value").over(Window.partitionBy(*keys)).alias("total"),
    )
    actual_df = ordered.with_window_measures(
        rows,
        keys,
        ["at"],
        place=ordered.running_count(),
        sum=ordered.running_sum("value"),
        record=ordered.running_max("value"),
        to_beat=ordered.preceding_max("value"),
        before=ordered.previous_value("value"),
        total=ordered.key_total("value"),
    )
    assert_rows(actual_df, to_sorted_rows(expected_df))


def test_detects_hot_keys(rows, tiny_limits):
    hot_df = rows.filter(find_hot_keys(rows, ["key"]))
    assert_rows(hot_df.select("key").distinct(), [("hot",), (None,)])


def test_hot_key_slices_are_balanced_at_microsecond_resolution(rows, values):
    slices = slice_hot_keys(rows, ["key"], ["at"], shares=20, min_rows=100)
    sizes = to_sorted_rows(slices.rows.groupBy("key", SLICE).count())
    assert {key for key, slice_id, _ in sizes if slice_id is not None} == {"hot", None}
    assert max(size for _, _, size in sizes) <= 2 * len(values) / 20
    assert max(slice_id or 0 for _, slice_id, _ in sizes) < slices.count


def test_small_tables_have_no_hot_keys(rows):
    assert (
        find_hot_keys(rows, ["key"]) is None
        and slice_hot_keys(rows, ["key"], ["at"]) is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_native_join(spark, rows, either_limits, how):
    lookup_df = table(
        spark, "key string, label int", [("hot", 1), ("key 3", 2), ("unused", 3)]
    )
    assert_rows(
        lookup_join(rows, lookup_df, ["key"], how),
        to_sorted_rows(rows.join(lookup_df, "key", how)),
    )


def test_prefilter_keeps_rows_matching_batch_keys(rows):
    batch_df = rows.filter("key = 'key 3'")
    assert_rows(
        prefilter_by_keys(rows, batch_df.limit(2), ["key"]), to_sorted_rows(batch_df)
    )


def test_exact_percentiles_use_nearest_rank(rows, values, either_limits):
    expected = []
    for key in {key for key, _, _ in values}:
        group = sorted(value for row_key, _, value in values if row_key == key)
        expected.append(
            (key, len(group), *(group[-(-p * len(group) // 100) - 1] for p in (50, 99)))
        )
    assert_rows(
        exact_percentiles(rows, ["key"], "value", {"p50": 50, "p99": 99}), expected
    )


@pytest.mark.parametrize("arrange", [sorted, list], ids=["sorted", "mixed"])
def test_frequent_keys_meet_error_bounds_when_counter_capacity_is_exceeded(
    spark, arrange
):
    rng, support, error = Random(3), 0.03, 0.01
    keys = arrange(int(rng.paretovariate(0.3)) for _ in range(8000))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        df = table(spark, "key string", [(str(key),) for key in keys]).coalesce(2)
        estimates = dict(
            to_sorted_rows(find_frequent_keys(df, ["key"], support, error))
        )
    counts = Counter(map(str, keys))
    assert {
        key for key, count in counts.items() if count >= support * len(keys)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert counts[key] >= (support - error) * len(keys)
        assert 0 <= counts[key] - estimate <= error * len(keys)
