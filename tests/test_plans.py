"""Regression tests for the physical plan properties that let the core queries scale."""

import re
from pathlib import Path

import pytest

from spokeflow.catalog import all_queries
from spokeflow.core.views import with_score
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.spread import repartition_if_needed
from spokeflow.plans import lookups, rides, station_activity
from spokeflow.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_station_state_prunes_and_preaggregates_before_one_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(station_activity.station_state(spark, sample_dir))
    assert count_shuffles(plan) == 1 and "partial_max_by" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 5
    assert re.search(r"PushedFilters: .*Not\(EqualTo\(station_id,\)\)", plan)


def test_ride_pairs_uses_one_shuffle_and_no_python_udfs(spark, sample_dir, plan_of):
    plan = plan_of(rides.ride_pairs(spark, sample_dir))
    assert count_shuffles(plan) == 1 and plan.count("RLIKE") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_lookup_predicate_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    views_df = with_score(read_table(spark, sample_dir, "saved_views"))
    assert "EqualTo(station_id,A)" in plan_of(
        lookups.look_up(views_df, "trip-stats", "A")
    )


def test_table_over_threshold_is_not_broadcast(spark, tiny_limits, plan_of):
    assert "Broadcast" not in plan_of(
        lookup_join(spark.range(5), spark.range(5), ["id"])
    )


def test_repartitions_only_underpartitioned_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(99, numPartitions=cores)
    single_partition_df = spark.range(99, numPartitions=1)
    assert repartition_if_needed(partitioned_df, "id") is partitioned_df
    assert (
        repartition_if_needed(single_partition_df, "id").rdd.getNumPartitions() > 1
    ) == (cores > 2)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(
        all_queries()
    )
