"""Tests for the error bounds of sketches, samples and models, and for target leakage."""

from bisect import bisect_left, bisect_right
from datetime import UTC
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeflow.core.trips import read_trips, valid_trips
from spokeflow.functions.times import SECOND, shift_timestamp
from spokeflow.jobs import summaries
from spokeflow.models import station_models, trip_models
from spokeflow.models.features import DEFAULT_CUTOFF, starts_before
from spokeflow.plans import rides, trip_reports
from spokeflow.sources.tables import read_table
from tests.compare import assert_rows, to_sorted_rows, fetch_sql_rows
from tests.rows import START, at, event, make_df, trip

BEFORE_CUTOFF = "started_at < '2025-06-09'"


def with_later_trips_changed(trips_df, **overrides):
    is_before_cutoff = starts_before(DEFAULT_CUTOFF)
    return trips_df.withColumns(
        {
            name: F.when(is_before_cutoff, F.col(name)).otherwise(value)
            for name, value in overrides.items()
        }
    )


def test_distinct_ride_estimates_are_within_five_percent(spark, sample_dir):
    query = """
        SELECT station_id, date_trunc('week', arrived_at)::DATE AS week,
               count(*), count(DISTINCT ride_id)
        FROM valid_events GROUP BY CUBE (station_id, week)"""
    actual = to_sorted_rows(summaries.approx_distinct_rides(spark, sample_dir))
    expected = fetch_sql_rows(sample_dir, query)
    for (*fields, estimate), (*expected_fields, exact_count) in zip(
        actual, expected, strict=True
    ):
        assert fields == expected_fields and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_sketches_merge_across_loads_and_deduplicate_rides(spark, sample_dir, folder):
    def load_and_estimate(batch_df):
        sketches_df = summaries.load_ride_sketches(batch_df, folder).read(
            summaries.RIDE_SKETCHES
        )
        return to_sorted_rows(summaries.distinct_rides(sketches_df))

    events_df = read_table(spark, sample_dir, "ride_events")
    first = load_and_estimate(events_df)
    second = load_and_estimate(events_df.withColumn("seq", 2**60 - F.col("seq")))
    assert second == [
        (station, week, 2 * count, estimate) for station, week, count, estimate in first
    ]


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, sample_dir):
    query = """
        SELECT started_at::DATE, member_casual, list(duration_seconds ORDER BY duration_seconds)
        FROM valid_trips GROUP BY ALL"""
    groups = {
        (day, rider_type): values
        for day, rider_type, values in fetch_sql_rows(sample_dir, query)
    }
    actual = to_sorted_rows(trip_reports.approx_duration_quantiles(spark, sample_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for day, rider_type, count, *estimates in actual:
        values, margin = groups[day, rider_type], 0.005 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - margin <= quantile * count <= max_rank + margin
            )


def test_popular_routes(spark, sample_dir):
    query = """
        SELECT start_station_id, end_station_id, count(*) FROM valid_trips GROUP BY ALL
        HAVING count(*) >= 0.0005 * (SELECT count(*) FROM valid_trips)"""
    actual_df = trip_reports.approx_popular_routes(spark, sample_dir)
    assert_rows(actual_df, fetch_sql_rows(sample_dir, query))


def test_sample_keeps_all_events_for_ten_percent_of_rides(spark, sample_dir):
    columns = "seq, ride_id, event_type, station_id, event_time"
    events = fetch_sql_rows(
        sample_dir, f"SELECT {columns} FROM ride_events WHERE ride_id <> ''"
    )
    sample = to_sorted_rows(rides.sample_whole_rides(spark, sample_dir))
    sampled_ids = {row[1] for row in sample}
    ride_count = len({row[1] for row in events})
    assert abs(len(sampled_ids) - ride_count / 10) <= 1.5 * ride_count**0.5 + 1
    assert sample == [row for row in events if row[1] in sampled_ids]

    starts_df = read_table(spark, sample_dir, "ride_events").where(
        F.col("event_type") == START
    )
    expected = [row[:1] for row in sample if row[2] == START]
    assert_rows(rides.sample_rides(starts_df.repartition(3)).select("seq"), expected)


def test_duration_model_beats_median_baseline_without_leakage(spark, sample_dir):
    query = f"""
        SELECT median(duration_seconds) FILTER ({BEFORE_CUTOFF}), count(*) FILTER (NOT {BEFORE_CUTOFF})
        FROM valid_trips WHERE duration_seconds BETWEEN 60 AND 10800"""
    [(median, count)] = fetch_sql_rows(sample_dir, query)
    predictions = trip_models.trip_duration_model(spark, sample_dir).toPandas()
    mae = (
        (predictions.predicted_seconds - predictions.duration_seconds)
        .abs()
        .mean(skipna=False)
    )
    assert (
        len(predictions) == count
        and mae <= 0.6 * (predictions.duration_seconds - median).abs().mean()
    )

    overrides = {
        "duration_seconds": F.lit(99),
        "ended_at": shift_timestamp("started_at", 99 * SECOND),
    }
    masked_df = with_later_trips_changed(read_trips(spark, sample_dir), **overrides)
    masked_predictions = (
        trip_models.predict_durations(masked_df).toPandas().set_index("row_id")
    )
    assert np.allclose(
        masked_predictions.predicted_seconds[predictions.row_id],
        predictions.predicted_seconds,
    )


def test_rider_type_model_scores_casual_riders_higher_without_leakage(
    spark, sample_dir
):
    predictions = to_sorted_rows(trip_models.rider_type_model(spark, sample_dir))
    query = f"""
        SELECT row_id, CASE member_casual WHEN 'casual' THEN true WHEN 'member' THEN false END AS c
        FROM valid_trips WHERE c IS NULL OR NOT {BEFORE_CUTOFF}"""
    assert [row[:2] for row in predictions] == fetch_sql_rows(sample_dir, query)
    casual_scores, member_scores = (
        np.array([p for _, c, p in predictions if c is label])
        for label in (True, False)
    )
    assert (casual_scores[:, None] > member_scores).mean() >= 0.75

    masked_df = with_later_trips_changed(
        read_trips(spark, sample_dir), member_casual=F.lit("")
    )
    masked_predictions = to_sorted_rows(trip_models.predict_rider_types(masked_df))
    assert [row[2] for row in masked_predictions] == pytest.approx(
        [row[2] for row in predictions], abs=1e-6
    )


def test_destination_model_beats_popularity_baseline_without_leakage(spark, sample_dir):
    query = f"SELECT row_id, end_station_id FROM valid_trips WHERE NOT {BEFORE_CUTOFF}"
    labels = dict(fetch_sql_rows(sample_dir, query))
    query = f"""
        SELECT end_station_id FROM valid_trips WHERE {BEFORE_CUTOFF}
        GROUP BY 1 ORDER BY count(*) DESC LIMIT 5"""
    top_destinations = fetch_sql_rows(sample_dir, query)
    predictions = to_sorted_rows(trip_models.trip_destination_model(spark, sample_dir))
    assert (
        len({(row_id, station) for row_id, _, station in predictions})
        == len(predictions)
        == 5 * len(labels)
    )
    hits = sum(labels[row_id] == station for row_id, _, station in predictions)
    assert hits >= 1.3 * sum(
        (station,) in top_destinations for station in labels.values()
    )

    masked_df = with_later_trips_changed(
        read_trips(spark, sample_dir), end_station_id=F.lit("?")
    )
    assert_rows(trip_models.predict_destinations(masked_df), predictions)


@pytest.mark.parametrize(
    "history", [[], [trip("A", "B", -60)]], ids=["no trips", "one trip"]
)
def test_trip_models_handle_unseen_stations_with_minimal_history(spark, history):
    trips_df = valid_trips(
        make_df(spark, "trip_history", [*history, trip("new", "newer", row_id=7)])
    )
    cutoff = at(0).replace(tzinfo=UTC)
    assert_rows(trip_models.predict_durations(trips_df, cutoff), [(7, 600, 600.0)])
    [(_, _, probability)] = to_sorted_rows(
        trip_models.predict_rider_types(trips_df, cutoff)
    )
    assert 0 < probability <= 0.5
    assert_rows(
        trip_models.predict_destinations(trips_df, cutoff), [(7, 1, "B")] * len(history)
    )


def test_forecast_beats_constant_rate_baseline_without_leakage(spark, sample_dir):
    query = f"""
        SELECT start_station_id, count(*) / 504 FROM valid_trips
        WHERE started_at >= '2025-05-19' AND {BEFORE_CUTOFF} GROUP BY 1"""
    rates = dict(fetch_sql_rows(sample_dir, query))
    query = """
        SELECT start_station_id, date_trunc('hour', started_at), count(*)
        FROM valid_trips GROUP BY ALL"""
    counts = {
        (station, hour): count
        for station, hour, count in fetch_sql_rows(sample_dir, query)
    }
    forecast = to_sorted_rows(station_models.station_demand_forecast(spark, sample_dir))
    assert len(forecast) == 168 * len(rates)
    assert all(
        actual == counts.get((station, hour), 0)
        for station, hour, actual, _ in forecast
    )
    baseline_error = sum(
        (actual - rates[station]) ** 2 for station, _, actual, _ in forecast
    )
    assert (
        sum((actual - predicted) ** 2 for _, _, actual, predicted in forecast)
        <= 0.92 * baseline_error
    )

    train_df = read_trips(spark, sample_dir).where(starts_before(DEFAULT_CUTOFF))
    train_only_forecast_df = station_models.forecast_departures(train_df).drop(
        "departures"
    )
    assert_rows(
        train_only_forecast_df,
        [(station, hour, predicted) for station, hour, _, predicted in forecast],
    )


def test_station_clusters_are_compact_and_converged(spark, sample_dir):
    query = """
        SELECT start_station_id, list(hour(started_at) + if(isodow(started_at) > 5, 24, 0))
        FROM valid_trips GROUP BY 1 HAVING count(*) >= 20"""
    stations = fetch_sql_rows(sample_dir, query)
    actual = to_sorted_rows(station_models.station_usage_clusters(spark, sample_dir))
    assert [row[:2] for row in actual] == [
        (station, len(bins)) for station, bins in stations
    ]

    profiles = np.array(
        [np.bincount(bins, minlength=48) / len(bins) for _, bins in stations]
    )
    clusters = np.array([row[2] for row in actual])
    reported_distances = np.array([row[3] for row in actual])
    centers = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = np.linalg.norm(profiles[:, None] - centers, axis=2)
    assert all(distances.argmin(axis=1) == clusters)
    assert np.allclose(distances.min(axis=1), reported_distances)
    assert (reported_distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_detects_surge_and_outage_but_ignores_network_wide_low_demand(spark):
    rng, rows = Random(8), []
    for hour in range(10 * 24):
        for station in ["surging", "failing", *"abcdef"]:
            count = rng.randrange(2, 5) if hour // 24 != 3 else rng.randrange(2)
            if station == "surging" and hour in (30, 31):
                count = 30
            if station == "failing" and 200 <= hour < 212:
                count = 0
            rows += [
                event("ride", START, station, 60 * hour + minute)
                for minute in range(count)
            ]
    rows.append(event("reset clock", START, "a", 0, event_time="1970-01-01T00:00:00Z"))
    anomalies_df = station_models.find_anomalies(make_df(spark, "ride_events", rows))
    assert_rows(
        anomalies_df.select("station_id", "kind", "started_at", "ended_at", "events"),
        [
            ("surging", "surge", at(60 * 30), at(60 * 32), 60),
            ("failing", "outage", at(60 * 200), at(60 * 212), 0),
        ],
    )


def test_detects_permanent_station_outage_and_network_wide_outage(spark):
    rows = [
        event("ride", START, station, 60 * hour + minute)
        for hour in (*range(48), *range(72, 12 * 24))
        for station in ["dying"] * (hour < 7 * 24) + list("abcde")
        for minute in range(4)
    ]
    rows.append(event("far ahead", START, "a", 0, arrived_at=at(10**7)))
    events_df = make_df(spark, "ride_events", rows)
    assert station_models.hourly_counts(events_df).agg(F.sum("count")).first()[
        0
    ] == len(rows)
    expected = [
        (station, "outage", at(60 * 48), at(60 * 72)) for station in ["dying", *"abcde"]
    ]
    assert_rows(
        station_models.find_anomalies(events_df)[
            "station_id", "kind", "started_at", "ended_at"
        ],
        [*expected, ("dying", "outage", at(60 * 7 * 24), at(60 * 12 * 24))],
    )
