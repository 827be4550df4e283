"""Trip-level models that predict duration, rider type and destination."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core.trips import ROUTE_COLUMNS, read_trips
from spokeflow.functions.numbers import or_zero
from spokeflow.models.features import (
    DEFAULT_CUTOFF,
    TripFeatures,
    bike_flags,
    flag,
    is_round_trip,
    starts_before,
    warn_if_not_converged,
    with_distance,
)
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.ordered import top_per_key
from spokeflow.runtime.workspace import materialize, materialize_with_metrics

# Shorter trips are false starts, and longer ones are bikes that were not returned properly.
MIN_RIDE_SECONDS = 60
MAX_RIDE_SECONDS = 10_800

# Fallback prediction when there is no training data.
DEFAULT_DURATION_SECONDS = 600.0

# Knots of the piecewise linear fit of log duration against log distance.
DISTANCE_KNOTS_M = (30, 100, 300, 1_000, 3_000)

# Smoothing strength: at this many trips, route or station history weighs as much as the prior.
PRIOR_TRIPS = 20

TOP_K_DESTINATIONS = 5

# Weight of a reverse-direction trip relative to a same-direction trip when scoring destinations.
RETURN_TRIP_WEIGHT = 0.5


def _has_plausible_duration() -> Column:
    return F.col("duration_seconds").between(MIN_RIDE_SECONDS, MAX_RIDE_SECONDS)


def _distance_terms(distance: Column) -> list[Column]:
    """Return a log-distance hinge term per knot, which is 0 for null or shorter distances."""
    return [F.log(F.greatest(distance / knot, F.lit(1.0))) for knot in DISTANCE_KNOTS_M]


def _duration_features() -> TripFeatures:
    distance = F.when(~is_round_trip(), F.col("distance_m"))
    indicators = [
        is_round_trip(),
        distance.isNull(),
        F.col("member_casual") == "casual",
    ]
    return TripFeatures(
        [*_distance_terms(distance), *map(flag, indicators), *bike_flags()]
    )


def predict_durations(trips: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Return actual and predicted seconds for plausible rides starting at or after the cutoff.

    Regresses log duration on distance, bike type, rider type and start time, so that long rides do
    not skew the prediction. Each route is then adjusted by its smoothed mean residual.
    """
    required_cols = [
        "row_id",
        *ROUTE_COLUMNS,
        "rideable_type",
        "member_casual",
        "started_at",
        "duration_seconds",
    ]
    rides = with_distance(trips.filter(_has_plausible_duration()), cutoff)
    rides = materialize(rides.select(*required_cols, "distance_m"))
    train_df = rides.filter(starts_before(cutoff)).withColumn(
        "label", F.log("duration_seconds")
    )
    test_df = rides.filter(~starts_before(cutoff))
    if train_df.isEmpty():
        seconds = F.lit(DEFAULT_DURATION_SECONDS)
    else:
        features = _duration_features()
        regression = LinearRegression(regParam=1e-4)
        log_prediction = features.score(
            regression.fit(train_df.withColumn("features", features.vector()))
        )
        correction = F.sum(F.col("label") - log_prediction) / (
            F.count("*") + PRIOR_TRIPS
        )
        route_corrections = train_df.groupBy(*ROUTE_COLUMNS).agg(
            correction.alias("correction")
        )
        test_df = lookup_join(test_df, route_corrections, ROUTE_COLUMNS)
        seconds = F.exp(log_prediction + or_zero("correction"))
    seconds = F.greatest(seconds, F.lit(MIN_RIDE_SECONDS))
    seconds = F.round(F.least(seconds, F.lit(MAX_RIDE_SECONDS)), 1)
    return test_df.select(
        "row_id", "duration_seconds", seconds.alias("predicted_seconds")
    )


def _rider_features(station_share: Column) -> TripFeatures:
    has_pace = (
        _has_plausible_duration() & ~is_round_trip() & F.col("distance_m").isNotNull()
    )
    pace_terms = [F.log("duration_seconds"), *_distance_terms(F.col("distance_m"))]
    terms = [F.when(has_pace, term).otherwise(0.0) for term in pace_terms]
    terms += [flag(has_pace), flag(is_round_trip()), station_share, *bike_flags()]
    return TripFeatures(terms)


def predict_rider_types(
    trips: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the casual-rider probability for unlabelled trips and those from the cutoff onward.

    Uses logistic regression on pace, bike type, start time and the start station's casual share.
    """
    rider_type = F.col("member_casual")
    is_casual = F.when(rider_type.isin("member", "casual"), rider_type == "casual")
    required_cols = [
        "row_id",
        *ROUTE_COLUMNS,
        "rideable_type",
        "started_at",
        "duration_seconds",
        "distance_m",
    ]
    trips = with_distance(trips, cutoff).select(
        *required_cols,
        is_casual.alias("is_casual"),
        F.when(starts_before(cutoff), is_casual.cast("double")).alias("label"),
    )
    label = F.col("label")
    trips, (labelled_count, casual_count) = materialize_with_metrics(
        trips, F.count(label), F.count_if(label == 1)
    )
    overall_share = (casual_count + 1) / (labelled_count + 2)
    if casual_count in (0, labelled_count):
        scoring_df = trips.filter(label.isNull())
        probability = F.lit(overall_share)
    else:
        station_counts = trips.groupBy("start_station_id").agg(
            F.count(label).alias("known"), F.count_if(label == 1).alias("casual")
        )
        # Use leave-one-out target encoding for the station share to avoid label leakage.
        smoothed_count = F.col("known") - flag(label.isNotNull()) + PRIOR_TRIPS
        station_share = (
            F.col("casual") - or_zero(label) + PRIOR_TRIPS * overall_share
        ) / smoothed_count
        features = _rider_features(station_share)
        trips = lookup_join(trips, station_counts, ["start_station_id"])
        train_df = trips.filter(label.isNotNull()).withColumn(
            "features", features.vector()
        )
        model = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-5).fit(train_df)
        warn_if_not_converged(model, model.summary.totalIterations)
        scoring_df = trips.filter(label.isNull())
        probability = 1 / (1 + F.exp(-features.score(model)))
    return scoring_df.select(
        "row_id", "is_casual", probability.alias("casual_probability")
    )


def _collect_top_predictions(candidates: DataFrame, keys: list[str]) -> DataFrame:
    order = [F.desc("score"), F.desc("end_station_id")]
    top_candidates = top_per_key(
        candidates, keys, order, TOP_K_DESTINATIONS, "guess_rank"
    )
    prediction = F.struct(
        "guess_rank", F.col("end_station_id").alias("predicted_station_id")
    )
    return top_candidates.groupBy(*keys).agg(
        F.sort_array(F.collect_list(prediction)).alias("guesses")
    )


def predict_destinations(
    trips: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the top five end stations for each trip starting at or after the cutoff.

    Destinations are scored by historical trip counts in both directions plus a global popularity
    prior. Origins with no history fall back to the most popular destinations.
    """
    routes = trips.filter(starts_before(cutoff)).groupBy(*ROUTE_COLUMNS).count()
    routes, (total_trips,) = materialize_with_metrics(routes, F.sum("count"))
    prior = PRIOR_TRIPS * F.sum("count") / (total_trips or 1)
    popularity = materialize(routes.groupBy("end_station_id").agg(prior.alias("score")))
    top_destinations = materialize(_collect_top_predictions(popularity, [])).scalar()

    reverse_routes = routes.select(
        *reversed(ROUTE_COLUMNS), F.col("count") * RETURN_TRIP_WEIGHT
    )
    known_routes = routes.union(reverse_routes)
    fallbacks = (
        known_routes.select("start_station_id")
        .distinct()
        .withColumn("guesses", top_destinations)
        .select("start_station_id", F.explode("guesses.predicted_station_id"), F.lit(0))
    )
    weighted_counts = (
        known_routes.union(fallbacks)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.sum("count").alias("trips"))
    )
    candidates = lookup_join(
        weighted_counts, popularity, ["end_station_id"], "inner"
    ).withColumn("score", F.col("score") + F.col("trips"))
    test_df = trips.filter(~starts_before(cutoff)).select("row_id", "start_station_id")
    return (
        lookup_join(
            test_df,
            _collect_top_predictions(candidates, ["start_station_id"]),
            ["start_station_id"],
        )
        .withColumn("guesses", F.coalesce("guesses", top_destinations))
        .select("row_id", F.inline("guesses"))
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for trips after the cutoff."""
    return predict_durations(read_trips(spark, data_dir))


def rider_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the casual-rider probability for each post-cutoff or unlabelled trip."""
    return predict_rider_types(read_trips(spark, data_dir))


def trip_destination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five predicted destinations for each trip after the cutoff."""
    return predict_destinations(read_trips(spark, data_dir))
