"""Shared model utilities: the time-based train/test split and trip feature engineering."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasMaxIter
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.core.places import station_positions, with_position
from spokeflow.functions.geo import distance_m
from spokeflow.functions.times import timestamp_literal, weekday_weekend_hour
from spokeflow.operators.joins import lookup_join
from spokeflow.runtime.workspace import materialize

logger = logging.getLogger(__name__)

# By default, models train on trips that started before this cutoff and score the later ones.
DEFAULT_CUTOFF = datetime(2025, 6, 9, tzinfo=UTC)

# 24 weekday hours followed by 24 weekend hours.
TIME_BUCKETS = 48

# Longer straight-line distances indicate invalid coordinates, such as (0, 0), not a real ride.
MAX_PLAUSIBLE_M = 50_000

WEIGHT_DECIMALS = 5


def warn_if_not_converged(model: HasMaxIter, iterations: int) -> None:
    """Log a warning if training reached the iteration limit instead of converging."""
    if iterations >= model.getMaxIter():
        logger.warning(
            "%s had not converged after %d steps", type(model).__name__, iterations
        )


def starts_before(cutoff: datetime) -> Column:
    """Return whether a trip started before the cutoff."""
    return F.col("started_at") < timestamp_literal(cutoff)


def is_round_trip() -> Column:
    """Return whether a trip starts and ends at the same station."""
    return F.col("start_station_id") == F.col("end_station_id")


def flag(condition: Column) -> Column:
    """Return an indicator column: 1 if the condition is true, 0 if it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def bike_flags() -> list[Column]:
    """One-hot encode the bike type, with the classic bike as the reference category."""
    return [
        flag(F.col("rideable_type") == name)
        for name in ("electric_bike", "docked_bike")
    ]


@dataclass(frozen=True)
class TripFeatures:
    """Trip features for a linear model: numeric terms and a one-hot encoded start time bucket."""

    terms: Sequence[Column]

    def vector(self) -> Column:
        """Assemble the feature vector for model training."""
        zeros = F.array_repeat(F.lit(0.0), TIME_BUCKETS - 1)
        one_hot = F.array_insert(
            zeros, weekday_weekend_hour("started_at") + 1, F.lit(1.0)
        )
        return array_to_vector(F.concat(F.array(*self.terms), one_hot))

    def score(self, model: LinearRegressionModel | LogisticRegressionModel) -> Column:
        """Return the fitted model's linear predictor as a column expression, without using vectors.

        Weights are rounded because their last digits vary with task completion order.
        """
        weights = model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
        bucket_weight = F.get(
            F.lit(weights[len(self.terms) :]), weekday_weekend_hour("started_at")
        )
        products = (weight * term for weight, term in zip(weights, self.terms))
        return sum(products, round(model.intercept, WEIGHT_DECIMALS) + bucket_weight)


def with_distance(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Add the straight-line ``distance_m``, which is null if unknown or implausible.

    The distance uses station positions as of the cutoff. If a station is new or has no position,
    it falls back to the coordinates in the trip record.
    """
    positions = materialize(station_positions(trips.filter(starts_before(cutoff))))
    for endpoint in ("start", "end"):
        station_col, position_col = f"{endpoint}_station_id", f"{endpoint}_position"
        fallback_coords = (
            F.when(F.isnull(position_col), F.col(f"{endpoint}_{axis}"))
            for axis in ("lat", "lng")
        )
        trips = lookup_join(
            trips, positions.toDF(station_col, position_col), [station_col]
        )
        trips = with_position(trips, "own", *fallback_coords).withColumn(
            position_col, F.coalesce(position_col, "own")
        )
    distance = distance_m(F.col("start_position"), F.col("end_position"))
    return trips.withColumn("distance_m", F.when(distance <= MAX_PLAUSIBLE_M, distance))
