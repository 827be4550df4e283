"""Station positions, derived from trip coordinates because the source has no station table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.core.trips import endpoint_column, trip_events
from spokeflow.functions.geo import parse_plain_decimal, position, position_or_null
from spokeflow.functions.text import trimmed
from spokeflow.operators.columns import with_columns_no_pushdown
from spokeflow.operators.quantiles import exact_percentiles


def with_position(
    df: DataFrame,
    output_col: str,
    latitude_col: Column | str,
    longitude_col: Column | str,
) -> DataFrame:
    """Add a position parsed from raw coordinates; null unless both are plain decimals in range."""
    trimmed_coords = {
        "latitude": trimmed(latitude_col),
        "longitude": trimmed(longitude_col),
    }
    parsed_coords = {axis: parse_plain_decimal(F.col(axis)) for axis in trimmed_coords}
    position_expr = position_or_null(F.col("latitude"), F.col("longitude"))
    return with_columns_no_pushdown(
        df.withColumns(trimmed_coords).withColumns(parsed_coords),
        {output_col: position_expr},
    ).drop(*trimmed_coords)


def with_endpoint_position(endpoints_df: DataFrame) -> DataFrame:
    """Add ``position`` to each trip endpoint from the matching start or end coordinates."""
    raw_coords = endpoint_column("start_lat", "end_lat"), endpoint_column(
        "start_lng", "end_lng"
    )
    return with_position(endpoints_df, "position", *raw_coords)


def compute_median_positions(observations_df: DataFrame) -> DataFrame:
    """Compute each station's ``position`` as its median observed latitude and longitude.

    The median is used because some bikes report their own noisy or invalid coordinates.
    """
    coordinates_df = (
        observations_df.dropna(subset="position")
        .select("station_id", "position.*")
        .unpivot("station_id", ["latitude", "longitude"], "axis", "degrees")
    )
    medians_df = exact_percentiles(
        coordinates_df, ["station_id", "axis"], "degrees", {"median": 50}
    )
    latitude, longitude = (
        F.max(F.when(F.col("axis") == axis, F.col("median")))
        for axis in ("latitude", "longitude")
    )
    return medians_df.groupBy("station_id").agg(
        position(latitude, longitude).alias("position")
    )


def station_positions(trips_df: DataFrame) -> DataFrame:
    """Return the median position of every station with valid coordinates in the given trips."""
    return compute_median_positions(with_endpoint_position(trip_events(trips_df)))
