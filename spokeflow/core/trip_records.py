"""Parse and validate trip CSV lines, resolving columns from each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.core.trips import REQUIRED_TRIP_COLUMNS, get_valid_trips, validate_trips
from spokeflow.functions.csv_cells import has_unclosed_quote, split_raw_cells, unquoted
from spokeflow.operators.columns import with_columns_no_pushdown
from spokeflow.operators.joins import lookup_join


def _parse_header_layouts(lines_df: DataFrame) -> DataFrame:
    """Return the required columns' indices as ``layout``, per file whose header has them all."""
    header_names = F.col("names")

    def last_index_of(name: Column) -> Column:
        position_from_end = F.array_position(F.reverse(header_names), name)
        return F.when(
            position_from_end > 0, F.size(header_names) - position_from_end
        ).cast("int")

    headers_df = lines_df.filter(F.col("line_no") == 1)
    cells = split_raw_cells(F.col("line_text"))
    headers_df = with_columns_no_pushdown(
        headers_df, {"names": F.transform(cells, unquoted)}
    )
    layout = F.transform(F.lit(list(REQUIRED_TRIP_COLUMNS)), last_index_of)
    layouts_df = headers_df.select("file_name", layout.alias("layout"))
    return layouts_df.filter(F.forall("layout", F.isnotnull))


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines (file_name, line_no, line_text) and add the trimmed, typed trip columns.

    ``is_record`` is false for headers and empty lines, and ``header_ok`` is a file-level flag.
    Invalid records get the first applicable ``reason``: 'bad_header', 'malformed' (an unclosed
    quote or a line that ends before a required cell), 'missing_id' or 'bad_time'. ``line_text`` is
    retained only for lines with a reason.
    """
    line = F.col("line_text")
    cells = F.col("cells")
    layout = F.col("layout")
    parsed_df = lookup_join(
        lines_df, _parse_header_layouts(lines_df), ["file_name"]
    ).withColumn("cells", split_raw_cells(line))
    required_cells = F.transform(layout, lambda index: unquoted(F.get(cells, index)))
    parsed_df = with_columns_no_pushdown(
        parsed_df, {"cells": cells, "needed": required_cells}
    )
    trip_columns = {
        name: F.get("needed", index) for index, name in enumerate(REQUIRED_TRIP_COLUMNS)
    }
    reason = (
        F.when(layout.isNull(), "bad_header")
        .when(
            has_unclosed_quote(line, cells) | (F.size(cells) <= F.array_max(layout)),
            "malformed",
        )
        .otherwise(F.col("reason"))
    )
    return validate_trips(parsed_df.withColumns(trip_columns)).select(
        "file_name",
        "line_no",
        ((F.col("line_no") > 1) & (line != "")).alias("is_record"),
        layout.isNotNull().alias("header_ok"),
        F.when(reason.isNotNull(), line).alias("line_text"),
        reason.alias("reason"),
        *REQUIRED_TRIP_COLUMNS,
    )


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the trip records that passed validation."""
    return get_valid_trips(validated_df.filter("is_record"))


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with file, line number, reason and raw text."""
    rejected_df = validated_df.filter(F.col("is_record") & F.col("reason").isNotNull())
    return rejected_df.select("file_name", "line_no", "reason", "line_text")


def compute_file_stats(validated_df: DataFrame) -> DataFrame:
    """Compute each file's record, rejection and event counts, and its event time range."""
    is_accepted = F.col("is_record") & F.col("reason").isNull()
    return validated_df.groupBy("file_name").agg(
        F.bool_or("header_ok").alias("header_ok"),
        F.count_if("is_record").alias("records"),
        F.count_if(F.col("is_record") & ~is_accepted).alias("rejected"),
        (2 * F.count_if(is_accepted)).alias("published_events"),
        F.min(F.when(is_accepted, F.least("started_at", "ended_at"))).alias(
            "first_event"
        ),
        F.max(F.when(is_accepted, F.greatest("started_at", "ended_at"))).alias(
            "last_event"
        ),
    )
