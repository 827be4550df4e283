"""Decode raw log records into events. Invalid payloads get an error reason and never fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.core.events import (
    EVENT_FIELDS,
    REQUIRED_FIELDS,
    is_ride_event,
    is_valid,
    with_instant,
)
from spokeflow.functions.json_text import (
    is_object_of_strings,
    is_empty_variant,
    string_or_null,
)
from spokeflow.functions.text import non_empty
from spokeflow.operators.columns import built_once, with_columns_no_pushdown
from spokeflow.runtime.session import require_settings

QUARANTINE_COLUMNS = ("seq", "reason", "field_name", "payload")


def _declared_schema(value_type: str) -> str:
    return (
        "struct<"
        + ", ".join(f"`{field}`: {value_type}" for field in EVENT_FIELDS)
        + ">"
    )


def parse_payloads(log_df: DataFrame, where: Column | bool = True) -> DataFrame:
    """Add a ``document`` variant column, null unless the payload is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array with its own hash as a sentinel. The sentinel parses as the second element
    only if the payload is a single complete value. The session must be configured so that duplicate
    keys resolve to the last value. Rows for which ``where`` is false are not parsed.
    """
    require_settings(log_df.sparkSession)
    sentinel = F.xxhash64("payload").cast("string")
    wrapped_payload = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get("sealed", "$[1]", "string") == sentinel
    document = F.when(is_single_value, F.try_variant_get("sealed", "$[0]", "variant"))
    parsed_df = with_columns_no_pushdown(
        log_df, {"sealed": F.when(F.lit(where), wrapped_payload)}
    )
    return parsed_df.withColumn("document", document).drop("sealed")


def _error_struct(reason: str, field: str | None = None) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"), F.lit(field).cast("string").alias("field_name")
    )


@built_once
def _event_string_columns() -> dict[str, Column]:
    return {
        column: F.coalesce(
            F.col("plain")[field], string_or_null(F.col("fields")[field])
        )
        for field, column in EVENT_FIELDS.items()
    }


@built_once
def _first_validation_error() -> Column:
    fields = F.col("fields")
    error = (
        F.when(is_valid(), F.lit(None))
        .when(F.col("document").isNull(), _error_struct("not_json"))
        .when(fields.isNull(), _error_struct("not_object"))
    )
    for field in REQUIRED_FIELDS:
        error = error.when(
            is_empty_variant(fields[field]), _error_struct("missing_field", field)
        )
    for field in REQUIRED_FIELDS:
        error = error.when(
            F.col(EVENT_FIELDS[field]).isNull(), _error_struct("wrong_type", field)
        )
    return error


def decode_log(log_df: DataFrame) -> DataFrame:
    """Add the event columns to every record, null where a field is missing or not a string.

    Invalid records also get the first applicable ``reason``: 'not_json', 'not_object',
    'missing_field' or 'wrong_type'. The last two also set ``field_name``.

    ``from_json`` is fast but coerces 0 to "0", so it is used only for all-string payloads. The few
    other payloads, and any that fail validation, are parsed as variants to preserve JSON types.
    """
    payload = F.col("payload")
    string_fields = F.when(
        is_object_of_strings(payload), F.from_json(payload, _declared_schema("string"))
    )
    has_required_fields = non_empty(
        *(f"plain.{field}" for field in REQUIRED_FIELDS)
    ).eqNullSafe(True)
    records_df = parse_payloads(
        with_columns_no_pushdown(log_df, {"plain": string_fields}),
        where=~has_required_fields,
    )
    variant_fields = F.try_variant_get("document", "$", _declared_schema("variant"))
    for columns in (
        {"fields": variant_fields},
        _event_string_columns(),
        {"fault": _first_validation_error()},
    ):
        records_df = with_columns_no_pushdown(records_df, columns)
    return records_df.select(*log_df.columns, *EVENT_FIELDS.values(), "fault.*")


def validate_records(decoded_df: DataFrame) -> DataFrame:
    """Flag start and end events with an unparseable timestamp as 'bad_time'.

    They cannot be paired but are still valid events. Only records with a reason keep their payload.
    """
    has_bad_time = F.isnull("reason") & is_ride_event() & F.isnull("event_instant")
    error_columns = {
        "reason": F.when(has_bad_time, "bad_time").otherwise(F.col("reason")),
        "field_name": F.when(has_bad_time, "timestamp").otherwise(F.col("field_name")),
    }
    payload = F.when(F.isnotnull("reason"), F.col("payload"))
    return (
        with_instant(decoded_df)
        .withColumns(error_columns)
        .withColumn("payload", payload)
    )


def get_invalid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records to quarantine: those that the views skip or that cannot be paired."""
    return validated_df.dropna(subset="reason").select(*QUARANTINE_COLUMNS)
