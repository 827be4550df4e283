"""Helpers for building small input tables in tests."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow.core.events import EVENT_FIELDS, TRIP_END, TRIP_START
from spokeflow.core.trips import TRIP_COLUMNS
from spokeflow.sources.tables import SCHEMAS

START, END = TRIP_START, TRIP_END
HEADER = ",".join(TRIP_COLUMNS)


def at(minutes: float) -> datetime:
    """Return the naive UTC datetime `minutes` after midnight on Monday 2025-06-02."""
    return datetime(2025, 6, 2) + timedelta(minutes=minutes)


def iso_timestamp(minutes: float) -> str:
    """Return `at(minutes)` in the ISO 8601 format used by events."""
    return at(minutes).replace(tzinfo=UTC).isoformat()


def event(
    ride_id: str, event_type: str, station_id: str, minute: float, **overrides
) -> dict:
    """Build an event whose arrival time equals its event time unless overridden."""
    return {
        "arrived_at": at(minute),
        "ride_id": ride_id,
        "event_type": event_type,
        "station_id": station_id,
        "event_time": iso_timestamp(minute),
        **overrides,
    }


def record(row: dict) -> dict:
    """Build the raw log record for an event."""
    fields = {
        field: row[column] for field, column in EVENT_FIELDS.items() if column in row
    }
    return dict(
        row, log_partition=0, record_key=row["station_id"], payload=json.dumps(fields)
    )


def trip(
    origin: str, destination: str, minute: float = 0, minutes: float = 10, **overrides
) -> dict:
    """Build a raw trip row that starts at `minute` and lasts `minutes`."""
    return {
        "source_file": "june.csv",
        "ride_id": f"{origin}-{destination}-{minute}",
        "rideable_type": "classic_bike",
        "member_casual": "member",
        "start_station_id": origin,
        "end_station_id": destination,
        "started_at": str(at(minute)),
        "ended_at": str(at(minute + minutes)),
        **overrides,
    }


def csv_line(row: dict) -> str:
    """Format a raw trip row as a CSV line in `HEADER` order. Values must not need quoting."""
    return ",".join(row.get(column) or "" for column in TRIP_COLUMNS)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build the named input table in Arrow. `seq` and `row_id` default to 1-based row numbers."""
    numbered_rows = [
        {"seq": index, "row_id": index} | row for index, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        numbered_rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build the named input table as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema and tuples. Naive datetimes are treated as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    named_rows = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(named_rows, arrow_schema))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
