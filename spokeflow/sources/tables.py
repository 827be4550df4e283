"""Schemas and reader for the input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Raw trip files, one row per line. Line 1 of each file is the header.
    "trip_csv_lines": "file_name string, line_no bigint, line_text string",
    # Trip file rows parsed into columns, with no cleaning. row_id is the load order.
    "trip_history": """
        row_id bigint, source_file string, ride_id string, rideable_type string,
        started_at string, ended_at string, start_station_name string, start_station_id string,
        end_station_name string, end_station_id string, start_lat string, start_lng string,
        end_lat string, end_lng string, member_casual string""",
    # The raw event log. seq is the arrival order and arrived_at is the log's arrival timestamp.
    "event_log": """
        seq bigint, log_partition int, arrived_at timestamp, record_key string, payload string""",
    # An event log with the JSON fields as columns, not yet validated.
    "ride_events": """
        seq bigint, arrived_at timestamp, ride_id string, event_type string, station_id string,
        station_name string, rideable_type string, member_casual string, event_time string""",
    # Absolute station values that a feed sends to the view store.
    "view_updates": """
        seq bigint, kind string, station_id string,
        view_fields struct<
            last_timestamp: string, last_event_type: string, balance: bigint, event_count: bigint,
            depart_sum: bigint, depart_count: bigint, arrive_sum: bigint, arrive_count: bigint>,
        activity_score bigint""",
    # A snapshot of the view store, one row per station.
    "saved_views": """
        station_id string, last_timestamp string, last_event_type string, balance bigint,
        event_count bigint, depart_sum bigint, depart_count bigint, arrive_sum bigint,
        arrive_count bigint""",
    # A snapshot of the view store after consuming event_log up to the maximum reached_seq.
    "view_snapshot": """
        station_id string, reached_seq bigint, last_timestamp string, last_event_type string,
        balance bigint, event_count bigint, depart_sum bigint, depart_count bigint,
        arrive_sum bigint, arrive_count bigint""",
    # Read requests to the station service.
    "station_requests": """
        request_id bigint, requested_at timestamp, endpoint string, station_id string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
