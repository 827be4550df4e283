"""Log quality checks: schema drift, ingestion gaps, late and duplicate events, and feed replays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core.decoding import decode_log, parse_payloads
from spokeflow.core.events import (
    ALLOWED_DELAY,
    EVENT_FIELDS,
    REQUIRED_COLUMNS,
    balance_change,
    arrival_delay_micros,
    is_valid,
    read_events,
    readable_instant,
    filter_timestamped_events,
)
from spokeflow.core.views import STATION_STATE
from spokeflow.functions.json_text import is_object_of_strings, json_type
from spokeflow.functions.text import non_empty
from spokeflow.functions.times import hour_start, seconds_between, utc_date
from spokeflow.operators.columns import with_columns_no_pushdown
from spokeflow.operators.ordered import (
    preceding_max,
    with_window_measures,
    previous_value,
)
from spokeflow.sources.tables import read_table


def _count_json_schemas(log: DataFrame) -> DataFrame:
    """Count JSON objects by arrival date, field ``names`` and ``types`` (null if all strings)."""
    string_object_keys = F.when(
        is_object_of_strings(F.col("payload")), F.json_object_keys("payload")
    )
    parsed = parse_payloads(
        with_columns_no_pushdown(log, {"names": string_object_keys}),
        where=F.isnull("names"),
    )
    return (
        parsed.withColumn(
            "fields", F.try_variant_get("document", "$", "map<string, variant>")
        )
        .groupBy(
            utc_date("arrived_at").alias("arrival_date"),
            F.coalesce(F.array_distinct("names"), F.map_keys("fields")).alias("names"),
            F.transform(F.map_values("fields"), json_type).alias("types"),
        )
        .agg(F.count("*").alias("records"), F.min("seq").alias("first_seq"))
    )


def profile_fields(log: DataFrame) -> DataFrame:
    """Count JSON objects by arrival date, top-level field and JSON type.

    Missing declared fields are reported as 'absent'. ``conforms`` is true only for declared
    fields with string values.
    """
    missing_fields = F.array_except(F.lit(list(EVENT_FIELDS)), "names")
    field_type = (
        F.when(F.col("place") >= F.size("names"), "absent")
        .when(F.isnull("types"), "string")
        .otherwise(F.get("types", "place"))
    )
    conforms = F.col("field_name").isin(*EVENT_FIELDS) & (
        F.col("json_type") == "string"
    )
    return (
        _count_json_schemas(log)
        .select(
            "*",
            F.posexplode(F.concat("names", missing_fields)).alias(
                "place", "field_name"
            ),
        )
        .groupBy("arrival_date", "field_name", field_type.alias("json_type"))
        .agg(F.sum("records").alias("records"), F.min("first_seq").alias("first_seq"))
        .withColumn("conforms", conforms)
    )


def partition_health(log: DataFrame) -> DataFrame:
    """Compute hourly health metrics for each log partition.

    Includes total, rejected and miskeyed record counts, maximum lag and maximum arrival gap.
    """
    log = log.withColumn("hour_start", hour_start("arrived_at"))
    group_keys = ["log_partition", "hour_start"]
    lag_seconds = seconds_between(readable_instant(), "arrived_at")
    is_miskeyed = ~F.col("record_key").eqNullSafe(F.col("station_id"))
    records = decode_log(log)
    record_metrics = records.groupBy(*group_keys).agg(
        F.count("*").alias("records"),
        (F.count("*") - F.count_if(is_valid())).alias("rejected"),
        F.count_if(is_valid() & is_miskeyed).alias("miskeyed"),
        F.max(F.when(is_valid(), lag_seconds)).alias("max_lag_seconds"),
    )
    # Gaps require ordered records. Compute them separately to keep payloads out of that shuffle.
    arrival_gaps = (
        with_window_measures(
            log, ["log_partition"], ["seq"], before=previous_value("arrived_at")
        )
        .groupBy(*group_keys)
        .agg(F.max(seconds_between("before", "arrived_at")).alias("max_gap_seconds"))
    )
    return record_metrics.join(arrival_gaps, group_keys)


def summarize_lateness(events: DataFrame) -> DataFrame:
    """Count out-of-order, late and early events per station.

    ``last_is_newest`` is true if the last event in log order also has the latest event time.
    """
    event_instant = F.col("event_instant")
    ordered = with_window_measures(
        filter_timestamped_events(events),
        ["station_id"],
        ["seq"],
        before=previous_value(event_instant),
    )
    return ordered.groupBy("station_id").agg(
        F.count("*").alias("event_count"),
        F.count_if(event_instant < F.col("before")).alias("out_of_order"),
        F.count_if(arrival_delay_micros() > ALLOWED_DELAY).alias("late_events"),
        F.count_if(arrival_delay_micros() < 0).alias("early_events"),
        F.max(seconds_between(event_instant, "arrived_at")).alias("max_delay_seconds"),
        (F.max_by(event_instant, "seq") == F.max(event_instant)).alias(
            "last_is_newest"
        ),
    )


def measure_duplicate_impact(events: DataFrame) -> DataFrame:
    """Compare each station's event count and balance before and after deduplication."""
    deduplicated = events.groupBy(*REQUIRED_COLUMNS).count()
    occurrences = F.col("count")
    return deduplicated.groupBy("station_id").agg(
        F.sum(occurrences).alias("event_count"),
        F.sum(occurrences * balance_change()).alias("balance"),
        F.count("*").alias("distinct_count"),
        F.sum(balance_change()).alias("distinct_balance"),
        F.max(occurrences).alias("max_copies"),
    )


def rewinds(updates: DataFrame) -> DataFrame:
    """Report how often each station's event count fell or was restated, and if it has caught up."""
    event_count = F.col("event_count")
    state_updates = (
        updates.filter((F.col("kind") == STATION_STATE) & non_empty("station_id"))
        .select("station_id", "seq", "view_fields.event_count")
        .filter(event_count.isNotNull())
    )
    ordered = with_window_measures(
        state_updates,
        ["station_id"],
        ["seq"],
        before=previous_value(event_count),
        record=preceding_max(event_count),
    )
    audit = ordered.groupBy("station_id").agg(
        F.count("*").alias("updates"),
        F.count_if(event_count < F.col("before")).alias("rewinds"),
        F.count_if(event_count <= F.col("record")).alias("restated"),
        F.max(event_count).alias("highest_count"),
        F.max_by(event_count, "seq").alias("final_count"),
    )
    return audit.withColumn("caught_up", F.col("highest_count") == F.col("final_count"))


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in producer payloads each day."""
    return profile_fields(read_table(spark, data_dir, "event_log"))


def log_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume, errors, lag and arrival gaps for each log partition."""
    return partition_health(read_table(spark, data_dir, "event_log"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order events for each station."""
    return summarize_lateness(read_events(spark, data_dir))


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how redelivered events affect each station's event count and balance."""
    return measure_duplicate_impact(read_events(spark, data_dir))


def view_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report update feed rewinds caused by restarts, and which stations have not caught up."""
    return rewinds(read_table(spark, data_dir, "view_updates"))
