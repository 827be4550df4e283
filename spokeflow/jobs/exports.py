"""Export the stored views for serving, as key-value entries or precomputed JSON responses.

Each export writes a new folder of plain Parquet that supersedes the previous one. A bulk loader
reads the folder that the export returns, so it never sees partial output or a mix of exports.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.core import views
from spokeflow.functions.json_text import json_type, string_or_null
from spokeflow.functions.numbers import or_zero
from spokeflow.jobs.view_store import VIEWS, apply_updates, seed_views
from spokeflow.plans import lookups
from spokeflow.runtime.workspace import cached, new_temp_location
from spokeflow.sources.store import Store, save_table
from spokeflow.sources.tables import read_table

ENTRIES = "entries"
EXPORTED = "exported"
RESPONSES = "responses"

# The key of the ranking in a key-value export.
RANKING_KEY = "stations:activity"


def build_key_value_entries(
    stored: DataFrame, include_state: Column, include_trips: Column
) -> DataFrame:
    """Unpivot the views into string entries (store_key, field_name, field_value), dropping nulls.

    A station's state and ranking score are emitted where ``include_state`` is true, and its trip
    totals where ``include_trips`` is true.
    """

    def build_entry(
        key: Column, field: Column, value: Column, include: Column
    ) -> Column:
        field_value = F.when(include, value.cast("string")).alias("field_value")
        return F.struct(key.alias("store_key"), field.alias("field_name"), field_value)

    state_key = F.concat(F.lit("station:"), "station_id", F.lit(":state"))
    trips_key = F.concat(F.lit("station:"), "station_id", F.lit(":trip_stats"))
    entries = [
        *(
            build_entry(state_key, F.lit(name), F.col(name), include_state)
            for name in views.STATE_FIELDS
        ),
        *(
            build_entry(trips_key, F.lit(name), or_zero(name), include_trips)
            for name in views.TRIP_TOTAL_FIELDS
        ),
        build_entry(
            F.lit(RANKING_KEY), F.col("station_id"), F.col(views.SCORE), include_state
        ),
    ]
    return stored.select(F.inline(F.array(*entries))).dropna(subset="field_value")


def export_views(stored: DataFrame, location: str) -> str:
    """Export all stations, replacing any export at ``location``, and return the entries' folder."""
    store = Store(stored.sparkSession, location)
    with store.commit() as commit:
        commit.replace(
            ENTRIES,
            build_key_value_entries(stored, F.lit(True), views.has_trip_totals()),
        )
        commit.replace(EXPORTED, stored, ["station_id"])
    return store.head().folders(ENTRIES)[0]


def export_changes(stored: DataFrame, location: str) -> str:
    """Export only the views changed since the last export to ``location``; return the folder."""
    store = Store(stored.sparkSession, location)

    def has_changed(kind: str) -> Column:
        fields = views.UPDATE_KINDS[kind]
        return F.struct(*fields) != F.struct(
            *(F.col(f"before.{name}") for name in fields)
        )

    state_changed = has_changed(views.STATION_STATE)
    trips_changed = has_changed(views.TRIP_STATS)
    with store.commit() as commit:
        previous_df = commit.base.read_or_empty(EXPORTED, stored)
        previous_df = previous_df.select(
            "station_id", F.struct(*views.VIEW_FIELDS).alias("before")
        )
        with cached(
            stored.join(previous_df, "station_id", "left").filter(
                state_changed | trips_changed
            )
        ) as changed_df:
            commit.replace(
                ENTRIES,
                build_key_value_entries(changed_df, state_changed, trips_changed),
            )
            commit.upsert(EXPORTED, changed_df.drop("before"), ["station_id"])
    return store.head().folders(ENTRIES)[0]


def build_response_documents(stored: DataFrame) -> DataFrame:
    """Build every read service response as a JSON ``document`` keyed by its ``path``."""

    def build_documents(endpoint: str) -> DataFrame:
        station_segment = [] if endpoint == lookups.BUSIEST else ["station_id"]
        return lookups.responses(stored, endpoint).select(
            F.concat_ws(
                "/", F.lit("/stations"), *station_segment, F.lit(endpoint)
            ).alias("path"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("document"),
        )

    return reduce(DataFrame.union, map(build_documents, lookups.ENDPOINTS))


def publish_responses(stored: DataFrame, location: str) -> DataFrame:
    """Overwrite the ``responses`` table with the documents built from these views."""
    return save_table(build_response_documents(stored), location, RESPONSES)


def station_views_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved views as entries for bulk-loading a key-value store."""
    views_df = views.with_score(read_table(spark, data_dir, "saved_views"))
    return spark.read.parquet(
        export_views(views_df, new_temp_location(spark, "view-export"))
    )


def export_changed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved views, apply the updates, and return the incremental key-value entries."""
    store = seed_views(
        read_table(spark, data_dir, "saved_views"), new_temp_location(spark, "views")
    )
    location = new_temp_location(spark, "view-export")
    export_views(store.read(VIEWS), location)
    with store.commit() as commit:
        apply_updates(commit, read_table(spark, data_dir, "view_updates"))
    return spark.read.parquet(export_changes(store.read(VIEWS), location))


def publish_station_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the read service's JSON responses and parse them back into one row per field."""
    views_df = views.with_score(read_table(spark, data_dir, "saved_views"))
    published_df = publish_responses(views_df, new_temp_location(spark, "responses"))
    fields = F.explode(F.parse_json("document").cast("map<string, variant>"))
    value = F.col("value")
    return published_df.select("path", fields.alias("field_name", "value")).select(
        "path",
        "field_name",
        string_or_null(value).alias("text_value"),
        F.when(json_type(value) == "number", value.try_cast("double")).alias(
            "number_value"
        ),
    )
