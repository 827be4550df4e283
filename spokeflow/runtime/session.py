"""Spark session setup for the CLI, and temporary config overrides for existing sessions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Required for correct results. Spark reads these at execution time, so they must stay set.
REQUIRED_SETTINGS = {
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

SESSION_DEFAULTS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Observed metrics are delivered through this queue, so it must not overflow under load.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Together these let each micro-batch reuse the generated code from the previous one.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "spokeflow", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults and any overrides in ``conf``."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def require_settings(spark: SparkSession) -> None:
    """Apply missing required settings, raising ``ValueError`` on a conflicting value."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, value).lower() != value:
            raise ValueError(f"decoding the log needs a session with {key}={value}")
        spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in reversed(previous_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
