"""Shared fixtures for the local Spark session and the input data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from spokeflow.runtime import settings
from spokeflow.runtime.session import SESSION_DEFAULTS, configured
from spokeflow.runtime.workspace import SHARED_DIR_SETTING
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables

# Use only the fast C1 JIT compiler, since the tests run many small plans once each.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# Low enough that a few rows trigger the plans for hot keys and for tables too large to broadcast.
TINY_LIMITS = {
    settings.SLICE_ROWS.key: 8,
    settings.FOLD_THRESHOLD_ROWS.key: 2,
    settings.BROADCAST_BYTES.key: 0,
    settings.MIN_CHUNKS.key: 3,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_DEFAULTS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(SHARED_DIR_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def tiny_limits(spark):
    with configured(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["default limits", "tiny limits"])
def either_limits(spark, request):
    with configured(spark, TINY_LIMITS if request.param == "tiny limits" else {}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
