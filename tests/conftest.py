"""Fixtures shared by all tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    INSTRUMENTS_SCHEMA,
    NON_FINITE,
)
from tests import odd_market
from tests.support import sample_tables_dir, write_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, to verify that results are independent of the time zone.

    The suite runs many tiny jobs, so the other settings reduce planning, compilation and task overhead.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.driver.memory", "8g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    """Write the edge-case market dataset and return its directory."""
    return write_market(tmp_path_factory.mktemp("odd"), **odd_market.tables())


@pytest.fixture(params=["odd", "sf0.01"])
def any_folder(request, odd_folder):
    """Parametrise a test over the edge-case and sample dataset directories."""
    return odd_folder if request.param == "odd" else sample_tables_dir(request.param)


@pytest.fixture
def history(spark, odd_folder):
    """Return the edge-case dataset's historical bars, with non-finite values replaced by null."""
    return (
        spark.read.schema(HISTORY_SCHEMA)
        .parquet(f"{odd_folder}/ohlcvt.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )


@pytest.fixture
def feed(spark, odd_folder):
    """Return the edge-case dataset's raw feed log."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{odd_folder}/feed_bars.parquet")


@pytest.fixture
def catalog(spark, odd_folder):
    """Return the edge-case dataset's instruments."""
    return spark.read.schema(INSTRUMENTS_SCHEMA).parquet(
        f"{odd_folder}/instruments.parquet"
    )


@pytest.fixture
def out_dir(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
