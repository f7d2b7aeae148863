"""Fixtures shared by all tests."""

from __future__ import annotations

import itertools

import pytest

from cartferry import build_session
from cartferry.sources.extracts import SOURCE_SCHEMAS
from tests.messy_shop import make_messy_tables
from tests.support import LARGE_INPUT_CONF, make_arrow_table, write_shop

TEST_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    # Disable the optimizing JIT compiler: the thousands of tiny queries are too short to benefit.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def messy_shop(spark, tmp_path_factory):
    """Return the directory of a small shop with many nulls, duplicates and boundary values."""
    return write_shop(tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=1))


@pytest.fixture
def shop_with(spark, tmp_path):
    """Return a factory that writes a shop with the given rows and returns its directory."""
    counter = itertools.count()
    return lambda **tables: write_shop(tmp_path / f"shop{next(counter)}", **tables)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from dicts, given an extract name or a schema."""
    return lambda schema, rows: spark.createDataFrame(
        make_arrow_table(SOURCE_SCHEMAS.get(schema, schema), rows)
    )


@pytest.fixture
def workspace(tmp_path):
    return str(tmp_path / "workspace")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def only_tiny_broadcasts(configure):
    """Plan queries as for large inputs, without disabling broadcast joins entirely."""
    configure(LARGE_INPUT_CONF | {"spark.sql.autoBroadcastJoinThreshold": "1"})


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_INPUT_CONF)
