import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.building import settings
from tillsift.operators.hot_keys import HOT_KEY_ROWS

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Disable the optimizing JIT compiler and call-site capture to speed up hundreds of short queries.
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with SparkSession.builder.master("local[*]").config(
        map=spark_conf
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def unfriendly_spark(spark) -> Iterator[SparkSession]:
    """Yield a session with a non-UTC time zone and a low hot-key threshold.

    ANSI mode, automatic broadcast joins and partition coalescing are disabled.
    """
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        HOT_KEY_ROWS: "8",
    }
    with settings(spark, overrides):
        yield spark


@pytest.fixture(scope="session")
def shop() -> str:
    """Return the directory of the medium-sized shop dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def mistimed_shop(tmp_path_factory) -> str:
    """Return the directory of an edge-case dataset that also has invalid creation timestamps."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("mistimed"), seed=2, bad_creation_times=True
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), seed=0, orders=0)
