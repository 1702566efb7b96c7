import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tastekin.session import STARTUP_SETTINGS, apply_default_settings

pytest.register_assert_rewrite("tests.support")

# Low enough that a few dozen users trigger pack splitting, row splitting and hot-key handling.
TIGHT_LIMITS = {"pack_size": 8, "piece_size": 150, "hot_key_size": 20}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config(map=STARTUP_SETTINGS)
        # A large UTC offset plus daylight saving exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
    )
    # Start in a temporary directory so that workers cannot import the library, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = builder.getOrCreate()
    yield apply_default_settings(session)
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session with limits low enough to exercise every skew-handling code path."""
    session = apply_default_settings(spark.newSession())
    for name, value in TIGHT_LIMITS.items():
        session.conf.set(f"spark.tastekin.{name}", value)
    return session


@pytest.fixture(scope="session", params=["spark", "tight_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.")
    return Path(os.environ["TEST_DATA_DIR"]).absolute()
