from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from roadrate.operators.skew import HOT_KEY_ROWS_OPTION
from roadrate.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import data_dir, session_options, write_tables

# Tests run many tiny jobs, for which the JVM's optimizing compiler costs more than it saves.
JVM_OPTIONS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", **JVM_OPTIONS}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(params=["sample data", "odd rows"])
def folder(request, odd_dir) -> str:
    """Run a test against both the sample and edge-case datasets."""
    return odd_dir if request.param == "odd rows" else data_dir("sf0.01")


@pytest.fixture
def options(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session options for the duration of a test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_options(spark, overrides))


@pytest.fixture
def spread_out(options) -> None:
    """Disable AQE partition coalescing so that small tables span many partitions, as on a cluster."""
    options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_route(request, options) -> None:
    """Run a test twice: with the default hot-key threshold and with a threshold of three rows."""
    if request.param == "hot keys":
        options({HOT_KEY_ROWS_OPTION: "3"})
