import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import Row

from comeback.session import start_session
from tests.odd_tables import write_edge_case_tables

# Disable AQE partition coalescing and automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Limit UI history: this session runs hundreds of jobs, and only the latest are inspected.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "100",
        "spark.ui.retainedStages": "300",
        # This zone's DST transitions fall at midnight, exposing unintended time zone conversions.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = start_session("comeback tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables, large enough to train on."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small tables containing edge-case values."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample and edge-case directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Force the query plans used for large tables for the duration of one test."""
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def running_queries(request, spark, sample_dir, odd_dir):
    """Submit the query of each selected ``runs``-marked test in the module; yield futures by test.

    On small tables single-threaded planning dominates, so concurrent queries save minutes.
    """
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)

    def run_query(query, odd=False) -> list[Row]:
        return (
            query(large_data_session, odd_dir) if odd else query(spark, sample_dir)
        ).collect()

    pool = ThreadPoolExecutor(4)
    yield {
        test: pool.submit(run_query, **mark.kwargs)
        for test in request.session.items
        if test.module is request.module and (mark := test.get_closest_marker("runs"))
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries) -> list[Row]:
    """Wait for the query in this test's ``runs`` marker and return its rows."""
    return running_queries.pop(request.node).result()
