"""Shared fixtures: the Spark session and the test datasets."""

import functools
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from starloom.plans.registry import Query
from starloom.session import build_session
from tests import datasets
from tests.helpers import CLUSTER_LIKE_CONF, configured

DATASETS = ("medium", "awkward", "empty")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "starloom tests",
        {
            # Allow two attempts per task so that tests can exercise task retries.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # The test tables are too small for the optimizing JIT compiler to pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[None]:
    with configured(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(params=["default", "cluster_like"])
def any_layout(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default config and once with ``CLUSTER_LIKE_CONF``."""
    if request.param != "default":
        request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path of a dataset large enough for a model to beat the mean-rating baseline."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def start_query(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[Callable]:
    """Yield a memoized function that submits a named query on a dataset and returns its future.

    A query on small tables leaves most cores idle, so several run concurrently. They use sessions
    separate from the main one, and the edge-case dataset runs with ``CLUSTER_LIKE_CONF``.
    """
    default_session = spark.newSession()
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        cluster_like_session.conf.set(key, value)
    pool = ThreadPoolExecutor(6)

    @functools.cache
    def submit_query(query: Query, dataset: str) -> Future:
        session = cluster_like_session if dataset == "awkward" else default_session
        data_dir = request.getfixturevalue(f"{dataset}_data")
        return pool.submit(lambda: query(session, data_dir).toArrow())

    yield submit_query
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=DATASETS)
def dataset(request: pytest.FixtureRequest) -> str:
    """Run a test once for each dataset."""
    return request.param


@pytest.fixture
def any_data(request: pytest.FixtureRequest, dataset: str) -> str:
    return request.getfixturevalue(f"{dataset}_data")


@pytest.fixture
def result_of(spark: SparkSession, start_query: Callable, dataset: str) -> Callable:
    """Return a function that gets a query's result on this dataset and prefetches the others."""

    def get_result(query: Query) -> DataFrame:
        futures = {name: start_query(query, name) for name in DATASETS}
        return spark.createDataFrame(futures[dataset].result())

    return get_result
