import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoplake.operators import partitions
from shoplake.sources.files import Folder
from tests.odd_shop import write_edge_case_shop
from tests.support import ShopDataset

# The tests run hundreds of tiny jobs, so query planning and code generation dominate the runtime.
TEST_SPARK_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST; results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config(map=TEST_SPARK_CONF)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(spark, test_data):
    return ShopDataset(spark, test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(spark, test_data):
    return ShopDataset(spark, test_data / "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory):
    return ShopDataset(spark, write_edge_case_shop(tmp_path_factory.mktemp("odd")))


@pytest.fixture(params=["sample", "odd"])
def shop(request):
    return request.getfixturevalue(f"{request.param}_shop")


@pytest.fixture(params=["large", "odd"])
def varied_shop(request):
    """Provide datasets for testing approximate algorithms, which are exact on small inputs."""
    return request.getfixturevalue(f"{request.param}_shop")


@pytest.fixture(scope="module")
def _results_of_module(request):
    """Run the module's selected queries concurrently, since one query leaves most cores idle."""

    def run_query(shop, query):
        result = shop.run(query)
        result.collect()
        return result

    parameters = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    cases = [
        (request.getfixturevalue(f"{p['shop']}_shop"), p["query"]) for p in parameters
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.fixture
def result(_results_of_module, shop, query):
    """Return the result of running the test's ``query`` on its ``shop`` dataset."""
    return _results_of_module[shop, query].result()


@pytest.fixture
def folder(spark, tmp_path):
    """Return a temporary folder managed by the caller rather than the library."""
    return Folder(spark, str(tmp_path))


@pytest.fixture
def task_rows(monkeypatch):
    """Lower the rows-per-task target so that a few thousand rows require multiple tasks."""
    monkeypatch.setattr(partitions, "TASK_ROWS", 500)
    return partitions.TASK_ROWS
