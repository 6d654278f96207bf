import os
import threading
from pathlib import Path

import pytest

from claimgraph.session import build_session, settings_applied
from claimgraph.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_SCALE_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("claimgraph-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house")


@pytest.fixture
def as_if_huge(spark):
    with settings_applied(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def losing_executors(spark):
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()
    executor_id = spark._jvm.org.apache.spark.SparkEnv.get().executorId()

    def simulate_executor_loss():
        while not stop_event.wait(1.0):
            map_output_tracker.removeOutputsOnExecutor(executor_id)
            for cached_rdd in spark._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(False)

    fault_injector = threading.Thread(target=simulate_executor_loss)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
