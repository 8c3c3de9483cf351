import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.session import start_session
from tallyhouse.sources.lake import Lake
from tests import awkward
from tests.plan_guard import watched_elsewhere, watching_plans
from tests.support import rows, write_lake

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
        # Without its native library, Hadoop spawns a process for each file that it writes.
        " -Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # AQE would otherwise coalesce tiny inputs into one partition and hide partition boundary bugs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark():
    session = start_session(TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the typical, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def answer(request, spark, awkward_dir):
    """Yield a function that returns the cached dtypes and rows of a named query on a dataset.

    Small jobs leave most cores idle, so the queries given by the ``name`` and ``data_dir``
    parameters of the module's tests are submitted to a thread pool up front. Every plan they
    execute on the edge-case dataset must pass the scalability check.
    """

    def run_query(name, data_dir):
        watched_elsewhere.set(data_dir != awkward_dir)
        result_df = QUERIES[name](spark, data_dir)
        return result_df.dtypes, rows(result_df)

    pool = ThreadPoolExecutor(4)
    submit_query = cache(lambda name, data_dir: pool.submit(run_query, name, data_dir))
    with watching_plans() as plan_violations:
        for test in request.session.items:
            params = test.callspec.params if hasattr(test, "callspec") else {}
            if test.module is request.module and {"name", "data_dir"} <= params.keys():
                submit_query(
                    params["name"], request.getfixturevalue(f"{params['data_dir']}_dir")
                )
        yield lambda name, data_dir: submit_query(name, data_dir).result()
        pool.shutdown(cancel_futures=True)
    assert not plan_violations, plan_violations[0]


@pytest.fixture
def lake(spark, awkward_dir):
    return Lake(spark, awkward_dir)
