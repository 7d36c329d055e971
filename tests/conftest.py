import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from smogcast.plans.catalog import JOBS
from smogcast.session import build_session
from tests.support import copy_tables, append_input_tables, make_edge_case_stations


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a DST time zone to expose unintended conversions of wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_data(spark, small_data, tmp_path_factory):
    """Create a data directory with `make_edge_case_stations` observations and the sample models."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    append_input_tables(data_dir, stored_features=make_edge_case_stations())
    copy_tables(small_data, data_dir, "saved_models", "model_weights", "tree_nodes")
    return data_dir


@pytest.fixture
def configure(spark):
    """Override library settings for the duration of one test."""
    overridden_keys = []

    def set_value(setting, value):
        overridden_keys.append(setting.key)
        spark.conf.set(setting.key, str(value))

    yield set_value
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def start_jobs(spark, request):
    """Yield a function that submits the module's selected jobs and returns futures by job name.

    Jobs on small tables are mostly idle, so several run concurrently, each in its own session.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [
        item.callspec.params["job"]
        for item in selected_tests
        if "job" in item.fixturenames
    ]

    def run_job(name, data_dir, settings):
        session = spark.newSession()
        for setting, value in settings.items():
            session.conf.set(setting.key, str(value))
        return JOBS[name](session, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield lambda *args: {
            name: pool.submit(run_job, name, *args) for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def data(tmp_path):
    """Return a fresh directory path for input tables."""
    return str(tmp_path / "data")


@pytest.fixture
def workspace(tmp_path):
    return str(tmp_path / "workspace")
