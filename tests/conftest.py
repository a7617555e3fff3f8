import os
from pathlib import Path

import pytest

import greentally
from greentally.catalog import JOBS
from greentally.session import build_session
from tests.comparing import assert_same_rows, sample_data
from tests.odd_tables import write_edge_case_tables
from tests.tables import ALL_SCHEMAS, DataFolder


@pytest.fixture(scope="session")
def spark():
    """Create a shared local session whose Python workers can import the package as on a cluster."""
    paths = [str(Path(greentally.__file__).parents[1]), os.getenv("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    # Use an unusual time zone to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def data(spark, tmp_path):
    """Return an empty data folder for a test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def assert_gives(spark, data):
    """Return a helper that runs a job on `data` and checks its output rows, ignoring order."""

    def assert_job_output(job_name, expected):
        assert_same_rows(JOBS[job_name](spark, data.path).collect(), expected)

    return assert_job_output


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    folder = DataFolder(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(folder, seed=1)
    return folder.path


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    folder = DataFolder(tmp_path_factory.mktemp("empty"))
    for table_name in ALL_SCHEMAS:
        folder.write(table_name, [])
    return folder.path


@pytest.fixture
def configure(spark):
    """Return a helper that sets Spark config options for the duration of one test."""
    changed_keys = []

    def apply_settings(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
            changed_keys.append(key)

    yield apply_settings
    for key in changed_keys:
        spark.conf.unset(key)
