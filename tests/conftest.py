"""Shared test fixtures. `TEST_DATA_DIR` points to the directory containing the sample datasets."""

import os

import pytest

from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.support import DataSet, start_session
from tickfolio.plans.sizes import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that forces the large-input plans (sliced time series and salted joins) on small inputs.

    Adaptive query execution is disabled because it would coalesce all partitions into one. ANSI mode is also disabled.
    """
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "45")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request):
    """Run a test with both the small-input and large-input plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample():
    return DataSet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample():
    return DataSet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return DataSet(
        write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())
    )
