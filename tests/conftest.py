import os
from functools import partial

import pytest

from munipanel.operators.frames import literal_frame
from munipanel.queries.inputs import monthly_features
from munipanel.session import start_session
from munipanel.sources.catalog import Catalog
from munipanel.sources.schemas import FEATURE_SOURCES
from munipanel.sources.scratch import materialize
from tests import samples

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema string."""
    return partial(literal_frame, spark)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write(
        samples.make_edge_case_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {
        name: table.slice(0, 0)
        for name, table in samples.make_edge_case_tables().items()
    }
    return samples.write(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    return samples.write(
        samples.make_example_tables(), tmp_path_factory.mktemp("worked")
    )


@pytest.fixture(scope="session")
def worked(spark, worked_dir):
    """Load the source tables for the worked example."""
    return Catalog(spark, worked_dir).read_all(*FEATURE_SOURCES)


@pytest.fixture(scope="session")
def panel(spark, medium_dir):
    """Return a materialized monthly feature table with a few thousand rows."""
    return materialize(monthly_features(spark, medium_dir))


@pytest.fixture(scope="session")
def awkward_panel(spark, awkward_dir):
    return materialize(monthly_features(spark, awkward_dir))
