import os

import pytest

from hazeline.operators.skew import MIN_BUCKET_ROWS_SETTING
from hazeline.session import build_session, changed_settings
from tests.made_up import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_pieces(spark):
    """Lower the minimum bucket size so that even keys in tiny tables are split as skewed."""
    with changed_settings(spark, {MIN_BUCKET_ROWS_SETTING: "2"}):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_way(request):
    """Run a test once with regular windows and once with skewed keys split into buckets."""
    if request.param == "split keys":
        request.getfixturevalue("tiny_pieces")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
