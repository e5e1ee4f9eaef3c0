import os
import time
import uuid
from pathlib import Path

import pytest

from spokeline.operators.ordered import WINDOW_LIMIT_SETTING
from spokeline.scratch import BROADCAST_LIMIT_SETTING
from spokeline.session import build_session, settings
from spokeline.sources.tables import Namespace
from spokeline.sources.topics import FolderBroker
from spokeline.streaming.runtime import StreamJob
from tests import awkward

# Force small inputs through the large-data code paths: disable broadcast joins and split groups into slices.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    WINDOW_LIMIT_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # collect() returns timestamps in the time zone of the Python process.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "spokeline-tests",
        master="local[*]",
        config={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "as_if_large"])
def either_size(spark, request):
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "topics"))


@pytest.fixture
def job(tmp_path):
    return StreamJob("job", str(tmp_path / "progress"))


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(
        spark, f"test_{uuid.uuid4().hex}", location=str(tmp_path / "tables")
    )
