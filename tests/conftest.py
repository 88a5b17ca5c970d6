import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from ledgerlake.session import build_session

    session = build_session(
        master="local[*]", app_name="ledgerlake-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
               "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
