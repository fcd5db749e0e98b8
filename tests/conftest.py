import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from coursekeep.session import build_session
from coursekeep.settings import HOT_KEY_ROWS, SMALL_INPUT_BYTES
from coursekeep.sources.lake import Lake
from tests.brute_force.tables import Tables
from tests.odd_tables import write_fuzzed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        # Results must not depend on the session time zone, so test with one that observes DST.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def as_if_huge(spark):
    """Return a session that forces large-input plans: no broadcasts, low hot-key threshold."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES.key, "0")
    session.conf.set(HOT_KEY_ROWS.key, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_tables(data_dir):
    return Tables(str(data_dir / "sf0.001"))


@pytest.fixture(scope="session")
def sample_tables(data_dir):
    return Tables(str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables(data_dir, tmp_path_factory):
    return Tables(
        write_fuzzed_tables(data_dir / "sf0.001", tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture
def input_dir(tmp_path):
    return str(tmp_path / "input")


@pytest.fixture
def lake_dir(tmp_path):
    return str(tmp_path / "lake")


@pytest.fixture
def stored(spark, lake_dir):
    """Return a function that reads the latest version of a table from the test lake."""
    return lambda table_name: Lake(spark, lake_dir).read(table_name)


@pytest.fixture
def stopped_while_writing(monkeypatch):
    """Return a context manager that injects and expects a write failure on a given lake table."""
    original_write_batch = Lake._write_batch

    @contextmanager
    def fail_on_write(table_name):
        def write_or_fail(lake, table, df):
            if table.name == table_name:
                raise InterruptedError("stopped by the test")
            return original_write_batch(lake, table, df)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Lake, "_write_batch", write_or_fail)
            yield

    return fail_on_write
