import os
from pathlib import Path

import pytest

from tests import messy_world, small_world
from tests.support import write_tables
from turnout.session import build_session
from turnout.settings import BROADCAST_BYTES, MIN_HOT_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with daylight saving exposes any step that treats a timezone-naive timestamp as an instant.
            "spark.sql.session.timeZone": "America/Denver",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def world_dir(spark, tmp_path_factory) -> str:
    """Write a small dataset with a few rows per table, so expected results can be computed by hand."""
    return small_world.write(tmp_path_factory.mktemp("world"))


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_world.tables())


@pytest.fixture(params=["sample_dir", "messy_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark):
    """Force large-table code paths on small data by disabling broadcasts and lowering the hot-key threshold."""
    overrides = {
        BROADCAST_BYTES.key: "0",
        MIN_HOT_ROWS.key: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def task_rows(spark):
    """Limit the rows per task so that small tables are split across many tasks."""
    spark.conf.set("spark.turnout.taskRows", "500")
    yield 500
    spark.conf.unset("spark.turnout.taskRows")
