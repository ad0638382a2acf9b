"""Shared fixtures for the Spark session and test data directories."""

import uuid

import pyarrow.parquet as pq
import pytest
from riskframe.schemas import Table
from riskframe.session import CHECKPOINT_DIR_KEY, build_session
from riskframe.sources.store import Store
from riskframe.streaming.runner import read_stream
from tests.support import make_arrow_table, data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with a half-hour offset exposes code that assumes the session is in UTC.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to a table's input directory and returns a stream over it."""

    def write_and_stream(table: Table, rows: list):
        input_dir = tmp_path / table.name
        input_dir.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(table, rows), input_dir / f"{uuid.uuid4().hex}.parquet"
            )
        return read_stream(spark, str(input_dir), table)

    return write_and_stream
