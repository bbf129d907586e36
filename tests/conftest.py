"""Shared fixtures: a local Spark session, test tables and temporary storage."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from pannier.session import build_session, settings
from pannier.sources.jdbc import get_session_database
from pannier.sources.stores import Folder, Store, Warehouse
from pannier.workspace import create_scratch_database
from tests import odd_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "3g",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": 8,
        # The sample tables span a DST transition in this zone, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": False,
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    # Synthetic lock messages: one valid and one truncated.
    lines = [
        '{"msg_id": 1, "bike_id": 1, "ts": "2024-03-10 02:30:00", "kind": "unlock"}',
        '{"msg_id": 2, "bike',
    ]
    pq.write_table(pa.table({"line": lines}), tables_dir / "lock_lines.parquet")
    return write_tables(tables_dir, **odd_rows.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def trips_without_masters(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(
        tmp_path_factory.mktemp("bare"), trips=odd_rows.odd_tables(seed=2)["trips"]
    )


@pytest.fixture(
    params=["sample_tables", "odd_tables", "empty_tables", "trips_without_masters"]
)
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def database(spark: SparkSession) -> str:
    return create_scratch_database(spark, "test")


@pytest.fixture(params=["warehouse", "parquet", "orc", "csv", "json", "jdbc"])
def any_store(
    request: pytest.FixtureRequest, spark: SparkSession, tmp_path: Path
) -> Store:
    if request.param == "warehouse":
        return Warehouse(create_scratch_database(spark, "store"))
    return (
        get_session_database(spark)
        if request.param == "jdbc"
        else Folder(str(tmp_path / "store"), request.param)
    )


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
