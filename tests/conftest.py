"""Shared fixtures for Spark sessions, sample tables and temporary warehouses."""

import os
import re
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from groundswell.operators import quota, skew
from groundswell.plans.maintenance import register_external_tables
from groundswell.session import start_session
from groundswell.sources.tables import ParquetFolder
from groundswell.sources.warehouse import Warehouse
from tests.plans import get_executed_plan, assert_scalable_plan

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "groundswell tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC time zone to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast disabled, so joins run as they do on large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def _get_test_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="module")
def watched_plans():
    """Fail if a write has an unscalable plan or hot-key detection recomputes a shuffle."""
    original_init = DataFrameWriter.__init__
    original_hot_key_hashes = skew.hot_key_hashes

    def checked_hot_key_hashes(df, key):
        assert not re.search(
            "Join|Window|Aggregate", get_executed_plan(df.select(*key))
        )
        return original_hot_key_hashes(df, key)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda writer, df: original_init(writer, assert_scalable_plan(df)),
        )
        for module in (skew, quota):
            patch.setattr(module, "hot_key_hashes", checked_hot_key_hashes)
        yield


@pytest.fixture
def warehouse_of(spark, tmp_path):
    """Return a factory for new warehouses, either empty or seeded from a folder of tables."""
    warehouse_ids = count()

    def make_warehouse(folder: str | None = None) -> Warehouse:
        warehouse = Warehouse(spark, str(tmp_path / f"warehouse-{next(warehouse_ids)}"))
        if folder:
            register_external_tables(warehouse, ParquetFolder(spark, folder))
        return warehouse

    return make_warehouse
