"""Shared fixtures for the local Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallybridge.session import get_session
from tallybridge.sources.store import Revision, Store
from tests.rough_tables import generate_dirty_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough() -> dict[str, list[dict]]:
    return generate_dirty_tables(seed=1)


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory, rough) -> str:
    return write_tables(tmp_path_factory.mktemp("rough"), **rough)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, rough) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in rough}
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def store(spark, output_dir) -> Store:
    return Store(spark, output_dir)


@pytest.fixture
def stop_once(monkeypatch, output_dir):
    """Inject a one-time failure just before or just after the given revision is published."""

    def inject_failure(number: int, published: bool = False, folder: str = "") -> None:
        original_publish = Revision.publish
        target = (number, Path(output_dir, folder))

        def failing_publish(revision: Revision, batch: str | None = None) -> None:
            is_target = (revision.number, Path(revision._folder.path)) == target
            if not is_target or published:
                original_publish(revision, batch)
            if is_target:
                monkeypatch.setattr(Revision, "publish", original_publish)
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Revision, "publish", failing_publish)

    return inject_failure
