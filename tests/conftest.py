import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tagferry import create_session
from tagferry.operators import dictionary, hits, joins, membership, runs, windows
from tests.builders import write_tables
from tests.dirty_catalog import DirtyCatalogGenerator
from tests.small_catalog import SMALL_CATALOG


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def everything_is_large(monkeypatch, configure) -> None:
    """Lower all size thresholds so small tables exercise the code paths for large, skewed data."""
    monkeypatch.setitem(joins.salted_join.__kwdefaults__, "piece_rows", 3)
    monkeypatch.setattr(hits, "HITS_PER_PIECE", 1)
    monkeypatch.setattr(membership, "FILTER_ROWS", 2)
    monkeypatch.setattr(runs, "RUNS_PER_PIECE", 1)
    monkeypatch.setattr(windows, "MAX_GROUP_ROWS", 1)
    monkeypatch.setattr(dictionary, "MAX_INLINE_NAMES", 1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def sample_folders() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_catalog(sample_folders) -> str:
    """Return the path to a realistic export of about 2,000 dumps."""
    return str(sample_folders / "sf0.01")


@pytest.fixture(scope="session")
def small_catalog(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), **SMALL_CATALOG)


@pytest.fixture(scope="session")
def empty_catalog(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def dirty_catalog(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **DirtyCatalogGenerator(seed=1).tables()
    )
