"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from curbside.session import build_session
from curbside.sinks.tables import create_scratch_namespace
from curbside.sources.csv_files import CsvSource
from tests.datasets import write_edge_case_dataset, write_dataset

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with DST. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("curbside-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    yield session
    session.stop()


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data sets")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dataset(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Provide a factory that writes the given rows as a dataset and returns its directory."""
    return lambda **tables: write_dataset(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def table(spark: SparkSession) -> str:
    """Return the name of a table that doesn't exist yet."""
    return f"{create_scratch_namespace(spark)}.subject"


@pytest.fixture
def files(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., CsvSource]:
    """Provide a factory that writes strings to ``0.csv``, ``1.csv``, etc. in a new directory."""

    def write_csv_files(*contents: str, **options) -> CsvSource:
        landing_dir = tmp_path_factory.mktemp("landing zone+")
        for index, content in enumerate(contents):
            (landing_dir / f"{index}.csv").write_bytes(content.encode())
        return CsvSource(str(landing_dir), **options)

    return write_csv_files
