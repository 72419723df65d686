"""Shared fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from rainshed import Inputs, Store, build_session
from tests.comparison import Dataset
from tests.odd_world import make_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Allow one task retry to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Dataset:
    """Load the generated sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Dataset(spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")))


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """Build a small handwritten dataset of edge cases."""
    return Dataset(
        spark, write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())
    )


@pytest.fixture(params=["sample", "odd"])
def dataset(request: pytest.FixtureRequest) -> Dataset:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def inputs_of(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory):
    """Return a factory that builds ``Inputs`` from lists of rows. Omitted tables are empty."""
    return lambda **tables: Inputs(
        spark, write_tables(tmp_path_factory.mktemp("inputs"), **tables)
    )


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch, configured) -> list[str]:
    """Capture the physical plan of every DataFrame written, including intermediate results."""
    configured({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture
def configured(spark: SparkSession):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
