"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import chdir

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support.awkward import generate_edge_case_rows
from tests.support.tables import InputTables
from weekbeat.session import build_session
from weekbeat.sources.tables import FACTS, read_facts


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[4]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # On tables this small, the C2 JIT compiler costs more CPU time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start workers outside the repository so that, as on a cluster, they cannot import the package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("weekbeat tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory with twenty weeks of realistic sample data (about 36,000 fact rows)."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of small edge-case tables with many nulls, duplicates, ties and unusual strings."""
    tables = InputTables(tmp_path_factory.mktemp("awkward"))
    for table, rows in generate_edge_case_rows().items():
        tables.add(table, rows, files=3)
    return tables.path


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(spark, tmp_path) -> InputTables:
    """Empty input tables for a single test to populate."""
    return InputTables(tmp_path / "tables")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def facts_of(spark, tmp_path_factory) -> Callable[[Iterable[dict]], DataFrame]:
    """Return a factory that builds a DataFrame from fact rows."""

    def build_facts_df(rows: Iterable[dict]) -> DataFrame:
        input_tables = InputTables(tmp_path_factory.mktemp("facts"))
        return read_facts(spark, input_tables.add(FACTS, rows).path)

    return build_facts_df


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark settings, and restore the originals on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
