from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from offerhouse.session import create_session
from tests.awkward import make_edge_case_tables
from tests.building import write_export


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    java_options = [
        # Results must not depend on the machine's locale or time zone.
        "-Dfile.encoding=US-ASCII -Duser.timezone=Asia/Tokyo",
        # On tiny inputs the C2 JIT compiler costs more time than it saves.
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    ]
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("offerhouse tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_export() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An export with only the lookup tables populated, as before the first fetch."""
    lookup_tables = ("search_departments", "postal_codes", "postal_file")
    tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name in lookup_tables
    }
    return write_export(tmp_path_factory.mktemp("empty"), **tables)
