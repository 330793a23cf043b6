import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tests import samples

# Tuned for hundreds of tiny jobs, which are too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.default.parallelism": "3",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def source(tmp_path_factory):
    """Return a factory that writes the clean sample company tables, with optional overrides."""

    def make_source(**overrides) -> str:
        return samples.write_tables(
            tmp_path_factory.mktemp("source"), samples.COMPANY_TABLES | overrides
        )

    return make_source


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    empty_tables = dict.fromkeys(samples.COMPANY_TABLES, [])
    return samples.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")
